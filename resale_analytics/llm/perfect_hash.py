"""A minimal perfect hash of 64-bit keys: each key of a set gets its own number below the set's size."""

from __future__ import annotations

import numpy as np

from resale_analytics.llm.text_arrays import BASE, scrambled

#: Slots a key at each level.
ROOM = 2


def slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (scrambled(keys.astype(np.uint64) * np.uint64(BASE) + np.uint64(level)) % np.uint64(size)).astype(np.int64)


def build(keys: np.ndarray) -> list[bytes]:
    """One bit map a level.  A key that has a slot to itself takes it, the others go on to the next level."""
    levels = []
    while len(keys):
        size = 8 * -(-ROOM * len(keys) // 8)
        at = slots(keys, len(levels), size)
        alone = np.bincount(at, minlength=size) == 1
        levels.append(np.packbits(alone).tobytes())
        keys = keys[~alone[at]]
    return levels


def find(levels: list[bytes], keys: np.ndarray) -> np.ndarray:
    """Number of each key; one that is not in the set gets -1 or the number of another key."""
    found, left, before = np.full(len(keys), -1), np.arange(len(keys)), 0
    for level, bits in enumerate(levels):
        alone = np.unpackbits(np.frombuffer(bits, np.uint8))
        ranks = np.cumsum(alone)
        at = slots(keys[left], level, len(alone))
        hit = alone[at] == 1
        found[left[hit]] = before + ranks[at[hit]] - 1
        left, before = left[~hit], before + int(ranks[-1])
    return found
