"""Byte contexts of texts: each byte with the five before it, packed into one number."""

from __future__ import annotations

import numpy as np

from resale_analytics.llm.text_arrays import LOWER

#: Bytes of context.
ORDER = 5
#: Marks before and after a text; neither byte occurs in UTF-8.
BEFORE, END = 0xFE, 0xFF


def grams(data: np.ndarray, offsets: np.ndarray, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """One number per byte and text end, the latest byte lowest, and where each text's numbers start."""
    lengths = np.diff(offsets)
    text = np.repeat(np.arange(len(lengths)), lengths)
    padded = np.full(len(data) + (ORDER + 1) * len(lengths), BEFORE, np.uint8)
    padded[np.arange(len(data)) + (ORDER + 1) * text + ORDER] = LOWER[data] if lower else data
    padded[offsets[1:] + (ORDER + 1) * np.arange(len(lengths)) + ORDER] = END
    packed = np.zeros(len(padded), np.uint64)
    for back in range(ORDER + 1):
        packed[back:] |= padded[:len(padded) - back].astype(np.uint64) << np.uint64(8 * back)
    return packed[padded != BEFORE], offsets + np.arange(len(offsets))


def suffix(packed: np.ndarray, n_bytes: int) -> np.ndarray:
    return packed & np.uint64((1 << (8 * n_bytes)) - 1)


class KeyTable:
    """Finds numbers in a fixed set, by one look into a table for most of them."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        self.shift = np.uint64(64 - max(4, int(4 * len(keys)).bit_length()))
        self.slots = np.zeros(1 << (64 - int(self.shift)), np.int32)
        at = self.slot(keys)
        self.slots[at] = np.arange(len(keys))
        rest = np.flatnonzero(self.slots[at] != np.arange(len(keys)))
        self.rest = rest[np.argsort(keys[rest], kind="stable")]

    def slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(0x9E3779B97F4A7C15)) >> self.shift

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The place of each number in the set, or -1."""
        if not len(self.keys):
            return np.full(len(keys), -1, np.int32)
        at = self.slots[self.slot(keys)]
        missed = np.flatnonzero(self.keys[at] != keys)
        at[missed] = -1
        if len(self.rest) and len(missed):
            others = self.keys[self.rest]
            place = np.minimum(np.searchsorted(others, keys[missed]), len(others) - 1)
            hit = others[place] == keys[missed]
            at[missed[hit]] = self.rest[place[hit]]
        return at
