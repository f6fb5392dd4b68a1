"""Suffix arrays in numpy, sorted as deep as a match has to be long."""

from __future__ import annotations

import numpy as np


def eight_bytes(text: np.ndarray, more: int = 0) -> np.ndarray:
    """The eight bytes from each place on as one number, first byte highest; zeros follow the text."""
    n = len(text) + more
    padded, key = np.zeros(n + 8, np.uint8), np.zeros(n, np.uint64)
    padded[:len(text)] = text
    for k in range(8):
        key = (key << np.uint64(8)) | padded[k:n + k]
    return key


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes, in order of at least their first ``depth`` bytes.

    Larsson-Sadakane refinement: suffixes are sorted by eight bytes first.  Each round then sorts
    only the groups that are still tied, by the rank of what follows, and so doubles the depth.
    """
    n = len(text)
    key = eight_bytes(text)
    order = np.argsort(key)
    sorted_key = key[order]
    head = np.r_[True, sorted_key[1:] != sorted_key[:-1]]
    rank = np.zeros(n + 1, np.int64)
    rank[order] = np.maximum.accumulate(np.where(head, np.arange(n), 0)) + 1
    tied, done = np.flatnonzero(~(head & np.r_[head[1:], True])), 8
    while done < depth and len(tied):
        members = order[tied]
        pair = (rank[members] << 32) | rank[np.minimum(members + done, n)]
        again = np.argsort(pair)
        members, pair = members[again], pair[again]
        order[tied] = members
        head = np.r_[True, pair[1:] != pair[:-1]]
        rank[members] = tied[np.maximum.accumulate(np.where(head, np.arange(len(tied)), 0))] + 1
        tied, done = tied[~(head & np.r_[head[1:], True])], 2 * done
    return order


def common_prefixes(text: np.ndarray, order: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """For each suffix the bytes, ``depth`` at most, that it shares with the one before it in order.

    ``order`` must be sorted as deep.  Kasai's rule: the suffix one byte further shares at least one
    byte less.  It is followed from each of ``starts`` to the next, for all of them side by side.
    Suffixes equal to the full depth are in no order, so the one after them starts from nothing.
    """
    n = len(text)
    before = np.full(n, n)
    before[order[1:]] = order[:-1]
    key = eight_bytes(text, depth + 8)
    lengths = np.diff(np.r_[starts, n])
    by_length = np.argsort(-lengths, kind="stable")
    at, lengths = starts[by_length], lengths[by_length]
    shared, out = np.zeros(len(at), np.int64), np.zeros(n, np.int64)
    active = len(at)
    for step in range(int(lengths[0]) if len(lengths) else 0):
        active = int(np.searchsorted(-lengths, -step, side="left"))
        here = at[:active] + step
        other = before[here]
        now = np.where((other < n) & (shared[:active] < depth), np.maximum(shared[:active] - 1, 0), 0)
        more = np.flatnonzero((other < n) & (now < depth))
        while len(more):
            differ = key[here[more] + now[more]] ^ key[other[more] + now[more]]
            equal = np.full(len(more), 8)
            some = np.flatnonzero(differ)
            # The highest bit that differs, from the exponent of the number, names the first byte.
            equal[some] = 7 - (np.frexp((differ[some] & ~(differ[some] >> np.uint64(1))).astype(float))[1] - 1) // 8
            now[more] += equal
            more = more[(equal == 8) & (now[more] < depth)]
        now = np.minimum(now, np.minimum(depth, n - np.maximum(here, np.minimum(other, n))))
        shared[:active] = now
        out[here] = now
    return out
