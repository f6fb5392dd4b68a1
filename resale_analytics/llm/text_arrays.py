"""Numpy views of a column of texts: bytes, words and their hashes, without a Python loop per word."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes that separate words.
IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: Lower case for A to Z; other bytes stay.
LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)
#: An odd multiplier and its inverse modulo 2**64, for hashes of any stretch from running sums.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


class Words(NamedTuple):
    starts: np.ndarray
    ends: np.ndarray
    #: Index of each text's first word, and the number of words at the end.
    firsts: np.ndarray


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes in one array, and where each text starts; null counts as empty."""
    column = pa.array(column.fill_null("").cast(pa.large_string()))
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    found = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data is not None and at[-1] > at[0] else np.zeros(0, np.uint8)
    return found, at - at[0]


def find_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Stretches without white space; none crosses the end of a text."""
    inside = ~IS_SPACE[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    full = offsets[1:] > offsets[:-1]
    a, b = offsets[:-1][full], offsets[1:][full] - 1
    first[a], last[b] = inside[a], inside[b]
    starts = np.flatnonzero(first)
    return Words(starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets))


def scrambled(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(of: int, n: int) -> np.ndarray:
    out = np.full(n, of, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def stretch_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of ``values[start:end]`` for each pair, equal for equal stretches."""
    n = len(values)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(scrambled(values.astype(np.uint64) + np.uint64(seed + 1)) * powers(BASE, n), out=sums[1:])
    return scrambled((sums[ends] - sums[starts]) * powers(INVERSE, n + 1)[starts] + (ends - starts).astype(np.uint64))


def word_hashes(data: np.ndarray, words: Words) -> np.ndarray:
    table = scrambled(np.arange(1, 257, dtype=np.uint64))
    n = len(data)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(table[data] * powers(BASE, n), out=sums[1:])
    return scrambled((sums[words.ends] - sums[words.starts]) * powers(INVERSE, n + 1)[words.starts] + (words.ends - words.starts).astype(np.uint64))
