"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

The nearest entry is found exactly without measuring most distances.  Per dimension the entries'
coordinates are sorted, and a mask beside each place says which entries come before it, so the
entries within a radius of a coordinate are the difference of two masks.  The masks of all dimensions
ANDed leave the few entries worth measuring.  The radius grows where they can't include the nearest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resale_analytics.llm.tables import read_table, written
from resale_analytics.llm.vectors import as_matrix, is_finite

#: Parts of a vector, entries of each part's codebook (64 at most, one bit each), and rounds of training.
PARTS, ENTRIES, ROUNDS = 16, 64, 2
#: Components are counted in steps of 1 / SCALE.
SCALE = 256


def steps(column: pa.Array, dims: int) -> np.ndarray:
    """Components as whole steps, rounded down, and held where an error still fits 64 bits."""
    limit = isqrt((1 << 61) // dims)
    with np.errstate(over="ignore"):
        return np.clip(np.floor(as_matrix(column, dims) * SCALE), -limit, limit).astype(np.int64)


class PartBook:
    """The codebook of one part, sliced by dimension."""

    def __init__(self, entries: np.ndarray):
        self.entries, self.sorted = entries, np.sort(entries, axis=0)
        bits = np.uint64(1) << np.argsort(entries, axis=0, kind="stable").astype(np.uint64)
        self.before = np.vstack([np.zeros_like(bits[:1]), np.bitwise_or.accumulate(bits, axis=0)])
        apart = np.sort(((entries[:, None] - entries[None]) ** 2).sum(axis=2), axis=1)[:, min(1, len(entries) - 1)]
        self.radius = 1 + isqrt(int(np.median(apart)))

    def within(self, x: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """For each row a mask of the entries that differ by at most its radius in every dimension."""
        found = np.full(len(x), ~np.uint64(0))
        for d in range(x.shape[1]):
            first = np.searchsorted(self.sorted[:, d], x[:, d] - radius, "left")
            last = np.searchsorted(self.sorted[:, d], x[:, d] + radius, "right")
            found &= self.before[last, d] ^ self.before[first, d]
        return found

    def nearest(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of each row's nearest entry, the first one of equals."""
        entry, error = np.zeros(len(x), np.int64), np.zeros(len(x), np.int64)
        left, radius = np.arange(len(x)), np.full(len(x), self.radius)
        while len(left):
            masks = self.within(x[left], radius).astype("<u8")
            row, near = np.nonzero(np.unpackbits(masks.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
            distance = ((x[left[row]] - self.entries[near]) ** 2).sum(axis=1)
            starts = np.flatnonzero(np.r_[True, row[1:] != row[:-1]]) if len(row) else row
            least = np.minimum.reduceat(distance, starts) if len(row) else distance
            first = distance == np.repeat(least, np.diff(np.r_[starts, len(row)]))
            hit = row[starts]
            entry[left[hit]] = np.minimum.reduceat(np.where(first, near, len(self.entries)), starts) if len(row) else near
            error[left[hit]] = least
            wider = radius * 2
            wider[hit] = np.ceil(np.sqrt(least)).astype(np.int64) + 1
            # Entries outside the radius are farther than it, so nothing can beat a distance within it.
            done = np.zeros(len(left), bool)
            done[hit] = least <= radius[hit] ** 2
            left, radius = left[~done], wider[~done]
        return entry, error


def assign(x: np.ndarray, books: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """Entry and squared distance of every part of every row."""
    found = [PartBook(b).nearest(p) for p, b in zip(np.split(x, parts, axis=1), np.split(books, parts, axis=1))]
    return np.stack([f[0] for f in found], axis=1), np.stack([f[1] for f in found], axis=1)


def usable(vectors: DataFrame, vector_col: str, dims: int) -> DataFrame:
    return vectors.filter(is_finite(F.col(vector_col)) & (F.size(vector_col) == dims))


def part_sums(vectors: DataFrame, vector_col: str, books: np.ndarray, parts: int) -> DataFrame:
    """Per entry and component the number and sum of the parts assigned to it, added up in each task first."""
    dims = books.shape[1]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(books.shape, np.int64), np.zeros(books.shape, np.int64)
        for batch in batches:
            x = steps(batch.column(0), dims)
            entries = np.repeat(assign(x, books, parts)[0], dims // parts, axis=1)
            for d in range(dims):
                np.add.at(sums[:, d], entries[:, d], x[:, d])
                counts[:, d] += np.bincount(entries[:, d], minlength=len(books))
        entry, component = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(a) for a in (entry, component, counts[entry, component], sums[entry, component])],
                                         names=["entry", "component", "n", "total"])

    found = vectors.select(vector_col).mapInArrow(add_up, "entry long, component long, n long, total long")
    return found.groupBy("entry", "component").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))


def train_codebooks(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", parts: int = PARTS, entries: int = ENTRIES,
                    rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks of all parts side by side, one entry a row, in steps.

    They start as the vectors with the smallest ids and move to the mean of their parts, rounded
    down, over all vectors in each round.  The vector with the smallest id sets the length; vectors
    that are null, of another length, or hold null or non-finite components don't count.  The result
    has no rows if no vector counts.
    """
    able = vectors.filter(is_finite(F.col(vector_col)) & (F.size(vector_col) % parts == 0))
    order = [F.col(id_col).asc_nulls_last(), F.col(vector_col)]
    first = able.orderBy(*order).select(F.size(vector_col)).first()
    if first is None:
        return np.zeros((0, 0), np.int64)
    vectors = usable(vectors, vector_col, first[0])
    start = vectors.orderBy(*order).select(vector_col).limit(entries).toArrow().combine_chunks()
    books = steps(start[vector_col].combine_chunks(), first[0])
    for _ in range(rounds):
        for r in part_sums(vectors, vector_col, books, parts).collect():  # one row per entry and component
            books[r.entry, r.component] = r.total // r.n
    return books


def encode_vectors(vectors: DataFrame, books: np.ndarray, vector_col: str = "embedding", parts: int = PARTS) -> DataFrame:
    """``vectors`` with ``code``, two hex digits a part, and ``error``, the squared distance in steps, for the vector.

    Vectors that ``train_codebooks`` leaves out are dropped.  Other columns pass through, except
    ones with the new names.
    """
    kept = [f for f in vectors.schema.fields if f.name not in ("code", "error", vector_col)]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), "code string", "error long"])
    dims = max(1, books.shape[1])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries, errors = assign(steps(batch.column(len(kept)), dims), books, parts)
            digits = entries.astype(np.uint8).tobytes().hex()
            codes = [digits[i:i + 2 * parts] for i in range(0, len(digits), 2 * parts)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(codes, pa.string()), pa.array(errors.sum(axis=1))],
                                             names=[*(f.name for f in kept), "code", "error"])

    rows = usable(vectors, vector_col, dims) if len(books) else vectors.limit(0)
    return rows.select(*(F.col(f"`{f.name}`") for f in kept), vector_col).mapInArrow(encode, schema)


def code_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Code and error of each row of ``embeddings``, the error of its label, and a digest of the codebooks."""
    vectors = read_table(spark, base_dir, "embeddings").select("vec_id", "label", "embedding")
    books = train_codebooks(vectors)
    by_part = np.concatenate([b.reshape(-1) for b in np.split(books, PARTS, axis=1)]) if len(books) else books.reshape(-1)
    digest = hashlib.sha256(",".join(map(str, by_part.tolist())).encode()).hexdigest()
    coded = written(encode_vectors(vectors, books), "vector_codes")
    errors = coded.groupBy(F.col("label").alias("_label")).agg(F.try_sum("error").alias("label_error"))
    return (coded.join(errors, F.col("label").eqNullSafe(F.col("_label")))
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
