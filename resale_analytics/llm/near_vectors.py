"""Vectors of the same label that point in nearly the same direction, found by sorting.

In each pass every vector gets a key of concatenated random hashes.  Sorted by label and key, similar
vectors lie close together, so each is compared with a bounded number of neighbours, by coordinates
cut to one byte.  What the passes find is united into groups, and the vectors of a group are then
compared with one another in double precision.  A hash names the random direction, out of a set, that
a vector follows most; the number of passes follows from the size of the largest label.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from resale_analytics.llm.components import connected_components
from resale_analytics.llm.near_duplicates import reached
from resale_analytics.llm.tables import read_table, written
from resale_analytics.llm.vectors import as_matrix, is_finite

#: Least cosine of linked vectors, and how far below it the cut coordinates may put a link.
COSINE, MARGIN = 0.98, 0.015
#: Random directions of a hash, hashes in a key, and the recall wanted for a pair at the least cosine.
DIRECTIONS, HASHES, RECALL = 64, 9, 0.999
#: Neighbours on each side that every vector is compared with, and vectors taken on at once.
WINDOW, STEP = 512, 1024
#: Most vectors and components in a block of a group that is compared piece by piece.
BLOCK_ROWS, BLOCK_SIZE = 8192, 1 << 20


def agreement(cosine: float) -> float:
    """Chance that two vectors with this cosine get the same hash, whatever their length."""
    rng = np.random.default_rng(1)
    a, b = rng.normal(size=(2, 20_000, DIRECTIONS))
    return float((strongest(a) == strongest(cosine * a + (1 - cosine ** 2) ** 0.5 * b)).mean())


def strongest(along: np.ndarray) -> np.ndarray:
    """Number of the direction, or of its opposite, with the largest share of each row."""
    place = np.abs(along).argmax(axis=1)
    return 2 * place + (along[np.arange(len(along)), place] < 0)


def passes_needed(rows: int) -> int:
    """Passes that find a pair at the least cosine with the wanted recall in a label with so many rows.

    As many hashes must agree as bring the vectors that share them down to half a window.
    """
    hashes = max(1, ceil(log(max(2 * rows / WINDOW, 1)) / log(2 * DIRECTIONS)))
    return ceil(log(1 - RECALL) / log(1 - agreement(COSINE) ** hashes))


def identity(label: Column, vector: Column) -> Column:
    """Equal for equal vectors of a label only: two independent hashes."""
    return F.struct(*(F.xxhash64(F.lit(seed), label, vector).alias(n) for seed, n in ((1, "x"), (2, "y"))))


def same_length(vectors: pa.Array) -> Iterator[tuple[np.ndarray, int]]:
    """Places of the vectors of each length."""
    lengths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    for length in np.unique(lengths):
        yield np.flatnonzero(lengths == length), int(length)


def unit_rows(column: pa.Array, dims: int) -> np.ndarray:
    """Vectors brought to length one; the largest component first, so that no square overflows."""
    x = as_matrix(column, dims)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def sort_keys(vectors: DataFrame, passes: int) -> DataFrame:
    """For each vector and pass its key, with its coordinates cut to one byte each."""
    label_type = vectors.schema["label"].dataType.simpleString()

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, once = np.unique(np.stack([batch.column(i).to_numpy() for i in (1, 2)]), axis=1, return_index=True)
            batch = batch.take(pa.array(np.sort(once)))  # copies would only meet copies
            for places, dims in same_length(batch.column(3)):
                rows = batch.take(pa.array(places))
                x = unit_rows(rows.column(3), dims)
                cut = np.rint(x * (127 / np.abs(x).max(axis=1, keepdims=True))).astype(np.int8)
                cut = pa.array([bytes(c) for c in cut], pa.binary())
                for turn in range(passes):
                    rng, key = np.random.default_rng([turn, dims]), np.zeros(len(x), np.int64)
                    for _ in range(HASHES):
                        key = key * (2 * DIRECTIONS) + strongest(x @ rng.normal(size=(dims, DIRECTIONS)))
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(x), turn, np.int32)), rows.column(0), pa.array(np.full(len(x), dims, np.int32)),
                                                      pa.array(key), rows.column(1), rows.column(2), cut],
                                                     names=["turn", "label", "dims", "key", "x", "y", "cut"])

    return (vectors.select("label", F.col("node.x").alias("x"), F.col("node.y").alias("y"), "vector")
            .mapInArrow(keys, f"turn int, label {label_type}, dims int, key long, x long, y long, cut binary"))


def close_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compares sorted vectors with their neighbours; ties each to the first one it is connected with."""
    before = None
    for batch in batches:
        for rows in (batch.slice(i, STEP) for i in range(0, batch.num_rows, STEP)):
            rows = pa.Table.from_batches([rows]) if before is None else pa.concat_tables([before, pa.Table.from_batches([rows])])
            rows = rows.combine_chunks()
            changes = np.zeros(max(0, len(rows) - 1), bool)
            for c in ("turn", "label", "dims"):
                changes |= pc.not_equal(rows[c][1:], rows[c][:-1]).to_numpy()
            bounds = np.r_[0, np.flatnonzero(changes) + 1, len(rows)]
            x, y = rows["x"].to_numpy(), rows["y"].to_numpy()
            for a, b in zip(bounds[:-1], bounds[1:]):
                cut = np.frombuffer(b"".join(rows["cut"][a:b].to_pylist()), np.int8).reshape(b - a, -1).astype(np.float32)
                cut /= np.linalg.norm(cut, axis=1, keepdims=True)
                close = cut @ cut.T >= COSINE - MARGIN
                np.fill_diagonal(close, False)
                linked = np.flatnonzero(close.any(axis=1))
                first = linked[reached(close[np.ix_(linked, linked)])]
                linked, first = a + linked[first != linked], a + first[first != linked]
                if len(linked):
                    yield pa.RecordBatch.from_arrays([pa.array(v) for v in (x[linked], y[linked], x[first], y[first])], names=["ax", "ay", "bx", "by"])
            before = rows[-WINDOW:]


def compare(table: pa.Table) -> pa.Table:
    """Compares the vectors within each tile; a row gives a vector's links and one neighbour."""
    table = table.combine_chunks().sort_by([(c, "ascending") for c in ("group_x", "group_y", "block_a", "block_b", "x", "y")])
    tile = np.stack([table[c].to_numpy() for c in ("group_x", "group_y", "block_a", "block_b")])
    x, y, block, copies = (table[c].to_numpy() for c in ("x", "y", "block", "copies"))
    vectors, out = table["vector"].combine_chunks(), []
    bounds = np.flatnonzero(np.r_[True, (tile[:, 1:] != tile[:, :-1]).any(axis=0), True]) if len(x) else []
    for a, b in zip(bounds[:-1], bounds[1:]):
        unit = unit_rows(vectors.slice(a, b - a), len(vectors[a]))
        links = np.empty((b - a, b - a), bool)
        for i in range(0, b - a, STEP):
            links[i:i + STEP] = unit[i:i + STEP] @ unit.T >= COSINE
        np.fill_diagonal(links, False)
        if tile[2][a] != tile[3][a]:
            links &= block[a:b, None] != block[None, a:b]
        near = a + reached(links)
        n = np.concatenate([links[i:i + STEP] @ copies[a:b] for i in range(0, b - a, STEP)])
        out.append((x[a:b], y[a:b], x[near], y[near], n))
    columns = [np.concatenate(c).astype(np.int64) for c in zip(*out)] or [np.zeros(0, np.int64)] * 5
    return pa.table(dict(zip(("ax", "ay", "bx", "by", "links"), columns)))


def ends(edges: DataFrame) -> DataFrame:
    node = lambda side: F.struct(F.col(side + "x").alias("x"), F.col(side + "y").alias("y")).alias(side)
    return edges.select(node("a"), node("b"))


def exact_links(vectors: DataFrame, groups: DataFrame) -> DataFrame:
    """Links and one neighbour of each vector of ``groups(node, component)``, a row for each tile it is in."""
    groups = groups.select(F.col("node").alias("of"), F.col("component").alias("group"))
    members = written(vectors.join(groups, F.col("node") == F.col("of")).groupBy("group", "node")
                      .agg(F.first("vector").alias("vector"), F.count("*").alias("copies")), "similar_vectors")
    blocks = members.groupBy("group").agg(F.ceil(F.greatest(F.count("*") / BLOCK_ROWS, F.sum(F.size("vector")) / BLOCK_SIZE)).cast("int").alias("blocks"))
    tiles = (members.join(blocks, "group").withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select(F.col("group.x").alias("group_x"), F.col("group.y").alias("group_y"), F.least("block", "other").alias("block_a"), F.greatest("block", "other").alias("block_b"), "block",
                     F.col("node.x").alias("x"), F.col("node.y").alias("y"), "copies", "vector"))
    packs = 1 + int((members.agg(F.sum(F.size("vector"))).first()[0] or 0) // BLOCK_SIZE)
    return (tiles.groupBy(F.pmod(F.xxhash64("group_x", "group_y", "block_a", "block_b"), F.lit(packs)).alias("pack"))
            .applyInArrow(compare, "ax long, ay long, bx long, by long, links long"))


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Links and group of each row of ``vectors``.

    Two rows are linked when their labels are equal and not null, their vectors equally long, and the
    cosine is ``COSINE`` or more.  ``n_links`` counts the other rows linked with a row, copies
    included; ``component_id`` is the smallest id reachable over links, and ``kept`` tells whether it
    is the row's own.  Vectors that are null, empty, zero or hold null or non-finite components link
    with nothing.  Ids may repeat or be null; a group of null ids has a null ``component_id`` and is kept.
    """
    vector, label = F.col(vector_col), F.col(label_col)
    able = is_finite(vector) & F.exists(vector, lambda x: x != 0) & label.isNotNull()
    source = vectors.select(F.col(id_col).alias("id"), label.alias("label"), vector.alias("vector"),
                            F.when(able, identity(label, vector)).alias("node"))
    rows = written(source.select("id", "label", "node"), "vector_rows")
    largest = rows.filter("node is not null").groupBy("label").count().agg(F.max("count")).first()[0] or 0

    source = source.filter("node is not null")
    order = ["turn", "label", "dims", "key", "x", "y"]
    found = (sort_keys(source, passes_needed(largest)).repartitionByRange(*order).sortWithinPartitions(*order)
             .mapInArrow(close_neighbours, "ax long, ay long, bx long, by long"))
    checked = written(exact_links(source.select("node", "vector"), connected_components(ends(found))), "vector_links")

    groups = connected_components(ends(checked))
    links = checked.groupBy(F.struct(F.col("ax").alias("x"), F.col("ay").alias("y")).alias("node")).agg(F.sum("links").alias("links"))
    nodes = rows.filter("node is not null").groupBy("node").agg(F.min("id").alias("least"), F.count("*").alias("copies"))
    nodes = written(nodes.join(links, "node", "left").join(groups, "node", "left")
                    .select("node", "least", F.coalesce("component", "node").alias("component"),
                            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "vector_groups")
    names = nodes.groupBy("component").agg(F.min("least").alias("component_id"))
    named = nodes.join(names, "component").select(F.col("node").alias("of"), "n_links", "component_id")
    component = F.when(F.col("of").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return (rows.join(named, F.col("node") == F.col("of"), "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
                    F.col("id").eqNullSafe(component).alias("kept")))


def near_vector_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and group of every row of the ``embeddings`` table."""
    return near_vectors(read_table(spark, base_dir, "embeddings"))
