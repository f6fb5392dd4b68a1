"""Join of documents whose word five-grams overlap, through a forest of signature prefixes.

Each document gets one short MinHash sequence per tree.  Two documents become candidates when
they share a prefix of their sequence in some tree.  The prefix is the longest one that finds
pairs at the similarity threshold with the target recall; all longer matches are among its own.
Documents that share boilerplate share prefixes too, so candidates are first compared by their
whole sequences, and only those that agree often enough form a group.  The texts of each group
are then compared exactly.  Equal texts are compared once, large groups are compared block by
block, and each comparison returns a row per document, not per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resale_analytics.llm.components import connected_components
from resale_analytics.llm.tables import keep_one_each, read_table, row_key, written
from resale_analytics.llm.text_arrays import find_words, powers, scrambled, stretch_hashes, text_bytes, word_hashes

#: Words in a shingle and the least Jaccard similarity of two documents that are linked.
WORDS, THRESHOLD = 5, 0.8
#: Trees of the forest, the longest prefix, and the recall wanted for a pair at the threshold.
TREES, DEPTH, RECALL = 16, 8, 0.999
#: Minima that two documents must have in common to be in one group: five standard deviations
#: below what a pair at the threshold has, which one such pair in some hundred thousand misses.
AGREEING = int(TREES * DEPTH * THRESHOLD - 5 * (TREES * DEPTH * THRESHOLD * (1 - THRESHOLD)) ** 0.5)
#: Most sketches on each side of a comparison, and the bytes compared at a time.
SKETCH_ROWS, SKETCH_BYTES = 1000, 16 << 20
#: Most documents and bytes of text in a block of a large group.
BLOCK_ROWS, BLOCK_BYTES = 2000, 8 << 20
#: Numbers in a slice of the comparison matrix.
SLICE = 8 << 20


def prefix_length(threshold: float = THRESHOLD, trees: int = TREES, depth: int = DEPTH, recall: float = RECALL) -> int:
    """Shortens the prefix from ``depth`` until a pair at the threshold is found with the target recall."""
    while depth > 1 and 1 - (1 - threshold ** depth) ** trees < recall:
        depth -= 1
    return depth


def shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all word windows, where each text's windows start, and two hashes of each text's words.

    A text with fewer than ``WORDS`` words has one shingle of all its words, or none.
    """
    data, offsets = text_bytes(column)
    words = find_words(data, offsets)
    hashes, firsts = word_hashes(data, words), words.firsts
    counts = np.diff(firsts)
    whole = np.stack([stretch_hashes(hashes, firsts[:-1], firsts[1:], seed) for seed in (1, 2)])
    windows = np.zeros(max(0, len(hashes) - WORDS + 1), np.uint64)
    for k, p in enumerate(powers(0xD6E8FEB86659FD93, WORDS)):
        windows += hashes[k:k + len(windows)] * p
    n = np.where(counts >= WORDS, counts - WORDS + 1, np.minimum(counts, 1))
    starts = np.concatenate([[0], np.cumsum(n)])
    text = np.repeat(np.arange(len(counts)), n)
    at = firsts[text] + np.arange(len(text)) - starts[text]
    short = (counts < WORDS)[text]
    out = np.empty(len(text), np.uint64)
    out[~short] = scrambled(windows[at[~short]])
    out[short] = whole[0][text[short]]
    return out, starts, whole


def signatures(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Row key, text size, two hashes of the words, one prefix hash per tree (none without words), and a sketch.

    The sketch holds one byte for each minimum of the full sequences.
    """
    length = prefix_length()

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = scrambled(np.arange(1, TREES * DEPTH + 1, dtype=np.uint64)) | np.uint64(1)
        for batch in batches:
            for rows in (batch.slice(i, 1000) for i in range(0, batch.num_rows, 1000)):
                hashes, starts, whole = shingles(rows.column(2))
                full = starts[1:] > starts[:-1]
                keys = np.zeros((TREES, int(full.sum())), np.uint64)
                sketch = np.zeros((len(full), TREES * DEPTH), np.uint8)
                if full.any():
                    for tree in range(TREES):
                        for level in range(DEPTH):
                            least = np.minimum.reduceat(hashes * factors[tree * DEPTH + level], starts[:-1][full])
                            sketch[full, tree * DEPTH + level] = scrambled(least) >> np.uint64(56)
                            if level < length:
                                keys[tree] = scrambled(keys[tree] * np.uint64(31) + least + np.uint64(tree + 1))
                ends = np.concatenate([[0], np.cumsum(full * TREES)]).astype(np.int32)
                keys = pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.T.reshape(-1).view(np.int64)))
                yield pa.RecordBatch.from_arrays([*rows.columns[:2], pa.array(np.diff(text_bytes(rows.column(2))[1])),
                                                  *(pa.array(w.view(np.int64)) for w in whole), keys, pa.array(map(bytes, sketch), pa.binary())],
                                                 names=["_id", "_text", "size", "words_a", "words_b", "keys", "sketch"])

    rows = docs.select(*row_key(id_col, text_col), F.col(text_col).alias("text")).withColumn("_id", F.col("_id").cast("long"))
    return rows.mapInArrow(sign, "_id long, _text long, size long, words_a long, words_b long, keys array<long>, sketch binary")


def sketches(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, TREES * DEPTH)


def agreeing(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many bytes of the sketches in the last dimension are equal."""
    eights = (a == b).view(np.uint64).sum(axis=-1, dtype=np.uint64)  # eight sums, one in each byte
    return eights[..., None].view(np.uint8).sum(axis=-1, dtype=np.int64)


def alike_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs ``(a, b)`` whose sketches agree often enough."""
    for batch in batches:
        enough = agreeing(sketches(batch["sketch_a"]), sketches(batch["sketch_b"])) >= AGREEING
        yield batch.select(["a", "b"]).filter(pa.array(enough))


def meet(table: pa.Table) -> pa.Table:
    """Ties groups that have alike members, from tiles of the documents that share a prefix.

    Each tile sets some of these documents against some of those outside the prefix's main group.
    """
    table = table.combine_chunks().sort_by([(c, "ascending") for c in ("key", "tile", "other_tile", "other")])
    tile = np.stack([table[c].to_numpy() for c in ("key", "tile", "other_tile")])
    other, group, sketch = table["other"].to_numpy(), table["group"].to_numpy(), sketches(table["sketch"])
    ties = [np.zeros((2, 0), np.int64)]
    bounds = np.flatnonzero(np.r_[True, (tile[:, 1:] != tile[:, :-1]).any(axis=0), True]) if len(group) else []
    for a, b in zip(bounds[:-1], bounds[1:]):
        middle = a + int(np.searchsorted(other[a:b], 1))
        links, step = np.zeros((b - a, b - a), bool), max(1, SKETCH_BYTES // (TREES * DEPTH * max(1, middle - a)))
        for at in range(middle, b, step):
            links[:middle - a, at - a:at - a + step] = agreeing(sketch[a:middle, None], sketch[None, at:min(b, at + step)]) >= AGREEING
        if (links & (group[a:b, None] != group[None, a:b])).any():
            pairs = np.stack([group[a:b], group[a:b][reached(links | links.T)]])
            ties.append(np.unique(pairs[:, pairs[0] != pairs[1]], axis=1))
    found = np.concatenate(ties, axis=1)
    return pa.table({"a": found[0], "b": found[1]})


def alike_groups(texts: DataFrame) -> DataFrame:
    """``(node, component)`` for the texts ``(node, keys, sketch)`` that are alike, directly or over others.

    Of the texts that share a prefix, each is compared with the first one; that settles large
    groups of copies with one comparison a text.  Where a prefix still holds more than one group,
    the texts outside its largest group are compared with all of them.
    """
    prefixes = written(texts.select("node", F.explode("keys").alias("key")), "prefixes")
    shared = written(prefixes.groupBy("key").agg(F.min("node").alias("b"), F.count("*").alias("n")).filter("n > 1").select("key", "b"), "shared_prefixes")
    prefixes = written(prefixes.join(shared, "key"), "candidates_by_prefix")
    first = prefixes.filter("node <> b").select(F.col("node").alias("a"), "b").distinct()
    for side in ("a", "b"):
        first = first.join(texts.select(F.col("node").alias(side), F.col("sketch").alias(f"sketch_{side}")).hint("merge"), side)
    groups = connected_components(first.select("a", "b", "sketch_a", "sketch_b").mapInArrow(alike_pairs, "a long, b long"))

    placed = written(prefixes.join(groups, "node", "left").select("key", "node", F.coalesce("component", "node").alias("group")), "grouped_prefixes")
    mixed = (placed.groupBy("key", "group").agg(F.count("*").alias("n")).groupBy("key")
             .agg(F.max_by("group", F.struct("n", "group")).alias("main"), F.sum("n").alias("all"), (F.sum("n") - F.max("n")).alias("others")).filter("others > 0"))
    tiles, other_tiles = (F.ceil(F.col(c) / SKETCH_ROWS).cast("int") for c in ("all", "others"))
    own = lambda n: F.pmod(F.xxhash64("node"), n).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), n - 1))
    placed = placed.join(mixed, "key")
    sides = written(placed.select("key", "node", "group", F.lit(0).alias("other"), own(tiles).alias("tile"), each(other_tiles).alias("other_tile"))
                    .union(placed.filter("group <> main").select("key", "node", "group", F.lit(1), each(tiles), own(other_tiles))), "sketch_tiles")
    packs = 1 + sides.count() * TREES * DEPTH // BLOCK_BYTES
    ties = (sides.join(texts.select("node", "sketch").hint("merge"), "node").drop("node")
            .withColumn("pack", F.pmod(F.xxhash64("key", "tile", "other_tile"), F.lit(packs))).groupBy("pack").applyInArrow(meet, "a long, b long"))
    return connected_components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(ties))


def similar(hashes: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` texts are similar, as a matrix, from their distinct shingles."""
    sizes = np.bincount(text, minlength=n)
    _, shingle, uses = np.unique(hashes, return_inverse=True, return_counts=True)
    shared = uses[shingle] > 1  # others can't be common to two texts
    text, column = text[shared], (np.cumsum(uses > 1) - 1)[shingle[shared]]
    order = np.argsort(column, kind="stable")
    text, column = text[order], column[order]
    common, width = np.zeros((n, n), np.float32), max(1, SLICE // n)
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [at, at + width])
        use = np.zeros((n, min(width, int(column[-1]) + 1 - at)), np.float32)
        use[text[a:b], column[a:b] - at] = 1
        common += use @ use.T
    return common >= THRESHOLD * (sizes[:, None] + sizes[None, :] - common) - 1e-3


def reached(links: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix the first row that it is connected with."""
    root = np.full(len(links), -1)
    for i in range(len(links)):
        if root[i] < 0:
            edge = np.zeros(len(links), bool)
            edge[i] = True
            while edge.any():
                root[edge] = i
                edge = links[edge].any(axis=0) & (root < 0)
    return root


def compare(table: pa.Table) -> pa.Table:
    """Compares the texts within each group of ``pack``; a row gives a document's links and one neighbour."""
    table = table.combine_chunks().sort_by([(c, "ascending") for c in ("component", "block_a", "block_b", "node")])
    group = np.stack([table[c].to_numpy() for c in ("component", "block_a", "block_b")])
    node, block, copies = (table[c].to_numpy() for c in ("node", "block", "copies"))
    out: list[tuple[np.ndarray, ...]] = []
    bounds = np.flatnonzero(np.r_[True, (group[:, 1:] != group[:, :-1]).any(axis=0), True]) if len(node) else []
    for a, b in zip(bounds[:-1], bounds[1:]):
        rows = a + np.flatnonzero(np.r_[True, node[a + 1:b] != node[a:b - 1]])
        hashes, starts, _ = shingles(table["text"].take(pa.array(rows)).combine_chunks())
        text = np.repeat(np.arange(len(rows)), np.diff(starts))
        order = np.lexsort((hashes, text))
        hashes, text = hashes[order], text[order]
        once = np.r_[True, (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])]
        links = similar(hashes[once], text[once], len(rows))
        np.fill_diagonal(links, False)
        if group[1][a] != group[2][a]:
            links &= block[rows][:, None] != block[rows][None, :]
        out.append((node[rows], node[rows][reached(links)], links @ copies[rows]))
    columns = [np.concatenate(c).astype(np.int64) for c in zip(*out)] or [np.zeros(0, np.int64)] * 3
    return pa.table(dict(zip(("node", "near", "links"), columns)))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For each row of ``docs`` its class and the number of its links.

    ``class_id`` is the smallest id that is reachable over links, ``n_links`` the number of other
    rows with a similarity of ``THRESHOLD`` or more, copies included.  Texts without words, null
    among them, are linked to nothing and form classes of their own.  Rows may repeat and ids may
    be null; a class of null ids only has a null ``class_id``.  The row key of
    ``tables.keep_rows`` and ``first``, true for one row of each class, come with the result.
    """
    rows = written(signatures(docs, id_col, text_col).withColumn("node", F.monotonically_increasing_id()), "signatures")
    wordy = rows.filter(F.size("keys") > 0)
    texts = written(wordy.groupBy("words_a", "words_b").agg(F.min("node").alias("node"), F.count("*").alias("copies")), "distinct_word_texts")
    single = wordy.join(texts.select("node", "copies"), "node")
    groups = alike_groups(single)

    members = written(single.join(groups, "node").select("node", "component", "copies", "size", "_id", "_text"), "candidates")
    blocks = members.groupBy("component").agg(F.ceil(F.greatest(F.count("*") / BLOCK_ROWS, F.sum("size") / BLOCK_BYTES)).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("node"), F.greatest("blocks", F.lit(1))).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.greatest("blocks", F.lit(1)) - 1))
    tiles = (members.join(blocks, "component").withColumn("block", block).withColumn("other", other)
             .withColumn("block_a", F.least("block", "other")).withColumn("block_b", F.greatest("block", "other")))
    tiles = written(tiles.drop("blocks", "other"), "comparisons")
    packs = 1 + int((tiles.agg(F.sum("size")).first()[0] or 0) // BLOCK_BYTES)
    tiles = (tiles.withColumn("pack", F.pmod(F.xxhash64("component", "block_a", "block_b"), F.lit(packs)))
             .withColumnsRenamed({"_id": "tile_id", "_text": "tile_text"}).drop("size"))
    source = docs.select(*row_key(id_col, text_col), F.col(text_col).alias("text"))
    tiles = tiles.hint("merge")  # grows with the documents, so it is never sent to every task
    found = written(source.join(tiles, source["_id"].eqNullSafe(tiles["tile_id"]) & (source["_text"] == tiles["tile_text"]))
                    .select("pack", "component", "block_a", "block_b", "block", "node", "copies", "text")
                    .groupBy("pack").applyInArrow(compare, "node long, near long, links long"), "compared")

    classes = connected_components(found.select(F.col("node").alias("a"), F.col("near").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    texts = written(texts.join(links, "node", "left").join(classes, "node", "left")
                    .select("words_a", "words_b", "copies", F.coalesce("links", F.lit(0)).alias("links"),
                            F.coalesce("component", "node").alias("class")), "text_classes")
    placed = written(rows.join(texts, (F.size(rows["keys"]) > 0) & (rows["words_a"] == texts["words_a"]) & (rows["words_b"] == texts["words_b"]), "left")
                     .select("_id", "_text", "node", F.coalesce("class", "node").alias("class"),
                             F.coalesce(F.col("links") + F.col("copies") - 1, F.lit(0)).alias("n_links")), "placed_rows")
    names = placed.groupBy("class").agg(F.min("_id").alias("class_id"), F.min(F.struct(F.col("_id").isNull(), "_id", "node"))["node"].alias("first"))
    return (placed.join(written(names, "class_names"), "class")
            .select(F.col("_id").alias(id_col), "class_id", "n_links", (F.col("node") == F.col("first")).alias("first"), "_id", "_text"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the first document of each class, columns unchanged."""
    chosen = near_duplicates(docs, id_col, text_col).groupBy("_id", "_text").agg(F.max("first").alias("first"), F.count("*").alias("n"))
    return keep_one_each(docs, written(chosen.filter("first"), "kept_texts"), id_col, text_col)


def similarity_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class and links of every document of the ``documents`` table."""
    return near_duplicates(read_table(spark, base_dir, "documents")).select("doc_id", "class_id", "n_links")
