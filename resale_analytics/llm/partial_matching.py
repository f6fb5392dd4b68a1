"""Log probability of documents by prediction by partial matching over bytes.

The training documents fill a trie of byte contexts.  A byte is predicted from the longest known
context; if it never followed there, an escape leads to the next shorter one, where the bytes
ruled out before no longer count.  Each byte gives up half a count per distinct follower to the
escape.  The trie grows with the corpus, so it is never held whole: each
pack of documents lists its distinct contexts and words, joins their probabilities and counts, and
is then scored by itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from resale_analytics.llm.byte_grams import KeyTable, ORDER, grams, suffix
from resale_analytics.llm.tables import read_table, setting, written
from resale_analytics.llm.text_arrays import LOWER, find_words, text_bytes, word_hashes

#: Text in a pack, in the pieces it is stored in, and in the parts of a piece that are split into words and grams at
#: once: that needs many times the memory of the text.
PACK_BYTES, PIECE_BYTES, PART_BYTES = 32 << 20, 2 << 20, 256 << 10
DOCUMENT, WORD, GRAM = 0, 1, 2
#: Stands for the end of a document among the words.
END_WORD = 0
#: Byte values that can follow a context: all of UTF-8's and the end.
SYMBOLS = 255
ROWS = "pack long, kind int, key long, n long, body binary"


def pieces(ids: pa.Array, texts: pa.Array, flags: pa.Array, n_bytes: int) -> Iterator[tuple[pa.Array, pa.Array, pa.Array]]:
    """The rows in groups of about ``n_bytes`` of text."""
    ends = text_bytes(texts)[1]
    cuts = np.unique(np.searchsorted(ends, np.arange(0, ends[-1] + n_bytes, n_bytes)).clip(0, len(ids)))
    cuts = np.unique(np.r_[0, cuts, len(ids)])
    for a, b in zip(cuts[:-1], cuts[1:]):
        yield ids.slice(a, b - a), texts.slice(a, b - a), flags.slice(a, b - a)


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the lower-case words with an end after each text, their starts, and the same for the grams."""
    data, offsets = text_bytes(texts)
    data = LOWER[data]
    words = find_words(data, offsets)
    starts = words.firsts + np.arange(len(words.firsts))
    hashes = np.full(starts[-1], END_WORD, np.uint64)
    own = np.ones(len(hashes), bool)
    own[starts[1:] - 1] = False
    hashes[own] = word_hashes(data, words)
    return hashes, starts, *grams(data, offsets, lower=False)


def closed(ids: pa.Array, texts: pa.Array, held_out: pa.Array) -> bytes:
    """Rows as one compressed value."""
    rows = pa.RecordBatch.from_arrays([ids, texts, held_out], names=["id", "text", "held_out"])
    with pa.BufferOutputStream() as out:
        with pa.ipc.new_stream(out, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
            stream.write_batch(rows)
        return out.getvalue().to_pybytes()


def merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys and their summed counts."""
    keys, n = (np.concatenate(column) for column in zip(*parts))
    order = np.argsort(keys)
    keys = keys[order]
    firsts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][:len(keys)])
    return keys[firsts], np.add.reduceat(n[order], firsts) if len(firsts) else n


def packed(docs: DataFrame) -> DataFrame:
    """Per pack its documents, in compressed pieces, and its distinct words and grams with their counts
    in the training documents."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, size, found = TaskContext.get().partitionId() << 32, 0, {WORD: [], GRAM: []}

        def rows(kind: int, keys: np.ndarray, n: np.ndarray) -> Iterator[pa.RecordBatch]:
            for a in range(0, len(keys), 100_000):
                k = keys[a:a + 100_000]
                yield row_batch(kind, k.view(np.int64), n[a:a + 100_000], pa.nulls(len(k), pa.binary()))

        def row_batch(kind: int, keys: np.ndarray, n: np.ndarray, body: pa.Array) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), number)), pa.array(np.full(len(keys), kind, np.int32)),
                                               pa.array(keys), pa.array(n), body], names=["pack", "kind", "key", "n", "body"])

        def count(texts: pa.Array, train: np.ndarray) -> int:
            words, word_starts, contexts, gram_starts = tokens(texts)
            for kind, values, starts in ((WORD, words, word_starts), (GRAM, contexts, gram_starts)):
                use = np.repeat(train, np.diff(starts))
                keys, n = np.unique(values[use], return_counts=True)
                others = np.unique(values[~use])
                found[kind] += [(keys, n), (others, np.zeros(len(others), np.int64))]
                if len(found[kind]) >= 16:
                    found[kind] = [merged(found[kind])]
            return len(contexts)

        def flush() -> Iterator[pa.RecordBatch]:
            for kind, parts in found.items():
                if parts:
                    yield from rows(kind, *merged(parts))

        for batch in batches:
            for piece in pieces(*batch.columns, PIECE_BYTES):
                for _, texts, held_out in pieces(*piece, PART_BYTES):
                    size += count(texts, ~held_out.to_numpy(zero_copy_only=False))
                yield row_batch(DOCUMENT, np.zeros(1, np.int64), np.array([len(piece[0])]), pa.array([closed(*piece)], pa.binary()))
                if size >= PACK_BYTES:
                    yield from flush()
                    number, size, found = number + 1, 0, {WORD: [], GRAM: []}
        yield from flush()

    return docs.mapInArrow(pack, ROWS)


def totals_by(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in order, their sums, and how many rows each has."""
    found, at, rows = np.unique(keys, return_inverse=True, return_counts=True)
    return found, np.bincount(at, n, len(found)), rows


def looked_up(keys: np.ndarray, table: tuple[np.ndarray, ...], column: int) -> np.ndarray:
    """Values of sorted ``table[0]`` for the keys, 0 where there is none."""
    if not len(table[0]):
        return np.zeros(len(keys))
    at = np.minimum(np.searchsorted(table[0], keys), len(table[0]) - 1)
    return np.where(table[0][at] == keys, table[column][at], 0)


def code_lengths(keys: np.ndarray, n: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """log10 probability of each gram's last byte after the others.

    ``keys`` holds all grams that share a two-byte context with any of them, ``n`` their training
    counts, and ``pairs[a, b]`` how often byte b follows byte a anywhere.
    """
    seen = {k: totals_by(suffix(keys[n > 0], k + 1), n[n > 0]) for k in range(2, ORDER + 1)}
    first = np.flatnonzero(pairs.reshape(-1))
    seen[1] = (first.astype(np.uint64), pairs.reshape(-1)[first], np.ones(len(first), np.int64))
    symbols = np.flatnonzero(pairs.sum(axis=0))
    seen[0] = (symbols.astype(np.uint64), pairs.sum(axis=0)[symbols], np.ones(len(symbols), np.int64))
    score, open_ = np.zeros(len(keys)), np.ones(len(keys), bool)
    ruled_out, kinds_out = np.zeros(len(keys)), np.zeros(len(keys))
    for k in range(ORDER, -1, -1):
        table = seen[k]
        contexts = totals_by(table[0] >> np.uint64(8), table[1])
        context = suffix(keys, k + 1) >> np.uint64(8)
        total = looked_up(context, contexts, 1) - ruled_out
        kinds_all = looked_up(context, contexts, 2)
        kinds = kinds_all - kinds_out
        count = looked_up(suffix(keys, k + 1), table, 1)
        known = total > 0
        hit, escape = open_ & (count > 0), open_ & (count == 0) & known
        score[hit] += np.log10((2 * count[hit] - 1) / (2 * total[hit]))
        score[escape] += np.log10(kinds[escape] / (2 * total[escape]))
        open_ &= count == 0
        if k:
            # What the bytes seen here add up to in the next shorter context.
            shorter = looked_up(suffix(table[0], k), seen[k - 1], 1)
            out = totals_by(table[0] >> np.uint64(8), shorter)
            ruled_out, kinds_out = looked_up(context, out, 1), kinds_all
    score[open_] -= np.log10(SYMBOLS - len(symbols))
    return score


def score_documents(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Scores of all rows, from what the rows without ``held_out`` teach.

    ``score`` is the log10 probability of the text with A to Z in lower case, its end included.
    ``base_score`` is that of its words and end from their counts alone.  Null and empty texts
    consist of an end.  Rows may repeat and ids may be null; with nothing to learn from, all
    bytes are equally likely.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    # Fewer, larger packs list common words and grams less often.
    packs = 1 + int((docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PACK_BYTES)
    with setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(2 * PIECE_BYTES)):
        rows = written(packed(docs.coalesce(packs)), "packed_documents")
    keys = rows.filter(F.col("kind") != DOCUMENT).select("pack", "kind", "key", "n")
    totals = written(keys.groupBy("kind", "key").agg(F.sum("n").alias("n")), "key_totals")
    size = totals.filter((F.col("kind") == WORD) & (F.col("n") > 0)).agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    n_tokens, n_distinct = int(size[0]), int(size[1])
    pairs = np.zeros((256, 256))  # at most 65,536 rows
    for a, b, n in (totals.filter(f"kind = {GRAM} and n > 0").groupBy(F.expr("(key >> 8) & 255"), F.expr("key & 255")).agg(F.sum("n")).collect()):
        pairs[a, b] = n

    def lengths(table: pa.Table) -> pa.Table:
        found = code_lengths(table["key"].to_numpy().astype(np.uint64), table["n"].to_numpy(), pairs)
        return pa.table({"kind": pa.array(np.full(len(found), GRAM, np.int32)), "key": table["key"], "value": found.astype(np.float32)})

    slices = int(spark.conf.get("spark.sql.shuffle.partitions"))
    values = (totals.filter(f"kind = {GRAM}").withColumn("slice", F.pmod(F.xxhash64(F.expr("(key >> 8) & 65535")), F.lit(slices)))
              .groupBy("slice").applyInArrow(lengths, "kind int, key long, value float")
              .union(totals.filter(f"kind = {WORD}").select("kind", "key", F.col("n").cast("float"))))

    def score(texts: pa.Table, known: pa.Table) -> pa.Table:
        kind, key, value = (known[c].to_numpy() for c in ("kind", "key", "value"))
        word, gram = ((KeyTable(key[kind == k].view(np.uint64)), value[kind == k]) for k in (WORD, GRAM))
        out = []
        for body in texts["body"]:
            for ids, text, held in pieces(*pa.ipc.open_stream(body.as_buffer()).read_next_batch().columns, PART_BYTES):
                words, word_starts, contexts, gram_starts = tokens(text)
                counts = word[1][word[0].find(words)]
                out.append(pa.table({
                    "doc_id": ids, "held_out": held, "n_tokens": np.diff(word_starts),
                    "n_known": np.add.reduceat((counts > 0).astype(np.int64), word_starts[:-1]), "train_tokens": np.full(len(ids), n_tokens),
                    "base_score": np.add.reduceat(np.log10((counts.astype(float) + 1) / (n_tokens + n_distinct + 1)), word_starts[:-1]),
                    "score": np.add.reduceat(gram[1][gram[0].find(contexts)].astype(float), gram_starts[:-1])}))
        return pa.concat_tables(out)

    looked = keys.drop("n").join(values, ["kind", "key"]).select("pack", "kind", "key", "value")
    return (rows.filter(F.col("kind") == DOCUMENT).selectExpr("pack as own_pack", "body").groupBy("own_pack").cogroup(looked.groupBy("pack"))
            .applyInArrow(score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"))


def language_model_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores every document; one in seven, by the checksum of its id, is held out from training."""
    fold = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 7
    return score_documents(read_table(spark, base_dir, "documents"), fold == 2)
