"""Quality by perplexity: how surprising a document is to a model of trusted text.

The model is an interpolated Kneser-Ney model of bytes with three discounts per context length.
It learns from all trusted text that is not set aside and grows with it, so it is never held whole:
each pack of documents lists its distinct grams, slices of the model join the lists by the middle
of the gram and answer them, and each pack is then scored by itself.  A document is rejected when
its perplexity lies outside what trusted documents of its language show.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from resale_analytics.llm.byte_grams import ORDER, KeyTable, grams, suffix
from resale_analytics.llm.tables import keep_rows, read_table, row_key, setting, written
from resale_analytics.llm.text_arrays import text_bytes

#: Text in a pack, and the rows of it that are scored at once.
PACK_BYTES, PIECE_ROWS = 32 << 20, 500
#: Share of each language's trusted documents that the model never learns from, so that they can set the limits.
SET_ASIDE = 0.25
#: Share of trusted documents below the lower and below the upper limit, and the room beyond both.
LOWER_QUANTILE, UPPER_QUANTILE, ROOM = 0.005, 0.995, 1.05
#: Trusted documents set aside that a language needs for limits of its own; fewer than that leave more room.
MIN_TRUSTED = 100
SYMBOLS = 255
#: Makes Spark remove shuffled data as soon as a write has ended.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Counts = tuple[np.ndarray, np.ndarray]


def summed(parts: Iterable[Counts]) -> Counts:
    """Distinct keys in order and their summed counts."""
    def merge(some: list[Counts]) -> Counts:
        keys, at = np.unique(np.concatenate([k for k, _ in some]), return_inverse=True)
        return keys, np.bincount(at, np.concatenate([n for _, n in some]), len(keys)).astype(np.int64)

    found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
    for part in parts:
        found.append(part)
        if len(found) > 16:
            found = [merge(found)]
    return merge(found)


def closed(numbers: np.ndarray) -> bytes:
    """Numbers in few bytes: those of equal weight lie together."""
    return pa.compress(numbers.view(np.uint8).reshape(len(numbers), -1).T.tobytes(), "zstd", asbytes=True)


def opened(value: bytes, size: int, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(value, size * width, "zstd"), np.uint8).reshape(width, size)
    return np.ascontiguousarray(planes.T).view(kind).reshape(size)


def shortened(keys: np.ndarray, n_bytes: int) -> Counts:
    """The last bytes of the grams, with the number of different bytes before them."""
    return np.unique(suffix(keys, n_bytes), return_counts=True)


def small_counts(counts: np.ndarray) -> np.ndarray:
    """How many counts are 1, 2, 3 and 4."""
    return np.bincount(np.minimum(counts, 5), minlength=6)[1:5]


def discounts(small: np.ndarray) -> np.ndarray:
    """What counts of 0, 1, 2 and more give up, from how often small counts occur."""
    n = small.astype(float)
    if not n.all():
        return np.array([0, 0.5, 0.75, 0.75])
    share = n[0] / (n[0] + 2 * n[1])
    return np.r_[0, np.clip([k - (k + 1) * share * n[k] / n[k - 1] for k in (1, 2, 3)], 0.1, [0.95, 1.95, 2.95])]


class KneserNey:
    """log2 probabilities of seen grams, and of leaving a context, for every context length."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, small: dict[int, np.ndarray] | None = None, pairs: Counts | None = None):
        """A slice of a larger model has all grams around some pairs of middle bytes.  It needs what the
        whole model has of ``small_counts`` by context length, and of pairs of bytes."""
        levels = []
        for k in range(ORDER, -1, -1):
            if k == 1 and pairs:
                keys, counts = pairs
            elif k < ORDER:  # shorter grams count the different bytes before them
                keys, counts = shortened(keys, k + 1)
            few = small[k] if small and k in small else small_counts(counts)
            context, at = np.unique(keys >> np.uint64(8), return_inverse=True)
            total, off = np.bincount(at, counts), discounts(few)[np.minimum(counts, 3)]
            levels.append((keys, (counts - off) / total[at], context, np.bincount(at, off) / total, at))
        below: tuple[np.ndarray, np.ndarray] | None = None
        self.levels = []
        for k, (keys, own, context, left, at) in enumerate(reversed(levels)):
            shorter = 1 / SYMBOLS if below is None else below[1][np.searchsorted(below[0], suffix(keys, k))]
            below = keys, own + left[at] * shorter
            self.levels.append((KeyTable(keys), np.log2(below[1]), KeyTable(context), np.log2(left)))

    def bits(self, wanted: np.ndarray) -> np.ndarray:
        """Bits that each gram's last byte takes after the others."""
        out, rest = np.zeros(len(wanted)), np.arange(len(wanted))
        for k in range(ORDER, -1, -1):
            seen, chance, contexts, left = self.levels[k]
            keys = suffix(wanted[rest], k + 1)
            at = seen.find(keys)
            out[rest[at >= 0]] -= chance[at[at >= 0]]
            rest, keys = rest[at < 0], keys[at < 0]
            at = contexts.find(keys >> np.uint64(8))
            out[rest[at >= 0]] -= left[at[at >= 0]]
        out[rest] += np.log2(SYMBOLS)
        return out


def slice_of(keys: np.ndarray, slices: int) -> np.ndarray:
    """The model's slice for each gram.  Grams with equal middle bytes share it, and so all that follow a context."""
    middle = (keys >> np.uint64(8)) & np.uint64(0xFFFF)
    return (((middle * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(40)) % np.uint64(slices)).astype(np.int64)


def by_slice(keys: np.ndarray, slices: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order of the grams by slice, the slices that they have, and where each slice starts."""
    own = slice_of(keys, slices)
    order = np.argsort(own, kind="stable")
    return order, *np.unique(own[order], return_index=True)


def in_packs(docs: DataFrame, pack: Column, id_col: str, text_col: str, lang_col: str) -> DataFrame:
    """``(pack, body)``: compressed groups of rows with their key, language and text."""
    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packs = batch.column(0).to_numpy()
            order = np.argsort(packs, kind="stable")
            found, starts = np.unique(packs[order], return_index=True)
            for number, rows in zip(found, np.split(order, starts[1:])):
                with pa.BufferOutputStream() as out:
                    with pa.ipc.new_stream(out, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
                        stream.write_batch(batch.take(pa.array(rows)))
                    yield pa.RecordBatch.from_arrays([pa.array([number], pa.int64()), pa.array([out.getvalue().to_pybytes()])], names=["pack", "body"])

    key, text = row_key(id_col, text_col)
    return (docs.select(pack.alias("pack"), key.cast("long").alias("_id"), text, F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
            .mapInArrow(close, "pack long, body binary"))


def rows_of(packed: pa.Table) -> Iterator[pa.RecordBatch]:
    for body in packed["body"]:
        batch = pa.ipc.open_stream(body.as_buffer()).read_next_batch()
        yield from (batch.slice(i, PIECE_ROWS) for i in range(0, batch.num_rows, PIECE_ROWS))


def perplexities(docs: DataFrame, learned: DataFrame, id_col: str, text_col: str, lang_col: str) -> DataFrame:
    """Row key, language and perplexity per byte of every row, for a model of the rows whose id is in ``learned``."""
    spark = docs.sparkSession
    slices = int(spark.conf.get("spark.sql.shuffle.partitions"))
    packs = 1 + int((docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0) // PACK_BYTES)
    pack_of = lambda *by: F.pmod(F.xxhash64(*by), F.lit(packs))  # a null text leaves the hash of the id as it is
    own_id = F.col(id_col).cast("long")
    packed = in_packs(docs, pack_of(own_id, F.when(own_id.isNull(), F.col(text_col))), id_col, text_col, lang_col)

    def list_grams(texts: pa.Table, ids: pa.Table) -> pa.Table:
        def counts() -> Iterator[Counts]:
            for rows in rows_of(texts):
                found, starts = grams(*text_bytes(rows["text"]), lower=False)
                train = np.repeat(pc.is_in(rows["_id"], ids["id"].combine_chunks()).to_numpy(zero_copy_only=False), np.diff(starts))
                yield np.unique(found[train], return_counts=True)
                others = np.unique(found[~train])
                yield others, np.zeros(len(others), np.int64)

        keys, n = summed(counts())
        order, found, starts = by_slice(keys, slices)
        lists = [(keys[at], n[at]) for at in np.split(order, starts[1:])]
        return pa.table({"pack": pa.array(np.full(len(found), texts["pack"][0].as_py())), "slice": found, "size": pa.array([len(k) for k, _ in lists], pa.int64()),
                         "grams": pa.array([closed(np.diff(k, prepend=np.uint64(0))) for k, _ in lists], pa.binary()),
                         "counts": pa.array([closed(c) for _, c in lists], pa.binary())})

    def lists_of(table: pa.Table) -> Iterator[Counts]:
        for size, keys, n in zip(*(table[c].to_pylist() for c in ("size", "grams", "counts"))):
            yield np.cumsum(opened(keys, size, np.uint64)), opened(n, size, np.int64)

    def count_small(table: pa.Table) -> pa.Table:
        keys, n = summed(lists_of(table))
        keys, n, out = keys[n > 0], n[n > 0], []
        for k in range(ORDER, 0, -1):
            if k < ORDER:
                keys, n = shortened(keys, k + 1)
            out.append((np.full(4, k), np.arange(1, 5), small_counts(n)) if k > 1 else (np.full(len(keys), k), keys.astype(np.int64), n))
        return pa.table(dict(zip(("length", "key", "n"), map(np.concatenate, zip(*out)))))

    ids = learned.select(F.col("id").cast("long").alias("id")).withColumn("own_pack", pack_of("id"))
    with setting(spark, CLEANUP, "true"):  # the texts cross the network again later, and need not lie on disk twice
        lists = written(packed.groupBy("pack").cogroup(ids.groupBy("own_pack"))
                        .applyInArrow(list_grams, "pack long, slice long, size long, grams binary, counts binary"), "gram_lists")
    shared = (lists.groupBy("slice").applyInArrow(count_small, "length long, key long, n long")
              .groupBy("length", "key").agg(F.sum("n").alias("n")).orderBy("length", "key").toArrow())  # at most 65,536 pairs of bytes
    length, key, n = (shared[c].to_numpy() for c in ("length", "key", "n"))
    small = {k: n[length == k] if (length == k).any() else np.zeros(4) for k in range(2, ORDER + 1)}
    pairs = key[length == 1].astype(np.uint64), n[length == 1]

    def answer(table: pa.Table) -> pa.Table:
        keys, n = summed(lists_of(table))
        bits = KneserNey(keys[n > 0], n[n > 0], small, pairs).bits(keys)
        return pa.table({"pack": table["pack"], "slice": table["slice"], "size": table["size"],
                         "bits": pa.array([closed(bits[np.searchsorted(keys, k)]) for k, _ in lists_of(table)], pa.binary())})

    def measure(texts: pa.Table, answers: pa.Table) -> pa.Table:
        gram_parts = (np.unique(grams(*text_bytes(rows["text"]), lower=False)[0]) for rows in rows_of(texts))
        keys = summed((k, np.zeros(len(k), np.int64)) for k in gram_parts)[0]
        answers = answers.sort_by("slice")
        bits = np.empty(len(keys))
        bits[by_slice(keys, slices)[0]] = np.concatenate([opened(b, size, np.float64) for b, size in zip(answers["bits"].to_pylist(), answers["size"].to_pylist())])
        table, out = KeyTable(keys), []
        for rows in rows_of(texts):
            found, starts = grams(*text_bytes(rows["text"]), lower=False)
            mean = np.add.reduceat(bits[table.find(found)], starts[:-1]) / np.diff(starts)
            out.append(pa.table({"_id": rows["_id"], "_text": rows["_text"], "lang": rows["lang"], "perplexity": 2 ** mean}))
        return pa.concat_tables(out)

    answers = lists.groupBy("slice").applyInArrow(answer, "pack long, slice long, size long, bits binary")
    return (packed.groupBy("pack").cogroup(answers.groupBy("pack"))
            .applyInArrow(measure, "_id long, _text long, lang string, perplexity double"))


def judge(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Perplexity, limits and verdict for each row of ``docs``; ``trusted`` lists ids in ``doc_id``.

    The model learns from all trusted documents but the share ``SET_ASIDE`` of every language, chosen
    by a hash of their id.  The upper limit comes from those it did not learn from.  Text that it
    learned from reads as more predictable and is still good, so
    the lower limit comes from all trusted documents.  A language with few of them, null included,
    gets the limits of all.  Null and empty texts are rejected.  Without trusted documents there are
    no limits, and all other rows are kept.  Repeated rows get equal verdicts.
    """
    wanted = trusted.select(F.col("doc_id").alias("trusted_id")).distinct()
    facts = docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"))
    trusted = written(facts.join(wanted, F.col("id") == F.col("trusted_id")).groupBy("trusted_id").agg(F.min("lang").alias("lang"))
                      .withColumn("place", F.shiftright(F.xxhash64("trusted_id"), 11)), "trusted_ids")  # 53 bits: exact as a double
    last = trusted.groupBy(F.col("lang").alias("of")).agg(F.percentile_approx("place", 1 - SET_ASIDE, 10_000).alias("last"))
    marked = written(trusted.join(F.broadcast(last), trusted["lang"].eqNullSafe(last["of"])).select("trusted_id", (F.col("place") <= F.col("last")).alias("learned")), "model_ids")
    rows = written(perplexities(docs, marked.filter("learned").select(F.col("trusted_id").alias("id")), id_col, text_col, lang_col), "perplexities")

    known = rows.join(marked, rows["_id"] == marked["trusted_id"])
    unseen = F.when(~F.col("learned"), F.col("perplexity"))
    room = F.pow(F.lit(ROOM), 1 + MIN_TRUSTED / F.greatest(F.count(unseen), F.lit(1)))
    lowest, highest, highest_unseen = (F.percentile_approx(c, q, 10_000) for c, q in (
        (F.col("perplexity"), LOWER_QUANTILE), (F.col("perplexity"), UPPER_QUANTILE), (unseen, UPPER_QUANTILE)))
    ends = [F.count(unseen).alias("n"), (lowest / room).alias("low"), (F.coalesce(highest_unseen, highest) * room).alias("high")]
    by_lang = written(known.groupBy("lang").agg(*ends).filter(F.col("n") >= MIN_TRUSTED)
                      .select(F.col("lang").alias("of"), "low", "high"), "language_limits")
    overall = known.agg(*ends).first()
    low, high = (F.coalesce(F.col(c), F.lit(overall[c]).cast("double")) for c in ("low", "high"))
    usual = F.coalesce(F.col("perplexity").between(F.col("min_perplexity"), F.col("max_perplexity")), F.lit(True))
    empty = F.xxhash64(F.lit(""), F.lit(False)), F.xxhash64(F.lit(""), F.lit(True))
    return (rows.join(by_lang, rows["lang"].eqNullSafe(by_lang["of"]), "left")
            .withColumns({"min_perplexity": low, "max_perplexity": high})
            .withColumn("kept", usual & ~F.col("_text").isin(*empty)).drop("of", "low", "high"))


def keep_trusted(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``docs`` without the rows that read unlike trusted text, columns unchanged."""
    return keep_rows(docs, judge(docs, trusted, id_col, text_col, lang_col).filter("kept"), id_col, text_col)


def perplexity_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdict on every document, from those that ``labels`` marks as good and not toxic."""
    trusted = read_table(spark, base_dir, "labels").filter("quality = 1 and toxic = 0")
    return judge(read_table(spark, base_dir, "documents"), trusted).select(F.col("_id").alias("doc_id"), "lang", "perplexity", "min_perplexity", "max_perplexity", "kept")
