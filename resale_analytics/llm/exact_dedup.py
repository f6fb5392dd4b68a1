"""Exact de-duplication of documents by merging runs of text digests in rounds.

Every partition first reduces its rows to one run: per digest the smallest identifier and the
number of rows.  Runs are then merged in rounds.  In each round the runs whose numbers differ
only in the lowest bits meet, so the number of runs shrinks by a fixed factor until one is
left.  A digest held by a third of all rows enters each round once per run, never row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from resale_analytics.llm.tables import SPACE, keep_one_each, read_table, row_key, written

#: Runs at the start, as a power of two, and the bits that a round removes (8 runs become one).
RUN_BITS, ROUND_BITS = 9, 3


def normalised(text: Column) -> Column:
    """Text with every stretch of white space replaced by one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), f"{SPACE}+", " ")


def merge_runs(runs: DataFrame) -> DataFrame:
    """``(run, digest, n_chars, check, keep_id, group_size)`` merged to one row per distinct text.

    The length and a second, independent hash travel with the digest as part of the key, so an
    identifier is only ever passed on among rows that agree in all three.
    """
    key = ["text_sha256", "n_chars", "check"]
    for _ in range(0, RUN_BITS, ROUND_BITS):
        runs = (runs.withColumn("run", F.shiftright("run", ROUND_BITS)).groupBy("run", *key)
                .agg(F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")))
    return runs.drop("run")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For each document the one that stands for its text.

    Returns one row per input row: the id, ``keep_id`` (smallest id with the same normalised
    text), ``group_size``, ``kept``, ``text_sha256`` and the row key of ``tables.keep_rows``.
    Null texts count as empty.  Null ids never stand for others; a group of null ids only has a
    null ``keep_id`` and is kept.  Rows that repeat both id and text are one document and share
    one verdict.  An empty table gives no rows; other columns are ignored.
    """
    text = normalised(F.col(text_col))
    digests = written(docs.select(*row_key(id_col, text_col), F.sha2(text, 256).alias("text_sha256"),
                                  F.length(text).alias("n_chars"), F.xxhash64(text).alias("check"),
                                  F.pmod(F.spark_partition_id(), F.lit(1 << RUN_BITS)).alias("run")), "text_digests")
    first = (digests.groupBy("run", "text_sha256", "n_chars", "check")
             .agg(F.min("_id").alias("keep_id"), F.count("*").alias("group_size")))
    merged = written(merge_runs(first), "distinct_texts")
    return (digests.drop("run").join(merged, ["text_sha256", "n_chars", "check"])
            .select(F.col("_id").alias(id_col), "keep_id", "group_size",
                    F.col("_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256", "_id", "_text"))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row for each distinct normalised text, columns unchanged."""
    kept = exact_duplicates(docs, id_col, text_col).filter("kept")
    # Of several kept rows of one text (the same id more than once) one raw text is chosen.
    kept = written(kept.groupBy("text_sha256").agg(F.min(F.struct("_id", "_text")).alias("row"), F.count("*").alias("n"))
                   .select("row.*", "n"), "kept_texts")
    return keep_one_each(docs, kept, id_col, text_col)


def duplicate_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The verdict on every document of the ``documents`` table."""
    return exact_duplicates(read_table(spark, base_dir, "documents")).drop("_id", "_text")
