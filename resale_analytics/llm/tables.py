"""Shared steps of the corpus jobs: reading tables, written intermediates, keeping chosen rows."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from resale_analytics.session import fresh_output_dir

#: One character between words; the same six characters everywhere in this package.
SPACE = r"[\x20\x09-\x0D]"
#: One word.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """The session has this setting inside the block, and its own again afterwards."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


def written(df: DataFrame, job: str, **options: str | int) -> DataFrame:
    """``df`` written to a new shared folder, with these options of the writer, and read back.

    Later steps start from the files, so a lost executor costs no recomputation, values that
    depend on the partitioning stay as they are, and joins see the true size of the table.
    """
    spark = df.sparkSession
    folder = fresh_output_dir(spark, job)
    df.write.options(compression="zstd", **options).parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def row_key(id_col: str, text_col: str) -> list[Column]:
    """Identifies a row by its id and text, nulls included."""
    return [F.col(id_col).alias("_id"), F.xxhash64(F.coalesce(F.col(text_col), F.lit("")), F.col(text_col).isNull()).alias("_text")]


def keep_rows(docs: DataFrame, kept: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows of ``docs`` whose ``row_key`` is in ``kept(_id, _text)``; columns and repeats stay as they are."""
    _, text = row_key(id_col, text_col)
    chosen = kept.select(F.col("_id").alias("_kept_id"), F.col("_text").alias("_kept_text"))
    return docs.join(chosen, docs[id_col].eqNullSafe(F.col("_kept_id")) & (text == F.col("_kept_text")), "left_semi")


def keep_one_each(docs: DataFrame, kept: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Like ``keep_rows``, but a row that is there ``n`` times (a column of ``kept``) stays once."""
    single, repeated = (keep_rows(docs, kept.filter(c), id_col, text_col) for c in ("n = 1", "n > 1"))
    return single.unionByName(repeated.dropDuplicates([id_col, text_col]))
