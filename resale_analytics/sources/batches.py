"""Tables that grow by batches, each written whole or not at all.

A batch goes into a folder of its own and is then noted in the table's list of commits.  Readers only
see noted folders, so what a stopped job left half-written never counts, and a batch that is written
again after its commit changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resale_analytics.session import folder_exists, fresh_output_dir

COMMITS = "batch_id bigint, attempt string"
#: Where a row comes from; tells copies of a page apart without their payloads.
PLACE = ["_file", "_row"]


def commits(spark: SparkSession, table_dir: str) -> DataFrame:
    """The attempt that counts for each batch."""
    folder = f"{table_dir}_commits"
    found = spark.read.schema(COMMITS).parquet(folder) if folder_exists(spark, folder) else spark.createDataFrame([], COMMITS)
    return found.groupBy("batch_id").agg(F.min("attempt").alias("attempt"))


def write_batch(df: DataFrame, table_dir: str, batch_id: int, partition_by: list[str] | None = None, format: str = "parquet") -> None:
    """Write one batch's rows exactly once."""
    spark = df.sparkSession
    if not commits(spark, table_dir).filter(F.col("batch_id") == batch_id).isEmpty():
        return
    attempt = f"try-{uuid.uuid4().hex}"
    writer = df.write.partitionBy(*partition_by) if partition_by else df.write
    writer.format(format).save(f"{table_dir}/batch_id={batch_id}/attempt={attempt}")
    spark.createDataFrame([(batch_id, attempt)], COMMITS).coalesce(1).write.mode("append").parquet(f"{table_dir}_commits")


def read_batches(spark: SparkSession, table_dir: str, schema: str, before: int | None = None, since: int = 0, format: str = "parquet") -> DataFrame:
    """Rows of a table's committed batches with their ``batch_id``, from ``since`` and before ``before``."""
    counted = commits(spark, table_dir).filter(F.col("batch_id") >= since)
    if before is not None:
        counted = counted.filter(F.col("batch_id") < before)
    schema = f"{schema}, {COMMITS}"
    if not folder_exists(spark, table_dir):
        return spark.createDataFrame([], schema).drop("attempt")
    rows = spark.read.schema(schema).format(format).load(table_dir).filter(F.col("batch_id") >= since)
    return rows.join(counted, ["batch_id", "attempt"], "left_semi").drop("attempt")


def last_batch(spark: SparkSession, table_dir: str, before: int | None = None) -> int | None:
    """Number of a table's last committed batch."""
    counted = commits(spark, table_dir)
    return (counted if before is None else counted.filter(F.col("batch_id") < before)).agg(F.max("batch_id")).first()[0]


def read_last_batch(spark: SparkSession, table_dir: str, schema: str, before: int | None = None) -> DataFrame:
    """Rows of a table's last committed batch, for tables that every batch writes whole."""
    last = last_batch(spark, table_dir, before)
    return read_batches(spark, table_dir, schema, before=0 if last is None else last + 1, since=last or 0).drop("batch_id")


def columns_of(df: DataFrame, *names: str) -> str:
    """Schema text of the named columns, or of all."""
    types = dict(df.dtypes)
    return ", ".join(f"`{c}` {types[c]}" for c in names or df.columns)


def with_places(rows: DataFrame) -> DataFrame:
    """Rows read from Parquet files, with the file and place that each comes from."""
    return rows.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))


def first_deliveries(batch: DataFrame, key: list[str], keys_dir: str, batch_id: int, table_dir: str | None = None) -> DataFrame:
    """Rows of ``batch`` whose ``key`` came neither in an earlier batch nor earlier in this one.

    ``batch`` comes from :func:`with_places`.  Only keys and places are shuffled.  The keys are kept in
    the batch table ``keys_dir``, where those of a batch that ``table_dir`` never got don't count; the
    few rows that repeat a page are written down, so that Spark knows how few they are, and left out.
    """
    spark = batch.sparkSession
    first = batch.groupBy(*key).agg(F.min(F.struct(*PLACE)).alias("_place")).select(*key, "_place.*")
    seen = read_batches(spark, keys_dir, columns_of(first), before=batch_id)
    if table_dir:
        seen = seen.join(commits(spark, table_dir), "batch_id", "left_semi")
    seen = seen.select(*[F.col(c).alias(f"_seen{i}") for i, c in enumerate(key)])
    new = first.join(seen, [F.col(c).eqNullSafe(F.col(f"_seen{i}")) for i, c in enumerate(key)], "left_anti")
    write_batch(new, keys_dir, batch_id)
    new = read_batches(spark, keys_dir, columns_of(first), before=batch_id + 1, since=batch_id)
    folder = fresh_output_dir(spark, "repeated_deliveries")
    batch.select(*PLACE).join(new.select(*PLACE), PLACE, "left_anti").write.parquet(folder)
    return batch.join(spark.read.schema(columns_of(batch, *PLACE)).parquet(folder), PLACE, "left_anti").drop(*PLACE)


def latest_per_key(df: DataFrame, key: list[str], order_col: str = "batch_id") -> DataFrame:
    """Rows of each key from the highest ``order_col`` that holds the key."""
    top = df.groupBy(*key).agg(F.max(order_col).alias("_top"))
    return df.join(top, key).filter(F.col(order_col) == F.col("_top")).drop("_top")
