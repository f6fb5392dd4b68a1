"""Shared pieces of the streaming jobs.

Landed tables are read as file streams.  A job keeps its output and its state in tables of batches
(``sources.batches``), so a micro-batch that was stopped or is replayed leaves each row once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from resale_analytics.sources.batches import with_places
from resale_analytics.sources.tables import allow_repeated_keys


def stream_table(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """File stream over a Parquet folder (or a single file), with the schema taken from the
    data at start and the place of each row.  File streams list folders, so a single file is
    watched through a glob on its name."""
    allow_repeated_keys(spark)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return with_places(reader.parquet(path if _is_folder(spark, path) else path + "*"))


def _is_folder(spark: SparkSession, path: str) -> bool:
    """Whether the files Spark finds under ``path`` lie inside it."""
    files = spark.read.parquet(path).inputFiles()
    return not files or not files[0].rstrip("/").endswith("/" + path.rstrip("/").rsplit("/", 1)[-1])


def run_available(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                  name: str | None = None) -> StreamingQuery:
    """Process everything landed so far, in micro-batches, and stop."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    return query
