"""Streaming condition grading of product pages.

Pages are graded as they arrive; the grade table keeps, per URL, the grade of the latest
fetch.  Each batch writes its graded rows, then a new version of the current table merged
from the previous version and the batch, so an older fetch arriving late never replaces a
newer one and a replayed batch leaves the table as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resale_analytics.operators.grading import grade_pages
from resale_analytics.sources.batches import PLACE, read_batches, read_last_batch, write_batch
from resale_analytics.streaming.common import run_available, stream_table

GRADE_SCHEMA = "url string, fetched_at timestamp, condition string"


def merge_grades(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Latest fetch per URL; equal fetch times are copies of one page."""
    return (current.unionByName(incoming).groupBy("url")
            .agg(F.max_by(F.struct("fetched_at", "condition"), "fetched_at").alias("_g"))
            .select("url", F.col("_g")["fetched_at"].alias("fetched_at"), F.col("_g")["condition"].alias("condition")))


def run_condition_grading(spark: SparkSession, source: str, out_dir: str,
                          max_files_per_trigger: int | None = None) -> dict[str, str]:
    paths = {"log": f"{out_dir}/graded", "current": f"{out_dir}/current", "checkpoint": f"{out_dir}/_checkpoint"}
    pages = stream_table(spark, source, max_files_per_trigger).drop(*PLACE)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(grade_pages(batch), paths["log"], batch_id)
        graded = read_batches(spark, paths["log"], GRADE_SCHEMA, before=batch_id + 1, since=batch_id).drop("batch_id")
        before = read_last_batch(spark, paths["current"], GRADE_SCHEMA, before=batch_id)
        write_batch(merge_grades(before, graded), paths["current"], batch_id)

    run_available(pages, handle, paths["checkpoint"])
    return paths


def read_current_grades(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    return read_last_batch(spark, paths["current"], GRADE_SCHEMA)
