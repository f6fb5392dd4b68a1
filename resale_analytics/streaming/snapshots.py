"""Streaming daily snapshots of search listings.

Each page is parsed once, into its listings' ids.  A batch then compares which run every date of its
brands shows before and after it: only dates that show another run, or a run that got new pages, are
written, each replacing its (brand, date) partition.  The files of all other dates stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resale_analytics.sources import snapshots
from resale_analytics.sources.batches import PLACE, columns_of, first_deliveries, read_batches, write_batch
from resale_analytics.streaming.common import run_available, stream_table

DATE = ["brand_id", "snapshot_date"]


def changed_dates(pages: DataFrame, batch_id: int) -> DataFrame:
    """``(brand_id, snapshot_date, run_id)`` of the snapshots that a batch changes.

    ``pages`` has the pages up to this batch.  A date whose only run moved to another one, because a
    late page was captured earlier, has no ``run_id`` any more.
    """
    new = pages.filter(F.col("batch_id") == batch_id).select("run_id", "brand_id").distinct()
    pages = pages.join(new.select("brand_id").distinct(), "brand_id", "left_semi")
    after = snapshots.shown_runs(pages)
    before = snapshots.shown_runs(pages.filter(F.col("batch_id") < batch_id)).withColumnRenamed("run_id", "_before")
    grown = new.select(F.col("run_id").alias("_grown"))
    return (after.join(before, DATE, "full").join(grown, F.col("run_id") == F.col("_grown"), "left")
            .filter(F.col("_grown").isNotNull() | ~F.col("run_id").eqNullSafe(F.col("_before"))).select(*DATE, "run_id"))


def run_daily_snapshots(spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None) -> dict[str, str]:
    """Keep one snapshot for each brand and day of the pages landed at ``source``."""
    paths = {name: f"{out_dir}/{name}" for name in ("page_keys", "page_items", "snapshots", "_checkpoint")}
    stream = stream_table(spark, source, max_files_per_trigger)
    columns = [F.coalesce(F.col(c).cast("string"), F.lit("\0")) for c in stream.columns if c not in PLACE]
    stream = stream.withColumn("_digest", F.sha2(F.concat_ws("\1", *columns), 256))  # pages are copies if all columns are equal
    schema = columns_of(snapshots.page_items(spark.createDataFrame([], stream.schema)))

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = first_deliveries(batch, ["_digest"], paths["page_keys"], batch_id)
        write_batch(snapshots.page_items(fresh), paths["page_items"], batch_id)
        pages = read_batches(spark, paths["page_items"], schema, before=batch_id + 1)
        items = pages.select(F.col("run_id").alias("_run"), "captured_at", F.inline("items"))
        # A date without listings gets one row without a position, which replaces what it held.
        rows = changed_dates(pages, batch_id).join(items, F.col("run_id") == F.col("_run"), "left").drop("_run")
        snapshots.write_dated(rows, paths["snapshots"])

    run_available(stream, handle, paths["_checkpoint"])
    return paths


def read_snapshots(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Listings of all current snapshots."""
    return (snapshots.read_partitioned(spark, paths["snapshots"]).filter(F.col("pos").isNotNull())
            .select("brand_id", "snapshot_date", "run_id", "captured_at", "pos", "item_id"))
