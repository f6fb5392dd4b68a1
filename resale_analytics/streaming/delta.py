"""Streaming delta collection of catalog runs.

Runs can land in any order and across micro-batches, yet the cursor cut depends on the order of the
runs of a (brand, category).  Each page is parsed once, into compact page facts.  Beside them the job
keeps the cursor after every run, so a batch takes up each (brand, category) at the first run that it
changes, starting from the cursor before it.  Recomputed runs are written as a new version; the
current result of a run is its latest one.  Listings are written before the cursors they imply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resale_analytics.operators import incremental
from resale_analytics.plans.catalog_jobs import delta_listing_rows
from resale_analytics.session import checkpoint_frame
from resale_analytics.sources.batches import columns_of, first_deliveries, latest_per_key, read_batches, write_batch
from resale_analytics.streaming.common import run_available, stream_table

PAIR = incremental.PAIR
LISTINGS = ("run_id bigint, brand_id bigint, category_id bigint, page_seq bigint, pos int, item_id bigint, title string, "
            "category_name string")
#: The cursor after each run, and the first batch that brought a page of it.
CURSORS = ("run_id bigint, brand_id bigint, category_id bigint, started_at timestamp, last_seen_item_id bigint, "
           "updated_at timestamp, since bigint")
ORDER = ["started_at", "run_id"]


def changed_runs(arrived: DataFrame, known: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame]:
    """Runs to compute again, and the cursors before the first of each (brand, category).

    ``arrived`` has the runs with new pages.  A late page can move a run forward, so both its old
    and its new place count.
    """
    before = known.select(F.col("run_id").alias("_run"), F.col("started_at").alias("_was"))
    placed = (arrived.join(before, F.col("run_id") == F.col("_run"), "left")
              .select(*PAIR, "run_id", F.least("started_at", "_was").alias("started_at")))
    known = known.join(placed.groupBy(*PAIR).agg(F.min(F.struct(*ORDER)).alias("_from")), PAIR)
    later = known.filter(F.struct(*ORDER) >= F.col("_from")).select("run_id", "since")
    runs = later.unionByName(arrived.select("run_id", F.lit(batch_id).cast("bigint").alias("since"))).groupBy("run_id").agg(F.min("since").alias("since"))
    cursor = F.max_by(F.struct("last_seen_item_id", "updated_at"), F.struct(*ORDER))
    return runs, known.filter(F.struct(*ORDER) < F.col("_from")).groupBy(*PAIR).agg(cursor.alias("_c")).select(*PAIR, "_c.*")


def run_catalog_delta(spark: SparkSession, source: str, cursors: DataFrame, taxonomy: DataFrame, out_dir: str,
                      max_files_per_trigger: int | None = None) -> dict[str, str]:
    """Collect what is new in the runs landed at ``source``, from the stored ``cursors`` on."""
    paths = {name: f"{out_dir}/{name}" for name in ("page_keys", "page_facts", "listings", "cursors", "_checkpoint")}
    pages = stream_table(spark, source, max_files_per_trigger)
    facts_schema = columns_of(incremental.page_facts(spark.createDataFrame([], pages.schema)))
    stored = incremental.initial_cursors(cursors)

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = first_deliveries(batch, incremental.PAGE_KEY, paths["page_keys"], batch_id)
        write_batch(incremental.page_facts(fresh, dedupe=False), paths["page_facts"], batch_id)
        new = read_batches(spark, paths["page_facts"], facts_schema, before=batch_id + 1, since=batch_id)
        arrived = new.groupBy("run_id", *PAIR).agg(F.min("captured_at").alias("started_at"))
        known = latest_per_key(read_batches(spark, paths["cursors"], CURSORS, before=batch_id), ["run_id"])
        runs, before = changed_runs(arrived, known, batch_id)
        runs = checkpoint_frame(spark, runs)
        since = runs.agg(F.min("since")).first()[0]
        if since is None:  # only repeated pages
            return
        start = before.unionByName(stored.join(before.select(*PAIR), PAIR, "left_anti"))
        facts = (read_batches(spark, paths["page_facts"], facts_schema, before=batch_id + 1, since=since).drop("batch_id")
                 .join(runs, "run_id", "left_semi"))
        result = incremental.delta_collection(None, start, facts, materialize=lambda df: checkpoint_frame(spark, df))
        rows = delta_listing_rows(result["items"], taxonomy)
        # A row without a position for each run: a run that keeps nothing still replaces its older rows.
        empty = [F.lit(None).cast(t).alias(c) for c, t in rows.dtypes if c != "run_id"]
        write_batch(rows.unionByName(runs.select("run_id", *empty)), paths["listings"], batch_id)
        after = result["runs"].join(runs, "run_id").select("run_id", *PAIR, "started_at", F.col("new_cursor").alias("last_seen_item_id"),
                                                           F.col("new_cursor_at").alias("updated_at"), "since")
        write_batch(after, paths["cursors"], batch_id)

    run_available(pages, handle, paths["_checkpoint"])
    return paths


def current_listings(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Kept listings of every run."""
    rows = latest_per_key(read_batches(spark, paths["listings"], LISTINGS), ["run_id"])
    return rows.filter(F.col("pos").isNotNull()).drop("batch_id")


def current_cursors(spark: SparkSession, paths: dict[str, str], cursors: DataFrame) -> DataFrame:
    """Cursor of every (brand, category) after its last run; those without runs keep their stored one."""
    runs = latest_per_key(read_batches(spark, paths["cursors"], CURSORS), ["run_id"])
    last = runs.groupBy(*PAIR).agg(F.max_by(F.struct("last_seen_item_id", "updated_at"), F.struct(*ORDER)).alias("_c")).select(*PAIR, "_c.*")
    return last.unionByName(incremental.initial_cursors(cursors).join(last.select(*PAIR), PAIR, "left_anti"))
