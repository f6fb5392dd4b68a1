"""Listings followed over time: from first to last sighting, and from sweep to sweep."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from resale_analytics.functions import json_values as J
from resale_analytics.operators.catalog import catalog_listings
from resale_analytics.operators.search import PAGE_SIZE, PATH_COLUMNS, item_key, search_listings, usable_search_pages

DAY_MICROS = 86_400_000_000
PAIR = ["brand_id", "category_id"]
SEGMENT = ["brand_id", *PATH_COLUMNS]


def complete_runs(pages: DataFrame) -> DataFrame:
    """``brand_id, category_id, started_at`` of catalog runs with every page they announce.

    Page 1 tells how many pages there are; a page counts when one of its landings is usable.
    """
    doc = J.parse(F.col("payload"))
    usable = (F.col("status") == 200) & J.json_object(F.col("payload"), doc)
    total = F.when(usable & (F.col("page_seq") == 1), J.integer_or_null(J.get(doc, "$.pagination.total_pages")))
    run = ["run_id", *PAIR]
    by_page = (pages.select(*run, "page_seq", "captured_at", F.coalesce(usable, F.lit(False)).alias("usable"), total.alias("total"))
               .groupBy(*run, "page_seq")
               .agg(F.max("usable").alias("usable"), F.max("total").alias("total"), F.min("captured_at").alias("captured_at")))
    by_page = by_page.withColumn("total", F.max("total").over(Window.partitionBy(*run)))
    return (by_page.groupBy(*run)
            .agg(F.min("captured_at").alias("started_at"), F.first("total").alias("total"),
                 F.count_if(F.col("usable") & F.col("page_seq").between(1, F.col("total"))).alias("found"))
            .filter((F.col("total") > 0) & (F.col("found") == F.col("total"))).select(*PAIR, "started_at"))


def listing_lifecycle(pages: DataFrame) -> DataFrame:
    """One row per catalog listing: sightings, price path, and when it was found missing.

    A listing has disappeared once a complete run of its last brand and category starts after
    its last sighting, so failed or missing pages never make it disappear.
    """
    order = ["captured_at", "run_id", "page_seq", "pos"]
    seen = catalog_listings(pages, ["id", "price_amount"]).filter(F.col("id").isNotNull())
    before = Window.partitionBy("id").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    last_price = F.last("price_amount", ignorenulls=True).over(before)
    # Only changes of price are gathered; the grouping uses the window's partitioning.
    seen = seen.withColumn("changed", F.col("price_amount").isNotNull() & ~F.col("price_amount").eqNullSafe(last_price))
    histories = seen.groupBy("id").agg(
        F.max_by(F.struct(*PAIR), F.struct(*order)).alias("last"),
        F.min("captured_at").alias("first_seen_at"), F.max("captured_at").alias("last_seen_at"),
        F.sort_array(F.collect_list(F.when(F.col("changed"), F.struct(*order, "price_amount")))).alias("path"))
    # One row per brand and category, with a time per run: far fewer than listings.
    starts = (complete_runs(pages).groupBy(*PAIR).agg(F.collect_set("started_at").alias("starts"))
              .withColumnsRenamed({"brand_id": "of_brand", "category_id": "of_category"}))
    gone_at = F.array_min(F.filter("starts", lambda s: s > F.col("last_seen_at")))
    return (histories.select("id", "last.*", "first_seen_at", "last_seen_at", F.col("path")["price_amount"].alias("prices"))
            .join(starts, F.col("brand_id").eqNullSafe(F.col("of_brand")) & F.col("category_id").eqNullSafe(F.col("of_category")), "left")
            .withColumn("gone_at", gone_at)
            .select("id", *PAIR, "first_seen_at", "last_seen_at", "prices", F.col("gone_at").isNotNull().alias("disappeared"), "gone_at",
                    ((F.unix_micros("gone_at") - F.unix_micros("first_seen_at")) / F.lit(DAY_MICROS)).alias("days_to_sale")))


def time_to_sale(lifecycles: DataFrame) -> DataFrame:
    """Per category, how many listings disappeared and after how many days."""
    return lifecycles.groupBy("category_id").agg(
        F.count("*").alias("listings"), F.count("days_to_sale").alias("disappeared"), F.avg("days_to_sale").alias("mean_days"),
        F.percentile_approx("days_to_sale", 0.5).alias("median_days"))


def search_rank_drift(pages: DataFrame) -> DataFrame:
    """One row per segment, sweep and listing: its rank, and the change since it was last shown.

    A sweep is one run over a segment (brand and category path).  A listing shown several times
    in a sweep counts where it comes first.
    """
    sweep = ["run_id", *SEGMENT]
    by_start = Window.partitionBy(*SEGMENT).orderBy("started_at", "run_id")
    sweeps = (usable_search_pages(pages).groupBy(*sweep).agg(F.min("captured_at").alias("started_at"))
              .withColumn("sweep", F.row_number().over(by_start)).drop("started_at").alias("s"))
    # Minima over places are the same with repeated landings, so those can stay.
    shown = (search_listings(pages, {"item_key": item_key}, [*sweep, "page"], dedupe=False).filter(F.col("item_key").isNotNull())
             .groupBy(*sweep, "item_key").agg(F.min(F.struct("page", "pos")).alias("place")).alias("l"))
    same = [F.col(f"l.{c}").eqNullSafe(F.col(f"s.{c}")) for c in sweep]
    rank = F.col("place.page").cast("long") * PAGE_SIZE + F.col("place.pos") + 1
    ranked = shown.join(sweeps, same).select(*[f"l.{c}" for c in sweep], "item_key", "place.*", rank.alias("rank"), "sweep")
    earlier = F.lag(F.struct("run_id", "rank", "page", "sweep")).over(Window.partitionBy(*SEGMENT, "item_key").orderBy("sweep"))
    return ranked.withColumn("prev", earlier).select(
        *sweep, "item_key", "page", "pos", "rank", F.col("prev.run_id").alias("prev_run_id"), F.col("prev.rank").alias("prev_rank"),
        (F.col("rank") - F.col("prev.rank")).alias("rank_change"), (F.col("page") - F.col("prev.page")).alias("page_change"),
        (F.col("sweep") - F.col("prev.sweep") - 1).cast("long").alias("sweeps_missed"))
