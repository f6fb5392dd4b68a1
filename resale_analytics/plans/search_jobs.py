"""Search-feed jobs: listing projections, facets, resume points, grades and snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resale_analytics.functions import json_values as J
from resale_analytics.operators import flatten, grading, quality, search
from resale_analytics.session import checkpoint_frame, fresh_output_dir
from resale_analytics.sources import snapshots
from resale_analytics.sources.tables import read_table

# The brand whose listings feed the single-brand reports (taxonomy match, search page).
DEFAULT_BRAND_ID = 2171
DEFAULT_BRAND_LINK = "/maison-orsel/"
# Page served by the search-page report: 0-based page 1, i.e. ranks 61 to 120.
SERVED_PAGE = 1


def _pages(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "search_pages")


def facet_counts(spark: SparkSession, base: str) -> DataFrame:
    return search.facet_counts(_pages(spark, base))


def price_stats(spark: SparkSession, base: str) -> DataFrame:
    return search.price_stats(_pages(spark, base))


def segment_coverage(spark: SparkSession, base: str) -> DataFrame:
    return search.segment_coverage(_pages(spark, base))


def last_distinct_path(spark: SparkSession, base: str) -> DataFrame:
    return search.last_distinct_path(_pages(spark, base))


def sold_share_by_category(spark: SparkSession, base: str) -> DataFrame:
    return search.sold_share_by_category(_pages(spark, base))


def discount_by_brand(spark: SparkSession, base: str) -> DataFrame:
    return search.discount_by_brand(_pages(spark, base))


def select_fields(spark: SparkSession, base: str) -> DataFrame:
    return search.select_fields(_pages(spark, base))


def normalize_keys(spark: SparkSession, base: str) -> DataFrame:
    return search.normalize_keys(_pages(spark, base))


def photo_features(spark: SparkSession, base: str) -> DataFrame:
    return search.photo_features(_pages(spark, base))


def search_page(spark: SparkSession, base: str) -> DataFrame:
    return search.search_page(_pages(spark, base), DEFAULT_BRAND_ID, page=SERVED_PAGE)


def flattened_listings(pages: DataFrame, page_columns: list[str]) -> DataFrame:
    """Page columns, ``pos`` and the field map of every listing on distinct usable pages."""
    usable = search.usable_search_pages(quality.without_repeats(pages))
    return flatten.flatten_pages(usable, page_columns)


def flatten_json(spark: SparkSession, base: str) -> DataFrame:
    return flatten.field_rows(flattened_listings(_pages(spark, base), ["run_id", "captured_at"]))


def union_batches(spark: SparkSession, base: str) -> DataFrame:
    folder = fresh_output_dir(spark, "flattened_listings")
    flattened_listings(_pages(spark, base), ["run_id", "captured_at"]).write.parquet(folder)
    return flatten.widen_across(spark.read.parquet(folder))


def attach_taxonomy_names(spark: SparkSession, base: str) -> DataFrame:
    pages = _pages(spark, base)
    distinct = pages.select(*search.PAGE_COLUMNS, F.sha2("payload", 256).alias("_d")).distinct()
    named = search.attach_taxonomy_names(distinct, read_table(spark, base, "search_taxonomy"))
    return named.select("run_id", "captured_at", "cat_id", "sub_cat_id", "sub_category", "parent_category")


def filter_taxonomy_path(spark: SparkSession, base: str) -> DataFrame:
    pages = _pages(spark, base).filter((F.col("brand_id") == DEFAULT_BRAND_ID) & (F.col("link") == DEFAULT_BRAND_LINK))
    listings = search.search_listings(pages, {"_x": lambda item: F.lit(1)})
    matched = search.filter_taxonomy_path(listings, read_table(spark, base, "search_taxonomy"))
    return matched.select("taxonomy_pos", "l.run_id", "l.captured_at", "l.pos")


def search_listing_urls(spark: SparkSession, base: str) -> DataFrame:
    return search.search_listing_urls(_pages(spark, base))


def _grades(spark: SparkSession, base: str) -> DataFrame:
    return grading.page_grades(read_table(spark, base, "product_pages"))


def enrich_condition(spark: SparkSession, base: str) -> DataFrame:
    rows = grading.listing_links(_pages(spark, base))
    return grading.enrich_condition(rows, _grades(spark, base)).select("run_id", "captured_at", "pos", "url", "condition")


def condition_enrichment(spark: SparkSession, base: str) -> DataFrame:
    """Grades per listing URL.  Writes the enriched listing table (one grade per URL) once,
    then counts listings per URL from the written table, so pages are graded once."""
    rows = grading.listing_links(_pages(spark, base))
    out = fresh_output_dir(spark, "enriched_listings")
    grading.enrich_condition(rows, _grades(spark, base)).write.parquet(out)
    stored = spark.read.parquet(out).filter(F.col("url").isNotNull())
    return (stored.groupBy("url").agg(F.first("condition").alias("condition"), F.count(F.lit(1)).alias("listing_count"))
            .select("url", "condition", "listing_count"))


def price_by_category_condition(spark: SparkSession, base: str) -> DataFrame:
    fields = {"url": lambda item: F.when(J.is_string(J.get(item, "$.link")), F.concat(
        F.lit(grading.SEARCH_SITE_BASE), J.get(item, "$.link", "string"))),
        "price_eur": lambda item: search.cents_or_null(item) / F.lit(100.0)}
    rows = search.search_listings(_pages(spark, base), fields).filter(F.col("price_eur").isNotNull())
    enriched = grading.enrich_condition(rows, _grades(spark, base))
    agg = (enriched.groupBy("universe_id", "parent_cat_id", "condition")
           .agg(F.count(F.lit(1)).alias("listing_count"), F.avg("price_eur").alias("avg_price_eur"),
                F.min("price_eur").alias("min_price_eur"), F.max("price_eur").alias("max_price_eur")))
    names = search.parent_cat_names(read_table(spark, base, "search_taxonomy")).drop("taxonomy_pos")
    return agg.join(names, ["universe_id", "parent_cat_id"], "left").select(
        "universe_id", "parent_cat_id", "parent_cat", "condition", "listing_count", "avg_price_eur",
        "min_price_eur", "max_price_eur")


def extract_condition(spark: SparkSession, base: str) -> DataFrame:
    return grading.grade_pages(read_table(spark, base, "product_pages"))


def scan_product_pages(spark: SparkSession, base: str) -> DataFrame:
    return grading.latest_pages(read_table(spark, base, "product_pages"))


def sweep_rows(pages: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Flattened listings of usable pages with taxonomy names and their run's snapshot date."""
    cols = ["run_id", "brand_id", "captured_at", "cat_id", "sub_cat_id"]
    rows = flattened_listings(pages, cols)
    named = search.attach_taxonomy_names(rows, taxonomy)
    run_dates = snapshots.run_starts(pages).select("run_id", "snapshot_date")
    return named.join(run_dates, "run_id").select("run_id", "brand_id", "captured_at", "pos", "fields",
                                                   "sub_category", "parent_category", "snapshot_date")


def search_category_sweep(spark: SparkSession, base: str) -> DataFrame:
    """Sweep job: writes listings by brand and snapshot date (a same-day rerun replaces that
    brand's date) and quarantines unusable pages; returns the written listings."""
    pages = _pages(spark, base)
    rows = sweep_rows(pages, read_table(spark, base, "search_taxonomy"))
    out = fresh_output_dir(spark, "search_sweep")
    snapshots.write_dated(rows, f"{out}/snapshots")
    quality.write_quarantine(quality.triage(pages, "search").filter(~F.col("outcome").isin("ok", "empty")),
                             f"{out}/quarantine")
    return snapshots.read_partitioned(spark, f"{out}/snapshots").select(
        "run_id", "brand_id", "captured_at", "pos", "fields", "sub_category", "parent_category", "snapshot_date")


def write_snapshot(spark: SparkSession, base: str) -> DataFrame:
    pages = _pages(spark, base)
    rows = snapshots.full_snapshot_rows(pages)
    out = fresh_output_dir(spark, "search_full_snapshot")
    snapshots.write_full(rows, out)
    return snapshots.read_partitioned(spark, out).select("brand_id", "run_id", "captured_at", "pos", "item_id")


def latest_snapshot(spark: SparkSession, base: str) -> DataFrame:
    return snapshots.latest_snapshot(read_table(spark, base, "snapshot_files"))


def snapshot_diff(spark: SparkSession, base: str) -> DataFrame:
    rows = snapshots.daily_snapshot_rows(_pages(spark, base), with_price=True).select(
        "brand_id", "snapshot_date", "captured_at", "pos", "item_id", "price_cents")
    return snapshots.snapshot_diff(checkpoint_frame(spark, rows))
