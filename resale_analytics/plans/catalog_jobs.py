"""Catalog-feed jobs over landed pages, cursors and the flat taxonomy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from resale_analytics.operators import catalog, incremental, listings, quality, sheets
from resale_analytics.session import checkpoint_frame, folder_exists, fresh_output_dir, latest_version
from resale_analytics.sources import batches, landed
from resale_analytics.sources.tables import read_table

# Default sweep parameters: pages per category in full mode, and the brand and the first
# taxonomy positions used by the brand/category filter report.
FULL_SWEEP_PAGES = 10
# Where categories that the taxonomy lacks come in a sweep: last.
UNKNOWN_POSITION = (1 << 31) - 1
SWEEP_SCHEMA = ("brand_id bigint, category_id bigint, taxonomy_pos int, category_name string, run_id bigint, page_seq bigint, "
                "pos int, item_id bigint")
FILTER_BRANDS = [7391]
FILTER_TAXONOMY_POSITIONS_BELOW = 10


def _pages(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "catalog_pages")


def _listings(spark: SparkSession, base: str, columns: list[str] | None = None, dedupe: bool = True) -> DataFrame:
    return catalog.catalog_listings(_pages(spark, base), columns, dedupe=dedupe)


def _listings_with_copies(spark: SparkSession, base: str, columns: list[str]) -> DataFrame:
    """Listing rows without removing repeated landings.  Reports built only from distinct
    values, extremes or newest-by aggregates use it: exact copies cannot change their result,
    and skipping the de-duplication saves a shuffle of every listing row."""
    return _listings(spark, base, columns, dedupe=False)


def write_listing_table(listing_rows: DataFrame, path: str) -> DataFrame:
    """Write the typed listing table, partitioned by brand, and read it back."""
    listing_rows.hint("rebalance", "brand_id").write.mode("errorifexists").partitionBy("brand_id").parquet(path)
    return read_by_brand(listing_rows.sparkSession, path)


def read_by_brand(spark: SparkSession, path: str) -> DataFrame:
    """A table partitioned by brand, with the brand id back as BIGINT (partition discovery
    would infer a narrower type from the folder names)."""
    return spark.read.parquet(path).withColumn("brand_id", F.col("brand_id").cast("bigint"))


def flatten_catalog_items(spark: SparkSession, base: str) -> DataFrame:
    """Typed listing table job: writes the table, returns it in published column order."""
    out = fresh_output_dir(spark, "catalog_listings")
    stored = write_listing_table(catalog.flatten_catalog_items(_pages(spark, base)), f"{out}/listings")
    return stored.select("run_id", "brand_id", "category_id", "captured_at", "page_seq", "pos",
                         *catalog.LISTING_COLUMNS)


def coerce_numeric(spark: SparkSession, base: str) -> DataFrame:
    return catalog.coerce_numeric(_pages(spark, base))


def attach_category(spark: SparkSession, base: str) -> DataFrame:
    rows = _listings(spark, base, ["id"]).select(*catalog.LISTING_KEY, "category_id")
    return catalog.attach_category(rows, read_table(spark, base, "catalog_taxonomy")).select(
        *catalog.LISTING_KEY, "category_id", "category_name")


def filter_brand_category(spark: SparkSession, base: str) -> DataFrame:
    taxonomy = read_table(spark, base, "catalog_taxonomy")
    cats = taxonomy.filter(F.col("taxonomy_pos") < FILTER_TAXONOMY_POSITIONS_BELOW).select("category_id")
    brands = spark.range(1).select(F.explode(F.array(*[F.lit(b).cast("bigint") for b in FILTER_BRANDS])).alias("brand_id"))
    rows = _listings(spark, base, ["id"])
    return catalog.filter_brand_category(rows, brands, cats).select(
        "run_id", "page_seq", "pos", "brand_id", "category_id", "id")


def listing_state(spark: SparkSession, base: str) -> DataFrame:
    cols = ["id", "title", "price_amount", "favourite_count"]
    return listings.listings_upsert(_listings_with_copies(spark, base, cols))


def run_listings_upsert(observations: DataFrame, table_dir: str) -> DataFrame:
    """Merge a batch of listing observations into the persistent listing table at
    ``table_dir``.  Each merge writes a new version folder (``version=N``); readers use the
    highest.  Re-merging the same run leaves the content unchanged."""
    spark = observations.sparkSession
    incoming = listings.listings_upsert(observations)
    version = _latest_version(spark, table_dir)
    merged = incoming if version is None else listings.merge_listing_state(
        spark.read.parquet(table_dir).filter(F.col("version") == version).drop("version"), incoming)
    nxt = 0 if version is None else version + 1
    merged.write.mode("errorifexists").parquet(f"{table_dir}/version={nxt}")
    return spark.read.parquet(table_dir).filter(F.col("version") == nxt).drop("version")


def _latest_version(spark: SparkSession, table_dir: str) -> int | None:
    return latest_version(spark, table_dir, "version")


def listings_upsert(spark: SparkSession, base: str) -> DataFrame:
    table = fresh_output_dir(spark, "listings_current")
    stored = run_listings_upsert(_listings(spark, base, ["id", "title", "price_amount", "favourite_count"]), table)
    return stored.select("id", "brand_id", "category_id", "title", "price_amount", "favourite_count",
                         "first_seen_at", "last_seen_at", "runs_seen")


def listing_price_changes(spark: SparkSession, base: str) -> DataFrame:
    return listings.listing_price_changes(_listings_with_copies(spark, base, ["id", "price_amount"]))


def new_listings_per_day(spark: SparkSession, base: str) -> DataFrame:
    return listings.new_listings_per_day(listing_state(spark, base))


def seller_activity(spark: SparkSession, base: str) -> DataFrame:
    return listings.seller_activity(_listings_with_copies(spark, base, ["id", "user_id", "user_business"]))


def engagement_by_category(spark: SparkSession, base: str) -> DataFrame:
    rows = _listings_with_copies(spark, base, ["id", "favourite_count", "view_count"])
    return listings.engagement_by_category(rows, read_table(spark, base, "catalog_taxonomy"))


def price_quantiles_by_category(spark: SparkSession, base: str) -> DataFrame:
    return listings.price_quantiles_by_category(
        _listings_with_copies(spark, base, ["id", "price_amount", "price_currency"]))


def distinct_sellers_by_brand(spark: SparkSession, base: str) -> DataFrame:
    return listings.distinct_sellers_by_brand(_listings_with_copies(spark, base, ["user_id"]))


def brand_price_index_weekly(spark: SparkSession, base: str) -> DataFrame:
    return listings.brand_price_index_weekly(
        _listings_with_copies(spark, base, ["id", "price_amount", "price_currency"]))


def seller_concentration(spark: SparkSession, base: str) -> DataFrame:
    """How much of each brand's catalog supply its ten largest sellers hold."""
    return listings.seller_concentration(_listings_with_copies(spark, base, ["id", "user_id"]))


def top_per_category(spark: SparkSession, base: str) -> DataFrame:
    return listings.top_per_category(_listings_with_copies(spark, base, ["id"]))


def last_position(spark: SparkSession, base: str) -> DataFrame:
    return listings.last_position(_listings(spark, base, ["id"]))


def collection_summary(spark: SparkSession, base: str) -> DataFrame:
    return listings.collection_summary(_pages(spark, base), _listings(spark, base, ["id"]),
                                       read_table(spark, base, "catalog_taxonomy"))


def distinct_categories(spark: SparkSession, base: str) -> DataFrame:
    """Category ids an all-categories sweep covers, ascending, with their 1-based rank.  The
    taxonomy is a fixed lookup, so numbering it in one ordered window is cheap."""
    ids = read_table(spark, base, "catalog_taxonomy").filter(F.col("category_id").isNotNull()).select("category_id").distinct()
    return ids.select("category_id", F.row_number().over(Window.orderBy("category_id")).cast("int").alias("ord"))


def _stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a new shared folder and read back, for plans that read it several times."""
    folder = fresh_output_dir(df.sparkSession, job)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def delta_pages(spark: SparkSession, base: str) -> DataFrame:
    facts = _stored(incremental.page_facts(_pages(spark, base)).drop("body_head"), "page_facts")
    return incremental.delta_pages(None, read_table(spark, base, "catalog_cursors"), facts=facts)


def advance_cursor(spark: SparkSession, base: str) -> DataFrame:
    """Cursor table job: computes the next cursors, writes them, returns the written table."""
    out = fresh_output_dir(spark, "catalog_cursors")
    summary = _stored(incremental.page_summary(_pages(spark, base)), "page_summary")
    nxt = incremental.advance_cursor(None, read_table(spark, base, "catalog_cursors"), summary)
    nxt.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def trim_page_run(spark: SparkSession, base: str) -> DataFrame:
    summary = _stored(incremental.page_summary(_pages(spark, base)), "page_summary")
    runs = incremental.run_summary(summary)
    cat = incremental.trimmed_pages(summary, runs).select(
        F.lit("catalog").alias("feed"), "run_id", F.col("page_seq").alias("page_ref"))
    sheet = sheets.trimmed_sheet_pages(read_table(spark, base, "sheet_pages")).select(
        F.lit("sheet").alias("feed"), "run_id", F.col("offset").alias("page_ref"))
    return cat.unionByName(sheet)


def delta_outputs(spark: SparkSession, base: str) -> tuple[dict[str, DataFrame], DataFrame]:
    pages = _pages(spark, base)
    facts = checkpoint_frame(spark, incremental.page_facts(pages))
    result = incremental.delta_collection(pages, read_table(spark, base, "catalog_cursors"), facts,
                                          materialize=lambda df: checkpoint_frame(spark, df))
    return result, pages


def delta_listing_rows(kept_items: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Kept item rows with their category name."""
    named = catalog.attach_category(kept_items, taxonomy)
    return named.select("run_id", "brand_id", "category_id", "page_seq", F.col("pos").cast("int").alias("pos"),
                        F.col("id").alias("item_id"), "title", "category_name")


def run_catalog_delta_collection(pages: DataFrame, cursors: DataFrame, taxonomy: DataFrame,
                                 out_dir: str) -> dict[str, str]:
    """Delta collection job writing three tables under ``out_dir``:

    * ``listings``: kept listing rows, appended; rows already present are not added again,
      so a rerun over the same landings changes nothing;
    * ``cursors/batch=N``: the final cursor per pair, one new version per run of the job;
    * ``quarantine``: failed pages with the start of their body, by outcome.
    """
    spark = pages.sparkSession
    facts = checkpoint_frame(spark, incremental.page_facts(pages))
    result = incremental.delta_collection(pages, cursors, facts, materialize=lambda df: checkpoint_frame(spark, df))
    rows = delta_listing_rows(result["items"], taxonomy)
    paths = {"listings": f"{out_dir}/listings", "cursors": f"{out_dir}/cursors",
             "quarantine": f"{out_dir}/quarantine"}
    existing_version = _latest_batch(spark, paths["cursors"])
    rows = _not_stored(rows, paths["listings"], catalog.LISTING_KEY)
    rows.hint("rebalance", "brand_id").write.mode("append").partitionBy("brand_id").parquet(paths["listings"])
    final = incremental.final_cursor_table(cursors, result["cursors"])
    nxt = 0 if existing_version is None else existing_version + 1
    final.write.mode("errorifexists").parquet(f"{paths['cursors']}/batch={nxt}")
    failed = incremental.quarantine_rows(facts)
    quality.write_quarantine(_not_stored(failed, paths["quarantine"], failed.columns), paths["quarantine"])
    return paths


def _not_stored(rows: DataFrame, folder: str, key: list[str]) -> DataFrame:
    """``rows`` without those that an earlier, perhaps interrupted, run left in ``folder``."""
    spark = rows.sparkSession
    if not folder_exists(spark, folder):
        return rows
    stored = spark.read.schema(rows.schema).parquet(folder).select(*[F.col(c).alias(f"_{c}") for c in key])
    return rows.join(stored, [rows[c].eqNullSafe(F.col(f"_{c}")) for c in key], "left_anti")


def _latest_batch(spark: SparkSession, folder: str) -> int | None:
    return latest_version(spark, folder, "batch")


def read_latest_cursors(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(folder).filter(F.col("batch") == _latest_batch(spark, folder)).drop("batch")


def catalog_delta_collection(spark: SparkSession, base: str) -> DataFrame:
    out = fresh_output_dir(spark, "catalog_delta_collection")
    paths = run_catalog_delta_collection(_pages(spark, base), read_table(spark, base, "catalog_cursors"),
                                         read_table(spark, base, "catalog_taxonomy"), out)
    return read_by_brand(spark, paths["listings"]).select(
        "run_id", "brand_id", "category_id", "page_seq", "pos", "item_id", "title", "category_name")


def delta_savings(spark: SparkSession, base: str) -> DataFrame:
    result, pages = delta_outputs(spark, base)
    runs = result["runs"]
    kept = result["items"]
    kept_pages = kept.select("brand_id", "category_id", "run_id", "page_seq").distinct().groupBy(
        "brand_id", "category_id").agg(F.count(F.lit(1)).alias("kept_pages"))
    landed_pages = (result["pages"].groupBy("brand_id", "category_id")
                    .agg(F.countDistinct("run_id").alias("runs"), F.count(F.lit(1)).alias("landed_pages")))
    hits = runs.groupBy("brand_id", "category_id").agg(F.count_if(F.col("hit_seq").isNotNull()).alias("hits"))
    final = result["cursors"].select("brand_id", "category_id", F.col("last_seen_item_id").alias("final_cursor"))
    return (landed_pages.join(hits, ["brand_id", "category_id"], "left")
            .join(kept_pages, ["brand_id", "category_id"], "left").join(final, ["brand_id", "category_id"], "left")
            .select("brand_id", "category_id", "runs", F.coalesce("hits", F.lit(0)).cast("bigint").alias("hits"),
                    "landed_pages", F.coalesce("kept_pages", F.lit(0)).cast("bigint").alias("kept_pages"),
                    "final_cursor"))


def full_sweep_rows(pages: DataFrame, taxonomy: DataFrame, max_pages: int = FULL_SWEEP_PAGES) -> DataFrame:
    """Items of each pair's most recent run, trimmed and capped at ``max_pages`` pages,
    with the category's name and taxonomy position."""
    summary = incremental.page_summary(pages)
    runs = incremental.run_summary(summary)
    latest = incremental.latest_runs(runs, incremental.PAIR)
    kept = (incremental.trimmed_pages(summary, runs).join(latest.select("run_id"), "run_id", "left_semi")
            .filter(F.col("page_seq").between(1, max_pages)).select(*incremental.PAGE_KEY))
    rows = catalog.catalog_listings(pages, ["id"]).join(kept, incremental.PAGE_KEY, "left_semi")
    names = catalog.category_names(taxonomy)
    return rows.join(names, "category_id", "left").select(
        "brand_id", "category_id", "taxonomy_pos", "category_name", "run_id", "page_seq", "pos",
        F.col("id").alias("item_id"))


def run_catalog_full_sweep(rows: DataFrame, out_dir: str) -> str:
    """Save the sweep in taxonomy order, one category at a time.

    The rows are computed once and staged by category.  Each category is a batch of the saved table,
    so a restarted sweep goes on with the first one that is not there whole.
    """
    spark = rows.sparkSession
    saved, staging = f"{out_dir}/listings", fresh_output_dir(spark, "sweep_staging")
    place = F.coalesce("taxonomy_pos", F.lit(UNKNOWN_POSITION)).alias("place")
    rows.withColumn("place", place).hint("rebalance", "place").write.partitionBy("place").parquet(staging)
    places = spark.read.schema("place int").parquet(staging).select("place").distinct()
    todo = places.join(batches.commits(spark, saved), F.col("place") == F.col("batch_id"), "left_anti").orderBy("place")
    for (at,) in todo.collect():  # one per category
        part = spark.read.schema(rows.schema).parquet(f"{staging}/place={at}")
        batches.write_batch(part.hint("rebalance", "brand_id"), saved, at, ["brand_id"])
    return saved


def read_full_sweep(spark: SparkSession, path: str) -> DataFrame:
    return batches.read_batches(spark, path, SWEEP_SCHEMA).drop("batch_id")


def catalog_full_sweep(spark: SparkSession, base: str) -> DataFrame:
    rows = full_sweep_rows(_pages(spark, base), read_table(spark, base, "catalog_taxonomy"))
    return read_full_sweep(spark, run_catalog_full_sweep(rows, fresh_output_dir(spark, "catalog_full_sweep")))


def scan_landed_pages(spark: SparkSession, base: str) -> DataFrame:
    return landed.scan_landed_pages(_pages(spark, base))


def capture_stamps(spark: SparkSession, base: str) -> DataFrame:
    return landed.capture_stamps(_pages(spark, base))


def archive_raw_pages(spark: SparkSession, base: str) -> DataFrame:
    out = fresh_output_dir(spark, "catalog_archive")
    landed.archive_raw_pages(_pages(spark, base), out)
    return landed.read_archive(spark, out)
