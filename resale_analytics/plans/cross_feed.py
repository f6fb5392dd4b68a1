"""Jobs that combine feeds: listing URLs, brand prices across marketplaces and the taxonomy
rows a resumed sweep still has to cover."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resale_analytics.functions import json_values as J
from resale_analytics.functions.urls import product_url
from resale_analytics.operators import catalog, listings, search, sheets
from resale_analytics.plans.sheet_jobs import export_articles
from resale_analytics.sources.tables import read_table


def listing_urls(spark: SparkSession, base: str) -> DataFrame:
    """Product-page URLs of sheet products and listing URLs of search listings."""
    def dom_or_empty(p):
        return J.text_or_default(J.get(p, "$._domain"))

    fields = {"ref": lambda p: J.as_text(J.get(p, "$.id")),
              "url": lambda p: product_url(dom_or_empty(p), J.as_text(J.get(p, "$.slug")))}
    products = sheets.sheet_products(read_table(spark, base, "sheet_pages"), fields, ["run_id", "captured_at"])
    sheet_rows = products.select(F.lit("product").alias("kind"), "run_id", "captured_at", "pos", "ref", "url")
    search_rows = search.search_listing_urls(read_table(spark, base, "search_pages")).select(
        F.lit("listing").alias("kind"), "run_id", "captured_at", "pos", "ref", "url")
    return sheet_rows.unionByName(search_rows)


def brand_key(name):
    return F.lower(F.regexp_replace(name, r"(?U)^\s+|\s+$", ""))


def cross_feed_brand_prices(spark: SparkSession, base: str) -> DataFrame:
    """Listings and mean euro price per brand on each marketplace."""
    cat = catalog.catalog_listings(read_table(spark, base, "catalog_pages"),
                                   ["brand_title", "price_amount", "price_currency"])
    cat = cat.filter((F.col("price_currency") == "EUR") & F.col("price_amount").isNotNull()).select(
        brand_key(F.col("brand_title")).alias("brand_key"), F.lit("catalog").alias("feed"),
        F.col("price_amount").alias("price_eur"))
    srch = search.search_listings(read_table(spark, base, "search_pages"), {
        "brand": lambda item: J.as_text(J.get(item, "$.brand.name")),
        "price_eur": lambda item: search.cents_or_null(item) / F.lit(100.0)}, ["run_id"])
    srch = srch.filter(F.col("price_eur").isNotNull()).select(
        brand_key(F.col("brand")).alias("brand_key"), F.lit("search").alias("feed"), "price_eur")
    arts = export_articles(spark, base).filter(F.col("price_eur") > 0).select(
        brand_key(F.col("brand")).alias("brand_key"), F.lit("sheet").alias("feed"), "price_eur")
    rows = cat.unionByName(srch).unionByName(arts).filter(F.col("brand_key").isNotNull())
    return rows.groupBy("brand_key", "feed").agg(F.count(F.lit(1)).alias("listings"),
                                                 F.avg("price_eur").alias("avg_price_eur"))


def _remaining(brands: DataFrame, resume: DataFrame, taxonomy: DataFrame, inclusive: bool, feed: str) -> DataFrame:
    """Per brand, the taxonomy positions from (or after) its resume position; every
    position when it has none.  The taxonomy is a fixed lookup, so its positions travel as one
    array value instead of a join with every brand."""
    positions = (taxonomy.select("taxonomy_pos").distinct()
                 .select(F.array_sort(F.collect_list("taxonomy_pos")).alias("p")).scalar())
    b = brands.join(resume, "brand_id", "left").withColumn("_all", positions)
    keep = F.filter(F.col("_all"), lambda p: F.col("resume_pos").isNull()
                    | ((p >= F.col("resume_pos")) if inclusive else (p > F.col("resume_pos"))))
    return b.select(F.lit(feed).alias("feed"), "brand_id", F.explode(keep).alias("taxonomy_pos"))


def remaining_categories(spark: SparkSession, base: str) -> DataFrame:
    cat_pages = read_table(spark, base, "catalog_pages")
    cat_tax = read_table(spark, base, "catalog_taxonomy")
    last = listings.last_position(catalog.catalog_listings(cat_pages, ["id"]))
    cat_first = cat_tax.groupBy("category_id").agg(F.min("taxonomy_pos").alias("resume_pos"))
    cat_resume = last.join(cat_first, "category_id").select("brand_id", "resume_pos")
    cat_rows = _remaining(cat_pages.select("brand_id").distinct(), cat_resume, cat_tax, True, "catalog")

    s_pages = read_table(spark, base, "search_pages")
    s_tax = read_table(spark, base, "search_taxonomy")
    path = search.last_distinct_path(s_pages)
    tax_paths = s_tax.select("taxonomy_pos", F.col("universe_id").alias("t_u"), F.col("parent_cat_id").alias("t_p"),
                             F.col("category_id").alias("t_c"), F.col("sub_category_id").alias("t_s"))
    matched = path.join(tax_paths, path.universe_id.eqNullSafe(tax_paths.t_u) & path.parent_cat_id.eqNullSafe(tax_paths.t_p)
                        & path.cat_id.eqNullSafe(tax_paths.t_c) & path.sub_cat_id.eqNullSafe(tax_paths.t_s))
    s_resume = matched.groupBy("brand_id").agg(F.min("taxonomy_pos").alias("resume_pos"))
    s_rows = _remaining(s_pages.select("brand_id").distinct(), s_resume, s_tax, False, "search")
    return cat_rows.unionByName(s_rows)
