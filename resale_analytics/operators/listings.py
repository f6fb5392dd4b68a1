"""Analytics over the typed catalog listing table.

Listings recur across runs; the *newest observation* of a listing id has the greatest
capture time, then page sequence, then the smallest position.  Per-id work is keyed by the
listing id, which spreads evenly even when one brand or category is hot; per-group reports
aggregate partially before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from resale_analytics.functions.stamps import utc_date, week_start
from resale_analytics.operators.catalog import attach_category

# Listings per catalog page, and listings the feed serves per category (ten pages).
CATALOG_PAGE_SIZE = 96
CATEGORY_CAP = 960


def newest_order() -> Column:
    return F.struct("captured_at", "page_seq", (-F.col("pos")).alias("neg_pos"))


def oldest_order() -> Column:
    return F.struct("captured_at", "page_seq", "pos")


def newest_per_id(listings: DataFrame, columns: list[str], extra_key: list[str] | None = None) -> DataFrame:
    key = ["id", *(extra_key or [])]
    picked = F.max_by(F.struct(*[F.col(c) for c in columns]), newest_order())
    return (listings.filter(F.col("id").isNotNull()).groupBy(*key).agg(picked.alias("_n"))
            .select(*key, *[F.col("_n")[c].alias(c) for c in columns if c not in key]))


def listings_upsert(listings: DataFrame) -> DataFrame:
    """Current state per listing id: newest observation's fields, first/last seen, runs.

    The state also keeps the order keys of its newest and oldest observations and its set of
    runs, so that states merge exactly (see :func:`merge_listing_state`)."""
    cols = ["brand_id", "category_id", "title", "price_amount", "favourite_count"]
    return (listings.filter(F.col("id").isNotNull()).groupBy("id")
            .agg(F.max_by(F.struct(*cols), newest_order()).alias("_n"), F.max(newest_order()).alias("newest_key"),
                 F.min_by(F.struct(F.col("brand_id").alias("b"), F.col("category_id").alias("c")),
                          oldest_order()).alias("_first"), F.min(oldest_order()).alias("oldest_key"),
                 F.min("captured_at").alias("first_seen_at"), F.max("captured_at").alias("last_seen_at"),
                 F.collect_set("run_id").alias("runs"))
            .select("id", *[F.col("_n")[c].alias(c) for c in cols], "first_seen_at", "last_seen_at",
                    F.size("runs").cast("bigint").alias("runs_seen"),
                    F.col("_first")["b"].alias("first_brand_id"), F.col("_first")["c"].alias("first_category_id"),
                    "runs", "newest_key", "oldest_key"))


def merge_listing_state(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge two listing states (the output of :func:`listings_upsert`); associative,
    commutative and idempotent, so runs merge in any order, or twice, to the same table."""
    cols = ["brand_id", "category_id", "title", "price_amount", "favourite_count"]
    both = current.unionByName(incoming)
    return (both.groupBy("id")
            .agg(F.max_by(F.struct(*cols), "newest_key").alias("_n"), F.max("newest_key").alias("newest_key"),
                 F.min_by(F.struct("first_brand_id", "first_category_id"), "oldest_key").alias("_f"),
                 F.min("oldest_key").alias("oldest_key"),
                 F.min("first_seen_at").alias("first_seen_at"), F.max("last_seen_at").alias("last_seen_at"),
                 F.array_distinct(F.flatten(F.collect_list("runs"))).alias("runs"))
            .select("id", *[F.col("_n")[c].alias(c) for c in cols], "first_seen_at", "last_seen_at",
                    F.size("runs").cast("bigint").alias("runs_seen"),
                    F.col("_f")["first_brand_id"].alias("first_brand_id"),
                    F.col("_f")["first_category_id"].alias("first_category_id"), "runs", "newest_key", "oldest_key"))


def listing_price_changes(listings: DataFrame) -> DataFrame:
    obs = listings.filter(F.col("id").isNotNull() & F.col("price_amount").isNotNull())
    w = Window.partitionBy("id").orderBy("captured_at", "page_seq", "pos")
    prev = F.lag("price_amount").over(w)
    changed = obs.select("id", "captured_at", F.col("price_amount").alias("new_price"), prev.alias("old_price"))
    return (changed.filter(F.col("old_price").isNotNull() & (F.col("old_price") != F.col("new_price")))
            .select("id", F.col("captured_at").alias("changed_at"), "old_price", "new_price",
                    F.when(F.col("old_price") != 0,
                           (F.col("new_price") - F.col("old_price")) / F.col("old_price") * 100).alias("change_pct")))


def new_listings_per_day(state: DataFrame) -> DataFrame:
    return (state.groupBy(F.col("first_brand_id").alias("brand_id"), F.col("first_category_id").alias("category_id"),
                          utc_date(F.col("first_seen_at")).alias("first_seen_date"))
            .agg(F.count(F.lit(1)).alias("new_listings")))


def seller_activity(listings: DataFrame) -> DataFrame:
    rows = listings.filter(F.col("user_id").isNotNull())
    return (rows.groupBy("user_id")
            .agg(F.countDistinct("id").alias("listings"), F.countDistinct("brand_id").alias("brands"),
                 F.bool_or("user_business").alias("business"),
                 F.min("captured_at").alias("first_seen_at"), F.max("captured_at").alias("last_seen_at")))


def engagement_by_category(listings: DataFrame, taxonomy: DataFrame) -> DataFrame:
    current = newest_per_id(listings, ["category_id", "favourite_count", "view_count"])
    agg = (current.groupBy("category_id")
           .agg(F.count(F.lit(1)).alias("listings"), F.sum("favourite_count").alias("favourites"),
                F.avg("view_count").alias("avg_views")))
    return attach_category(agg, taxonomy).select("category_id", "category_name", "listings", "favourites", "avg_views")


def price_quantiles_by_category(listings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Quartiles and 90th percentile of current EUR prices per category, from Spark's
    mergeable quantile sketch (relative rank error 1/accuracy)."""
    current = newest_per_id(listings, ["category_id", "price_amount", "price_currency"])
    rows = current.filter(F.col("price_amount").isNotNull() & (F.col("price_currency") == "EUR"))
    q = F.percentile_approx("price_amount", [0.25, 0.5, 0.75, 0.9], accuracy)
    return (rows.groupBy("category_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("category_id", "n", *[F.col("q")[i].alias(n) for i, n in enumerate(["p25", "p50", "p75", "p90"])]))


def distinct_sellers_by_brand(listings: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Distinct sellers per brand from a mergeable HLL sketch: exact for small counts (the
    sketch keeps every hash until it fills), about 0.8 % standard error beyond."""
    rows = listings.filter(F.col("user_id").isNotNull())
    return (rows.groupBy("brand_id").agg(F.hll_sketch_agg("user_id", lg_config_k).alias("s"))
            .select("brand_id", F.hll_sketch_estimate("s").alias("sellers")))


def exact_median_per_group(values: DataFrame, key: list[str], value: str) -> DataFrame:
    """Exact median per group without holding a group in one buffer: count each distinct
    value first, then walk the (much smaller) value histogram with a running count."""
    hist = values.groupBy(*key, value).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*key).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = hist.withColumn("_cum", F.sum("_c").over(w)).withColumn("_n", F.sum("_c").over(Window.partitionBy(*key)))
    lo = F.floor((F.col("_n") + 1) / 2)
    hi = F.floor(F.col("_n") / 2) + 1

    def covers(rank: Column) -> Column:
        return (F.col("_cum") - F.col("_c") < rank) & (F.col("_cum") >= rank)

    return (hist.groupBy(*key).agg(
        F.first("_n").alias("listings"),
        F.max(F.when(covers(lo), F.col(value))).alias("_lo"), F.max(F.when(covers(hi), F.col(value))).alias("_hi"))
        .select(*key, "listings", ((F.col("_lo") + F.col("_hi")) / 2).alias("median_price")))


def brand_price_index_weekly(listings: DataFrame) -> DataFrame:
    rows = (listings.filter(F.col("id").isNotNull() & F.col("price_amount").isNotNull()
                            & (F.col("price_currency") == "EUR"))
            .withColumn("week_start", week_start(F.col("captured_at"))))
    current = newest_per_id(rows, ["price_amount"], ["brand_id", "week_start"])
    return exact_median_per_group(current, ["brand_id", "week_start"], "price_amount")


def top_per_category(listings: DataFrame, k: int = CATEGORY_CAP) -> DataFrame:
    ids = listings.filter(F.col("id").isNotNull()).select("brand_id", "category_id", "id").distinct()
    w = Window.partitionBy("brand_id", "category_id").orderBy(F.col("id").desc())
    return (ids.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("brand_id", "category_id", F.col("rank").cast("int"), "id"))


def last_position(listings: DataFrame) -> DataFrame:
    per_cat = (listings.groupBy("brand_id", "category_id")
               .agg(F.count(F.lit(1)).alias("row_count"), F.max(F.struct("captured_at", "page_seq", "pos")).alias("_last")))
    pick = per_cat.groupBy("brand_id").agg(F.max_by(F.struct("category_id", "row_count"), "_last").alias("p"))
    return pick.select("brand_id", F.col("p")["category_id"].alias("category_id"),
                       F.col("p")["row_count"].alias("row_count"),
                       F.floor(F.col("p")["row_count"] / CATALOG_PAGE_SIZE).cast("bigint").alias("resume_page"))


def collection_summary(pages: DataFrame, listings: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Items, pages and runs per brand and category, taxonomy categories without data
    included, plus a subtotal row per brand (category null)."""
    page_rows = pages.select("run_id", "page_seq", "brand_id", "category_id", "status").distinct()
    per_pages = (page_rows.groupBy("brand_id", "category_id")
                 .agg(F.countDistinct(F.when(F.col("status") == 200, F.struct("run_id", "page_seq"))).alias("pages"),
                      F.countDistinct("run_id").alias("runs")))
    items = listings.groupBy("brand_id", "category_id").agg(F.count(F.lit(1)).alias("items"))
    taxonomy_ids = (taxonomy.filter(F.col("category_id").isNotNull()).select("category_id").distinct()
                    .select(F.collect_list("category_id")).scalar())
    brands = page_rows.select("brand_id").distinct()
    grid = (brands.select("brand_id", F.explode(taxonomy_ids).alias("category_id"))
            .unionByName(page_rows.select("brand_id", "category_id")).distinct())
    detail = (grid.join(per_pages, ["brand_id", "category_id"], "left").join(items, ["brand_id", "category_id"], "left")
              .select("brand_id", "category_id", F.coalesce("items", F.lit(0)).alias("items"),
                      F.coalesce("pages", F.lit(0)).alias("pages"), F.coalesce("runs", F.lit(0)).alias("runs")))
    detail = detail.withColumn("has_data", F.col("items") > 0)
    brand_runs = page_rows.groupBy("brand_id").agg(F.countDistinct("run_id").alias("runs"))
    subtotal = (detail.groupBy("brand_id").agg(F.sum("items").alias("items"), F.sum("pages").alias("pages"),
                                               F.bool_or("has_data").alias("has_data"))
                .join(brand_runs, "brand_id")
                .select("brand_id", F.lit(None).cast("bigint").alias("category_id"), "items", "pages", "runs", "has_data"))
    return detail.select("brand_id", "category_id", "items", "pages", "runs", "has_data").unionByName(subtotal).select(
        "brand_id", "category_id", F.col("items").cast("bigint"), F.col("pages").cast("bigint"),
        F.col("runs").cast("bigint"), "has_data")


def seller_concentration(listings: DataFrame, top: int = 10) -> DataFrame:
    """Share of each brand's distinct listings offered by its ``top`` largest sellers.

    Counts per (brand, seller) aggregate map-side; the per-brand ranking keeps only ``top``
    sellers per partition before the shuffle (a window group limit), so a brand with very many
    sellers never sends them all to one task."""
    per_seller = (listings.filter(F.col("id").isNotNull() & F.col("user_id").isNotNull())
                  .select("brand_id", "user_id", "id").distinct()
                  .groupBy("brand_id", "user_id").agg(F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy("brand_id").orderBy(F.col("n").desc(), F.col("user_id"))
    leaders = (per_seller.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= top)
               .groupBy("brand_id").agg(F.sum("n").alias("top_listings")))
    totals = per_seller.groupBy("brand_id").agg(F.sum("n").alias("listings"), F.count(F.lit(1)).alias("sellers"))
    return totals.join(leaders, "brand_id").select(
        "brand_id", "sellers", "listings", "top_listings", (F.col("top_listings") / F.col("listings")).alias("top_share"))
