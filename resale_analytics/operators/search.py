"""Search feed: schema-free listings from landed search pages, and their reports.

A search page is a JSON object ``{"items": [...], "facets": {...}}`` whose items have no
fixed schema.  Listing rows keep the page's request filter (brand, link, universe and the
three category levels) and the item's position.  Rows landed twice are equal in every
column; they are removed on the page columns plus a payload digest, after extracting only
the fields a query needs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from resale_analytics.functions import json_values as J
from resale_analytics.functions.urls import listing_url
from resale_analytics.operators.common import first_by_position, payload_digest

PAGE_COLUMNS = ["run_id", "brand_id", "link", "universe_id", "parent_cat_id", "cat_id", "sub_cat_id",
                "page", "captured_at", "landed_at", "status"]
PATH_COLUMNS = ["universe_id", "parent_cat_id", "cat_id", "sub_cat_id"]

# Results per search page and the number of pages the site serves per request.
PAGE_SIZE = 60
PAGE_CAP = 19
# A segment at or above this many pages is split into finer requests.
SPLIT_AT_PAGES = 16


def usable_search_pages(pages: DataFrame) -> DataFrame:
    doc = J.parse(F.col("payload"))
    return pages.filter((F.col("status") == 200) & J.json_object(F.col("payload"), doc)).withColumn("doc", doc)


def search_listings(pages: DataFrame, fields: dict[str, Callable[[Column], Column]] | None = None,
                    page_columns: list[str] | None = None, dedupe: bool = True,
                    parse: Callable[[Column], Column] = J.parse) -> DataFrame:
    """One row per item of every distinct usable search page.

    ``fields`` maps output names to functions of the item VARIANT; with no fields the item
    itself is kept as column ``item``.  Output: page columns, ``pos`` and the fields.
    """
    keep = page_columns or ["run_id", "brand_id", "link", *PATH_COLUMNS, "page", "captured_at"]
    ok = (F.col("status") == 200) & J.looks_like_object(F.col("payload"))
    items = F.when(ok, J.array_of(parse(F.col("payload")), "$.items"))
    digested = pages.withColumn("_digest", payload_digest(F.col("payload")))
    exploded = (digested.select(*PAGE_COLUMNS, "_digest", F.posexplode_outer(items).alias("pos", "item"))
                .filter(F.col("pos").isNotNull()))
    extracted = (exploded.select(*PAGE_COLUMNS, "_digest", F.col("pos").cast("int").alias("pos"),
                                 *[fn(F.col("item")).alias(f"_f_{name}") for name, fn in fields.items()])
                 if fields else exploded.withColumn("pos", F.col("pos").cast("int")))
    deduped = extracted.dropDuplicates([*PAGE_COLUMNS, "_digest", "pos"]) if dedupe else extracted
    out_fields = [F.col(f"_f_{name}").alias(name) for name in fields] if fields else ["item"]
    return deduped.select(*keep, "pos", *out_fields)


def field(*keys: str, type_: str = "variant") -> Callable[[Column], Column]:
    return lambda item: J.get(item, J.path(*keys), type_)


def typed(converter: Callable[[Column], Column], *keys: str) -> Callable[[Column], Column]:
    return lambda item: converter(J.get(item, J.path(*keys)))


def cents_or_null(item: Column) -> Column:
    """``price.cents`` when it is a JSON number, else null."""
    x = J.get(item, "$.price.cents")
    return F.when(J.is_number(x), J.get(x, "$", "double"))


def select_fields(pages: DataFrame) -> DataFrame:
    """Project listings onto the requested fields, each typed; other JSON types give null."""
    fields = {
        "name": typed(J.string_or_null, "name"),
        "country": typed(J.string_or_null, "country"),
        "link": typed(J.string_or_null, "link"),
        "sold": typed(J.boolean_or_null, "sold"),
        "editor_picks": typed(J.boolean_or_null, "editorPicks"),
        "should_be_gone": typed(J.boolean_or_null, "shouldBeGone"),
        "direct_shipping": typed(J.boolean_or_null, "directShipping"),
        "stock": typed(J.boolean_or_null, "stock"),
        "likes": typed(J.integer_or_null, "likes"),
        "universe_id": typed(J.integer_or_null, "universeId"),
        "created_at": typed(J.integer_or_null, "createdAt"),
        "price_cents": typed(J.integer_or_null, "price", "cents"),
        "brand_name": typed(J.string_or_null, "brand", "name"),
        "condition": typed(J.string_or_null, "condition", "description"),
    }
    return search_listings(pages, fields, ["run_id", "captured_at"])


def item_key(item: Column) -> Column:
    """Listing id as an integer: JSON integers as they are, digit text parsed, float-like text
    or numbers truncated toward zero; anything else null."""
    x = J.get(item, "$.id")
    text = J.get(x, "$", "string")
    as_long = F.when(J.kind(x).isin("TINYINT", "SMALLINT", "INT", "BIGINT"), J.get(x, "$", "bigint"))
    from_text = F.when(J.is_string(x) | J.is_number(x),
                       F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("bigint"))
                       .when(text.rlike(r"^[+-]?[0-9]+\.[0-9]*([eE][+-]?[0-9]+)?$|^[+-]?[0-9]+[eE][+-]?[0-9]+$"),
                             F.coalesce(text.try_cast("decimal(38,6)"), text.try_cast("double").try_cast("decimal(38,6)")).try_cast("bigint")))
    return F.coalesce(as_long, from_text)


def brand_key(link: Column) -> Column:
    """Brand link without leading and trailing '/' characters."""
    return F.regexp_replace(link, r"^/+|/+$", "")


def normalize_keys(pages: DataFrame) -> DataFrame:
    listings = search_listings(pages, {"item_key": item_key}, ["run_id", "captured_at", "link"])
    return (listings.filter(F.col("item_key").isNotNull())
            .select("run_id", "captured_at", "pos", "item_key", brand_key(F.col("link")).alias("brand_key")))


def photo_features(pages: DataFrame) -> DataFrame:
    def pics(item: Column) -> Column:
        return J.array_of(item, "$.pictures")

    fields = {"picture_count": lambda item: F.coalesce(F.size(pics(item)), F.lit(0)).cast("int"),
              "first_picture": lambda item: J.as_text(F.get(pics(item), 0))}
    return search_listings(pages, fields, ["run_id", "captured_at"])


def facet_values(item: Column) -> Column:
    """(facet, value) pairs of one listing; colours give one pair per distinct name."""
    def pair(name: str, value: Column) -> Column:
        return F.struct(F.lit(name).alias("facet"), value.alias("value"))

    colors = J.array_of(item, "$.colors.all")
    color_names = F.array_distinct(F.filter(F.transform(colors, lambda c: F.when(
        J.is_string(c), J.get(c, "$", "string")).otherwise(J.string_or_null(J.get(c, "$.name")))),
        lambda n: n.isNotNull()))
    scalar = F.array(
        pair("brand", J.as_text(J.get(item, "$.brand.name"))),
        pair("country", J.as_text(J.get(item, "$.country"))),
        pair("condition", J.as_text(J.get(item, "$.condition.description"))),
        pair("size", J.as_text(J.get(item, "$.size.size"))),
        pair("universe", J.as_text(J.get(item, "$.universeId"))),
        pair("sold", J.as_text(J.get(item, "$.sold"))),
        pair("discount", J.as_text(J.get(item, "$.discount.percentage"))),
    )
    both = F.concat(scalar, F.coalesce(F.transform(color_names, lambda n: pair("color", n)), F.array()))
    return F.filter(both, lambda p: p["value"].isNotNull())


def facet_counts(pages: DataFrame) -> DataFrame:
    """Listing counts per brand, facet and value (one pass, partial aggregation map-side)."""
    listings = search_listings(pages, {"facets": facet_values}, ["brand_id"], parse=J.parse_exact)
    return (listings.select("brand_id", F.inline("facets"))
            .groupBy("brand_id", "facet", "value").agg(F.count(F.lit(1)).alias("listing_count")))


def priced_listings(pages: DataFrame, extra: dict | None = None) -> DataFrame:
    fields = {"price_eur": lambda item: cents_or_null(item) / F.lit(100.0), **(extra or {})}
    return search_listings(pages, fields)


def price_stats(pages: DataFrame) -> DataFrame:
    return (priced_listings(pages).filter(F.col("price_eur").isNotNull())
            .groupBy("brand_id", "universe_id", "parent_cat_id")
            .agg(F.count(F.lit(1)).alias("listing_count"), F.min("price_eur").alias("min_price_eur"),
                 F.max("price_eur").alias("max_price_eur"), F.avg("price_eur").alias("avg_price_eur")))


def sold_share_by_category(pages: DataFrame) -> DataFrame:
    listings = search_listings(pages, {"sold": lambda item: J.is_true(J.get(item, "$.sold"))})
    return (listings.groupBy("brand_id", "universe_id", "parent_cat_id")
            .agg(F.count(F.lit(1)).alias("listing_count"),
                 F.count_if(F.col("sold")).alias("sold_count"))
            .withColumn("sold_share", F.col("sold_count") / F.col("listing_count")))


def discount_by_brand(pages: DataFrame) -> DataFrame:
    def pct(item: Column) -> Column:
        x = J.get(item, "$.discount.percentage")
        v = J.get(x, "$", "double")
        return F.when(J.is_number(x) & (v > 0), v)

    listings = search_listings(pages, {"pct": pct}, ["brand_id"])
    return (listings.groupBy("brand_id")
            .agg(F.count(F.lit(1)).alias("listing_count"),
                 F.count("pct").alias("discounted_count"),
                 F.avg("pct").alias("avg_discount_pct")))


def segment_coverage(pages: DataFrame) -> DataFrame:
    """Per request segment: reported hits, pages needed, pages within the cap, split flag."""
    usable = usable_search_pages(pages)
    seg = ["run_id", *PATH_COLUMNS]
    first_page = (usable.filter(F.col("page") == 0)
                  .withColumn("_count", J.get(F.get(J.array_of(F.col("doc"), "$.facets.fields.brand"), 0),
                                              "$.count", "bigint"))
                  .groupBy(*seg).agg(F.min_by("_count", F.struct("captured_at", "landed_at")).alias("item_count")))
    landed = pages.filter(F.col("status") == 200).groupBy(*seg).agg(F.countDistinct("page").alias("landed_pages"))
    pages_needed = F.ceil(F.col("item_count") / F.lit(PAGE_SIZE)).cast("bigint")
    return (first_page.join(landed, [first_page[c].eqNullSafe(landed[c]) for c in seg], "left")
            .select(*[first_page[c] for c in seg], "item_count",
                    pages_needed.alias("pages"),
                    F.least(pages_needed, F.lit(PAGE_CAP).cast("bigint")).alias("pages_capped"),
                    (pages_needed >= SPLIT_AT_PAGES).alias("needs_split"),
                    F.coalesce(F.col("landed_pages"), F.lit(0)).cast("bigint").alias("landed_pages")))


def last_distinct_path(pages: DataFrame) -> DataFrame:
    """Per brand, the four-level path whose first appearance (by capture time and position)
    is latest: paths seen A, B, A give B."""
    # First appearances are minima, so repeated landings need not be removed first.
    listings = search_listings(pages, {"_x": lambda item: F.lit(1)}, ["brand_id", *PATH_COLUMNS, "captured_at"],
                               dedupe=False)
    first_seen = (listings.groupBy("brand_id", *PATH_COLUMNS)
                  .agg(F.min(F.struct("captured_at", "pos")).alias("first_seen")))
    picked = first_seen.groupBy("brand_id").agg(
        F.max_by(F.struct(*PATH_COLUMNS), "first_seen").alias("p"))
    return picked.select("brand_id", *[F.col("p")[c].alias(c) for c in PATH_COLUMNS])


def taxonomy_lookups(taxonomy: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Sub-category name by ``sub_category_id`` and category name by ``category_id``,
    the smallest taxonomy position winning."""
    subs = first_by_position(taxonomy.filter(F.col("sub_category_id").isNotNull()),
                             ["sub_category_id"], ["sub_category"], "taxonomy_pos")
    cats = first_by_position(taxonomy.filter(F.col("category_id").isNotNull()),
                             ["category_id"], ["category"], "taxonomy_pos")
    return subs, cats


def attach_taxonomy_names(df: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Add ``sub_category`` (from ``sub_cat_id``) and ``parent_category`` (the taxonomy's
    ``category`` for ``cat_id``); a null id or a miss gives null."""
    subs, cats = taxonomy_lookups(taxonomy)
    subs = subs.select(F.col("sub_category_id").alias("sub_cat_id"), "sub_category")
    cats = cats.select(F.col("category_id").alias("cat_id"), F.col("category").alias("parent_category"))
    return df.join(subs, "sub_cat_id", "left").join(cats, "cat_id", "left")


def filter_taxonomy_path(listings: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Pairs of taxonomy rows and listings whose page matches the path: universe and level 0
    always, levels 1 and 2 only where the taxonomy row gives them."""
    t = (taxonomy.select("taxonomy_pos", "universe_id", "parent_cat_id", "category_id",
                                          "sub_category_id").alias("t"))
    l = listings.alias("l")
    cond = ((F.col("l.universe_id") == F.col("t.universe_id"))
            & (F.col("l.parent_cat_id") == F.col("t.parent_cat_id"))
            & (F.col("t.category_id").isNull() | (F.col("t.category_id") == F.col("l.cat_id")))
            & (F.col("t.sub_category_id").isNull() | (F.col("t.sub_category_id") == F.col("l.sub_cat_id"))))
    return l.join(t, cond, "inner")


def parent_cat_names(taxonomy: DataFrame) -> DataFrame:
    return first_by_position(taxonomy.filter(F.col("parent_cat_id").isNotNull() & F.col("universe_id").isNotNull()),
                             ["universe_id", "parent_cat_id"], ["parent_cat"], "taxonomy_pos")


def search_page(pages: DataFrame, brand_id: int, page: int = 0, size: int = PAGE_SIZE) -> DataFrame:
    """One page of a brand's listings, newest first, ties by larger key; ``rank`` is the
    1-based position in the full order.  Distributed top-k: each partition keeps its best
    ``(page + 1) * size`` rows before the merge."""
    def created(item: Column) -> Column:
        return J.integer_or_null(J.get(item, "$.createdAt"))

    listings = search_listings(pages.filter(F.col("brand_id") == brand_id),
                               {"item_key": item_key, "created_at": created}, ["brand_id"], dedupe=False)
    candidates = (listings.filter(F.col("item_key").isNotNull())
                  .groupBy("item_key").agg(F.max("created_at").alias("created_at")))
    ordered = candidates.orderBy(F.col("created_at").desc_nulls_last(), F.col("item_key").desc())
    window = ordered.offset(page * size).limit(size)
    w = Window.orderBy(F.col("created_at").desc_nulls_last(), F.col("item_key").desc())
    return window.select((F.row_number().over(w) + F.lit(page * size)).cast("int").alias("rank"),
                         "item_key", "created_at")


def search_listing_urls(pages: DataFrame) -> DataFrame:
    fields = {"ref": lambda item: J.as_text(J.get(item, "$.id")),
              "url": lambda item: listing_url(J.string_or_null(J.get(item, "$.link")))}
    return search_listings(pages, fields, ["run_id", "captured_at"])
