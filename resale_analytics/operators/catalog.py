"""Catalog feed: landed response pages to the typed 34-column listing table.

A catalog page is a JSON object ``{"items": [...], "pagination": {...}}``.  Each item becomes
one listing row carrying its page's provenance (run, brand, category, capture time, page
sequence and position).  Pages landed twice are removed on the extracted rows, keyed by
``(run_id, page_seq, pos)``, so the raw payloads never cross the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from resale_analytics.functions import json_values as J
from resale_analytics.functions.numeric import to_double, to_whole
from resale_analytics.operators.common import first_by_position, strict_lookup

PROVENANCE = ["run_id", "brand_id", "category_id", "captured_at", "page_seq"]
LISTING_KEY = ["run_id", "page_seq", "pos"]

# Output column, item path, conversion.  "text" columns keep strings exactly;
# "number"/"whole" columns follow the numeric coercion rule.
LISTING_FIELDS = [
    ("id", ("id",), "bigint"),
    ("title", ("title",), "text"),
    ("price_amount", ("price", "amount"), "number"),
    ("price_currency", ("price", "currency_code"), "text"),
    ("is_visible", ("is_visible",), "boolean"),
    ("brand_title", ("brand_title",), "text"),
    ("path", ("path",), "text"),
    ("url", ("url",), "text"),
    ("promoted", ("promoted",), "boolean"),
    ("favourite_count", ("favourite_count",), "whole"),
    ("is_favourite", ("is_favourite",), "boolean"),
    ("service_fee_amount", ("service_fee", "amount"), "number"),
    ("service_fee_currency", ("service_fee", "currency_code"), "text"),
    ("total_item_price_amount", ("total_item_price", "amount"), "number"),
    ("total_item_price_currency", ("total_item_price", "currency_code"), "text"),
    ("view_count", ("view_count",), "whole"),
    ("size_title", ("size_title",), "text"),
    ("content_source", ("content_source",), "text"),
    ("status", ("status",), "text"),
    ("user_id", ("user", "id"), "bigint"),
    ("user_login", ("user", "login"), "text"),
    ("user_profile_url", ("user", "profile_url"), "text"),
    ("user_business", ("user", "business"), "boolean"),
    ("photo_id", ("photo", "id"), "bigint"),
    ("photo_width", ("photo", "width"), "whole"),
    ("photo_height", ("photo", "height"), "whole"),
    ("photo_url", ("photo", "url"), "text"),
    ("photo_dominant_color", ("photo", "dominant_color"), "text"),
    ("photo_is_main", ("photo", "is_main"), "boolean"),
    ("item_box_first_line", ("item_box", "first_line"), "text"),
    ("item_box_second_line", ("item_box", "second_line"), "text"),
    ("item_box_accessibility_label", ("item_box", "accessibility_label"), "text"),
    ("item_box_item_id", ("item_box", "item_id"), "bigint"),
    ("search_score", ("search_tracking_params", "score"), "number"),
]
LISTING_COLUMNS = [name for name, _, _ in LISTING_FIELDS]
NUMERIC_COLUMNS = ["price_amount", "service_fee_amount", "total_item_price_amount", "favourite_count",
                   "view_count", "photo_width", "photo_height", "search_score"]


def field_expr(item: Column, keys: tuple[str, ...], conversion: str) -> Column:
    p = J.path(*keys)
    if conversion == "text":
        return J.get(item, p, "string")
    if conversion == "number":
        return to_double(J.get(item, p, "string"))
    if conversion == "whole":
        return to_whole(J.get(item, p, "string"))
    return J.get(item, p, conversion)


def catalog_items(pages: DataFrame) -> DataFrame:
    """One row per item of every usable page: provenance, ``pos`` and the item as VARIANT.

    The payload is parsed once: unusable pages yield a null item array, so the generator
    itself drops them.
    """
    usable = (F.col("status") == 200) & J.looks_like_object(F.col("payload"))
    items = F.when(usable, J.array_of(J.parse(F.col("payload")), "$.items"))
    # posexplode_outer plus a filter on pos: a plain posexplode makes Spark infer a filter
    # on the array's size, which would parse every payload a second time.
    exploded = pages.select(*PROVENANCE, F.posexplode_outer(items).alias("pos", "item"))
    return exploded.filter(F.col("pos").isNotNull())


def catalog_listings(pages: DataFrame, columns: list[str] | None = None, dedupe: bool = True) -> DataFrame:
    """Typed listing rows (provenance, ``pos`` and the requested listing columns).

    Only the requested columns are extracted, then rows landed twice are dropped on the
    listing key, so the shuffle carries just those columns.
    """
    wanted = LISTING_COLUMNS if columns is None else columns
    spec = {name: (keys, conv) for name, keys, conv in LISTING_FIELDS}
    items = catalog_items(pages)
    out = items.select(*PROVENANCE, F.col("pos").cast("int").alias("pos"),
                       *[field_expr(F.col("item"), *spec[c]).alias(c) for c in wanted])
    return out.dropDuplicates(LISTING_KEY) if dedupe else out


def flatten_catalog_items(pages: DataFrame) -> DataFrame:
    """The full listing table in its published column order."""
    return catalog_listings(pages).select(
        "run_id", "brand_id", "category_id", "captured_at", "page_seq", "pos", *LISTING_COLUMNS)


def coerce_numeric(pages: DataFrame) -> DataFrame:
    """The eight numeric listing fields, coerced from text (bad text gives null)."""
    return catalog_listings(pages, NUMERIC_COLUMNS).select(*LISTING_KEY, *NUMERIC_COLUMNS)


def category_names(taxonomy: DataFrame) -> DataFrame:
    """``category_id -> category_name, taxonomy_pos``; the earliest taxonomy position wins."""
    return first_by_position(taxonomy.filter(F.col("category_id").isNotNull()),
                             ["category_id"], ["category_name"], "taxonomy_pos")


def attach_category(listings: DataFrame, taxonomy: DataFrame, strict: bool = False) -> DataFrame:
    """Left-join the category name on ``category_id``; never changes the row count."""
    names = category_names(taxonomy)
    out = listings.join(names.select("category_id", "category_name"), "category_id", "left")
    if strict:
        out = out.withColumn("category_name", strict_lookup(F.col("category_name"), "unknown category id"))
    return out


def filter_brand_category(listings: DataFrame, brands: DataFrame, categories: DataFrame) -> DataFrame:
    """Keep listings whose page brand and category are in the key tables (semi joins;
    null ids never match, multiplicity is kept)."""
    kept = listings.join(brands.select("brand_id").filter(F.col("brand_id").isNotNull())
                                           .distinct(), "brand_id", "left_semi")
    return kept.join(categories.select("category_id").filter(F.col("category_id").isNotNull())
                                       .distinct(), "category_id", "left_semi")
