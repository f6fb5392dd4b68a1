"""Product-sheet feed: envelopes, products, articles and brand domains.

A sheet page holds products in one of four shapes: ``{"results": [...]}``,
``{"hits": [...]}``, one bare product object, or a bare array.  Each product's ``choices``
are its sellable articles; an article row repeats its product's context.  Rows landed twice
share ``(run_id, offset)`` and are removed on ``(run_id, offset, pos)`` after extraction.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from resale_analytics.functions import json_values as J
from resale_analytics.functions.urls import article_url, product_url
from resale_analytics.operators.common import strict_lookup

PAGE_KEY = ["run_id", "offset"]
ARTICLE_TEXT_FIELDS = ["state", "size", "type", "brand", "color", "gender", "season", "category",
                       "sub_category", "collection", "color_image", "size_filters", "description", "information"]
ARTICLE_COLUMNS = [
    "product_id", "product_title", "product_slug", "product_url", "domain", "article_id", "article_slug",
    "article_title", "article_url", "price_eur", *ARTICLE_TEXT_FIELDS, "published_at", "photos_count",
    "first_photo",
]


def envelope(payload: Column, doc: Column) -> tuple[Column, Column]:
    """(batch of products as ARRAY<VARIANT>, reported total) for any envelope shape."""
    is_obj = J.looks_like_object(payload)
    has_results = J.get(doc, "$.results").isNotNull()
    has_hits = J.get(doc, "$.hits").isNotNull()
    results, hits = J.array_of(doc, "$.results"), J.array_of(doc, "$.hits")
    batch = (F.when(doc.isNull(), F.lit(None).cast("array<variant>"))
             .when(is_obj & has_results, results).when(is_obj & has_hits, hits)
             .when(is_obj, F.array(doc)).otherwise(J.array_of(doc)))

    def total_or_length(key: str, arr: Column) -> Column:
        t = J.get(doc, f"$.{key}")
        return F.when(t.isNotNull(), J.whole_or_null(t)).otherwise(F.size(arr).cast("bigint"))

    total = (F.when(is_obj & has_results, total_or_length("total", results))
             .when(is_obj & has_hits, total_or_length("estimatedTotalHits", hits))
             .when(is_obj, F.lit(1).cast("bigint")).otherwise(F.size(batch).cast("bigint")))
    return batch, total


def classify_sheet_pages(pages: DataFrame) -> DataFrame:
    """Adds ``doc``, ``usable`` (status 200 and parsable JSON) and ``batch_size``."""
    doc = J.parse(F.col("payload"))
    batch, _ = envelope(F.col("payload"), doc)
    usable = (F.col("status") == 200) & doc.isNotNull()
    return (pages.withColumn("doc", doc).withColumn("usable", F.coalesce(usable, F.lit(False)))
            .withColumn("batch_size", F.when(F.col("usable"), F.coalesce(F.size(batch), F.lit(0)))))


def sheet_products(pages: DataFrame, fields: dict[str, Callable[[Column], Column]] | None = None,
                   page_columns: list[str] | None = None) -> DataFrame:
    """One row per product of every distinct usable sheet page: page columns, ``pos``,
    ``total`` and the requested fields of the product VARIANT (or ``product`` itself)."""
    keep = page_columns or ["run_id", "brand_name", "offset", "page_limit", "captured_at"]
    parsed = pages.select(*keep, *[c for c in PAGE_KEY if c not in keep], "payload",
                          F.when(F.col("status") == 200, J.parse_exact(F.col("payload"))).alias("doc"))
    batch, total = envelope(F.col("payload"), F.col("doc"))
    exploded = (parsed.select(*keep, *[c for c in PAGE_KEY if c not in keep], total.alias("total"),
                              F.posexplode_outer(batch).alias("pos", "product"))
                .filter(F.col("pos").isNotNull()))
    extracted = exploded.select(*keep, *[c for c in PAGE_KEY if c not in keep], "total",
                                F.col("pos").cast("int").alias("pos"),
                                *([fn(F.col("product")).alias(n) for n, fn in fields.items()] if fields
                                  else [F.col("product")]))
    out = list(fields) if fields else ["product"]
    return extracted.dropDuplicates([*PAGE_KEY, "pos"]).select(*keep, *[c for c in PAGE_KEY if c not in keep],
                                                              "pos", "total", *out)


def unwrap_envelope(pages: DataFrame) -> DataFrame:
    fields = {
        "product_id": lambda p: J.text_or_default(J.get(p, "$.id")),
        "choice_count": lambda p: F.coalesce(F.size(J.array_of(p, "$.choices")), F.lit(0)).cast("int"),
    }
    return sheet_products(pages, fields, ["run_id", "offset"]).select(
        "run_id", "offset", "pos", "product_id", "choice_count", "total")


def price_eur(choice: Column) -> Column:
    """Article price in euros: a non-zero JSON number over 100, otherwise 0."""
    v = J.number_or_null(J.get(choice, "$.price"))
    return F.when(v != 0, v / F.lit(100.0)).otherwise(F.lit(0.0))


def explode_articles(products: DataFrame, domain: Column | None = None, keep_all: bool = False) -> DataFrame:
    """One row per choice of each product (products without choices give none, or with
    ``keep_all`` one without ``choice_pos``), with the product's context.  ``domain`` replaces the
    payload's ``_domain`` when given."""
    p = F.col("product")
    dom = domain if domain is not None else J.text_or_default(J.get(p, "$._domain"))
    base = products.select(*[c for c in products.columns if c != "product"],
                           J.text_or_default(J.get(p, "$.id")).alias("product_id"),
                           J.text_or_default(J.get(p, "$.title")).alias("product_title"),
                           J.text_or_default(J.get(p, "$.slug")).alias("product_slug"),
                           dom.alias("domain"),
                           F.posexplode_outer(J.array_of(p, "$.choices")).alias("choice_pos", "c"))
    base = base if keep_all else base.filter(F.col("choice_pos").isNotNull())
    c = F.col("c")

    def text(key: str) -> Column:
        return J.text_or_default(J.get(c, J.path(key)))

    deep_link = J.string_or_null(J.get(c, "$['@id']"))
    photos = J.array_of(c, "$.photos")
    return base.select(
        *[x for x in base.columns if x not in ("c", "choice_pos", "product_id", "product_title", "product_slug",
                                               "domain")],
        F.col("choice_pos").cast("int").alias("choice_pos"),
        "product_id", "product_title", "product_slug",
        product_url(F.col("domain"), F.col("product_slug")).alias("product_url"),
        "domain",
        text("id").alias("article_id"), text("slug").alias("article_slug"), text("title").alias("article_title"),
        article_url(F.col("domain"), deep_link).alias("article_url"),
        price_eur(c).alias("price_eur"),
        *[text(k).alias(k) for k in ARTICLE_TEXT_FIELDS],
        text("publishedAt").alias("published_at"),
        F.coalesce(F.size(photos), F.lit(0)).cast("int").alias("photos_count"),
        J.as_text(F.get(photos, 0)).alias("first_photo"),
    )


def fill_defaults(products: DataFrame) -> DataFrame:
    """The sheet default rule on three choice fields, with where ``sub_category`` came from."""
    rows = products.select(*[x for x in products.columns if x != "product"],
                           F.posexplode_outer(J.array_of(F.col("product"), "$.choices")).alias("choice_pos", "c")).filter("choice_pos is not null")
    sub = J.get(F.col("c"), "$.sub_category")
    origin = (F.when(sub.isNull(), "absent").when(F.is_variant_null(sub), "null")
              .when(J.is_string(sub) & (J.get(sub, "$", "string") == ""), "empty").otherwise("value"))
    return rows.select(*[x for x in rows.columns if x not in ("c", "choice_pos")],
                       F.col("choice_pos").cast("int").alias("choice_pos"),
                       *[J.text_or_default(J.get(F.col("c"), f"$.{k}")).alias(k) for k in ("sub_category", "state", "type")],
                       origin.alias("sub_category_origin"))


def article_url_list(products: DataFrame) -> DataFrame:
    p = F.col("product")
    dom = F.coalesce(J.string_or_null(J.get(p, "$._domain")), J.as_text(J.get(p, "$._domain")), F.lit(""))
    links = F.transform(J.array_of(p, "$.choices"), lambda ch: J.string_or_null(J.get(ch, "$['@id']")))
    urls = F.transform(F.filter(F.coalesce(links, F.array().cast("array<string>")),
                                lambda u: u.isNotNull() & (u != "")),
                       lambda u: F.concat(F.lit("https://"), dom, u))
    return products.select("run_id", "offset", "pos", J.text_or_default(J.get(p, "$.id")).alias("product_id"),
                           urls.alias("article_urls"), F.size(urls).cast("int").alias("url_count"))


def brand_domains(runs: DataFrame, registry: DataFrame, strict: bool = False) -> DataFrame:
    """Registry lookup on the lower-cased requested brand name; a miss gives nulls."""
    reg = registry.select(F.col("brand_name").alias("_key"), "brand_id", "domain")
    out = runs.join(reg, F.lower(runs["brand_name"]) == reg["_key"], "left").drop("_key")
    if strict:
        out = out.withColumn("domain", strict_lookup(F.col("domain"), "brand not in the registry"))
    return out


def trimmed_sheet_pages(pages: DataFrame) -> DataFrame:
    """Page keys a run keeps: before its first failed page, and up to and including its first
    page holding fewer products than ``page_limit``.  The two cut points are per-run minima
    (combined map-side), so even a run holding most pages never lands in one task."""
    summary = (classify_sheet_pages(pages)
               .select("run_id", "offset", "page_limit", "usable", "batch_size")
               .dropDuplicates(PAGE_KEY))
    cuts = summary.groupBy("run_id").agg(
        F.min(F.when(~F.col("usable"), F.col("offset"))).alias("_failed_at"),
        F.min(F.when(F.col("usable") & (F.col("batch_size") < F.col("page_limit")), F.col("offset"))).alias("_short_at"))
    kept = summary.join(cuts, "run_id").filter(
        F.col("usable")
        & (F.col("_failed_at").isNull() | (F.col("offset") < F.col("_failed_at")))
        & (F.col("_short_at").isNull() | (F.col("offset") <= F.col("_short_at"))))
    return kept.select("run_id", "offset")
