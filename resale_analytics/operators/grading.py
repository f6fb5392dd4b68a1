"""Condition grades of search listings from their stored product pages.

Pages are keyed by exact URL; the latest fetch of a URL is its page.  Listings join to the
grade of their page by full URL (site base plus the listing link), never by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resale_analytics.functions import json_values as J
from resale_analytics.functions.condition import DESC_LIST_CLASS, extract_condition
from resale_analytics.functions.urls import SEARCH_SITE_BASE, listing_url
from resale_analytics.operators.search import search_listings


def grade_pages(product_pages: DataFrame, css_class: str = DESC_LIST_CLASS) -> DataFrame:
    return product_pages.select("url", "fetched_at", extract_condition(F.col("html"), css_class).alias("condition"))


def latest_pages(product_pages: DataFrame) -> DataFrame:
    """One page per URL: html and fetch time of the latest fetch, and the fetch count."""
    return (product_pages.groupBy("url")
            .agg(F.max_by(F.struct("html", "fetched_at"), "fetched_at").alias("_p"), F.count(F.lit(1)).alias("fetch_count"))
            .select("url", F.col("_p")["html"].alias("html"), F.col("_p")["fetched_at"].alias("fetched_at"),
                    "fetch_count"))


def page_grades(product_pages: DataFrame, css_class: str = DESC_LIST_CLASS) -> DataFrame:
    """``url -> condition`` of each URL's latest page.  Grading runs before the shuffle, so
    only the grade, not the html, crosses the network."""
    graded = grade_pages(product_pages, css_class)
    return (graded.groupBy("url").agg(F.max_by("condition", "fetched_at").alias("condition")))


def listing_links(pages: DataFrame, base: str = SEARCH_SITE_BASE) -> DataFrame:
    fields = {"url": lambda item: listing_url(J.string_or_null(J.get(item, "$.link")), base)}
    return search_listings(pages, fields)


def enrich_condition(listing_rows: DataFrame, grades: DataFrame) -> DataFrame:
    """Left join of every listing occurrence to its page grade; the row count is kept
    (grades are unique per URL)."""
    return listing_rows.join(grades, "url", "left")


def condition_enrichment(listing_rows: DataFrame, grades: DataFrame) -> DataFrame:
    """One row per distinct listing URL: its grade and how many listing items carry it."""
    counts = listing_rows.filter(F.col("url").isNotNull()).groupBy("url").agg(F.count(F.lit(1)).alias("listing_count"))
    return counts.join(grades, "url", "left").select("url", "condition", "listing_count")
