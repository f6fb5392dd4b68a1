"""URL builders for the sheet and search feeds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Site base of search listings; links are paths under it.
SEARCH_SITE_BASE = "https://www.reprise-mode.example"


def product_url(domain: Column, slug: Column) -> Column:
    """``https://{domain}/products/{slug}``, a null piece counting as ''."""
    return F.concat(F.lit("https://"), F.coalesce(domain, F.lit("")), F.lit("/products/"),
                    F.coalesce(slug, F.lit("")))


def article_url(domain: Column, deep_link: Column) -> Column:
    """Domain plus the choice's ``@id`` path, or '' when the path is empty or missing."""
    ok = deep_link.isNotNull() & (deep_link != "")
    return F.when(ok, F.concat(F.lit("https://"), F.coalesce(domain, F.lit("")), deep_link)).otherwise(F.lit(""))


def listing_url(link: Column, base: str = SEARCH_SITE_BASE) -> Column:
    """Site base plus the listing link; null when the link is null."""
    return F.when(link.isNotNull(), F.concat(F.lit(base), link))
