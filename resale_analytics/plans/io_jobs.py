"""File round trips: the price list and the sheet export as headered CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from resale_analytics.plans.sheet_jobs import export_articles, run_sheet_export
from resale_analytics.session import fresh_output_dir
from resale_analytics.sources import csv_io
from resale_analytics.sources.tables import read_table

ARTICLE_CSV_SCHEMA = (
    "product_id string, product_title string, product_slug string, product_url string, domain string, "
    "article_id string, article_slug string, article_title string, article_url string, price_eur double, "
    "state string, size string, type string, brand string, color string, gender string, season string, "
    "category string, sub_category string, collection string, color_image string, size_filters string, "
    "description string, information string, published_at string, photos_count int, first_photo string")


def scan_csv_price_list(spark: SparkSession, base: str) -> DataFrame:
    """Write the price list as headered CSV and read it back with the declared schema."""
    out = fresh_output_dir(spark, "price_list_csv")
    csv_io.write_csv(read_table(spark, base, "price_list"), out)
    return csv_io.read_csv(spark, out, csv_io.PRICE_LIST_SCHEMA)


def export_csv(spark: SparkSession, base: str) -> DataFrame:
    """Write the article file and the price summary file; return the article file read back."""
    paths = run_sheet_export(export_articles(spark, base), fresh_output_dir(spark, "sheet_csv_export"))
    back = csv_io.read_csv(spark, paths["articles_csv"], ARTICLE_CSV_SCHEMA)
    return back.select("product_id", "article_id", "article_title", "price_eur", "state", "description")
