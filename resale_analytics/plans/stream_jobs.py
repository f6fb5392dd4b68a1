"""Streaming jobs run to completion over the landed tables (``availableNow`` trigger)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from resale_analytics.session import fresh_output_dir
from resale_analytics.sources.tables import read_table
from resale_analytics.streaming import delta, grading, ingest, snapshots


def _source(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def stream_catalog_ingest(spark: SparkSession, base: str) -> DataFrame:
    paths = ingest.run_catalog_ingest(spark, _source(base, "catalog_pages"), fresh_output_dir(spark, "stream_ingest"))
    return ingest.read_table_output(spark, paths).select("run_id", "page_seq", "pos", "brand_id", "category_id", "id",
                                                         "price_amount")


def stream_sheet_ingest(spark: SparkSession, base: str) -> DataFrame:
    paths = ingest.run_sheet_ingest(spark, _source(base, "sheet_pages"), fresh_output_dir(spark, "stream_sheets"))
    return ingest.read_table_output(spark, paths).select("run_id", "offset", "pos", "choice_pos", "article_id",
                                                         "price_eur")


def stream_catalog_delta(spark: SparkSession, base: str) -> DataFrame:
    paths = delta.run_catalog_delta(spark, _source(base, "catalog_pages"), read_table(spark, base, "catalog_cursors"),
                                    read_table(spark, base, "catalog_taxonomy"), fresh_output_dir(spark, "stream_delta"))
    return delta.current_listings(spark, paths).select("run_id", "brand_id", "category_id", "page_seq", "pos",
                                                       "item_id", "title", "category_name")


def stream_daily_snapshots(spark: SparkSession, base: str) -> DataFrame:
    paths = snapshots.run_daily_snapshots(spark, _source(base, "search_pages"), fresh_output_dir(spark, "stream_snapshots"))
    return snapshots.read_snapshots(spark, paths)


def stream_condition_grading(spark: SparkSession, base: str) -> DataFrame:
    paths = grading.run_condition_grading(spark, _source(base, "product_pages"), fresh_output_dir(spark, "stream_grades"))
    return grading.read_current_grades(spark, paths)
