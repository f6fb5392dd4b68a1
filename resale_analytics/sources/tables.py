"""Landed tables: one Parquet dataset per table name under a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MARKETPLACE_TABLES = (
    "catalog_pages", "catalog_cursors", "catalog_taxonomy", "search_pages", "search_taxonomy",
    "product_pages", "snapshot_files", "sheet_pages", "price_list", "brand_registry",
)


def allow_repeated_keys(spark: SparkSession) -> None:
    """Payloads may repeat a key inside an object, which JSON allows; the last value then counts."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read ``{base}/{name}.parquet``; Parquet keeps filters and projections at the scan."""
    allow_repeated_keys(spark)
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")
