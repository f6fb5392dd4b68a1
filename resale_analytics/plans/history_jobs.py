"""Jobs that follow listings through the first collection and the rounds after it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from resale_analytics.operators import histories
from resale_analytics.session import fresh_output_dir
from resale_analytics.sources.tables import read_table


def all_rounds(spark: SparkSession, base: str, feed: str) -> DataFrame:
    return read_table(spark, base, f"{feed}_pages").unionByName(read_table(spark, base, f"{feed}_rounds"))


def listing_lifecycle(spark: SparkSession, base: str) -> DataFrame:
    """Writes every listing's history and, from it, the time to sale per category; returns the histories."""
    out = fresh_output_dir(spark, "listing_lifecycle")
    histories.listing_lifecycle(all_rounds(spark, base, "catalog")).write.parquet(f"{out}/listings")
    stored = spark.read.parquet(f"{out}/listings")
    histories.time_to_sale(stored).write.parquet(f"{out}/time_to_sale")
    return stored


def search_rank_drift(spark: SparkSession, base: str) -> DataFrame:
    return histories.search_rank_drift(all_rounds(spark, base, "search"))
