"""Landing-health jobs across the three feeds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resale_analytics.operators import quality
from resale_analytics.session import fresh_output_dir
from resale_analytics.sources.tables import read_table

# Columns on which repeated landings of a page are known to agree, per feed.
COPY_KEYS = {"catalog": ["run_id", "page_seq"], "search": None, "sheet": ["run_id", "offset"]}


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def triaged(spark: SparkSession, base: str) -> DataFrame:
    return _union([quality.triage(read_table(spark, base, t), feed).select(*quality.TRIAGE_COLUMNS)
                   for feed, t in quality.FEED_TABLES.items()])


def triage_pages(spark: SparkSession, base: str) -> DataFrame:
    """Outcome of every landed page.  The triage is written once; failures are then copied
    from it into a quarantine partitioned by outcome."""
    out = fresh_output_dir(spark, "triage")
    triaged(spark, base).write.parquet(f"{out}/pages")
    rows = spark.read.parquet(f"{out}/pages")
    quality.write_quarantine(rows.filter(~F.col("outcome").isin("ok", "empty")), f"{out}/quarantine")
    return rows


def ingest_quality_report(spark: SparkSession, base: str) -> DataFrame:
    return quality.ingest_quality_report(triaged(spark, base))


def landing_lag(spark: SparkSession, base: str) -> DataFrame:
    return _union([quality.landing_lag(read_table(spark, base, t), feed) for feed, t in quality.FEED_TABLES.items()])


def dedupe_landings(spark: SparkSession, base: str) -> DataFrame:
    """Repeated landings per feed and landing date; writes one copy of every page per feed."""
    out = fresh_output_dir(spark, "deduplicated_pages")
    for feed, t in quality.FEED_TABLES.items():
        quality.deduplicated_pages(read_table(spark, base, t), COPY_KEYS[feed]).write.parquet(f"{out}/{feed}")
    return _union([quality.dedupe_counts(read_table(spark, base, t), feed) for feed, t in quality.FEED_TABLES.items()])
