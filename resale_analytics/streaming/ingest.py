"""Streaming ingest of catalog and product-sheet pages into typed tables.

Pages delivered before, in the same or an earlier batch, are left out by a table of page keys.
Every other page is parsed once, and one write serves both outputs: rows are stored by outcome, so
the typed table is the part of the usable pages, and the quarantine holds the others with the start
of their bodies.  Progress lives in the checkpoint folder, so a restarted stream resumes with the
next unread files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resale_analytics.operators import catalog, quality, sheets
from resale_analytics.sources.batches import columns_of, first_deliveries, read_batches, write_batch
from resale_analytics.streaming.common import run_available, stream_table

ARTICLE_KEY = ["run_id", "offset", "pos", "choice_pos"]


def catalog_rows(pages: DataFrame) -> DataFrame:
    """Typed listings of usable pages, and a row without ``pos`` for every failed page."""
    listings = [catalog.field_expr(F.col("record"), keys, conversion).alias(name) for name, keys, conversion in catalog.LISTING_FIELDS]
    return (quality.page_records(pages, "catalog").filter("pos is not null or body_head is not null")
            .select(*catalog.PROVENANCE, "pos", *listings, F.col("status").alias("http_status"), "body_head", "outcome"))


def sheet_rows(pages: DataFrame) -> DataFrame:
    """Articles of usable pages, and a row without ``choice_pos`` for every failed page."""
    products = quality.page_records(pages, "sheet").withColumnRenamed("record", "product")
    return (sheets.explode_articles(products, keep_all=True).filter("choice_pos is not null or body_head is not null")
            .select(*ARTICLE_KEY, *sheets.ARTICLE_COLUMNS, "brand_name", "captured_at", F.col("status").alias("http_status"), "body_head", "outcome"))


def _run(spark: SparkSession, source: str, out_dir: str, key: list[str], rows_of: Callable[[DataFrame], DataFrame],
         max_files_per_trigger: int | None) -> dict[str, str]:
    paths = {"table": f"{out_dir}/table", "keys": f"{out_dir}/page_keys", "checkpoint": f"{out_dir}/_checkpoint"}
    stream = stream_table(spark, source, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(rows_of(first_deliveries(batch, key, paths["keys"], batch_id)), paths["table"], batch_id, ["outcome"])

    run_available(stream, handle, paths["checkpoint"])
    return paths | {"columns": columns_of(rows_of(spark.createDataFrame([], stream.schema)))}


def run_catalog_ingest(spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None) -> dict[str, str]:
    """Ingest catalog pages from ``source`` into the typed listing table under ``out_dir``."""
    return _run(spark, source, out_dir, ["run_id", "page_seq"], catalog_rows, max_files_per_trigger)


def run_sheet_ingest(spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None) -> dict[str, str]:
    """Ingest product-sheet pages into the article table under ``out_dir``."""
    return _run(spark, source, out_dir, ["run_id", "offset"], sheet_rows, max_files_per_trigger)


def read_table_output(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """The typed rows of all usable pages."""
    rows = read_batches(spark, paths["table"], paths["columns"])
    return rows.filter(F.col("outcome") == "ok").drop("batch_id", "http_status", "body_head", "outcome")


def read_quarantine(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Failed pages: their key, capture time, status, outcome and the start of their bodies."""
    rows = read_batches(spark, paths["table"], paths["columns"]).filter(F.col("outcome") != "ok")
    key = "page_seq" if "page_seq" in rows.columns else "offset"
    return rows.select("run_id", key, "captured_at", "http_status", "outcome", "body_head")
