"""Landed catalog pages: provenance from archive paths, capture stamps and the raw archive.

Archive paths have the form ``{brand}/{category}/{yyyyMMdd_HHmmss}_p{page}.json``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from resale_analytics.functions import json_values as J
from resale_analytics.functions.stamps import capture_stamp, iso_time, parse_stamp, truncate_to_second, utc_date
from resale_analytics.sources.batches import first_deliveries, last_batch, read_batches, with_places, write_batch

PATH_PATTERN = r"^([^/]*)/([^/]*)/([^/]*)$"


def _integer(text: Column) -> Column:
    return F.when(text.rlike(r"^[0-9]+$"), text.try_cast("bigint"))


def scan_landed_pages(pages: DataFrame) -> DataFrame:
    """Brand, category, capture stamp and page recovered from each page's path, and whether
    they agree with the stored columns."""
    d = pages.select("run_id", "page_seq", "file_path", "brand_id", "category_id", "captured_at", "page").distinct()
    parts = F.split(F.col("file_path"), "/")
    third = F.when(F.size(parts) >= 3, F.get(parts, 2))
    page_text = F.regexp_extract(third, r"_p([0-9]+)\.json$", 1)
    out = d.select(
        "run_id", "page_seq", "file_path", "brand_id", "category_id", "captured_at", "page",
        _integer(F.get(parts, 0)).alias("path_brand_id"),
        _integer(F.get(parts, 1)).alias("path_category_id"),
        parse_stamp(F.substring(third, 1, 15)).alias("path_stamp"),
        F.when(page_text != "", page_text.try_cast("int")).alias("path_page"))
    agree = ((F.col("path_brand_id") == F.col("brand_id")) & (F.col("path_category_id") == F.col("category_id"))
             & (F.col("path_stamp") == truncate_to_second(F.col("captured_at"))) & (F.col("path_page") == F.col("page")))
    return out.select("run_id", "page_seq", "file_path", "path_brand_id", "path_category_id", "path_stamp",
                      "path_page", agree.alias("path_agrees"))


def capture_stamps(pages: DataFrame) -> DataFrame:
    d = pages.select("run_id", "page_seq", "captured_at").dropDuplicates(["run_id", "page_seq"])
    stamp = capture_stamp(F.col("captured_at"))
    return d.select("run_id", "page_seq", stamp.alias("stamp"), iso_time(F.col("captured_at")).alias("iso_time"),
                    utc_date(F.col("captured_at")).alias("capture_date"), parse_stamp(stamp).alias("stamp_back"))


ARCHIVE_SCHEMA = ("run_id bigint, page_seq bigint, file_name string, payload string, "
                  "brand_id bigint, category_id bigint")


def archive_rows(pages: DataFrame) -> DataFrame:
    """Successful pages under the name that the collector's archive gives them."""
    ok = pages.filter((F.col("status") == 200) & J.json_object(F.col("payload"), J.parse(F.col("payload"))))
    name = F.concat(capture_stamp(F.col("captured_at")), F.lit("_p"), F.col("page").cast("string"), F.lit(".json"))
    return ok.select("run_id", "page_seq", name.alias("file_name"), "payload", "brand_id", "category_id")


def archive_raw_pages(pages: DataFrame, archive_dir: str) -> None:
    """Append successful payloads, read from Parquet files, to a JSON-lines archive by brand and category.

    A small table of page keys beside the archive tells which pages it has, so appending the same
    pages again adds nothing.  Neither the archive nor any payload is read or moved for that: each
    task writes the pages it has read.
    """
    spark, keys = pages.sparkSession, f"{archive_dir}_keys"
    last = last_batch(spark, keys)
    number = 0 if last is None else last + 1
    new = first_deliveries(with_places(pages), ["run_id", "page_seq"], keys, number, archive_dir)
    write_batch(archive_rows(new), archive_dir, number, ["brand_id", "category_id"], "json")


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    return read_batches(spark, archive_dir, ARCHIVE_SCHEMA, format="json").select(
        "brand_id", "category_id", "run_id", "page_seq", "file_name", "payload")


def read_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stored catalog responses laid out as ``{brand}/{category}/{yyyyMMdd_HHmmss}_p{page}.json``
    under ``folder``: one row per file with its body and the brand, category, capture time and
    page recovered from the path.  Files are read whole, in parallel, one row each."""
    files = (spark.read.option("wholetext", "true").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.json").text(folder)
             .select(F.col("_metadata.file_path").alias("_full"), F.col("value").alias("payload")))
    rel = F.regexp_extract(F.col("_full"), r"([^/]+/[^/]+/[^/]+\.json)$", 1)
    parts = F.split(rel, "/")
    name = F.get(parts, 2)
    page_text = F.regexp_extract(name, r"_p([0-9]+)\.json$", 1)
    return files.select(
        rel.alias("file_path"),
        _integer(F.get(parts, 0)).alias("brand_id"),
        _integer(F.get(parts, 1)).alias("category_id"),
        parse_stamp(F.substring(name, 1, 15)).alias("captured_at"),
        F.when(page_text != "", page_text.try_cast("int")).alias("page"),
        "payload")

