"""Headered UTF-8 CSV files that read back to the same rows.

Text is quoted with ``"`` and quotes are doubled, so commas, quotes and line breaks inside
values survive; reading uses a declared schema (never inference) and multi-line records.
An empty string reads back as null, as CSV cannot tell the two apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CSV_OPTIONS = {"header": "true", "encoding": "UTF-8", "quote": '"', "escape": '"', "multiLine": "true",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

PRICE_LIST_SCHEMA = "id string, price_resale bigint, price_origin bigint, price_offer bigint, state string"


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    df.write.mode(mode).options(**CSV_OPTIONS).option("quoteAll", "false").csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)


def round_trip(df: DataFrame, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Write ``df`` as CSV at ``path`` and read it back with ``schema`` (default: its own)."""
    write_csv(df, path)
    return read_csv(df.sparkSession, path, schema or df.schema)
