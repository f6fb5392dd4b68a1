"""Small landed tables built in tests.  All values are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

CATALOG_SCHEMA = ("file_path string, run_id bigint, brand_id bigint, category_id bigint, captured_at timestamp, "
                  "landed_at timestamp, page_seq bigint, page int, status int, payload string")
SEARCH_SCHEMA = ("run_id bigint, brand_id bigint, link string, universe_id bigint, parent_cat_id bigint, cat_id bigint, "
                 "sub_cat_id bigint, page int, captured_at timestamp, landed_at timestamp, status int, payload string")
SHEET_SCHEMA = ("run_id bigint, brand_name string, offset bigint, page_limit int, captured_at timestamp, "
                "landed_at timestamp, status int, payload string")
CURSOR_SCHEMA = "brand_id bigint, category_id bigint, last_seen_item_id bigint, updated_at timestamp"
TAXONOMY_SCHEMA = "taxonomy_pos int, category_id bigint, category_name string"

T0 = dt.datetime(2026, 1, 5, 10, 0, 0)


def at(minutes: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def items_payload(ids, **extra) -> str:
    return json.dumps({"items": [{"id": i, "title": f"item {i}", **extra} for i in ids]})


def catalog_page(run_id, page_seq, payload, brand=1, category=10, status=200, minute=None) -> tuple:
    when = at(minute if minute is not None else run_id * 100 + page_seq)
    path = f"{brand}/{category}/{when:%Y%m%d_%H%M%S}_p{page_seq}.json"
    return (path, run_id, brand, category, when, when, page_seq, page_seq, status, payload)


def catalog_pages(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, CATALOG_SCHEMA)


def search_page(run_id, page, items, brand=2171, link="/maison-orsel/", universe=1, parent=104, cat=None, sub=None,
                status=200, minute=None, count=None) -> tuple:
    when = at(minute if minute is not None else run_id * 100 + page)
    body = {"items": items}
    if count is not None:
        body["facets"] = {"fields": {"brand": [{"value": str(brand), "count": count}]}}
    return (run_id, brand, link, universe, parent, cat, sub, page, when, when, status, json.dumps(body))


def search_pages(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, SEARCH_SCHEMA)


def sheet_page(run_id, offset, payload, brand="Galerie Castin", limit=100, status=200, minute=None) -> tuple:
    when = at(minute if minute is not None else run_id * 100 + offset)
    return (run_id, brand, offset, limit, when, when, status, payload if isinstance(payload, str) else json.dumps(payload))


def sheet_pages(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, SHEET_SCHEMA)
