"""Payloads that are unusual but valid, or broken in ways a lenient parser accepts (all made up for the test)."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from resale_analytics.functions import json_values as J
from resale_analytics.operators.search import item_key
from resale_analytics.sources.tables import read_table


@pytest.fixture(scope="module", autouse=True)
def _settings(spark, odd):
    read_table(spark, odd, "search_taxonomy")  # sets how repeated keys are read


@pytest.mark.parametrize("text, ok", [
    ('{"a":1}', True), ('{"a":1,"a":2}', True), (' {"a":[1,2]} ', True), ('{"a":1} x', False), ('{"a":1}{"b":2}', False),
    ('{"a":1},{"b":2}', False), ("", False), ("{", False), (None, False)])
def test_payload_is_one_whole_value(spark, text, ok):
    row = spark.createDataFrame([(text,)], "t string").select(J.parse(F.col("t")).isNotNull().alias("ok")).first()
    assert row.ok is ok


def test_last_of_repeated_keys_counts(spark):
    df = spark.createDataFrame([('{"a":1,"a":2}',)], "t string")
    assert df.select(J.get(J.parse(F.col("t")), "$.a", "int").alias("a")).first().a == 2


@pytest.mark.parametrize("text, key", [('{"id":" 12 "}', None), ('{"id":"12"}', 12), ('{"id":"9007199254740993.0"}', 9007199254740993)])
def test_listing_ids_are_exact(spark, text, key):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(item_key(J.parse(F.col("t"))).alias("k")).first().k == key
