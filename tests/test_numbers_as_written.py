"""Numbers that reports show as text keep the form in which the feed wrote them (all pages are made up for the test)."""

import pytest
from pyspark.sql import functions as F

from builders import search_page, search_pages, sheet_page, sheet_pages
from resale_analytics.functions import json_values as J
from resale_analytics.operators import search, sheets


@pytest.mark.parametrize("text, path, shown", [
    ('{"a":12.50}', "$.a", "12.50"), ('{"a":[1e3,-0.0]}', "$.a", "[1e3,-0.0]"), ('{"a":"12.50"}', "$.a", "12.50"), ('{"a":{"b":38.0,"c":"7"}}', "$.a", '{"b":38.0,"c":"7"}'),
    (r'{"x 1":"\\\" 2, 3","a":4.0}', "$.a", "4.0"), ('{"a":true}', "$.a", "true"), ('{"a":null}', "$.a", None), ('{"a":01}', "$.a", None), ('{1:2,"a":3}', "$.a", None),
    ('{"a":1.}', "$.a", None), ('{"a":1 2}', "$.a", None), ('[9007199254740993.10]', "$[0]", "9007199254740993.10"), ('{"a":"%s","b":5.0}' % ('"1, ' * 50000).replace('"', r'\"'), "$.b", "5.0")])
def test_text_of_values(spark, text, path, shown):
    row = spark.createDataFrame([(text,)], "t string").select(J.as_text(J.get(J.parse_exact(F.col("t")), path)).alias("v")).first()
    assert row.v == shown


def test_types_of_marked_numbers(spark):
    value = J.get(J.parse_exact(F.col("t")), "$.a")
    df = spark.createDataFrame([('{"a":2.50}',), ('{"a":"2.50"}',), ('{"a":[]}',)], "t string")
    got = df.select(J.is_number(value), J.is_string(value), J.number_or_null(value), J.string_or_null(value), J.whole_or_null(value)).collect()
    assert [tuple(r) for r in got] == [(True, False, 2.5, None, 2), (False, True, None, "2.50", 2), (False, False, None, None, None)]


def test_articles_keep_numbers(spark):
    product = '{"id":7.0,"title":"t","choices":[{"id":12.50,"price":1999.5,"size":38.0,"state":1e3,"sub_category":[1.0,"x"],"@id":5.0}]}'
    products = sheets.sheet_products(sheet_pages(spark, [sheet_page(1, 0, '{"results":[%s],"total":3.0}' % product)]))
    row = sheets.explode_articles(products).first()
    assert (row.product_id, row.article_id, row.price_eur, row.size, row.state, row.sub_category, row.total) == ("7.0", "12.50", 19.995, "38.0", "1e3", '[1.0,"x"]', 3)
    assert row.article_url == ""
    filled = sheets.fill_defaults(products).first()
    assert (filled.sub_category, filled.state, filled.type, filled.sub_category_origin) == ('[1.0,"x"]', "1e3", "", "value")


def test_facets_of_listings_without_colours(spark):
    items = [{"country": "FR", "size": {"size": "SIZE"}}, {"country": "FR", "colors": {"all": []}}, {"country": "FR", "colors": {"all": [{"name": "Bleu"}, "Bleu", "Noir"]}}]
    pages = search_pages(spark, [search_page(1, 0, items)])
    pages = pages.withColumn("payload", F.replace("payload", F.lit('"SIZE"'), F.lit("38.0")))
    got = {(r.facet, r.value): r.listing_count for r in search.facet_counts(pages).collect()}
    assert got == {("country", "FR"): 3, ("size", "38.0"): 1, ("color", "Bleu"): 1, ("color", "Noir"): 1}
