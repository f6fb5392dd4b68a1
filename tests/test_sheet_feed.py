import json

from builders import sheet_page, sheet_pages
from resale_analytics.operators import sheets
from resale_analytics.plans.sheet_jobs import exported_articles

PRODUCT = {"id": "p1", "title": "Robe", "slug": "robe", "_domain": "shop.example", "choices": [
    {"id": "a1", "@id": "/products/robe?v=1", "price": 1250, "state": "Bon État", "type": "Robe",
     "sub_category": "long", "photos": ["u0", "u1"]},
    {"id": "a2", "state": None, "type": "Robe"},
]}


def test_envelopes(spark):
    pages = sheet_pages(spark, [
        sheet_page(1, 0, {"results": [PRODUCT], "total": 7}),
        sheet_page(2, 0, {"hits": [PRODUCT, PRODUCT]}),
        sheet_page(3, 0, PRODUCT),
        sheet_page(4, 0, [PRODUCT, {"id": 5, "choices": None}]),
        sheet_page(5, 0, '{"results": ['),
        sheet_page(6, 0, '{"error": "unauthorised"}', status=401),
    ])
    got = sorted((r.run_id, r.pos, r.product_id, r.choice_count, r.total)
                 for r in sheets.unwrap_envelope(pages).collect())
    assert got == [(1, 0, "p1", 2, 7), (2, 0, "p1", 2, 2), (2, 1, "p1", 2, 2), (3, 0, "p1", 2, 1),
                   (4, 0, "p1", 2, 2), (4, 1, "5", 0, 2)]


def test_article_rules(spark):
    pages = sheet_pages(spark, [sheet_page(1, 0, {"results": [PRODUCT, {"id": "p2", "choices": []}]})])
    rows = {r.article_id: r for r in sheets.explode_articles(sheets.sheet_products(pages)).collect()}
    a1, a2 = rows["a1"], rows["a2"]
    assert a1.price_eur == 12.5 and a1.article_url == "https://shop.example/products/robe?v=1"
    assert a1.product_url == "https://shop.example/products/robe" and a1.photos_count == 2 and a1.first_photo == "u0"
    assert a2.price_eur == 0.0 and a2.article_url == "" and a2.photos_count == 0 and a2.first_photo is None
    assert a2.state is None and a2.sub_category == "" and a2.size == ""
    assert len(rows) == 2


def test_paging_stops_after_short_page_and_before_failure(spark):
    full = {"results": [PRODUCT, PRODUCT]}
    pages = sheet_pages(spark, [
        sheet_page(1, 0, full, limit=2), sheet_page(1, 2, {"results": [PRODUCT]}, limit=2),
        sheet_page(1, 4, full, limit=2),
        sheet_page(2, 0, full, limit=2), sheet_page(2, 2, "oops", status=500, limit=2), sheet_page(2, 4, full, limit=2),
    ])
    kept = sorted((r.run_id, r.offset) for r in sheets.trimmed_sheet_pages(pages).collect())
    assert kept == [(1, 0), (1, 2), (2, 0)]


def test_registry_domain_replaces_payload_domain(spark):
    registry = spark.createDataFrame([("galerie castin", 12, "reg.example")], "brand_name string, brand_id bigint, domain string")
    pages = sheet_pages(spark, [sheet_page(1, 0, {"results": [PRODUCT]}, brand="Galerie CASTIN"),
                                sheet_page(2, 0, {"results": [PRODUCT]}, brand="Unknown")])
    rows = exported_articles(pages, registry).collect()
    assert {r.domain for r in rows if r.run_id == 1} == {"reg.example"}
    assert {r.domain for r in rows if r.run_id == 2} == {None}


def test_fill_defaults_origin(spark):
    choices = [{"sub_category": "x"}, {"sub_category": None}, {"sub_category": ""}, {}, {"sub_category": 3}]
    pages = sheet_pages(spark, [sheet_page(1, 0, {"results": [{"id": "p", "choices": choices}]})])
    got = [(r.sub_category, r.sub_category_origin) for r in
           sheets.fill_defaults(sheets.sheet_products(pages)).orderBy("choice_pos").collect()]
    assert got == [("x", "value"), (None, "null"), ("", "empty"), ("", "absent"), ("3", "value")]
    assert json.loads("3") == 3
