import json

from builders import catalog_page, catalog_pages
from resale_analytics.operators import catalog, listings


def test_numeric_coercion_and_missing_parents(spark):
    items = [
        {"id": 1, "price": {"amount": "12.50", "currency_code": "EUR"}, "favourite_count": "3", "photo": None},
        {"id": 2, "price": {"amount": "12,5"}, "favourite_count": "2.5", "view_count": " 7 "},
        {"id": 3, "price": {"amount": ""}, "favourite_count": "N/A", "view_count": 12},
        {"id": 4, "price": None, "search_tracking_params": {"score": "1e-3"}, "photo": {"width": "800"}},
        {"id": 5, "price": {"amount": 9.5}, "view_count": "12.0"},
    ]
    pages = catalog_pages(spark, [catalog_page(1, 1, json.dumps({"items": items}))])
    rows = {r.id: r for r in catalog.flatten_catalog_items(pages).collect()}
    assert rows[1].price_amount == 12.5 and rows[1].favourite_count == 3 and rows[1].photo_width is None
    assert rows[2].price_amount is None and rows[2].favourite_count is None and rows[2].view_count == 7
    assert rows[3].price_amount is None and rows[3].favourite_count is None and rows[3].view_count == 12
    assert rows[4].price_amount is None and rows[4].price_currency is None and rows[4].search_score == 0.001
    assert rows[4].photo_width == 800
    assert rows[5].price_amount == 9.5 and rows[5].view_count == 12


def test_unusable_pages_and_empty_items_give_no_rows(spark):
    pages = catalog_pages(spark, [
        catalog_page(1, 1, json.dumps({"items": []})),
        catalog_page(1, 2, '{"items": [{"id": 1}'),
        catalog_page(1, 3, "[1, 2]"),
        catalog_page(1, 4, "<html>blocked</html>", status=403),
        catalog_page(1, 5, json.dumps({"pagination": {}})),
    ])
    assert catalog.flatten_catalog_items(pages).count() == 0


def test_pages_landed_twice_count_once(spark):
    row = catalog_page(1, 1, json.dumps({"items": [{"id": 1}, {"id": 2}]}))
    pages = catalog_pages(spark, [row, row])
    out = catalog.flatten_catalog_items(pages)
    assert sorted((r.pos, r.id) for r in out.collect()) == [(0, 1), (1, 2)]


def test_text_is_kept_exactly(spark):
    title = "  Robe ÉTÉ 👗  "
    pages = catalog_pages(spark, [catalog_page(1, 1, json.dumps({"items": [{"id": 1, "title": title,
                                                                               "brand_title": "MAISON"}]}))])
    row = catalog.flatten_catalog_items(pages).first()
    assert row.title == title and row.brand_title == "MAISON"


def test_first_taxonomy_entry_wins_and_lookup_keeps_rows(spark):
    pages = catalog_pages(spark, [catalog_page(1, 1, json.dumps({"items": [{"id": 1}, {"id": 2}]}), category=10),
                                  catalog_page(2, 1, json.dumps({"items": [{"id": 3}]}), category=99)])
    taxonomy = spark.createDataFrame([(0, 10, "Robe "), (5, 10, "Dress"), (1, 11, "Sac")],
                                     "taxonomy_pos int, category_id bigint, category_name string")
    out = catalog.attach_category(catalog.catalog_listings(pages, ["id"]), taxonomy)
    got = sorted((r.id, r.category_name) for r in out.collect())
    assert got == [(1, "Robe "), (2, "Robe "), (3, None)]


def test_resume_page_is_row_count_over_96(spark):
    ids = list(range(1000, 800, -1))
    pages = catalog_pages(spark, [catalog_page(1, 1, json.dumps({"items": [{"id": i} for i in ids[:96]]})),
                                  catalog_page(1, 2, json.dumps({"items": [{"id": i} for i in ids[96:192]]})),
                                  catalog_page(1, 3, json.dumps({"items": [{"id": i} for i in ids[192:]]}))])
    row = listings.last_position(catalog.catalog_listings(pages, ["id"])).first()
    assert (row.row_count, row.resume_page) == (200, 2)


def test_weekly_median_is_exact(spark):
    items = [{"id": i, "price": {"amount": str(p), "currency_code": "EUR"}} for i, p in enumerate([5, 1, 3, 10], 1)]
    pages = catalog_pages(spark, [catalog_page(1, 1, json.dumps({"items": items}))])
    rows = catalog.catalog_listings(pages, ["id", "price_amount", "price_currency"])
    out = listings.brand_price_index_weekly(rows).first()
    assert (out.listings, out.median_price) == (4, 4.0)


def test_result_does_not_depend_on_partitioning(spark, sf001):
    from resale_analytics.sources.tables import read_table
    pages = read_table(spark, sf001, "catalog_pages")
    one = sorted(tuple(r) for r in listings.last_position(catalog.catalog_listings(pages.coalesce(1), ["id"])).collect())
    many = sorted(tuple(r) for r in listings.last_position(
        catalog.catalog_listings(pages.repartition(7), ["id"])).collect())
    assert one == many


def test_brand_category_filter_keeps_only_chosen_keys(spark):
    pages = catalog_pages(spark, [catalog_page(1, 1, json.dumps({"items": [{"id": 1}, {"id": 2}]}), brand=7, category=1),
                                  catalog_page(2, 1, json.dumps({"items": [{"id": 3}]}), brand=7, category=2),
                                  catalog_page(3, 1, json.dumps({"items": [{"id": 4}]}), brand=8, category=1)])
    brands = spark.createDataFrame([(7,), (None,)], "brand_id bigint")
    cats = spark.createDataFrame([(1,), (1,), (None,)], "category_id bigint")
    out = catalog.filter_brand_category(catalog.catalog_listings(pages, ["id"]), brands, cats)
    assert sorted(r.id for r in out.collect()) == [1, 2]
