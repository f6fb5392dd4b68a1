from builders import search_page, search_pages
from resale_analytics.operators import search


def test_segment_coverage_pages_and_split(spark):
    rows = [search_page(run, 0, [], cat=run, count=n) for run, n in enumerate([0, 60, 61, 901, 1200], 1)]
    got = {r.run_id: (r.pages, r.pages_capped, r.needs_split)
           for r in search.segment_coverage(search_pages(spark, rows)).collect()}
    assert got == {1: (0, 0, False), 2: (1, 1, False), 3: (2, 2, False), 4: (16, 16, True), 5: (20, 19, True)}


def test_last_distinct_path_takes_latest_first_appearance(spark):
    rows = [search_page(1, 0, [{"id": 1}], cat=1, minute=1), search_page(2, 0, [{"id": 2}], cat=2, minute=2),
            search_page(3, 0, [{"id": 3}], cat=1, minute=3)]
    assert search.last_distinct_path(search_pages(spark, rows)).first().cat_id == 2


def test_facets_count_each_colour_once_per_listing(spark):
    items = [{"id": 1, "colors": {"all": [{"name": "noir"}, {"name": "noir"}, {"name": "bleu"}]}, "sold": False},
             {"id": 2, "colors": {"all": ["noir"]}, "discount": None, "country": "FR"}]
    got = {(r.facet, r.value): r.listing_count for r in search.facet_counts(search_pages(spark, [search_page(1, 0, items)])).collect()}
    assert got == {("color", "noir"): 2, ("color", "bleu"): 1, ("sold", "false"): 1, ("country", "FR"): 1}


def test_keys_and_links(spark):
    items = [{"id": "221.0"}, {"id": 7}, {"id": "12"}, {"id": "x"}, {}]
    got = sorted((r.item_key, r.brand_key) for r in search.normalize_keys(search_pages(spark, [search_page(1, 0, items)])).collect())
    assert got == [(7, "maison-orsel"), (12, "maison-orsel"), (221, "maison-orsel")]


def test_search_page_ranks(spark):
    items = [{"id": i, "createdAt": 1000 + (i % 7)} for i in range(150)]
    out = search.search_page(search_pages(spark, [search_page(1, 0, items)]), 2171, page=1, size=60).collect()
    assert [r.rank for r in out] == list(range(61, 121))
    full = sorted(items, key=lambda x: (-x["createdAt"], -x["id"]))
    assert [r.item_key for r in out] == [x["id"] for x in full[60:120]]


def test_duplicate_landed_rows_count_once(spark):
    row = search_page(1, 0, [{"id": 1, "price": {"cents": 1000}}])
    got = search.price_stats(search_pages(spark, [row, row])).first()
    assert got.listing_count == 1 and got.avg_price_eur == 10.0
