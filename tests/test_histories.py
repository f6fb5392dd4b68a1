"""Histories of listings, worked out by hand (all values made up for the test)."""

import json

import pytest

from builders import at, catalog_page, catalog_pages, search_page, search_pages
from resale_analytics.operators.histories import listing_lifecycle, search_rank_drift, time_to_sale


def body(prices: dict, total: int = 1) -> str:
    items = [{"id": i, "price": {"amount": p, "currency_code": "EUR"}} for i, p in prices.items()]
    return json.dumps({"items": items, "pagination": {"total_pages": total}})


@pytest.fixture(scope="module")
def lifecycles(spark):
    day = 24 * 60
    pages = [catalog_page(1, 1, body({1: "10.0", 2: "5.0", 3: "7.0"}), minute=0),
             catalog_page(2, 1, body({1: "10.0", 2: None}), minute=day),
             # Page 2 of run 3 failed, so run 3 says nothing about what it lacks.
             catalog_page(3, 1, body({1: "9.0"}, total=2), minute=2 * day), catalog_page(3, 2, "blocked", status=403, minute=2 * day + 1),
             catalog_page(4, 1, body({1: "10.0"}), minute=3 * day),
             catalog_page(5, 1, body({}), category=11, minute=4 * day)]
    return listing_lifecycle(catalog_pages(spark, pages + pages[:1])).cache()


def test_lifecycle_of_listings(lifecycles):
    day = 24 * 60
    got = {r.id: (r.first_seen_at, r.last_seen_at, r.prices, r.disappeared, r.gone_at, r.days_to_sale) for r in lifecycles.collect()}
    assert got == {1: (at(0), at(3 * day), [10.0, 9.0, 10.0], False, None, None),
                   2: (at(0), at(day), [5.0], True, at(3 * day), 3.0),
                   3: (at(0), at(0), [7.0], True, at(day), 1.0)}


def test_time_to_sale(lifecycles):
    assert [tuple(r) for r in time_to_sale(lifecycles).collect()] == [(10, 3, 2, 2.0, 1.0)]


def test_rank_drift_between_sweeps(spark):
    a, b = {"id": 1}, {"id": "2"}
    pages = [search_page(7, 0, [a, b, a], minute=0), search_page(5, 0, [b], minute=10), search_page(6, 0, [], minute=20),
             search_page(6, 1, [b, a], minute=21), search_page(8, 0, [a], sub=3, minute=30), search_page(9, 0, [a], status=500, minute=5)]
    got = sorted((r.item_key, r.sub_cat_id or 0, r.run_id, r.rank, r.prev_run_id, r.rank_change, r.page_change, r.sweeps_missed)
                 for r in search_rank_drift(search_pages(spark, pages + pages[:1])).collect())
    assert got == [(1, 0, 6, 62, 7, 61, 1, 1), (1, 0, 7, 1, None, None, None, None), (1, 3, 8, 1, None, None, None, None),
                   (2, 0, 5, 1, 7, -1, 0, 0), (2, 0, 6, 61, 5, 60, 1, 0), (2, 0, 7, 2, None, None, None, None)]
