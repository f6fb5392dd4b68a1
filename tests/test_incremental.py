import datetime as dt
import shutil

import pytest

from builders import CURSOR_SCHEMA, TAXONOMY_SCHEMA, catalog_page, catalog_pages, items_payload
from resale_analytics.operators import incremental
from resale_analytics.plans.catalog_jobs import read_latest_cursors, run_catalog_delta_collection

UPDATED = dt.datetime(2025, 12, 1)


def cursors(spark, rows):
    return spark.createDataFrame([(b, c, i, UPDATED) for b, c, i in rows], CURSOR_SCHEMA)


def kept(result):
    return sorted((r.run_id, r.page_seq) for r in result["kept_pages"].collect())


def final(result):
    return {(r.brand_id, r.category_id): r.last_seen_item_id for r in result["cursors"].collect()}


def test_cut_includes_the_page_holding_the_cursor(spark):
    pages = catalog_pages(spark, [catalog_page(1, 1, items_payload([9, 8])), catalog_page(1, 2, items_payload([7, 6])),
                                  catalog_page(1, 3, items_payload([5, 4]))])
    result = incremental.delta_collection(pages, cursors(spark, [(1, 10, 7)]))
    assert kept(result) == [(1, 1), (1, 2)]
    assert final(result) == {(1, 10): 9}


def test_cursor_is_first_id_of_page_one_not_largest(spark):
    pages = catalog_pages(spark, [catalog_page(1, 1, items_payload([3, 9]))])
    assert final(incremental.delta_collection(pages, cursors(spark, []))) == {(1, 10): 3}


def test_empty_page_one_holds_the_cursor(spark):
    pages = catalog_pages(spark, [catalog_page(1, 1, items_payload([]))])
    result = incremental.delta_collection(pages, cursors(spark, [(1, 10, 5)]))
    assert kept(result) == [] and final(result) == {(1, 10): 5}


def test_failed_page_before_any_hit_holds_the_cursor(spark):
    pages = catalog_pages(spark, [catalog_page(1, 1, items_payload([9, 8])),
                                  catalog_page(1, 2, "rate limited", status=429),
                                  catalog_page(1, 3, items_payload([7]))])
    result = incremental.delta_collection(pages, cursors(spark, [(1, 10, 7)]))
    assert kept(result) == [(1, 1)] and final(result) == {(1, 10): 7}


def test_cursor_carries_from_run_to_run_in_capture_order(spark):
    # Run 2 is captured before run 1 although its id is larger.
    pages = catalog_pages(spark, [
        catalog_page(2, 1, items_payload([5, 4]), minute=10), catalog_page(2, 2, items_payload([3, 2]), minute=11),
        catalog_page(1, 1, items_payload([8, 7]), minute=50), catalog_page(1, 2, items_payload([6, 5]), minute=51),
        catalog_page(1, 3, items_payload([4, 3]), minute=52)])
    result = incremental.delta_collection(pages, cursors(spark, [(1, 10, 4)]))
    assert kept(result) == [(1, 1), (1, 2), (2, 1)]
    assert final(result) == {(1, 10): 8}


@pytest.mark.parametrize("lost", [None, "cursors", "quarantine"])
def test_delta_job_rerun_changes_nothing(spark, scratch, lost):
    """Also when the first run was stopped before it wrote the cursors, or only the quarantine."""
    pages = catalog_pages(spark, [catalog_page(1, 1, items_payload([9, 8])), catalog_page(1, 2, items_payload([7])),
                                  catalog_page(2, 1, "blocked", status=403, category=11)])
    taxonomy = spark.createDataFrame([(0, 10, "Robe")], TAXONOMY_SCHEMA)

    def run(folder):
        paths = run_catalog_delta_collection(pages, cursors(spark, [(1, 10, 8)]), taxonomy, folder)
        return paths, [sorted(map(str, spark.read.parquet(paths[t]).collect())) for t in ("listings", "quarantine")]

    paths, first = run(f"{scratch}/first")
    stopped = f"{scratch}/stopped"
    for table in {None: ["listings", "cursors", "quarantine"], "cursors": ["listings"], "quarantine": ["listings", "cursors"]}[lost]:
        shutil.copytree(paths[table], f"{stopped}/{table}")
    paths, again = run(stopped)
    assert first == again and [len(rows) for rows in first] == [2, 1]
    assert {r.last_seen_item_id for r in read_latest_cursors(spark, paths["cursors"]).filter("category_id = 10").collect()} == {9}


def test_delta_pages_does_not_carry_the_cursor(spark):
    pages = catalog_pages(spark, [catalog_page(1, 1, items_payload([9, 8])), catalog_page(1, 2, items_payload([7, 6])),
                                  catalog_page(2, 1, items_payload([12, 11])), catalog_page(2, 2, items_payload([10, 7]))])
    got = sorted((r.run_id, r.page_seq, r.hit) for r in incremental.delta_pages(pages, cursors(spark, [(1, 10, 7)])).collect())
    assert got == [(1, 1, False), (1, 2, True), (2, 1, False), (2, 2, True)]


def test_advance_cursor_uses_latest_run_only(spark):
    pages = catalog_pages(spark, [catalog_page(1, 1, items_payload([5]), minute=1),
                                  catalog_page(2, 1, items_payload([9]), minute=9),
                                  catalog_page(2, 2, "oops", status=500, minute=10),
                                  catalog_page(3, 1, items_payload([4]), category=11, minute=3)])
    got = {(r.brand_id, r.category_id): r.last_seen_item_id
           for r in incremental.advance_cursor(pages, cursors(spark, [(1, 10, 1), (1, 12, 2)])).collect()}
    assert got == {(1, 10): 1, (1, 11): 4, (1, 12): 2}
