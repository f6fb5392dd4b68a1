"""Streaming jobs give the batch result whatever the batching, stops and replays."""

from builders import CURSOR_SCHEMA, TAXONOMY_SCHEMA, catalog_page, catalog_pages, items_payload, search_page
from resale_analytics.operators import catalog, incremental
from resale_analytics.plans.catalog_jobs import delta_listing_rows
from resale_analytics.streaming import delta, grading, ingest


def land(df, folder, parts):
    """Land a table as several files, one per part, so a stream sees several batches."""
    for i, part in enumerate(parts):
        df.filter(part).coalesce(1).write.mode("append").parquet(folder)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_catalog_ingest_restart_and_redelivery(spark, scratch):
    pages = catalog_pages(spark, [catalog_page(r, p, items_payload([r * 10 + p, r * 10 + p + 100]))
                                  for r in (1, 2, 3) for p in (1, 2)] + [catalog_page(4, 1, "oops", status=500)])
    src, out = f"{scratch}/src", f"{scratch}/out"
    land(pages, src, ["run_id = 1", "run_id = 2 or run_id = 1"])
    ingest.run_catalog_ingest(spark, src, out, max_files_per_trigger=1)
    land(pages, src, ["run_id >= 3"])
    paths = ingest.run_catalog_ingest(spark, src, out, max_files_per_trigger=1)
    got = rows(ingest.read_table_output(spark, paths).select("run_id", "page_seq", "pos", "id"))
    want = rows(catalog.flatten_catalog_items(pages).select("run_id", "page_seq", "pos", "id"))
    assert got == want
    assert ingest.read_quarantine(spark, paths).count() == 1


def test_catalog_delta_stream_equals_batch(spark, scratch):
    pages = catalog_pages(spark, [
        catalog_page(2, 1, items_payload([5, 4]), minute=10), catalog_page(2, 2, items_payload([3, 2]), minute=11),
        catalog_page(1, 1, items_payload([8, 7]), minute=50), catalog_page(1, 2, items_payload([6, 5]), minute=51),
        catalog_page(1, 3, items_payload([4, 3]), minute=52)])
    cur = spark.createDataFrame([(1, 10, 4, None)], CURSOR_SCHEMA)
    taxonomy = spark.createDataFrame([(0, 10, "Robe")], TAXONOMY_SCHEMA)
    src, out = f"{scratch}/src", f"{scratch}/out"
    land(pages, src, ["run_id = 1", "run_id = 2 and page_seq = 2", "run_id = 2 and page_seq = 1"])
    paths = delta.run_catalog_delta(spark, src, cur, taxonomy, out, max_files_per_trigger=1)
    paths = delta.run_catalog_delta(spark, src, cur, taxonomy, out, max_files_per_trigger=1)
    result = incremental.delta_collection(pages, cur)
    want = rows(delta_listing_rows(result["items"], taxonomy))
    got = rows(delta.current_listings(spark, paths).select(
        "run_id", "brand_id", "category_id", "page_seq", "pos", "item_id", "title", "category_name"))
    assert got == want
    assert {r.last_seen_item_id for r in delta.current_cursors(spark, paths, cur).collect()} == {8}


def test_condition_grading_keeps_latest_fetch(spark, scratch):
    import datetime as dt
    li = '<li class="desc-list__item">{}</li>'
    pages = spark.createDataFrame([("u1", li.format("Très bon état"), dt.datetime(2026, 1, 2)),
                                   ("u1", li.format("Bon état"), dt.datetime(2026, 1, 1)),
                                   ("u2", None, dt.datetime(2026, 1, 1))],
                                  "url string, html string, fetched_at timestamp")
    src, out = f"{scratch}/src", f"{scratch}/out"
    land(pages, src, ["html like '%Très%'", "html like '%Bon état%' or html is null"])
    paths = grading.run_condition_grading(spark, src, out, max_files_per_trigger=1)
    got = {r.url: r.condition for r in grading.read_current_grades(spark, paths).collect()}
    assert got == {"u1": "très bon état", "u2": None}


def test_sheet_ingest_equals_batch_articles(spark, scratch):
    from builders import sheet_page, sheet_pages
    from resale_analytics.operators import sheets
    product = {"id": "p", "choices": [{"id": "a1", "price": 100}, {"id": "a2"}]}
    pages = sheet_pages(spark, [sheet_page(1, 0, {"results": [product]}), sheet_page(1, 100, [product, product]),
                                sheet_page(2, 0, "{broken", status=200)])
    src, out = f"{scratch}/src", f"{scratch}/out"
    land(pages, src, ["run_id = 1 and offset = 0", "run_id = 1", "run_id = 2"])
    paths = ingest.run_sheet_ingest(spark, src, out, max_files_per_trigger=1)
    got = rows(ingest.read_table_output(spark, paths).select("run_id", "offset", "pos", "choice_pos", "article_id"))
    want = rows(sheets.explode_articles(sheets.sheet_products(pages)).select(
        "run_id", "offset", "pos", "choice_pos", "article_id"))
    assert got == want and len(got) == 6
    assert ingest.read_quarantine(spark, paths).count() == 1
