"""What the writing jobs leave behind: round trips, idempotent appends, replacements, resume."""

import json

from builders import catalog_page, catalog_pages, items_payload, search_page
from resale_analytics.operators import catalog, listings
from resale_analytics.plans import catalog_jobs
from resale_analytics.sources import csv_io, landed


def test_csv_round_trip_keeps_awkward_text(spark, scratch):
    # Made-up descriptions with separators, quotes, line breaks and accents.
    rows = [("a1", 'Robe "vintage", taille 38\nlavage à froid', 12.5), ("a2", "  espaces  ", None), ("a3", "", 1.0)]
    df = spark.createDataFrame(rows, "id string, description string, price double")
    back = csv_io.round_trip(df, f"{scratch}/csv")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(
        [("a1", rows[0][1], 12.5), ("a2", "  espaces  ", None), ("a3", None, 1.0)], key=repr)


def test_archive_append_is_idempotent(spark, scratch):
    payload = json.dumps({"items": [{"id": 1, "title": "Été"}]}, ensure_ascii=False)
    first = [catalog_page(1, 1, payload), catalog_page(1, 2, "oops", status=500)]
    archive = f"{scratch}/archive"
    for i, rows in enumerate([first, first + first]):
        catalog_pages(spark, rows).write.parquet(f"{scratch}/pages{i}")
        landed.archive_raw_pages(spark.read.parquet(f"{scratch}/pages{i}"), archive)
    rows = landed.read_archive(spark, archive).collect()
    assert len(rows) == 1 and json.loads(rows[0].payload) == json.loads(payload)
    assert rows[0].file_name.endswith("_p1.json")
    raw = "".join(open(f, encoding="utf-8").read() for f in __import__("glob").glob(f"{archive}/**/brand_id=1/category_id=10/*.json", recursive=True))
    assert "Été" in raw


def test_archive_goes_on_after_a_stop(spark, scratch, monkeypatch):
    catalog_pages(spark, [catalog_page(1, 1, items_payload([1]))]).write.parquet(f"{scratch}/first")
    catalog_pages(spark, [catalog_page(1, n, items_payload([n])) for n in (1, 2)]).write.parquet(f"{scratch}/both")
    with monkeypatch.context() as stopped:
        stopped.setattr(landed, "write_batch", lambda *a: None)  # the page keys are written, the pages never
        landed.archive_raw_pages(spark.read.parquet(f"{scratch}/first"), f"{scratch}/archive")
    landed.archive_raw_pages(spark.read.parquet(f"{scratch}/both"), f"{scratch}/archive")
    assert sorted(r.page_seq for r in landed.read_archive(spark, f"{scratch}/archive").collect()) == [1, 2]


def test_listing_merge_is_order_free_and_idempotent(spark, scratch):
    run1 = catalog_pages(spark, [catalog_page(1, 1, items_payload([1, 2]), minute=1)])
    run2 = catalog_pages(spark, [catalog_page(2, 1, json.dumps({"items": [{"id": 2, "title": "new"}, {"id": 3}]}),
                                              minute=5)])
    cols = ["id", "title", "price_amount", "favourite_count"]
    def obs(p):
        return catalog.catalog_listings(p, cols)
    a = f"{scratch}/a"
    catalog_jobs.run_listings_upsert(obs(run1), a)
    catalog_jobs.run_listings_upsert(obs(run2), a)
    final_a = catalog_jobs.run_listings_upsert(obs(run2), a)
    b = f"{scratch}/b"
    catalog_jobs.run_listings_upsert(obs(run2), b)
    final_b = catalog_jobs.run_listings_upsert(obs(run1), b)
    pick = ["id", "title", "first_seen_at", "last_seen_at", "runs_seen"]
    rows_a = sorted(tuple(r) for r in final_a.select(*pick).collect())
    assert rows_a == sorted(tuple(r) for r in final_b.select(*pick).collect())
    whole = listings.listings_upsert(obs(run1.unionByName(run2))).select(*pick)
    assert rows_a == sorted(tuple(r) for r in whole.collect())
    assert {r.id: r.title for r in final_a.collect()}[2] == "new"


def test_full_sweep_resumes_without_duplicates(spark, scratch):
    pages = catalog_pages(spark, [catalog_page(r, 1, items_payload([r * 10, r * 10 + 1]), category=c)
                                  for r, c in [(1, 10), (2, 11), (3, 12)]])
    taxonomy = spark.createDataFrame([(0, 10, "a"), (1, 11, "b"), (2, 12, "c")],
                                     "taxonomy_pos int, category_id bigint, category_name string")
    rows = catalog_jobs.full_sweep_rows(pages, taxonomy)
    # A first sweep that stopped after its first category.
    catalog_jobs.run_catalog_full_sweep(rows.filter("taxonomy_pos = 0"), scratch)
    path = catalog_jobs.run_catalog_full_sweep(rows, scratch)
    got = sorted((r.taxonomy_pos, r.item_id) for r in catalog_jobs.read_full_sweep(spark, path).collect())
    assert got == [(0, 10), (0, 11), (1, 20), (1, 21), (2, 30), (2, 31)]


def test_full_sweep_stopped_within_a_category(spark, scratch):
    pages = catalog_pages(spark, [catalog_page(1, 1, items_payload([1, 2]))])
    taxonomy = spark.createDataFrame([(0, 10, "a")], "taxonomy_pos int, category_id bigint, category_name string")
    rows = catalog_jobs.full_sweep_rows(pages, taxonomy)
    # Some rows of the category were saved, then the job stopped.
    rows.filter("pos = 0").write.partitionBy("brand_id").parquet(f"{scratch}/listings/batch_id=0/attempt=try-stopped")
    path = catalog_jobs.run_catalog_full_sweep(rows, scratch)
    assert sorted(r.item_id for r in catalog_jobs.read_full_sweep(spark, path).collect()) == [1, 2]


def test_read_landed_files_recovers_path_fields(spark, scratch):
    import datetime as dt
    import os
    # Made-up stored responses in the collector's archive layout.
    files = {"7391/3661/20260110_192752_p1.json": '{"items": [{"id": 1}]}',
             "7391/3661/20260110_192755_p2.json": '{"items": []}',
             "12/40/badstamp_p3.json": "<html>blocked</html>"}
    for rel, body in files.items():
        os.makedirs(os.path.dirname(f"{scratch}/{rel}"), exist_ok=True)
        with open(f"{scratch}/{rel}", "w", encoding="utf-8") as fh:
            fh.write(body)
    rows = {r.file_path: r for r in landed.read_landed_files(spark, scratch).collect()}
    assert set(rows) == set(files)
    first = rows["7391/3661/20260110_192752_p1.json"]
    assert (first.brand_id, first.category_id, first.page, first.payload) == (7391, 3661, 1, files[first.file_path])
    assert first.captured_at == dt.datetime(2026, 1, 10, 19, 27, 52)
    assert rows["12/40/badstamp_p3.json"].captured_at is None and rows["12/40/badstamp_p3.json"].page == 3


def test_brand_partitioned_read_backs_keep_bigint_ids(spark, sf001):
    from resale_analytics.plans import search_jobs
    assert dict(catalog_jobs.catalog_full_sweep(spark, sf001).dtypes)["brand_id"] == "bigint"
    assert dict(search_jobs.write_snapshot(spark, sf001).dtypes)["brand_id"] == "bigint"
