"""What streams keep between batches: stopped batches, repeated pages, and how much of the past a batch takes up."""

import pytest
from pyspark.errors import StreamingQueryException

from builders import CURSOR_SCHEMA, TAXONOMY_SCHEMA, catalog_page, catalog_pages, items_payload, search_page
from resale_analytics.operators import incremental
from resale_analytics.plans.catalog_jobs import delta_listing_rows
from resale_analytics.sources.batches import read_batches
from resale_analytics.streaming import delta, ingest


def land(df, folder):
    df.coalesce(1).write.mode("append").parquet(folder)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def stop_before(monkeypatch, module, table):
    """Lets the job of ``module`` fail once when it is about to write ``table``."""
    write, stopped = module.write_batch, []

    def stopping(df, table_dir, *rest):
        if table_dir.endswith(table) and not stopped:
            stopped.append(table)
            raise RuntimeError("stopped for the test")
        write(df, table_dir, *rest)

    monkeypatch.setattr(module, "write_batch", stopping)


def test_rows_of_a_half_written_batch_do_not_count(spark, scratch):
    pages = catalog_pages(spark, [catalog_page(1, 1, items_payload([1, 2, 3]))])
    land(pages, f"{scratch}/src")
    left_over = ingest.catalog_rows(pages).filter("id < 3")
    left_over.write.partitionBy("outcome").parquet(f"{scratch}/out/table/batch_id=0/attempt=try-stopped")
    paths = ingest.run_catalog_ingest(spark, f"{scratch}/src", f"{scratch}/out")
    assert rows(ingest.read_table_output(spark, paths).select("id")) == [(1,), (2,), (3,)]


def test_ingest_goes_on_after_a_stop(spark, scratch, monkeypatch):
    land(catalog_pages(spark, [catalog_page(1, 1, items_payload([1, 2])), catalog_page(1, 2, "no page", status=500)]), f"{scratch}/src")
    stop_before(monkeypatch, ingest, "table")
    with pytest.raises(StreamingQueryException):
        ingest.run_catalog_ingest(spark, f"{scratch}/src", f"{scratch}/out")
    paths = ingest.run_catalog_ingest(spark, f"{scratch}/src", f"{scratch}/out")
    assert rows(ingest.read_table_output(spark, paths).select("id")) == [(1,), (2,)]
    assert rows(ingest.read_quarantine(spark, paths).select("page_seq", "outcome", "body_head")) == [(2, "error", "no page")]


def test_payloads_may_repeat_keys_in_a_new_session(spark, scratch):
    land(catalog_pages(spark, [catalog_page(1, 1, '{"items":[{"id":1,"id":2,"title":"a"},{"id":3}]}')]), f"{scratch}/src")
    spark.conf.unset("spark.sql.variant.allowDuplicateKeys")
    paths = ingest.run_catalog_ingest(spark, f"{scratch}/src", f"{scratch}/out")
    assert rows(ingest.read_table_output(spark, paths).select("id")) == [(2,), (3,)]


def test_delta_takes_up_a_pair_at_its_first_changed_run(spark, scratch, monkeypatch):
    """Runs 1 to 4 of one pair, with a late page of run 3 in the last batch; a second pair is never touched again."""
    page = lambda run, seq, ids, **kw: catalog_page(run, seq, items_payload(ids), minute=10 * run + seq, **kw)
    batches = [[page(1, 1, [10, 9]), page(2, 1, [12, 11]), page(7, 1, [5], category=20)], [page(3, 1, [14, 13]), page(4, 1, [16, 15]), page(4, 2, [14, 12])],
               [page(3, 2, [12, 8]), page(3, 3, [7]), page(1, 1, [10, 9])]]
    stored = spark.createDataFrame([(1, 10, 9, None), (2, 10, 1, None)], CURSOR_SCHEMA)
    taxonomy = spark.createDataFrame([(0, 10, "Robe")], TAXONOMY_SCHEMA)
    stop_before(monkeypatch, delta, "cursors")
    with pytest.raises(StreamingQueryException):
        land(catalog_pages(spark, batches[0]), f"{scratch}/src")
        delta.run_catalog_delta(spark, f"{scratch}/src", stored, taxonomy, f"{scratch}/out")
    for i, batch in enumerate(batches):
        if i:
            land(catalog_pages(spark, batch), f"{scratch}/src")
        paths = delta.run_catalog_delta(spark, f"{scratch}/src", stored, taxonomy, f"{scratch}/out")
    result = incremental.delta_collection(catalog_pages(spark, [p for b in batches for p in b]), stored)
    assert rows(delta.current_listings(spark, paths)) == rows(delta_listing_rows(result["items"], taxonomy))
    want = incremental.final_cursor_table(stored, result["cursors"])
    assert rows(delta.current_cursors(spark, paths, stored)) == rows(want)
    computed = rows(read_batches(spark, paths["listings"], delta.LISTINGS).select("run_id", "batch_id").distinct())
    assert computed == [(1, 0), (2, 0), (3, 1), (3, 2), (4, 1), (4, 2), (7, 0)]


def test_cursor_is_carried_over_runs_that_end_in_a_failure(spark):
    """Only run 3 finds the cursor before it fails, so only it moves the cursor on."""
    page = lambda run, seq, ids: catalog_page(run, seq, items_payload(ids), minute=10 * run + seq)
    fail = lambda run, seq: catalog_page(run, seq, "error", status=500, minute=10 * run + seq)
    pages = [page(1, 1, [5]), page(2, 1, [9, 8]), fail(2, 2), page(3, 1, [7, 5]), fail(3, 2), page(4, 1, [6]), fail(4, 2), page(5, 1, [7, 3]), page(5, 2, [2])]
    result = incremental.delta_collection(catalog_pages(spark, pages), spark.createDataFrame([], CURSOR_SCHEMA))
    got = rows(result["runs"].select("run_id", "cursor_in_force", "hit_seq", "new_cursor"))
    assert got == [(1, None, None, 5), (2, 5, None, 5), (3, 5, 1, 7), (4, 7, None, 7), (5, 7, 1, 7)]
    stretches = incremental.run_stretches(incremental.run_summary(incremental.page_summary(catalog_pages(spark, pages))), spark.createDataFrame([], CURSOR_SCHEMA))
    assert sorted(len(r.runs) for r in stretches.collect()) == [1, 4]
