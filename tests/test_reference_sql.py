"""Each job with reference SQL agrees with it on the landed sample and on the odd tables."""

import pytest

from compare import diff, duckdb_rows
from resale_analytics.plans import catalog_jobs, io_jobs, quality_jobs, search_jobs, sheet_jobs
from resale_analytics.plans.oracles import oracle_statements

JOBS = {
    "attach_brand_domain": sheet_jobs.attach_brand_domain,
    "attach_category": catalog_jobs.attach_category,
    "attach_taxonomy_names": search_jobs.attach_taxonomy_names,
    "coerce_numeric": catalog_jobs.coerce_numeric,
    "collection_summary": catalog_jobs.collection_summary,
    "delta_pages": catalog_jobs.delta_pages,
    "facet_counts": search_jobs.facet_counts,
    "filter_brand_category": catalog_jobs.filter_brand_category,
    "filter_taxonomy_path": search_jobs.filter_taxonomy_path,
    "ingest_quality_report": quality_jobs.ingest_quality_report,
    "select_fields": search_jobs.select_fields,
    "triage_pages": quality_jobs.triage_pages,
    "write_snapshot": search_jobs.write_snapshot,
    "normalize_keys": search_jobs.normalize_keys,
    "scan_landed_pages": catalog_jobs.scan_landed_pages,
    "trim_page_run": catalog_jobs.trim_page_run,
    "unwrap_envelope": sheet_jobs.unwrap_envelope,
    "brand_price_index_weekly": catalog_jobs.brand_price_index_weekly,
    "capture_stamps": catalog_jobs.capture_stamps,
    "cents_to_euros": sheet_jobs.cents_to_euros_report,
    "dedupe_landings": quality_jobs.dedupe_landings,
    "discount_by_brand": search_jobs.discount_by_brand,
    "distinct_categories": catalog_jobs.distinct_categories,
    "engagement_by_category": catalog_jobs.engagement_by_category,
    "landing_lag": quality_jobs.landing_lag,
    "last_distinct_path": search_jobs.last_distinct_path,
    "last_position": catalog_jobs.last_position,
    "latest_snapshot": search_jobs.latest_snapshot,
    "listing_price_changes": catalog_jobs.listing_price_changes,
    "listings_upsert": catalog_jobs.listings_upsert,
    "new_listings_per_day": catalog_jobs.new_listings_per_day,
    "photo_features": search_jobs.photo_features,
    "price_stats": search_jobs.price_stats,
    "scan_csv_price_list": io_jobs.scan_csv_price_list,
    "scan_product_pages": search_jobs.scan_product_pages,
    "segment_coverage": search_jobs.segment_coverage,
    "seller_activity": catalog_jobs.seller_activity,
    "sold_share_by_category": search_jobs.sold_share_by_category,
    "top_per_category": catalog_jobs.top_per_category,
}

STATEMENTS = oracle_statements()


def test_every_statement_has_a_job():
    assert set(STATEMENTS) <= set(JOBS)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_dir, name, sample):
    base = f"{data_dir}/{sample}"
    df = JOBS[name](spark, base)
    cols, expected = duckdb_rows(base, STATEMENTS[name])
    assert df.columns == list(cols)
    assert diff([tuple(r) for r in df.collect()], expected) == []
