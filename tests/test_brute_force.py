"""Jobs without reference SQL, compared with plain-Python versions on the landed samples."""

import pytest
from resale_analytics.plans import catalog_jobs, search_jobs
from resale_analytics.sources.tables import read_table

SAMPLES = ["sf0.01", "odd"]


@pytest.mark.parametrize("sample", SAMPLES)
def test_approximate_reports_within_allowed_error(spark, data_dir, sample):
    import math
    from pyspark.sql import functions as F
    from resale_analytics.operators import catalog, listings
    base = f"{data_dir}/{sample}"
    rows = catalog.catalog_listings(read_table(spark, base, "catalog_pages"),
                                    ["id", "user_id", "price_amount", "price_currency"])
    exact = {r.brand_id: r.n for r in rows.filter(F.col("user_id").isNotNull()).groupBy("brand_id")
             .agg(F.countDistinct("user_id").alias("n")).collect()}
    approx = {r.brand_id: r.sellers for r in catalog_jobs.distinct_sellers_by_brand(spark, base).collect()}
    assert set(exact) == set(approx)
    for brand, n in exact.items():
        assert approx[brand] == n if n < 1000 else abs(approx[brand] - n) <= 0.05 * n

    current = listings.newest_per_id(rows, ["category_id", "price_amount", "price_currency"]).filter(
        F.col("price_amount").isNotNull() & (F.col("price_currency") == "EUR"))
    values = {}
    for r in current.collect():
        values.setdefault(r.category_id, []).append(r.price_amount)
    for r in catalog_jobs.price_quantiles_by_category(spark, base).collect():
        ordered = sorted(values[r.category_id])
        n = len(ordered)
        assert r.n == n
        slack = max(1, math.floor(0.01 * n))
        for q, got in zip((0.25, 0.5, 0.75, 0.9), (r.p25, r.p50, r.p75, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(ordered) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= slack, (r.category_id, q, got)


def _naive(ts):
    import datetime as dt
    return ts.astimezone(dt.timezone.utc).replace(tzinfo=None) if ts is not None and ts.tzinfo else ts


@pytest.mark.parametrize("sample", SAMPLES)
def test_union_and_sweep_maps(spark, data_dir, sample):
    base = f"{data_dir}/{sample}"
    flat: dict = {}
    for r in search_jobs.flatten_json(spark, base).collect():
        flat.setdefault((r.run_id, r.captured_at, r.pos), {})[r.name] = r.value
    names = set().union(*flat.values()) if flat else set()
    got = {(r.run_id, r.captured_at, r.pos): dict(r.fields) for r in search_jobs.union_batches(spark, base).collect()}
    assert got == {k: {n: f.get(n) for n in names} for k, f in flat.items()}
    sweep = {(r.run_id, r.captured_at, r.pos): dict(r.fields) for r in search_jobs.search_category_sweep(spark, base).collect()}
    assert sweep == flat


@pytest.mark.parametrize("sample", SAMPLES)
def test_seller_concentration(spark, data_dir, sample):
    from resale_analytics.operators import catalog
    base = f"{data_dir}/{sample}"
    rows = catalog.flatten_catalog_items(read_table(spark, base, "catalog_pages")).collect()
    per = {}
    for r in rows:
        if r.id is not None and r.user_id is not None:
            per.setdefault(r.brand_id, {}).setdefault(r.user_id, set()).add(r.id)
    want = {}
    for brand, sellers in per.items():
        counts = sorted(((len(ids), u) for u, ids in sellers.items()), key=lambda x: (-x[0], x[1]))
        total = sum(c for c, _ in counts)
        top = sum(c for c, _ in counts[:10])
        want[brand] = (len(counts), total, top, top / total)
    got = {r.brand_id: (r.sellers, r.listings, r.top_listings, r.top_share)
           for r in catalog_jobs.seller_concentration(spark, base).collect()}
    assert got == want
