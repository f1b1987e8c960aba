"""Approximate statistics checked against exact brute-force answers within their promised bounds."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from lakeward import jobs
from lakeward.sources.tables import read_source


def test_heavy_hitters_against_exact_counts(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    sales = read_source(spark, folder, "crm_sales_details").collect()
    n = len(sales)
    got = {(r.column_name, r.value): r.estimated_rows for r in jobs.approx_top_values(spark, folder).collect()}
    for col in ("sls_prd_key", "sls_cust_id"):
        exact = Counter(str(getattr(r, col)) for r in sales if getattr(r, col) is not None)
        for value, count in exact.items():
            if count >= 0.01 * n:
                assert (col, value) in got
                assert abs(got[(col, value)] - count) <= 0.05 * count
            if count < 0.005 * n:
                assert (col, value) not in got


def test_approx_key_profile_within_five_percent(spark, data_dir):
    folder = str(data_dir / "odd")
    approx = {(r.table_name, r.column_name): r for r in jobs.approx_key_profile(spark, folder).collect()}
    exact = {(r.table_name, r.column_name): r for r in jobs.key_profile(spark, folder).collect()}
    for key, e in exact.items():
        a = approx[key]
        assert a.total_rows == e.total_rows and a.null_rows == e.null_rows
        assert abs(a.estimated_distinct - e.distinct_values) <= 0.05 * max(e.distinct_values, 1)


def test_approx_quantiles_are_values_with_close_ranks(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    cleaned = jobs.silver_frames(spark, folder)["crm_sales_details"]
    values: dict = {}
    for r in cleaned.select(F.year("sls_order_dt").alias("y"), "sls_sales").collect():
        if r.sls_sales is not None:
            values.setdefault(r.y, []).append(r.sls_sales)
    for r in jobs.approx_sales_quantiles(spark, folder).collect():
        vals = sorted(values.get(r.order_year, []))
        assert r.lines == len(vals)
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            if not vals:
                assert est is None
                continue
            assert est in vals
            lo = sum(1 for v in vals if v < est)
            hi = sum(1 for v in vals if v <= est)
            target = q * len(vals)
            assert lo - 0.01 * len(vals) <= target <= hi + 0.01 * len(vals)


def test_approx_monthly_distincts_within_five_percent(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    cleaned = jobs.silver_frames(spark, folder)["crm_sales_details"].where(F.col("sls_order_dt").isNotNull())
    exact = {
        r.m: r for r in cleaned.groupBy(F.trunc("sls_order_dt", "month").alias("m")).agg(
            F.count(F.lit(1)).alias("lines"), F.count_distinct("sls_cust_id").alias("c"),
            F.count_distinct("sls_ord_num").alias("o")).collect()
    }
    for r in jobs.approx_monthly_customers(spark, folder).collect():
        e = exact[r.order_month]
        assert r.lines == e.lines
        assert abs(r.estimated_customers - e.c) <= 0.05 * max(e.c, 1)
        assert abs(r.estimated_orders - e.o) <= 0.05 * max(e.o, 1)
