"""Streaming jobs: exactly-once appends across a stop, order-independent merges."""

from __future__ import annotations

import datetime as dt

import pytest

from lakeward.plans.silver import clean_customers, clean_products
from lakeward.session import RunContext, scratch_path
from lakeward.sources.tables import read_source
from lakeward.streaming import jobs as SJ

CTX = RunContext(run_ts=dt.datetime(2025, 1, 7), as_of=dt.date(2025, 1, 7))


def _deliver(df, folder, files):
    df.repartitionByRange(files, "_bronze_loaded_at").write.mode("append").parquet(folder)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_ingest_survives_a_stop_inside_a_batch(spark, data_dir):
    sales = read_source(spark, str(data_dir / "odd"), "crm_sales_details")
    root = scratch_path(spark, "ingest")
    loads = sorted(r[0] for r in sales.select("_bronze_loaded_at").distinct().collect())
    middle = loads[len(loads) // 2]
    _deliver(sales.where(sales._bronze_loaded_at <= middle), f"{root}/src", 3)
    SJ.ingest_sales(spark, f"{root}/src", f"{root}/table", f"{root}/cp", max_files_per_trigger=1)
    _deliver(sales.where(sales._bronze_loaded_at > middle), f"{root}/src", 3)

    def stop(batch_id):
        raise RuntimeError(f"stop inside batch {batch_id}")

    with pytest.raises(Exception):
        SJ.ingest_sales(spark, f"{root}/src", f"{root}/table", f"{root}/cp", max_files_per_trigger=1,
                        after_write=stop)
    table = SJ.ingest_sales(spark, f"{root}/src", f"{root}/table", f"{root}/cp", max_files_per_trigger=1)
    assert _rows(table) == _rows(sales)


def test_customer_upsert_late_older_version_never_wins(spark):
    schema = ("cst_id BIGINT, cst_key STRING, cst_firstname STRING, cst_lastname STRING, "
              "cst_marital_status STRING, cst_gndr STRING, cst_create_date DATE, _bronze_loaded_at TIMESTAMP_NTZ")
    # Made-up customer versions: the newer version of id 1 arrives first, the older one later.
    newer = [(1, "CX1", "New", "Name", "M", "F", dt.date(2024, 1, 1), dt.datetime(2024, 1, 8)),
             (2, "CX2", "Two", "Name", "S", "M", dt.date(2023, 1, 1), dt.datetime(2024, 1, 8))]
    older = [(1, "CX1", "Old", "Name", "S", "M", dt.date(2023, 1, 1), dt.datetime(2024, 2, 5)),
             (None, "CX9", "No", "Id", "S", "M", dt.date(2023, 1, 1), dt.datetime(2024, 2, 5)),
             (3, "CX3", "Three", "Name", None, None, None, dt.datetime(2024, 2, 5))]
    root = scratch_path(spark, "upsert")
    spark.createDataFrame(newer, schema).coalesce(1).write.parquet(f"{root}/src")
    first = SJ.upsert_customers(spark, f"{root}/src", f"{root}/t", f"{root}/cp", CTX, buckets=4)
    assert first.count() == 2
    spark.createDataFrame(older, schema).coalesce(1).write.mode("append").parquet(f"{root}/src")
    result = SJ.upsert_customers(spark, f"{root}/src", f"{root}/t", f"{root}/cp", CTX, buckets=4)
    batch = clean_customers(spark.createDataFrame(newer + older, schema), CTX)
    assert _rows(result) == _rows(batch)
    assert {r.cst_id: r.cst_firstname for r in result.collect()}[1] == "New"


def test_product_history_equals_batch_cleaning(spark, data_dir):
    products = read_source(spark, str(data_dir / "odd"), "crm_prd_info")
    root = scratch_path(spark, "history")
    _deliver(products, f"{root}/src", 5)
    history = SJ.merge_product_history(spark, f"{root}/src", f"{root}/t", f"{root}/cp", CTX,
                                       buckets=3, max_files_per_trigger=1)
    assert _rows(history) == _rows(clean_products(products, CTX))


def test_daily_revenue_equals_batch_aggregate(spark, data_dir):
    from pyspark.sql import functions as F

    from lakeward.plans.silver import clean_sales

    sales = read_source(spark, str(data_dir / "odd"), "crm_sales_details")
    root = scratch_path(spark, "revenue")
    _deliver(sales, f"{root}/src", 6)
    streamed = SJ.daily_revenue(spark, f"{root}/src", f"{root}/t", f"{root}/cp", CTX, buckets=4,
                                max_files_per_trigger=2)
    batch = clean_sales(sales, CTX).where(F.col("sls_order_dt").isNotNull()).groupBy(
        F.col("sls_order_dt").alias("order_date")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("sls_sales"), F.lit(0)).cast("bigint").alias("sales_amount_total"),
        F.coalesce(F.sum("sls_quantity"), F.lit(0)).cast("bigint").alias("quantity_total"))
    assert _rows(streamed.select(*batch.columns)) == _rows(batch)


def test_a_second_stream_adds_its_rows_and_a_replay_none(spark, data_dir):
    sales = read_source(spark, str(data_dir / "sf0.001"), "crm_sales_details")
    root = scratch_path(spark, "two-streams")
    _deliver(sales, f"{root}/one", 2)
    _deliver(sales, f"{root}/two", 2)
    for name in ("one", "one", "two"):
        table = SJ.ingest_sales(spark, f"{root}/{name}", f"{root}/table", f"{root}/cp-{name}")
    assert table.count() == 2 * sales.count()

    schema = ("cst_id BIGINT, cst_key STRING, cst_firstname STRING, cst_lastname STRING, "
              "cst_marital_status STRING, cst_gndr STRING, cst_create_date DATE, _bronze_loaded_at TIMESTAMP_NTZ")
    for name, first in (("a", 0), ("b", 50)):  # made-up customers, half of them in both deliveries
        rows = [(i, f"CX{i}", "N", "N", "S", "M", dt.date(2024, 1, 1), dt.datetime(2024, 1, 8)) for i in range(first, first + 100)]
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/customers-{name}")
        merged = SJ.upsert_customers(spark, f"{root}/customers-{name}", f"{root}/customers", f"{root}/cp-{name}", CTX, buckets=4)
    assert merged.count() == 150


def test_a_file_without_a_column_is_refused(spark, data_dir):
    sales = read_source(spark, str(data_dir / "sf0.001"), "crm_sales_details")
    root = scratch_path(spark, "missing-column")
    sales.drop("sls_price").write.parquet(f"{root}/src")
    with pytest.raises(Exception, match="sls_price"):
        SJ.ingest_sales(spark, f"{root}/src", f"{root}/table", f"{root}/cp")
