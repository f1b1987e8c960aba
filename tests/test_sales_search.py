"""The published fact's layout: what filters find, and how much of the fact they read."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakeward import jobs
from lakeward.plans.gold import GOLD_TABLES
from lakeward.plans.reports import FACT_BUSINESS_COLUMNS


@pytest.fixture(scope="module")
def store(spark, data_dir):
    """A published star whose fact has small row groups, as many as a large one has of the usual size."""
    hadoop = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop.set("parquet.block.size", "4096")
    hadoop.set("parquet.page.row.count.limit", "100")
    try:
        yield jobs.stored_star(spark, str(data_dir / "sf0.01"))
    finally:
        hadoop.unset("parquet.block.size")
        hadoop.unset("parquet.page.row.count.limit")


def rows_read(frame) -> int:
    """Rows that left the scan when the frame was computed."""
    frame.sparkSession.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        frame = frame.select("*")
        frame.collect()
        nodes, read = [frame._jdf.queryExecution().executedPlan()], 0
        while nodes:
            node = nodes.pop()
            if node.nodeName().startswith("Scan parquet"):
                read += node.metrics().apply("numOutputRows").value()
            children = node.children()
            nodes += [children.apply(i) for i in range(children.length())]
        return read
    finally:
        frame.sparkSession.conf.set("spark.sql.adaptive.enabled", "true")


def expected(star, attribute, value):
    """Matching rows by a plain join."""
    table, key = ("dim_customers", "customer_key") if attribute in star["dim_customers"].columns else ("dim_products", "product_key")
    found = star["fact_sales"].join(star[table].where(F.col(attribute) == value).select(key), key)
    return sorted(((attribute, str(value), *r) for r in found.select(*FACT_BUSINESS_COLUMNS).collect()), key=repr)


def test_searches_find_what_a_join_finds(spark, store):
    star = store.read_set("gold", GOLD_TABLES)
    assert star["fact_sales"].columns[-1] == "_source_system"
    product = star["dim_products"].first().product_number
    searches = [("customer_id", 1000), ("product_number", product), ("country", "Brazil"), ("gender", "Female"), ("category", "Bikes"), ("country", "Nowhere"), ("marital_status", None)]
    got = jobs.sales_search(spark, "", searches=[*searches, searches[2]], store=store).collect()
    assert sorted(map(tuple, got), key=repr) == sorted((r for s in searches for r in expected(star, *s)), key=repr) and got
    with pytest.raises(ValueError):
        jobs.sales_search(spark, "", searches=[("order_number", "x")], store=store)


def test_filters_on_keys_countries_and_dates_skip_most_of_the_fact(spark, store):
    star = store.read_set("gold", GOLD_TABLES, with_layout=True)
    total = star["fact_sales"].count()
    usual = star["fact_sales"].groupBy("customer_key").count().where("customer_key > 0").orderBy("count", "customer_key").first().customer_key
    customer = star["dim_customers"].where(F.col("customer_key") == usual).first().customer_id
    rare = star["fact_sales"].groupBy("product_key").count().where("product_key > 0").orderBy("count", "product_key").first().product_key
    product = star["dim_products"].where(F.col("product_key") == rare).first().product_number
    for search in [("customer_id", customer), ("product_number", product), ("country", "Brazil")]:
        found = jobs.sales_search(spark, "", searches=[search], store=store)
        dimensions = star["dim_customers"].count() if search[0] != "product_number" else star["dim_products"].count()
        assert found.count() > 0 and rows_read(found) - dimensions < total / 2, search
    for column in ("order_date", "shipping_date"):
        found = jobs.sales_date_range(spark, "", date_column=column, lo=dt.date(2023, 1, 10), hi=dt.date(2023, 2, 5), store=store)
        assert 0 < found.count() <= rows_read(found) < total / 4, column
