"""Checks find the rows made to fail them, and the listing agrees with the scoreboards."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from lakeward import jobs
from lakeward.plans import suites as V
from lakeward.plans.violations import failing, sharing, unmatched_rows

D = dt.date
# Checks whose scoreboard counts keys or surplus rows, while the listing has every row concerned.
PER_KEY = {"duplicate_id", "surviving_versions", "dim_products_key_unique", "dim_customers_key_unique"}


def _counts(board):
    return {r.check_name: r.failing_rows for r in board.collect()}


def test_listing_agrees_with_every_scoreboard(spark, data_dir):
    folder = str(data_dir / "odd")
    listed = Counter((r.suite, r.check_name) for r in jobs.check_violations(spark, folder).collect())
    for suite in ("customers", "products", "sales", "demographics", "locations", "categories", "gold"):
        board = _counts(getattr(jobs, f"suite_{suite}")(spark, folder))
        for check, rows in board.items():
            if check not in PER_KEY:
                assert listed[f"suite_{suite}", check] == rows, (suite, check)


def test_customer_checks_on_made_up_rows(spark):
    rows = spark.createDataFrame([
        (1, "CX1", "Ann", "Lee", "Single", "Female"), (1, "CX1", " Ann", "Lee", "Single", "Female"),
        (None, "CX2", "Bo", "Lee", "S", None), (None, "CX3", "Cy", "Lee", None, "M"), (2, "CX4", None, "Lee", "Married", "Male"),
    ], "cst_id BIGINT, cst_key STRING, cst_firstname STRING, cst_lastname STRING, cst_marital_status STRING, cst_gndr STRING")
    assert _counts(V.suite_customers(rows)) == {
        "null_id": 2, "whitespace": 1, "gender_domain": 2, "marital_domain": 2, "duplicate_id": 1, "surviving_versions": 2}
    assert sorted(r.cst_key for r in sharing(rows, "cst_id").collect()) == ["CX1", "CX1", "CX2", "CX3"]


def test_sales_checks_on_made_up_rows(spark):
    good = ("SO1", "P1", 1, D(2024, 1, 1), D(2024, 1, 2), D(2024, 1, 3), 10, 2, 5)
    sales = spark.createDataFrame([
        good, good[:3] + (D(2024, 1, 5),) + good[4:],  # ordered after it was shipped
        good[:5] + (D(1999, 1, 1),) + good[6:], good[:5] + (D(2030, 1, 1),) + good[6:],
        good[:6] + (0, 2, 5), good[:6] + (11, 2, 5), good[:6] + (None, 2, 5),
        ("SO2", "P9", 9) + good[3:], ("SO3", None, None) + good[3:],
    ], "sls_ord_num STRING, sls_prd_key STRING, sls_cust_id BIGINT, sls_order_dt DATE, sls_ship_dt DATE, "
       "sls_due_dt DATE, sls_sales INT, sls_quantity INT, sls_price INT")
    products, customers = spark.createDataFrame([("P1",)], "prd_key STRING"), spark.createDataFrame([(1,)], "cst_id BIGINT")
    as_of = F.lit("2025-01-07").cast("date")
    expected = {"order_after_ship": 1, "date_range": 2, "invalid_measures": 2, "amount_identity": 2}
    assert _counts(V.suite_sales(sales, products, customers, as_of)) == expected | {
        "product_reference": 1, "customer_reference": 1}
    assert Counter(r.check_name for r in failing(sales, V.sales_rules(as_of)).collect()) == expected
    # Without any product every line fails, also one without a product number.
    assert _counts(V.suite_sales(sales, products.limit(0), customers, as_of))["product_reference"] == 9


def test_product_checks_on_made_up_rows(spark):
    products = spark.createDataFrame([
        ("P1", "Road bike", "Road", 10, D(2024, 1, 1), None), ("P2", "Helmet ", "Other", 0, D(2024, 1, 1), D(2023, 12, 31)),
        ("P3", None, " Road", -1, None, D(2024, 1, 1)), ("P4", "Tube", None, None, D(2024, 1, 1), D(2024, 1, 1)),
    ], "prd_key STRING, prd_nm STRING, prd_line STRING, prd_cost INT, prd_start_dt DATE, prd_end_dt DATE")
    sales = spark.createDataFrame([("P1",), ("P9",), ("P9",), ("P8",), (None,)], "sls_prd_key STRING")
    expected = {"name_whitespace": 1, "line_whitespace": 1, "cost_invalid": 2, "inverted_dates": 1}
    assert _counts(V.suite_products(products, sales)) == expected | {"sales_product_reference": 3}
    # One product without a number makes every reference unknown, which no check counts.
    unnamed = products.unionAll(products.limit(1).withColumn("prd_key", F.lit(None).cast("string")))
    assert _counts(V.suite_products(unnamed, sales))["sales_product_reference"] == 0


def test_demographic_checks_on_made_up_rows(spark):
    people = spark.createDataFrame([
        ("AW1", D(1980, 5, 5), "Female"), ("NASAW1", D(1899, 12, 31), "Male"), ("AW7", D(2025, 1, 8), "F"),
        (" ", D(1900, 1, 1), None), (None, None, "Unknown"), ("AW1", D(2025, 1, 7), "Male"),
    ], "cid STRING, bdate DATE, gen STRING")
    customers = spark.createDataFrame([("AW1",), ("AW2",)], "cst_key STRING")
    assert _counts(V.suite_demographics(people, customers, F.lit("2025-01-07").cast("date"))) == {
        "customer_reference": 3, "unrecognised_id": 2, "residual_prefix": 1, "future_birth_date": 1,
        "pre_1900_birth_date": 1, "gender_domain": 2, "blank_id": 2}


def test_location_checks_on_made_up_rows(spark):
    loaded = dt.datetime(2025, 1, 7)
    places = spark.createDataFrame([
        ("AW1", "Germany", loaded), ("AW-1", "usa", loaded), ("AW2", " ", None), ("AW3", None, loaded), (None, "de", loaded),
    ], "cid STRING, cntry STRING, _silver_loaded_at TIMESTAMP_NTZ")
    customers = spark.createDataFrame([("AW1",), ("AW2",)], "cst_key STRING")
    assert _counts(V.suite_locations(places, customers)) == {
        "customer_reference": 2, "residual_dash": 1, "country_unnormalised": 4, "audit_time": 1}


def test_category_checks_on_made_up_rows(spark):
    loaded = dt.datetime(2025, 1, 7)
    categories = spark.createDataFrame([
        ("Bikes", "Road", "Yes", loaded), ("Bikes ", " Road", "No", loaded), (None, None, "yes", None), ("Toys", "Kites", " No", loaded),
    ], "cat STRING, subcat STRING, maintenance STRING, _silver_loaded_at TIMESTAMP_NTZ")
    assert _counts(V.suite_categories(categories)) == {
        "cat_whitespace": 1, "subcat_whitespace": 1, "maintenance_whitespace": 1, "cat_domain": 3, "subcat_null": 1,
        "maintenance_domain": 2, "audit_time": 1}


def test_star_checks_on_made_up_rows(spark):
    fact = spark.createDataFrame([(1, 1), (1, -1), (7, 2), (7, None), (None, 1)], "product_key BIGINT, customer_key BIGINT")
    products = spark.createDataFrame([(1,), (1,), (1,), (2,)], "product_key BIGINT")
    customers = spark.createDataFrame([(1,), (2,)], "customer_key BIGINT")
    assert _counts(V.suite_gold(fact, products, customers)) == {
        "fact_product_reference": 2, "fact_customer_reference": 1, "fact_product_key_null": 1, "fact_customer_key_null": 1,
        "dim_products_key_unique": 2, "dim_customers_key_unique": 0}


def test_rows_with_few_unmatched_keys_are_found_without_moving_the_table(spark):
    sales = spark.range(20000).select(F.when(F.col("id") % 5000 == 0, -1 - F.col("id")).otherwise(F.col("id")).alias("k"), F.col("id").alias("line"))
    parent = spark.range(20000).withColumnRenamed("id", "p")
    found = unmatched_rows(sales, "k", parent, "p")
    assert sorted(r.line for r in found.collect()) == [0, 5000, 10000, 15000]
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20000")
    try:
        plan = unmatched_rows(sales, "k", parent, "p")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    assert "Exchange hashpartitioning" not in plan


def test_unmatched_rows_follow_not_in(spark):
    rows = spark.createDataFrame([(1,), (2,), (2,), (None,)], "k INT")
    parents = {"other": [(1,)], "null": [(1,), (None,)], "empty": []}
    found = {n: sorted(str(r.k) for r in unmatched_rows(rows, "k", spark.createDataFrame(p, "p INT"), "p").collect()) for n, p in parents.items()}
    assert found == {"other": ["2", "2"], "null": [], "empty": ["1", "2", "2", "None"]}
