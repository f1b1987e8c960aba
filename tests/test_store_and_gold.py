"""Publishing is all-or-nothing: failed writes and refused grains keep the previous tables."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest

from lakeward.plans import gold as G
from lakeward.plans.silver import EmptySourceError, clean_sales, load_table
from lakeward.session import RunContext, scratch_path
from lakeward.sources.store import TableStore
from lakeward.sources.tables import read_source

CTX = RunContext(run_ts=dt.datetime(2025, 1, 1), as_of=dt.date(2025, 1, 1))


def test_commit_publishes_a_set_and_failures_keep_the_old_one(spark):
    store = TableStore(spark, scratch_path(spark, f"store-{uuid.uuid4().hex[:6]}"))
    a1 = store.stage("gold", "a", spark.createDataFrame([(1,)], "x INT"))
    b1 = store.stage("gold", "b", spark.createDataFrame([(1,)], "x INT"))
    store.commit([a1, b1])
    store.stage("gold", "a", spark.createDataFrame([(2,)], "x INT"))  # staged, never committed
    with pytest.raises(Exception):
        bad = spark.createDataFrame([("x",)], "s STRING").selectExpr("CAST(s AS INT) AS x")
        store.stage("gold", "b", bad)
    tables = store.read_set("gold", ["a", "b"])
    assert [r.x for r in tables["a"].collect()] == [1]
    assert [r.x for r in tables["b"].collect()] == [1]


def test_empty_gated_source_keeps_previous_silver(spark, data_dir):
    store = TableStore(spark, scratch_path(spark, "gate"))
    customers = read_source(spark, str(data_dir / "sf0.001"), "crm_cust_info")
    load_table(store, "crm_cust_info", customers, CTX)
    before = store.read("silver", "crm_cust_info").count()
    with pytest.raises(EmptySourceError):
        load_table(store, "crm_cust_info", customers.limit(0), CTX)
    assert store.read("silver", "crm_cust_info").count() == before


def test_grain_violation_refuses_publication(spark):
    store = TableStore(spark, scratch_path(spark, "grain"))
    # Made-up silver rows: one order holding two unknown products breaks the fact grain.
    silver = {
        "crm_cust_info": spark.createDataFrame(
            [(1, "CX1", "A", "B", "Single", "Male", dt.date(2020, 1, 1))],
            "cst_id BIGINT, cst_key STRING, cst_firstname STRING, cst_lastname STRING, "
            "cst_marital_status STRING, cst_gndr STRING, cst_create_date DATE"),
        "erp_cust_az12": spark.createDataFrame([], "cid STRING, bdate DATE, gen STRING"),
        "erp_loc_a101": spark.createDataFrame([], "cid STRING, cntry STRING"),
        "crm_prd_info": spark.createDataFrame(
            [(10, "P1", "Bike", 5, "Road", dt.date(2020, 1, 1), None, "BK_RD")],
            "prd_id BIGINT, prd_key STRING, prd_nm STRING, prd_cost INT, prd_line STRING, "
            "prd_start_dt DATE, prd_end_dt DATE, cat_id STRING"),
        "erp_px_cat_g1v2": spark.createDataFrame([("BK_RD", "Bikes", "Road", "Yes")],
                                                 "id STRING, cat STRING, subcat STRING, maintenance STRING"),
        "crm_sales_details": spark.createDataFrame(
            [("SO1", "P1", 1, None, None, None, 5, 1, 5), ("SO2", "X", 1, None, None, None, 5, 1, 5),
             ("SO2", "Y", 1, None, None, None, 5, 1, 5)],
            "sls_ord_num STRING, sls_prd_key STRING, sls_cust_id BIGINT, sls_order_dt DATE, "
            "sls_ship_dt DATE, sls_due_dt DATE, sls_sales INT, sls_quantity INT, sls_price INT"),
    }
    good = dict(silver, crm_sales_details=silver["crm_sales_details"].limit(2))
    G.gold_layer(store, good, CTX)
    with pytest.raises(G.GrainViolation):
        G.gold_layer(store, silver, CTX)
    published = store.read_set("gold", G.GOLD_TABLES)
    assert published["fact_sales"].count() == 2


def test_gold_refresh_rerun_publishes_the_same_rows(spark, data_dir):
    from lakeward import jobs

    store = TableStore(spark, scratch_path(spark, "rerun"))
    folder = str(data_dir / "sf0.001")
    first = sorted(map(repr, jobs.gold_layer(spark, folder, store=store).collect()))
    second = sorted(map(repr, jobs.gold_layer(spark, folder, store=store).collect()))
    assert first == second
    published = store.read_set("gold", G.GOLD_TABLES)
    assert sorted(map(repr, published["fact_sales"].collect())) == first


def test_reports_read_the_published_star(spark, data_dir):
    from lakeward import jobs
    from lakeward.session import scratch_path

    folder = str(data_dir / "sf0.001")
    store = TableStore(spark, scratch_path(spark, "published"))
    jobs.gold_layer(spark, folder, store=store)
    rows = lambda df: sorted((tuple(r) for r in df.collect()), key=repr)
    for job in (jobs.category_drilldown, jobs.customer_slice, jobs.sales_date_range, jobs.revenue_by_category_country):
        assert rows(job(spark, "/no/such/folder", store=store)) == rows(job(spark, folder))
    before = store.current("gold", "dim_customers")
    jobs.dim_customers(spark, folder, store=store)
    assert store.exists("draft", "dim_customers") and before == store.current("gold", "dim_customers")


def test_fact_joins_carry_only_what_the_fact_needs(spark, data_dir):
    sales = clean_sales(read_source(spark, str(data_dir / "sf0.001"), "crm_sales_details"), CTX)
    products = spark.createDataFrame([("p", 1)], "product_number STRING, product_key BIGINT")
    customers = spark.createDataFrame([(1, 1)], "customer_id BIGINT, customer_key BIGINT")
    plan = G.fact_sales(sales, products, customers, CTX)._jdf.queryExecution().executedPlan().toString()
    assert "sls_due_dt" in plan and "_bronze_loaded_at" not in plan


def test_the_fact_is_dealt_to_its_places_without_what_can_be_added_later(spark):
    class Plan:
        """Takes the place of the store and keeps what it is given to write."""

        def stage(self, layer, table, rows, **how):
            self.rows, self.how = rows, how

    names = "order_number STRING, order_date DATE, customer_key BIGINT, product_key BIGINT, customer_group SMALLINT"
    fact = spark.createDataFrame([("SO1", dt.date(2024, 1, 5), 1, 1, 3), ("SO2", None, 2, -1, None)], names)
    stamps, store = G.fact_stamps(CTX), Plan()
    G.stage_fact(store, fact.withColumns(stamps), 2, 1, 2, stamps)
    plan = store.rows._jdf.queryExecution().optimizedPlan().toString()
    dealt = plan[plan.index("RebalancePartitions"):]
    assert "order_month" in plan and not any(c in dealt for c in ("order_month", "_curve", *stamps))
    assert store.how["defaults"] == stamps
    rows = sorted(store.rows.select("order_number", "order_month", "customer_group").collect())
    assert [tuple(r) for r in rows] == [("SO1", dt.date(2024, 1, 1), 3), ("SO2", None, 0)]


def test_tables_are_stored_tightly(spark):
    store = TableStore(spark, scratch_path(spark, "packed"))
    path = store.write("silver", "t", spark.range(10).coalesce(1)).path
    assert all(f.endswith(".zstd.parquet") or f.endswith(".zst.parquet") for f in spark.read.parquet(path).inputFiles())
    assert store.read("silver", "t").count() == 10
