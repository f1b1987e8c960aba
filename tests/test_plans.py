"""Physical plans: pruning, pre-shuffle group limits, bucketed joins, no Python in hot paths."""

from __future__ import annotations

import datetime as dt

from lakeward import jobs
from lakeward.plans import gold as G
from lakeward.plans import layout as L
from lakeward.plans import reports as R
from lakeward.plans import silver as S
from lakeward.sources.tables import read_source


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_latest_version_limits_each_group_before_the_shuffle(spark, data_dir):
    cust = S.clean_customers(read_source(spark, str(data_dir / "sf0.001"), "crm_cust_info"), jobs.FIXED_RUN)
    plan = _plan(cust)
    # The tree prints top-down: final limit, then the shuffle, then the map-side limit.
    assert plan.index(", Final") < plan.index("Exchange hashpartitioning(cst_id") < plan.index(", Partial")


def test_date_range_prunes_month_partitions(spark, data_dir):
    s = jobs.star(spark, str(data_dir / "sf0.001"))
    stored = L.write_fact_by_month(jobs.new_store(spark), s["fact_sales"])
    q = R.sales_in_range(stored, "order_date", dt.date(2023, 1, 1), dt.date(2023, 3, 31))
    plan = _plan(q)
    assert "PartitionFilters: [isnotnull(order_month" in plan
    assert "order_month" in plan.split("PartitionFilters:")[1].split("]")[0]


def test_bucketed_silver_joins_without_exchange_in_later_sessions_too(spark, data_dir):
    store = jobs.new_store(spark)
    L.store_join_layout(store, jobs.silver_frames(spark, str(data_dir / "sf0.001")), 4)
    rows = store.read("silver", "crm_cust_info").count()
    for name in [t.name for t in spark.catalog.listTables() if t.name.startswith("silver_")]:
        spark.sql(f"DROP TABLE {name}")  # a new session knows no tables; their files stay
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        customers = G.customer_rows(*[store.read("silver", t) for t in L.JOIN_KEYS])
        plan = customers._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    assert store.read("silver", "crm_cust_info").count() == rows > 0


def test_no_python_evaluation_in_star_queries(spark, data_dir):
    s = jobs.star(spark, str(data_dir / "sf0.001"))
    for df in (R.star_join(s["fact_sales"], s["dim_products"], s["dim_customers"]), s["fact_sales"]):
        plan = _plan(df)
        assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
