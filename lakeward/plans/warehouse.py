"""The whole batch: raw extracts to the published star schema, with its checks.

Every table of the run (six bronze, six silver, three gold, seven scoreboards) is staged
first and all are published by a single commit at the end. A failing step (a malformed
record, an empty gated source, a broken grain) raises before the commit, so every
previously published table stays as it was; rerunning on the same files publishes the
same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from lakeward.plans import suites as V
from lakeward.plans.bronze import read_bronze_extract
from lakeward.plans.gold import stage_gold
from lakeward.plans.silver import SILVER_BUILDERS, stage_table
from lakeward.schemas import SOURCE_TABLES
from lakeward.session import RunContext
from lakeward.sources.store import TableStore


def _suites(silver: dict[str, DataFrame], gold: dict[str, DataFrame], ctx: RunContext) -> dict[str, DataFrame]:
    as_of = ctx.as_of_date()
    return {
        "suite_customers": V.suite_customers(silver["crm_cust_info"]),
        "suite_products": V.suite_products(silver["crm_prd_info"], silver["crm_sales_details"]),
        "suite_sales": V.suite_sales(silver["crm_sales_details"], silver["crm_prd_info"],
                                     silver["crm_cust_info"], as_of),
        "suite_demographics": V.suite_demographics(silver["erp_cust_az12"], silver["crm_cust_info"], as_of),
        "suite_locations": V.suite_locations(silver["erp_loc_a101"], silver["crm_cust_info"]),
        "suite_categories": V.suite_categories(silver["erp_px_cat_g1v2"]),
        "suite_gold": V.suite_gold(gold["fact_sales"], gold["dim_products"], gold["dim_customers"]),
    }


def rebuild(store: TableStore, source_dir: str, ctx: RunContext, multiline: bool = True) -> DataFrame:
    """Run bronze, silver, gold and the seven suites; publish everything in one commit.

    Returns ``(layer, table_name, row_count)`` for every bronze, silver and gold table written.
    """
    spark = store.spark
    staged = []
    bronze: dict[str, DataFrame] = {}
    for t in SOURCE_TABLES:
        s = store.stage("bronze", t, read_bronze_extract(spark, source_dir, t, ctx, multiline))
        staged.append(s)
        bronze[t] = spark.read.parquet(s.path)
    silver: dict[str, DataFrame] = {}
    for t in SILVER_BUILDERS:
        _, s = stage_table(store, t, bronze[t], ctx)
        staged.append(s)
        silver[t] = spark.read.parquet(s.path)
    gold_staged, gold = stage_gold(store, silver, ctx)
    staged += gold_staged
    for name, board in _suites(silver, gold, ctx).items():
        staged.append(store.stage("checks", name, board))
    store.commit(staged)
    rows = [(s.layer, s.table, s.row_count) for s in staged if s.layer in ("bronze", "silver", "gold")]
    return spark.createDataFrame(rows, "layer STRING, table_name STRING, row_count BIGINT")
