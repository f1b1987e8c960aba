"""Physical layouts for the access paths the warehouse serves.

- A copy of the sales fact, partitioned by ``order_month`` and sorted by ``order_date`` inside
  each partition, serves scans in date order. (The published fact has a layout of its own.)
- The three customer-side silver tables are stored bucketed by their join key with the
  same bucket count, so the customer dimension joins them without reshuffling. The store
  remembers the buckets, also for later sessions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.functions.cleanse import month_start
from lakeward.plans import gold as G
from lakeward.schemas import SILVER_SCHEMAS
from lakeward.session import RunContext
from lakeward.sources.store import TableStore

MONTH = "order_month"


def write_fact_by_month(store: TableStore, fact: DataFrame, buckets: int | None = None, layer: str = "draft") -> DataFrame:
    """Store a copy of the fact partitioned by order month; return it read back with ``order_month``.

    Rows are range-partitioned on (order_month, order_date, row hash) before the write: each
    task writes a contiguous, sorted slice, and a large month, a busy day and the rows without
    an order date are all split over several tasks.
    """
    n = buckets or int(store.spark.conf.get("spark.sql.shuffle.partitions"))
    laid_out = fact.withColumn(MONTH, month_start("order_date")).repartitionByRange(
        n, F.col(MONTH).asc_nulls_last(), F.col("order_date").asc_nulls_last(), F.xxhash64(*fact.columns)
    ).sortWithinPartitions(F.col(MONTH).asc_nulls_last(), F.col("order_date").asc_nulls_last())
    store.write(layer, "fact_sales_by_month", laid_out, partition_by=[MONTH])
    return store.read(layer, "fact_sales_by_month")


def month_partitions(stored: DataFrame) -> DataFrame:
    """One row per stored month partition with its row count and sales total."""
    return stored.groupBy(MONTH).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.coalesce(F.sum(F.col("sales_amount").cast("bigint")), F.lit(0)).cast("bigint").alias("sales_amount_total"),
    )


#: Join key of each customer-side silver table.
JOIN_KEYS = {"crm_cust_info": "cst_key", "erp_cust_az12": "cid", "erp_loc_a101": "cid"}


def store_join_layout(store: TableStore, silver: dict[str, DataFrame], buckets: int | None = None) -> dict[str, DataFrame]:
    """Publish the customer-side silver tables in equal buckets of their join key; return them read back.

    Their left joins on cst_key = cid then read matching buckets side by side, without an
    exchange, in this session and in any other that reads them from the store.
    """
    n = buckets or int(store.spark.conf.get("spark.sql.shuffle.partitions"))
    staged = [store.stage("silver", t, silver[t], schema=SILVER_SCHEMAS[t], buckets=(key, n)) for t, key in JOIN_KEYS.items()]
    store.commit(staged)
    return {s.table: store.open(s) for s in staged}


def silver_join_layout(store: TableStore, silver: dict[str, DataFrame], ctx: RunContext, buckets: int | None = None) -> DataFrame:
    """The customer dimension, built from silver tables that are stored by their join keys."""
    stored = store_join_layout(store, silver, buckets)
    return G.dim_customers(stored["crm_cust_info"], stored["erp_cust_az12"], stored["erp_loc_a101"], ctx)
