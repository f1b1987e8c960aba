"""Silver layer: clean and conform each bronze table on its own.

Each ``clean_*`` function is a pure DataFrame -> DataFrame step. ``silver_layer`` runs
all six, writes them through the table store (each table replaced whole or kept), and
reports rows written and rejected.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.functions import cleanse as C
from lakeward.operators.ordering import SortKey, asc, desc
from lakeward.operators.versions import end_dates_from_next_start, latest_per_key, superseded_versions
from lakeward.schemas import SILVER_SCHEMAS
from lakeward.session import RunContext
from lakeward.sources.store import TableStore


class EmptySourceError(RuntimeError):
    """Raised when a gated load finds no source rows; the target table is left untouched."""


def require_rows(df: DataFrame, table: str) -> None:
    """Refuse to load from an empty source (early exit after the first row)."""
    if df.isEmpty():
        raise EmptySourceError(f"source table {table} is empty; previous silver table kept")


# Order that picks the surviving customer version: newest create date (NULL counts as
# newest), then newest load, then the raw text columns, smallest first.
CUSTOMER_VERSION_ORDER = [
    desc("cst_create_date", nulls_first=True),
    desc("_bronze_loaded_at", nulls_first=True),
    asc("cst_key"),
    asc("cst_firstname"),
    asc("cst_lastname"),
    asc("cst_marital_status"),
    asc("cst_gndr"),
]


def _lineage(ctx: RunContext, source: str) -> list:
    return [ctx.run_ts_ntz().alias("_silver_loaded_at"), F.lit(source).alias("_source_system")]


def clean_customers(bronze: DataFrame, ctx: RunContext) -> DataFrame:
    """One row per non-NULL cst_id (latest version), names trimmed, codes decoded."""
    latest = latest_per_key(bronze, "cst_id", CUSTOMER_VERSION_ORDER)
    return latest.select(
        "cst_id",
        "cst_key",
        C.trim_spaces("cst_firstname").alias("cst_firstname"),
        C.trim_spaces("cst_lastname").alias("cst_lastname"),
        C.decode("cst_marital_status", C.MARITAL_STATUS_CODES).alias("cst_marital_status"),
        C.decode("cst_gndr", C.CRM_GENDER_CODES).alias("cst_gndr"),
        "cst_create_date",
        "_bronze_loaded_at",
        *_lineage(ctx, "CRM"),
    )


def superseded_customers(bronze: DataFrame, buckets: int | None = None) -> DataFrame:
    """Older customer versions that deduplication discards, with their rank within cst_id."""
    ranked = superseded_versions(bronze, "cst_id", CUSTOMER_VERSION_ORDER, "version_rank", buckets)
    return ranked.select("cst_id", "cst_key", "cst_create_date", "_bronze_loaded_at", "version_rank")


def product_key_valid() -> F.Column:
    """A product row is kept when prd_id and prd_key are set and the trimmed key has 7+ characters."""
    k = F.col("prd_key")
    return F.col("prd_id").isNotNull() & k.isNotNull() & (F.length(C.trim_spaces(k)) >= 7)


def clean_products(bronze: DataFrame, ctx: RunContext, buckets: int | None = None) -> DataFrame:
    """Product versions with split keys, decoded lines and end dates from the next version."""
    kept = bronze.where(product_key_valid()).select(
        "prd_id",
        C.product_number("prd_key").alias("prd_key"),
        C.trim_spaces("prd_nm").alias("prd_nm"),
        F.coalesce(F.col("prd_cost"), F.lit(0)).alias("prd_cost"),
        C.decode("prd_line", C.PRODUCT_LINE_CODES).alias("prd_line"),
        "prd_start_dt",
        "_bronze_loaded_at",
        C.category_id("prd_key").alias("cat_id"),
    )
    dated = end_dates_from_next_start(kept, "prd_key", "prd_start_dt", "prd_id", "prd_end_dt", buckets)
    return dated.select(
        "prd_id", "prd_key", "prd_nm", "prd_cost", "prd_line", "prd_start_dt", "prd_end_dt",
        "_bronze_loaded_at", *_lineage(ctx, "CRM"), "cat_id",
    )


def clean_sales(bronze: DataFrame, ctx: RunContext, carry: list[str] = ()) -> DataFrame:
    """Sales lines with parsed dates and repaired amount and price (both read raw values).

    ``carry`` names extra input columns passed through unchanged after the silver columns.
    """
    s, q, p = "sls_sales", "sls_quantity", "sls_price"
    return bronze.select(
        "sls_ord_num",
        "sls_prd_key",
        "sls_cust_id",
        C.int_to_date("sls_order_dt").alias("sls_order_dt"),
        C.int_to_date("sls_ship_dt").alias("sls_ship_dt"),
        C.int_to_date("sls_due_dt").alias("sls_due_dt"),
        C.repaired_sales(s, q, p).alias("sls_sales"),
        F.col(q),
        C.repaired_price(s, q, p).alias("sls_price"),
        "_bronze_loaded_at",
        *_lineage(ctx, "CRM"),
        *carry,
    )


def clean_demographics(bronze: DataFrame, ctx: RunContext) -> DataFrame:
    """ERP demographics with the NAS prefix stripped, future birth dates removed, gender conformed."""
    return bronze.select(
        C.strip_prefix("cid", "NAS").alias("cid"),
        C.null_after("bdate", ctx.as_of_date()).alias("bdate"),
        C.decode("gen", C.ERP_GENDER_SPELLINGS).alias("gen"),
        "_bronze_loaded_at",
        *_lineage(ctx, "ERP"),
    )


def clean_locations(bronze: DataFrame, ctx: RunContext) -> DataFrame:
    """ERP locations with dashes removed from ids and countries standardised."""
    return bronze.select(
        C.remove_all("cid", "-").alias("cid"),
        C.standardize_country("cntry").alias("cntry"),
        "_bronze_loaded_at",
        *_lineage(ctx, "ERP"),
    )


def clean_categories(bronze: DataFrame, ctx: RunContext) -> DataFrame:
    """Product categories copied unchanged, with lineage."""
    return bronze.select("id", "cat", "subcat", "maintenance", "_bronze_loaded_at", *_lineage(ctx, "ERP"))


def rejected_customers(customers: DataFrame) -> DataFrame:
    """Customer rows silver drops (NULL cst_id), in quarantine shape."""
    return customers.where(F.col("cst_id").isNull()).select(
        F.lit("crm_cust_info").alias("source_table"),
        F.lit("null_id").alias("reason"),
        F.col("cst_id").alias("id"),
        F.col("cst_key").alias("business_key"),
        "_bronze_loaded_at",
    )


def rejected_products(products: DataFrame) -> DataFrame:
    """Product rows silver drops (NULL id, NULL key or short key), with the reason."""
    reason = (
        F.when(F.col("prd_id").isNull(), "null_id")
        .when(F.col("prd_key").isNull(), "null_key")
        .when(F.length(C.trim_spaces("prd_key")) < 7, "short_key")
    )
    return products.where(~product_key_valid()).select(
        F.lit("crm_prd_info").alias("source_table"),
        reason.alias("reason"),
        F.col("prd_id").alias("id"),
        F.col("prd_key").alias("business_key"),
        "_bronze_loaded_at",
    )


def rejected_keys(customers: DataFrame, products: DataFrame) -> DataFrame:
    """Rows silver drops for a missing or malformed key, with the reason."""
    return rejected_customers(customers).unionByName(rejected_products(products))


SILVER_BUILDERS = {
    "crm_cust_info": clean_customers,
    "crm_prd_info": clean_products,
    "crm_sales_details": clean_sales,
    "erp_cust_az12": clean_demographics,
    "erp_loc_a101": clean_locations,
    "erp_px_cat_g1v2": clean_categories,
}
GATED = ("crm_cust_info", "crm_prd_info")


def rejected_rows() -> dict[str, F.Column]:
    """Per source table, the predicate of rows its silver load drops for a bad key."""
    return {"crm_cust_info": F.col("cst_id").isNull(), "crm_prd_info": ~product_key_valid()}


def source_counts(table: str, bronze: DataFrame) -> tuple[int, int]:
    """(rows read, rows rejected) of one source table, in one aggregation pass."""
    rejected = rejected_rows().get(table, F.lit(False))
    row = bronze.agg(F.count(F.lit(1)).alias("n"), F.count_if(rejected).alias("bad")).first()
    return int(row["n"]), int(row["bad"])


def clean_all(bronze: dict[str, DataFrame], ctx: RunContext) -> dict[str, DataFrame]:
    """The six silver DataFrames (not written), keyed by source table name."""
    return {t: SILVER_BUILDERS[t](bronze[t], ctx) for t in SILVER_BUILDERS}


@dataclass
class LoadAudit:
    table_name: str
    rows_read: int
    rows_inserted: int
    rows_rejected: int
    duration_ms: int

    @property
    def warned(self) -> bool:
        return self.rows_rejected > 0


def stage_table(store: TableStore, table: str, bronze: DataFrame, ctx: RunContext) -> tuple[LoadAudit, object]:
    """Build one silver table as an unpublished version; gated tables refuse an empty source.

    Returns the load audit and the staged version.
    """
    start = time.monotonic()
    if table in rejected_rows():
        rows_read, rejected = source_counts(table, bronze)
        if table in GATED and rows_read == 0:
            raise EmptySourceError(f"source table {table} is empty; previous silver table kept")
    staged = store.stage("silver", table, SILVER_BUILDERS[table](bronze, ctx), schema=SILVER_SCHEMAS[table],
                         defaults={"_silver_loaded_at": ctx.run_ts_ntz()})
    if table not in rejected_rows():
        # One output row per input row: the observed write count is the read count.
        rows_read, rejected = staged.row_count, 0
    elapsed = int((time.monotonic() - start) * 1000)
    return LoadAudit(table, rows_read, staged.row_count, rejected, elapsed), staged


def load_table(store: TableStore, table: str, bronze: DataFrame, ctx: RunContext) -> LoadAudit:
    """Build one silver table and publish it on its own."""
    audit, staged = stage_table(store, table, bronze, ctx)
    store.commit([staged])
    return audit


def silver_layer(store: TableStore, bronze: dict[str, DataFrame], ctx: RunContext) -> list[LoadAudit]:
    """Rebuild all six silver tables, each from its own bronze table, and publish them together.

    A failing load (an empty gated source, a record that does not convert) raises before
    the commit, so every silver table keeps its previous version.
    """
    audits, _ = publish_silver(store, bronze, ctx)
    return audits


def publish_silver(store: TableStore, bronze: dict[str, DataFrame], ctx: RunContext):
    """Like :func:`silver_layer`; also returns the published tables read back, by source name."""
    results = [stage_table(store, t, bronze[t], ctx) for t in SILVER_BUILDERS]
    store.commit([staged for _, staged in results])
    tables = {staged.table: store.spark.read.parquet(staged.path) for _, staged in results}
    return [audit for audit, _ in results], tables


def audit_frame(spark, audits: list[LoadAudit]) -> DataFrame:
    """The load audit as a DataFrame: one row per silver table."""
    rows = [
        (a.table_name, a.rows_read, a.rows_inserted, a.rows_rejected, a.warned, a.duration_ms)
        for a in audits
    ]
    return spark.createDataFrame(
        rows,
        "table_name STRING, rows_read BIGINT, rows_inserted BIGINT, rows_rejected BIGINT, "
        "warned BOOLEAN, duration_ms BIGINT",
    )
