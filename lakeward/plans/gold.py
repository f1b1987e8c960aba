"""Gold layer: the customer and product dimensions, the sales fact, and their publication.

Surrogate keys are dense 1..N numbers recomputed on every refresh, so the fact is always
rebuilt from the dimensions of the same refresh and the three are published together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeward.functions.cleanse import first_valid
from lakeward.operators.joins import left_joins, lookup_key
from lakeward.operators.numbering import dense_keys
from lakeward.operators.ordering import asc
from lakeward.plans.fact_layout import GROUP, customer_group, stage_fact
from lakeward.schemas import DIM_CUSTOMERS, DIM_PRODUCTS
from lakeward.session import RunContext
from lakeward.sources.store import TableStore

# Gender values accepted from either source, in precedence order CRM then ERP.
VALID_GENDERS = ["Male", "Female", "M", "F"]

CUSTOMER_KEY_ORDER = [asc("customer_id"), asc("birth_date"), asc("country"), asc("gender")]
PRODUCT_KEY_ORDER = [
    asc("start_date"), asc("product_number"), asc("product_id"), asc("category"), asc("subcategory"),
]


class GrainViolation(RuntimeError):
    """Raised when a gold table repeats its declared key; nothing is published."""


def customer_rows(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Customers left-joined to demographics and locations on cst_key = cid (exact match)."""
    demo = demographics.select(F.col("cid").alias("_demo_cid"), "bdate", F.col("gen").alias("_erp_gen"))
    loc = locations.select(F.col("cid").alias("_loc_cid"), "cntry")
    joined = left_joins(customers, "cst_key", [(demo, "_demo_cid"), (loc, "_loc_cid")])
    return joined.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("cntry").alias("country"),
        F.col("cst_marital_status").alias("marital_status"),
        first_valid([F.col("cst_gndr"), F.col("_erp_gen")], VALID_GENDERS, "Unknown").alias("gender"),
        F.col("bdate").alias("birth_date"),
        F.col("cst_create_date").alias("created_at"),
    )


def dim_customers(
    customers: DataFrame, demographics: DataFrame, locations: DataFrame, ctx: RunContext,
    buckets: int | None = None,
) -> DataFrame:
    """The customer dimension with dense customer_key numbering."""
    rows = customer_rows(customers, demographics, locations)
    keyed = dense_keys(rows, CUSTOMER_KEY_ORDER, "customer_key", buckets)
    return keyed.select(
        "customer_key", "customer_id", "customer_number", "first_name", "last_name", "country",
        "marital_status", "gender", "birth_date", "created_at",
        ctx.run_ts_utc().alias("_gold_processed_at"),
        F.lit("CRM + ERP").alias("_source_systems"),
    )


def product_rows(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Current product versions (open end date) left-joined to their category."""
    current = products.where(F.col("prd_end_dt").isNull())
    cats = categories.select(F.col("id").alias("_cat_id"), "cat", "subcat", "maintenance")
    joined = current.join(cats, current["cat_id"] == cats["_cat_id"], "left")
    return joined.select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"),
        "maintenance",
    )


def dim_products(products: DataFrame, categories: DataFrame, ctx: RunContext, buckets: int | None = None) -> DataFrame:
    """The product dimension with dense product_key numbering."""
    keyed = dense_keys(product_rows(products, categories), PRODUCT_KEY_ORDER, "product_key", buckets)
    return keyed.select(
        "product_key", "product_id", "product_number", "product_name", "category_id", "category",
        "subcategory", "cost", "product_line", "start_date", "maintenance",
        ctx.run_ts_utc().alias("_gold_processed_at"),
        F.lit("CRM + ERP").alias("_source_system"),
    )


def fact_stamps(ctx: RunContext) -> dict[str, Column]:
    """The fact's columns that hold one value for the whole refresh."""
    return {"_gold_processed_at": ctx.run_ts_utc(), "_source_system": F.lit("CRM")}


def fact_sales(sales: DataFrame, dim_prod: DataFrame, dim_cust: DataFrame, ctx: RunContext, carry: tuple[str, ...] = ()) -> DataFrame:
    """Sales lines with product and customer surrogate keys; -1 where a key does not resolve.

    ``carry`` names further columns of the customer dimension to add at the end.
    """
    # Only what the fact needs goes through the joins.
    lines = sales.select("sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_ship_dt",
                         "sls_due_dt", "sls_sales", "sls_quantity", "sls_price")
    with_product = lookup_key(lines, "sls_prd_key", dim_prod, "product_number", "product_key")
    with_both = lookup_key(with_product, "sls_cust_id", dim_cust, "customer_id", "customer_key", carry=carry)
    return with_both.select(
        F.col("sls_ord_num").alias("order_number"),
        "product_key",
        "customer_key",
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
        *[value.alias(name) for name, value in fact_stamps(ctx).items()],
        *carry,
    )


def _duplicate_summary(df: DataFrame, check: str, keys: list[str]) -> DataFrame:
    """(check_name, duplicate_groups, duplicate_rows) for a declared key; NULL-holding rows ignored."""
    groups = df.dropna(subset=keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return groups.agg(
        F.count(F.lit(1)).alias("duplicate_groups"),
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"),
    ).select(F.lit(check).alias("check_name"), "duplicate_groups", "duplicate_rows")


GRAIN_CHECKS = (
    ("dim_customers.customer_key", "dim_customers", ["customer_key"]),
    ("dim_products.product_key", "dim_products", ["product_key"]),
    ("fact_sales.grain", "fact_sales", ["customer_key", "product_key", "order_number"]),
)


def grain_report(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per grain check with a shared ``publish`` verdict."""
    parts = [_duplicate_summary(tables[t], name, keys) for name, t, keys in GRAIN_CHECKS]
    report = parts[0].unionByName(parts[1]).unionByName(parts[2])
    # Three rows: the verdict is computed over the whole report.
    verdict = F.max(F.col("duplicate_groups")).over(Window.partitionBy()) == 0
    return report.withColumn("publish", verdict)


def build_gold(silver: dict[str, DataFrame], ctx: RunContext, buckets: int | None = None) -> dict[str, DataFrame]:
    """Both dimensions from the silver tables; the fact is built from them by :func:`fact_sales`."""
    dc = dim_customers(silver["crm_cust_info"], silver["erp_cust_az12"], silver["erp_loc_a101"], ctx, buckets)
    dp = dim_products(silver["crm_prd_info"], silver["erp_px_cat_g1v2"], ctx, buckets)
    return {"dim_customers": dc, "dim_products": dp}


GOLD_TABLES = ["dim_customers", "dim_products", "fact_sales"]


def broken_grains(tables: dict[str, DataFrame]) -> list[str]:
    """Names of the grain checks that find a repeated key."""
    return [r["check_name"] for r in grain_report(tables).collect() if r["duplicate_groups"] > 0]


def stage_star(store: TableStore, silver: dict[str, DataFrame], ctx: RunContext,
               buckets: int | None = None) -> tuple[list, dict[str, DataFrame]]:
    """Stage both dimensions, then the fact built from the staged dimensions; nothing is published.

    Returns the staged versions and the staged tables read back.
    """
    dims = build_gold(silver, ctx, buckets)
    staged = [store.stage("gold", t, dims[t], schema=s) for t, s in (("dim_customers", DIM_CUSTOMERS), ("dim_products", DIM_PRODUCTS))]
    dc, dp = (store.open(s) for s in staged)
    grouped = dc.withColumn(GROUP, customer_group(F.col("country")))
    fact = fact_sales(silver["crm_sales_details"], dp, grouped, ctx, carry=(GROUP,))
    lines = silver["crm_sales_details"].count()
    staged.append(stage_fact(store, fact, *[s.row_count for s in staged], lines=lines, stamps=fact_stamps(ctx)))
    return staged, {"dim_customers": dc, "dim_products": dp, "fact_sales": store.open(staged[-1])}


def stage_gold(store: TableStore, silver: dict[str, DataFrame], ctx: RunContext,
               buckets: int | None = None) -> tuple[list, dict[str, DataFrame]]:
    """Like :func:`stage_star`, but raises :class:`GrainViolation` when a declared key repeats."""
    staged, tables = stage_star(store, silver, ctx, buckets)
    bad = broken_grains(tables)
    if bad:
        raise GrainViolation(f"grain violated by {bad}; previous gold tables kept")
    return staged, tables


def gold_layer(store: TableStore, silver: dict[str, DataFrame], ctx: RunContext,
               buckets: int | None = None) -> dict[str, DataFrame]:
    """Refresh both dimensions, then the fact from them; check the grain; publish all three or none.

    The dimensions are staged first and the fact is built from the staged copies, so
    the surrogate keys in the fact are those of the same refresh. Nothing is visible to
    readers until the single commit at the end.
    """
    staged, tables = stage_gold(store, silver, ctx, buckets)
    store.commit(staged)
    return tables
