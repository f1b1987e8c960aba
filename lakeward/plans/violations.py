"""The rows behind failed checks, so that a FAIL on a scoreboard can be traced to its records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeward.operators.joins import not_in
from lakeward.plans import suites as V
from lakeward.session import materialize
from lakeward.sources.store import TableStore

#: The column that names a row of each checked table.
RECORD_ID = {
    "crm_cust_info": "cst_id", "crm_prd_info": "prd_id", "crm_sales_details": "sls_ord_num",
    "erp_cust_az12": "cid", "erp_loc_a101": "cid", "erp_px_cat_g1v2": "id",
    "fact_sales": "order_number", "dim_products": "product_key", "dim_customers": "customer_key",
}
PRODUCT_REF = {"crm_sales_details": "sls_prd_key", "fact_sales": "product_key"}


def failing(df: DataFrame, rules: V.Rules) -> DataFrame:
    """Each row once per rule that it fails, named in ``check_name``; one pass for all rules."""
    failed = F.array_compact(F.array(*[F.when(predicate, F.lit(name)) for name, predicate in rules]))
    return df.withColumn("check_name", F.explode(failed))


def sharing(df: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` another row has too (NULL counts as a value)."""
    repeated = df.groupBy(F.col(key).alias("_repeated")).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    return df.join(repeated, F.col(key).eqNullSafe(F.col("_repeated")), "left_semi")


def unmatched_rows(df: DataFrame, key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Rows of ``df`` whose key is NOT IN the parent's keys.

    Each distinct key is looked up once and the unmatched ones are stored. They are few as a rule,
    so the rows that have them are found without moving the table.
    """
    keys = df.select(F.col(key).alias("_unmatched")).distinct()
    strange = materialize(not_in(keys, "_unmatched", parent, parent_key), "unmatched")
    return df.join(strange, F.col(key).eqNullSafe(F.col("_unmatched")), "left_semi")


def violations(tables: dict[str, DataFrame], as_of: Column) -> dict[tuple[str, str], DataFrame]:
    """Failing rows with all their columns and ``check_name``, by (suite, table)."""
    cust, prd, sales = tables["crm_cust_info"], tables["crm_prd_info"], tables["crm_sales_details"]
    demo, loc, fact = tables["erp_cust_az12"], tables["erp_loc_a101"], tables["fact_sales"]

    def named(df: DataFrame, name: str) -> DataFrame:
        return df.withColumn("check_name", F.lit(name))

    def unmatched(df: DataFrame, key: str, parent: DataFrame, parent_key: str, name: str) -> DataFrame:
        return named(unmatched_rows(df, key, parent, parent_key), name)

    repeated = sharing(cust, "cst_id")
    strangers = unmatched(demo, "cid", cust, "cst_key", "customer_reference")
    parts = {
        ("suite_customers", "crm_cust_info"): [
            failing(cust, V.customer_rules()), named(repeated, "surviving_versions"),
            named(repeated.where(F.col("cst_id").isNotNull()), "duplicate_id"),
        ],
        ("suite_products", "crm_prd_info"): [failing(prd, V.product_rules())],
        ("suite_products", "crm_sales_details"): [
            unmatched(sales, "sls_prd_key", prd, "prd_key", "sales_product_reference")],
        ("suite_sales", "crm_sales_details"): [
            failing(sales, V.sales_rules(as_of)),
            unmatched(sales, "sls_prd_key", prd, "prd_key", "product_reference"),
            unmatched(sales, "sls_cust_id", cust, "cst_id", "customer_reference"),
        ],
        ("suite_demographics", "erp_cust_az12"): [
            failing(demo, V.demographic_rules(as_of)), strangers,
            named(strangers.where(V.unrecognised_id()), "unrecognised_id"),
        ],
        ("suite_locations", "erp_loc_a101"): [
            failing(loc, V.location_rules()), unmatched(loc, "cid", cust, "cst_key", "customer_reference")],
        ("suite_categories", "erp_px_cat_g1v2"): [failing(tables["erp_px_cat_g1v2"], V.category_rules())],
        ("suite_gold", "fact_sales"): [failing(fact, V.fact_rules())] + [
            unmatched(fact, f"{d}_key", tables[f"dim_{d}s"], f"{d}_key", f"fact_{d}_reference")
            for d in ("product", "customer")
        ],
        ("suite_gold", "dim_products"): [
            named(sharing(tables["dim_products"], "product_key"), "dim_products_key_unique")],
        ("suite_gold", "dim_customers"): [
            named(sharing(tables["dim_customers"], "customer_key"), "dim_customers_key_unique")],
    }
    found = {}
    for place, frames in parts.items():
        rows = frames[0]
        for frame in frames[1:]:
            rows = rows.unionByName(frame)
        found[place] = rows
    return found


def store_violations(store: TableStore, found: dict[tuple[str, str], DataFrame]) -> DataFrame:
    """Store the failing rows in one commit; return where each is and what it fails."""
    staged = {place: store.stage("violations", "-".join(place), rows) for place, rows in found.items()}
    store.commit(staged.values())
    listing = None
    for (suite, table), version in staged.items():
        loaded = F.col("_bronze_loaded_at") if "_bronze_loaded_at" in found[suite, table].columns else F.lit(None)
        product = F.col(PRODUCT_REF[table]) if table in PRODUCT_REF else F.lit(None)
        rows = store.open(version).select(
            F.lit(suite).alias("suite"), "check_name", F.lit(table).alias("table_name"),
            F.col(RECORD_ID[table]).cast("string").alias("record_id"), product.cast("string").alias("product_ref"),
            loaded.cast("timestamp_ntz").alias("loaded_at"),
        )
        listing = rows if listing is None else listing.unionByName(rows)
    return listing
