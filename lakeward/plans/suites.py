"""Data-quality scoreboards of the silver and gold tables.

A scoreboard is ``(check_name, failing_rows, status)``; a check passes when no row fails.
Row-level checks on one table are fused into a single aggregation pass; reference
checks are anti joins with SQL ``NOT IN`` semantics. The ``*_rules`` functions hold the row-level
checks of each table; ``plans.violations`` lists the rows behind them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeward.functions.cleanse import has_outer_spaces, trim_spaces
from lakeward.operators.joins import count_not_in, not_in

Rules = list[tuple[str, Column]]

DATE_FLOOR = "2000-01-01"
BIRTH_FLOOR = "1900-01-01"


def _row_checks(df: DataFrame, checks: Rules) -> DataFrame:
    """(check_name, failing_rows) for many predicates in one pass over ``df``."""
    row = df.agg(*[F.count_if(pred).alias(f"c{i}") for i, (_, pred) in enumerate(checks)])
    return row.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("check_name"), F.col(f"c{i}").cast("bigint").alias("failing_rows"))
        for i, (name, _) in enumerate(checks)
    ])).alias("r")).select("r.check_name", "r.failing_rows")


def _named(name: str, one_row: DataFrame) -> DataFrame:
    return one_row.select(F.lit(name).alias("check_name"), F.col("failing_rows").cast("bigint"))


def scoreboard(parts: list[DataFrame]) -> DataFrame:
    """Stack check results and add PASS / FAIL."""
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "check_name", "failing_rows",
        F.when(F.col("failing_rows") == 0, "PASS").otherwise("FAIL").alias("status"),
    )


def _false_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def customer_rules() -> Rules:
    """Row-level checks of cleaned customers."""
    whitespace = None
    for c in ["cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"]:
        term = has_outer_spaces(c)
        whitespace = term if whitespace is None else whitespace | term
    return [
        ("null_id", F.col("cst_id").isNull()),
        ("whitespace", whitespace),
        ("gender_domain", F.col("cst_gndr").isNull() | ~F.col("cst_gndr").isin("Male", "Female", "Unknown")),
        ("marital_domain", F.col("cst_marital_status").isNull()
         | ~F.col("cst_marital_status").isin("Married", "Single", "Unknown")),
    ]


def suite_customers(cust: DataFrame) -> DataFrame:
    """Six checks on the cleaned customer table."""
    rows = _row_checks(cust, customer_rules())
    per_id = cust.groupBy("cst_id").agg(F.count(F.lit(1)).alias("n"))
    dup = per_id.agg(
        F.count_if(F.col("cst_id").isNotNull() & (F.col("n") > 1)).alias("duplicate_id"),
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("surviving_versions"),
    )
    dup_rows = dup.select(F.explode(F.array(
        F.struct(F.lit("duplicate_id").alias("check_name"), F.col("duplicate_id").cast("bigint").alias("failing_rows")),
        F.struct(F.lit("surviving_versions").alias("check_name"),
                 F.col("surviving_versions").cast("bigint").alias("failing_rows")),
    )).alias("r")).select("r.check_name", "r.failing_rows")
    return scoreboard([rows, dup_rows])


def product_rules() -> Rules:
    """Row-level checks of cleaned products."""
    return [
        ("name_whitespace", has_outer_spaces("prd_nm")),
        ("line_whitespace", has_outer_spaces("prd_line")),
        ("cost_invalid", F.col("prd_cost").isNull() | (F.col("prd_cost") < 0)),
        ("inverted_dates", _false_if_null(F.col("prd_end_dt") < F.col("prd_start_dt"))),
    ]


def suite_products(prd: DataFrame, sales: DataFrame) -> DataFrame:
    """Five checks on the cleaned product table."""
    rows = _row_checks(prd, product_rules())
    ref = _named("sales_product_reference", count_not_in(sales, "sls_prd_key", prd, "prd_key"))
    return scoreboard([ref, rows])


def sales_rules(as_of: Column) -> Rules:
    """Row-level checks of cleaned sales."""
    dates = ["sls_order_dt", "sls_ship_dt", "sls_due_dt"]
    out_of_range = None
    for d in dates:
        term = _false_if_null((F.col(d) < F.lit(DATE_FLOOR).cast("date")) | (F.col(d) > as_of))
        out_of_range = term if out_of_range is None else out_of_range | term
    measures = None
    for m in ["sls_sales", "sls_quantity", "sls_price"]:
        term = F.col(m).isNull() | (F.col(m) <= 0)
        measures = term if measures is None else measures | term
    return [
        ("order_after_ship", _false_if_null(F.col("sls_order_dt") > F.col("sls_ship_dt"))),
        ("date_range", out_of_range),
        ("invalid_measures", measures),
        ("amount_identity", _false_if_null(F.col("sls_sales") != F.col("sls_quantity") * F.col("sls_price"))),
    ]


def suite_sales(sales: DataFrame, prd: DataFrame, cust: DataFrame, as_of: Column) -> DataFrame:
    """Six checks on cleaned sales."""
    return scoreboard([
        _named("product_reference", count_not_in(sales, "sls_prd_key", prd, "prd_key")),
        _named("customer_reference", count_not_in(sales, "sls_cust_id", cust, "cst_id")),
        _row_checks(sales, sales_rules(as_of)),
    ])


def demographic_rules(as_of: Column) -> Rules:
    """Row-level checks of cleaned demographics."""
    return [
        ("residual_prefix", _false_if_null(F.col("cid").startswith("NAS"))),
        ("future_birth_date", _false_if_null(F.col("bdate") > as_of)),
        ("pre_1900_birth_date", _false_if_null(F.col("bdate") < F.lit(BIRTH_FLOOR).cast("date"))),
        ("gender_domain", F.col("gen").isNull() | ~F.col("gen").isin("Male", "Female", "Unknown")),
        ("blank_id", F.col("cid").isNull() | (trim_spaces("cid") == "")),
    ]


def unrecognised_id() -> Column:
    """An unmatched id that does not even carry the known prefix."""
    return ~_false_if_null(F.col("cid").startswith("NAS"))


def suite_demographics(demo: DataFrame, cust: DataFrame, as_of: Column) -> DataFrame:
    """Seven checks on cleaned demographics."""
    unmatched = not_in(demo, "cid", cust, "cst_key")
    ref = unmatched.agg(
        F.count(F.lit(1)).alias("customer_reference"),
        F.count_if(unrecognised_id()).alias("unrecognised_id"),
    )
    ref_rows = ref.select(F.explode(F.array(
        F.struct(F.lit("customer_reference").alias("check_name"), F.col("customer_reference").cast("bigint").alias("failing_rows")),
        F.struct(F.lit("unrecognised_id").alias("check_name"), F.col("unrecognised_id").cast("bigint").alias("failing_rows")),
    )).alias("r")).select("r.check_name", "r.failing_rows")
    return scoreboard([ref_rows, _row_checks(demo, demographic_rules(as_of))])


# Country abbreviations that should not survive standardisation (upper-cased, untrimmed).
LEFTOVER_COUNTRY_CODES = ["US", "USA", "DE"]


def location_rules() -> Rules:
    """Row-level checks of cleaned locations."""
    return [
        ("residual_dash", _false_if_null(F.col("cid").contains("-"))),
        ("country_unnormalised", F.col("cntry").isNull() | (trim_spaces("cntry") == "")
         | F.upper(F.col("cntry")).isin(LEFTOVER_COUNTRY_CODES)),
        ("audit_time", F.col("_silver_loaded_at").isNull()),
    ]


def suite_locations(loc: DataFrame, cust: DataFrame) -> DataFrame:
    """Four checks on cleaned locations."""
    rows = _row_checks(loc, location_rules())
    return scoreboard([_named("customer_reference", count_not_in(loc, "cid", cust, "cst_key")), rows])


# Accepted category names and maintenance flags.
CATEGORY_NAMES = ["Bikes", "Accessories", "Clothing", "Components"]
MAINTENANCE_FLAGS = ["Yes", "No"]


def category_rules() -> Rules:
    """Row-level checks of categories."""
    return [
        ("cat_whitespace", has_outer_spaces("cat")),
        ("subcat_whitespace", has_outer_spaces("subcat")),
        ("maintenance_whitespace", has_outer_spaces("maintenance")),
        ("cat_domain", F.col("cat").isNull() | ~F.col("cat").isin(CATEGORY_NAMES)),
        ("subcat_null", F.col("subcat").isNull()),
        ("maintenance_domain", F.col("maintenance").isNull() | ~F.col("maintenance").isin(MAINTENANCE_FLAGS)),
        ("audit_time", F.col("_silver_loaded_at").isNull()),
    ]


def suite_categories(cat: DataFrame) -> DataFrame:
    """Seven checks on categories."""
    return scoreboard([_row_checks(cat, category_rules())])


def fact_rules() -> Rules:
    """Row-level checks of the sales fact."""
    return [
        ("fact_product_key_null", F.col("product_key").isNull()),
        ("fact_customer_key_null", F.col("customer_key").isNull()),
    ]


def suite_gold(fact: DataFrame, dim_prod: DataFrame, dim_cust: DataFrame) -> DataFrame:
    """Six checks on the star schema."""
    rows = _row_checks(fact, fact_rules())
    def key_unique(dim: DataFrame, key: str, name: str) -> DataFrame:
        return dim.agg((F.count(F.lit(1)) - F.count_distinct(key)).alias("failing_rows")).select(
            F.lit(name).alias("check_name"), F.col("failing_rows").cast("bigint"))
    return scoreboard([
        _named("fact_product_reference", count_not_in(fact, "product_key", dim_prod, "product_key")),
        _named("fact_customer_reference", count_not_in(fact, "customer_key", dim_cust, "customer_key")),
        rows,
        key_unique(dim_prod, "product_key", "dim_products_key_unique"),
        key_unique(dim_cust, "customer_key", "dim_customers_key_unique"),
    ])
