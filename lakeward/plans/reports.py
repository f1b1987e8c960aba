"""Star-schema queries and analytical reports over the gold and silver tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeward.functions.cleanse import month_start, valid_int_date
from lakeward.operators.joins import left_join_spread, left_joins
from lakeward.plans.gold import VALID_GENDERS
from lakeward.session import materialize

FACT_BUSINESS_COLUMNS = [
    "order_number", "product_key", "customer_key", "order_date", "shipping_date", "due_date",
    "sales_amount", "quantity", "price",
]


def _sum0(c: str) -> F.Column:
    """Sum of non-NULL values as BIGINT, 0 when there are none."""
    return F.coalesce(F.sum(F.col(c).cast("bigint")), F.lit(0)).cast("bigint")


def star_join(fact: DataFrame, dim_prod: DataFrame, dim_cust: DataFrame) -> DataFrame:
    """Every fact row with its product and customer attributes (NULL for key -1)."""
    prod = dim_prod.select(
        F.col("product_key").alias("_pk"), "product_number", "product_name", "category",
        "subcategory", "product_line",
    )
    cust = dim_cust.select(
        F.col("customer_key").alias("_ck"), "customer_id", "country", "gender", "marital_status",
    )
    # Key -1 (unknown member) never matches: those rows are spread, not piled on one task.
    # Customers come first: their attributes are short, so less moves with the rows to the next join.
    rows = fact.select("order_number", "order_date", "sales_amount", "quantity", "price", "product_key", "customer_key")
    joined = left_join_spread(rows, "customer_key", cust, "_ck", never_match=[-1])
    joined = left_join_spread(joined, "product_key", prod, "_pk", never_match=[-1])
    return joined.select(
        "order_number", "order_date", "sales_amount", "quantity", "price", "product_key",
        "product_number", "product_name", "category", "subcategory", "product_line",
        "customer_key", "customer_id", "country", "gender", "marital_status",
    )


def sales_in_range(fact: DataFrame, date_column: str, lo: dt.date, hi: dt.date) -> DataFrame:
    """Fact rows whose ``date_column`` lies in [lo, hi]; NULL dates never qualify.

    On a fact stored partitioned by ``order_month``, the month predicate added here lets
    Spark skip every partition outside the range (a filter on order_date alone cannot).
    """
    if date_column not in ("order_date", "shipping_date"):
        raise ValueError("date_column must be order_date or shipping_date")
    cond = F.col(date_column).between(F.lit(lo), F.lit(hi))
    if date_column == "order_date" and "order_month" in fact.columns:
        cond = cond & F.col("order_month").between(F.lit(lo.replace(day=1)), F.lit(hi))
    return fact.where(cond).select(*FACT_BUSINESS_COLUMNS)


def category_drilldown(fact: DataFrame, dim_prod: DataFrame) -> DataFrame:
    """Totals by category > subcategory > product line with subtotals and a grand total.

    Sales are totalled per product before they meet the dimension, so the join and the four
    levels of ``rollup`` handle one row per product. ``grouping_id`` separates a rolled-up
    level from a genuine NULL attribute.
    """
    per_product = fact.groupBy("product_key").agg(
        F.count(F.lit(1)).alias("lines"), _sum0("sales_amount").alias("sales"), _sum0("quantity").alias("quantity"))
    names = ["category", "subcategory", "product_line"]
    agg = per_product.join(dim_prod.select("product_key", *names), "product_key", "left").rollup(*names).agg(
        F.grouping_id(*names).alias("_gid"),
        _sum0("lines").alias("lines"),
        _sum0("sales").alias("sales_amount_total"),
        _sum0("quantity").alias("quantity_total"),
    )
    level = (
        F.when(F.col("_gid") == 7, 0).when(F.col("_gid") == 3, 1).when(F.col("_gid") == 1, 2).otherwise(3)
    )
    return agg.select(
        level.cast("int").alias("grouping_level"), "category", "subcategory", "product_line",
        "lines", "sales_amount_total", "quantity_total",
    )


def customer_slice(fact: DataFrame, dim_cust: DataFrame, gender: str, marital_status: str) -> DataFrame:
    """Totals by country for customers of one gender and marital status.

    Sales are totalled per customer before they meet the customers of the slice.
    """
    per_customer = fact.groupBy("customer_key").agg(F.count(F.lit(1)).alias("lines"), _sum0("sales_amount").alias("sales"))
    chosen = dim_cust.where((F.col("gender") == gender) & (F.col("marital_status") == marital_status))
    return chosen.select("customer_key", "country").join(per_customer, "customer_key").groupBy("country").agg(
        F.count(F.lit(1)).alias("customers"),
        _sum0("lines").alias("lines"),
        _sum0("sales").alias("sales_amount_total"),
    )


def revenue_by_category_country(star: DataFrame) -> DataFrame:
    """Revenue by product category and customer country; NULL is a group of its own."""
    return star.groupBy("category", "country").agg(
        F.count(F.lit(1)).alias("lines"),
        _sum0("sales_amount").alias("sales_amount_total"),
        _sum0("quantity").alias("quantity_total"),
    )


def monthly_sales_trend(fact: DataFrame) -> DataFrame:
    """Lines, orders, active customers and sales per order month, with a year-to-date total."""
    monthly = (
        fact.where(F.col("order_date").isNotNull())
        .groupBy(month_start("order_date").alias("order_month"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("order_number").alias("orders"),
            F.count_distinct(F.when(F.col("customer_key") != -1, F.col("customer_key"))).alias("customers"),
            _sum0("sales_amount").alias("sales_amount_total"),
        )
    )
    ytd = Window.partitionBy(F.year("order_month")).orderBy("order_month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return monthly.withColumn("ytd_sales_amount", F.sum("sales_amount_total").over(ytd).cast("bigint"))


def top_customers(fact: DataFrame, dim_cust: DataFrame, k: int) -> DataFrame:
    """Customers ranked by total sales, keeping every customer ranked k or better (ties kept).

    The rank is taken over one row per customer after a partially aggregated group-by.
    The k-th largest total is found first, which takes k rows from each task. At most k different
    totals reach it; these are ranked, and each customer takes the rank of their total.
    """
    totals = (
        fact.where(F.col("customer_key") != -1)
        .groupBy("customer_key")
        .agg(_sum0("sales_amount").alias("sales_amount_total"), F.count_distinct("order_number").alias("orders"))
    )
    totals = materialize(totals, "customer-totals")
    cut = totals.select("sales_amount_total").orderBy(F.col("sales_amount_total").desc()).limit(k)
    least = cut.agg(F.min("sales_amount_total")).first()[0]
    reached = totals.where(F.col("sales_amount_total") >= F.lit(least))
    better = Window.orderBy(F.col("sales_amount_total").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = reached.groupBy("sales_amount_total").agg(F.count(F.lit(1)).alias("_n")).select(
        F.col("sales_amount_total").alias("_total"), (F.coalesce(F.sum("_n").over(better), F.lit(0)) + 1).alias("sales_rank"))
    ranked = reached.join(ranks, reached["sales_amount_total"] == ranks["_total"])
    attrs = dim_cust.select(F.col("customer_key").alias("_ck"), "customer_id", "country")
    joined = ranked.join(attrs, ranked["customer_key"] == attrs["_ck"], "left")
    return joined.select(
        "customer_key", "customer_id", "country", "orders", "sales_amount_total",
        F.col("sales_rank").cast("int").alias("sales_rank"),
    )


def top_products_per_category(fact: DataFrame, dim_prod: DataFrame, k: int) -> DataFrame:
    """Best-selling products of each category (NULL category is one group), ties at the cut kept."""
    totals = (
        fact.where(F.col("product_key") != -1)
        .groupBy("product_key")
        .agg(_sum0("sales_amount").alias("sales_amount_total"), _sum0("quantity").alias("quantity_total"))
    )
    attrs = dim_prod.select(F.col("product_key").alias("_pk"), "category", "product_number", "product_name")
    joined = totals.join(attrs, totals["product_key"] == attrs["_pk"], "left")
    w = Window.partitionBy("category").orderBy(F.col("sales_amount_total").desc())
    ranked = joined.withColumn("category_rank", F.rank().over(w)).where(F.col("category_rank") <= k)
    return ranked.select(
        "category", "product_key", "product_number", "product_name", "sales_amount_total",
        "quantity_total", F.col("category_rank").cast("int").alias("category_rank"),
    )


def shipping_lag_by_month(fact: DataFrame, slow_days: int = 7) -> DataFrame:
    """Shipping delay statistics per order month."""
    lag = F.datediff(F.col("shipping_date"), F.col("order_date"))
    rows = fact.where(F.col("order_date").isNotNull() & F.col("shipping_date").isNotNull()).select(
        month_start("order_date").alias("order_month"), lag.alias("lag")
    )
    return rows.groupBy("order_month").agg(
        F.count(F.lit(1)).alias("lines"),
        F.avg("lag").cast("double").alias("avg_lag_days"),
        F.max("lag").cast("int").alias("max_lag_days"),
        F.count_if(F.col("lag") < 0).alias("negative_lag_lines"),
        (F.count_if(F.col("lag") > slow_days) / F.count(F.lit(1))).cast("double").alias("slow_share"),
    )


def category_product_list(dim_prod: DataFrame) -> DataFrame:
    """Per (category, subcategory): distinct current product numbers, sorted and comma-joined.

    Numbers are deduplicated by a partially aggregated ``distinct`` first, so each list
    holds one entry per product; the string itself is the requested output.
    """
    distinct_numbers = dim_prod.select("category", "subcategory", "product_number").distinct()
    groups = distinct_numbers.groupBy("category", "subcategory").agg(
        F.count("product_number").alias("product_count"),
        F.array_join(F.array_sort(F.collect_list("product_number")), ", ").alias("product_numbers"),
    )
    return groups.select(
        "category", "subcategory", "product_count",
        F.when(F.col("product_count") > 0, F.col("product_numbers")).alias("product_numbers"),
    )


def sales_reconciliation(bronze_sales: DataFrame, silver_sales: DataFrame, fact: DataFrame) -> DataFrame:
    """Rows, orders, amount totals and NULL amounts at the bronze, silver and gold layers."""
    def layer(df: DataFrame, name: str, order_col: str, amount_col: str) -> DataFrame:
        return df.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(order_col).alias("orders"),
            _sum0(amount_col).alias("sales_amount_total"),
            F.count_if(F.col(amount_col).isNull()).alias("null_amount_rows"),
        ).select(F.lit(name).alias("layer"), "*")

    return (
        layer(bronze_sales, "bronze", "sls_ord_num", "sls_sales")
        .unionByName(layer(silver_sales, "silver", "sls_ord_num", "sls_sales"))
        .unionByName(layer(fact, "gold", "order_number", "sales_amount"))
    )


def sales_point_in_time(silver_sales: DataFrame, silver_products: DataFrame) -> DataFrame:
    """Each sales line matched to the product versions valid on its order date.

    An equi-join on the product number followed by the validity filter; the left join
    keeps lines with no valid version. A product number has few versions, so the join
    fans out by at most that number.
    """
    versions = silver_products.where(F.col("prd_start_dt").isNotNull()).select(
        F.col("prd_key").alias("_v_key"), "prd_id", "prd_nm", "prd_cost", "prd_start_dt", "prd_end_dt",
    )
    d = F.col("sls_order_dt")
    valid = (F.col("prd_start_dt") <= d) & (F.col("prd_end_dt").isNull() | (d <= F.col("prd_end_dt")))
    lines = silver_sales.select("sls_ord_num", "sls_prd_key", "sls_order_dt", "sls_sales")
    joined = left_join_spread(lines, "sls_prd_key", versions, "_v_key", also=valid)
    return joined.select(
        "sls_ord_num", "sls_prd_key", "sls_order_dt", "sls_sales", "prd_id", "prd_nm", "prd_cost", "prd_start_dt",
    )


def repair_impact(cleaned_with_raw: DataFrame) -> DataFrame:
    """Per order month: how many sales amounts and prices the silver repairs changed, and the totals.

    Expects cleaned sales lines that still carry their raw ``_raw_sales`` and ``_raw_price``;
    a change to or from NULL counts as a change.
    """
    def changed(a: str, b: str) -> F.Column:
        return ~F.col(a).eqNullSafe(F.col(b))

    return cleaned_with_raw.groupBy(month_start("sls_order_dt").alias("order_month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(changed("sls_sales", "_raw_sales")).alias("amount_changed"),
        F.count_if(changed("sls_price", "_raw_price")).alias("price_changed"),
        _sum0("_raw_sales").alias("raw_amount_total"),
        _sum0("sls_sales").alias("clean_amount_total"),
    )


def customers_without_sales(silver_customers: DataFrame, bronze_sales: DataFrame) -> DataFrame:
    """Cleaned customers whose id is on no sales line (NULL sales customer ids ignored)."""
    # Distinct buyers first: a customer on millions of lines becomes one row per task.
    buyers = bronze_sales.where(F.col("sls_cust_id").isNotNull()).select(F.col("sls_cust_id").alias("_buyer")).distinct()
    return silver_customers.join(
        buyers, silver_customers["cst_id"] == buyers["_buyer"], "left_anti"
    ).select("cst_id", "cst_key", "cst_create_date")


def customer_order_summary(fact: DataFrame, dim_cust: DataFrame) -> DataFrame:
    """Per resolved customer: first/last order date, orders, lines, total and average order value."""
    per = (
        fact.where(F.col("customer_key") != -1)
        .groupBy("customer_key")
        .agg(
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
            F.count_distinct("order_number").alias("orders"),
            F.count(F.lit(1)).alias("lines"),
            _sum0("sales_amount").alias("sales_amount_total"),
        )
    )
    attrs = dim_cust.select(F.col("customer_key").alias("_ck"), "customer_id", "country")
    joined = per.join(attrs, per["customer_key"] == attrs["_ck"], "left")
    return joined.select(
        "customer_key", "customer_id", "country", "first_order_date", "last_order_date", "orders", "lines",
        "sales_amount_total",
        F.try_divide(F.col("sales_amount_total").cast("double"), F.col("orders")).alias("avg_order_value"),
    )


def unresolved_sales(fact_with_raw_keys: DataFrame) -> DataFrame:
    """Fact lines whose product or customer did not resolve, with raw keys and reasons.

    Expects fact rows that still carry the line's raw ``sls_prd_key`` and ``sls_cust_id``.
    """
    rows = fact_with_raw_keys.where((F.col("product_key") == -1) | (F.col("customer_key") == -1))
    product_reason = F.when(F.col("sls_prd_key").isNull(), "null_key").when(
        F.col("product_key") == -1, "no_current_product"
    )
    customer_reason = F.when(F.col("sls_cust_id").isNull(), "null_key").when(
        F.col("customer_key") == -1, "no_customer"
    )
    return rows.select(
        "order_number", "sls_prd_key", "sls_cust_id", product_reason.alias("product_reason"),
        customer_reason.alias("customer_reason"), "sales_amount",
    )


def enrichment_coverage(customers: DataFrame, source: DataFrame, source_name: str) -> DataFrame:
    """How ERP rows attach to CRM customers: matched, multiply matched and orphan rows.

    Source rows are first counted per cid (partial aggregation), so a repeated cid costs
    one row in the joins. NULL keys match nothing; they are counted and stay out of the joins.
    """
    per_cid = source.where(F.col("cid").isNotNull()).groupBy("cid").agg(F.count(F.lit(1)).alias("_n"))
    total = customers.agg(F.count(F.lit(1)).alias("customers"))
    keyed = customers.where(F.col("cst_key").isNotNull())
    matched = keyed.join(per_cid, keyed["cst_key"] == per_cid["cid"]).agg(
        F.count_if(F.col("_n") >= 1).alias("matched_customers"),
        F.count_if(F.col("_n") >= 2).alias("multi_matched_customers"),
    )
    keys = customers.where(F.col("cst_key").isNotNull()).select(F.col("cst_key").alias("_k")).distinct()
    no_cid = source.where(F.col("cid").isNull()).agg(F.count(F.lit(1)).alias("_n"))
    orphans = per_cid.join(keys, per_cid["cid"] == keys["_k"], "left_anti").select("_n").unionAll(no_cid).agg(
        F.sum("_n").alias("orphan_rows")
    )
    # One-row results side by side: stack them and take each column's only value.
    summary = total.unionByName(matched, allowMissingColumns=True).unionByName(orphans, allowMissingColumns=True).agg(
        F.max("customers").alias("customers"),
        F.max("matched_customers").alias("matched_customers"),
        F.max("multi_matched_customers").alias("multi_matched_customers"),
        F.max("orphan_rows").alias("orphan_rows"),
    )
    return summary.select(
        F.lit(source_name).alias("source"), "customers", "matched_customers", "multi_matched_customers",
        "orphan_rows",
        F.when(F.col("customers") > 0, F.col("matched_customers") / F.col("customers"))
        .cast("double")
        .alias("match_rate"),
    )


def gender_source_breakdown(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Where each dimension row's gender came from: the CRM value, the ERP fallback, or neither.

    Uses the same joins as the customer dimension, so it counts exactly its rows.
    """
    demo = demographics.select(F.col("cid").alias("_demo_cid"), F.col("gen").alias("_erp_gen"))
    loc = locations.select(F.col("cid").alias("_loc_cid"))
    rows = left_joins(customers, "cst_key", [(demo, "_demo_cid"), (loc, "_loc_cid")])
    crm_ok = F.col("cst_gndr").isin(VALID_GENDERS)
    erp_ok = F.col("_erp_gen").isin(VALID_GENDERS)
    src = F.when(crm_ok, "crm").when(erp_ok, "erp").otherwise("none")
    gender = F.when(crm_ok, F.col("cst_gndr")).when(erp_ok, F.col("_erp_gen")).otherwise(F.lit("Unknown"))
    return rows.groupBy(src.alias("gender_source"), gender.alias("gender")).agg(F.count(F.lit(1)).alias("rows"))


def late_sales_audit(bronze_sales: DataFrame, late_days: int = 14) -> DataFrame:
    """Per weekly load: lines, late lines (order date more than ``late_days`` before the load), unknown dates."""
    order_date = valid_int_date("sls_order_dt")
    load_date = F.to_date(F.col("_bronze_loaded_at"))
    lag = F.datediff(load_date, order_date)
    return bronze_sales.groupBy(F.col("_bronze_loaded_at").alias("load_ts")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(lag > late_days).alias("late_lines"),
        F.count_if(order_date.isNull()).alias("unknown_date_lines"),
        (F.count_if(lag > late_days) / F.count(F.lit(1))).cast("double").alias("late_share"),
        F.max(lag).cast("int").alias("max_lag_days"),
    )


def product_line_margin(fact: DataFrame, dim_prod: DataFrame) -> DataFrame:
    """Per product line and order month: revenue, cost of goods (quantity x current unit cost) and margin.

    Lines whose product did not resolve (key -1) form the product line NULL; their cost is
    unknown, so only their revenue is counted. Lines without an order date are left out. Lines are
    totalled per product and month before they meet the dimension.
    """
    per_product = fact.where(F.col("order_date").isNotNull()).groupBy("product_key", month_start("order_date").alias("order_month")).agg(
        F.count(F.lit(1)).alias("lines"), _sum0("sales_amount").alias("sales"), F.sum("quantity").alias("quantity"))
    prod = dim_prod.select(F.col("product_key").alias("_pk"), "product_line", "cost")
    rows = per_product.join(prod, per_product["product_key"] == prod["_pk"], "left")
    out = rows.groupBy("product_line", "order_month").agg(
        F.sum("lines").alias("lines"),
        F.sum("sales").cast("bigint").alias("sales_amount_total"),
        F.coalesce(F.sum(F.col("quantity") * F.col("cost")), F.lit(0)).cast("bigint").alias("cost_total"),
    )
    return out.withColumn("margin", (F.col("sales_amount_total") - F.col("cost_total")).cast("bigint"))


def customer_cohorts(fact: DataFrame) -> DataFrame:
    """Customers grouped by the month of their first order, and how many buy again in each later month.

    Per resolved customer, the distinct months with an order are found by a partially
    aggregated group-by; the first of them is the cohort. Each (cohort, month) pair then
    counts its customers; months_since_first is the whole number of months in between.
    """
    active = (
        fact.where((F.col("customer_key") != -1) & F.col("order_date").isNotNull())
        .select("customer_key", month_start("order_date").alias("order_month"))
        .distinct()
    )
    first = active.groupBy("customer_key").agg(F.min("order_month").alias("cohort_month"))
    pairs = active.join(first, "customer_key")
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    counts = pairs.groupBy("cohort_month", "order_month").agg(F.count(F.lit(1)).alias("customers"))
    since = (F.year("order_month") - F.year("cohort_month")) * 12 + F.month("order_month") - F.month("cohort_month")
    return counts.join(sizes, "cohort_month").select(
        "cohort_month", "order_month", since.cast("int").alias("months_since_first"), "customers", "cohort_size",
    )


def repeat_deliveries(bronze_sales: DataFrame) -> DataFrame:
    """Per weekly load: lines whose (order number, product number) already arrived in an earlier load.

    The first load of each key comes from a partially aggregated group-by; every line is
    then compared with it. Lines with a NULL key part never are repeats; they are counted per
    load and stay out of the join. Lines of the same key within one load are not repeats.
    """
    keyed = bronze_sales.select(
        "_bronze_loaded_at",
        F.when(F.col("sls_ord_num").isNotNull() & F.col("sls_prd_key").isNotNull(),
               F.concat_ws("\u0000", "sls_ord_num", "sls_prd_key")).alias("_line_key"),
    )
    first = keyed.where(F.col("_line_key").isNotNull()).groupBy(F.col("_line_key").alias("_first_key")).agg(
        F.min("_bronze_loaded_at").alias("_first_load"))
    joined = keyed.join(first, F.col("_line_key") == F.col("_first_key"))
    repeat = F.count_if(F.col("_bronze_loaded_at") > F.col("_first_load"))
    load, lines, none = F.col("_bronze_loaded_at").alias("load_ts"), F.count(F.lit(1)), F.lit(0).cast("bigint")
    compared = joined.groupBy(load).agg(lines.alias("lines"), repeat.alias("repeated_lines"), none.alias("unkeyed_lines"))
    unkeyed = keyed.where(F.col("_line_key").isNull()).groupBy(load).agg(
        lines.alias("lines"), none.alias("repeated_lines"), lines.alias("unkeyed_lines"))
    return compared.unionByName(unkeyed).groupBy("load_ts").agg(
        *[F.sum(c).alias(c) for c in ("lines", "repeated_lines", "unkeyed_lines")])
