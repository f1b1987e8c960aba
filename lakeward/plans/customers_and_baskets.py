"""Reports that marketing acts on: customer segments, products bought together, recovered ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeward.functions.cleanse import trim_spaces
from lakeward.operators.numbering import dense_keys
from lakeward.operators.ordering import SortKey, asc, desc
from lakeward.session import materialize, materialize_counted


def products_bought_together(sales: DataFrame) -> DataFrame:
    """Pairs of products that share an order, and how much more often than chance (lift).

    A product counts once per order. Orders are joined with themselves, so the work grows with
    the orders' own sizes, and pairs are counted before they are shuffled.
    """
    lines = sales.where(F.col("sls_ord_num").isNotNull() & F.col("sls_prd_key").isNotNull())
    baskets = materialize(lines.select("sls_ord_num", "sls_prd_key").distinct(), "baskets")
    orders = baskets.agg(F.count_distinct("sls_ord_num")).first()[0]
    a = baskets.select("sls_ord_num", F.col("sls_prd_key").alias("product_a"))
    b = baskets.select("sls_ord_num", F.col("sls_prd_key").alias("product_b"))
    pairs = a.join(b, "sls_ord_num").where("product_a < product_b").groupBy("product_a", "product_b").agg(
        F.count(F.lit(1)).alias("orders_together"))
    held = baskets.groupBy("sls_prd_key").agg(F.count(F.lit(1)).alias("n"))
    for side in "ab":
        pairs = pairs.join(held.select(F.col("sls_prd_key").alias(f"product_{side}"), F.col("n").alias(f"orders_{side}")),
                           f"product_{side}")
    by_chance = F.col("orders_a").cast("double") * F.col("orders_b")
    lift = F.col("orders_together").cast("double") * F.lit(orders) / by_chance
    return pairs.select("product_a", "product_b", "orders_a", "orders_b", "orders_together", lift.alias("lift"))


def _fifth(rows: DataFrame, total: int, worst_first: SortKey) -> Column:
    """1 to 5: one more than the fifths of all rows that are strictly worse.

    At least m rows are worse than a value exactly when the m-th worst value is. So four values,
    found by exact numbering, score every row; equal values always share a score.
    """
    column = worst_first.column
    places = [-(-fifth * total // 5) for fifth in (1, 2, 3, 4)]
    numbered = dense_keys(rows.select(column), [worst_first], "place").where(F.col("place").isin(places))
    value_at = {r["place"]: r[column] for r in numbered.collect()}
    score = F.lit(1)
    for place in places:
        if place in value_at:
            cut = F.lit(value_at[place])
            better = F.col(column) > cut if worst_first.ascending else F.col(column) < cut
            score = score + better.cast("int")
    return score


def customer_segments(fact: DataFrame, dim_cust: DataFrame, as_of: Column) -> DataFrame:
    """Buying customers scored from 1 to 5 on recency, frequency and value (5 is best)."""
    bought = fact.where((F.col("customer_key") != -1) & (F.col("order_date") <= as_of))
    activity, total = materialize_counted(bought.groupBy("customer_key").agg(
        F.datediff(as_of, F.max("order_date")).alias("recency_days"),
        F.count_distinct("order_number").alias("orders"),
        F.coalesce(F.sum(F.col("sales_amount").cast("bigint")), F.lit(0)).cast("bigint").alias("sales_amount_total"),
    ), "customer-activity")
    ids = dim_cust.select("customer_key", "customer_id")
    return activity.join(ids, "customer_key", "left").select(
        "customer_key", "customer_id", "recency_days", "orders", "sales_amount_total",
        _fifth(activity, total, desc("recency_days")).alias("recency_score"),
        _fifth(activity, total, asc("orders")).alias("frequency_score"),
        _fifth(activity, total, asc("sales_amount_total")).alias("value_score"),
    )


def loose_id(c: str) -> Column:
    """An id without outer spaces, case, dashes and leading NAS prefixes."""
    return F.regexp_replace(F.replace(F.upper(trim_spaces(c)), F.lit("-"), F.lit("")), "^(NAS)+", "")


def match_recovery(customers: DataFrame, rows: DataFrame, source: str) -> DataFrame:
    """Ids of ``rows`` that equal no customer key, with the one customer of the same loose id, if only one."""
    counted = rows.groupBy("cid").agg(F.count(F.lit(1)).alias("row_count"))
    exact = customers.select(F.col("cst_key").alias("cid")).distinct()
    unmatched = counted.join(exact, "cid", "left_anti").withColumn("_loose", loose_id("cid"))
    loose = customers.withColumn("_loose", loose_id("cst_key")).where(F.col("_loose") != "").groupBy("_loose").agg(
        F.count(F.lit(1)).alias("_n"), F.min(F.struct("cst_id", "cst_key")).alias("_one"))
    only = F.col("_n") == 1
    return unmatched.join(loose, "_loose", "left").select(
        F.lit(source).alias("source"), "cid", "row_count", F.coalesce("_n", F.lit(0)).alias("candidates"),
        F.when(only, F.col("_one.cst_id")).alias("cst_id"), F.when(only, F.col("_one.cst_key")).alias("cst_key"),
    )
