"""Find sales in the published star by what is known of their customer or product."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeward.plans.fact_layout import GROUP, customer_group
from lakeward.plans.reports import FACT_BUSINESS_COLUMNS

ATTRIBUTES = {
    "dim_customers": ("customer_id", "country", "gender", "marital_status"),
    "dim_products": ("product_number", "category", "subcategory", "product_line"),
}
KEYS = {"dim_customers": "customer_key", "dim_products": "product_key"}


def _hits(dimension: DataFrame, key: str, wanted: list[tuple[str, str]], carry: list[Column]) -> DataFrame:
    """attribute, value and key of every dimension row that a search matches."""
    match = lambda a, v: F.when(F.col(a).cast("string") == v, F.struct(F.lit(a).alias("attribute"), F.lit(v).alias("value")))
    found = F.explode(F.array_compact(F.array(*[match(a, v) for a, v in wanted]))).alias("search")
    return dimension.select(F.col(key).alias("_key"), *carry, found).select("search.*", "_key", *[c for c in (GROUP,) if carry])


def sales_search(star: dict[str, DataFrame], searches: list[tuple[str, object]]) -> DataFrame:
    """The fact rows of each search, an attribute of a dimension with the value it must have.

    ``star`` is the published star with its layout columns. The keys and groups that the searches
    match are bounded first, one row per search; the bounds are constants of the scan, which so
    skips the files and row groups outside them. Attribute and value are compared as text.
    """
    wanted = list(dict.fromkeys((a, str(v)) for a, v in searches if v is not None))
    unknown = {a for a, _ in wanted} - {a for names in ATTRIBUTES.values() for a in names}
    if unknown:
        raise ValueError(f"no such attribute: {', '.join(sorted(unknown))}")
    fact, parts = star["fact_sales"], []
    for table, names in ATTRIBUTES.items():
        mine, key = [w for w in wanted if w[0] in names], KEYS[table]
        if not mine:
            continue
        carry = [customer_group(F.col("country")).alias(GROUP)] if table == "dim_customers" else []
        hits = _hits(star[table], key, mine, carry)
        ends = [f(c).alias(f"{name}_{c}") for c in ["_key", *([GROUP] if carry else [])] for name, f in (("least", F.min), ("most", F.max))]
        within = []
        for b in hits.groupBy("attribute", "value").agg(*ends).collect():
            near = F.col(key).between(b["least__key"], b["most__key"])
            if carry:
                near = near & F.col(GROUP).between(b[f"least_{GROUP}"], b[f"most_{GROUP}"])
            within.append(near)
        rows = fact.where(reduce(Column.__or__, within, F.lit(False)))
        parts.append(rows.join(hits.drop(GROUP), rows[key] == hits["_key"]).select("attribute", "value", *FACT_BUSINESS_COLUMNS))
    if not parts:
        return fact.where(F.lit(False)).select(F.lit("").alias("attribute"), F.lit("").alias("value"), *FACT_BUSINESS_COLUMNS)
    return reduce(DataFrame.unionByName, parts)
