"""Profiles of the raw extracts: key health, domains, whitespace and anomalies.

Each profile is one report DataFrame ``(probe, column_name, value, n)``. Row-level
probes on one table are fused into a single aggregation pass and unpivoted, so a
profile scans each table once per kind of probe rather than once per check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeward.functions.cleanse import has_outer_spaces, int_date_text, trim_spaces
from lakeward.operators.joins import not_in
from lakeward.operators.profiling import (
    EMPTY_LABEL,
    domain,
    frequency_rank,
    key_health,
    repeated_keys,
    string_columns,
    trimmed_frequencies,
    whitespace_counts,
)
from lakeward.plans.silver import superseded_customers

SALES_DATE_COLUMNS = ["sls_order_dt", "sls_ship_dt", "sls_due_dt"]


def _report(probe: str, column: str, counts: DataFrame, value: Column | None = None) -> DataFrame:
    """Shape ``counts`` (with a column ``n``) as report rows."""
    v = value if value is not None else F.lit(None).cast("string")
    return counts.select(F.lit(probe).alias("probe"), F.lit(column).alias("column_name"), v.alias("value"),
                         F.col("n").cast("bigint").alias("n"))


def _counts(df: DataFrame, probes: list[tuple[str, str, Column]]) -> DataFrame:
    """Many (probe, column, predicate) counts in one pass, as report rows with value NULL."""
    aliases = [f"c{i}" for i in range(len(probes))]
    row = df.agg(*[F.count_if(pred).alias(a) for a, (_, _, pred) in zip(aliases, probes)])
    stacked = row.select(
        F.explode(
            F.array(*[
                F.struct(F.lit(p).alias("probe"), F.lit(c).alias("column_name"), F.col(a).alias("n"))
                for a, (p, c, _) in zip(aliases, probes)
            ])
        ).alias("r")
    )
    return stacked.select("r.probe", "r.column_name", F.lit(None).cast("string").alias("value"),
                          F.col("r.n").cast("bigint").alias("n"))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _key_probes(df: DataFrame, key: str) -> DataFrame:
    h = key_health(df, key)
    return h.select(
        F.explode(F.array(
            F.struct(F.lit("key_total").alias("probe"), F.col("total_rows").alias("n")),
            F.struct(F.lit("key_distinct").alias("probe"), F.col("distinct_values").alias("n")),
            F.struct(F.lit("key_duplicates").alias("probe"), F.col("duplicates").alias("n")),
            F.struct(F.lit("key_nulls").alias("probe"), F.col("null_rows").alias("n")),
        )).alias("r")
    ).select("r.probe", F.lit(key).alias("column_name"), F.lit(None).cast("string").alias("value"),
             F.col("r.n").cast("bigint").alias("n"))


def _whitespace(df: DataFrame, columns: list[str]) -> DataFrame:
    return whitespace_counts(df, columns).select(
        F.lit("whitespace").alias("probe"), "column_name", F.lit(None).cast("string").alias("value"),
        F.col("failing_rows").cast("bigint").alias("n"),
    )


def _domain(df: DataFrame, column: str) -> DataFrame:
    return _report("domain", column, domain(df, column), F.col("value").cast("string"))


def profile_customers(cust: DataFrame, buckets: int | None = None) -> DataFrame:
    """Key health, repeated ids, superseded versions, whitespace and code domains of raw customers."""
    dups = repeated_keys(cust, "cst_id", include_null=True).select(
        F.col("cst_id").cast("string").alias("value"), F.col("row_count").alias("n")
    )
    superseded = superseded_customers(cust, buckets).agg(F.count(F.lit(1)).alias("n"))
    return _union([
        _key_probes(cust, "cst_id"),
        _report("duplicate_key", "cst_id", dups, F.col("value")),
        _report("superseded", "cst_id", superseded),
        _whitespace(cust, ["cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"]),
        _domain(cust, "cst_marital_status"),
        _domain(cust, "cst_gndr"),
    ])


def profile_products(prd: DataFrame, categories: DataFrame, sales: DataFrame) -> DataFrame:
    """Key health, key formats against categories and sales, whitespace, costs, lines and dates."""
    k = trim_spaces("prd_key")
    row_probes = _counts(prd, [
        ("bad_cost", "prd_cost", F.col("prd_cost").isNull() | (F.col("prd_cost") < 0)),
        ("inverted_dates", "prd_end_dt", F.coalesce(F.col("prd_end_dt") < F.col("prd_start_dt"), F.lit(False))),
    ])
    long_keys = prd.where(F.length(k) >= 7).select(
        F.replace(F.substring(k, 1, 5), F.lit("-"), F.lit("_")).alias("_cat"),
        F.substr(k, F.lit(7)).alias("_num"),
    )
    cat_ids = categories.where(F.col("id").isNotNull()).select(F.col("id").alias("_id")).distinct()
    unknown_cat = long_keys.join(cat_ids, long_keys["_cat"] == cat_ids["_id"], "left_anti").agg(
        F.count(F.lit(1)).alias("n"))
    sold = sales.where(F.col("sls_prd_key").isNotNull()).select(F.col("sls_prd_key").alias("_s")).distinct()
    unsold = long_keys.join(sold, long_keys["_num"] == sold["_s"], "left_anti").agg(F.count(F.lit(1)).alias("n"))
    return _union([
        _key_probes(prd, "prd_id"),
        _whitespace(prd, ["prd_key", "prd_nm", "prd_line"]),
        row_probes,
        _domain(prd, "prd_line"),
        _report("unknown_category", "prd_key", unknown_cat),
        _report("unsold_product", "prd_key", unsold),
    ])


def profile_sales(sales: DataFrame, silver_products: DataFrame, silver_customers: DataFrame) -> DataFrame:
    """Orphan keys, date anomalies by kind and value, quantity domain, bad measures and identity."""
    probes: list[tuple[str, str, Column]] = [
        ("order_after_ship", "sls_order_dt", F.coalesce(F.col("sls_order_dt") > F.col("sls_ship_dt"), F.lit(False))),
    ]
    for c in SALES_DATE_COLUMNS:
        probes += [
            ("non_positive", c, F.coalesce(F.col(c) <= 0, F.lit(False))),
            ("not_8_digits", c, F.coalesce(F.length(int_date_text(c)) != 8, F.lit(False))),
            ("null", c, F.col(c).isNull()),
        ]
    for c in ["sls_sales", "sls_quantity", "sls_price"]:
        probes.append(("bad_measure", c, F.col(c).isNull() | (F.col(c) <= 0)))
    probes.append((
        "identity", "sls_sales",
        F.coalesce(F.col("sls_sales") != F.abs(F.col("sls_quantity")) * F.abs(F.col("sls_price")), F.lit(False)),
    ))
    parts = [_counts(sales, probes)]
    orphan_prd = not_in(sales, "sls_prd_key", silver_products, "prd_key").agg(F.count(F.lit(1)).alias("n"))
    orphan_cust = not_in(sales, "sls_cust_id", silver_customers, "cst_id").agg(F.count(F.lit(1)).alias("n"))
    parts += [_report("orphan", "sls_prd_key", orphan_prd), _report("orphan", "sls_cust_id", orphan_cust)]
    for c in SALES_DATE_COLUMNS:
        bad = sales.where(F.length(int_date_text(c)) != 8).groupBy(int_date_text(c).alias("value")).agg(
            F.count(F.lit(1)).alias("n"))
        parts.append(_report("bad_value", c, bad, F.col("value")))
    prefix = sales.where(F.col("sls_order_dt") <= 0).groupBy(
        F.substring(int_date_text("sls_order_dt"), 1, 4).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    parts.append(_report("non_positive_prefix", "sls_order_dt", prefix, F.col("value")))
    qty = sales.groupBy(F.col("sls_quantity").cast("string").alias("value")).agg(F.count(F.lit(1)).alias("n"))
    parts.append(_report("domain", "sls_quantity", qty, F.col("value")))
    return _union(parts)


def profile_demographics(demo: DataFrame, silver_customers: DataFrame, as_of: Column) -> DataFrame:
    """Key matches before and after prefix removal, prefix split, birth dates and gender spellings."""
    keys = silver_customers.where(F.col("cst_key").isNotNull()).select(F.col("cst_key").alias("_k")).distinct()
    unmatched = demo.where(F.col("cid").isNotNull()).join(keys, demo["cid"] == keys["_k"], "left_anti").agg(
        F.count(F.lit(1)).alias("n"))
    stripped = demo.where(F.col("cid").startswith("NAS")).select(F.substr(F.col("cid"), F.lit(4)).alias("_s"))
    matched = stripped.join(keys, stripped["_s"] == keys["_k"], "left_semi").agg(F.count(F.lit(1)).alias("n"))
    counts = demo.agg(
        F.count_if(F.col("cid").startswith("NAS")).alias("nas"),
        F.count_if(F.col("cid").isNotNull() & ~F.col("cid").startswith("NAS")).alias("other"),
        F.count_if(F.col("bdate") > as_of).alias("future"),
        F.count_if(F.col("bdate").isNull()).alias("nulls"),
    )
    fixed = counts.select(F.explode(F.array(
        F.struct(F.lit("prefix").alias("probe"), F.lit("cid").alias("column_name"), F.lit("NAS").alias("value"), F.col("nas").alias("n")),
        F.struct(F.lit("prefix").alias("probe"), F.lit("cid").alias("column_name"), F.lit("other").alias("value"), F.col("other").alias("n")),
        F.struct(F.lit("future_date").alias("probe"), F.lit("bdate").alias("column_name"), F.lit(None).cast("string").alias("value"), F.col("future").alias("n")),
        F.struct(F.lit("null_date").alias("probe"), F.lit("bdate").alias("column_name"), F.lit(None).cast("string").alias("value"), F.col("nulls").alias("n")),
    )).alias("r")).select("r.probe", "r.column_name", "r.value", F.col("r.n").cast("bigint").alias("n"))
    freq = trimmed_frequencies(demo, "gen", EMPTY_LABEL)
    return _union([
        _report("unmatched_raw", "cid", unmatched),
        _report("matched_after_strip", "cid", matched),
        fixed,
        _report("frequency", "gen", freq, F.col("value")),
    ])


def profile_locations(loc: DataFrame, silver_customers: DataFrame) -> DataFrame:
    """Ids that match no customer once dashes are removed, and the raw country domain."""
    keys = silver_customers.where(F.col("cst_key").isNotNull()).select(F.col("cst_key").alias("_k")).distinct()
    stripped = loc.where(F.col("cid").isNotNull()).select(F.replace(F.col("cid"), F.lit("-"), F.lit("")).alias("_s"))
    unmatched = stripped.join(keys, stripped["_s"] == keys["_k"], "left_anti").agg(F.count(F.lit(1)).alias("n"))
    return _report("unmatched_after_strip", "cid", unmatched).unionByName(_domain(loc, "cntry"))


def profile_categories(cat: DataFrame, silver_products: DataFrame) -> DataFrame:
    """Category ids no product uses, the domains of cat, subcat, maintenance, and whitespace."""
    used = silver_products.where(F.col("cat_id").isNotNull()).select(F.col("cat_id").alias("_u")).distinct()
    unused = cat.where(F.col("id").isNotNull()).join(used, cat["id"] == used["_u"], "left_anti").groupBy("id").agg(
        F.count(F.lit(1)).alias("n"))
    return _union([
        _report("unused_category", "id", unused, F.col("id")),
        _domain(cat, "cat"),
        _domain(cat, "subcat"),
        _domain(cat, "maintenance"),
        _whitespace(cat, ["id", "cat", "subcat", "maintenance"]),
    ])


# Identifying column of each extract.
KEY_COLUMNS = [
    ("crm_cust_info", "cst_id"),
    ("crm_prd_info", "prd_id"),
    ("crm_sales_details", "sls_ord_num"),
    ("erp_cust_az12", "cid"),
    ("erp_loc_a101", "cid"),
    ("erp_px_cat_g1v2", "id"),
]
# Code columns whose domains are profiled.
CODE_COLUMNS = [
    ("crm_cust_info", "cst_marital_status"),
    ("crm_cust_info", "cst_gndr"),
    ("crm_prd_info", "prd_line"),
    ("erp_cust_az12", "gen"),
    ("erp_loc_a101", "cntry"),
    ("erp_px_cat_g1v2", "maintenance"),
]


def key_profile(bronze: dict[str, DataFrame]) -> DataFrame:
    """Key health of each extract's identifying column."""
    parts = [
        key_health(bronze[t], c).select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "*")
        for t, c in KEY_COLUMNS
    ]
    return _union(parts).select("table_name", "column_name", "total_rows", "distinct_values", "duplicates", "null_rows")


def duplicate_keys(bronze: dict[str, DataFrame]) -> DataFrame:
    """Repeated customer and product ids (and the NULL id) with their row counts."""
    parts = [
        repeated_keys(bronze[t], c, include_null=True).select(
            F.lit(t).alias("table_name"), F.col(c).cast("bigint").alias("key_value"), "row_count")
        for t, c in [("crm_cust_info", "cst_id"), ("crm_prd_info", "prd_id")]
    ]
    return parts[0].unionByName(parts[1])


def _code_values(bronze: dict[str, DataFrame], trimmed: bool) -> DataFrame:
    """(table_name, column_name, value) for every code column, one scan per table.

    Each row of a table is exploded into one (column, value) pair per code column, so a
    table with several code columns is read once.
    """
    parts = []
    for table in dict.fromkeys(t for t, _ in CODE_COLUMNS):
        cols = [c for t, c in CODE_COLUMNS if t == table]
        pairs = []
        for c in cols:
            v = F.col(c)
            if trimmed:
                v = F.coalesce(F.nullif(trim_spaces(c), F.lit("")), F.lit(EMPTY_LABEL))
            pairs.append(F.struct(F.lit(c).alias("column_name"), v.alias("value")))
        parts.append(bronze[table].select(F.lit(table).alias("table_name"), F.explode(F.array(*pairs)).alias("p"))
                     .select("table_name", "p.column_name", "p.value"))
    return _union(parts)


def value_frequencies(bronze: dict[str, DataFrame]) -> DataFrame:
    """Trimmed code values per column, most frequent first, NULL and blank under one label."""
    counts = _code_values(bronze, trimmed=True).groupBy("table_name", "column_name", "value").agg(
        F.count(F.lit(1)).alias("n"))
    ranked = frequency_rank(counts, ["table_name", "column_name"])
    return ranked.select("table_name", "column_name", "value", "n", F.col("freq_rank").cast("int").alias("freq_rank"))


def distinct_values(bronze: dict[str, DataFrame]) -> DataFrame:
    """The raw domain of each code column, NULL included."""
    return _code_values(bronze, trimmed=False).distinct()


def whitespace_audit(bronze: dict[str, DataFrame]) -> DataFrame:
    """Outer spaces in every STRING column of every extract, columns found from the schemas."""
    parts = []
    for t, df in bronze.items():
        cols = string_columns(df)
        if cols:
            parts.append(whitespace_counts(df, cols).select(
                F.lit(t).alias("table_name"), "column_name", F.col("failing_rows").cast("bigint").alias("failing_rows")))
    return _union(parts)


def int_date_audit(sales: DataFrame) -> DataFrame:
    """Distinct integer dates whose decimal text is not 8 characters, per column, with counts."""
    parts = [
        sales.where(F.col(c).isNotNull() & (F.length(int_date_text(c)) != 8))
        .groupBy(F.col(c).alias("raw_value"))
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit(c).alias("column_name"), F.col("raw_value").cast("int").alias("raw_value"), "n")
        for c in SALES_DATE_COLUMNS
    ]
    return _union(parts)


def orphan_rows(sales: DataFrame, silver_products: DataFrame) -> DataFrame:
    """Raw sales lines whose product number is NOT IN the cleaned product keys (SQL NULL rules)."""
    return not_in(sales, "sls_prd_key", silver_products, "prd_key").select(*sales.columns)
