"""Profiling aggregates: key health, duplicates, value domains and frequencies.

Each function returns a small DataFrame computed with partial (map-side) aggregation,
so a hot value is pre-aggregated in every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeward.functions.cleanse import has_outer_spaces, trim_spaces

EMPTY_LABEL = "[empty or whitespace]"


def key_health(df: DataFrame, key: str) -> DataFrame:
    """total_rows, distinct_values (non-NULL), duplicates (= total - distinct) and null_rows of a key."""
    return df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct(F.col(key)).alias("distinct_values"),
        F.count_if(F.col(key).isNull()).alias("null_rows"),
    ).select(
        "total_rows",
        "distinct_values",
        (F.col("total_rows") - F.col("distinct_values")).alias("duplicates"),
        "null_rows",
    )


def approx_key_health(df: DataFrame, key: str, rsd: float = 0.01) -> DataFrame:
    """Like ``key_health`` with a HyperLogLog++ distinct estimate (one pass, fixed memory)."""
    return df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col(key).isNull()).alias("null_rows"),
        F.approx_count_distinct(F.col(key), rsd).cast("double").alias("estimated_distinct"),
    ).select(
        "total_rows",
        "null_rows",
        "estimated_distinct",
        (F.col("total_rows") - F.col("estimated_distinct")).alias("estimated_duplicates"),
    )


def repeated_keys(df: DataFrame, key: str, include_null: bool = True) -> DataFrame:
    """(key, row_count) for every key on two or more rows, plus the NULL key when present."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
    cond = F.col("row_count") > 1
    if include_null:
        cond = cond | F.col(key).isNull()
    return counts.where(cond)


def trimmed_frequencies(df: DataFrame, column: str, empty_label: str = EMPTY_LABEL) -> DataFrame:
    """(value, n): trimmed values with their rows, NULL and blank under one label."""
    value = F.coalesce(F.nullif(trim_spaces(column), F.lit("")), F.lit(empty_label))
    return df.groupBy(value.alias("value")).agg(F.count(F.lit(1)).alias("n"))


def frequency_rank(counts: DataFrame, by: list[str]) -> DataFrame:
    """Add freq_rank = 1 + number of values of the same ``by`` group with a larger n (ties share)."""
    w = Window.partitionBy(*by).orderBy(F.col("n").desc())
    return counts.withColumn("freq_rank", F.rank().over(w))


def domain(df: DataFrame, column: str) -> DataFrame:
    """(value, n): each distinct raw value, NULL included, with its rows."""
    return df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))


def whitespace_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, failing_rows): rows whose value has outer spaces, one row per column."""
    if not columns:
        return df.sparkSession.createDataFrame([], "column_name STRING, failing_rows BIGINT")
    counts = df.agg(*[F.count_if(has_outer_spaces(c)).alias(c) for c in columns])
    return counts.unpivot([], columns, "column_name", "failing_rows")


def string_columns(df: DataFrame) -> list[str]:
    """Names of the STRING columns of a DataFrame, found from its schema."""
    return [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]
