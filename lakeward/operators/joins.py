"""Reference joins: enrichment, surrogate lookup and SQL ``NOT IN`` orphan detection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def parent_summary(parent: DataFrame, parent_col: str) -> tuple[int, int]:
    """(rows, NULL keys) of a parent key column; two scalars reach the driver."""
    row = parent.agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col(parent_col).isNull()).alias("nulls")
    ).first()
    return int(row["n"]), int(row["nulls"])


def not_in(
    child: DataFrame,
    child_key: Column | str,
    parent: DataFrame,
    parent_col: str,
) -> DataFrame:
    """Rows of ``child`` whose key satisfies SQL ``key NOT IN (SELECT parent_col FROM parent)``.

    - parent empty: every child row, NULL keys included;
    - any NULL parent key: no row;
    - otherwise: child rows with a non-NULL key equal to no parent key.

    The last case is a left anti join on the distinct parent keys; Spark chooses broadcast
    or sort-merge from measured sizes, and adaptive execution splits a skewed child key.
    ``left_anti`` alone differs from NOT IN on NULLs, hence the two scalars checked first.
    """
    key = F.col(child_key) if isinstance(child_key, str) else child_key
    n, nulls = parent_summary(parent, parent_col)
    if n == 0:
        return child
    if nulls > 0:
        return child.where(F.lit(False))
    keys = parent.select(F.col(parent_col).alias("_parent_key")).distinct()
    return child.where(key.isNotNull()).join(keys, key == keys["_parent_key"], "left_anti")


def count_not_in(child: DataFrame, child_key: Column | str, parent: DataFrame, parent_col: str) -> DataFrame:
    """One-row DataFrame ``failing_rows``: rows of ``child`` that fail a NOT IN reference check.

    Rows are counted per key before the join, so a frequent key is one row there.
    """
    key = F.col(child_key) if isinstance(child_key, str) else child_key
    counted = child.groupBy(key.alias("_child_key")).agg(F.count(F.lit(1)).alias("_rows"))
    return not_in(counted, "_child_key", parent, parent_col).agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).alias("failing_rows"))


def left_join_spread(
    left: DataFrame,
    left_col: str,
    right: DataFrame,
    right_col: str,
    never_match: list | None = None,
    spread: int = 1024,
    also: Column | None = None,
) -> DataFrame:
    """``left`` LEFT JOIN ``right`` ON left_col = right_col [AND also], with unmatched keys spread out.

    Rows whose key is NULL (or one of ``never_match``, such as an unknown-member key) find
    no partner, yet a sort-merge join would hash all of them into one partition. The join
    runs on (dead flag, key) instead: such rows carry the flag and a stand-in key made from
    a hash of the row, so they spread over ``spread`` values and still never match.
    ``right`` columns keep their names; ``right_col`` must not clash with ``left`` columns.
    """
    key = F.col(left_col)
    dead = key.isNull()
    if never_match:
        dead = dead | key.isin(never_match)
    stand_in = F.pmod(F.xxhash64(*[F.col(c) for c in left.columns]), F.lit(spread))
    stand_in = stand_in.cast(left.schema[left_col].dataType)
    tagged = left.withColumns({"_sj_dead": dead, "_sj_key": F.when(dead, stand_in).otherwise(key)})
    live = right.where(F.col(right_col).isNotNull()).withColumn("_sj_live", F.lit(False))
    cond = (tagged["_sj_dead"] == live["_sj_live"]) & (tagged["_sj_key"] == live[right_col])
    if also is not None:
        cond = cond & also
    return tagged.join(live, cond, "left").drop("_sj_dead", "_sj_key", "_sj_live")


def left_joins(left: DataFrame, left_col: str, rights: list[tuple[DataFrame, str]]) -> DataFrame:
    """``left`` LEFT JOINed to several tables, each ON left_col = its own column.

    Rows without a key match nothing. They stay out of the joins, where they would all meet in
    one task, and are added afterwards.
    """
    joined = left.where(F.col(left_col).isNotNull())
    for right, right_col in rights:
        joined = joined.join(right, F.col(left_col) == F.col(right_col), "left")
    return joined.unionByName(left.where(F.col(left_col).isNull()), allowMissingColumns=True)


def lookup_key(
    fact: DataFrame,
    fact_col: str,
    dim: DataFrame,
    dim_col: str,
    key_col: str,
    missing: int = -1,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Left-join a dimension's surrogate key onto ``fact`` by natural key.

    Only the needed dimension columns are joined, with those to ``carry`` along. Every matching dimension row
    multiplies the fact row; no match (a NULL natural key never matches) gives ``missing``.
    NULL natural keys are spread over partitions instead of meeting in one.
    """
    right = dim.select(F.col(dim_col).alias(f"_lk_{dim_col}"), F.col(key_col).alias(f"_lk_{key_col}"), *carry)
    joined = left_join_spread(fact, fact_col, right, f"_lk_{dim_col}")
    return joined.withColumn(
        key_col, F.coalesce(F.col(f"_lk_{key_col}"), F.lit(missing).cast("bigint"))
    ).drop(f"_lk_{dim_col}", f"_lk_{key_col}")
