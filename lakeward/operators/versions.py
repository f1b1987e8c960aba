"""Version handling: keep the latest version per key, list superseded versions,
and derive validity end dates from the next version's start."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeward.operators.numbering import MAX_TASK_ROWS, ranks_within, split_hot_groups, split_ranks
from lakeward.operators.ordering import SortKey, sort_exprs


def latest_per_key(df: DataFrame, key: str, order: list[SortKey]) -> DataFrame:
    """One row per non-NULL ``key``: the first row in ``order``.

    Spark plans ``row_number() == 1`` as a group limit that keeps one row per key in each
    map task before the shuffle, so a key with many versions sends at most one row per
    task across the network.
    """
    w = Window.partitionBy(key).orderBy(*sort_exprs(order))
    return (
        df.where(F.col(key).isNotNull())
        .withColumn("_version_rank", F.row_number().over(w))
        .where(F.col("_version_rank") == 1)
        .drop("_version_rank")
    )


def superseded_versions(
    df: DataFrame, key: str, order: list[SortKey], rank_name: str = "version_rank",
    buckets: int | None = None, max_task_rows: int = MAX_TASK_ROWS,
) -> DataFrame:
    """Rows that lose to a better version of the same key, with their rank (2, 3, ...).

    NULL keys form one group. A key with more rows than one task should rank (the NULL
    key, say) is spread over several tasks by range-split numbering.
    """
    ranked = ranks_within(df, [key], order, rank_name, buckets=buckets, max_task_rows=max_task_rows)
    return ranked.where(F.col(rank_name) > 1)


def end_dates_from_next_start(
    df: DataFrame,
    group: str,
    start: str,
    tiebreak: str,
    end_name: str,
    buckets: int | None = None,
    max_task_rows: int = MAX_TASK_ROWS,
) -> DataFrame:
    """Set ``end_name`` to the next version's ``start`` minus one day within ``group``.

    Versions are ordered by ``start`` ascending (NULL last), then ``tiebreak``. The end is
    NULL for the last version or when the next start is NULL. Ordinary groups use a
    ``lead`` window. Groups too large for one task are numbered with range-split
    numbering and each row is joined to the row numbered one higher; that join key
    (group, number) is unique, so it is free of skew.
    """
    order = [SortKey(start, True, False), SortKey(tiebreak, True, False)]
    cold, hot, hot_rows = split_hot_groups(df, [group], max_task_rows)
    w = Window.partitionBy(group).orderBy(*sort_exprs(order))
    dated = cold.withColumn(end_name, F.date_sub(F.lead(F.col(start)).over(w), 1))
    if hot is None:
        return dated
    numbered = split_ranks(hot, [group], order, "_version_no", buckets, hot_rows)
    successors = numbered.select(
        F.col(group).alias("_next_group"),
        (F.col("_version_no") - 1).alias("_next_prev_no"),
        F.col(start).alias("_next_start"),
    )
    joined = numbered.join(
        successors,
        numbered[group].eqNullSafe(successors["_next_group"])
        & (numbered["_version_no"] == successors["_next_prev_no"]),
        "left",
    )
    hot_dated = joined.withColumn(end_name, F.date_sub(F.col("_next_start"), 1)).drop(
        "_next_group", "_next_prev_no", "_next_start", "_version_no"
    )
    return dated.unionByName(hot_dated)
