"""Range-split numbering equals a plain window, also for hot and NULL groups."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from lakeward.operators.numbering import dense_keys, ranks_within
from lakeward.operators.ordering import asc, desc, sort_exprs
from lakeward.operators.versions import end_dates_from_next_start


def _skewed_rows(n: int = 3000):
    rng = random.Random(7)
    rows = []
    for i in range(n):
        # A third of the rows share one key; some keys are NULL; values repeat.
        if i % 3 == 0:
            key = 1
        elif i % 17 == 0:
            key = None
        else:
            key = rng.randint(2, 400)
        rows.append((key, rng.choice([None, rng.randint(0, 50)]), f"v{rng.randint(0, 30)}", i))
    return rows


def test_dense_keys_equal_global_row_number(spark):
    df = spark.createDataFrame(_skewed_rows(), "k INT, a INT, s STRING, id INT")
    order = [asc("a"), desc("s", nulls_first=True), asc("id")]
    got = dense_keys(df, order, "key", buckets=5)
    expected = df.withColumn("key", F.row_number().over(Window.orderBy(*sort_exprs(order))))
    assert sorted(got.select("id", "key").collect()) == sorted(expected.select("id", "key").collect())
    keys = [r[0] for r in got.select("key").collect()]
    assert sorted(keys) == list(range(1, len(keys) + 1))
    # Default bucket count (the session's shuffle partitions) gives the same keys.
    again = dense_keys(df, order, "key")
    assert sorted(again.select("id", "key").collect()) == sorted(expected.select("id", "key").collect())


def test_ranks_within_split_path_equals_window(spark):
    df = spark.createDataFrame(_skewed_rows(), "k INT, a INT, s STRING, id INT")
    order = [desc("a", nulls_first=True), asc("id")]
    for limit in (0, 100):
        got = ranks_within(df, ["k"], order, "rn", buckets=6, max_task_rows=limit)
        w = Window.partitionBy("k").orderBy(*sort_exprs(order))
        expected = df.withColumn("rn", F.row_number().over(w))
        assert sorted(got.select("id", "rn").collect()) == sorted(expected.select("id", "rn").collect())


def test_end_dates_split_path_equals_lead(spark):
    import datetime as dt

    rng = random.Random(3)
    rows = []
    for i in range(1500):
        key = "hot" if i % 2 == 0 else f"p{rng.randint(0, 60)}"
        start = None if i % 29 == 0 else dt.date(2020, 1, 1) + dt.timedelta(days=rng.randint(0, 900))
        rows.append((key, start, rng.randint(0, 40), i))
    df = spark.createDataFrame(rows, "k STRING, start DATE, pid INT, id INT")
    got = end_dates_from_next_start(df, "k", "start", "pid", "end", buckets=4, max_task_rows=50)
    plain = end_dates_from_next_start(df, "k", "start", "pid", "end")
    # Ties on (start, pid) have equal successors, so the multisets of (id-independent) rows agree.
    cols = ["k", "start", "pid", "end"]
    assert sorted(map(repr, got.select(*cols).collect())) == sorted(map(repr, plain.select(*cols).collect()))


def test_many_hot_groups_all_take_the_split_path(spark, monkeypatch):
    from lakeward.operators import numbering

    monkeypatch.setattr(numbering, "MAX_HOT_GROUPS", 1)
    df = spark.createDataFrame(_skewed_rows(1200), "k INT, a INT, s STRING, id INT")
    order = [asc("a"), asc("id")]
    got = ranks_within(df, ["k"], order, "rn", buckets=3, max_task_rows=3)
    expected = df.withColumn("rn", F.row_number().over(Window.partitionBy("k").orderBy(*sort_exprs(order))))
    assert sorted(got.select("id", "rn").collect()) == sorted(expected.select("id", "rn").collect())


def test_star_does_not_depend_on_partitioning(spark, data_dir):
    from lakeward import jobs

    folder = str(data_dir / "odd")

    def snapshot():
        s = jobs.star(spark, folder)
        return {name: sorted(map(repr, s[name].collect())) for name in ("dim_customers", "dim_products", "fact_sales")}

    baseline = snapshot()
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        assert snapshot() == baseline
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def test_a_small_numbered_table_is_broadcast(spark):
    """Its size stays known, so a join with it does not move the other table."""
    numbered = dense_keys(spark.range(50).withColumnRenamed("id", "a"), [asc("a")], "key", buckets=3)
    plan = spark.range(1000).join(numbered, F.col("id") == F.col("key"), "left")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
