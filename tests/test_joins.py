"""SQL NOT IN semantics of the reference checks, including NULLs and empty parents."""

from __future__ import annotations

from lakeward.operators.joins import lookup_key, not_in


def _keys(df, col="k"):
    return sorted((r[0] for r in df.select(col).collect()), key=lambda v: (v is None, v))


def test_not_in_null_rules(spark):
    child = spark.createDataFrame([(1,), (2,), (None,)], "k INT")
    parents = spark.createDataFrame([(1,)], "p INT")
    assert _keys(not_in(child, "k", parents, "p")) == [2]
    with_null = spark.createDataFrame([(1,), (None,)], "p INT")
    assert _keys(not_in(child, "k", with_null, "p")) == []
    empty = spark.createDataFrame([], "p INT")
    assert _keys(not_in(child, "k", empty, "p")) == [1, 2, None]


def test_lookup_key_multiplies_and_defaults(spark):
    fact = spark.createDataFrame([("a",), ("b",), (None,)], "nk STRING")
    dim = spark.createDataFrame([("a", 1), ("a", 2)], "nk2 STRING, key BIGINT")
    got = sorted((tuple(r) for r in lookup_key(fact, "nk", dim, "nk2", "key").collect()), key=repr)
    assert got == sorted([("a", 1), ("a", 2), ("b", -1), (None, -1)], key=repr)


def test_unmatched_keys_are_spread_over_partitions(spark):
    from pyspark.sql import functions as F

    from lakeward.operators.joins import left_join_spread

    # A third of the rows carry a NULL key and another third the unknown-member key -1.
    rows = [(None if i % 3 == 0 else (-1 if i % 3 == 1 else i % 50), i) for i in range(3000)]
    fact = spark.createDataFrame(rows, "k INT, id INT")
    dim = spark.createDataFrame([(i, f"d{i}") for i in range(50)], "dk INT, name STRING")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    previous = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        joined = left_join_spread(fact, "k", dim, "dk", never_match=[-1])
        sizes = [r[1] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
        matched = joined.where(F.col("name").isNotNull()).count()
    finally:
        for k, v in previous.items():
            spark.conf.set(k, v)
    assert joined.count() == 3000
    assert matched == 1000
    assert max(sizes) < 0.5 * 3000
