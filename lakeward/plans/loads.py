"""Watch the weekly loads: which came late, short, doubled or full of missing values."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeward.schemas import BRONZE_LOAD_COLUMN

#: Loads that a load is compared with, and by how many rows it must differ at least to matter.
COMPARED, SLACK = 8, 10


def load_measures(rows: DataFrame) -> DataFrame:
    """load_day, measure and value: the rows of each load, and per column those in which it is NULL."""
    columns = [c for c in rows.columns if c != BRONZE_LOAD_COLUMN]
    counts = [F.count(F.lit(1)).alias("rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in columns]]
    daily = rows.groupBy(F.to_date(BRONZE_LOAD_COLUMN).alias("load_day")).agg(*counts)
    return daily.unpivot("load_day", ["rows", *columns], "measure", "value")


def load_anomalies(bronze: dict[str, DataFrame]) -> DataFrame:
    """Every measure of every load against the median of the eight loads before it.

    A table that got nothing on a day when others did counts as a load without rows. ``alarm`` is set
    when a value is off by more than half of what was expected and by more than ten. Each table is
    read once; what follows handles one row per load and measure.
    """
    found = reduce(DataFrame.unionByName, [load_measures(rows).select(F.lit(t).alias("table_name"), "*") for t, rows in bronze.items()])
    names = [(t, m) for t, rows in bronze.items() for m in ["rows", *[c for c in rows.columns if c != BRONZE_LOAD_COLUMN]]]
    kinds = F.explode(F.array(*[F.struct(F.lit(t).alias("table_name"), F.lit(m).alias("measure")) for t, m in names])).alias("kind")
    every = found.select("load_day").distinct().select("load_day", kinds).select("kind.*", "load_day")
    values = every.join(found, ["table_name", "measure", "load_day"], "left").withColumn("value", F.coalesce("value", F.lit(0)))
    before = Window.partitionBy("table_name", "measure").orderBy("load_day").rowsBetween(-COMPARED, -1)
    earlier = F.sort_array(F.collect_list("value").over(before))
    median = (earlier[COMPARED // 2 - 1] + earlier[COMPARED // 2]) / F.lit(2.0)
    expected = F.when(F.size(earlier) == COMPARED, median)
    off = F.abs(F.col("value") - F.col("expected"))
    return values.withColumn("expected", expected).select(
        "table_name", "load_day", "measure", "value", "expected",
        F.coalesce((off > F.col("expected") / 2) & (off > SLACK), F.lit(False)).alias("alarm"),
    )
