"""Heavy-hitter detection with a bounded candidate set.

``DataFrame.stat.freqItems`` runs a one-pass frequent-items sketch (at most 1/s counters
per task, merged) that returns every value whose frequency exceeds ``s``, possibly with
false positives. The candidates (bounded by 1/s per column) are then counted exactly in a
second pass, so reported counts are exact and no value below the threshold is reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, columns: list[str], support: float) -> DataFrame:
    """(column_name, value, estimated_rows) for values on at least ``support`` of all rows.

    Values are reported as text; NULL is never reported.
    """
    total = df.count()
    threshold = support * total
    sketch = df.stat.freqItems(columns, support / 2).first()
    parts = []
    for c in columns:
        candidates = [v for v in sketch[f"{c}_freqItems"] if v is not None]
        if not candidates:
            continue
        counted = (
            df.where(F.col(c).isin(candidates))
            .groupBy(F.col(c).cast("string").alias("value"))
            .agg(F.count(F.lit(1)).cast("double").alias("estimated_rows"))
            .where(F.col("estimated_rows") >= F.lit(threshold))
        )
        parts.append(counted.select(F.lit(c).alias("column_name"), "value", "estimated_rows"))
    if not parts:
        return df.sparkSession.createDataFrame([], "column_name STRING, value STRING, estimated_rows DOUBLE")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
