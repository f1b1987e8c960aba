"""Forecast how many units of each product will be ordered."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Months that a forecast averages over; the best of these is found by a trial on earlier months.
WINDOWS = (3, 6, 9, 12, 18)
AHEAD = 3


def demand_forecast(sales: DataFrame, start: dt.date, windows: tuple[int, ...] = WINDOWS) -> DataFrame:
    """product_number, month and forecast for the three months from ``start`` (the first of a month) on.

    The forecast is the product's mean monthly quantity over the last months. How many serve best is
    tried on the three months before ``start``: of all windows, the one with the least squared error
    over all products is taken. Only lines ordered before ``start`` count. Sales are totalled once per
    product, so no step handles more than one row for each.
    """
    months = F.months_between(F.lit(start), F.trunc("sls_order_dt", "month")).cast("int")  # 1 is the last month
    units = F.coalesce(F.col("sls_quantity"), F.lit(0)).cast("bigint")
    within = lambda after, most, name: F.sum(F.when((F.col("_ago") > after) & (F.col("_ago") <= after + most), units).otherwise(0)).alias(name)
    totals = (
        sales.where(F.col("sls_prd_key").isNotNull() & (F.col("sls_order_dt") < F.lit(start))).withColumn("_ago", months)
        .groupBy(F.col("sls_prd_key").alias("product_number"))
        .agg(*[within(0, w, f"last_{w}") for w in windows], *[within(AHEAD, w, f"trial_{w}") for w in windows],
             *[within(m, 1, f"month_{m}") for m in range(AHEAD)])
    )
    error = lambda w: sum([F.pow(F.col(f"month_{m}") - F.col(f"trial_{w}") / w, F.lit(2)) for m in range(AHEAD)], F.lit(0.0))
    errors = totals.agg(*[F.sum(error(w)).alias(str(w)) for w in windows]).first()
    best = min(windows, key=lambda w: errors[str(w)] if errors[str(w)] is not None else 0.0)
    ahead = F.explode(F.array(*[F.add_months(F.lit(start), m) for m in range(AHEAD)])).alias("month")
    return totals.select("product_number", ahead, F.greatest(F.col(f"last_{best}") / F.lit(float(best)), F.lit(0.0)).alias("forecast"))
