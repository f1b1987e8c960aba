"""The demand forecast on made-up orders."""

import datetime as dt

from lakeward.plans.demand import demand_forecast


def test_forecast_uses_the_window_that_did_best_before(spark):
    month = lambda i: dt.date(2022 + i // 12, i % 12 + 1, 15)
    # Ten units a month until a jump to forty, ten months before the start: twelve months or more would mix both.
    rows = [("p", month(i), 40 if i >= 14 else 10) for i in range(24)] + [("old", month(0), 5), ("p", month(24), 999), (None, month(3), 7), ("new", month(24), 8), ("none", None, 3), ("null", month(23), None)]
    sales = spark.createDataFrame(rows, "sls_prd_key STRING, sls_order_dt DATE, sls_quantity INT")
    found = {(r.product_number, r.month): r.forecast for r in demand_forecast(sales, dt.date(2024, 1, 1)).collect()}
    assert found == {(p, dt.date(2024, m, 1)): q for p, q in (("p", 40.0), ("old", 0.0), ("null", 0.0)) for m in (1, 2, 3)}
    assert demand_forecast(sales.limit(0), dt.date(2024, 1, 1)).collect() == []
