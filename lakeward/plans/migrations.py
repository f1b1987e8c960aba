"""Schema migrations of stored tables.

A new column is a change of the stored schema alone: the data files stay, and their rows read
NULL. A change of type needs new files, and an overwrite that fails half-way loses the table.
The migrated rows are therefore written as a new version, published only when every row
converted; otherwise the stored version stays current and untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

from lakeward.sources.store import TableStore

SALES_INT_DATES = ["sls_order_dt", "sls_ship_dt", "sls_due_dt"]


def add_column(store: TableStore, layer: str, table: str, column: str, dtype: DataType = StringType()) -> bool:
    """Append a nullable ``column`` as the last column if it is missing; existing rows read NULL.

    Returns True when the column was added, False when it already existed (no change).
    """
    if column in store.read(layer, table).columns:
        return False
    store.add_column(layer, table, column, dtype)
    return True


def _strict_date(n: F.Column) -> F.Column:
    """An 8-digit yyyymmdd integer as a date; NULL when it is not a real calendar date."""
    text = n.cast("string")
    return F.when(F.length(text) == 8, F.try_to_date(text, "yyyyMMdd"))


def int_dates_report(df: DataFrame, columns: list[str] = SALES_INT_DATES) -> DataFrame:
    """Per column, positive values that are not a valid 8-digit yyyymmdd date."""
    counts = df.agg(*[
        F.count_if((F.col(c) > 0) & _strict_date(F.col(c)).isNull()).alias(c) for c in columns
    ])
    return counts.unpivot([], columns, "column_name", "bad_values")


def retype_int_dates(store: TableStore, layer: str, table: str, columns: list[str] = SALES_INT_DATES) -> DataFrame:
    """Turn stored yyyymmdd integer columns into DATE columns, or refuse and keep the table.

    A value <= 0 or NULL becomes NULL. There is no length guard: a positive value that is
    not an 8-digit real date makes the whole migration refuse. Returns
    ``(column_name, bad_values, outcome)`` with outcome 'migrated' or 'refused'.
    """
    current = store.read(layer, table)
    report = int_dates_report(current, columns)
    rows = report.collect()
    migrate = all(r["bad_values"] == 0 for r in rows)
    if migrate:
        converted = current.select(*[
            F.when(F.col(c) > 0, _strict_date(F.col(c))).alias(c) if c in columns else F.col(c)
            for c in current.columns
        ])
        store.write(layer, table, converted)
    outcome = "migrated" if migrate else "refused"
    return store.spark.createDataFrame(
        [(r["column_name"], int(r["bad_values"]), outcome) for r in rows],
        "column_name STRING, bad_values BIGINT, outcome STRING",
    )
