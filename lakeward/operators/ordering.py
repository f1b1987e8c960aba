"""Sort specifications with explicit NULL placement.

Every ordered operator in the library states where NULLs go, so that results do not
depend on an engine default.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SortKey:
    """One sort key: a column name, direction and NULL placement."""

    column: str
    ascending: bool = True
    nulls_first: bool = False

    def expr(self) -> Column:
        c = F.col(self.column)
        if self.ascending:
            return c.asc_nulls_first() if self.nulls_first else c.asc_nulls_last()
        return c.desc_nulls_first() if self.nulls_first else c.desc_nulls_last()


def asc(column: str, nulls_first: bool = False) -> SortKey:
    return SortKey(column, True, nulls_first)


def desc(column: str, nulls_first: bool = False) -> SortKey:
    return SortKey(column, False, nulls_first)


def sort_exprs(keys: list[SortKey]) -> list[Column]:
    return [k.expr() for k in keys]
