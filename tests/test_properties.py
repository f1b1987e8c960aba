"""Property tests: cleaning rules against plain-Python statements of the same rules."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from lakeward.functions import cleanse as C

SMALL = st.one_of(st.none(), st.integers(min_value=-1000, max_value=1000))


def py_sales(s, q, p):
    derived = None if q is None or p is None else q * abs(p)
    if s is None or s <= 0 or (derived is not None and derived != s):
        return derived
    return s


def py_price(s, q, p):
    if p is None or p <= 0:
        if s is None or q is None or q == 0:
            return None
        return int(s / q)
    return p


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(SMALL, SMALL, SMALL), min_size=1, max_size=60))
def test_measure_repairs_match_the_rules(spark, rows):
    got = spark.createDataFrame(rows, "s INT, q INT, p INT").select(
        C.repaired_sales("s", "q", "p").alias("s2"), C.repaired_price("s", "q", "p").alias("p2")
    ).collect()
    assert [(r.s2, r.p2) for r in got] == [(py_sales(*t), py_price(*t)) for t in rows]


def py_date(n):
    if n is None or len(str(n)) != 8:
        return None
    text = str(n)
    return dt.date(int(text[:4]), int(text[4:6]), int(text[6:]))


VALID_DAYS = st.dates(min_value=dt.date(1000, 1, 1), max_value=dt.date(9999, 12, 31)).map(
    lambda d: int(d.strftime("%Y%m%d")))
OTHER = st.one_of(st.none(), st.integers(min_value=-9_999_999, max_value=-1),
                  st.integers(min_value=0, max_value=9_999_999), st.integers(min_value=100_000_000, max_value=2**31 - 1))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(VALID_DAYS, OTHER.filter(lambda n: n is None or not -9_999_999 <= n <= -1_000_000)),
                min_size=1, max_size=60))
def test_int_dates_match_the_rules(spark, values):
    got = spark.createDataFrame([(v,) for v in values], "n INT").select(C.int_to_date("n").alias("d")).collect()
    assert [r.d for r in got] == [py_date(v) for v in values]
