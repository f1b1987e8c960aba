"""Edge rows of the silver cleaning expressions, with expected values worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakeward.functions import cleanse as C

D = dt.date


def _rows(spark, data, schema, *exprs):
    return [tuple(r) for r in spark.createDataFrame(data, schema).select(*exprs).collect()]


def test_measure_repairs_read_raw_values(spark):
    # (sales, quantity, price) -> (sales out, price out)
    cases = [
        ((20, 2, 10), (20, 10)),
        ((None, 2, 10), (20, 10)),
        ((25, 2, 10), (20, 10)),
        ((20, 2, -10), (20, 10)),
        ((50, 2, -10), (20, 25)),
        ((20, 2, 0), (0, 10)),
        ((7, 2, None), (7, 3)),
        ((-7, 2, None), (None, -3)),
        ((20, 0, None), (20, None)),
        ((None, 2, None), (None, None)),
    ]
    got = _rows(
        spark, [c[0] for c in cases], "s INT, q INT, p INT",
        C.repaired_sales("s", "q", "p"), C.repaired_price("s", "q", "p"),
    )
    assert got == [c[1] for c in cases]


def test_int_to_date(spark):
    got = _rows(spark, [(20230131,), (0,), (5489,), (32154,), (None,), (-1,), (202301311,)], "n INT",
                C.int_to_date("n"))
    assert got == [(D(2023, 1, 31),), (None,), (None,), (None,), (None,), (None,), (None,)]


def test_int_to_date_fails_on_impossible_day(spark):
    df = spark.createDataFrame([(20230231,)], "n INT").select(C.int_to_date("n"))
    with pytest.raises(Exception):
        df.collect()


def test_valid_int_date_never_fails(spark):
    got = _rows(spark, [(20230231,), (20230131,), (-1234567,)], "n INT", C.valid_int_date("n"))
    assert got == [(None,), (D(2023, 1, 31),), (None,)]


def test_key_split_and_prefix_rules(spark):
    got = _rows(spark, [(" AB-CD-X-1 ",), ("AB-CD-X",)], "k STRING", C.category_id("k"), C.product_number("k"))
    assert got == [("AB_CD", "X-1"), ("AB_CD", "X")]
    got = _rows(spark, [("NASCU1",), ("NASNAS1",), ("NAS",), ("nasCU1",), (" NASx",), (None,)], "k STRING",
                C.strip_prefix("k", "NAS"))
    assert got == [("CU1",), ("NAS1",), ("",), ("nasCU1",), (" NASx",), (None,)]
    assert _rows(spark, [("CU-00-1",)], "k STRING", C.remove_all("k", "-")) == [("CU001",)]


def test_trim_keeps_tabs_and_no_break_spaces(spark):
    got = _rows(spark, [("  a\t ",), (" b ",), (None,)], "s STRING", C.trim_spaces("s"), C.has_outer_spaces("s"))
    assert got == [("a\t", True), (" b", True), (None, False)]


def test_code_decoding(spark):
    got = _rows(spark, [(" f ",), ("Female",), ("",), (None,), ("m",)], "g STRING",
                C.decode("g", C.CRM_GENDER_CODES), C.decode("g", C.ERP_GENDER_SPELLINGS))
    assert got == [("Female", "Female"), ("Unknown", "Female"), ("Unknown", "Unknown"),
                   ("Unknown", "Unknown"), ("Male", "Male")]


def test_country_standardisation(spark):
    got = _rows(spark, [(" usa ",), ("de",), ("  ",), (None,), (" France ",), ("germany ",)], "c STRING",
                C.standardize_country("c"))
    assert got == [("United States",), ("Germany",), ("Unknown",), ("Unknown",), (" France ",), ("germany ",)]


def test_future_dates_and_source_precedence(spark):
    as_of = F.lit("2025-01-01").cast("date")
    got = _rows(spark, [(D(2025, 1, 2),), (D(2025, 1, 1),), (D(1890, 1, 1),)], "d DATE", C.null_after("d", as_of))
    assert got == [(None,), (D(2025, 1, 1),), (D(1890, 1, 1),)]
    ok = ["Male", "Female", "M", "F"]
    got = _rows(spark, [("Male", "Female"), ("Unknown", "Female"), ("Unknown", None)], "a STRING, b STRING",
                C.first_valid([F.col("a"), F.col("b")], ok, "Unknown"))
    assert got == [("Male",), ("Female",), ("Unknown",)]
