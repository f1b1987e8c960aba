"""CSV extracts bind by position, keep text byte for byte and fail on malformed records."""

from __future__ import annotations

import csv
import datetime as dt
import io
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lakeward.plans.bronze import load_crm
from lakeward.schemas import columns
from lakeward.session import RunContext, scratch_path
from lakeward.sources.csv import read_extract
from lakeward.sources.store import TableStore

SCHEMA = columns("id BIGINT, name STRING, qty INT, day DATE")


def _write(spark, text: str) -> str:
    folder = Path(scratch_path(spark, "csvtest").removeprefix("file:"))
    folder.mkdir(parents=True)
    path = folder / "extract.csv"
    path.write_text(text, encoding="utf-8")
    return str(path)


def test_fields_bind_by_position_and_keep_text(spark):
    # Header names differ from the schema on purpose: binding is by position.
    text = (
        "a,b,c,d\n"
        '1,"  Zoë, ""Z"" ",  7 ,2024-02-29\n'
        '2,"",,\n'
        '3,,8,2024-01-01\n'
        '4,"line\nbreak",9,2024-01-02\n'
    )
    rows = read_extract(spark, _write(spark, text), SCHEMA).orderBy("id").collect()
    assert [tuple(r) for r in rows] == [
        (1, '  Zoë, "Z" ', 7, dt.date(2024, 2, 29)),
        (2, "", None, None),
        (3, None, 8, dt.date(2024, 1, 1)),
        (4, "line\nbreak", 9, dt.date(2024, 1, 2)),
    ]


@pytest.mark.parametrize("bad", ["1,x,2,2024-01-01,extra\n", "1,x,two,2024-01-01\n", "1,x,2,2024-02-30\n"])
def test_malformed_records_fail(spark, bad):
    df = read_extract(spark, _write(spark, "a,b,c,d\n" + bad), SCHEMA)
    with pytest.raises(Exception):
        df.collect()


def test_bronze_load_is_all_or_nothing(spark):
    root = scratch_path(spark, "bronze-src").removeprefix("file:")
    src = Path(root)
    src.mkdir(parents=True)
    (src / "crm_cust_info.csv").write_text("h\n1,CX1,A,B,S,M,2020-01-01\n")
    (src / "crm_prd_info.csv").write_text("h\n1,CO-BB-X1,Bike,5,R,2020-01-01,\n")
    (src / "crm_sales_details.csv").write_text("h\nSO1,X1,1,20200101,20200102,20200103,5,1,5\n")
    store = TableStore(spark, scratch_path(spark, "bronze"))
    ctx = RunContext(run_ts=dt.datetime(2025, 1, 1), as_of=dt.date(2025, 1, 1))
    counts = {r.table_name: r.rows_loaded for r in load_crm(store, root, ctx).collect()}
    assert counts == {"crm_cust_info": 1, "crm_prd_info": 1, "crm_sales_details": 1}
    (src / "crm_sales_details.csv").write_text("h\nSO1,X1,not-a-number,20200101,20200102,20200103,5,1,5\n")
    (src / "crm_cust_info.csv").write_text("h\n1,CX1,A,B,S,M,2020-01-01\n2,CX2,C,D,M,F,2020-01-02\n")
    with pytest.raises(Exception):
        load_crm(store, root, ctx)
    assert store.read("bronze", "crm_cust_info").count() == 1
    loaded = store.read("bronze", "crm_cust_info").first()
    assert loaded._bronze_loaded_at == dt.datetime(2025, 1, 1)


@pytest.fixture
def small_pieces(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700b")
    spark.conf.set("spark.sql.files.openCostInBytes", "1b")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


@pytest.mark.parametrize("seed, newline", [(0, "\n"), (1, "\r\n"), (2, "\n")])
def test_files_with_line_breaks_are_cut_anywhere(spark, small_pieces, seed, newline):
    rng = random.Random(seed)
    bits = ["x", "é", '"', ",", "\n", "\r\n", " ", "漢字"]
    names = ["".join(rng.choices(bits, [9, 1, 1, 1, 1 + seed, 1, 2, 1], k=rng.choice([0, 5, 30, 2500 if i % 40 == 0 else 9]))) for i in range(300)]
    out = io.StringIO()
    writer = csv.writer(out, quoting=csv.QUOTE_MINIMAL, lineterminator=newline)
    writer.writerows([["a", "b", "c", "d"], *([i, name or "-", "", "2024-01-01"] for i, name in enumerate(names))])
    folder = Path(scratch_path(spark, "csvtest").removeprefix("file:"))
    folder.mkdir(parents=True)
    for part in range(2):  # each file has a header of its own
        (folder / f"{part}.csv").write_bytes(out.getvalue().encode())
    found = read_extract(spark, str(folder), SCHEMA)
    assert found.select(F.spark_partition_id()).distinct().count() > 10
    expected = [(i, name or "-", None, dt.date(2024, 1, 1)) for i, name in enumerate(names)]
    assert sorted(map(tuple, found.collect())) == sorted(expected * 2)


def test_extract_without_line_breaks_is_read_by_several_tasks(spark, small_pieces):
    path = _write(spark, "a,b,c,d\n" + "".join(f"{i},x,,\n" for i in range(900)))
    for multiline in (False, True):
        found = read_extract(spark, path, SCHEMA, multiline)
        assert found.select(F.spark_partition_id()).distinct().count() > 1 and found.count() == 900
