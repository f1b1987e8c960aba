"""Refreshing stored layers, adding rows and columns to stored tables, and comparing two stars."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lakeward import jobs
from lakeward.plans.gold import GOLD_TABLES
from lakeward.plans.migrations import add_column
from lakeward.schemas import columns
from lakeward.sources.tables import read_source, read_sources


def _files(store):
    return sorted(str(p) for p in Path(store.root).rglob("t/**/*.parquet"))


def test_new_column_changes_no_data_file(spark):
    store = jobs.new_store(spark)
    store.write("silver", "t", spark.createDataFrame([(1,), (2,)], "x INT"))
    before = _files(store)
    assert before and add_column(store, "silver", "t", "note", StringType())
    assert _files(store) == before
    assert not add_column(store, "silver", "t", "note", StringType())
    assert sorted(map(tuple, store.read("silver", "t").collect())) == [(1, None), (2, None)]
    store.commit([store.stage_rows("silver", "t", spark.createDataFrame([("new", 3)], "note STRING, x INT"))])
    assert sorted(map(tuple, store.read("silver", "t").collect())) == [(1, None), (2, None), (3, "new")]
    assert store.current("silver", "t").row_count == 3
    with pytest.raises(ValueError):
        store.stage_rows("silver", "t", spark.createDataFrame([(4,)], "x INT"))


def test_source_file_without_a_declared_column_is_refused(spark, data_dir):
    folder = jobs.new_store(spark).root
    read_source(spark, str(data_dir / "sf0.001"), "crm_cust_info").drop("cst_gndr").write.parquet(f"{folder}/crm_cust_info.parquet")
    with pytest.raises(ValueError, match="cst_gndr"):
        read_source(spark, folder, "crm_cust_info")


def test_replaced_load_leaves_other_files_alone(spark):
    store = jobs.new_store(spark)
    loads = [spark.createDataFrame([(d, f"a{d}"), (d, None)], "day INT, x STRING") for d in (1, 2, 2, 3)]
    for rows in loads:
        store.commit([store.stage_rows("bronze", "t", rows.coalesce(1))])
    before = set(_files(store))
    store.commit([store.stage_replacement("bronze", "t", F.col("day") == 2, loads[1])])
    assert before < set(_files(store)) and store.current("bronze", "t").row_count == 6
    assert sorted(map(repr, store.read("bronze", "t").collect())) == sorted(repr(r) for rows in (*loads[:2], loads[3]) for r in rows.collect())
    store.commit([store.stage_replacement("bronze", "t", F.col("day") == 9, loads[0].limit(0))])
    assert store.read("bronze", "t").count() == 6


def test_schema_is_enforced_when_staging(spark):
    store, schema = jobs.new_store(spark), columns("id BIGINT, note STRING, day DATE")
    staged = store.stage("silver", "t", spark.createDataFrame([(dt.date(2024, 1, 1), 1)], "day DATE, id BIGINT"), schema=schema, defaults={"note": F.lit("none")})
    assert [tuple(r) for r in store.open(staged).collect()] == [(1, "none", dt.date(2024, 1, 1))]
    for wrong in ("id INT, note STRING, day DATE", "id BIGINT, other STRING"):
        with pytest.raises(ValueError):
            store.stage("silver", "t", spark.createDataFrame([], wrong), schema=schema)


def test_load_metrics_count_what_was_read_kept_and_rejected(spark, data_dir):
    folder = jobs.new_store(spark).root
    for table, rows in read_sources(spark, str(data_dir / "sf0.001")).items():
        key = {"crm_cust_info": "cst_id", "crm_prd_info": "prd_id"}.get(table)
        rows = rows.where(F.col(key).isNotNull()) if key else rows
        rows = rows.where(F.length(F.trim("prd_key")) >= 7) if key == "prd_id" else rows
        some = rows.dropDuplicates([key]).limit(4) if key else rows.limit(4)  # four good rows each
        if key:
            some = some.unionByName(some.limit(2).withColumn(key, F.lit(None).cast("bigint")))  # and two without an id
        some.write.parquet(f"{folder}/{table}.parquet")
    found = {r.table_name: (r.rows_read, r.rows_inserted, r.rows_rejected, r.warned) for r in jobs.load_metrics(spark, folder).collect()}
    assert found == {t: (6, 4, 2, True) if t in ("crm_cust_info", "crm_prd_info") else (4, 4, 0, False) for t in found} and len(found) == 6
