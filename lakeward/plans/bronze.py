"""Bronze loads: land the CSV extracts of one source system as typed tables.

A load reads ``<source_dir>/<table>.csv`` (a file or a folder of part files) for each of
its tables, binds the fields to the declared schema by position, stamps every row with
the run's load time, and publishes the tables of the system together: either all of
them are replaced or none is. Parsing happens while the new versions are written, so a
malformed record fails the load before anything is published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeward.schemas import CRM_TABLES, CSV_SCHEMAS, ERP_TABLES, bronze_schema
from lakeward.session import RunContext
from lakeward.sources.csv import read_extract, stamp_load
from lakeward.sources.store import TableStore


def extract_path(source_dir: str, table: str) -> str:
    return f"{source_dir.rstrip('/')}/{table}.csv"


def read_bronze_extract(spark: SparkSession, source_dir: str, table: str, ctx: RunContext,
                        multiline: bool = True) -> DataFrame:
    """One extract as a bronze DataFrame: typed columns plus ``_bronze_loaded_at``."""
    df = read_extract(spark, extract_path(source_dir, table), CSV_SCHEMAS[table], multiline)
    return stamp_load(df, ctx.run_ts_ntz())


def load_system(store: TableStore, source_dir: str, tables: tuple[str, ...], ctx: RunContext,
                multiline: bool = True) -> DataFrame:
    """Replace the bronze tables of one source system, all or none.

    Returns ``(table_name, rows_loaded)``, the data rows of each file.
    """
    spark = store.spark
    staged = [
        store.stage("bronze", t, read_bronze_extract(spark, source_dir, t, ctx, multiline), schema=bronze_schema(t))
        for t in tables
    ]
    store.commit(staged)
    return spark.createDataFrame(
        [(s.table, s.row_count) for s in staged], "table_name STRING, rows_loaded BIGINT"
    )


def load_crm(store: TableStore, source_dir: str, ctx: RunContext, multiline: bool = True) -> DataFrame:
    """Load the customer, product and sales extracts of the CRM."""
    return load_system(store, source_dir, CRM_TABLES, ctx, multiline)


def load_erp(store: TableStore, source_dir: str, ctx: RunContext, multiline: bool = True) -> DataFrame:
    """Load the demographics, location and category extracts of the ERP."""
    return load_system(store, source_dir, ERP_TABLES, ctx, multiline)
