"""Readers for the six source tables as the bronze load lands them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeward.schemas import SOURCE_TABLES, bronze_schema


def read_source(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read one bronze table ``<folder>/<table>.parquet`` with its declared schema.

    Columns bind by name: extra columns in the files are not read at all. A declared column that
    the files lack would read as NULL, so it is an error.
    """
    path, schema = f"{folder.rstrip('/')}/{table}.parquet", bronze_schema(table)
    missing = set(schema.names) - set(spark.read.parquet(path).columns)
    if missing:
        raise ValueError(f"{path} lacks the columns {sorted(missing)}")
    return spark.read.schema(schema).parquet(path)


def read_sources(spark: SparkSession, folder: str, tables=SOURCE_TABLES) -> dict[str, DataFrame]:
    """All requested bronze tables of a folder, keyed by table name."""
    return {t: read_source(spark, folder, t) for t in tables}
