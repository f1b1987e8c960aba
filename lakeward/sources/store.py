"""A versioned Parquet table store with all-or-nothing publishing.

Parquet has no transactions, and ``mode("overwrite")`` deletes the old files before the
new ones exist: a failed overwrite loses the table. The store therefore never overwrites.
Each write goes to a fresh version folder; a *commit* then appends one small file to a
commit log naming the versions that form the published set. Readers resolve the newest
commit, so they see either the old set or the new one, never a mix, and a failed write or
a refused check simply leaves the previous commit current.

Layout under ``root``::

    <layer>/<table>/v<version>/...   data of one staged version
    _commits/                        log rows: commit_id, layer, table_name, path, rows, ...

A commit may also name folders added to a version since, and the table's columns where they
are more than its files hold. So appending writes only the new rows, and adding a column
writes no data at all.

It records how a version is laid out as well: columns that only place its rows, which readers
see on request, and its buckets, which every session that opens the table registers again.

Assumes one writer at a time per root.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from lakeward.session import path_exists

#: Packs the tables tighter than Spark's default; files are read whatever their compression.
COMPRESSION = "zstd"

_COMMIT_SCHEMA = (
    "commit_id BIGINT, layer STRING, table_name STRING, path STRING, row_count BIGINT, "
    "added_paths ARRAY<STRING>, schema_json STRING, layout_columns ARRAY<STRING>, "
    "bucket_column STRING, bucket_count INT"
)


def fit_to_schema(df: DataFrame, schema: StructType, defaults: dict[str, Column] | None = None) -> DataFrame:
    """``df`` with the declared columns in their order; an omitted one gets its default, or NULL.

    A column of another type than declared, or one that is not declared, raises ValueError.
    """
    unknown = [c for c in df.columns if c not in schema.names]
    wrong = [f"{f.name} is {df.schema[f.name].dataType.simpleString()}, not {f.dataType.simpleString()}"
             for f in schema if f.name in df.columns and df.schema[f.name].dataType != f.dataType]
    if unknown or wrong:
        raise ValueError("; ".join([*wrong, *(f"{c} is not declared" for c in unknown)]))
    default = lambda f: (defaults or {}).get(f.name, F.lit(None)).cast(f.dataType).alias(f.name)
    return df.select(*[F.col(f.name) if f.name in df.columns else default(f) for f in schema])


@dataclass(frozen=True)
class Staged:
    """A written but not yet published table version."""

    layer: str
    table: str
    path: str
    row_count: int | None = None
    added_paths: tuple[str, ...] = ()
    schema_json: str | None = None
    layout_columns: tuple[str, ...] = ()
    bucket_column: str | None = None
    bucket_count: int | None = None


class TableStore:
    """Versioned tables under ``root``, published in atomic sets."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- writing -----------------------------------------------------------------------
    def stage(
        self,
        layer: str,
        table: str,
        df: DataFrame,
        partition_by: list[str] | None = None,
        count: bool = True,
        schema: StructType | None = None,
        defaults: dict[str, Column] | None = None,
        layout_columns: tuple[str, ...] = (),
        buckets: tuple[str, int] | None = None,
        options: dict[str, str] | None = None,
    ) -> Staged:
        """Write ``df`` as a new, unpublished version of ``layer.table``.

        The row count is observed while writing, so it costs no second pass. With a ``schema``
        the rows must fit it (see :func:`fit_to_schema`), apart from ``layout_columns``, which
        only serve to place and skip rows. ``buckets`` names a column and a number of buckets.
        """
        if schema is not None:
            extra = [df.schema[c] for c in layout_columns]
            df = fit_to_schema(df, StructType([*schema, *extra]), defaults)
        version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        path = f"{self.root}/{layer}/{table}/v{version}"
        observed = Observation(f"rows_{uuid.uuid4().hex[:8]}")
        if buckets:
            df = df.repartition(buckets[1], buckets[0])  # a bucket is one file
        if count:
            df = df.observe(observed, F.count(F.lit(1)).alias("rows"))
        writer = df.write.mode("errorifexists").options(**{"compression": COMPRESSION, **(options or {})})
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if buckets:
            writer = writer.bucketBy(buckets[1], buckets[0]).sortBy(buckets[0]).option("path", path)
            writer.format("parquet").saveAsTable(self._catalog_name(layer, table, path))
        else:
            writer.parquet(path)
        rows = int(observed.get["rows"]) if count else None
        column, number = buckets or (None, None)
        return Staged(layer, table, path, rows, layout_columns=tuple(layout_columns), bucket_column=column, bucket_count=number)

    def commit(self, staged: Iterable[Staged]) -> int:
        """Publish staged versions together by appending one file to the commit log."""
        commit_id = time.time_ns()
        rows = [
            (commit_id, s.layer, s.table, s.path, s.row_count, list(s.added_paths), s.schema_json,
             list(s.layout_columns), s.bucket_column, s.bucket_count)
            for s in staged
        ]
        entry = self.spark.createDataFrame(rows, _COMMIT_SCHEMA).coalesce(1)
        entry.write.mode("append").parquet(f"{self.root}/_commits")
        return commit_id

    def write(self, layer: str, table: str, df: DataFrame, partition_by: list[str] | None = None) -> Staged:
        """Stage and publish one table on its own."""
        staged = self.stage(layer, table, df, partition_by)
        self.commit([staged])
        return staged

    def stage_rows(self, layer: str, table: str, df: DataFrame) -> Staged:
        """Write ``df`` as further rows of ``layer.table``, unpublished; stored files stay as they are."""
        current = self.current(layer, table)
        if current is None:
            return self.stage(layer, table, df)
        columns = self.open(current).columns
        if sorted(df.columns) != sorted(columns):
            raise ValueError(f"{layer}.{table} has the columns {columns}, not {df.columns}")
        new = self.stage(layer, table, df.select(*columns))
        total = None if current.row_count is None else current.row_count + new.row_count
        return replace(current, row_count=total, added_paths=(*current.added_paths, new.path))

    def stage_replacement(self, layer: str, table: str, gone: Column, rows: DataFrame) -> Staged:
        """Put ``rows`` in place of the stored rows for which ``gone`` holds, unpublished.

        Only files with such rows are written anew, without them; the version shares all others with
        the current one. Tables with a layout of their own are not for this.
        """
        current = self.current(layer, table)
        if current.layout_columns or current.bucket_column:
            raise ValueError(f"{layer}.{table} has a layout that new rows would not follow")
        stored, gone = self.open(current), F.coalesce(gone, F.lit(False))
        files = stored.groupBy(F.col("_metadata.file_path").alias("file")).agg(F.bool_or(gone).alias("touched")).collect()
        touched = sorted(f.file for f in files if f.touched)
        kept = tuple(sorted(f.file for f in files if not f.touched))
        rows = rows.select(*stored.columns)
        if touched:
            first, *others = touched
            rows = self.open(replace(current, path=first, added_paths=tuple(others))).where(~gone).unionByName(rows)
        new = self.stage(layer, table, rows)
        count = self.open(replace(current, path=new.path, added_paths=kept)).count()  # from the files' footers
        return replace(current, path=new.path, added_paths=kept, row_count=count)

    def add_column(self, layer: str, table: str, column: str, dtype: DataType) -> None:
        """Publish the same files under a schema with one more, nullable column; stored rows read NULL."""
        current = self.current(layer, table)
        schema = self.read(layer, table).schema.add(column, dtype, nullable=True)
        self.commit([replace(current, schema_json=schema.json())])

    # -- reading -----------------------------------------------------------------------
    def _log(self) -> DataFrame | None:
        path = f"{self.root}/_commits"
        return self.spark.read.schema(_COMMIT_SCHEMA).parquet(path) if path_exists(self.spark, path) else None

    def current(self, layer: str, table: str) -> Staged | None:
        """The published version of ``layer.table`` (newest commit naming it), or None."""
        log = self._log()
        if log is None:
            return None
        row = (
            log.where((F.col("layer") == layer) & (F.col("table_name") == table))
            .orderBy(F.col("commit_id").desc())
            .first()
        )
        return None if row is None else self._version(row)

    @staticmethod
    def _version(row: Row) -> Staged:
        return Staged(row["layer"], row["table_name"], row["path"], row["row_count"],
                      tuple(row["added_paths"] or ()), row["schema_json"], tuple(row["layout_columns"] or ()),
                      row["bucket_column"], row["bucket_count"])

    @staticmethod
    def _catalog_name(layer: str, table: str, path: str) -> str:
        return f"{layer}_{table}_{path.rsplit('/v', 1)[1]}".replace("-", "_")

    def _open_buckets(self, version: Staged) -> DataFrame:
        """Read a bucketed version through the session catalog, which tells the planner its buckets."""
        name = self._catalog_name(version.layer, version.table, version.path)
        if not self.spark.catalog.tableExists(name):
            fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.spark.read.parquet(version.path).schema)
            self.spark.sql(
                f"CREATE TABLE {name} ({fields}) USING parquet CLUSTERED BY ({version.bucket_column}) "
                f"SORTED BY ({version.bucket_column}) INTO {version.bucket_count} BUCKETS LOCATION '{version.path}'")
        return self.spark.table(name)

    def open(self, version: Staged, with_layout: bool = False) -> DataFrame:
        """The rows of one version, published or not; ``with_layout`` adds the columns that place them."""
        if version.bucket_column and not version.added_paths and version.schema_json is None:
            return self._open_buckets(version)
        reader = self.spark.read
        if version.schema_json is not None:
            reader = reader.schema(StructType.fromJson(json.loads(version.schema_json)))
        rows = reader.parquet(version.path, *version.added_paths)
        return rows if with_layout else rows.drop(*version.layout_columns)

    def exists(self, layer: str, table: str) -> bool:
        return self.current(layer, table) is not None

    def read(self, layer: str, table: str) -> DataFrame:
        """Read the published version of ``layer.table``."""
        cur = self.current(layer, table)
        if cur is None:
            raise LookupError(f"{layer}.{table} has never been published under {self.root}")
        return self.open(cur)

    def read_set(self, layer: str, tables: list[str], with_layout: bool = False) -> dict[str, DataFrame]:
        """Read several tables from the newest commit that published all of them together."""
        log = self._log()
        if log is None:
            raise LookupError(f"nothing published under {self.root}")
        complete = (
            log.where((F.col("layer") == layer) & F.col("table_name").isin(tables))
            .groupBy("commit_id")
            .agg(F.count_distinct("table_name").alias("k"))
            .where(F.col("k") == len(tables))
            .agg(F.max("commit_id"))
            .first()[0]
        )
        if complete is None:
            raise LookupError(f"no commit publishes {tables} together under {self.root}")
        rows = log.where((F.col("commit_id") == complete) & (F.col("layer") == layer)).collect()
        versions = {r["table_name"]: self._version(r) for r in rows}
        return {t: self.open(versions[t], with_layout) for t in tables}
