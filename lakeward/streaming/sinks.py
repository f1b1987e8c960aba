"""Exactly-once sinks for ``foreachBatch``.

Structured Streaming records a batch's source offsets before running it and commits it
after the sink returns. After a failure the uncommitted batch runs again with the same id
and the same rows, so a sink is exactly-once when replaying a batch id has no further
effect. A batch id is unique within one checkpoint only, so both sinks get ids that also name
the stream (see ``run_to_end``): a second stream into the same table adds its rows. Both are
built that way:

- :class:`BatchAppendSink` writes batch ``n`` to ``<table>/batch_id=n``, replacing any
  partial output of an earlier attempt at the same batch.
- :class:`BucketMergeSink` merges a batch into a keyed table stored in hash buckets.
  The merged content of the touched buckets is first staged under the batch id, then
  swapped into the table by a dynamic partition overwrite. A replay reuses a complete
  staged result, so an interrupted swap is finished with the same rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.session import path_exists

BUCKET = "_bucket"


class BatchAppendSink:
    """Append each micro-batch to a Parquet table, idempotently per batch id."""

    def __init__(self, table_dir: str, validate: Callable[[DataFrame], DataFrame] | None = None,
                 after_write: Callable[[str], None] | None = None):
        self.table_dir = table_dir.rstrip("/")
        self.validate = validate
        self.after_write = after_write

    def __call__(self, batch: DataFrame, batch_id: str) -> None:
        if self.validate is not None:
            batch = self.validate(batch)
        batch.write.mode("overwrite").parquet(f"{self.table_dir}/batch_id={batch_id}")
        if self.after_write is not None:
            self.after_write(batch_id)

    def read(self, spark: SparkSession, columns: list[str]) -> DataFrame:
        """The appended rows (without the batch id)."""
        return spark.read.parquet(self.table_dir).select(*columns)


class BucketMergeSink:
    """Merge micro-batches into a table keyed by ``key`` and stored in ``buckets`` hash buckets.

    ``merge(existing, incoming)`` receives the stored rows of the buckets the batch touches
    and the batch rows (both with the ``_bucket`` column) and returns the new content of
    those buckets. Only touched buckets are rewritten. A batch that spreads over all keys touches
    every bucket; give large tables many buckets, so that small batches rewrite little.
    """

    def __init__(self, table_dir: str, key: str, buckets: int,
                 merge: Callable[[DataFrame, DataFrame], DataFrame],
                 prepare: Callable[[DataFrame, str], DataFrame] | None = None,
                 after_write: Callable[[str], None] | None = None):
        self.table_dir = table_dir.rstrip("/")
        self.key = key
        self.buckets = buckets
        self.merge = merge
        self.prepare = prepare
        self.after_write = after_write

    def bucket_of(self, col: str) -> F.Column:
        return F.pmod(F.xxhash64(F.col(col)), F.lit(self.buckets)).cast("int")

    def _stored(self, spark: SparkSession, touched: list[int], schema) -> DataFrame:
        if not path_exists(spark, self.table_dir):
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(self.table_dir).where(F.col(BUCKET).isin(touched))

    def __call__(self, batch: DataFrame, batch_id: str) -> None:
        spark = batch.sparkSession
        staging = f"{self.table_dir}_staging/batch_id={batch_id}"
        if not path_exists(spark, f"{staging}/_SUCCESS"):
            incoming = self.prepare(batch, batch_id) if self.prepare is not None else batch
            incoming = incoming.withColumn(BUCKET, self.bucket_of(self.key))
            # At most `buckets` distinct values reach the driver.
            touched = [r[0] for r in incoming.select(BUCKET).distinct().collect()]
            if not touched:
                return
            existing = self._stored(spark, touched, incoming.schema)
            merged = self.merge(existing, incoming).select(*incoming.columns)
            merged.write.mode("overwrite").parquet(staging)
        staged = spark.read.parquet(staging)
        (
            staged.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BUCKET)
            .parquet(self.table_dir)
        )
        if self.after_write is not None:
            self.after_write(batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.table_dir).drop(BUCKET)
