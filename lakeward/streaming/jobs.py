"""Incremental jobs on Structured Streaming.

Weekly extract batches arrive as Parquet files in a source folder. Each job reads them as
a file stream (``maxFilesPerTrigger`` bounds a micro-batch), keeps its progress in a
checkpoint folder, and writes through an exactly-once ``foreachBatch`` sink, so a
stopped job restarted on the same checkpoint ends with the same table as an
uninterrupted run. ``run_to_end`` processes everything available and stops, which is how
a scheduled incremental load runs; the same query definitions run continuously when
started with another trigger.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.functions import cleanse as C
from lakeward.operators.versions import end_dates_from_next_start, latest_per_key
from lakeward.plans import gold as G
from lakeward.plans import silver as S
from lakeward.schemas import FACT_SALES, SILVER_PRODUCTS, bronze_schema
from lakeward.session import RunContext
from lakeward.streaming.sinks import BatchAppendSink, BucketMergeSink

SALES_COLUMNS = [f.name for f in bronze_schema("crm_sales_details").fields]

SOURCE_FILE = "_source_file"


def extract_stream(spark: SparkSession, source_dir: str, table: str, max_files_per_trigger: int = 8) -> DataFrame:
    """A stream of one extract's batches, read with its declared bronze schema."""
    return (
        spark.readStream.schema(bronze_schema(table))
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(source_dir)
    )


def run_to_end(stream: DataFrame, sink: Callable[[DataFrame, str], None], checkpoint_dir: str,
               output_mode: str = "append") -> None:
    """Process every available batch through ``sink`` and stop; failures propagate.

    The sink gets batch ids that begin with the id Spark keeps in the checkpoint. Batches of
    another checkpoint, which count from 0 again, are therefore never taken for replays.
    """
    def deliver(batch: DataFrame, number: int) -> None:
        stored = batch.sparkSession.read.text(f"{checkpoint_dir}/metadata").first()[0]
        sink(batch, f"{json.loads(stored)['id']}-{number}")

    query = (
        stream.writeStream.foreachBatch(deliver)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def validate_sales_batch(batch: DataFrame) -> DataFrame:
    """The batch without its file column, once every file it comes from has the declared schema.

    The stream is read with that schema, which hides a missing column as NULLs, so the files'
    own schemas are compared. ``maxFilesPerTrigger`` bounds how many there are.
    """
    want = {f.name: f.dataType for f in bronze_schema("crm_sales_details").fields}
    for row in batch.select(SOURCE_FILE).distinct().collect():
        got = {f.name: f.dataType for f in batch.sparkSession.read.parquet(row[0]).schema.fields}
        if got != want:
            wrong = sorted(n for n in want.keys() | got.keys() if want.get(n) != got.get(n))
            raise ValueError(f"{row[0]} does not match the declared schema in {wrong}")
    if not batch.where(F.col("_bronze_loaded_at").isNull()).isEmpty():
        raise ValueError("sales batch holds rows without a load time")
    return batch.drop(SOURCE_FILE)


def ingest_sales(
    spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
    max_files_per_trigger: int = 8, after_write: Callable[[str], None] | None = None,
) -> DataFrame:
    """Append sales extract batches to a bronze table exactly once; return the table."""
    sink = BatchAppendSink(table_dir, validate_sales_batch, after_write)
    stream = extract_stream(spark, source_dir, "crm_sales_details", max_files_per_trigger)
    run_to_end(stream.withColumn(SOURCE_FILE, F.col("_metadata.file_path")), sink, checkpoint_dir)
    return sink.read(spark, SALES_COLUMNS)


def _customer_merge(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Keep the best raw version per customer id among stored and incoming rows."""
    return latest_per_key(existing.unionByName(incoming), "cst_id", S.CUSTOMER_VERSION_ORDER)


def upsert_customers(
    spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str, ctx: RunContext,
    buckets: int = 16, max_files_per_trigger: int = 8, after_write: Callable[[str], None] | None = None,
) -> DataFrame:
    """Merge customer batches by cst_id; an incoming version replaces the stored one only if it ranks higher.

    The table keeps the winning raw version of each id, so later batches are compared on
    raw values; the silver columns are derived from it when read.
    """
    sink = BucketMergeSink(
        table_dir, "cst_id", buckets, _customer_merge,
        prepare=lambda b, _: b.where(F.col("cst_id").isNotNull()), after_write=after_write,
    )
    run_to_end(extract_stream(spark, source_dir, "crm_cust_info", max_files_per_trigger), sink, checkpoint_dir)
    return S.clean_customers(sink.read(spark), ctx)


def _product_clean(batch: DataFrame, ctx: RunContext) -> DataFrame:
    """Silver product columns of a batch, end date left open (recomputed on merge)."""
    kept = batch.where(S.product_key_valid())
    return kept.select(
        "prd_id",
        C.product_number("prd_key").alias("prd_key"),
        C.trim_spaces("prd_nm").alias("prd_nm"),
        F.coalesce(F.col("prd_cost"), F.lit(0)).alias("prd_cost"),
        C.decode("prd_line", C.PRODUCT_LINE_CODES).alias("prd_line"),
        "prd_start_dt",
        F.lit(None).cast("date").alias("prd_end_dt"),
        "_bronze_loaded_at",
        ctx.run_ts_ntz().alias("_silver_loaded_at"),
        F.lit("CRM").alias("_source_system"),
        C.category_id("prd_key").alias("cat_id"),
    )


def _history_merge(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """All stored and incoming versions of the touched products, end dates recomputed."""
    versions = existing.unionByName(incoming).drop("prd_end_dt")
    dated = end_dates_from_next_start(versions, "prd_key", "prd_start_dt", "prd_id", "prd_end_dt")
    return dated


def merge_product_history(
    spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str, ctx: RunContext,
    buckets: int = 16, max_files_per_trigger: int = 8, after_write: Callable[[str], None] | None = None,
) -> DataFrame:
    """Maintain product version history incrementally; rejected rows go to a quarantine table.

    End dates of every product number touched by a batch are recomputed over all its
    stored versions, so a late version can close an earlier one or be closed by a later one.
    """
    quarantine = BatchAppendSink(f"{table_dir}_rejected")

    def prepare(batch: DataFrame, batch_id: str) -> DataFrame:
        quarantine(S.rejected_products(batch), batch_id)
        return _product_clean(batch, ctx)

    sink = BucketMergeSink(table_dir, "prd_key", buckets, _history_merge, prepare=prepare, after_write=after_write)
    run_to_end(extract_stream(spark, source_dir, "crm_prd_info", max_files_per_trigger), sink, checkpoint_dir)
    history = sink.read(spark)
    return history.select(*[f.name for f in SILVER_PRODUCTS.fields])


def _replace_by_key(key: str) -> Callable[[DataFrame, DataFrame], DataFrame]:
    def merge(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        kept = existing.join(incoming.select(key), key, "left_anti")
        return kept.unionByName(incoming)
    return merge


def daily_revenue(
    spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str, ctx: RunContext,
    buckets: int = 16, max_files_per_trigger: int = 8, after_write: Callable[[str], None] | None = None,
) -> DataFrame:
    """Revenue per order date from the sales stream; late lines update their day, none is dropped.

    A streaming aggregation without a watermark keeps one state row per order date (a
    bounded set) and emits the days a batch changed; the sink replaces those days.
    """
    cleaned = S.clean_sales(extract_stream(spark, source_dir, "crm_sales_details", max_files_per_trigger), ctx)
    per_day = cleaned.where(F.col("sls_order_dt").isNotNull()).groupBy(
        F.col("sls_order_dt").alias("order_date")
    ).agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum(F.col("sls_sales").cast("bigint")), F.lit(0)).cast("bigint").alias("sales_amount_total"),
        F.coalesce(F.sum(F.col("sls_quantity").cast("bigint")), F.lit(0)).cast("bigint").alias("quantity_total"),
    )
    sink = BucketMergeSink(table_dir, "order_date", buckets, _replace_by_key("order_date"), after_write=after_write)
    run_to_end(per_day, sink, checkpoint_dir, output_mode="update")
    return sink.read(spark)


def enrich_sales(
    spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str, ctx: RunContext,
    dim_products: DataFrame, dim_customers: DataFrame, max_files_per_trigger: int = 8,
    after_write: Callable[[str], None] | None = None,
) -> DataFrame:
    """Sales lines to fact rows as they arrive, keyed against a fixed snapshot of the dimensions."""
    sales = S.clean_sales(extract_stream(spark, source_dir, "crm_sales_details", max_files_per_trigger), ctx)
    facts = G.fact_sales(sales, dim_products, dim_customers, ctx)
    sink = BatchAppendSink(table_dir, after_write=after_write)
    run_to_end(facts, sink, checkpoint_dir)
    return sink.read(spark, [f.name for f in FACT_SALES.fields])

