"""Exact row numbering at scale: dense 1..N keys and ranks within groups.

A window with no PARTITION BY moves every row into one task, and a window partitioned
by a hot key moves that key's rows into one task. Both fail once a table or a key
outgrows one executor. These operators number rows exactly without either:

1. Range-partition the rows on (group columns, sort keys) into ``buckets`` partitions.
   Spark samples the bounds, so a hot group is spread over several buckets.
2. Sort each bucket and record, per row, its bucket and position. This intermediate is
   written once under the checkpoint root, which freezes the bucket assignment (range
   bounds come from a sample and must not change on recomputation) and cuts lineage so a
   lost executor does not force recomputation of the inputs.
3. Only per-bucket counts (one row per bucket) travel to the driver. Each bucket's
   offset is the number of rows of the same group in earlier buckets.

The result is equal to ``row_number()`` over the requested order, with exact ties
broken arbitrarily (identical sort keys).

Global numbering always takes the range-split path. Numbering within groups first counts
each group once (partial aggregation): groups of at most ``max_task_rows`` rows use a
plain partitioned window, whose largest task that count bounds; larger groups take the
range-split path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from lakeward.operators.ordering import SortKey, asc, sort_exprs
from lakeward.session import materialize_counted, scratch_path

_PART = "_nb_bucket"
_POS = "_nb_pos"
_POS_MASK = (1 << 33) - 1

# Largest number of rows one task may number on its own (plain window).
MAX_TASK_ROWS = 2_000_000
# Most hot group keys listed on the driver; beyond it all groups take the split path.
MAX_HOT_GROUPS = 100_000


def _bucket_count(df: DataFrame, buckets: int | None, rows: int | None = None) -> int:
    """Buckets for range-split numbering: as given, else enough for MAX_TASK_ROWS rows each."""
    if buckets is not None:
        return max(1, int(buckets))
    default = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    needed = -(-rows // MAX_TASK_ROWS) if rows else 1
    return max(1, default, needed)


def _freeze_ranges(df: DataFrame, order: list[SortKey], buckets: int) -> DataFrame:
    exprs = sort_exprs(order)
    ranged = (
        df.repartitionByRange(buckets, *exprs)
        .sortWithinPartitions(*exprs)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_POS, F.monotonically_increasing_id().bitwiseAND(F.lit(_POS_MASK)))
    )
    spark = df.sparkSession
    path = scratch_path(spark, "ranges")
    ranged.write.parquet(path)
    return spark.read.parquet(path)


def dense_keys(
    df: DataFrame, order: list[SortKey], name: str, buckets: int | None = None,
) -> DataFrame:
    """Add ``name`` (BIGINT) numbering all rows 1..N in ``order``.

    No window is used: rows are written once (which also counts them), range-partitioned
    into enough buckets for at most MAX_TASK_ROWS rows each, positioned inside their
    sorted bucket, and shifted by the row count of all earlier buckets.
    """
    columns = df.columns
    rows, total = materialize_counted(df, "unnumbered")
    frozen = _freeze_ranges(rows, order, _bucket_count(rows, buckets, total))
    counts = sorted(
        (r[0], r[1]) for r in frozen.groupBy(_PART).count().collect()
    )
    offsets, running = {}, 0
    for part, n in counts:
        offsets[part] = running
        running += n
    # The offsets are a literal, not a joined table: so Spark still knows how small the result is
    # and can broadcast it in later joins.
    by_part = F.lit([offsets.get(part, 0) for part in range(max(offsets, default=0) + 1)]).cast("array<bigint>")
    numbered = frozen.withColumn(name, by_part[F.col(_PART)] + F.col(_POS) + F.lit(1))
    return numbered.select(name, *columns)


def _null_safe_match(left: DataFrame, right: DataFrame, cols: list[str]):
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return cond


def split_hot_groups(
    df: DataFrame, group_cols: list[str], max_task_rows: int = MAX_TASK_ROWS,
) -> tuple[DataFrame, DataFrame | None, int]:
    """Split rows into (groups of at most ``max_task_rows`` rows, rows of larger groups, their count).

    One partially aggregated count per group finds the hot groups; at most
    N / max_task_rows of them exist, which bounds the broadcast key list. The second item is
    None when no group is hot.
    """
    spark = df.sparkSession
    sizes = df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_nb_rows"))
    hot_schema = sizes.select(*group_cols).schema
    hot = sizes.where(F.col("_nb_rows") > max_task_rows).take(MAX_HOT_GROUPS + 1)
    if not hot:
        return df, None, 0
    if len(hot) > MAX_HOT_GROUPS:
        # Too many large groups to list: every row takes the range-split path, which is exact.
        total = sizes.agg(F.sum("_nb_rows")).first()[0]
        return df.where(F.lit(False)), df, int(total)
    hot_rows = sum(int(r["_nb_rows"]) for r in hot)
    keys = [tuple(r[c] for c in group_cols) for r in hot]
    hot_df = F.broadcast(spark.createDataFrame(keys, hot_schema))
    cold = df.join(hot_df, _null_safe_match(df, hot_df, group_cols), "left_anti")
    hot_part = df.join(hot_df, _null_safe_match(df, hot_df, group_cols), "left_semi")
    return cold, hot_part, hot_rows


def ranks_within(
    df: DataFrame,
    group_cols: list[str],
    order: list[SortKey],
    name: str,
    buckets: int | None = None,
    max_task_rows: int = MAX_TASK_ROWS,
) -> DataFrame:
    """Add ``name`` (INT): the 1-based row number of each row within its group, in ``order``.

    NULL group values form one group. Equal to
    ``row_number().over(Window.partitionBy(group_cols).orderBy(order))``. Groups of more
    than ``max_task_rows`` rows are split across tasks by range; the others use the plain
    window, whose tasks the group count bounds.
    """
    if not group_cols:
        return dense_keys(df, order, name, buckets).withColumn(name, F.col(name).cast("int"))
    cold, hot, hot_rows = split_hot_groups(df, group_cols, max_task_rows)
    window = Window.partitionBy(*group_cols).orderBy(*sort_exprs(order))
    numbered = cold.withColumn(name, F.row_number().over(window).cast("int"))
    if hot is None:
        return numbered
    return numbered.unionByName(split_ranks(hot, group_cols, order, name, buckets, hot_rows))


def split_ranks(
    df: DataFrame, group_cols: list[str], order: list[SortKey], name: str, buckets: int | None,
    rows: int | None = None,
) -> DataFrame:
    """Range-split numbering within groups (for groups too large for one task)."""
    spark = df.sparkSession
    columns = df.columns
    full_order = [asc(g) for g in group_cols] + list(order)
    frozen = _freeze_ranges(df, full_order, _bucket_count(df, buckets, rows))

    # Position of each row among the rows of its group inside its bucket. Partitioning
    # by (bucket, group) spreads a group that spans several buckets over several tasks.
    local = frozen.withColumn(
        "_nb_local",
        F.row_number().over(Window.partitionBy(_PART, *group_cols).orderBy(_POS)),
    )

    # A group that reaches into an earlier bucket is the first group of its bucket, so
    # only the first and last group of each bucket can need an offset (at most 2 per bucket).
    group_struct = F.struct(*[F.col(g) for g in group_cols])
    edges = frozen.groupBy(_PART).agg(
        F.min_by(group_struct, F.col(_POS)).alias("first"),
        F.max_by(group_struct, F.col(_POS)).alias("last"),
    )
    edge_groups = edges.select(F.col("first").alias("g")).union(edges.select(F.col("last").alias("g")))
    edge_groups = edge_groups.select([F.col(f"g.{g}").alias(g) for g in group_cols]).distinct()
    cond = None
    for g in group_cols:
        term = frozen[g].eqNullSafe(edge_groups[g])
        cond = term if cond is None else cond & term
    edge_counts = (
        frozen.join(F.broadcast(edge_groups), cond, "left_semi")
        .groupBy(_PART, *group_cols)
        .count()
    )
    prior = Window.partitionBy(*group_cols).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    edge_offsets = edge_counts.select(
        _PART, *group_cols, F.coalesce(F.sum("count").over(prior), F.lit(0)).alias("_nb_offset")
    )
    # edge_offsets has at most 2 rows per bucket; it is collected to prove its size bound.
    rows = edge_offsets.collect()
    key_fields = frozen.select(_PART, *group_cols).schema.fields
    offset_schema = StructType(list(key_fields) + [StructField("_nb_offset", LongType(), True)])
    offset_df = spark.createDataFrame(rows, offset_schema)
    join_cond = local[_PART] == offset_df[_PART]
    for g in group_cols:
        join_cond = join_cond & local[g].eqNullSafe(offset_df[g])
    ranked = local.join(F.broadcast(offset_df), join_cond, "left").select(
        *[local[c] for c in columns],
        (F.coalesce(offset_df["_nb_offset"], F.lit(0)) + local["_nb_local"]).cast("int").alias(name),
    )
    return ranked
