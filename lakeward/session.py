"""Session helpers and run parameters.

A run is described by two instants: ``run_ts`` (the load time stamped on every row it
writes) and ``as_of`` (the day that counts as *today* for date rules). Both are
parameters so that a rerun reproduces its output exactly.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, Observation, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class RunContext:
    """Parameters of one pipeline run.

    ``run_ts`` is a naive datetime in UTC; ``as_of`` defaults to its date.
    """

    run_ts: dt.datetime = field(default_factory=lambda: dt.datetime.now(dt.UTC).replace(tzinfo=None, microsecond=0))
    as_of: dt.date | None = None

    @property
    def today(self) -> dt.date:
        return self.as_of if self.as_of is not None else self.run_ts.date()

    def run_ts_ntz(self) -> Column:
        """run_ts as a TIMESTAMP_NTZ literal (silver lineage)."""
        return F.lit(self.run_ts.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")

    def run_ts_utc(self) -> Column:
        """run_ts as a TIMESTAMP literal for the UTC instant, whatever the session zone (gold lineage)."""
        return F.lit(self.run_ts.strftime("%Y-%m-%dT%H:%M:%S.%f") + "+00:00").cast("timestamp")

    def as_of_date(self) -> Column:
        return F.lit(self.today.isoformat()).cast("date")


def build_session(
    master: str | None = None,
    app_name: str = "lakeward",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A session configured the way the jobs expect: UTC, ANSI, AQE with skew handling.

    ``master`` and ``shuffle_partitions`` are left to the launcher (spark-submit, the cluster
    manager) when not given.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if master:
        builder = builder.master(master)
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the directory set on the SparkContext).
    Jobs that cut lineage write under it; it must be visible to every executor. Where neither
    is set, a session that runs on this machine alone gets a temporary folder; a cluster fails.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            root = os.path.dirname(current.rstrip("/"))
    if not root and spark.sparkContext.master.split("[")[0] == "local":
        root = tempfile.mkdtemp(prefix="run-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for checkpoints"
        )
    return root.rstrip("/")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, through the Hadoop file system of the session."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the checkpoint root for one intermediate result."""
    return f"{checkpoint_root(spark)}/lakeward-{purpose}-{uuid.uuid4().hex}"


def materialize(df, purpose: str):
    """Write ``df`` once under the checkpoint root and return it read back.

    Cuts lineage: later uses read the stored rows instead of recomputing the inputs, and
    a lost executor costs a re-read, not a recomputation.
    """
    return materialize_counted(df, purpose)[0]


def materialize_counted(df, purpose: str):
    """Like :func:`materialize`, also returning the row count observed during the write."""
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    observed = Observation(f"rows_{uuid.uuid4().hex[:8]}")
    df.observe(observed, F.count(F.lit(1)).alias("rows")).write.parquet(path)
    return spark.read.parquet(path), int(observed.get["rows"])
