"""Whiten embeddings: turn them to uncorrelated directions and scale each to unit variance.

Entries are first put on an integer grid, so equal vectors are found, counted once and summed
exactly, however the rows are spread. Every partition then keeps an eigendecomposition up to date
while it adds its centred vectors one by one; the partitions' spectra are merged in the same way,
a few at a time. A last pass over all vectors projects them on the merged directions and solves
what is left there, which removes the rounding of the many small steps.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeward.llm.eigen_updates import Spectrum
from lakeward.llm.text_arrays import quoted, spare_name
from lakeward.session import materialize

#: Steps of the grid per unit, and its distance from zero.
STEPS, OFFSET = 64, 1_000_000
#: Entries are held to this many steps either way, far beyond any embedding.
FARTHEST = 1 << 30
#: Spectra that one task merges.
MERGED = 16


@dataclass(frozen=True)
class Whitening:
    """A fitted transformation; ``components`` has a unit column per component, largest variance first."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float

    def project(self, centred: np.ndarray) -> np.ndarray:
        """Whitened values of centred vectors; a component without variance gives NaN."""
        with np.errstate(divide="ignore", invalid="ignore"):
            return np.where(self.variances > 0, centred @ self.components / np.sqrt(self.variances), np.nan)


def on_grid(vector: Column) -> Column:
    """The vector's entries as whole steps; null if an entry is null, infinite or not a number."""
    usable = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    step = lambda c: F.least(F.greatest(F.floor(F.least(F.greatest(c.cast("double"), F.lit(-2.0**40)), F.lit(2.0**40)) * STEPS), F.lit(-FARTHEST)), F.lit(FARTHEST))
    return F.when(usable, F.transform(vector, lambda c: (step(c) + OFFSET).cast("int")))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1).astype(np.int64)


def _total(vectors: DataFrame, compute: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum of ``compute`` over all rows: once in each partition, then entry by entry."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            part = compute(_matrix(batch.column(0)))
            total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["place", "value"])

    entries = vectors.mapInArrow(run, f"place long, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
    table = entries.toArrow().sort_by("place")
    return table.column("value").to_numpy()


def _spectrum(vectors: DataFrame, centre: Callable[[np.ndarray], np.ndarray], size: int) -> Spectrum:
    """The eigendecomposition of all centred vectors' outer products."""

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spectrum = Spectrum(size)
        for batch in batches:
            for vector in centre(_matrix(batch.column(0))):
                spectrum.add(vector)
        yield pa.RecordBatch.from_arrays([pa.array([spectrum.to_bytes()])], names=["spectrum"])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged = None
        for batch in batches:
            for data in batch.column(0).to_pylist():
                other = Spectrum.from_bytes(data, size)
                if merged is None:
                    merged = other
                else:
                    merged.merge(other)
        if merged is not None:
            yield pa.RecordBatch.from_arrays([pa.array([merged.to_bytes()])], names=["spectrum"])

    cores = vectors.sparkSession.sparkContext.defaultParallelism
    if vectors.rdd.getNumPartitions() < cores:  # the work is in the updates, not in the bytes
        vectors = vectors.repartition(cores)
    spectra = materialize(vectors.mapInArrow(grow, "spectrum binary"), "spectra")
    left = spectra.count()
    while left > 1:
        tasks = -(-left // MERGED)
        numbered = spectra.withColumn("group", F.pmod(F.xxhash64("spectrum"), F.lit(tasks)))
        spectra = materialize(numbered.repartition(tasks, "group").select("spectrum").mapInArrow(join, "spectrum binary"), "spectra")
        left = spectra.count()
    return Spectrum.from_bytes(spectra.first().spectrum, size)


def fit(vectors: DataFrame, components: int = 16) -> Whitening:
    """Fit to the distinct vectors of a column of grid vectors, all of one length."""
    distinct = materialize(vectors.select(F.col(vectors.columns[0]).alias("x")).distinct(), "distinct-vectors")
    n, size = distinct.count(), len(distinct.first().x)
    sums = _total(distinct, lambda x: x.sum(0), "long")
    centre = lambda x: (n * x - sums) / n
    basis = _spectrum(distinct, centre, size).vectors

    def squares(x: np.ndarray) -> np.ndarray:
        y = centre(x) @ basis
        return (y.T @ y).ravel()

    values, turn = np.linalg.eigh(_total(distinct, squares, "double").reshape(size, size) / n)
    first = np.argsort(-values, kind="stable")[:components]
    # What rounding leaves of a direction in which nothing varies is no variance.
    values = np.where(values > size * np.finfo(float).eps * values.max(), values, 0)
    found = Whitening(n, sums, basis @ turn[:, first], values[first], float(values.sum()), 0.0)
    varied = int((found.variances > 0).sum())

    def products(x: np.ndarray) -> np.ndarray:
        y = found.project(centre(x))[:, :varied]
        return (y.T @ y).ravel()

    error = np.abs(_total(distinct, products, "double").reshape(varied, varied) / n - np.eye(varied)).max() if varied else 0.0
    return Whitening(n, sums, found.components, found.variances, found.total_variance, float(error))


def whiten(frame: DataFrame, vector: str = "embedding", components: int = 16, keep: list[str] | None = None) -> DataFrame:
    """The rows with their whitened vector, fitted to all distinct vectors of the frame.

    New columns: ``whitened`` and ``explained`` (per component, the share of all variance), n (distinct
    vectors), ``deviation`` (squared distance from their mean, times n squared; null beyond 64 bits) and
    ``identity_error`` (how far the whitened vectors' covariance is from the identity at most).

    Rows drop out whose vector is null, empty, of another length than most, or holds a null,
    infinite or undefined entry. A component in which nothing varies is null. Repeated rows stay.
    ``keep`` lists the input columns to return, all but the vector by default; those that have the
    name of a new column are dropped.
    """
    new = "n long, deviation long, whitened array<double>, explained array<double>, identity_error double"
    names = [part.split()[0] for part in new.split(", ")]
    kept = [c for c in ([c for c in frame.columns if c != vector] if keep is None else keep) if c.lower() not in names]
    x = spare_name([*frame.columns, *names], "grid")
    rows = frame.select(*[F.col(quoted(c)) for c in kept], on_grid(F.col(quoted(vector))).alias(x))
    usual = rows.where(F.size(x) > 0).groupBy(F.size(x).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    rows = rows.where(F.size(x) == (usual["size"] if usual else 0))
    schema = ", ".join([*[f"{quoted(f.name)} {f.dataType.simpleString()}" for f in rows.schema if f.name != x], new])
    if usual is None:
        return frame.sparkSession.createDataFrame([], schema)
    model = fit(rows.select(x), components)
    explained = model.variances / (model.total_variance or 1.0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = model.n * _matrix(batch.column(x)) - model.sums
            fits = (apart.astype(float) ** 2).sum(1) < 2.0**63
            white = model.project(apart / model.n)
            bounds = pa.array(np.arange(len(white) + 1) * white.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in kept] + [
                    pa.array(np.full(len(white), model.n)), pa.array((apart * apart).sum(1), mask=~fits),
                    pa.ListArray.from_arrays(bounds, pa.array(white.ravel(), mask=np.isnan(white.ravel()))),
                    pa.ListArray.from_arrays(bounds, pa.array(np.tile(explained, len(white)))),
                    pa.array(np.full(len(white), model.identity_error)),
                ], names=[*kept, *names],
            )

    return rows.mapInArrow(run, schema)
