"""Whitening against a plain eigendecomposition, on small made-up vectors."""

import math

import numpy as np
import pytest

from lakeward.llm.eigen_updates import Spectrum
from lakeward.llm.whitening import whiten


@pytest.mark.parametrize("kind", ["spread", "low rank", "whole numbers", "one direction"])
def test_updates_and_merges_keep_the_decomposition(kind):
    rng = np.random.default_rng(3)
    vectors = {
        "spread": rng.normal(size=(120, 9)) * np.linspace(1, 50, 9), "low rank": rng.normal(size=(60, 2)) @ rng.normal(size=(2, 9)),
        "whole numbers": rng.integers(-1, 2, (80, 9)).astype(float), "one direction": np.tile(np.eye(9)[4] * 3, (20, 1)),
    }[kind]
    first, second = Spectrum(9), Spectrum(9)
    for i, vector in enumerate(vectors):
        (first if i % 3 else second).add(vector)
    first.merge(second)
    total = vectors.T @ vectors
    assert np.allclose(first.vectors.T @ first.vectors, np.eye(9), atol=1e-12)
    assert np.allclose((first.vectors * first.values) @ first.vectors.T, total, atol=1e-11 * np.abs(total).max())


def test_whitening_matches_a_plain_decomposition(spark):
    rng = np.random.default_rng(1)
    vectors = [list(map(float, v)) for v in rng.normal(size=(90, 6)) * [3, 2, 1.5, 1, 0.6, 0.3]]
    rows = [(i, v, "x") for i, v in enumerate([*vectors, vectors[0], vectors[0]])]
    rows += [(100, None, "x"), (101, [1.0] * 5 + [None], "x"), (102, [math.inf] + [1.0] * 5, "x"), (103, [math.nan] * 6, "x"), (104, [1.0], "x"), (105, [], None)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, n string").repartition(5)
    got = {r.vec_id: r for r in whiten(frame, components=4).collect()}
    assert sorted(got) == list(range(92))
    x = np.floor(np.array(vectors) * 64).astype(int) + 1_000_000
    n, sums = len(x), x.sum(0)
    centred = (n * x - sums) / n
    values, turn = np.linalg.eigh(centred.T @ centred / n)
    expected = (centred @ turn / np.sqrt(values))[:, ::-1][:, :4]
    white = np.array([got[i].whitened for i in range(90)])
    assert np.allclose(white * np.sign((white * expected).sum(0)), expected, atol=1e-9)
    assert np.allclose(got[0].explained, values[::-1][:4] / values.sum())
    assert all(got[i].deviation == ((n * x[i] - sums) ** 2).sum() and got[i].n == 90 for i in range(90))
    assert got[0].identity_error < 1e-12 and got[90].whitened == got[0].whitened


def test_vectors_without_variance_and_without_rows(spark):
    same = spark.createDataFrame([(i, [1.0, 1e300]) for i in range(3)], "vec_id long, embedding array<double>")
    assert [(r.whitened, r.explained, r.deviation) for r in whiten(same).collect()] == [([None, None], [0.0, 0.0], 0)] * 3
    line = spark.createDataFrame([(i, [float(i), 2.0]) for i in range(5)], "vec_id long, embedding array<double>")
    assert all(r.whitened[0] is not None and r.whitened[1] is None for r in whiten(line).collect())
    assert whiten(same.where("vec_id < 0")).collect() == []
