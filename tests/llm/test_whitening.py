"""Whitening against the full eigenvalue problem, on random vectors."""

from __future__ import annotations

import numpy as np
import pytest

from fleetlens.llm import whitening

SCHEMA = "vec_id long, embedding array<double>, whitened int, point string"


def matrix(size: int, rows: int, seed: int = 1) -> np.ndarray:
    rng = np.random.default_rng(seed)
    return rng.normal(size=(rows, size)) @ rng.normal(size=(size, size)) + 1000


def test_minres():
    rng = np.random.default_rng(2)
    square, right = rng.normal(size=(20, 20)), rng.normal(size=(20, 3))
    square += square.T
    assert np.allclose(square @ whitening.minres(lambda v: square @ v, right, 40), right)


@pytest.mark.parametrize("size,wanted,widest", [(3, 5, None), (40, 8, None), (150, 4, 12)])
def test_leading_eigenvectors(size, wanted, widest):
    covariance = np.cov(matrix(size, 3 * size).T)
    values, vectors = whitening.leading_eigenvectors(lambda v: covariance @ v, size, wanted, widest=widest)
    expected = np.linalg.eigvalsh(covariance)[::-1][:wanted]
    assert np.allclose(values, expected, rtol=1e-10)
    assert np.abs(covariance @ vectors - vectors * values).max() < 1e-11 * expected[0]


def table(spark, points: list):
    return spark.createDataFrame([(i, p, 1, "clash") for i, p in enumerate(points)], SCHEMA).repartition(3)


def test_whitened_vectors(spark):
    points = matrix(12, 300)
    odd = [None, [], [None] * 12, [float("nan")] * 12, [float("inf")] * 12, [1.0]]
    model, error = whitening.fit(table(spark, [*points.tolist(), *points[:50].tolist(), *odd]), components=5)
    assert model.count == 300 and error < 1e-9 and np.allclose(model.mean, points.mean(0))
    rows = whitening.with_whitened(table(spark, [*points.tolist(), *odd]), model).orderBy("vec_id").collect()
    assert [r.vec_id for r in rows] == list(range(300)) and rows[0].point == "clash"
    white = np.array([r.whitened for r in rows])
    assert np.allclose(np.cov(white.T, bias=True), np.eye(5), atol=1e-9)
    assert np.isclose(model.total, points.var(0).sum())


def test_directions_without_variance_and_empty_tables(spark):
    line = [[float(i), 2.0 * i, 5.0] for i in range(10)]
    model, _ = whitening.fit(table(spark, line))
    assert model.axes.shape == (3, 1) and np.isclose(model.variances[0], model.total)
    for points in ([], [None], [[1.0, 2.0]] * 3):
        model, error = whitening.fit(table(spark, points))
        assert model.axes.shape[1] == 0 and error == 0
        whitened = whitening.with_whitened(table(spark, points), model).collect()
        assert all(r.whitened == [] for r in whitened) and len(whitened) == sum(p is not None for p in points)
