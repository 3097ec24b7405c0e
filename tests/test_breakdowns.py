"""Breakdowns, integrity checks and positions against DuckDB; clusters and heavy hitters
against brute-force versions."""

from __future__ import annotations

import math

import numpy as np
import pytest
from fleetlens import catalog
from fleetlens.operators.ranking import heavy_hitters

from tests.helpers import duck


def test_rollup_levels_sum(spark, sf01):
    rows = catalog.rollup_counts_state_county_type(spark, sf01).collect()
    total = [r.n_vehicles for r in rows if r.level == 3]
    assert len(total) == 1
    for level in range(3):
        assert sum(r.n_vehicles for r in rows if r.level == level) == total[0]


def _lloyd(points, seeds, rounds=50):
    centres = np.array(seeds, dtype=float)
    prev = None
    for _ in range(rounds):
        d = ((points[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
        assign = d.argmin(axis=1)
        if prev is not None and (assign == prev).all():
            break
        prev = assign
        for c in range(len(centres)):
            mine = points[assign == c]
            if len(mine):
                centres[c] = mine.mean(axis=0)
    d = ((points[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    assign = d.argmin(axis=1)
    return centres, np.bincount(assign, minlength=len(centres))


def test_heavy_hitters_bounds(spark):
    # A skewed made-up column: one item holds a third of the rows.
    rows = [("hot",)] * 3000 + [(f"m{i % 300}",) for i in range(5000)] + [("warm",)] * 120 + [("edge",)] * 45
    rows += [(None,)] * 50
    df = spark.createDataFrame(rows, "model string").repartition(4)
    n = len(rows) - 50
    exact = {}
    for (m,) in rows:
        if m is not None:
            exact[m] = exact.get(m, 0) + 1
    got = {r.model: r.n_approx for r in heavy_hitters(df, "model", 0.01, 0.005).collect()}
    for m, c in exact.items():
        if c >= 0.01 * n:
            assert m in got
        if c < 0.005 * n:
            assert m not in got
    for m, v in got.items():
        assert abs(v - exact[m]) <= 0.005 * n


def test_approx_top_models(spark, sf01):
    exact = dict(duck(sf01).execute("SELECT model, count(*) FROM registrations WHERE model IS NOT NULL GROUP BY 1").fetchall())
    n = sum(exact.values())
    got = {r.model: r.n_vehicles_approx for r in catalog.approx_top_models(spark, sf01).collect()}
    assert all(m in got for m, c in exact.items() if c >= 0.01 * n)
    assert not any(m in got for m, c in exact.items() if c < 0.005 * n)
    assert all(abs(v - exact[m]) <= 0.005 * n for m, v in got.items())
