"""Neighbourhoods, levels, durations and drift against SQL on the stored tables and plain searches on made-up rows."""

from __future__ import annotations

import math
import random
from collections import Counter
from datetime import datetime

import pytest
from fleetlens.operators.levels import with_levels
from fleetlens.plans import delivery, forecast


def kilometres(a, b) -> float:
    (x, y), (u, v) = ((math.radians(c) for c in p) for p in (a, b))
    h = math.sin((v - y) / 2) ** 2 + math.cos(y) * math.cos(v) * math.sin((u - x) / 2) ** 2
    return 2 * 6371 * math.asin(min(1.0, math.sqrt(h)))


def all_splits(length: int, shortest: int):
    yield [0]
    for start in range(shortest, length - shortest + 1):
        for before in all_splits(start, shortest):
            yield [*before, start]


def best_split(values: list[float], shortest: int) -> list[int]:
    v = sum((b - a) ** 2 for a, b in zip(values, values[1:])) / (2 * (len(values) - 1))

    def cost(starts) -> float:
        parts = [values[a:b] for a, b in zip(starts, [*starts[1:], len(values)])]
        return sum(sum((x - sum(p) / len(p)) ** 2 for x in p) for p in parts) + 4 * v * math.log(len(values)) * (len(starts) - 1)

    return min(all_splits(len(values), shortest), key=lambda s: (round(cost(s), 5), len(s), s))


def test_levels_are_the_best_split(spark):
    rng = random.Random(1)
    series = {i: [float(rng.randrange(4) + 9 * (at > 5 + i % 9) - 7 * (at > 14)) for at in range(20)] for i in range(40)}
    series |= {98: [3.0] * 20, 99: [0.0] * 10 + [5.0] * 10}
    df = spark.createDataFrame(list(series.items()), "id int, v array<double>")
    got = {}
    for r in with_levels(df, "v", 20, 3, 4.0).collect():
        got.setdefault(r.id, []).append(r["first"])
        part = series[r.id][r["first"] : r["last"] + 1]
        assert r["mean"] == pytest.approx(sum(part) / len(part))
    assert {i: sorted(starts) for i, starts in got.items()} == {i: best_split(v, 3) for i, v in series.items()}
    assert sorted(got[98]) == [0] and sorted(got[99]) == [0, 10]


ACTIVITY = "activity_id long, dol_vehicle_id long, transaction_type string, transaction_time timestamp, county string, make string"


def test_planted_break(spark):
    monthly = {"A": [2] * 12 + [9] * 12, "B": [4] * 24, "C": [0] * 23 + [1]}
    rows = [(county, datetime(2020 + at // 12, at % 12 + 1, 3)) for county, ns in monthly.items() for at, n in enumerate(ns) for _ in range(n)]
    df = spark.createDataFrame([(i, i, "original registration ", t, c, "M") for i, (c, t) in enumerate(rows)], ACTIVITY)
    got = sorted((r.county, str(r.first_month), str(r.last_month), r.mean_registrations) for r in forecast.adoption_breaks(df).collect())
    assert got[:3] == [("A", "2020-01-01", "2020-12-01", 2.0), ("A", "2021-01-01", "2021-12-01", 9.0), ("B", "2020-01-01", "2021-12-01", 4.0)]
    assert [g[0] for g in got[3:]] == ["C"]
    short = forecast.adoption_breaks(df.where("transaction_time < '2020-02-01'"))
    assert {(r.county, r.mean_registrations) for r in short.collect()} == {("A", 2.0), ("B", 4.0)}


def test_drift_of_each_file(spark):
    rng = random.Random(3)
    rows = [(f, rng.choice(["x", "y", None, f]), rng.randrange(3)) for f in "abc" for _ in range(50)]
    df = spark.createDataFrame(rows, "file_name string, make string, model_year int")
    got = {(r.file_name, r.column_name): r.distance for r in delivery.delivery_drift(df, ("make", "model_year")).collect()}
    for (name, column), distance in got.items():
        at = 1 if column == "make" else 2
        here, there = (Counter(r[at] for r in rows if (r[0] == name) == own) for own in (True, False))
        assert distance == pytest.approx(sum(abs(here[v] / here.total() - there[v] / there.total()) for v in here | there) / 2)
    assert len(got) == 6
    alone = delivery.delivery_drift(df.where("file_name = 'a'"), ("make",)).collect()
    assert [(r.n_records, r.distance) for r in alone] == [(50, None)]
