"""Transaction-stream analyses against DuckDB, and the approximate ones against exact counts."""

from __future__ import annotations

import math
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from fleetlens import catalog
from fleetlens.operators.sequences import sessions, with_previous
from fleetlens.plans import activity as V

from tests.helpers import assert_same, duck

CASES = [
    ("activity_dedup", V.ACTIVITY_DEDUP_SQL),
    ("rolling_7day_registrations", V.ROLLING_7DAY_REGISTRATIONS_SQL),
    ("new_registrations_by_month", V.NEW_REGISTRATIONS_BY_MONTH_SQL),
    ("cumulative_adoption_by_county", V.CUMULATIVE_ADOPTION_BY_COUNTY_SQL),
    ("make_growth_yoy", V.MAKE_GROWTH_YOY_SQL),
    ("ownership_transfers_per_vehicle", V.OWNERSHIP_TRANSFERS_PER_VEHICLE_SQL),
    ("vehicle_activity_sessions", V.VEHICLE_ACTIVITY_SESSIONS_SQL),
    ("registration_lapses", V.REGISTRATION_LAPSES_SQL),
    ("orphan_activity", V.ORPHAN_ACTIVITY_SQL),
    ("late_arrival_report", V.LATE_ARRIVAL_REPORT_SQL),
    ("vehicle_latest_activity", V.VEHICLE_LATEST_ACTIVITY_SQL),
    ("used_price_by_make_year", V.USED_PRICE_BY_MAKE_YEAR_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf01, name, sql):
    assert_same(getattr(catalog, name)(spark, sf01), sf01, sql)


def _exact_sales(folder):
    return duck(folder).execute(f"""
        WITH a AS ({V._ACTIVITIES})
        SELECT make, list(sale_price ORDER BY sale_price) FROM a
        WHERE txn_type IN ('Transfer of Title', 'Original Title') AND sale_price > 0 GROUP BY make
    """).fetchall()


def test_approx_quantiles_within_rank_error(spark, sf01):
    exact = {m: p for m, p in _exact_sales(sf01)}
    got = catalog.approx_sale_price_quantiles(spark, sf01).collect()
    assert len(got) == len(exact)
    for r in got:
        prices = exact[r.make]
        n = len(prices)
        assert r.n_sales == n
        for q, v in [(0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.9, r.p90)]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, p in enumerate(prices) if p == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_approx_distinct_within_five_percent(spark, sf01):
    exact = dict(duck(sf01).execute(
        "SELECT county, count(DISTINCT dol_vehicle_id) FROM registration_activity GROUP BY county").fetchall())
    rows = dict(duck(sf01).execute("SELECT county, count(*) FROM registration_activity GROUP BY county").fetchall())
    for r in catalog.approx_distinct_vehicles_by_county(spark, sf01).collect():
        assert abs(r.n_vehicles_approx - exact[r.county]) <= 0.05 * exact[r.county]
        assert r.n_rows == rows[r.county]


def _events(spark, rows):
    # Made-up vehicle events for the test.
    return spark.createDataFrame(rows, "k long, t timestamp")


def test_previous_crosses_buckets_and_ties(spark):
    base = datetime(2020, 1, 1)
    times = [base, base, base + timedelta(days=45), base + timedelta(days=400), base + timedelta(days=401)]
    df = _events(spark, [(1, t) for t in times] + [(2, base)])
    key = lambda r: (r[0], r[1], r[2] or datetime.min)
    got = sorted(((r.k, r.t, r.previous_time) for r in with_previous(df, "k", "t").collect()), key=key)
    want = sorted([(1, times[0], None), (1, times[1], times[0]), (1, times[2], times[1]),
                   (1, times[3], times[2]), (1, times[4], times[3]), (2, base, None)], key=key)
    assert got == want


def test_sessions_brute_force(spark):
    import random

    rng = random.Random(7)
    base = datetime(2019, 1, 1)
    rows = [(k, base + timedelta(seconds=rng.randrange(0, 5 * 365 * 86400))) for k in range(5) for _ in range(60)]
    rows += [(9, base), (9, base), (9, base + timedelta(days=30)), (9, base + timedelta(days=60, seconds=1))]
    gap = 30 * 86400
    want = []
    for k in sorted({r[0] for r in rows}):
        ts = sorted(t for kk, t in rows if kk == k)
        start, last, n = ts[0], ts[0], 1
        for t in ts[1:]:
            if (t - last).total_seconds() > gap:
                want.append((k, start, last, n))
                start, n = t, 0
            last, n = t, n + 1
        want.append((k, start, last, n))
    got = sessions(_events(spark, rows), "k", "t", gap, bucket_seconds=7 * 86400).collect()
    assert sorted(tuple(r) for r in got) == sorted(want)


def test_hot_key_is_split_across_tasks(spark):
    base = datetime(2019, 1, 1)
    rows = [(1, base + timedelta(hours=6 * i)) for i in range(4000)] + [(2, base)]
    df = _events(spark, rows).repartition(8)
    out = with_previous(df, "k", "t")
    assert out.where("previous_time IS NULL").count() == 2
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "_bucket" in plan
