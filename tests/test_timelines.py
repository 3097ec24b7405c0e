"""Vehicles over time against SQL on the stored tables, and against plain searches on made-up rows."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from itertools import combinations

from fleetlens import catalog
from fleetlens.plans import sharing, timelines
from tests.helpers import assert_same

ACTIVITY = "activity_id long, dol_vehicle_id long, transaction_type string, transaction_time timestamp, county string, odometer int"
START = datetime(2020, 1, 1)


def test_stored_tables(spark, sf001, sf01):
    assert_same(catalog.sale_counties(spark, sf01), sf01, timelines.SALE_COUNTIES_SQL)
    assert_same(catalog.registered_vehicles_by_day(spark, sf001), sf001, timelines.REGISTERED_VEHICLES_BY_DAY_SQL)


def transactions(spark, seed: int, count: int, days: int, vehicles: int = 3):
    """Made-up transactions of a few busy vehicles, some delivered twice."""
    rng = random.Random(seed)
    kinds = ["Transfer of Title", " original registration", "Registration Renewal "]
    rows = [(i, rng.randrange(vehicles), rng.choice(kinds), START + timedelta(days=rng.randrange(days), hours=rng.randrange(3)), rng.choice(["A", "B", None]), rng.choice([None, *range(6)])) for i in range(count)]
    return rows, spark.createDataFrame(rows + rows[::7], ACTIVITY).repartition(3)


def test_sales_of_a_busy_vehicle(spark):
    rows, activity = transactions(spark, 1, 200, 500)
    rng = random.Random(2)
    listed = [(i, rng.randrange(4), (START + timedelta(days=30 * rng.randrange(17))).date(), rng.choice(["A", "B", None])) for i in range(60)]
    listings = spark.createDataFrame(listed + listed[::5], "listing_id long, dol_vehicle_id long, extract_date date, county string")
    want = set()
    for i, vehicle, kind, time, _, _ in rows:
        if "title" in kind.lower():
            known = [(d, n, c) for n, v, d, c in listed if v == vehicle and d <= time.date()]
            at, _, county = max(known, key=lambda k: k[:2], default=(None, None, None))
            want.add((i, vehicle, time, at, county))
    got = [tuple(r) for r in timelines.sale_counties(activity, listings).collect()]
    assert len(got) == len(want) and set(got) == want


def test_registered_vehicles_day_by_day(spark):
    rows, activity = transactions(spark, 3, 60, 2500)
    held = [(t, i, v, c) for i, v, kind, t, c, _ in rows if "title" not in kind.lower()]
    want, day, last = {}, min(held)[0].date(), max(held)[0].date()
    while day <= last:
        latest = {}
        for time, _, vehicle, county in sorted(held, key=lambda r: r[:2]):
            if time.date() <= day:
                latest[vehicle] = (time.date(), county)
        for since, county in latest.values():
            if (day - since).days < 400:
                want[county, day] = want.get((county, day), 0) + 1
        day += timedelta(days=1)
    got = timelines.registered_vehicles_by_day(activity).collect()
    assert {(r.county, r.day): r.n_vehicles for r in got} == want and len(got) == len(want)


def fewest_wrong(readings: list[tuple[datetime, int]]) -> int:
    """Try all subsets, the largest first."""
    for left_out in range(len(readings)):
        for kept in combinations(readings, len(readings) - left_out):
            if not any(a[0] < b[0] and a[1] > b[1] for a in kept for b in kept):
                return left_out
    return 0


def test_odometer_rollbacks(spark):
    for seed in range(4):
        rows, activity = transactions(spark, 10 + seed, 90, 150, vehicles=12)
        want = {}
        for vehicle in range(12):
            readings = [(r[3], r[5]) for r in rows if r[1] == vehicle and r[5] is not None]
            if wrong := fewest_wrong(readings):
                want[vehicle] = (len(readings), wrong)
        got = {r.dol_vehicle_id: (r.n_readings, r.n_wrong) for r in timelines.odometer_rollbacks(activity).collect()}
        assert got == want


def test_no_transactions(spark):
    empty = spark.createDataFrame([], ACTIVITY)
    listings = spark.createDataFrame([], "listing_id long, dol_vehicle_id long, extract_date date, county string")
    for found in (timelines.sale_counties(empty, listings), timelines.registered_vehicles_by_day(empty), timelines.odometer_rollbacks(empty)):
        assert found.count() == 0


def test_shared_vehicles(spark, tmp_path):
    rng = random.Random(5)
    rows = [(rng.randrange(3000), date(2020, m, 1), rng.choice(["A", "B", "C", None])) for m in (1, 2, 3) for _ in range(1500)]
    path = str(tmp_path / "summaries")

    def exact(months) -> dict:
        members = {c: {v for v, d, county in rows if county == c and d.month in months} for c in "ABC"}
        return {(a, b): float(len(members[a] & members[b])) for a, b in combinations("ABC", 2)}

    def stored(*span) -> dict:
        return {(r.county_a, r.county_b): r.n_shared for r in sharing.shared_vehicles(spark, path, *span).collect()}

    for month in (1, 2, 3, 3):
        part = [r for r in rows if r[1].month == month]
        sharing.add_listings(spark.createDataFrame(part, "dol_vehicle_id long, extract_date date, county string"), path)
    assert stored() == exact({1, 2, 3}) and stored(date(2020, 2, 1), date(2020, 3, 15)) == exact({2, 3})


def test_stored_results_outlive_the_next_run(spark, sf001, sf01):
    for query in (catalog.registry_history, catalog.partitioned_make_totals):
        first = query(spark, sf001)
        rows = first.count()
        assert query(spark, sf01).count() != rows and first.count() == rows
