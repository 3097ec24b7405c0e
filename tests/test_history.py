"""Vehicle versions, county moves, forecasts and inferred types on small made-up tables."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import functions as F

from fleetlens import catalog, schema
from fleetlens.plans import forecast, history
from fleetlens.sources import csv_delivery


def _table(spark, fields, rows):
    """Rows given as dictionaries, missing columns null."""
    return spark.createDataFrame([tuple(r.get(f.name) for f in fields.fields) for r in rows], fields)


def _tables(spark):
    registry = [dict(dol_vehicle_id=1, state="WA", county="King"), dict(dol_vehicle_id=1, state="WA", county="Yakima"), dict(dol_vehicle_id=2, state="WA", county="King")]
    day = lambda month: datetime(2024, month, 1)
    changes = [
        dict(change_id=5, dol_vehicle_id=1, op="U", changed_at=day(1), state="WA", county="Kitsap"),
        dict(change_id=5, dol_vehicle_id=1, op="U", changed_at=day(1), state="WA", county="Kitsap"),
        dict(change_id=4, dol_vehicle_id=1, op="U", changed_at=day(6), state="WA", county=" KING"),
        dict(change_id=6, dol_vehicle_id=1, op="D", changed_at=day(6)),
        dict(change_id=7, dol_vehicle_id=1, op="I", changed_at=day(7), state="OR", county="Lane"),
        dict(change_id=8, dol_vehicle_id=3, op="I", changed_at=day(7), state="OR", county="Lane"),
    ]
    return _table(spark, schema.REGISTRY_SCHEMA, registry), _table(spark, schema.UPDATE_SCHEMA, changes)


def test_versions_and_moves(spark):
    rows = history.registry_history(*_tables(spark)).collect()
    months = lambda t: t and t.month
    got = {(r.dol_vehicle_id, r.change_id): (months(r.valid_from), months(r.valid_to), r.is_current, r.county) for r in rows}
    assert len(rows) == len(got)
    assert got == {
        (1, None): (None, 1, False, "King"),
        (1, 5): (1, 6, False, "Kitsap"),
        (1, 4): (6, 6, False, " KING"),
        (1, 7): (7, None, True, "Lane"),
        (2, None): (None, None, True, "King"),
        (3, 8): (7, None, True, "Lane"),
    }
    moves = {tuple(r) for r in history.county_moves(*_tables(spark)).collect()}
    assert moves == {("WA", "KING", "WA", "KITSAP", 1, 1), ("WA", "KITSAP", "WA", "KING", 1, 1)}


def test_current_versions_are_the_current_registry(spark, sf01):
    current = catalog.registry_history(spark, sf01).where("is_current").select("dol_vehicle_id", F.col("change_id").isNull().alias("base"))
    upserted = catalog.registration_upsert(spark, sf01)
    assert current.count() == upserted.count() == current.join(upserted, "dol_vehicle_id").count()


def test_forecast_beats_the_same_month_of_last_year(spark, sf01):
    rows = catalog.adoption_forecast(spark, sf01).collect()
    known = {(r.county, r.month): r.n_month for r in catalog.cumulative_adoption_by_county(spark, sf01).collect()}
    counties = {county for county, _ in known}
    assert len(rows) == len({(r.county, r.month) for r in rows}) == 24 * len(counties)
    test = [r for r in rows if r.kind == "test"]
    assert max(r.month for r in test) == max(month for _, month in known)
    assert all(r.actual == known.get((r.county, r.month), 0) for r in test)
    naive = sum((known.get((r.county, date(r.month.year - 1, r.month.month, 1)), 0) - r.actual) ** 2 for r in test)
    assert sum((r.forecast - r.actual) ** 2 for r in test) <= naive
    assert all(r.forecast >= 0 for r in rows) and all(r.actual is None for r in rows if r.kind == "future")


def test_forecast_of_nothing(spark):
    assert forecast.adoption_forecast(_table(spark, schema.ACTIVITY_SCHEMA, [])).count() == 0


def test_inferred_types(spark):
    header = ",".join(schema.HEADER_OF[c] for c in ("model_year", "base_msrp", "census_tract", "make"))
    lines = [header, "2020,1,53033000100,7", "2021.0, 2 ,1,", ",,,NA"]
    table = spark.createDataFrame([("a.csv", i + 1, line) for i, line in enumerate(lines)], "file_name string, line_no long, line string")
    got = {r.column_name: tuple(r)[1:] for r in csv_delivery.inferred_schema(table).collect()}
    assert len(got) == 17
    assert got["model_year"] == ("int", "double", 2, 1)
    assert got["base_msrp"] == ("int", "int", 2, 0)
    assert got["census_tract"] == ("bigint", "bigint", 2, 0)
    assert got["make"] == ("string", "string", 2, 0)
    assert got["model"] == ("string", "string", 0, 0)
