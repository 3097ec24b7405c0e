"""Hand-worked results of the listing delay and the models per VIN prefix."""

from __future__ import annotations

from datetime import date, datetime

from fleetlens import catalog
from fleetlens.plans.activity import registration_lag_by_county
from fleetlens.plans.integrity import VIN_REPAIRS_SQL, vin_prefix_models, vin_repairs
from tests.helpers import assert_same


def test_registration_lag(spark):
    seen = [(1, datetime(2020, 1, 5)), (1, datetime(2020, 3, 1)), (2, datetime(2020, 1, 30)), (3, datetime(2021, 1, 1)), (4, datetime(2020, 1, 1))]
    activity = spark.createDataFrame(seen, "dol_vehicle_id long, transaction_time timestamp")
    february, march = date(2020, 2, 1), date(2020, 3, 1)
    listed = [(1, 1, march, "X"), (2, 1, february, "B"), (3, 1, february, "A"), (3, 1, february, "A"), (4, 2, march, "A"), (5, 3, march, "A"), (6, 9, march, "A")]
    listings = spark.createDataFrame(listed, "listing_id long, dol_vehicle_id long, extract_date date, county string")
    # Vehicle 1 appears in A after 27 days, vehicle 2 after 31; 3 appears too early, 4 and 9 lack a side.
    assert [tuple(r) for r in registration_lag_by_county(activity, listings).collect()] == [("A", 2, 27)]


def test_models_per_prefix(spark):
    rows = [("V1", "b"), ("V1", "a"), ("V1", "b"), ("V1", None), ("v1", None)]
    got = {tuple(r)[0]: tuple(r)[1:] for r in vin_prefix_models(spark.createDataFrame(rows, "vin string, model string")).collect()}
    assert got == {"V1": (2, ["a", "b"], 4), "v1": (0, [], 1)}


def test_vin_repairs(spark, sf001):
    assert_same(catalog.vin_repairs(spark, sf001), sf001, VIN_REPAIRS_SQL)
    rows = [("aabcdefgh",), (" AABCDEFGH\t",), ("AAABCDEFGH",), ("AABCDEFGHI",), ("AABCDEFGXI",), ("ZZZZZZZZZ",), (None,)]
    got = {tuple(r) for r in vin_repairs(spark.createDataFrame(rows, "vin string")).collect()}
    assert got == {("AABCDEFGH", "AAABCDEFGH", 2, 1), ("AABCDEFGH", "AABCDEFGHI", 2, 1)}
