"""Physical plan properties: built-in expressions only, pruned columns, pushed filters."""

from __future__ import annotations

import pytest

from fleetlens import catalog

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")

LAZY_QUERIES = [
    "year_counts", "make_counts_by_state_year", "top_states", "make_totals_in_top_states",
    "type_counts_by_year", "avg_range_by_year_type", "county_counts", "avg_price_by_year_make",
    "avg_range_by_eligibility", "model_counts_by_utility", "district_counts", "recent_range_by_make",
    "eligible_share_by_year", "state_totals", "leading_makes", "top_counties", "priciest_make_trends",
    "top_models_per_utility", "top_models_per_type", "labelled_districts", "top_range_makes",
    "eligible_share_trend", "dq_not_null", "dq_regex", "csv_ingest", "activity_dedup",
    "rolling_7day_registrations", "vehicle_activity_sessions", "registration_lapses", "orphan_activity",
    "used_price_by_make_year", "approx_sale_price_quantiles", "snapshot_diff", "current_county_counts",
    "rollup_counts_state_county_type", "utility_vehicle_counts", "vehicle_coordinates", "table_profile",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_no_python_evaluation(spark, sf01, name):
    plan = _plan(getattr(catalog, name)(spark, sf01))
    assert not any(node in plan for node in PYTHON_NODES), name


def test_type_filter_comes_before_the_shuffle(spark, sf01):
    plan = _plan(catalog.ownership_transfers_per_vehicle(spark, sf01))
    assert plan.rindex("Filter") > plan.rindex("Exchange")


@pytest.mark.parametrize("name,columns", [
    ("county_counts", ["county"]),
    ("make_counts_by_state_year", ["state", "model_year", "make"]),
    ("avg_price_by_year_make", ["model_year", "make", "base_msrp"]),
])
def test_scan_reads_only_needed_columns(spark, sf01, name, columns):
    plan = _plan(getattr(catalog, name)(spark, sf01))
    schema_part = plan.split("ReadSchema: struct<", 1)[1].split(">", 1)[0]
    read = sorted(field.split(":")[0] for field in schema_part.split(","))
    assert read == sorted(columns)


def test_year_filter_reaches_the_scan(spark, sf01):
    plan = _plan(catalog.eligible_share_by_year(spark, sf01))
    pushed = plan.split("PushedFilters: [", 1)[1].split("]", 1)[0]
    assert "In(model_year" in pushed


def test_results_do_not_depend_on_partitioning(spark, sf01):
    from fleetlens.plans import activity as V
    from fleetlens.plans import analyses as A
    from fleetlens.plans import reports as R
    from fleetlens.sources import tables

    from tests.helpers import rows_of

    reg = tables.registrations(spark, sf01)
    act = tables.registration_activity(spark, sf01)
    shuffled_reg = reg.repartition(13, "make")
    shuffled_act = act.repartition(11)
    checks = [
        lambda r, a: A.make_counts_by_state_year(A.supported_years(A.canonical_vehicles(r))),
        lambda r, a: R.leading_makes(A.make_counts_by_state_year(A.supported_years(A.canonical_vehicles(r)))),
        lambda r, a: R.top_models_per_utility(A.model_counts_by_utility(A.canonical_vehicles(r))),
        lambda r, a: V.vehicle_activity_sessions(a),
        lambda r, a: V.registration_lapses(a),
        lambda r, a: V.vehicle_latest_activity(a),
    ]
    for build in checks:
        assert rows_of(build(reg, act)) == rows_of(build(shuffled_reg, shuffled_act))
