"""Report tables compared with DuckDB statements, plus the tie, null and order cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fleetlens import catalog
from fleetlens.plans import reports as R

from tests.helpers import assert_same

CASES = [
    ("state_totals", R.STATE_TOTALS_SQL),
    ("leading_makes", R.LEADING_MAKES_SQL),
    ("top_counties", R.TOP_COUNTIES_SQL),
    ("priciest_make_trends", R.PRICIEST_MAKE_TRENDS_SQL),
    ("top_models_per_utility", R.TOP_MODELS_PER_UTILITY_SQL),
    ("top_models_per_type", R.TOP_MODELS_PER_TYPE_SQL),
    ("labelled_districts", R.LABELLED_DISTRICTS_SQL),
    ("top_range_makes", R.TOP_RANGE_MAKES_SQL),
    ("eligible_share_trend", R.ELIGIBLE_SHARE_TREND_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf01, name, sql):
    assert_same(getattr(catalog, name)(spark, sf01), sf01, sql)


def test_dense_rank_keeps_ties_row_number_does_not(spark):
    counts = [9, 9, 8, 7, 6, 5, 4]
    rows = [("WA", 2020, f"M{i}", c) for i, c in enumerate(counts)]
    df = spark.createDataFrame(rows, "state string, model_year int, make string, n_vehicles long")
    assert R.leading_makes(df, states=1, ranks=5).count() == 6
    mc = spark.createDataFrame(
        [(f"M{i}", "X", "U", "T", c) for i, c in enumerate(counts)],
        "make string, model string, electric_utility string, ev_type string, n_vehicles long",
    )
    assert R.top_models_per_utility(mc, utilities=1, n=5).count() == 5


def test_null_state_is_left_out_of_state_reports(spark):
    rows = [(None, 2020, "A", 100), ("WA", 2020, "A", 5), ("CA", 2020, "B", 3)]
    df = spark.createDataFrame(rows, "state string, model_year int, make string, n_vehicles long")
    assert {r.state for r in R.state_totals(df).collect()} == {"WA", "CA"}
    assert {r.state for r in R.leading_makes(df).collect()} == {"WA", "CA"}


def test_outlier_exclusion_is_null_safe(spark):
    rows = [(2012, "FISKER", 100.0), (2013, "FISKER", 50.0), (2012, None, 10.0)]
    df = spark.createDataFrame(rows, "model_year int, make string, avg_price double")
    kept = R.priciest_make_trends(df).collect()
    assert sorted((r.model_year, r.make) for r in kept) == [(2013, "FISKER")]
    from fleetlens.operators.ranking import exclude_pairs
    assert exclude_pairs(df, ["make", "model_year"], R.PRICE_OUTLIERS).count() == 2


def test_unweighted_mean_of_yearly_means(spark):
    rows = [(2020, "A", 10.0), (2021, "A", 90.0), (2020, "B", 40.0)]
    df = spark.createDataFrame(rows, "model_year int, make string, avg_price double")
    top = R.priciest_make_trends(df, n=1).collect()
    assert {r.make for r in top} == {"A"}


def test_utility_labels(spark):
    u40, u41 = "U" * 40, "V" * 41
    mc = spark.createDataFrame(
        [("A", "X", u40, "T", 5), ("A", "X", u41, "T", 4)],
        "make string, model string, electric_utility string, ev_type string, n_vehicles long",
    )
    got = {r.electric_utility: r.utility_short for r in R.top_models_per_utility(mc).collect()}
    assert len(got[u40]) == 40 and len(got[u41]) == 43 and got[u41].endswith("...")


def test_district_labels_and_order(spark):
    df = spark.createDataFrame([(10, 1), (None, 2), (2, 3)], "legislative_district int, n_vehicles long")
    out = R.labelled_districts(df).orderBy("position").collect()
    assert [r.district_label for r in out] == ["2", "10", "Not Washington"]
    text = spark.createDataFrame([("7.0", 1)], "legislative_district string, n_vehicles long")
    assert R.labelled_districts(text).first().district_label == "7"
