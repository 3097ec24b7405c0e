"""The ten analyses and their base tables, compared with DuckDB statements of the same
results, plus the sum laws that tie them to the input."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fleetlens import catalog
from fleetlens.plans import analyses as A

from tests.helpers import assert_same, sql_rows

CASES = [
    ("canonical_vehicles", A.CANONICAL_VEHICLES_SQL),
    ("year_counts", A.YEAR_COUNTS_SQL),
    ("supported_years", A.SUPPORTED_ROWS_SQL),
    ("make_counts_by_state_year", A.MAKE_COUNTS_BY_STATE_YEAR_SQL),
    ("top_states", A.TOP_STATES_SQL),
    ("make_totals_in_top_states", A.MAKE_TOTALS_IN_TOP_STATES_SQL),
    ("type_counts_by_year", A.TYPE_COUNTS_BY_YEAR_SQL),
    ("avg_range_by_year_type", A.AVG_RANGE_BY_YEAR_TYPE_SQL),
    ("county_counts", A.COUNTY_COUNTS_SQL),
    ("avg_price_by_year_make", A.AVG_PRICE_BY_YEAR_MAKE_SQL),
    ("avg_range_by_eligibility", A.AVG_RANGE_BY_ELIGIBILITY_SQL),
    ("model_counts_by_utility", A.MODEL_COUNTS_BY_UTILITY_SQL),
    ("district_counts", A.DISTRICT_COUNTS_SQL),
    ("recent_range_by_make", A.RECENT_RANGE_BY_MAKE_SQL),
    ("eligible_share_by_year", A.ELIGIBLE_SHARE_BY_YEAR_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf01, name, sql):
    assert_same(getattr(catalog, name)(spark, sf01), sf01, sql)


def test_sum_laws(spark, sf01):
    total = catalog.canonical_vehicles(spark, sf01).count()
    supported = catalog.supported_years(spark, sf01).count()
    for name in ["county_counts", "model_counts_by_utility", "district_counts", "year_counts"]:
        assert getattr(catalog, name)(spark, sf01).agg(F.sum("n_vehicles")).first()[0] == total
    for name in ["make_counts_by_state_year", "type_counts_by_year", "eligible_share_by_year"]:
        assert getattr(catalog, name)(spark, sf01).agg(F.sum("n_vehicles")).first()[0] == supported


def test_supported_years_edges(spark):
    # 499, 500 and 501 rows, and a large null-year group: only 500 and 501 stay.
    rows = [(2001,)] * 499 + [(2002,)] * 500 + [(2003,)] * 501 + [(None,)] * 600
    df = spark.createDataFrame(rows, "model_year int")
    kept = A.supported_years(df).groupBy("model_year").count().collect()
    assert sorted((r[0], r[1]) for r in kept) == [(2002, 500), (2003, 501)]


def test_recent_range_edges(spark):
    rows = [(y, "A", 10 * (y - 2016)) for y in range(2017, 2023) for _ in range(2)]
    df = spark.createDataFrame(rows, "model_year int, make string, electric_range int")
    out = A.recent_range_by_make(A.Supported(df, min_rows=1)).collect()
    # 2018-2022 are used: ranges 20..60, mean 40.
    assert [(r.make, r.avg_range) for r in out] == [("A", 40.0)]
    empty = A.recent_range_by_make(A.Supported(df.where("false"), min_rows=1))
    assert empty.count() == 0


def test_eligible_share_labels(spark):
    rows = [(2020, "Clean Alternative Fuel Vehicle Eligible"), (2020, "Not eligible due to low battery range"),
            (2020, "Eligibility unknown as battery range has not been researched"), (2020, None)]
    df = spark.createDataFrame(rows, "model_year int, cafv_eligibility string")
    r = A.eligible_share_by_year(A.supported_years(df, min_rows=1)).first()
    assert (r.n_vehicles, r.n_eligible, r.eligible_share) == (4, 1, 0.25)


def test_means_keep_zeros_and_null_groups(spark):
    rows = [(2020, "T", 0, 0), (2020, "T", 100, 100), (2020, "T", None, None),
            (2021, "T", None, None)]
    df = spark.createDataFrame(rows, "model_year int, ev_type string, electric_range int, base_msrp int")
    df = df.withColumn("make", F.col("ev_type"))
    q3 = {r.model_year: r.avg_range for r in A.avg_range_by_year_type(df).collect()}
    assert q3 == {2020: 50.0, 2021: None}
    q5 = {r.model_year: r.avg_price for r in A.avg_price_by_year_make(df).collect()}
    assert q5 == {2020: 50.0}


def test_sorted_result_orders(spark, sf01):
    df = A.sorted_result("district_counts", catalog.district_counts(spark, sf01))
    keys = [r.legislative_district for r in df.collect()]
    assert keys[0] is None and keys[1:] == sorted(keys[1:])


def test_golden_published_shares(spark):
    # Published yearly totals and eligible counts: each year expands into that many rows.
    table = [(1997, 1, 1), (1998, 1, 1), (1999, 3, 3), (2000, 10, 10), (2002, 2, 2), (2008, 23, 23),
             (2010, 24, 24), (2011, 840, 840), (2012, 1705, 1330), (2013, 4691, 3836),
             (2014, 3685, 2896), (2015, 4940, 4262), (2016, 5735, 4330), (2017, 8644, 6348),
             (2018, 14246, 11921), (2019, 10266, 8844), (2020, 11038, 9784), (2021, 18364, 2099),
             (2022, 26530, 2042), (2023, 1886, 43)]
    spec = spark.createDataFrame(table, "model_year int, total int, eligible int")
    rows = spec.select(
        "model_year",
        F.explode(F.sequence(F.lit(1), F.col("total"))).alias("i"),
        "eligible",
    ).select(
        "model_year",
        F.when(F.col("i") <= F.col("eligible"), "Clean Alternative Fuel Vehicle Eligible")
        .otherwise("Not eligible due to low battery range").alias("cafv_eligibility"),
    )
    assert rows.count() == 112_634
    supported = A.supported_years(rows)
    assert supported.count() == 112_570
    out = {r.model_year: r.eligible_share for r in A.eligible_share_by_year(supported).collect()}
    assert sorted(out) == list(range(2011, 2024))
    assert out[2012] == 0.7800586510263929


def test_make_totals_sum_over_years(spark):
    rows = [("WA", 2020, "A")] * 2 + [("WA", 2021, "A")] * 3 + [("CA", 2020, "B")]
    df = spark.createDataFrame(rows, "state string, model_year int, make string")
    got = {(r.state, r.make): r.n_vehicles for r in A.make_totals_in_top_states(df, n=1).collect()}
    assert got == {("WA", "A"): 5}


def test_null_state_can_lead_top_states(spark):
    rows = [(None, 2020, "A")] * 5 + [("WA", 2020, "A")] * 3 + [("CA", 2020, "B")] * 2 + [("OR", 2020, "C")]
    df = spark.createDataFrame(rows, "state string, model_year int, make string")
    top = [r.state for r in A.top_states(df, n=3).orderBy(F.desc("n_vehicles")).collect()]
    assert top == [None, "WA", "CA"]
    totals = A.make_totals_in_top_states(df, n=3).collect()
    assert {r.state for r in totals} == {None, "WA", "CA"}


def test_support_filter_semi_join_path_matches_literal_path(spark, sf01):
    from fleetlens.operators.support import SupportFilter

    vehicles = catalog.canonical_vehicles(spark, sf01)
    literal = SupportFilter(vehicles, "model_year", 500)
    joined = SupportFilter(vehicles, "model_year", 500, max_literal_keys=2)
    assert literal.values is not None and joined.values is None
    a, b = literal.apply(vehicles), joined.apply(vehicles)
    assert a.count() == b.count() and a.exceptAll(b).count() == 0
    assert literal.greatest() == joined.greatest()
    plan = b._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftSemi" in plan
