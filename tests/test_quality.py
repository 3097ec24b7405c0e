"""The expectation suite: per-kind results against DuckDB, and hand-made edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fleetlens import catalog
from fleetlens.plans import quality as Q

from tests.helpers import assert_same, rows_of, sql_rows

KINDS = ["row_count", "column_set", "not_null", "length", "regex", "type", "in_set", "between", "unique_share"]


@pytest.mark.parametrize("kind", KINDS)
def test_kind_matches_sql(spark, sf01, kind):
    assert_same(getattr(catalog, f"dq_{kind}")(spark, sf01), sf01, Q.rule_results_sql(kind))


def test_suite_and_summary(spark, sf01):
    suite = catalog.dq_suite(spark, sf01)
    assert suite.count() == 29
    assert_same(suite, sf01, Q.rule_results_sql())
    assert_same(catalog.dq_summary(spark, sf01), sf01, Q.SUITE_SUMMARY_SQL)


def test_suite_is_one_scan_and_one_of_the_unique_column(spark, sf01):
    from fleetlens.sources import tables

    df = Q.evaluate(Q.Table(tables.registrations(spark, sf01)), Q.load_rules(tables.quality_rules(spark, sf01)))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 2
    assert plan.count("ReadSchema: struct<dol_vehicle_id:bigint>") == 1


def _rule(**kw):
    base = dict(rule_id="r", kind="not_null", column_name="x")
    base.update(kw)
    return Q.Rule(**base)


def _one(spark, rows, ddl, rule):
    df = spark.createDataFrame(rows, ddl)
    return Q.evaluate(Q.Table(df), [rule]).first()


def test_not_null_mostly(spark):
    rows = [(1,)] * 99 + [(None,)]
    r = _one(spark, rows, "x int", _rule(mostly=0.99))
    assert (r.checked, r.unexpected, r.success) == (100, 1, True)
    r = _one(spark, [(1,)] * 98 + [(None,)] * 2, "x int", _rule(mostly=0.99))
    assert (r.unexpected, r.success) == (2, False)


def test_one_in_ten_passes_ninety_percent(spark):
    rows = [("ab",)] * 9 + [("abc",)]
    r = _one(spark, rows, "x string", _rule(kind="length", min_value=2, max_value=2, mostly=0.9))
    assert (r.checked, r.unexpected, r.observed, r.success) == (10, 1, 0.9, True)


@pytest.mark.parametrize("kind,extra", [
    ("length", dict(min_value=1.0)), ("regex", dict(pattern="x")),
    ("in_set", dict(allowed=("a",))), ("between", dict(min_value=0.0)),
])
def test_all_null_column_passes(spark, kind, extra):
    r = _one(spark, [(None,)] * 3, "x string" if kind != "between" else "x int", _rule(kind=kind, **extra))
    assert (r.checked, r.unexpected, r.observed, r.success) == (0, 0, None, True)


def test_regex_is_a_search(spark):
    r = _one(spark, [("POINT (-1 2)",)], "x string", _rule(kind="regex", pattern=r".(,|\().", mostly=0.99))
    assert r.success and r.unexpected == 0


def test_unique_share(spark):
    ids = [(i,) for i in range(999)] + [(0,)]
    r = _one(spark, ids, "x bigint", _rule(kind="unique_share", min_value=0.999, max_value=1.0))
    assert (r.checked, r.unexpected, r.success) == (1000, 1, True)
    ids = [(i,) for i in range(998)] + [(0,), (1,)]
    r = _one(spark, ids, "x bigint", _rule(kind="unique_share", min_value=0.999, max_value=1.0))
    assert (r.unexpected, r.success) == (2, False)


def test_missing_column_fails_alone(spark):
    df = spark.createDataFrame([(1, "a")], "x int, y string")
    rules = [_rule(rule_id="a", column_name="gone"), _rule(rule_id="b", column_name="x"),
             _rule(rule_id="c", kind="no_such_kind", column_name="x")]
    got = {r.rule_id: (r.checked, r.unexpected, r.success) for r in Q.evaluate(Q.Table(df), rules).collect()}
    assert got == {"a": (0, None, False), "b": (1, 0, True), "c": (0, None, False)}


def test_type_rule_on_typed_columns(spark):
    df = spark.createDataFrame([(1, "a", None)], "x bigint, y string, z int")
    rules = [_rule(rule_id="x", kind="type", column_name="x", allowed=("int64",)),
             _rule(rule_id="y", kind="type", column_name="y", allowed=("int64",)),
             _rule(rule_id="z", kind="type", column_name="z", allowed=("str",))]
    got = {r.rule_id: (r.checked, r.unexpected, r.success) for r in Q.evaluate(Q.Table(df), rules).collect()}
    assert got == {"x": (1, 0, True), "y": (1, 1, False), "z": (0, 0, True)}


def test_failing_rows(spark, sf01):
    out = catalog.dq_failing_rows(spark, sf01)
    assert out.where(F.size("failed_rules") == 0).count() == 0
    sample = out.select("failed_rules").collect()
    assert all(list(r[0]) == sorted(r[0]) for r in sample)
    # Every not-null failure of the suite shows up on its rows.
    suite = {r.rule_id: r.unexpected for r in catalog.dq_suite(spark, sf01).collect()}
    for rid in ["state_not_null", "model_not_null", "state_in_set", "model_year_range"]:
        n = out.where(F.array_contains("failed_rules", rid)).count()
        assert n == suite[rid], rid


def test_text_mode_rules(spark):
    df = spark.createDataFrame(
        [("06037000100", "2021"), ("5303300010", "2021.0"), (None, " 2019 ")], "census_tract string, model_year string"
    )
    table = Q.Table(df, typed=False)
    rules = [
        _rule(rule_id="tract_pattern", kind="regex", column_name="census_tract", pattern=r"^\d{11}$"),
        _rule(rule_id="tract_type", kind="type", column_name="census_tract", allowed=("int64",)),
        _rule(rule_id="year_range", kind="between", column_name="model_year", min_value=1997.0, max_value=2023.0),
    ]
    got = {r.rule_id: (r.checked, r.unexpected) for r in Q.evaluate(table, rules).collect()}
    # The leading-zero tract keeps its 11 digits as text; '2021.0' does not read as an integer.
    assert got == {"tract_pattern": (2, 1), "tract_type": (2, 0), "year_range": (3, 1)}


def test_text_mode_column_set_per_file(spark):
    headers = spark.createDataFrame(
        [("a", ["x", "y"]), ("b", ["y", "x"]), ("c", ["x", "z"]), ("d", ["x", "y", "y"])], "file_name string, headers array<string>"
    )
    table = Q.Table(spark.createDataFrame([("1",)], "x string"), typed=False, header_sets=headers)
    r = Q.evaluate(table, [_rule(rule_id="cols", kind="column_set", column_name=None, allowed=("x", "y"))]).first()
    assert (r.checked, r.unexpected, r.success) == (4, 2, False)


def test_quarantine_split_in_one_write(spark, sf01):
    import tempfile

    from fleetlens.sources import tables

    table = Q.Table(tables.registrations(spark, sf01))
    rules = Q.load_rules(tables.quality_rules(spark, sf01))
    paths = Q.write_quarantine(table, rules, tempfile.mkdtemp(prefix="quarantine-") + "/rows")
    bad, good = Q.read_quarantine(spark, paths, table.df.schema)
    assert bad.count() + good.count() == table.df.count()
    assert good.columns == table.df.columns
    want_bad, want_good = Q.split_failing(table, rules)
    assert bad.count() == want_bad.count() and good.exceptAll(want_good).count() == 0


def test_rule_text_with_quotes_and_backslashes(spark):
    rid = "odd 'id' \\d"
    r = _one(spark, [(1,), (None,)], "x int", _rule(rule_id=rid, column_name="x", mostly=0.5))
    assert (r.rule_id, r.checked, r.unexpected, r.success) == (rid, 2, 1, True)
