"""Column expressions on hand-made values, odd ones included."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from fleetlens.functions.activity import canonical_type, utc_date, utc_month
from fleetlens.functions.labels import flag, integer_label, is_eligible, lenient_number, shorten
from fleetlens.functions.parsing import parse_integer, strip_whitespace


def _eval(spark, expr, values, ddl="v string"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_shorten(spark):
    got = _eval(spark, lambda c: shorten(c, 5), ["abc", "abcde", "abcdef", None])
    assert got == ["abc", "abcde", "abcde...", None]


def test_integer_label_and_lenient_number(spark):
    assert _eval(spark, lambda c: integer_label(c, "none"), ["7.0", "12", "x", None]) == ["7", "12", "x", "none"]
    assert _eval(spark, lenient_number, ["7.5", "n/a", None]) == [7.5, None, None]


def test_eligibility_and_flag(spark):
    labels = ["Clean Alternative Fuel Vehicle Eligible", "Not eligible due to low battery range",
              "Eligibility unknown as battery range has not been researched", None]
    assert _eval(spark, is_eligible, labels) == [True, False, False, False]
    assert _eval(spark, lambda c: flag(c == "a"), ["a", "b", None]) == [1, 0, 0]


def test_parse_integer(spark):
    got = _eval(spark, lambda c: parse_integer(c, "int"), [" 42 ", "-7", "2021.0", "n/a", "98012-1234", "99999999999", None])
    assert got == [42, -7, None, None, None, None, None]


def test_canonical_type(spark):
    got = _eval(spark, canonical_type, ["original registration", "Original Registration ", "\tTransfer of Title", "Other ", None])
    assert got == ["Original Registration", "Original Registration", "Transfer of Title", "Other", None]


def test_utc_calendar(spark):
    ts = [datetime(2021, 12, 31, 23, 59, 59, tzinfo=timezone.utc), datetime(2022, 1, 1, 0, 0, tzinfo=timezone.utc)]
    got = _eval(spark, utc_date, ts, "v timestamp")
    assert [d.isoformat() for d in got] == ["2021-12-31", "2022-01-01"]
    assert [d.isoformat() for d in _eval(spark, utc_month, ts, "v timestamp")] == ["2021-12-01", "2022-01-01"]


def test_strip_whitespace(spark):
    assert _eval(spark, strip_whitespace, [" a b\t\n", "x"]) == ["a b", "x"]
