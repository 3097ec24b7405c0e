"""Expressions over the transaction stream: canonical types and UTC calendar fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlens import schema
from fleetlens.functions.parsing import strip_whitespace


def canonical_type(c: Column) -> Column:
    """The canonical spelling of a transaction type, matched after trimming white space and
    ignoring case; an unknown type keeps its trimmed text."""
    key = F.lower(strip_whitespace(c))
    out = None
    for name in schema.TRANSACTION_TYPES:
        out = (F.when if out is None else out.when)(key == F.lit(name.lower()), F.lit(name))
    return out.otherwise(strip_whitespace(c))


MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_month(ts: Column) -> Column:
    """First day of the UTC month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def utc_year(ts: Column) -> Column:
    return F.year(utc_date(ts))


def seconds_between(later: Column, earlier: Column) -> Column:
    """Seconds from ``earlier`` to ``later``, with microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
