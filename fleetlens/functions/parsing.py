"""Strict parsing of delivered text into typed values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

INTEGER_TEXT = r"^-?[0-9]+$"


def parse_integer(text: Column, dtype: T.DataType) -> Column:
    """Strict integer parse of text: surrounding spaces removed, then an optional minus and
    digits only; anything else ('2021.0', 'n/a', '98012-1234'), or an overflow, gives null."""
    t = F.trim(text)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast(dtype))


# ASCII white space: space, tab, line feed, carriage return, form feed, vertical tab.
WHITESPACE = " \t\n\r\f\v"


def strip_whitespace(text: Column) -> Column:
    """Text without surrounding white space."""
    return F.btrim(text, F.lit(WHITESPACE))
