"""Column expressions for report labels and lenient parsing. All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlens import schema


def shorten(c: Column, width: int = 40, suffix: str = "...") -> Column:
    """The text itself when at most ``width`` characters, else its first ``width`` characters
    followed by ``suffix``."""
    return F.when(F.length(c) > width, F.concat(F.substring(c, 1, width), F.lit(suffix))).otherwise(c)


def lenient_number(c: Column) -> Column:
    """The value as a double, or null when it does not parse."""
    return c.cast("string").try_cast("double")


def integer_label(c: Column, missing: str | None = None) -> Column:
    """Integer text for a number given as number or text ('7.0' and 7 both give '7'); other
    text stays as it is; null becomes ``missing``."""
    text = c.cast("string")
    as_int = text.try_cast("double").try_cast("long").cast("string")
    label = F.coalesce(as_int, text)
    return F.coalesce(label, F.lit(missing)) if missing is not None else label


def is_eligible(label: Column) -> Column:
    """True when the clean-fuel label contains the eligible mark (case-sensitive); a null label
    is not eligible."""
    return F.coalesce(label.contains(schema.ELIGIBLE_MARK), F.lit(False))


def flag(cond: Column) -> Column:
    """1 when ``cond`` holds, 0 when it is false or null."""
    return F.when(cond, 1).otherwise(0)
