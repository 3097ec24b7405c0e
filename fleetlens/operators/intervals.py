"""Counting what is in force on each day from periods of validity, without a row per day and item."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def daily_counts(periods: DataFrame, group: str, start: str, end: str, day: str = "day", out: str = "n") -> DataFrame:
    """How many ``periods`` cover each day, per value of ``group`` (null is one).

    A period runs from the date ``start`` up to, not including, ``end``; empty ones don't count. Starts
    and ends are counted per day first, and their running balance is spread over the days up to the next
    change. Returns ``group, day, out`` for days with at least one period."""
    real = periods.where(F.col(start) < F.col(end))
    changes = real.select(group, F.explode(F.array(F.struct(F.col(start).alias(day), F.lit(1).alias("step")), F.struct(F.col(end).alias(day), F.lit(-1).alias("step")))).alias("c"))
    balance = changes.groupBy(group, f"c.{day}").agg(F.sum("c.step").alias("step"))
    order = Window.partitionBy(group).orderBy(day)
    levels = balance.select(
        group,
        F.sum("step").over(order.rowsBetween(Window.unboundedPreceding, 0)).alias(out),
        F.col(day).alias("_from"),
        F.lead(day).over(order).alias("_to"),
    ).where(F.col(out) > 0)
    return levels.select(group, F.explode(F.sequence("_from", F.date_sub("_to", 1))).alias(day), out)
