"""Splitting a series into levels: stretches over which its values keep to one mean."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The best split of every beginning of the series, from the best splits of shorter ones. ``starts`` holds where
#: its levels begin; each level costs the squared differences from its mean, and ``price``.
_BEST_SPLITS = """
aggregate(
  sequence({shortest}, {length}),
  array(named_struct('end', 0, 'cost', 0D, 'starts', cast(array() as array<int>))),
  (splits, at) -> concat(splits, array(aggregate(
    transform(
      filter(splits, s -> at - s.end >= {shortest}),
      s -> named_struct(
        'end', at,
        'cost', s.cost + price + squares[at] - squares[s.end] - pow(sums[at] - sums[s.end], 2) / (at - s.end),
        'starts', concat(s.starts, array(s.end)))),
    cast(null as struct<end: int, cost: double, starts: array<int>>),
    (best, s) -> if(
      best is null or s.cost < best.cost - 1e-6
        or (s.cost <= best.cost + 1e-6 and struct(size(s.starts), s.starts) < struct(size(best.starts), best.starts)),
      s, best)))))
"""


def with_levels(series: DataFrame, values: str, length: int, shortest: int, weight: float) -> DataFrame:
    """One row per level of each series: its other columns, ``first`` and ``last`` place (from 0) and ``mean``.

    ``values`` is an array of ``length`` doubles. The split has the least sum of squared differences from the levels'
    means, plus ``weight * v * ln(length)`` for each break, ``v`` being half the mean squared step between
    successive values. Levels have at least ``shortest`` values unless there is only one. Of equally good splits the
    one with fewer levels wins, then the one that breaks earlier."""
    others = [c for c in series.columns if c != values]
    running = "aggregate({0}, array(0D), (s, v) -> concat(s, array(element_at(s, -1) + {1})))"
    steps = f"aggregate(sequence(1, {length - 1}), 0D, (s, i) -> s + pow({values}[i] - {values}[i - 1], 2)) / {2 * (length - 1)}" if length > 1 else "0D"
    summed = series.select(
        *others,
        F.expr(running.format(values, "v")).alias("sums"),
        F.expr(running.format(values, "v * v")).alias("squares"),
        F.expr(f"{weight}D * {steps} * ln({length})").alias("price"),
    )
    best = F.expr(f"element_at({_BEST_SPLITS.format(shortest=min(shortest, length), length=length)}, -1).starts")
    split = summed.select(*others, "sums", best.alias("starts"))
    level = f"transform(starts, (s, i) -> named_struct('first', s, 'next', coalesce(get(starts, i + 1), {length})))"
    return split.select(*others, "sums", F.expr(f"inline({level})")).select(
        *others, "first", (F.col("next") - 1).alias("last"), F.expr("(sums[next] - sums[first]) / (next - first)").alias("mean")
    )
