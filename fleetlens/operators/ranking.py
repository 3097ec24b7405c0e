"""Top-k, top groups and per-group top-n.

Every ordering that picks rows breaks ties explicitly, so results do not depend on input order.
Ascending keys put nulls last unless stated otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def asc_last(*cols: str) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in cols]


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """The first ``k`` rows by ``order``. Planned as TakeOrderedAndProject: each partition keeps
    its own k best rows and only those reach the final merge."""
    return df.orderBy(*order).limit(k)


def top_groups(
    df: DataFrame, key: str, n: int, measure: str = "n_vehicles", drop_null: bool = False
) -> DataFrame:
    """The ``n`` values of ``key`` with the largest summed ``measure`` (ties by key ascending,
    null last), as a table of at most ``n`` rows: ``key``, ``measure``."""
    src = df.where(F.col(key).isNotNull()) if drop_null else df
    totals = src.groupBy(key).agg(F.sum(measure).alias(measure))
    return top_k(totals, n, [F.col(measure).desc(), F.col(key).asc_nulls_last()])


def keep_groups(df: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` is among ``groups[key]``; a null key matches a null group.

    ``groups`` comes from ``top_k`` and has at most k rows, a size bound known when the plan
    is built, so it is broadcast and ``df`` is never shuffled for this filter.
    """
    g = F.broadcast(groups.select(F.col(key).alias("_g")))
    return df.join(g, F.col(key).eqNullSafe(F.col("_g")), "left_semi")


def top_n_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    n: int,
    rank_col: str | None = None,
    dense: bool = False,
) -> DataFrame:
    """At most ``n`` rows per group by ``order`` (``row_number``), or with ``dense`` every row
    whose dense rank is at most ``n`` (ties kept). Spark plans the rank filter as a
    WindowGroupLimit, which trims each group before and after the shuffle."""
    w = Window.partitionBy(*group).orderBy(*order)
    fn = F.dense_rank() if dense else F.row_number()
    name = rank_col or "_rank"
    out = df.withColumn(name, fn.over(w)).where(F.col(name) <= n)
    return out if rank_col else out.drop(name)


def exclude_pairs(df: DataFrame, cols: Sequence[str], pairs: Sequence[Sequence]) -> DataFrame:
    """Drop rows equal to one of ``pairs`` on ``cols``; rows with a null in ``cols`` stay."""
    if not pairs:
        return df
    hit = None
    for values in pairs:
        cond = None
        for c, v in zip(cols, values):
            term = F.col(c).eqNullSafe(F.lit(v))
            cond = term if cond is None else cond & term
        hit = cond if hit is None else hit | cond
    return df.where(~hit)


def share(part: Column, whole: Column) -> Column:
    """``part / whole`` as a double, null when ``whole`` is 0 or null."""
    return F.try_divide(part.cast("double"), whole.cast("double"))


def heavy_hitters(df: DataFrame, column: str, support: float, tolerance: float) -> DataFrame:
    """``column, n_approx``: the values that make up at least ``support`` of the non-null values,
    and none below ``support - tolerance``, in one pass with counts within ``tolerance / 2``.

    The sketch's error is at most 3.5 / (4/3 of the tracked items) of all values."""
    tracked = int(16 / tolerance)
    wanted = int(1 / (support - tolerance)) + 1
    found = df.agg(
        F.expr(f"approx_top_k(`{column}`, {wanted}, {tracked})").alias("top"), F.count(column).alias("total")
    )
    listed = found.select("total", F.inline("top"))
    return listed.where((F.col("count") >= (support - tolerance / 2) * F.col("total")) & F.col("item").isNotNull()).select(
        F.col("item").alias(column), F.col("count").cast("double").alias("n_approx")
    )
