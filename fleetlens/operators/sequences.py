"""Ordered scans per key (previous event, sessions) that stay balanced when one key is hot.

A plain ``lag`` over ``Window.partitionBy(key)`` sends every row of a key to one task, so a key
holding a third of the rows would serialise a third of the job. Here rows are windowed per
(key, time bucket) instead, and the one value that crosses a bucket boundary (the last time of
the nearest earlier non-empty bucket) comes from a per-bucket summary with at most one row per
(key, bucket). The summary is windowed per key, but a key has at most (time span / bucket
width) buckets, which is small however many rows it holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
DEFAULT_BUCKET_SECONDS = 30 * 86_400


def _bucket(ts: str, bucket_seconds: int) -> Column:
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(bucket_seconds * MICROS_PER_SECOND)).cast("long")


def _windowed(df: DataFrame, key: str, ts: str, bucket_seconds: int) -> DataFrame:
    """Rows with their bucket, the previous time inside the bucket and whether they are the
    bucket's last row. Everything later derives from this one (key, bucket) shuffle."""
    b = "_bucket"
    w = Window.partitionBy(key, b).orderBy(ts)
    return (
        df.withColumn(b, _bucket(ts, bucket_seconds))
        .withColumn("_prev_in", F.lag(ts).over(w))
        .withColumn("_is_last", F.lead(ts).over(w).isNull())
    )


def _carry_previous(inside: DataFrame, key: str, ts: str, out: str) -> DataFrame:
    b = "_bucket"
    last = inside.where(F.col("_is_last")).select(key, b, F.col(ts).alias("_last"))
    carried = last.select(
        key, b, F.lag("_last").over(Window.partitionBy(key).orderBy(b)).alias("_prev_bucket")
    )
    joined = inside.join(carried, [key, b], "inner")
    return joined.withColumn(out, F.coalesce("_prev_in", "_prev_bucket")).drop("_prev_in", "_prev_bucket", "_is_last")


def with_previous(
    df: DataFrame, key: str, ts: str, out: str = "previous_time", bucket_seconds: int = DEFAULT_BUCKET_SECONDS
) -> DataFrame:
    """``df`` with ``out``: the ``ts`` of the row before each row in the key's time order
    (null for the key's first row). Rows with equal times follow each other in any order,
    which leaves the value itself the same. The bucket summary (one row per key and bucket:
    its last time) comes from the windowed rows themselves, so the input is shuffled once."""
    return _carry_previous(_windowed(df, key, ts, bucket_seconds), key, ts, out).drop("_bucket")


def sessions(
    df: DataFrame, key: str, ts: str, gap_seconds: int, bucket_seconds: int = DEFAULT_BUCKET_SECONDS
) -> DataFrame:
    """Split each key's events into sessions: maximal runs in which every event is at most
    ``gap_seconds`` after the one before. One row per session: ``key, session_start,
    session_end, n_activities``."""
    b = "_bucket"
    prev = _carry_previous(_windowed(df.select(key, ts), key, ts, bucket_seconds), key, ts, "_prev")
    gap = F.unix_micros(F.col(ts)) - F.unix_micros(F.col("_prev"))
    starts = prev.withColumn(
        "_start", F.when(F.col("_prev").isNull() | (gap > F.lit(gap_seconds * MICROS_PER_SECOND)), F.col(ts))
    )
    # A RANGE frame: rows with equal times see the same frame, whatever their order.
    upto = Window.partitionBy(key, b).orderBy(ts).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    starts = starts.withColumn("_start_in", F.max("_start").over(upto))
    latest = starts.groupBy(key, b).agg(F.max("_start").alias("_bucket_start"))
    before = Window.partitionBy(key).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    carried = latest.select(key, b, F.max("_bucket_start").over(before).alias("_start_before"))
    labelled = starts.join(carried, [key, b], "inner").withColumn(
        "session_start", F.coalesce("_start_in", "_start_before")
    )
    return labelled.groupBy(key, "session_start").agg(
        F.max(ts).alias("session_end"), F.count(F.lit(1)).alias("n_activities")
    )


def with_next(
    df: DataFrame, key: str, ts: str, entry: Column, out: str = "next", bucket_seconds: int = DEFAULT_BUCKET_SECONDS
) -> DataFrame:
    """``df`` with ``out``: the ``entry`` of the row after each row of the key (null for the last).

    ``entry`` is a struct that begins with ``ts`` and puts the key's rows in order."""
    b = "_bucket"
    inside = df.withColumn(b, _bucket(ts, bucket_seconds)).withColumn("_entry", entry)
    inside = inside.withColumn("_next_in", F.lead("_entry").over(Window.partitionBy(key, b).orderBy("_entry")))
    first = inside.groupBy(key, b).agg(F.min("_entry").alias("_first"))
    after = first.select(key, b, F.lead("_first").over(Window.partitionBy(key).orderBy(b)).alias("_next_bucket"))
    joined = inside.join(after, [key, b], "inner")
    return joined.withColumn(out, F.coalesce("_next_in", "_next_bucket")).drop(b, "_entry", "_next_in", "_next_bucket")


#: Frames of ``with_running``: the rows of a key that a value is taken over, seen from each row.
BEFORE, UP_TO, FROM = "before", "up to", "from"


def with_running(
    df: DataFrame, key: str, bucket: Column, order: list[str], values: dict[str, tuple[str, str, Column]]
) -> DataFrame:
    """``df`` with running maxima or minima over each key's rows in ``order``.

    ``values`` names each new column and gives ``"max"`` or ``"min"``, a frame (all rows ``BEFORE`` a row,
    ``UP_TO`` and including it, or ``FROM`` it on) and the value; nulls are skipped. ``bucket`` is a number
    that never falls along the order: rows are windowed per key and bucket, and only the buckets' own maxima and
    minima are windowed per key, so a key with very many rows is split like any other. These come from the
    windowed rows themselves, so if ``order`` and the values name all columns, the input is shuffled once."""
    b = "_bucket"
    pick = {"max": (F.max, F.greatest), "min": (F.min, F.least)}
    rows = Window.partitionBy(key, b).orderBy(*order)
    buckets = Window.partitionBy(key).orderBy(b)
    frames = {
        BEFORE: (rows.rowsBetween(Window.unboundedPreceding, -1), buckets.rowsBetween(Window.unboundedPreceding, -1)),
        UP_TO: (rows.rowsBetween(Window.unboundedPreceding, 0), buckets.rowsBetween(Window.unboundedPreceding, -1)),
        FROM: (rows.rowsBetween(0, Window.unboundedFollowing), buckets.rowsBetween(1, Window.unboundedFollowing)),
    }
    whole = rows.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    inside = df.withColumn(b, bucket).withColumns({f"_of_{name}": value for name, (_, _, value) in values.items()})
    running = {name: pick[how][0](f"_of_{name}").over(frames[frame][0]) for name, (how, frame, _) in values.items()}
    totals = {f"_all_{name}": pick[how][0](f"_of_{name}").over(whole) for name, (how, _, _) in values.items()}
    windowed = inside.withColumns(running | totals | {"_number": F.row_number().over(rows)})
    summary = windowed.where("_number = 1")
    carried = summary.select(key, b, *(pick[how][0](f"_all_{name}").over(frames[frame][1]).alias(f"_carried_{name}") for name, (how, frame, _) in values.items()))
    joined = windowed.join(carried, [key, b])
    out = joined.withColumns({name: pick[how][1](F.col(name), F.col(f"_carried_{name}")) for name, (how, _, _) in values.items()})
    return out.drop(b, "_number", *(f"{prefix}{name}" for name in values for prefix in ("_of_", "_all_", "_carried_")))


def with_latest(
    df: DataFrame, earlier: DataFrame, key: str, on: str, match: Column, out: str, bucket: Column
) -> DataFrame:
    """As-of join: ``df`` with ``out``, the greatest ``match`` of the key's rows in ``earlier`` whose ``on``
    isn't after the row's own; null if there is none.

    Both tables have ``key`` and ``on``. ``match`` is a struct over ``earlier`` that begins with ``on``; what follows
    decides between rows with equal ones. ``bucket`` is a number that grows with ``on``. The columns of ``df``
    must be of types that can be sorted."""
    matches = earlier.select(key, on, match.alias("_match")).groupBy(key, on).agg(F.max("_match").alias("_match"))
    asking = df.select(key, on, F.struct(*df.columns).alias("_row"))
    both = asking.unionByName(matches, allowMissingColumns=True)
    # Nulls sort first: a match goes before the rows with the same ``on``.
    found = with_running(both, key, bucket, [on, "_row"], {out: ("max", UP_TO, F.col("_match"))})
    return found.where("_row is not null").select("_row.*", out)
