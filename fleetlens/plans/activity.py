"""Analyses of the title and registration transaction stream.

The stream repeats some deliveries (rows sharing an ``activity_id`` are identical), so every
analysis except the raw approximate counts starts from ``dedup``. Transaction types are
compared in their canonical spelling (trimmed, case-insensitive); dates and months are UTC.
Counting happens before any ordered step: daily and monthly counts are aggregated first and
only those small tables are windowed, and per-vehicle orderings use the bucketed scans of
``operators.sequences``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens import schema
from fleetlens.functions.activity import MICROS_PER_DAY, canonical_type, utc_date, utc_month, utc_year
from fleetlens.operators.sequences import sessions, with_previous

DAY_SECONDS = 86_400


def dedup(activity: DataFrame) -> DataFrame:
    """One row per activity_id. Copies are identical, so keeping any one is exact; the
    aggregation behind it combines copies on the map side before the shuffle."""
    return activity.dropDuplicates(["activity_id"])


def of_types(activity: DataFrame, *types: str) -> DataFrame:
    """Deduplicated activities of some types, the canonical type in ``txn_type``. Copies agree in
    their type, so only the wanted rows are shuffled to find them."""
    typed = activity.withColumn("txn_type", canonical_type(F.col("transaction_type")))
    return dedup(typed.where(F.col("txn_type").isin(list(types))))


def rolling_7day_registrations(activity: DataFrame) -> DataFrame:
    """Original registrations per county and day, with the trailing seven-day total."""
    daily = (
        of_types(activity, schema.ORIGINAL_REGISTRATION)
        .where(F.col("county").isNotNull())
        .groupBy("county", utc_date(F.col("transaction_time")).alias("activity_date"))
        .agg(F.count(F.lit(1)).alias("n_day"))
    )
    day = F.unix_date("activity_date")
    w = Window.partitionBy("county").orderBy(day).rangeBetween(-6, 0)
    return daily.withColumn("n_7d", F.sum("n_day").over(w))


def new_registrations_by_month(activity: DataFrame) -> DataFrame:
    return (
        of_types(activity, schema.ORIGINAL_REGISTRATION)
        .groupBy(utc_month(F.col("transaction_time")).alias("month"), "make")
        .agg(F.count(F.lit(1)).alias("n_registrations"))
    )


def cumulative_adoption_by_county(activity: DataFrame) -> DataFrame:
    monthly = (
        of_types(activity, schema.ORIGINAL_REGISTRATION)
        .where(F.col("county").isNotNull())
        .groupBy("county", utc_month(F.col("transaction_time")).alias("month"))
        .agg(F.count(F.lit(1)).alias("n_month"))
    )
    w = Window.partitionBy("county").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn("n_cumulative", F.sum("n_month").over(w))


def make_growth_yoy(activity: DataFrame) -> DataFrame:
    """New registrations per make and year against the calendar year before."""
    yearly = (
        of_types(activity, schema.ORIGINAL_REGISTRATION)
        .groupBy("make", utc_year(F.col("transaction_time")).alias("year"))
        .agg(F.count(F.lit(1)).alias("n_registrations"))
    )
    prev = yearly.select(
        F.col("make").alias("_make"),
        (F.col("year") + 1).alias("_year"),
        F.col("n_registrations").alias("n_previous"),
    )
    joined = yearly.join(
        prev, F.col("make").eqNullSafe(F.col("_make")) & (F.col("year") == F.col("_year")), "left"
    )
    growth = F.try_divide((F.col("n_registrations") - F.col("n_previous")).cast("double"), F.col("n_previous").cast("double"))
    return joined.select(
        "make", F.col("year").cast("int").alias("year"), "n_registrations", "n_previous", growth.alias("growth")
    )


def ownership_transfers_per_vehicle(activity: DataFrame) -> DataFrame:
    return (
        of_types(activity, schema.TRANSFER_OF_TITLE)
        .groupBy("dol_vehicle_id")
        .agg(
            F.count(F.lit(1)).alias("n_transfers"),
            F.min("transaction_time").alias("first_transfer"),
            F.max("transaction_time").alias("last_transfer"),
        )
    )


def vehicle_activity_sessions(activity: DataFrame, gap_days: int = 30) -> DataFrame:
    return sessions(dedup(activity), "dol_vehicle_id", "transaction_time", gap_days * DAY_SECONDS)


def registration_lapses(activity: DataFrame, min_gap_days: int = 400) -> DataFrame:
    """Consecutive registration transactions of a vehicle more than ``min_gap_days`` apart."""
    regs = of_types(activity, schema.ORIGINAL_REGISTRATION, schema.REGISTRATION_RENEWAL).select(
        "dol_vehicle_id", "transaction_time"
    )
    prev = with_previous(regs, "dol_vehicle_id", "transaction_time", "lapse_start")
    gap_us = F.unix_micros("transaction_time") - F.unix_micros("lapse_start")
    return prev.where(gap_us > F.lit(min_gap_days * MICROS_PER_DAY)).select(
        "dol_vehicle_id",
        "lapse_start",
        F.col("transaction_time").alias("lapse_end"),
        F.floor(gap_us / F.lit(MICROS_PER_DAY)).cast("long").alias("gap_days"),
    )


def orphan_activity(activity: DataFrame, registry: DataFrame) -> DataFrame:
    """Activities whose vehicle id does not occur in the registry extract."""
    known = registry.select("dol_vehicle_id").distinct()
    return dedup(activity.join(known, "dol_vehicle_id", "left_anti")).select(
        "activity_id", "dol_vehicle_id", "transaction_type", "transaction_time"
    )


def registration_lag_by_county(activity: DataFrame, listings: DataFrame) -> DataFrame:
    """Median days from a vehicle's first transaction to its first listing in a registry extract,
    by the county of that listing. Vehicles listed before their first transaction are left out."""
    started = activity.groupBy("dol_vehicle_id").agg(utc_date(F.min("transaction_time")).alias("start"))
    first = F.min(F.struct("extract_date", (-F.col("listing_id")).alias("newest"), "county")).alias("first")
    listed = listings.groupBy("dol_vehicle_id").agg(first).select("dol_vehicle_id", "first.extract_date", "first.county")
    lags = started.join(listed, "dol_vehicle_id").withColumn("lag", F.date_diff("extract_date", "start")).where("lag >= 0")
    median = F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY lag)").cast("int")
    return lags.groupBy("county").agg(F.count(F.lit(1)).alias("n_vehicles"), median.alias("median_days"))


def late_arrival_report(activity: DataFrame, late_after_days: int = 7) -> DataFrame:
    delay_us = F.unix_micros("received_at") - F.unix_micros("transaction_time")
    return (
        dedup(activity)
        .groupBy(utc_month(F.col("transaction_time")).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("n_activities"),
            F.count_if(F.col("received_at").isNull()).alias("n_unreceived"),
            F.count_if(delay_us > F.lit(late_after_days * MICROS_PER_DAY)).alias("n_late"),
            (F.max(delay_us) / F.lit(float(MICROS_PER_DAY))).alias("max_delay_days"),
        )
    )


def vehicle_latest_activity(activity: DataFrame) -> DataFrame:
    """Each vehicle's most recent activity (ties by the greater id) and its activity count.
    A max over a (time, id, type) struct is a plain aggregate, combined per task first."""
    latest = F.max(F.struct("transaction_time", "activity_id", "transaction_type"))
    return (
        dedup(activity)
        .groupBy("dol_vehicle_id")
        .agg(latest.alias("_l"), F.count(F.lit(1)).alias("n_activities"))
        .select(
            "dol_vehicle_id",
            F.col("_l.activity_id").alias("activity_id"),
            F.col("_l.transaction_type").alias("transaction_type"),
            F.col("_l.transaction_time").alias("transaction_time"),
            "n_activities",
        )
    )


def _sales(activity: DataFrame, *types: str) -> DataFrame:
    return of_types(activity.where(F.col("sale_price") > 0), *types)


def used_price_by_make_year(activity: DataFrame) -> DataFrame:
    """Exact median resale price of used vehicles: the smallest price with at least half of
    the group's prices at or below it."""
    sales = _sales(activity, schema.TRANSFER_OF_TITLE).where(F.col("new_or_used") == "Used")
    return sales.groupBy("make", "model_year").agg(
        F.count(F.lit(1)).alias("n_sales"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY sale_price)").cast("int").alias("median_price"),
        F.min("sale_price").alias("min_price"),
        F.max("sale_price").alias("max_price"),
    )


def approx_sale_price_quantiles(activity: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles and 90th percentile of title sale prices per make, from one
    mergeable sketch per group (rank error at most n / accuracy)."""
    sales = _sales(activity, schema.TRANSFER_OF_TITLE, schema.ORIGINAL_TITLE)
    q = F.percentile_approx("sale_price", [0.25, 0.5, 0.75, 0.9], accuracy)
    return (
        sales.groupBy("make")
        .agg(F.count(F.lit(1)).alias("n_sales"), q.alias("_q"))
        .select(
            "make",
            "n_sales",
            *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(["p25", "p50", "p75", "p90"])],
        )
    )


def approx_distinct_vehicles_by_county(activity: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct vehicles per county from a HyperLogLog++ sketch, over all delivered rows."""
    return activity.groupBy("county").agg(
        F.approx_count_distinct("dol_vehicle_id", rsd).cast("double").alias("n_vehicles_approx"),
        F.count(F.lit(1)).alias("n_rows"),
    )


# DuckDB statements of the same results over the source tables.

_CANONICAL_TYPE_SQL = (
    "CASE lower(trim(transaction_type)) "
    + " ".join(f"WHEN '{t.lower()}' THEN '{t}'" for t in schema.TRANSACTION_TYPES)
    + " ELSE trim(transaction_type) END"
)

_ACTIVITIES = f"""
SELECT *, {_CANONICAL_TYPE_SQL} AS txn_type,
       CAST(timezone('UTC', transaction_time) AS DATE) AS d,
       CAST(date_trunc('month', CAST(timezone('UTC', transaction_time) AS DATE)) AS DATE) AS m
FROM (SELECT DISTINCT ON (activity_id) * FROM registration_activity)
"""

def _utc(col: str) -> str:
    """A stored UTC timestamp as a plain (zone-less) timestamp."""
    return f"timezone('UTC', {col})"


_ACTIVITY_OUT = ", ".join(
    f"{_utc(c)} AS {c}" if c in ("transaction_time", "received_at") else c for c in schema.ACTIVITY_COLUMNS
)

ACTIVITY_DEDUP_SQL = f"SELECT {_ACTIVITY_OUT} FROM (SELECT DISTINCT ON (activity_id) * FROM registration_activity)"

ROLLING_7DAY_REGISTRATIONS_SQL = f"""
WITH a AS ({_ACTIVITIES}),
daily AS (SELECT county, d AS activity_date, count(*) AS n_day FROM a
          WHERE txn_type = 'Original Registration' AND county IS NOT NULL GROUP BY ALL)
SELECT county, activity_date, CAST(n_day AS BIGINT) AS n_day,
       CAST(sum(n_day) OVER (PARTITION BY county ORDER BY activity_date
            RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS BIGINT) AS n_7d
FROM daily
"""

NEW_REGISTRATIONS_BY_MONTH_SQL = f"""
WITH a AS ({_ACTIVITIES})
SELECT m AS month, make, CAST(count(*) AS BIGINT) AS n_registrations
FROM a WHERE txn_type = 'Original Registration' GROUP BY ALL
"""

CUMULATIVE_ADOPTION_BY_COUNTY_SQL = f"""
WITH a AS ({_ACTIVITIES}),
c AS (SELECT county, m AS month, count(*) AS n FROM a
      WHERE txn_type = 'Original Registration' AND county IS NOT NULL GROUP BY ALL)
SELECT county, month, CAST(n AS BIGINT) AS n_month,
       CAST(sum(n) OVER (PARTITION BY county ORDER BY month) AS BIGINT) AS n_cumulative
FROM c
"""

MAKE_GROWTH_YOY_SQL = f"""
WITH a AS ({_ACTIVITIES}),
y AS (SELECT make, CAST(year(d) AS INTEGER) AS year, count(*) AS n FROM a
      WHERE txn_type = 'Original Registration' GROUP BY ALL)
SELECT y.make, y.year, CAST(y.n AS BIGINT) AS n_registrations, CAST(p.n AS BIGINT) AS n_previous,
       CAST(y.n - p.n AS DOUBLE) / CAST(p.n AS DOUBLE) AS growth
FROM y LEFT JOIN y p ON y.make IS NOT DISTINCT FROM p.make AND p.year = y.year - 1
"""

OWNERSHIP_TRANSFERS_PER_VEHICLE_SQL = f"""
WITH a AS ({_ACTIVITIES})
SELECT dol_vehicle_id, CAST(count(*) AS BIGINT) AS n_transfers,
       {_utc("min(transaction_time)")} AS first_transfer, {_utc("max(transaction_time)")} AS last_transfer
FROM a WHERE txn_type = 'Transfer of Title' GROUP BY dol_vehicle_id
"""

VEHICLE_ACTIVITY_SESSIONS_SQL = f"""
WITH a AS ({_ACTIVITIES}),
p AS (SELECT dol_vehicle_id, transaction_time,
             lag(transaction_time) OVER (PARTITION BY dol_vehicle_id ORDER BY transaction_time) AS prev
      FROM a),
s AS (SELECT *, sum(CASE WHEN prev IS NULL
                          OR epoch_us(transaction_time) - epoch_us(prev) > 30 * 86400000000 THEN 1 ELSE 0 END)
                 OVER (PARTITION BY dol_vehicle_id ORDER BY transaction_time
                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
      FROM p)
SELECT dol_vehicle_id, {_utc("min(transaction_time)")} AS session_start, {_utc("max(transaction_time)")} AS session_end,
       CAST(count(*) AS BIGINT) AS n_activities
FROM s GROUP BY dol_vehicle_id, sid
"""

REGISTRATION_LAPSES_SQL = f"""
WITH a AS ({_ACTIVITIES}),
p AS (SELECT dol_vehicle_id, transaction_time,
             lag(transaction_time) OVER (PARTITION BY dol_vehicle_id ORDER BY transaction_time) AS prev
      FROM a WHERE txn_type IN ('Original Registration', 'Registration Renewal'))
SELECT dol_vehicle_id, {_utc("prev")} AS lapse_start, {_utc("transaction_time")} AS lapse_end,
       CAST(floor((epoch_us(transaction_time) - epoch_us(prev)) / 86400000000) AS BIGINT) AS gap_days
FROM p WHERE epoch_us(transaction_time) - epoch_us(prev) > 400 * 86400000000
"""

ORPHAN_ACTIVITY_SQL = f"""
SELECT DISTINCT ON (activity_id) activity_id, dol_vehicle_id, transaction_type, {_utc("transaction_time")} AS transaction_time
FROM registration_activity
WHERE dol_vehicle_id NOT IN (SELECT dol_vehicle_id FROM registrations WHERE dol_vehicle_id IS NOT NULL)
"""

LATE_ARRIVAL_REPORT_SQL = f"""
WITH a AS ({_ACTIVITIES})
SELECT m AS month, CAST(count(*) AS BIGINT) AS n_activities,
       CAST(count(*) FILTER (WHERE received_at IS NULL) AS BIGINT) AS n_unreceived,
       CAST(count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(transaction_time) > 7 * 86400000000) AS BIGINT) AS n_late,
       max(epoch_us(received_at) - epoch_us(transaction_time)) / 86400000000.0 AS max_delay_days
FROM a GROUP BY m
"""

VEHICLE_LATEST_ACTIVITY_SQL = f"""
WITH a AS ({_ACTIVITIES}),
r AS (SELECT *, row_number() OVER (PARTITION BY dol_vehicle_id ORDER BY transaction_time DESC, activity_id DESC) AS rn,
             count(*) OVER (PARTITION BY dol_vehicle_id) AS n
      FROM a)
SELECT dol_vehicle_id, activity_id, transaction_type, {_utc("transaction_time")} AS transaction_time, CAST(n AS BIGINT) AS n_activities
FROM r WHERE rn = 1
"""

USED_PRICE_BY_MAKE_YEAR_SQL = f"""
WITH a AS ({_ACTIVITIES}),
s AS (SELECT make, model_year, sale_price FROM a
      WHERE txn_type = 'Transfer of Title' AND new_or_used = 'Used' AND sale_price > 0),
r AS (SELECT *, row_number() OVER (PARTITION BY make, model_year ORDER BY sale_price) AS rn,
             count(*) OVER (PARTITION BY make, model_year) AS n FROM s)
SELECT make, model_year, CAST(max(n) AS BIGINT) AS n_sales,
       CAST(min(sale_price) FILTER (WHERE rn >= 0.5 * n) AS INTEGER) AS median_price,
       min(sale_price) AS min_price, max(sale_price) AS max_price
FROM r GROUP BY make, model_year
"""
