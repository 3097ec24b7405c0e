"""What a vehicle's transactions say in order of time: where it was sold, when it was registered, and
whether its odometer was ever turned back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens import schema
from fleetlens.functions.activity import MICROS_PER_DAY, utc_date
from fleetlens.operators.intervals import daily_counts
from fleetlens.operators.sequences import BEFORE, FROM, UP_TO, with_latest, with_next, with_running
from fleetlens.plans.activity import _ACTIVITIES, _utc, dedup, of_types

VALID_DAYS = 400
#: A vehicle's rows are put in order within periods of this many days.
_PERIOD = 30


def _period(day: Column) -> Column:
    return F.floor(F.unix_date(day) / _PERIOD)


def sale_counties(activity: DataFrame, listings: DataFrame) -> DataFrame:
    """For each title sale, the registry extract that had last listed the vehicle by then, and the
    county it gave; both null without such an extract."""
    sales = of_types(activity, schema.TRANSFER_OF_TITLE, schema.ORIGINAL_TITLE).select(
        "activity_id", "dol_vehicle_id", "transaction_time", utc_date(F.col("transaction_time")).alias("extract_date")
    )
    listed = F.struct("extract_date", "listing_id", "county")
    found = with_latest(sales, listings, "dol_vehicle_id", "extract_date", listed, "listed", _period(F.col("extract_date")))
    return found.select("activity_id", "dol_vehicle_id", "transaction_time", "listed.extract_date", "listed.county")


def registered_vehicles_by_day(activity: DataFrame, valid_days: int = VALID_DAYS) -> DataFrame:
    """Vehicles with a valid registration per county and day, up to the last registration's date.

    A registration holds for ``valid_days`` days, or until the vehicle's next one takes its place: of
    overlapping ones only the latest counts, in its county."""
    registered = of_types(activity, schema.ORIGINAL_REGISTRATION, schema.REGISTRATION_RENEWAL).select(
        "dol_vehicle_id", "transaction_time", "activity_id", "county"
    )
    followed = with_next(registered, "dol_vehicle_id", "transaction_time", F.struct("transaction_time", "activity_id"))
    day = utc_date(F.col("transaction_time"))
    last = registered.agg(F.max(day).alias("d")).first()["d"]
    end = F.least(F.date_add(day, valid_days), utc_date(F.col("next.transaction_time")), F.date_add(F.lit(last).cast("date"), 1))
    return daily_counts(followed.select("county", day.alias("start"), end.alias("end")), "county", "start", "end", "day", "n_vehicles")


def _longest_rise(values: Column) -> Column:
    """Length of the longest subsequence that never falls. The array kept on the way holds, for each
    length, the smallest value that such a subsequence can end with."""

    def extended(ends: Column, value: Column) -> Column:
        lower = F.size(F.filter(ends, lambda end: end <= value))
        return F.concat(F.slice(ends, F.lit(1), lower), F.array(value), F.slice(ends, lower + 2, F.size(ends)))

    return F.size(F.aggregate(values, F.array().cast("array<int>"), extended))


def odometer_rollbacks(activity: DataFrame) -> DataFrame:
    """Vehicles whose readings fall over time: how many there are, and the fewest that must be wrong.

    Wherever no earlier reading is above any later one, the readings before and after can be judged
    apart. Only the stretches between such points are compared as a whole."""
    readings = dedup(activity.where("odometer is not null")).select("dol_vehicle_id", "transaction_time", "odometer", "activity_id")
    # Readings at the same instant never contradict each other: the lower one goes first.
    order = ["transaction_time", "odometer", "activity_id"]
    period = _period(utc_date(F.col("transaction_time")))
    bounds = {"highest": ("max", BEFORE, F.col("odometer")), "lowest": ("min", FROM, F.col("odometer"))}
    bounded = with_running(readings, "dol_vehicle_id", period, order, bounds)
    start = F.when(F.col("highest").isNull() | (F.col("highest") <= F.col("lowest")), F.struct(*order))
    stretches = with_running(bounded, "dol_vehicle_id", period, order, {"stretch": ("max", UP_TO, start)})
    each = stretches.groupBy("dol_vehicle_id", "stretch").agg(F.count("*").alias("n"), F.array_sort(F.collect_list(F.struct(*order))).alias("rows"))
    wrong = F.when(F.col("n") > 1, F.col("n") - _longest_rise(F.col("rows.odometer"))).otherwise(0)
    total = each.groupBy("dol_vehicle_id").agg(F.sum("n").alias("n_readings"), F.sum(wrong).alias("n_wrong"))
    return total.where("n_wrong > 0")


def ownership_duration_by_make(activity: DataFrame) -> DataFrame:
    """Share of new vehicles still with their first owner after each full year, per make.

    Vehicles not yet sold count for as long as they were followed (the Kaplan-Meier estimate)."""
    new = of_types(activity, schema.ORIGINAL_REGISTRATION).groupBy("dol_vehicle_id").agg(F.min(F.struct("transaction_time", "activity_id", "make")).alias("new"))
    starts = new.select("dol_vehicle_id", F.col("new.transaction_time").alias("start"), "new.make")
    transfers = of_types(activity, schema.TRANSFER_OF_TITLE).select("dol_vehicle_id", "transaction_time")
    sold = transfers.join(starts, "dol_vehicle_id").where("transaction_time > start").groupBy("dol_vehicle_id").agg(F.min("transaction_time").alias("sold"))
    latest = activity.agg(F.max(F.unix_micros("transaction_time"))).first()[0]
    held = F.coalesce(F.unix_micros("sold"), F.lit(latest).cast("long")) - F.unix_micros("start")
    days = F.floor(held / MICROS_PER_DAY).alias("days")
    by_days = starts.join(sold, "dol_vehicle_id", "left").groupBy("make", days).agg(F.count("*").alias("n"), F.count("sold").alias("n_sold"))
    longer = Window.partitionBy("make").orderBy(F.desc("days"))
    known = by_days.select(
        "make", "days", "n", (1 - F.col("n_sold") / F.sum("n").over(longer)).alias("kept"), F.floor(F.max("days").over(Window.partitionBy("make")) / 365).cast("int").alias("years")
    ).where("years > 0")
    end = 365 * F.col("year")
    return known.select("*", F.explode(F.sequence(F.lit(1), "years")).alias("year")).groupBy("make", "year").agg(
        F.sum(F.when(F.col("days") >= end, F.col("n"))).alias("n_followed"),
        F.coalesce(F.product(F.when(F.col("days") <= end, F.col("kept"))), F.lit(1.0)).alias("share_kept"),
    )


# DuckDB statements of the same results over the source tables.

SALE_COUNTIES_SQL = f"""
WITH a AS ({_ACTIVITIES}),
s AS (SELECT activity_id, dol_vehicle_id, {_utc("transaction_time")} AS transaction_time, d FROM a
      WHERE txn_type IN ('Transfer of Title', 'Original Title'))
SELECT s.activity_id, s.dol_vehicle_id, s.transaction_time, l.extract_date, l.county
FROM s LEFT JOIN registry_listings l ON l.dol_vehicle_id = s.dol_vehicle_id AND l.extract_date <= s.d
QUALIFY row_number() OVER (PARTITION BY s.activity_id ORDER BY l.extract_date DESC NULLS LAST, l.listing_id DESC) = 1
"""

REGISTERED_VEHICLES_BY_DAY_SQL = f"""
WITH a AS ({_ACTIVITIES}),
r AS (SELECT * FROM a WHERE txn_type IN ('Original Registration', 'Registration Renewal')),
days AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS day FROM r),
latest AS (SELECT day, r.dol_vehicle_id, arg_max(struct_pack(c := r.county), struct_pack(t := r.transaction_time, i := r.activity_id)).c AS county
           FROM days JOIN r ON r.d <= day AND r.d > day - 400 GROUP BY ALL)
SELECT county, day, CAST(count(*) AS BIGINT) AS n_vehicles FROM latest GROUP BY ALL
"""

OWNERSHIP_DURATION_BY_MAKE_SQL = f"""
WITH a AS ({_ACTIVITIES}),
new AS (SELECT DISTINCT ON (dol_vehicle_id) dol_vehicle_id, make, transaction_time AS t FROM a
        WHERE txn_type = 'Original Registration' ORDER BY dol_vehicle_id, transaction_time, activity_id),
v AS (SELECT new.make, min(a.transaction_time) AS sold,
             (epoch_us(coalesce(min(a.transaction_time), (SELECT max(transaction_time) FROM a))) - epoch_us(new.t)) // 86400000000 AS days
      FROM new LEFT JOIN a ON a.dol_vehicle_id = new.dol_vehicle_id AND a.txn_type = 'Transfer of Title' AND a.transaction_time > new.t
      GROUP BY new.dol_vehicle_id, new.make, new.t),
d AS (SELECT make, days, 1 - count(sold) / sum(count(*)) OVER (PARTITION BY make ORDER BY days DESC) AS kept FROM v GROUP BY make, days),
y AS (SELECT make, unnest(generate_series(1, max(days) // 365)) AS year FROM v GROUP BY make)
SELECT y.make, CAST(y.year AS INT) AS year,
       (SELECT count(*) FROM v WHERE v.make IS NOT DISTINCT FROM y.make AND v.days >= 365 * y.year) AS n_followed,
       (SELECT coalesce(product(kept), 1) FROM d WHERE d.make IS NOT DISTINCT FROM y.make AND d.days <= 365 * y.year) AS share_kept
FROM y
"""
