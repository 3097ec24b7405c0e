"""Forecasts of each county's monthly new registrations, and the months in which their level changed.

Several simple forecasts compete: last year's month, last year's mean, and that mean with the
season and the growth of all counties together. The one with the least squared error over the
latest known year is used. Only the small table of counts per county and month is modelled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens import schema
from fleetlens.functions.activity import utc_month
from fleetlens.operators.levels import with_levels
from fleetlens.plans.activity import of_types

RESULT = "county string, month date, kind string, actual long, forecast double"
METHODS = {
    "same_month": "last",
    "mean": "level",
    "seasonal": "level * season",
    "growing": "level * growth",
    "seasonal_growing": "level * season * growth",
}


def county_months(activity: DataFrame) -> DataFrame:
    """``county, at, n``: new registrations per county and month, ``at`` being months since the year 0."""
    month = utc_month(F.col("transaction_time"))
    new = of_types(activity, schema.ORIGINAL_REGISTRATION).where("county is not null and transaction_time is not null")
    return new.groupBy("county", (F.year(month) * 12 + F.month(month) - 1).alias("at")).agg(F.count("*").alias("n"))


def first_day(at: str) -> Column:
    """The first day of a month given as months since the year 0."""
    return F.expr(f"make_date(cast(floor(({at}) / 12) as int), cast(({at}) % 12 + 1 as int), 1)")


def adoption_breaks(activity: DataFrame, shortest: int = 6, weight: float = 4.0) -> DataFrame:
    """The levels that each county's monthly new registrations kept to, from the first month with any in
    some county to the last. A level lasts ``shortest`` months or more; a higher ``weight`` gives fewer."""
    counts = county_months(activity)
    first, last = counts.agg(F.min("at"), F.max("at")).first()
    if first is None:
        return activity.sparkSession.createDataFrame([], "county string, first_month date, last_month date, mean_registrations double")
    series = counts.groupBy("county").agg(F.map_from_entries(F.collect_list(F.struct("at", "n"))).alias("n"))
    values = F.expr(f"transform(sequence({first}, {last}), at -> cast(coalesce(n[at], 0) as double))")
    levels = with_levels(series.select("county", values.alias("monthly")), "monthly", last - first + 1, shortest, weight)
    return levels.select(
        "county", first_day(f"first + {first}").alias("first_month"), first_day(f"last + {first}").alias("last_month"), F.col("mean").alias("mean_registrations")
    )


def _target(totals: dict[int, int], known: int, ahead: int) -> str:
    """SQL struct of a month to forecast from the months up to ``known``: season and growth come
    from the counts of all counties."""
    year = sum(totals.get(known - i, 0) for i in range(12))
    before = sum(totals.get(known - 12 - i, 0) for i in range(12))
    season = 12 * totals.get(known + ahead - 12, 0) / year if year else 1.0
    growth = min(max(year / before, 0.5), 2.0) if before else 1.0
    return f"named_struct('known', {known}, 'at', {known + ahead}, 'season', {season!r}D, 'growth', {growth!r}D)"


def adoption_forecast(activity: DataFrame) -> DataFrame:
    """For each county the latest 12 months (``test``, forecast from the months before them) and the
    next 12 (``future``, ``actual`` null). No new registrations give no rows."""
    counts = county_months(activity)
    series = counts.groupBy("county").agg(F.map_from_entries(F.collect_list(F.struct("at", "n"))).alias("n"))
    totals = {r["at"]: r["n"] for r in counts.groupBy("at").agg(F.sum("n").alias("n")).collect()}  # a row per month
    if not totals:
        return activity.sparkSession.createDataFrame([], RESULT)
    latest = max(totals)
    targets = [_target(totals, known, ahead) for known in (latest - 24, latest - 12, latest) for ahead in range(1, 13)]
    forecasts = (
        series.select("county", "n", F.expr(f"inline(array({', '.join(targets)}))"))
        .withColumn("last", F.expr("coalesce(n[at - 12], 0)"))
        .withColumn("level", F.expr("aggregate(sequence(known - 11, known), 0L, (s, m) -> s + coalesce(n[m], 0L)) / 12"))
        .withColumn("actual", F.when(F.col("at") <= latest, F.expr("coalesce(n[at], 0L)")))
        .select("county", "known", "at", "actual", *(F.expr(sql).cast("double").alias(name) for name, sql in METHODS.items()))
    )
    errors = {
        r["known"]: r
        for r in forecasts.where(F.col("known") < latest).groupBy("known").agg(*(F.sum((F.col(m) - F.col("actual")) ** 2).alias(m) for m in METHODS)).collect()
    }
    # The year before the forecast one decides on the method.
    best = {known: min(METHODS, key=lambda m: errors[known - 12][m]) for known in (latest - 12, latest)}
    return forecasts.where(F.col("known") >= latest - 12).select(
        "county",
        first_day("at").alias("month"),
        F.when(F.col("known") == latest, "future").otherwise("test").alias("kind"),
        "actual",
        F.when(F.col("known") == latest, F.col(best[latest])).otherwise(F.col(best[latest - 12])).alias("forecast"),
    )
