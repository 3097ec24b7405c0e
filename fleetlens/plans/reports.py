"""Report tables: rankings, cuts and labels of the analysis results, the tables behind the
charts of the reporting job.

Each report is a ``DataFrame -> DataFrame`` function over one stored analysis result, so it can
run live after the analyses or later from the stored tables. Rankings break ties by their key
columns ascending, nulls last (dense ranks keep ties by design).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens import schema
from fleetlens.functions.labels import integer_label, lenient_number, shorten
from fleetlens.operators.ranking import (
    exclude_pairs,
    keep_groups,
    top_groups,
    top_k,
    top_n_per_group,
)

# A make and model year whose mean price is a known outlier of the published data.
PRICE_OUTLIERS = [("FISKER", 2012)]


def state_totals(make_counts: DataFrame) -> DataFrame:
    """Vehicles per non-null state over supported years, from the state/year/make counts."""
    return (
        make_counts.where(F.col("state").isNotNull())
        .groupBy("state")
        .agg(F.sum("n_vehicles").alias("n_vehicles"))
    )


def leading_makes(make_counts: DataFrame, states: int = 3, ranks: int = 5) -> DataFrame:
    """In the largest non-null states, the makes with dense rank <= ``ranks`` per state and
    year (equal counts share a rank, so a year can hold more than ``ranks`` rows)."""
    top = top_groups(make_counts, "state", states, drop_null=True)
    rows = keep_groups(make_counts, top, "state")
    return top_n_per_group(
        rows, ["state", "model_year"], [F.desc("n_vehicles")], ranks, rank_col="rank", dense=True
    ).select("state", "model_year", "make", "n_vehicles", F.col("rank").cast("int"))


def top_counties(county_counts: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` counties with most vehicles; a null county can qualify."""
    return top_k(county_counts, n, [F.desc("n_vehicles"), F.col("county").asc_nulls_last()])


def priciest_make_trends(
    prices: DataFrame, n: int = 10, exclude: Sequence[tuple] = tuple(PRICE_OUTLIERS)
) -> DataFrame:
    """Yearly mean prices of the ``n`` makes with the highest unweighted mean of yearly means.

    The excluded (make, year) rows are removed first; rows with a null make or year stay. The
    score is rounded to 6 places so that summation order cannot reorder near-equal makes."""
    kept = exclude_pairs(prices, ["make", "model_year"], list(exclude))
    scores = (
        kept.where(F.col("make").isNotNull())
        .groupBy("make")
        .agg(F.round(F.avg("avg_price"), 6).alias("score"))
    )
    top = top_k(scores, n, [F.desc("score"), F.col("make").asc()])
    return keep_groups(kept, top, "make").select("model_year", "make", "avg_price")


def top_models_per_utility(
    model_counts: DataFrame, utilities: int = 5, n: int = 5, width: int = 40
) -> DataFrame:
    """For the largest non-null utilities, their ``n`` largest make/model/type rows (not
    re-summed by model), with the utility text shortened to ``width`` characters."""
    top = top_groups(model_counts, "electric_utility", utilities, drop_null=True)
    rows = keep_groups(model_counts, top, "electric_utility")
    order = [F.desc("n_vehicles")] + [F.col(c).asc_nulls_last() for c in ("make", "model", "ev_type")]
    return top_n_per_group(rows, ["electric_utility"], order, n).select(
        "electric_utility",
        shorten(F.col("electric_utility"), width).alias("utility_short"),
        "make",
        "model",
        "ev_type",
        "n_vehicles",
    )


def top_models_per_type(model_counts: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most common models per non-null type, summed across makes and utilities."""
    sums = (
        model_counts.where(F.col("ev_type").isNotNull() & F.col("model").isNotNull())
        .groupBy("ev_type", "model")
        .agg(F.sum("n_vehicles").alias("n_vehicles"))
    )
    return top_n_per_group(sums, ["ev_type"], [F.desc("n_vehicles"), F.col("model").asc()], n)


def labelled_districts(
    district_counts: DataFrame, missing: str = schema.OUTSIDE_DISTRICTS_LABEL
) -> DataFrame:
    """Districts as integer text labels in numeric order, the null group labelled ``missing``
    and placed last. The input has one row per district value, a small table."""
    d = F.col("legislative_district")
    order = Window.orderBy(lenient_number(d).asc_nulls_last(), d.cast("string").asc_nulls_last())
    return district_counts.select(
        F.row_number().over(order).cast("int").alias("position"),
        integer_label(d, missing).alias("district_label"),
        "n_vehicles",
    )


def top_range_makes(recent_range: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` makes with the highest recent mean range; null means rank last."""
    return top_k(
        recent_range, n, [F.col("avg_range").desc_nulls_last(), F.col("make").asc_nulls_last()]
    )


def eligible_share_trend(
    shares: DataFrame, min_rows: int = 500, years: tuple[int, int] = (2011, 2023)
) -> DataFrame:
    """Eligible-share rows with at least ``min_rows`` vehicles inside the charted years."""
    lo, hi = years
    return shares.where((F.col("n_vehicles") >= min_rows) & F.col("model_year").between(lo, hi))


# DuckDB statements of the same results over the source tables.

_SUPPORTED = """
SELECT * FROM registrations
WHERE model_year IN (SELECT model_year FROM registrations WHERE model_year IS NOT NULL
                     GROUP BY model_year HAVING count(*) >= 500)
"""

STATE_TOTALS_SQL = f"""
WITH s AS ({_SUPPORTED})
SELECT state, CAST(count(*) AS BIGINT) AS n_vehicles FROM s WHERE state IS NOT NULL GROUP BY state
"""

LEADING_MAKES_SQL = f"""
WITH s AS ({_SUPPORTED}),
c AS (SELECT state, model_year, make, count(*) AS n FROM s GROUP BY ALL),
top AS (SELECT state FROM s WHERE state IS NOT NULL GROUP BY state
        ORDER BY count(*) DESC, state ASC LIMIT 3),
r AS (SELECT c.*, dense_rank() OVER (PARTITION BY state, model_year ORDER BY n DESC) AS rk
      FROM c WHERE state IN (SELECT state FROM top))
SELECT state, model_year, make, CAST(n AS BIGINT) AS n_vehicles, CAST(rk AS INTEGER) AS rank
FROM r WHERE rk <= 5
"""

TOP_COUNTIES_SQL = """
SELECT county, CAST(count(*) AS BIGINT) AS n_vehicles FROM registrations GROUP BY county
ORDER BY n_vehicles DESC, county ASC NULLS LAST LIMIT 20
"""

PRICIEST_MAKE_TRENDS_SQL = f"""
WITH s AS ({_SUPPORTED}),
p AS (SELECT model_year, make, CAST(avg(base_msrp) AS DOUBLE) AS avg_price
      FROM s WHERE base_msrp IS NOT NULL GROUP BY model_year, make),
k AS (SELECT * FROM p WHERE NOT (make IS NOT DISTINCT FROM 'FISKER'
                                 AND model_year IS NOT DISTINCT FROM 2012)),
top AS (SELECT make FROM k WHERE make IS NOT NULL GROUP BY make
        ORDER BY round(avg(avg_price), 6) DESC, make ASC LIMIT 10)
SELECT model_year, make, avg_price FROM k WHERE make IN (SELECT make FROM top)
"""

TOP_MODELS_PER_UTILITY_SQL = """
WITH q AS (SELECT make, model, electric_utility, ev_type, count(*) AS n
           FROM registrations GROUP BY ALL),
top AS (SELECT electric_utility FROM q WHERE electric_utility IS NOT NULL
        GROUP BY electric_utility ORDER BY sum(n) DESC, electric_utility ASC LIMIT 5),
r AS (SELECT q.*, row_number() OVER (PARTITION BY electric_utility ORDER BY n DESC,
             make ASC NULLS LAST, model ASC NULLS LAST, ev_type ASC NULLS LAST) AS rn
      FROM q WHERE electric_utility IN (SELECT electric_utility FROM top))
SELECT electric_utility,
       CASE WHEN length(electric_utility) > 40 THEN substr(electric_utility, 1, 40) || '...'
            ELSE electric_utility END AS utility_short,
       make, model, ev_type, CAST(n AS BIGINT) AS n_vehicles
FROM r WHERE rn <= 5
"""

TOP_MODELS_PER_TYPE_SQL = """
WITH c AS (SELECT ev_type, model, count(*) AS n FROM registrations
           WHERE ev_type IS NOT NULL AND model IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY ev_type ORDER BY n DESC, model ASC) AS rn FROM c)
SELECT ev_type, model, CAST(n AS BIGINT) AS n_vehicles FROM r WHERE rn <= 10
"""

LABELLED_DISTRICTS_SQL = """
WITH c AS (SELECT legislative_district AS d, count(*) AS n FROM registrations GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY d ASC NULLS LAST) AS INTEGER) AS position,
       coalesce(CAST(d AS VARCHAR), 'Not Washington') AS district_label,
       CAST(n AS BIGINT) AS n_vehicles
FROM c
"""

TOP_RANGE_MAKES_SQL = f"""
WITH s AS ({_SUPPORTED}),
r AS (SELECT make, CAST(avg(electric_range) AS DOUBLE) AS avg_range FROM s
      WHERE model_year >= (SELECT max(model_year) FROM s) - 4 GROUP BY make)
SELECT make, avg_range FROM r ORDER BY avg_range DESC NULLS LAST, make ASC NULLS LAST LIMIT 10
"""

ELIGIBLE_SHARE_TREND_SQL = f"""
WITH s AS ({_SUPPORTED}),
e AS (SELECT model_year, CAST(count(*) AS BIGINT) AS n_vehicles,
             CAST(count(*) FILTER (WHERE contains(cafv_eligibility, 'Eligible')) AS BIGINT) AS n_eligible
      FROM s GROUP BY model_year)
SELECT model_year, n_vehicles, n_eligible,
       CAST(n_eligible AS DOUBLE) / CAST(n_vehicles AS DOUBLE) AS eligible_share
FROM e WHERE n_vehicles >= 500 AND model_year BETWEEN 2011 AND 2023
"""
