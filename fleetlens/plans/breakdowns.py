"""Further breakdowns of the vehicle table: subtotals, side-by-side type counts, shares,
per-county leaders, range percentiles, price coverage and single-utility counts.

Like the analyses, keys are raw text and null is a group of its own. Everything aggregates the
raw rows once, before any subtotal, window or percentile works on the (much smaller) result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens import schema
from fleetlens.functions.labels import is_eligible
from fleetlens.operators.ranking import share, top_n_per_group


def county_state_counts(vehicles: DataFrame) -> DataFrame:
    return vehicles.groupBy("state", "county").agg(F.count(F.lit(1)).alias("n_vehicles"))


def eligible_share_by_county(vehicles: DataFrame) -> DataFrame:
    return (
        vehicles.groupBy("county")
        .agg(
            F.count(F.lit(1)).alias("n_vehicles"),
            F.count_if(is_eligible(F.col("cafv_eligibility"))).alias("n_eligible"),
        )
        .withColumn("eligible_share", share(F.col("n_eligible"), F.col("n_vehicles")))
    )


def rollup_counts_state_county_type(vehicles: DataFrame) -> DataFrame:
    """Counts per (state, county, type) with subtotals per (state, county), per state and a
    grand total; ``level`` tells a subtotal null from a null key. The detail level is
    aggregated first, so the rollup's row expansion runs on that small table only."""
    detail = vehicles.groupBy("state", "county", "ev_type").agg(F.count(F.lit(1)).alias("n"))
    level = F.bit_count(F.grouping_id("state", "county", "ev_type")).cast("int")
    return (
        detail.rollup("state", "county", "ev_type")
        .agg(F.sum("n").alias("n_vehicles"), level.alias("level"))
        .select("level", "state", "county", "ev_type", "n_vehicles")
    )


def ev_type_pivot_by_year(supported: DataFrame) -> DataFrame:
    """Battery, plug-in hybrid and other counts side by side per year, in one aggregation
    (fixed output columns, so no pass is needed to discover the pivot values)."""
    t = F.col("ev_type")
    counts = supported.groupBy("model_year").agg(
        F.count_if(t == schema.BEV).alias("n_bev"),
        F.count_if(t == schema.PHEV).alias("n_phev"),
        F.count_if(t.isNull() | ~t.isin(schema.EV_TYPES)).alias("n_other"),
    )
    total = F.col("n_bev") + F.col("n_phev") + F.col("n_other")
    return counts.withColumn("bev_share", share(F.col("n_bev"), total))


def make_share_by_year(supported: DataFrame) -> DataFrame:
    counts = supported.groupBy("model_year", "make").agg(F.count(F.lit(1)).alias("n_vehicles"))
    year_total = F.sum("n_vehicles").over(Window.partitionBy("model_year"))
    return counts.withColumn("share", share(F.col("n_vehicles"), year_total))


def top_makes_per_county(vehicles: DataFrame, n: int = 3) -> DataFrame:
    counts = (
        vehicles.where(F.col("county").isNotNull())
        .groupBy("county", "make")
        .agg(F.count(F.lit(1)).alias("n_vehicles"))
    )
    ranked = top_n_per_group(
        counts, ["county"], [F.desc("n_vehicles"), F.col("make").asc_nulls_last()], n, rank_col="rank"
    )
    return ranked.select("county", F.col("rank").cast("int"), "make", "n_vehicles")


def range_percentiles_by_year_type(vehicles: DataFrame) -> DataFrame:
    """Median and 90th percentile of known ranges: the smallest range with at least that
    share of the group at or below it (exact, from per-group value counts)."""
    known = vehicles.where(F.col("electric_range") > 0)
    return known.groupBy("model_year", "ev_type").agg(
        F.count(F.lit(1)).alias("n_known"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY electric_range)").cast("int").alias("p50_range"),
        F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY electric_range)").cast("int").alias("p90_range"),
    )


def msrp_known_share_by_make(vehicles: DataFrame) -> DataFrame:
    priced = F.col("base_msrp") > 0
    return (
        vehicles.groupBy("make")
        .agg(
            F.count(F.lit(1)).alias("n_vehicles"),
            F.count_if(priced).alias("n_priced"),
            F.avg(F.when(priced, F.col("base_msrp"))).cast("double").alias("avg_known_price"),
        )
        .withColumn("priced_share", share(F.col("n_priced"), F.col("n_vehicles")))
        .select("make", "n_vehicles", "n_priced", "priced_share", "avg_known_price")
    )


def utility_names(utility) -> "F.Column":
    """The single utility names of a pipe-joined list: split at runs of '|', trimmed, empty
    pieces dropped, each name once."""
    pieces = F.transform(F.split(utility, r"\|+", -1), lambda p: F.regexp_replace(p, r"^\s+|\s+$", ""))
    return F.array_distinct(F.filter(pieces, lambda p: p != ""))


def utility_vehicle_counts(vehicles: DataFrame) -> DataFrame:
    # Few distinct lists stand for all rows: they are counted first, then split.
    lists = vehicles.where(F.col("electric_utility").isNotNull()).groupBy("electric_utility").agg(F.count("*").alias("n"))
    each = lists.select(F.explode(utility_names(F.col("electric_utility"))).alias("utility"), "n")
    return each.groupBy("utility").agg(F.sum("n").alias("n_vehicles"))


def utility_type_mix(vehicles: DataFrame) -> DataFrame:
    """Battery and plug-in hybrid vehicles per single electric utility (lists split as in
    ``utility_vehicle_counts``), with the battery share of the utility's vehicles."""
    t = F.col("ev_type")
    kinds = {"n_vehicles": F.count("*"), "n_bev": F.count_if(t == schema.BEV), "n_phev": F.count_if(t == schema.PHEV)}
    lists = vehicles.where(F.col("electric_utility").isNotNull()).groupBy("electric_utility").agg(*(c.alias(n) for n, c in kinds.items()))
    each = lists.select(F.explode(utility_names(F.col("electric_utility"))).alias("utility"), *kinds)
    counts = each.groupBy("utility").agg(*(F.sum(n).alias(n) for n in kinds))
    return counts.withColumn("bev_share", share(F.col("n_bev"), F.col("n_vehicles")))


def range_trend_by_make(supported: DataFrame) -> DataFrame:
    """Mean known (non-zero) range per make and supported model year, against the make's mean
    of the model year before; null when that year has no known range for the make."""
    known = supported.where(F.col("electric_range") > 0)
    yearly = known.groupBy("make", "model_year").agg(
        F.count(F.lit(1)).alias("n_known"), F.avg("electric_range").cast("double").alias("avg_range")
    )
    prev = yearly.select(
        F.col("make").alias("_make"), (F.col("model_year") + 1).alias("_year"), F.col("avg_range").alias("previous_avg_range")
    )
    joined = yearly.join(
        prev, F.col("make").eqNullSafe(F.col("_make")) & (F.col("model_year") == F.col("_year")), "left"
    )
    return joined.select(
        "make",
        "model_year",
        "n_known",
        "avg_range",
        "previous_avg_range",
        (F.col("avg_range") - F.col("previous_avg_range")).alias("change"),
    )


# DuckDB statements of the same results over the source tables.

_SUPPORTED = """
SELECT * FROM registrations
WHERE model_year IN (SELECT model_year FROM registrations WHERE model_year IS NOT NULL
                     GROUP BY model_year HAVING count(*) >= 500)
"""

COUNTY_STATE_COUNTS_SQL = """
SELECT state, county, CAST(count(*) AS BIGINT) AS n_vehicles FROM registrations GROUP BY ALL
"""

ELIGIBLE_SHARE_BY_COUNTY_SQL = """
SELECT county, CAST(count(*) AS BIGINT) AS n_vehicles,
       CAST(count(*) FILTER (WHERE contains(cafv_eligibility, 'Eligible')) AS BIGINT) AS n_eligible,
       CAST(count(*) FILTER (WHERE contains(cafv_eligibility, 'Eligible')) AS DOUBLE) / count(*) AS eligible_share
FROM registrations GROUP BY county
"""

ROLLUP_COUNTS_STATE_COUNTY_TYPE_SQL = """
SELECT CAST(bit_count(grouping(state, county, ev_type)) AS INTEGER) AS level, state, county, ev_type,
       CAST(count(*) AS BIGINT) AS n_vehicles
FROM registrations GROUP BY ROLLUP (state, county, ev_type)
"""

EV_TYPE_PIVOT_BY_YEAR_SQL = f"""
WITH s AS ({_SUPPORTED})
SELECT model_year,
       CAST(count(*) FILTER (WHERE ev_type = 'Battery Electric Vehicle (BEV)') AS BIGINT) AS n_bev,
       CAST(count(*) FILTER (WHERE ev_type = 'Plug-in Hybrid Electric Vehicle (PHEV)') AS BIGINT) AS n_phev,
       CAST(count(*) FILTER (WHERE ev_type IS NULL OR ev_type NOT IN
            ('Battery Electric Vehicle (BEV)', 'Plug-in Hybrid Electric Vehicle (PHEV)')) AS BIGINT) AS n_other,
       CAST(count(*) FILTER (WHERE ev_type = 'Battery Electric Vehicle (BEV)') AS DOUBLE) / count(*) AS bev_share
FROM s GROUP BY model_year
"""

MAKE_SHARE_BY_YEAR_SQL = f"""
WITH s AS ({_SUPPORTED}), c AS (SELECT model_year, make, count(*) AS n FROM s GROUP BY ALL)
SELECT model_year, make, CAST(n AS BIGINT) AS n_vehicles,
       CAST(n AS DOUBLE) / CAST(sum(n) OVER (PARTITION BY model_year) AS DOUBLE) AS share
FROM c
"""

TOP_MAKES_PER_COUNTY_SQL = """
WITH c AS (SELECT county, make, count(*) AS n FROM registrations WHERE county IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY county ORDER BY n DESC, make ASC NULLS LAST) AS rk FROM c)
SELECT county, CAST(rk AS INTEGER) AS rank, make, CAST(n AS BIGINT) AS n_vehicles FROM r WHERE rk <= 3
"""

RANGE_PERCENTILES_BY_YEAR_TYPE_SQL = """
WITH k AS (SELECT model_year, ev_type, electric_range AS r FROM registrations WHERE electric_range > 0),
o AS (SELECT *, row_number() OVER (PARTITION BY model_year, ev_type ORDER BY r) AS rn,
             count(*) OVER (PARTITION BY model_year, ev_type) AS n FROM k)
SELECT model_year, ev_type, CAST(max(n) AS BIGINT) AS n_known,
       CAST(min(r) FILTER (WHERE rn >= 0.5 * n) AS INTEGER) AS p50_range,
       CAST(min(r) FILTER (WHERE rn >= 0.9 * n) AS INTEGER) AS p90_range
FROM o GROUP BY model_year, ev_type
"""

MSRP_KNOWN_SHARE_BY_MAKE_SQL = """
SELECT make, CAST(count(*) AS BIGINT) AS n_vehicles,
       CAST(count(*) FILTER (WHERE base_msrp > 0) AS BIGINT) AS n_priced,
       CAST(count(*) FILTER (WHERE base_msrp > 0) AS DOUBLE) / count(*) AS priced_share,
       CAST(avg(base_msrp) FILTER (WHERE base_msrp > 0) AS DOUBLE) AS avg_known_price
FROM registrations GROUP BY make
"""

UTILITY_VEHICLE_COUNTS_SQL = """
WITH p AS (SELECT list_distinct(list_filter(list_transform(regexp_split_to_array(electric_utility, '\\|+'),
                  lambda x: trim(x)), lambda x: x <> '')) AS names
           FROM registrations WHERE electric_utility IS NOT NULL)
SELECT utility, CAST(count(*) AS BIGINT) AS n_vehicles FROM (SELECT unnest(names) AS utility FROM p) GROUP BY utility
"""

UTILITY_TYPE_MIX_SQL = """
WITH p AS (SELECT ev_type, list_distinct(list_filter(list_transform(regexp_split_to_array(electric_utility, '\\|+'),
                  lambda x: trim(x)), lambda x: x <> '')) AS names
           FROM registrations WHERE electric_utility IS NOT NULL),
u AS (SELECT unnest(names) AS utility, ev_type FROM p)
SELECT utility, CAST(count(*) AS BIGINT) AS n_vehicles,
       CAST(count(*) FILTER (WHERE ev_type = 'Battery Electric Vehicle (BEV)') AS BIGINT) AS n_bev,
       CAST(count(*) FILTER (WHERE ev_type = 'Plug-in Hybrid Electric Vehicle (PHEV)') AS BIGINT) AS n_phev,
       CAST(count(*) FILTER (WHERE ev_type = 'Battery Electric Vehicle (BEV)') AS DOUBLE) / count(*) AS bev_share
FROM u GROUP BY utility
"""

RANGE_TREND_BY_MAKE_SQL = f"""
WITH s AS ({_SUPPORTED}),
y AS (SELECT make, model_year, count(*) AS n, CAST(avg(electric_range) AS DOUBLE) AS a FROM s
      WHERE electric_range > 0 GROUP BY ALL)
SELECT y.make, y.model_year, CAST(y.n AS BIGINT) AS n_known, y.a AS avg_range, p.a AS previous_avg_range,
       y.a - p.a AS change
FROM y LEFT JOIN y p ON y.make IS NOT DISTINCT FROM p.make AND p.model_year = y.model_year - 1
"""
