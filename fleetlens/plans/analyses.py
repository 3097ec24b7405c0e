"""The ten vehicle analyses and the tables they start from.

Each analysis is a ``DataFrame -> DataFrame`` function over the canonical vehicle table (the
twelve analysis columns). Year-based analyses read the *supported* table: vehicles whose model
year has at least ``min_rows`` rows in the whole table. Group keys are raw text: case, spaces
and punctuation matter, and null is a group of its own. Zero range and zero price stand for
"unknown" in the registry, yet are averaged in as values, as the published figures do.

Every ``*_SQL`` constant states the same result as DuckDB SQL over the source tables; the
tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens import schema
from fleetlens.functions.labels import is_eligible
from fleetlens.operators.ranking import keep_groups, share, top_k
from fleetlens.operators.support import SupportFilter, key_counts

MIN_ROWS = 500


def canonical_vehicles(raw: DataFrame) -> DataFrame:
    """The twelve analysis columns of the registry, nothing filtered or changed."""
    return raw.select(*schema.VEHICLE_COLUMNS)


def year_counts(vehicles: DataFrame) -> DataFrame:
    """Rows per model year, the null year included."""
    return key_counts(vehicles, "model_year")


class Supported:
    """The supported vehicles of a vehicle table, with the qualifying years resolved once."""

    def __init__(self, vehicles: DataFrame, min_rows: int = MIN_ROWS):
        self.filter = SupportFilter(vehicles, "model_year", min_rows)
        self.rows = self.filter.apply(vehicles)

    @property
    def latest_year(self):
        return self.filter.greatest()


def supported_years(vehicles: DataFrame, min_rows: int = MIN_ROWS) -> DataFrame:
    """Vehicles whose model year occurs in at least ``min_rows`` rows; null years never kept."""
    return Supported(vehicles, min_rows).rows


def make_counts_by_state_year(supported: DataFrame) -> DataFrame:
    """Vehicles per state, model year and make; no top-N cut."""
    return (
        supported.groupBy("state", "model_year", "make")
        .agg(F.count(F.lit(1)).alias("n_vehicles"))
    )


def top_states(supported: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` states with most supported vehicles; a null state can qualify."""
    return top_k(
        key_counts(supported, "state"), n, [F.desc("n_vehicles"), F.col("state").asc_nulls_last()]
    )


def make_totals_in_top_states(supported: DataFrame, n: int = 3) -> DataFrame:
    """For each of the top ``n`` states, vehicles per make over all supported years."""
    counts = supported.groupBy("state", "make").agg(F.count(F.lit(1)).alias("n_vehicles"))
    # The state totals are sums of the (state, make) counts, so both come from one aggregation.
    states = top_k(
        counts.groupBy("state").agg(F.sum("n_vehicles").alias("n_vehicles")),
        n,
        [F.desc("n_vehicles"), F.col("state").asc_nulls_last()],
    )
    return keep_groups(counts, states, "state")


def type_counts_by_year(supported: DataFrame) -> DataFrame:
    """Battery versus plug-in hybrid vehicles per model year."""
    return (
        supported.groupBy("model_year", "ev_type")
        .agg(F.count(F.lit(1)).alias("n_vehicles"))
    )


def avg_range_by_year_type(supported: DataFrame) -> DataFrame:
    """Mean range per model year and type; an all-null group stays with a null mean."""
    return (
        supported.groupBy("model_year", "ev_type")
        .agg(F.avg("electric_range").cast("double").alias("avg_range"))
    )


def county_counts(vehicles: DataFrame) -> DataFrame:
    """Vehicles per county; equal county names of different states merge."""
    return key_counts(vehicles, "county")


def avg_price_by_year_make(supported: DataFrame) -> DataFrame:
    """Mean known-or-zero list price per model year and make; groups without a price vanish."""
    return (
        supported.where(F.col("base_msrp").isNotNull())
        .groupBy("model_year", "make")
        .agg(F.avg("base_msrp").cast("double").alias("avg_price"))
    )


def avg_range_by_eligibility(vehicles: DataFrame) -> DataFrame:
    """Mean non-null range per clean-fuel eligibility label."""
    return (
        vehicles.where(F.col("electric_range").isNotNull())
        .groupBy("cafv_eligibility")
        .agg(F.avg("electric_range").cast("double").alias("avg_range"))
    )


def model_counts_by_utility(vehicles: DataFrame) -> DataFrame:
    """Vehicles per make, model, utility text (never split) and type."""
    return (
        vehicles.groupBy("make", "model", "electric_utility", "ev_type")
        .agg(F.count(F.lit(1)).alias("n_vehicles"))
    )


def district_counts(vehicles: DataFrame) -> DataFrame:
    """Vehicles per legislative district, the null group (out of state) first."""
    return key_counts(vehicles, "legislative_district")


def recent_range_by_make(supported: Supported, years: int = 5) -> DataFrame:
    """Mean range per make over the latest ``years`` supported model years.

    The latest year is taken after the support filter and is known when the plan is built,
    so the year bound is a literal that reaches the scan."""
    latest = supported.latest_year
    rows = supported.rows
    if latest is None:
        rows = rows.where(F.lit(False))
    else:
        rows = rows.where(F.col("model_year") >= F.lit(latest - (years - 1)))
    return (
        rows.groupBy("make")
        .agg(F.avg("electric_range").cast("double").alias("avg_range"))
    )


def eligible_share_by_year(supported: DataFrame) -> DataFrame:
    """Per supported year: vehicles, clean-fuel eligible vehicles and their share."""
    return (
        supported.groupBy("model_year")
        .agg(
            F.count(F.lit(1)).alias("n_vehicles"),
            F.count_if(is_eligible(F.col("cafv_eligibility"))).alias("n_eligible"),
        )
        .withColumn("eligible_share", share(F.col("n_eligible"), F.col("n_vehicles")))
    )


# Order in which each stored result is written: the sort runs once, as the last step.
# Each entry is a column and a direction; ascending keys put nulls first.
RESULT_ORDER: dict[str, list[tuple[str, str]]] = {
    "year_counts": [("model_year", "asc")],
    "make_counts_by_state_year": [("state", "asc"), ("model_year", "asc"), ("n_vehicles", "desc")],
    "make_totals_in_top_states": [("state", "asc"), ("n_vehicles", "desc")],
    "type_counts_by_year": [("model_year", "asc"), ("ev_type", "asc")],
    "avg_range_by_year_type": [("model_year", "asc"), ("ev_type", "asc")],
    "county_counts": [("n_vehicles", "desc")],
    "avg_price_by_year_make": [("model_year", "asc"), ("make", "asc")],
    "avg_range_by_eligibility": [("cafv_eligibility", "asc")],
    "model_counts_by_utility": [("n_vehicles", "desc")],
    "district_counts": [("legislative_district", "asc")],
    "recent_range_by_make": [("avg_range", "desc")],
    "eligible_share_by_year": [("model_year", "asc")],
}


def sorted_result(name: str, df: DataFrame) -> DataFrame:
    """``df`` in the order in which the result ``name`` is stored and shown."""
    order = RESULT_ORDER.get(name)
    if not order:
        return df
    cols = [F.col(c).asc_nulls_first() if d == "asc" else F.col(c).desc() for c, d in order]
    return df.orderBy(*cols)


# DuckDB statements of the same results over the source tables.

SUPPORTED_ROWS_SQL = """
SELECT model_year, make, model, ev_type, cafv_eligibility, electric_range, base_msrp,
       county, city, state, legislative_district, electric_utility
FROM registrations
WHERE model_year IN (SELECT model_year FROM registrations WHERE model_year IS NOT NULL
                     GROUP BY model_year HAVING count(*) >= 500)
"""

CANONICAL_VEHICLES_SQL = """
SELECT model_year, make, model, ev_type, cafv_eligibility, electric_range, base_msrp,
       county, city, state, legislative_district, electric_utility
FROM registrations
"""

YEAR_COUNTS_SQL = """
SELECT model_year, CAST(count(*) AS BIGINT) AS n_vehicles FROM registrations GROUP BY model_year
"""

MAKE_COUNTS_BY_STATE_YEAR_SQL = f"""
WITH s AS ({SUPPORTED_ROWS_SQL})
SELECT state, model_year, make, CAST(count(*) AS BIGINT) AS n_vehicles
FROM s GROUP BY state, model_year, make
"""

TOP_STATES_SQL = f"""
WITH s AS ({SUPPORTED_ROWS_SQL})
SELECT state, CAST(count(*) AS BIGINT) AS n_vehicles
FROM s GROUP BY state ORDER BY n_vehicles DESC, state ASC NULLS LAST LIMIT 3
"""

MAKE_TOTALS_IN_TOP_STATES_SQL = f"""
WITH s AS ({SUPPORTED_ROWS_SQL}),
top AS (SELECT state FROM s GROUP BY state ORDER BY count(*) DESC, state ASC NULLS LAST LIMIT 3)
SELECT s.state, s.make, CAST(count(*) AS BIGINT) AS n_vehicles
FROM s JOIN top ON s.state IS NOT DISTINCT FROM top.state
GROUP BY s.state, s.make
"""

TYPE_COUNTS_BY_YEAR_SQL = f"""
WITH s AS ({SUPPORTED_ROWS_SQL})
SELECT model_year, ev_type, CAST(count(*) AS BIGINT) AS n_vehicles FROM s GROUP BY model_year, ev_type
"""

AVG_RANGE_BY_YEAR_TYPE_SQL = f"""
WITH s AS ({SUPPORTED_ROWS_SQL})
SELECT model_year, ev_type, CAST(avg(electric_range) AS DOUBLE) AS avg_range
FROM s GROUP BY model_year, ev_type
"""

COUNTY_COUNTS_SQL = """
SELECT county, CAST(count(*) AS BIGINT) AS n_vehicles FROM registrations GROUP BY county
"""

AVG_PRICE_BY_YEAR_MAKE_SQL = f"""
WITH s AS ({SUPPORTED_ROWS_SQL})
SELECT model_year, make, CAST(avg(base_msrp) AS DOUBLE) AS avg_price
FROM s WHERE base_msrp IS NOT NULL GROUP BY model_year, make
"""

AVG_RANGE_BY_ELIGIBILITY_SQL = """
SELECT cafv_eligibility, CAST(avg(electric_range) AS DOUBLE) AS avg_range
FROM registrations WHERE electric_range IS NOT NULL GROUP BY cafv_eligibility
"""

MODEL_COUNTS_BY_UTILITY_SQL = """
SELECT make, model, electric_utility, ev_type, CAST(count(*) AS BIGINT) AS n_vehicles
FROM registrations GROUP BY make, model, electric_utility, ev_type
"""

DISTRICT_COUNTS_SQL = """
SELECT legislative_district, CAST(count(*) AS BIGINT) AS n_vehicles
FROM registrations GROUP BY legislative_district
"""

RECENT_RANGE_BY_MAKE_SQL = f"""
WITH s AS ({SUPPORTED_ROWS_SQL})
SELECT make, CAST(avg(electric_range) AS DOUBLE) AS avg_range
FROM s WHERE model_year >= (SELECT max(model_year) FROM s) - 4
GROUP BY make
"""

ELIGIBLE_SHARE_BY_YEAR_SQL = f"""
WITH s AS ({SUPPORTED_ROWS_SQL})
SELECT model_year, CAST(count(*) AS BIGINT) AS n_vehicles,
       CAST(count(*) FILTER (WHERE contains(cafv_eligibility, 'Eligible')) AS BIGINT) AS n_eligible,
       CAST(count(*) FILTER (WHERE contains(cafv_eligibility, 'Eligible')) AS DOUBLE)
         / CAST(count(*) AS DOUBLE) AS eligible_share
FROM s GROUP BY model_year
"""
