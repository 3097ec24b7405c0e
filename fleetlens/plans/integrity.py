"""Integrity checks of the registry extract: spelling variants, shared VIN prefixes and labels
that contradict the recorded range. Each groups the raw rows first and inspects only the
grouped result, so their cost is one aggregation whatever the skew."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens import schema


def normal_text(text) -> "F.Column":
    """A text without surrounding white space, upper-cased."""
    return F.upper(F.regexp_replace(text, r"(?U)^\s+|\s+$", ""))


def make_name_variants(registrations: DataFrame) -> DataFrame:
    """Raw makes whose normal form is shared by at least two distinct raw values."""
    raw = (
        registrations.where(F.col("make").isNotNull())
        .groupBy("make")
        .agg(F.count(F.lit(1)).alias("n_vehicles"))
        .withColumn("make_key", normal_text(F.col("make")))
    )
    spellings = F.count(F.lit(1)).over(Window.partitionBy("make_key"))
    return raw.withColumn("_k", spellings).where(F.col("_k") >= 2).select("make_key", "make", "n_vehicles")


def vin_prefix_conflicts(registrations: DataFrame) -> DataFrame:
    """VIN prefixes carried by vehicles of at least two distinct (make, model year) pairs."""
    pairs = (
        registrations.where(F.col("vin").isNotNull())
        .groupBy("vin", "make", "model_year")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return (
        pairs.groupBy("vin")
        .agg(F.count(F.lit(1)).alias("n_pairs"), F.sum("_n").alias("n_vehicles"))
        .where(F.col("n_pairs") >= 2)
    )


def eligibility_consistency(registrations: DataFrame) -> DataFrame:
    """Rows whose clean-fuel label contradicts their range: an unresearched (zero) range with
    a researched label, or a known range with the unresearched label."""
    r, label = F.col("electric_range"), F.col("cafv_eligibility")
    unknown = label == schema.CAFV_UNKNOWN
    bad = r.isNotNull() & label.isNotNull() & (((r == 0) & ~unknown) | ((r > 0) & unknown))
    return (
        registrations.where(bad)
        .groupBy("cafv_eligibility", (r > 0).alias("range_known"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def vin_prefix_models(registrations: DataFrame) -> DataFrame:
    """The distinct models of each VIN prefix, in text order, and its vehicles. Counting by prefix
    and model first keeps a common prefix to a row per model."""
    counts = registrations.groupBy("vin", "model").agg(F.count(F.lit(1)).alias("n"))
    listed = counts.groupBy("vin").agg(F.array_sort(F.collect_list("model")).alias("models"), F.sum("n").alias("n_vehicles"))
    return listed.select("vin", F.size("models").cast("long").alias("n_models"), "models", "n_vehicles")


def vin_repairs(registrations: DataFrame, full_length: int = 10) -> DataFrame:
    """For each VIN prefix one character short, the full ones that become it when a character is left out.

    Every full prefix is listed under each of its shortened forms, so that equality finds the pairs."""
    vins = registrations.groupBy(normal_text(F.col("vin")).alias("vin")).agg(F.count("*").alias("n"))
    short = vins.where(F.length("vin") == full_length - 1).select(F.col("vin").alias("short_vin"), F.col("n").alias("n_short"))
    places = F.sequence(F.lit(1), F.lit(full_length))
    shortened = F.array_distinct(F.transform(places, lambda i: F.concat(F.substring("vin", F.lit(1), i - 1), F.substring("vin", i + 1, F.lit(full_length)))))
    full = vins.where(F.length("vin") == full_length).select(F.col("vin").alias("full_vin"), F.col("n").alias("n_full"), F.explode(shortened).alias("short_vin"))
    return short.join(full, "short_vin").select("short_vin", "full_vin", "n_short", "n_full")


# DuckDB statements of the same results over the source tables.

VIN_REPAIRS_SQL = """
WITH v AS (SELECT upper(trim(vin)) AS vin, count(*) AS n FROM registrations GROUP BY 1),
pairs AS (SELECT DISTINCT s.vin AS short_vin, f.vin AS full_vin, s.n AS n_short, f.n AS n_full
          FROM v s, v f, generate_series(1, 10) AS g(i)
          WHERE length(s.vin) = 9 AND length(f.vin) = 10 AND s.vin = left(f.vin, CAST(i - 1 AS BIGINT)) || substr(f.vin, CAST(i + 1 AS BIGINT)))
SELECT short_vin, full_vin, CAST(n_short AS BIGINT) AS n_short, CAST(n_full AS BIGINT) AS n_full FROM pairs
"""

MAKE_NAME_VARIANTS_SQL = """
WITH raw AS (SELECT make, upper(trim(make)) AS make_key, count(*) AS n FROM registrations
             WHERE make IS NOT NULL GROUP BY make)
SELECT make_key, make, CAST(n AS BIGINT) AS n_vehicles FROM raw
WHERE make_key IN (SELECT make_key FROM raw GROUP BY make_key HAVING count(*) >= 2)
"""

VIN_PREFIX_CONFLICTS_SQL = """
WITH p AS (SELECT vin, make, model_year, count(*) AS n FROM registrations WHERE vin IS NOT NULL GROUP BY ALL)
SELECT vin, CAST(count(*) AS BIGINT) AS n_pairs, CAST(sum(n) AS BIGINT) AS n_vehicles
FROM p GROUP BY vin HAVING count(*) >= 2
"""

ELIGIBILITY_CONSISTENCY_SQL = """
SELECT cafv_eligibility, electric_range > 0 AS range_known, CAST(count(*) AS BIGINT) AS n_rows
FROM registrations
WHERE electric_range IS NOT NULL AND cafv_eligibility IS NOT NULL
  AND ((electric_range = 0 AND cafv_eligibility <> 'Eligibility unknown as battery range has not been researched')
       OR (electric_range > 0 AND cafv_eligibility = 'Eligibility unknown as battery range has not been researched'))
GROUP BY ALL
"""
