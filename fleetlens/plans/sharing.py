"""How many vehicles counties share, answered from small stored summaries of the listings.

Each county and month has a theta sketch of its vehicles: a bounded sample of id hashes that can be joined with
others and intersected. Any span of months is answered from the sketches alone, and a new month is
added without reading earlier listings.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Binary logarithm of a sketch's size. With fewer vehicles than that the counts are exact; beyond, the error is
#: about the root of (shared vehicles x vehicles in either county / size).
SKETCH_BITS = 17
#: Counties are compared in this many by this many blocks, each in a task of its own.
_BLOCKS = 8

_SUMMARY = "county string, vehicles binary, month date"


def add_listings(listings: DataFrame, path: str) -> None:
    """Summarise ``listings`` (``dol_vehicle_id, extract_date, county``) per county and month below ``path``.

    Months that the listings hold replace those stored; all others stay. Null counties are left out."""
    known = listings.where("county is not null").withColumn("month", F.trunc("extract_date", "month"))
    summaries = known.groupBy("county", "month").agg(F.theta_sketch_agg("dol_vehicle_id", SKETCH_BITS).alias("vehicles"))
    summaries.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(path)


def shared_vehicles(spark: SparkSession, path: str, first: date | None = None, last: date | None = None) -> DataFrame:
    """``county_a, county_b, n_shared``: about how many vehicles were listed in both counties in the months
    from ``first`` to ``last``, for pairs that share any. ``county_a`` sorts before ``county_b``."""
    summaries = spark.read.schema(_SUMMARY).parquet(path)
    if first:
        summaries = summaries.where(F.col("month") >= F.trunc(F.lit(first), "month"))
    if last:
        summaries = summaries.where(F.col("month") <= last)
    counties = summaries.groupBy("county").agg(F.theta_union_agg("vehicles", SKETCH_BITS).alias("vehicles"))
    block = F.pmod(F.xxhash64("county"), F.lit(_BLOCKS)).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.lit(_BLOCKS - 1)))
    a = counties.select(F.col("county").alias("county_a"), F.col("vehicles").alias("a"), block.alias("i"), every.alias("j"))
    b = counties.select(F.col("county").alias("county_b"), F.col("vehicles").alias("b"), block.alias("j"), every.alias("i"))
    shared = F.theta_sketch_estimate(F.theta_intersection("a", "b")).cast("double")
    pairs = a.join(b, ["i", "j"]).where("county_a < county_b").select("county_a", "county_b", shared.alias("n_shared"))
    return pairs.where("n_shared > 0")
