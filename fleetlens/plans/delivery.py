"""Comparing delivery files with each other before they are loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Columns whose values are spread alike in every complete delivery.
COMPARED = ("state", "county", "model_year", "make", "ev_type", "cafv_eligibility", "legislative_district")


def delivery_drift(records: DataFrame, columns: tuple[str, ...] = COMPARED) -> DataFrame:
    """How far each file's values of a column are spread differently from those of all other files.

    ``records`` has ``file_name`` and ``columns``. ``distance`` is half the sum of the differences between a value's
    shares here and elsewhere: 0 for the same spread, 1 for no value in common, null without other files."""
    cells = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns))
    counts = records.select("file_name", F.inline(cells)).groupBy("file_name", "column_name", "value").agg(F.count("*").alias("n"))
    totals = counts.groupBy("column_name", "value").agg(F.sum("n").alias("n_all"))
    totals = totals.withColumn("total", F.sum("n_all").over(Window.partitionBy("column_name"))).toDF("_column", "_value", "n_all", "total")
    same = (F.col("column_name") == F.col("_column")) & F.col("value").eqNullSafe(F.col("_value"))
    sized = counts.withColumn("n_records", F.sum("n").over(Window.partitionBy("file_name", "column_name"))).join(totals, same)
    elsewhere = F.try_divide(F.col("n_all") - F.col("n"), F.col("total") - F.col("n_records"))
    apart = F.sum(F.abs(F.col("n") / F.col("n_records") - elsewhere))
    # Values that the file lacks make up what its own values leave of the other files.
    return sized.groupBy("file_name", "column_name", "n_records").agg(((apart + 1 - F.sum(elsewhere)) / 2).alias("distance")).select(
        "file_name", "column_name", "n_records", "distance"
    )
