"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.session import shared_dir


#: Column that tells the rows of a numbered table apart.
ROW = "_row"


def new_folder(spark: SparkSession, label: str) -> str:
    """URI of a fresh folder below ``spark.checkpoint.dir``, not yet created."""
    return f"{shared_dir(spark)}/staged/{label}-{uuid.uuid4().hex[:12]}"


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once and read it back.

    Later steps then start from stored files: work behind them isn't repeated, and a lost
    executor costs only the tasks it was running.
    """
    path = new_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame) -> DataFrame:
    """``df``, stored with a number of its own for every row in the column ``ROW``."""
    return stage(df.withColumn(ROW, F.monotonically_increasing_id()), "rows")


def set_aside(docs: DataFrame, *used: str) -> DataFrame:
    """``docs`` with the columns ``used`` as they are and all others in one named ``others``, so that no name of
    a document's column clashes with those that an operator adds."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in used]
    return docs.select(*used, F.struct(*others or [F.lit(True).alias("none")]).alias("others"))


def restored(df: DataFrame, columns: list[str], *used: str) -> DataFrame:
    """All ``columns`` of documents again, after ``set_aside`` with the same ``used``."""
    return df.select(*(F.col(c) if c in used else F.col("others").getField(c).alias(c) for c in columns))
