"""Parquet sinks: whole-table overwrite, per-key partitioned overwrite, and tables kept in versions."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet at ``path``, replacing whatever was there (one action)."""
    df.write.mode("overwrite").parquet(path)


def write_partitioned(df: DataFrame, path: str, *keys: str) -> None:
    """Write ``df`` as one table split into one folder per value of ``keys``.

    The whole table is replaced (static overwrite), so folders of keys that no longer occur
    disappear. A null key goes to Spark's ``__HIVE_DEFAULT_PARTITION__`` folder. Rows are
    clustered by the keys first so that each task writes few files.
    """
    (
        df.repartition(*keys)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*keys)
        .parquet(path)
    )


def read_partitioned(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a partitioned table back with its declared schema, so that an empty table (which
    has no data file to infer from) still reads, and partition values keep their types."""
    return spark.read.schema(schema).parquet(path).select(*[f.name for f in schema.fields])


def write_version(spark: SparkSession, path: str, write: Callable[[str], None]) -> str:
    """Write a new version of the table at ``path`` in a folder of its own, then record it as the current one.

    ``write`` gets that folder, which is returned. Whoever still reads an earlier version isn't disturbed, and a
    run that fails leaves the current one in place."""
    folder = f"{path}/versions/{uuid.uuid4().hex}"
    write(folder)
    spark.createDataFrame([(folder,)], "folder string").coalesce(1).write.mode("overwrite").text(f"{path}/current")
    return folder


def current_version(spark: SparkSession, path: str) -> str:
    """Folder of the latest complete version of the table at ``path``."""
    return spark.read.text(f"{path}/current").first()[0]
