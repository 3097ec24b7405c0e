"""Reading the stored tables of a data folder, and tolerant reads of stored results."""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``. The file schema is declared by the writer, so no
    inference pass runs; filters and projections applied later reach the Parquet scan."""
    return spark.read.parquet(table_path(folder, name))


def registrations(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "registrations")


def registration_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "registration_files")


def registration_activity(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "registration_activity")


def registration_updates(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "registration_updates")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "quality_rules")


def read_optional(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """Read a stored result, or return None with a warning when it does not exist."""
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        return reader.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            log.warning("skipping missing table %s", path)
            return None
        raise
