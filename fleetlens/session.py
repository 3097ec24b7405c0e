"""Spark session construction and the shared working folder of a job."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


# Sizing for large inputs on a cluster. Shuffles start with many partitions and adaptive
# execution merges them toward the advisory size, so a full shuffle of tens of terabytes still
# lands in partitions of a few hundred megabytes, while small results collapse to a few tasks.
# Input splits of 256 MB keep scan tasks large enough to amortise their start-up.
CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "20000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1g",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.parquet.filterPushdown": "true",
}


def build_session(
    master: str | None = None,
    app_name: str = "fleetlens",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with adaptive execution on and UTC as the session time zone.

    On a cluster leave ``master`` unset so that spark-submit decides; ``CLUSTER_CONF`` is then
    applied (settings passed in ``extra_conf`` or ``shuffle_partitions`` win).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if not master or not master.startswith("local"):
        conf.update(CLUSTER_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write their intermediate and result tables below it, so that every executor can read
    them back after a lost task. Only a local session without the setting gets a fresh private
    folder of its own; a cluster session without it is an error.
    """
    current = spark.sparkContext.getCheckpointDir()
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if current:
            spark.sparkContext.setCheckpointDir(current)
    if not current:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
            )
        current = tempfile.mkdtemp(prefix="fleetlens-")
        spark.sparkContext.setCheckpointDir(current)
        spark.conf.set("spark.checkpoint.dir", current)
    return current.rstrip("/")


def result_dir(spark: SparkSession, label: str) -> str:
    """The folder where a job's stored results lie, the same on every run, so that a new run
    replaces the last one's."""
    base = spark.conf.get("spark.checkpoint.dir", None) or shared_dir(spark)
    return f"{base.rstrip('/')}/results/{label}"


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder path below the shared folder, unique to this call."""
    base = shared_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:") :]
    return os.path.join(base, "work", f"{label}-{uuid.uuid4().hex[:12]}")
