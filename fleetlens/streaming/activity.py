"""Continuous ingestion of the transaction stream, and streaming daily counts.

Both read the transaction stream as it arrives (in ``received_at`` order) and survive
restarts through their checkpoint folders: Spark's state store keeps what was already seen
and the checkpoint's offset and commit logs make every micro-batch count exactly once.

A first delivery may come arbitrarily late, so the ids already seen are kept for good and no
watermark drops anything. They lie in a RocksDB state store, on the executors' disks, and grow by
one id per transaction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlens import schema
from fleetlens.functions.activity import MICROS_PER_DAY, canonical_type, utc_date
from fleetlens.sources.sinks import write_table
from fleetlens.sources.tables import read_optional

#: State on the executors' disks. Each batch saves its changes, not whole files of state, and the number of
#: stored rows isn't tracked, which would take a lookup before every write.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The transaction stream from Parquet files landing in ``source_dir``."""
    reader = spark.readStream.schema(schema.ACTIVITY_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def use_state_store(spark: SparkSession) -> None:
    for name, value in STATE_STORE.items():
        spark.conf.set(name, value)


def deduplicated(stream: DataFrame) -> DataFrame:
    """Each activity at its first delivery, however late that is. Sets the session's state store."""
    use_state_store(stream.sparkSession)
    return stream.dropDuplicates(["activity_id"])


def start_history_ingest(
    stream: DataFrame, history_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Append each new activity once to the Parquet history at ``history_dir``.

    The file sink writes a metadata log next to the data, so readers of ``history_dir`` see
    exactly the files of committed micro-batches, even after a crash mid-batch."""
    writer = (
        deduplicated(stream)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(history_dir)


def read_history(spark: SparkSession, history_dir: str) -> DataFrame:
    return spark.read.schema(schema.ACTIVITY_SCHEMA).parquet(history_dir).select(*schema.ACTIVITY_COLUMNS)


# Daily counts with a lateness allowance.

COUNTS_SCHEMA = (
    "activity_date date, transaction_type string, n_activities bigint, n_late bigint, "
    "batch_id bigint, activity_month date"
)


def classified(stream: DataFrame, allowance_days: int = 7) -> DataFrame:
    """Received activities with their UTC date, canonical type, arrival time and whether they
    arrived after the end of their date plus ``allowance_days``."""
    date = utc_date(F.col("transaction_time"))
    deadline_us = (F.unix_date(date).cast("long") + F.lit(allowance_days + 1)) * F.lit(MICROS_PER_DAY)
    return (
        deduplicated(stream)
        .where(F.col("received_at").isNotNull())
        .select(
            date.alias("activity_date"),
            canonical_type(F.col("transaction_type")).alias("transaction_type"),
            "received_at",
            (F.unix_micros("received_at") >= deadline_us).alias("late"),
        )
    )


def _deadline(allowance_days: int):
    """The end of a UTC day plus the allowance, whatever the session's time zone."""
    return F.timestamp_micros((F.unix_date("activity_date").cast("long") + F.lit(allowance_days + 1)) * F.lit(MICROS_PER_DAY))


def start_daily_counts(
    stream: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    allowance_days: int = 7,
    available_now: bool = True,
) -> StreamingQuery:
    """Maintain per (date, type) the on-time and late counts, and emit each day once its
    lateness allowance has passed.

    The running counts live in the state store (one small row per date and type). Every
    micro-batch writes the rows it changed to ``updates/batch_id=<id>`` (split by month), its
    latest arrival to
    ``progress/batch_id=<id>``, and the days whose allowance ended between the previous and
    the current latest arrival, with their counts at that moment, to ``emitted/batch_id=<id>``.
    Each folder is replaced if the batch is retried, so a replay after a restart writes the
    same rows again instead of adding to them."""
    counts = classified(stream, allowance_days).groupBy("activity_date", "transaction_type").agg(
        F.count_if(~F.col("late")).alias("n_activities"),
        F.count_if(F.col("late")).alias("n_late"),
        F.max("received_at").alias("last_arrival"),
    )
    spark = stream.sparkSession

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # The batch is read twice. Without this, its transactions would pass through the state twice as well.
        batch.persist()
        try:
            write_counts(batch, batch_id)
        finally:
            batch.unpersist()

    def write_counts(batch: DataFrame, batch_id: int) -> None:
        # Split by month: emitting the days that closed reads only their months' folders. A month's few rows are
        # one file, not one from each task.
        (
            batch.drop("last_arrival")
            .withColumn("activity_month", F.trunc("activity_date", "month"))
            .repartition("activity_month")
            .write.mode("overwrite")
            .partitionBy("activity_month")
            .parquet(f"{out_dir}/updates/batch_id={batch_id}")
        )
        progress = read_optional(spark, f"{out_dir}/progress", PROGRESS_SCHEMA)
        before = None
        if progress is not None:
            before = progress.where(F.col("batch_id") < batch_id).agg(F.max("latest_arrival")).first()[0]
        newest = batch.agg(F.max("last_arrival")).first()[0]
        latest = max([t for t in (before, newest) if t is not None], default=None)
        marker = spark.createDataFrame([(latest,)], "latest_arrival timestamp")
        write_table(marker.coalesce(1), f"{out_dir}/progress/batch_id={batch_id}")
        if latest is not None:
            closed = _deadline(allowance_days) <= F.lit(latest)
            first_month = None
            if before is not None:
                closed = closed & (_deadline(allowance_days) > F.lit(before))
                first_month = F.trunc(F.date_sub(F.to_date(F.lit(before)), allowance_days + 2), "month")
            last_month = F.trunc(F.date_sub(F.to_date(F.lit(latest)), allowance_days), "month")
            counts = daily_counts(spark, out_dir, first_month, last_month).where(closed)
            write_table(counts, f"{out_dir}/emitted/batch_id={batch_id}")

    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(write_batch)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


PROGRESS_SCHEMA = "latest_arrival timestamp, batch_id bigint"


def daily_counts(spark: SparkSession, out_dir: str, first_month=None, last_month=None) -> DataFrame:
    """The latest counts of every (date, type): its row from the last batch that changed it.
    Optional month bounds (date columns or literals) prune the folders read."""
    updates = read_optional(spark, f"{out_dir}/updates", COUNTS_SCHEMA)
    if updates is None:
        return spark.createDataFrame([], COUNTS_SCHEMA).drop("batch_id", "activity_month")
    if first_month is not None:
        updates = updates.where(F.col("activity_month") >= first_month)
    if last_month is not None:
        updates = updates.where(F.col("activity_month") <= last_month)
    latest = F.max(F.struct("batch_id", "n_activities", "n_late")).alias("_l")
    return updates.groupBy("activity_date", "transaction_type").agg(latest).select(
        "activity_date", "transaction_type", F.col("_l.n_activities").alias("n_activities"), F.col("_l.n_late").alias("n_late")
    )


def emitted_daily_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Days as they were emitted when their allowance passed: on-time counts are final then;
    late arrivals keep counting in ``daily_counts``."""
    out = "activity_date date, transaction_type string, n_activities bigint, n_late bigint, batch_id bigint"
    df = read_optional(spark, f"{out_dir}/emitted", out)
    if df is None:
        return spark.createDataFrame([], out)
    return df


def closed_daily_counts(counts: DataFrame, latest_arrival, allowance_days: int = 7) -> DataFrame:
    """The days whose lateness allowance has passed by ``latest_arrival`` (a timestamp)."""
    return counts.where(_deadline(allowance_days) <= F.lit(latest_arrival).cast("timestamp"))
