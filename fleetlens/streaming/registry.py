"""Streaming merge of the registry change feed into the stored current registry.

The per-vehicle last change (greatest ``changed_at``, then ``change_id``) is kept in Spark's
state store by a streaming max aggregation, so a change arriving after a newer one for the
same vehicle never wins, and a repeated delivery changes nothing. Each micro-batch emits the
deciding change of every vehicle it touched; the batch is stored as a change layer
(``layers/batch_id=<n>``), so its cost follows the size of the batch, not of the registry.
Every ``compact_every`` batches the layers are folded into a full snapshot
(``snapshots/upto=<n>``). The current registry is the newest snapshot merged with the layers
written after it.

Commit entries (``commits/``) are written after the data they announce, so a batch cut off
midway leaves folders that readers ignore and that the retried batch rewrites, and a batch
already committed is skipped when Spark replays it after a restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlens import schema
from fleetlens.plans.registry import KEY, base_registry, merge_changes
from fleetlens.sources.sinks import write_table
from fleetlens.sources.tables import read_optional

COMMITS_SCHEMA = "snapshot boolean, kind string, batch_id long"
CHANGE_COLUMNS = ["changed_at", "change_id", "op"] + schema.AFTER_IMAGE_COLUMNS
# Batch id standing for the initial snapshot, taken before any change.
INITIAL = -1


def read_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema.UPDATE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


class StoredRegistry:
    """The current registry below ``store_dir``: snapshots plus change layers."""

    def __init__(self, spark: SparkSession, store_dir: str, compact_every: int = 16):
        self.spark = spark
        self.store_dir = store_dir.rstrip("/")
        self.compact_every = compact_every

    def _commits(self) -> DataFrame | None:
        return read_optional(self.spark, f"{self.store_dir}/commits", COMMITS_SCHEMA)

    def _commit(self, batch_id: int, snapshot: bool) -> None:
        kind = "snapshot" if snapshot else "layer"
        marker = self.spark.createDataFrame([(snapshot,)], "snapshot boolean")
        write_table(marker.coalesce(1), f"{self.store_dir}/commits/kind={kind}/batch_id={batch_id}")

    def state(self) -> tuple[int | None, int | None]:
        """(newest committed batch, batch of the newest snapshot)."""
        commits = self._commits()
        if commits is None:
            return None, None
        row = commits.agg(
            F.max("batch_id").alias("last"), F.max(F.when(F.col("snapshot"), F.col("batch_id"))).alias("snap")
        ).first()
        return row["last"], row["snap"]

    def committed_batch(self) -> int | None:
        return self.state()[0]

    def read(self) -> DataFrame:
        last, snap = self.state()
        if snap is None:
            raise FileNotFoundError(f"no committed registry below {self.store_dir}")
        base = self.spark.read.schema(schema.REGISTRY_SCHEMA).parquet(f"{self.store_dir}/snapshots/upto={snap}")
        if last is None or last <= snap:
            return base
        layers = self.spark.read.schema(_LAYER_SCHEMA).parquet(f"{self.store_dir}/layers").where(
            (F.col("batch_id") > snap) & (F.col("batch_id") <= last)
        )
        newest = layers.groupBy(KEY).agg(F.max(F.struct("batch_id", *CHANGE_COLUMNS)).alias("_c")).select(
            KEY, *[F.col(f"_c.{c}").alias(c) for c in CHANGE_COLUMNS]
        )
        return merge_changes(base, newest)

    def _write_snapshot(self, df: DataFrame, upto: int) -> None:
        write_table(df.select(*schema.REGISTRY_COLUMNS), f"{self.store_dir}/snapshots/upto={upto}")
        self._commit(upto, snapshot=True)

    def initialise(self, registrations: DataFrame) -> None:
        """The first snapshot: the extract reduced to one row per vehicle (skipped when present)."""
        if self.state()[1] is None:
            self._write_snapshot(base_registry(registrations), INITIAL)

    def apply_batch(self, changes: DataFrame, batch_id: int) -> None:
        """Store one micro-batch of deciding changes; compact every ``compact_every`` batches."""
        last, _ = self.state()
        if last is not None and last >= batch_id:
            return
        write_table(changes.select(KEY, *CHANGE_COLUMNS), f"{self.store_dir}/layers/batch_id={batch_id}")
        self._commit(batch_id, snapshot=False)
        if (batch_id + 1) % self.compact_every == 0:
            self._write_snapshot(self.read(), batch_id)


_LAYER_SCHEMA = (
    f"{KEY} bigint, changed_at timestamp, change_id bigint, op string, "
    + ", ".join(f"{c} {schema.TYPE_OF[c].simpleString()}" for c in schema.AFTER_IMAGE_COLUMNS)
    + ", batch_id bigint"
)


def latest_per_vehicle(stream: DataFrame) -> DataFrame:
    """Streaming max of each vehicle's changes; its state holds one row per vehicle."""
    return stream.groupBy(KEY).agg(F.max(F.struct(*CHANGE_COLUMNS)).alias("_c")).select(
        KEY, *[F.col(f"_c.{c}").alias(c) for c in CHANGE_COLUMNS]
    )


def start_merge(
    stream: DataFrame, registry: StoredRegistry, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Merge every micro-batch of deciding changes into the stored registry."""
    writer = (
        latest_per_vehicle(stream)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(registry.apply_batch)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
