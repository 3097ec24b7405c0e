"""Streaming jobs on small made-up feeds: restarts neither lose nor repeat rows, repeated
deliveries and stale changes have no effect, and late arrivals are counted apart."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from fleetlens import schema
from fleetlens.plans import registry as G
from fleetlens.streaming import activity as S
from fleetlens.streaming import registry as SR


def _land(df, source, name):
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(source, name))


def _activity_rows(start_id, n, received, txn):
    # Made-up transactions for the test.
    pad = [None] * 11
    return [(start_id + i, 100 + i % 3, "Original Registration", txn, received) + tuple(["V"] + pad[:10]) for i in range(n)]


def _activities(spark, rows):
    return spark.createDataFrame(rows, schema.ACTIVITY_SCHEMA)


def test_history_ingest_survives_restart(spark):
    work = tempfile.mkdtemp(prefix="stream-test-")
    source, history, cp = (os.path.join(work, x) for x in ("source", "history", "cp"))
    t0 = datetime(2021, 1, 1)
    first = _activity_rows(1, 5, t0, t0)
    _land(_activities(spark, first + first[:2]), source, "a=1")
    S.start_history_ingest(S.read_stream(spark, source + "/*"), history, cp).awaitTermination()
    assert S.read_history(spark, history).count() == 5
    # Second delivery: two repeats of already-stored rows, three new rows, a null arrival.
    second = first[:2] + _activity_rows(6, 3, t0 + timedelta(hours=1), t0) + _activity_rows(9, 1, None, t0)
    _land(_activities(spark, second), source, "a=2")
    S.start_history_ingest(S.read_stream(spark, source + "/*"), history, cp).awaitTermination()
    S.start_history_ingest(S.read_stream(spark, source + "/*"), history, cp).awaitTermination()
    ids = sorted(r.activity_id for r in S.read_history(spark, history).collect())
    assert ids == list(range(1, 10))


def test_daily_counts_count_late_apart(spark):
    work = tempfile.mkdtemp(prefix="stream-test-")
    source, out, cp = (os.path.join(work, x) for x in ("source", "out", "cp"))
    day = datetime(2021, 3, 1, 10)
    on_time = _activity_rows(1, 3, day + timedelta(days=7, hours=13), day)  # before the end of day + 7
    _land(_activities(spark, on_time), source, "a=1")
    S.start_daily_counts(S.read_stream(spark, source + "/*"), out, cp).awaitTermination()
    late = _activity_rows(10, 2, day + timedelta(days=8, hours=14), day)  # after the allowance
    _land(_activities(spark, late + on_time[:1]), source, "a=2")
    S.start_daily_counts(S.read_stream(spark, source + "/*"), out, cp).awaitTermination()
    rows = S.daily_counts(spark, out).collect()
    assert [(r.activity_date.isoformat(), r.transaction_type, r.n_activities, r.n_late) for r in rows] == [
        ("2021-03-01", "Original Registration", 3, 2)
    ]
    closed = S.closed_daily_counts(S.daily_counts(spark, out), datetime(2021, 3, 5))
    assert closed.count() == 0
    # The day closed during the second batch and was emitted once, on-time count final.
    emitted = S.emitted_daily_counts(spark, out).collect()
    assert [(r.activity_date.isoformat(), r.n_activities) for r in emitted] == [("2021-03-01", 3)]


def test_daily_counts_store_one_file_a_month(spark):
    work = tempfile.mkdtemp(prefix="stream-test-")
    source, out, cp = (os.path.join(work, x) for x in ("source", "out", "cp"))
    days = [datetime(2021, 3, 1) + timedelta(days=i) for i in range(60)]
    _land(_activities(spark, [_activity_rows(i, 1, day, day)[0] for i, day in enumerate(days)]), source, "a=1")
    S.start_daily_counts(S.read_stream(spark, source + "/*"), out, cp).awaitTermination()
    assert S.daily_counts(spark, out).count() == len(days)
    months = [[f for f in files if f.endswith(".parquet")] for folder, _, files in os.walk(os.path.join(out, "updates")) if "activity_month=" in folder]
    assert [len(files) for files in months] == [1, 1]


def test_registry_merge_rejects_stale_changes(spark):
    # Made-up registry rows and changes for the test.
    work = tempfile.mkdtemp(prefix="stream-test-")
    source, cp = os.path.join(work, "source"), os.path.join(work, "cp")
    cols = [f.name for f in schema.REGISTRY_SCHEMA.fields]
    base = spark.createDataFrame(
        [tuple("Old" if c == "county" else (1 if c == "dol_vehicle_id" else None) for c in cols)], schema.REGISTRY_SCHEMA
    )
    registry = SR.StoredRegistry(spark, os.path.join(work, "store"), compact_every=2)
    registry.initialise(base)
    t1, t2 = datetime(2024, 1, 1), datetime(2024, 3, 1)
    pad = [None] * 14

    def upd(cid, vid, op, t, county):
        return (cid, vid, op, t, "V", county) + tuple(pad)

    _land(spark.createDataFrame([upd(1, 1, "U", t2, "New"), upd(2, 2, "I", t1, "Ins")], schema.UPDATE_SCHEMA), source, "b=1")
    SR.start_merge(SR.read_stream(spark, source + "/*"), registry, cp).awaitTermination()
    # Arrives later but happened earlier: must not override; a repeat changes nothing.
    _land(spark.createDataFrame([upd(3, 1, "U", t1, "Stale"), upd(2, 2, "I", t1, "Ins"), upd(4, 2, "D", t2, None)],
                                schema.UPDATE_SCHEMA), source, "b=2")
    SR.start_merge(SR.read_stream(spark, source + "/*"), registry, cp).awaitTermination()
    got = {r.dol_vehicle_id: r.county for r in registry.read().collect()}
    assert got == {1: "New"}
    assert registry.state()[1] == 1  # the second batch was folded into a snapshot
    batch = G.registration_upsert(base, spark.read.parquet(source + "/*"))
    assert {r.dol_vehicle_id: r.county for r in batch.collect()} == got


def test_registry_ignores_uncommitted_layers_and_replays(spark):
    from fleetlens.sources.sinks import write_table

    work = tempfile.mkdtemp(prefix="stream-test-")
    cols = [f.name for f in schema.REGISTRY_SCHEMA.fields]
    base = spark.createDataFrame(
        [tuple("Old" if c == "county" else (1 if c == "dol_vehicle_id" else None) for c in cols)], schema.REGISTRY_SCHEMA
    )
    registry = SR.StoredRegistry(spark, os.path.join(work, "store"))
    registry.initialise(base)
    registry.initialise(base)  # a second start keeps the existing snapshot
    upd = spark.createDataFrame(
        [(5, 1, "U", datetime(2024, 2, 1), "V", "New") + tuple([None] * 14)], schema.UPDATE_SCHEMA
    )
    changes = SR.latest_per_vehicle(upd)
    # A batch that stopped after writing its layer but before its commit entry.
    write_table(changes.select("dol_vehicle_id", *SR.CHANGE_COLUMNS), os.path.join(work, "store", "layers", "batch_id=0"))
    assert [r.county for r in registry.read().collect()] == ["Old"]
    registry.apply_batch(changes, 0)
    assert [r.county for r in registry.read().collect()] == ["New"]
    stale = SR.latest_per_vehicle(upd.withColumn("county", F.lit("Replayed")))
    registry.apply_batch(stale, 0)  # already committed: skipped
    assert [r.county for r in registry.read().collect()] == ["New"]
