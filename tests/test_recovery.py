"""Late deliveries, unusable rules and failed outputs don't lose anything else."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from fleetlens import schema
from fleetlens.plans import jobs, quality
from fleetlens.sources import tables
from fleetlens.streaming import activity as streamed


def test_late_first_delivery_is_kept(spark, tmp_path):
    """A transaction first delivered three days behind the newest arrival reaches both results."""
    def land(name: str, rows: list[tuple[int, datetime]]) -> None:
        columns = [f.name for f in schema.ACTIVITY_SCHEMA]
        values = [{"activity_id": i, "dol_vehicle_id": i, "vin": "V", "transaction_type": "Transfer of Title", "transaction_time": t, "received_at": t} for i, t in rows]
        spark.createDataFrame([tuple(v.get(c) for c in columns) for v in values], schema.ACTIVITY_SCHEMA).write.mode("append").parquet(str(tmp_path / name))

    newest = datetime(2023, 5, 10, 12)
    for rows in ([(1, newest), (1, newest)], [(2, newest - timedelta(days=3)), (1, newest)]):
        land("landing", rows)
        feed = streamed.read_stream(spark, str(tmp_path / "landing"))
        streamed.start_history_ingest(feed, str(tmp_path / "history"), str(tmp_path / "c1")).awaitTermination()
        streamed.start_daily_counts(feed, str(tmp_path / "counts"), str(tmp_path / "c2")).awaitTermination()
    history = streamed.read_history(spark, str(tmp_path / "history"))
    assert sorted(r.activity_id for r in history.collect()) == [1, 2]
    counts = streamed.daily_counts(spark, str(tmp_path / "counts")).collect()
    assert sorted((str(r.activity_date), r.n_activities) for r in counts) == [("2023-05-07", 1), ("2023-05-10", 1)]


def test_unusable_rules_fail_alone(spark):
    df = spark.createDataFrame([("a", 1), ("7", 2)], "name string, size int")
    rules = [
        quality.Rule("broken", "regex", "name", pattern="(["),
        quality.Rule("text_range", "between", "name", min_value=0, max_value=9),
        quality.Rule("range", "between", "size", min_value=1, max_value=2),
        quality.Rule("unique", "unique_share", "size", min_value=1.0),
    ]
    got = {r.rule_id: (r.unexpected, r.success) for r in quality.evaluate(quality.Table(df), rules).collect()}
    assert got == {"broken": (None, False), "text_range": (1, False), "range": (0, True), "unique": (0, True)}


def test_failed_run_leaves_its_status(spark, sf01, tmp_path):
    with pytest.raises(jobs.RunFailed):
        jobs.run_analytics(tables.registrations(spark, sf01), str(tmp_path), fail_outputs=("county_counts",), raise_on_failure=True)
    status = {r.output_name: r.status for r in spark.read.parquet(f"{tmp_path}/run_status").collect()}
    assert status.pop("county_counts") == "failed" and set(status.values()) == {"ok"}
