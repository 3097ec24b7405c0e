"""The whole job over a delivery: outputs, and the end of a run with a broken output."""

from __future__ import annotations

import pytest

from fleetlens import catalog
from fleetlens.plans import jobs
from fleetlens.sources import tables


def test_every_output_has_a_status(spark, sf001):
    rows = catalog.delivery_run(spark, sf001).collect()
    stages = [r.stage for r in rows]
    assert [stages.count(s) for s in ("validation", "analytics", "reports")] == [2, 12, 9]
    assert all((r.status == "ok") == (r.row_count is not None) for r in rows)
    found = {r.output_name: r.row_count for r in rows}
    assert found["rule_results"] == tables.quality_rules(spark, sf001).count() and found["rule_summary"] == 1
    assert found["canonical_vehicles"] == catalog.csv_ingest(spark, sf001).count()


def test_failed_output_ends_the_run_after_the_status_is_stored(spark, sf001, tmp_path):
    unusable = spark.createDataFrame([(1,)], "not_a_rule int")
    with pytest.raises(jobs.RunFailed, match="rule_results"):
        jobs.run_delivery(tables.registration_files(spark, sf001), unusable, str(tmp_path))
    stored = {r.output_name: r.status for r in spark.read.parquet(f"{tmp_path}/run_status").collect()}
    assert len(stored) == 23 and stored["rule_results"] == "failed" and stored["county_counts"] == "ok"
