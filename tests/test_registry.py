"""Change-feed merge, snapshot diff and duplicate ids against DuckDB, plus the merge laws."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from fleetlens import catalog, schema
from fleetlens.plans import registry as G
from fleetlens.sources import tables

from tests.helpers import assert_same

CASES = [
    ("registration_upsert", G.REGISTRATION_UPSERT_SQL),
    ("snapshot_diff", G.SNAPSHOT_DIFF_SQL),
    ("registration_changes_by_month", G.REGISTRATION_CHANGES_BY_MONTH_SQL),
    ("current_county_counts", G.CURRENT_COUNTY_COUNTS_SQL),
    ("duplicate_vehicle_ids", G.DUPLICATE_VEHICLE_IDS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf01, name, sql):
    assert_same(getattr(catalog, name)(spark, sf01), sf01, sql)


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_reapplying_feed_changes_nothing(spark, sf01):
    reg = tables.registrations(spark, sf01)
    upd = tables.registration_updates(spark, sf01)
    once = G.registration_upsert(reg, upd)
    twice = G.registration_upsert(once, upd)
    assert _same(once, twice)
    shuffled = upd.repartition(7, "changed_at").union(upd.limit(50))
    assert _same(once, G.registration_upsert(reg, shuffled))
    assert once.groupBy("dol_vehicle_id").count().where("count > 1").count() == 0


def test_latest_change_decides(spark):
    # Made-up registry rows and changes for the test.
    cols = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.REGISTRY_SCHEMA.fields)
    base = spark.createDataFrame(
        [tuple(["V", "Old"] + [None] * 11 + [1] + [None] * 3), tuple(["W", "Old"] + [None] * 11 + [2] + [None] * 3)],
        cols,
    )
    ucols = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.UPDATE_SCHEMA.fields)
    t1, t2 = datetime(2024, 1, 1), datetime(2024, 2, 1)
    pad = [None] * 14
    upd = spark.createDataFrame(
        [
            (10, 1, "U", t2, "V", "New") + tuple(pad),
            (11, 1, "U", t1, "V", "Stale") + tuple(pad),  # arrives later, is older
            (12, 2, "D", t1, None, None) + tuple(pad),
            (13, 3, "I", t1, "X", "Added") + tuple(pad),
            (13, 3, "I", t1, "X", "Added") + tuple(pad),
        ],
        ucols,
    )
    got = {r.dol_vehicle_id: r.county for r in G.registration_upsert(base, upd).collect()}
    assert got == {1: "New", 3: "Added"}
    diff = {r.dol_vehicle_id: (r.change, list(r.changed_columns)) for r in G.snapshot_diff(base, G.registration_upsert(base, upd)).collect()}
    assert diff == {1: ("changed", ["county"]), 2: ("removed", []), 3: ("added", [])}
