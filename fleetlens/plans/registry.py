"""The registry as a current table: applying the change feed, and what it changed.

The change feed (``registration_updates``) carries the full after-image of a vehicle for
inserts and updates and deletes by id. Repeated deliveries share a ``change_id`` and count
once. Per vehicle, the change with the greatest ``changed_at`` (ties by the greater
``change_id``) decides, whatever order changes arrive in; picking it is a max over a struct,
a plain aggregate that is combined on the map side, so a vehicle with very many changes costs
no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens import schema

KEY = "dol_vehicle_id"
DELETE = "D"


def base_registry(registrations: DataFrame) -> DataFrame:
    """One row per vehicle id. For an id with rows of different content any one would do; the
    greatest row (column by column, null lowest) is kept, so reruns give the same table."""
    return (
        registrations.groupBy(KEY)
        .agg(F.max(F.struct(*schema.REGISTRY_COLUMNS)).alias("_r"))
        .select(*[F.col(f"_r.{c}").alias(c) for c in schema.REGISTRY_COLUMNS])
    )


def latest_changes(updates: DataFrame) -> DataFrame:
    """The deciding change of every vehicle: ``dol_vehicle_id, changed_at, change_id, op``
    and the after-image columns."""
    payload = ["changed_at", "change_id", "op"] + schema.AFTER_IMAGE_COLUMNS
    latest = F.max(F.struct(*payload)).alias("_c")
    return (
        updates.groupBy(KEY)
        .agg(latest)
        .select(KEY, *[F.col(f"_c.{c}").alias(c) for c in payload])
    )


def merge_changes(base: DataFrame, latest: DataFrame) -> DataFrame:
    """The current registry: vehicles without a change keep their base row; the others take
    their deciding change's after-image, or disappear when it is a delete."""
    untouched = base.join(latest.select(KEY), KEY, "left_anti")
    upserted = latest.where(F.col("op") != DELETE).select(*schema.REGISTRY_COLUMNS)
    return untouched.select(*schema.REGISTRY_COLUMNS).unionByName(upserted)


def registration_upsert(registrations: DataFrame, updates: DataFrame) -> DataFrame:
    return merge_changes(base_registry(registrations), latest_changes(updates))


def versions(registrations: DataFrame) -> DataFrame:
    """Per vehicle id: ``n_rows`` carrying it and ``n_versions`` distinct rows among them (all
    columns equal, null equal to null), with ``row``: the row when there is one version."""
    distinct = registrations.groupBy(*registrations.columns).agg(F.count(F.lit(1)).alias("_n"))
    return distinct.groupBy(KEY).agg(
        F.sum("_n").alias("n_rows"),
        F.count(F.lit(1)).alias("n_versions"),
        F.max(F.struct(*schema.REGISTRY_COLUMNS)).alias("row"),
    )


def duplicate_vehicle_ids(registrations: DataFrame) -> DataFrame:
    return (
        versions(registrations)
        .where(F.col("n_rows") >= 2)
        .select(KEY, "n_rows", "n_versions", (F.col("n_versions") == 1).alias("exact_repeat"))
    )


def snapshot_diff(registrations: DataFrame, current: DataFrame) -> DataFrame:
    """Vehicles added, removed or changed between the extract and the current registry, with
    the names of the changed columns in table order. Ids whose extract rows disagree with each
    other are left out."""
    v = versions(registrations)
    old = v.where(F.col("n_versions") == 1).select(KEY, F.col("row").alias("o"))
    conflicting = v.where(F.col("n_versions") > 1).select(KEY)
    new = current.join(conflicting, KEY, "left_anti").select(KEY, F.struct(*schema.REGISTRY_COLUMNS).alias("n"))
    both = old.join(new, KEY, "full_outer")
    cols = schema.AFTER_IMAGE_COLUMNS
    changed = F.filter(
        F.array(*[F.when(~F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}")), F.lit(c)) for c in cols]),
        lambda x: x.isNotNull(),
    )
    kind = (
        F.when(F.col("o").isNull(), F.lit("added"))
        .when(F.col("n").isNull(), F.lit("removed"))
        .otherwise(F.lit("changed"))
    )
    empty = F.array().cast("array<string>")
    out = both.select(
        KEY,
        kind.alias("change"),
        F.when(F.col("o").isNull() | F.col("n").isNull(), empty).otherwise(changed).alias("changed_columns"),
    )
    return out.where((F.col("change") != "changed") | (F.size("changed_columns") > 0))


def registration_changes_by_month(updates: DataFrame) -> DataFrame:
    from fleetlens.functions.activity import utc_month

    return (
        updates.dropDuplicates(["change_id"])
        .groupBy(utc_month(F.col("changed_at")).alias("month"), "op")
        .agg(F.count(F.lit(1)).alias("n_changes"), F.count_distinct(KEY).alias("n_vehicles"))
    )


def current_county_counts(current: DataFrame) -> DataFrame:
    return current.groupBy("county").agg(F.count(F.lit(1)).alias("n_vehicles"))


# DuckDB statements of the same results over the source tables.

_COLS = ", ".join(schema.REGISTRY_COLUMNS)

_LATEST = f"""
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY dol_vehicle_id ORDER BY changed_at DESC, change_id DESC) AS rn
  FROM (SELECT DISTINCT ON (change_id) * FROM registration_updates)
) WHERE rn = 1
"""

_GREATEST_FIRST = ", ".join(f"{c} DESC NULLS LAST" for c in schema.REGISTRY_COLUMNS)

REGISTRATION_UPSERT_SQL = f"""
WITH latest AS ({_LATEST}),
base AS (SELECT DISTINCT ON (dol_vehicle_id) {_COLS} FROM registrations
         ORDER BY dol_vehicle_id, {_GREATEST_FIRST})
SELECT {_COLS} FROM base WHERE dol_vehicle_id NOT IN (SELECT dol_vehicle_id FROM latest)
UNION ALL
SELECT {_COLS} FROM latest WHERE op <> 'D'
"""

DUPLICATE_VEHICLE_IDS_SQL = f"""
WITH d AS (SELECT {_COLS}, count(*) AS n FROM registrations GROUP BY ALL)
SELECT dol_vehicle_id, CAST(sum(n) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_versions,
       count(*) = 1 AS exact_repeat
FROM d GROUP BY dol_vehicle_id HAVING sum(n) >= 2
"""

REGISTRATION_CHANGES_BY_MONTH_SQL = """
WITH u AS (SELECT DISTINCT ON (change_id) * FROM registration_updates)
SELECT CAST(date_trunc('month', CAST(timezone('UTC', changed_at) AS DATE)) AS DATE) AS month, op,
       CAST(count(*) AS BIGINT) AS n_changes, CAST(count(DISTINCT dol_vehicle_id) AS BIGINT) AS n_vehicles
FROM u GROUP BY ALL
"""

SNAPSHOT_DIFF_SQL = f"""
WITH v AS (SELECT dol_vehicle_id, count(*) AS nv FROM (SELECT DISTINCT {_COLS} FROM registrations) GROUP BY 1),
old AS (SELECT DISTINCT {_COLS} FROM registrations
        WHERE dol_vehicle_id IN (SELECT dol_vehicle_id FROM v WHERE nv = 1)),
new AS (SELECT * FROM ({REGISTRATION_UPSERT_SQL})
        WHERE dol_vehicle_id NOT IN (SELECT dol_vehicle_id FROM v WHERE nv > 1)),
j AS (SELECT coalesce(o.dol_vehicle_id, n.dol_vehicle_id) AS id,
             o.dol_vehicle_id IS NULL AS is_added, n.dol_vehicle_id IS NULL AS is_removed,
             list_filter([{", ".join(f"CASE WHEN o.{c} IS DISTINCT FROM n.{c} THEN '{c}' END" for c in schema.AFTER_IMAGE_COLUMNS)}],
                         lambda x: x IS NOT NULL) AS cc
      FROM old o FULL OUTER JOIN new n ON o.dol_vehicle_id = n.dol_vehicle_id)
SELECT id AS dol_vehicle_id,
       CASE WHEN is_added THEN 'added' WHEN is_removed THEN 'removed' ELSE 'changed' END AS change,
       CASE WHEN is_added OR is_removed THEN CAST([] AS VARCHAR[]) ELSE cc END AS changed_columns
FROM j WHERE is_added OR is_removed OR len(cc) > 0
"""

CURRENT_COUNTY_COUNTS_SQL = f"""
SELECT county, CAST(count(*) AS BIGINT) AS n_vehicles FROM ({REGISTRATION_UPSERT_SQL}) GROUP BY county
"""
