"""Every version of every vehicle in the registry, and the moves between counties they show.

A vehicle's versions are its row in the extract and one for each change that inserts or updates
it. Each version is followed by the vehicle's next change, which ends it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens import schema
from fleetlens.functions.parsing import strip_whitespace
from fleetlens.operators.sequences import with_next
from fleetlens.plans.registry import DELETE, KEY

# What a version needs to know of the change after it. Changes follow each other in this order.
_CHANGE = ["changed_at", "change_id", "op", "state", "county"]


def _versions(registrations: DataFrame, updates: DataFrame) -> DataFrame:
    """``change_id, changed_at`` (null for extract rows), the registry columns and ``next``, the
    vehicle's next change. Of differing extract rows of an id the one sorting first counts."""
    changes = updates.dropDuplicates(["change_id"])
    first = changes.groupBy(KEY).agg(F.min(F.struct(*_CHANGE)).alias("next"))
    base = (
        registrations.groupBy(KEY)
        .agg(F.min(F.struct(*schema.REGISTRY_COLUMNS)).alias("row"))
        .join(first, KEY, "left")
        .select(F.lit(None).cast("long").alias("change_id"), F.lit(None).cast("timestamp").alias("changed_at"), "row.*", "next")
    )
    followed = with_next(changes, KEY, "changed_at", F.struct(*_CHANGE)).where(F.col("op") != DELETE)
    return base.unionByName(followed.select(base.columns))


def registry_history(registrations: DataFrame, updates: DataFrame) -> DataFrame:
    """One row per version with its period of validity: from its change (null for the extract's
    row) to the vehicle's next change, deletions included (null if there is none)."""
    return _versions(registrations, updates).select(
        KEY,
        "change_id",
        F.col("changed_at").alias("valid_from"),
        F.col("next.changed_at").alias("valid_to"),
        F.col("next").isNull().alias("is_current"),
        *schema.AFTER_IMAGE_COLUMNS,
    )


def _place(c: str) -> Column:
    return F.upper(strip_whitespace(F.col(c)))


def county_moves(registrations: DataFrame, updates: DataFrame) -> DataFrame:
    """How often vehicles moved from one county to another, and how many vehicles did. A deletion
    between two versions, or an unknown place, makes no move."""
    places = _versions(registrations, updates).where(F.col("next.op") != DELETE).select(
        KEY,
        _place("state").alias("from_state"),
        _place("county").alias("from_county"),
        _place("next.state").alias("to_state"),
        _place("next.county").alias("to_county"),
    )
    moved = places.where("(from_state <> to_state or from_county <> to_county)").dropna()
    ends = ["from_state", "from_county", "to_state", "to_county"]
    # Counted per vehicle first, so that distinct vehicles need no list of ids per pair of counties.
    each = moved.groupBy(*ends, KEY).agg(F.count("*").alias("n"))
    return each.groupBy(*ends).agg(F.sum("n").alias("n_moves"), F.count("*").alias("n_vehicles"))
