"""Connected components of a link table, by alternating large-star and small-star steps.

Both steps only re-hang links on smaller neighbours, so a component never breaks; once nothing
changes, every node hangs on the smallest node of its component. A node's smallest neighbour is
an aggregate combined before the shuffle and joined back, so a node with very many links is
split like any other skewed join key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.staging import stage


def _large_star(links: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the node's smallest neighbour (or the node)."""
    both = links.union(links.select("low", "high")).toDF("node", "near")
    least = both.groupBy("node").agg(F.min("near").alias("least"))
    return (
        both.where("near > node")
        .join(least, "node")
        .select(F.col("near").alias("high"), F.least("node", "least").alias("low"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.union(least.select("high", F.col("least").alias("low"))).distinct()


def _state(links: DataFrame) -> tuple:
    """Row count and an order-free checksum."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (two bigint columns, any names).

    ``component`` is the smallest node reachable, itself included. Self-links, repeated links
    and either direction are fine; links with a null end are ignored; no links give no rows.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns[:2])
    links = stage(
        links.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(), "links"
    )
    before, now = None, _state(links)
    while now != before and now[0]:
        links = stage(_small_star(_large_star(links)), "links")
        before, now = now, _state(links)
    roots = links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(roots)
