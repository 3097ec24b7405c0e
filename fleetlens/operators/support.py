"""Minimum-support filter: keep rows whose key value occurs often enough in the whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest number of qualifying key values that is turned into a literal filter. Beyond it the
# filter becomes a semi join, planned by Spark (broadcast when small at run time, else sort-merge).
MAX_LITERAL_KEYS = 10_000


def key_counts(df: DataFrame, key: str, name: str = "n_vehicles") -> DataFrame:
    """Rows per value of ``key``; null is a group of its own. Partial aggregation runs before
    the shuffle, so a hot key costs no more than a cold one."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def supported_values(df: DataFrame, key: str, min_rows: int) -> DataFrame:
    """The non-null values of ``key`` that occur in at least ``min_rows`` rows."""
    return (
        key_counts(df, key, "_n")
        .where(F.col(key).isNotNull() & (F.col("_n") >= F.lit(min_rows)))
        .select(key)
    )


class SupportFilter:
    """The qualifying key values, resolved once, and the filter they define.

    The count per key is one aggregation pass whose result has one row per distinct key. When
    at most ``max_literal_keys`` values qualify they are pulled into the plan as a literal
    ``IN`` list, which Spark pushes into the Parquet scan; otherwise a semi join is used.
    """

    def __init__(self, df: DataFrame, key: str, min_rows: int, max_literal_keys: int = MAX_LITERAL_KEYS):
        self.key = key
        self.min_rows = min_rows
        keys = supported_values(df, key, min_rows)
        head = [r[0] for r in keys.limit(max_literal_keys + 1).collect()]
        if len(head) <= max_literal_keys:
            self.values: list | None = sorted(head)
            self._keys = None
        else:
            self.values = None
            self._keys = keys

    def condition(self) -> Column | None:
        if self.values is None:
            return None
        return F.col(self.key).isin(self.values) if self.values else F.lit(False)

    def apply(self, df: DataFrame) -> DataFrame:
        cond = self.condition()
        if cond is not None:
            return df.where(cond)
        return df.join(self._keys, self.key, "left_semi")

    def greatest(self):
        """The greatest qualifying value, or None when none qualifies."""
        if self.values is not None:
            return self.values[-1] if self.values else None
        return self._keys.agg(F.max(self.key)).first()[0]


def keep_supported(df: DataFrame, key: str, min_rows: int) -> DataFrame:
    """Rows of ``df`` whose ``key`` value occurs in at least ``min_rows`` rows of ``df``.
    Null keys are never kept; repeated rows stay."""
    return SupportFilter(df, key, min_rows).apply(df)
