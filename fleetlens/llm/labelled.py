"""Which documents a model may learn labels from, and a bounded sample of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: One document in this many is held out of all learning.
FOLDS = 5


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept for testing: its id's checksum falls into the first fold."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS == 0


def training_rows(docs: DataFrame, labels: DataFrame, target: str, rows: int, max_bytes: int) -> DataFrame:
    """``text, label`` of at most ``rows`` labelled documents that aren't held out.

    The choice depends on the ids alone (smallest id hashes first). Documents without the label,
    or with more than ``max_bytes`` of text, aren't learned from.
    """
    chosen = (
        labels.where(F.col(target).isNotNull() & ~held_out())
        .groupBy("doc_id")
        .agg(F.max(target).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
    )
    texts = docs.select("doc_id", "text").where(F.octet_length("text") <= max_bytes)
    return texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label")
