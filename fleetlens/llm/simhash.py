"""Near-duplicate documents by 64-bit SimHash fingerprints.

Fingerprints within a few bits of each other are found by meeting in the middle: every distinct
fingerprint sends out all variants within half the maximum distance, and two fingerprints within
the distance share at least one variant. The fingerprints that meet at one variant are few (at
most the number of variants), each is checked against the smallest of them, and the checked
links give the groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.components import connected_components
from fleetlens.llm.staging import ROW, numbered, restored, set_aside, stage
from fleetlens.llm.text import utf8

SEED = 42
#: Shingle hashes are counted in blocks of this many, whatever a text's length.
_BLOCK = 1 << 14


def fingerprint(text: bytes, words: int = 3) -> int:
    """SimHash of all runs of ``words`` words, as a signed 64-bit integer.

    Words are what ASCII white space separates, A-Z in lower case. A bit is set if over half of
    the shingles' XXH64 values have it. A shorter text is one shingle; one without words gives 0.
    """
    parts = text.lower().split()
    if not parts:
        return 0
    line = b" ".join(parts)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    take = min(words, len(parts))
    first, last = starts[: len(parts) - take + 1].tolist(), ends[take - 1 :].tolist()
    ones = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(first), _BLOCK):
        pairs = zip(first[at : at + _BLOCK], last[at : at + _BLOCK])
        hashes = np.array([digest(line[a:b], SEED) for a, b in pairs], np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    bits = np.packbits(ones * 2 > len(first), bitorder="little")
    return int(bits.view(np.int64)[0])


def fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """``doc_id, fingerprint`` (bigint) of every document; a null text counts as empty."""

    @F.pandas_udf("long")
    def marked(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([fingerprint(t, words) for t in batch], dtype="int64")

    return docs.select("doc_id", marked(utf8("text")).alias("fingerprint"))


def _masks(bits: int) -> list[int]:
    """Every 64-bit mask with at most ``bits`` ones, as signed integers."""
    masks = [sum(1 << b for b in some) for n in range(bits + 1) for some in combinations(range(64), n)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def fingerprint_links(distinct: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links ``high, low`` that join all fingerprints within ``max_bits`` bits into groups.

    ``distinct`` holds each fingerprint once. Fingerprints that meet at a variant are each linked
    to the smallest one there, if within the distance; with an even ``max_bits`` that always holds,
    with an odd one the pairs that fail are compared among each other.
    """
    half = (max_bits + 1) // 2
    # A fixed number of partitions: each row becomes dozens, so small ones must not be merged first. Without a
    # column the rows are dealt out anew even if they lie by fingerprint already.
    spread = distinct.repartition(int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    meeting = (
        spread.select("fingerprint", F.explode(F.array(*map(F.lit, _masks(half)))).alias("mask"))
        .select(F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("variant"), "fingerprint")
        .groupBy("variant")
        .agg(F.array_sort(F.collect_list("fingerprint")).alias("met"))
        .where(F.size("met") > 1)
    )
    if max_bits % 2 == 0:
        links = meeting.select(F.explode("met").alias("high"), F.get("met", F.lit(0)).alias("low"))
    else:
        links = meeting.select(F.explode("met").alias("high"), "met").select("high", F.explode("met").alias("low"))
    return links.where("high > low").distinct().where(F.bit_count(F.col("high").bitwiseXOR(F.col("low"))) <= max_bits)


def near_duplicates(docs: DataFrame, words: int = 3, max_bits: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked through steps of at most ``max_bits`` bits.

    Returns ``doc_id, fingerprint`` (bigint) and ``component_id``, the smallest doc_id of the
    group; a document without a near copy is its own group. Texts without words share the
    fingerprint 0 and link like any other. Repeated doc_ids give a row each, an empty table none,
    and other columns of ``docs`` play no part.
    """
    marks = stage(fingerprints(docs, words), "fingerprints")
    distinct = marks.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(fingerprint_links(distinct.select("fingerprint"), max_bits)).withColumnRenamed("node", "fingerprint")
    named = distinct.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    resolved = named.join(smallest, "component").select("fingerprint", "component_id")
    return marks.join(resolved, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, words: int = 3, max_bits: int = 2) -> DataFrame:
    """Keep one document of every group, with all its columns: the one with the smallest doc_id.

    Rows that repeat a doc_id are documents of their own, and so are rows without one, which come last.
    """
    rows = numbered(set_aside(docs, "doc_id", "text"))
    groups = near_duplicates(rows.select(F.col(ROW).alias("doc_id"), "text"), words, max_bits).withColumnRenamed("doc_id", ROW)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", ROW)
    kept = groups.join(rows.select(ROW, "doc_id"), ROW).groupBy("component_id").agg(F.min(order).alias("first"))
    return restored(rows.join(kept.select(f"first.{ROW}"), ROW, "left_semi"), docs.columns, "doc_id", "text")
