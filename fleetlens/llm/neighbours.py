"""Nearest vectors by multi-index hashing of learned binary codes.

A rotation learned from a sample turns each vector into a binary code. Codes are cut into
substrings, each with its own index. If two codes differ in at most ``r`` bits, one of their ``m``
substrings differs in at most ``r // m``, so probing every substring's index within that distance
retrieves every code within ``r``. The vectors behind those codes are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Codes are learned from at most this many vectors.
SAMPLE_ROWS = 4000
#: Rotations, each giving a bit per dimension.
ROTATIONS = 4
#: Queries are sent to the tasks in blocks of about this many.
QUERY_BLOCK = 10_000
#: Share of a sample's true neighbours whose codes lie within the search radius.
RECALL = 0.98

_ONES = np.array([bin(i).count("1") for i in range(1 << 16)], np.uint8)


class Codes(NamedTuple):
    """Mean and rotations that turn vectors into codes of 16-bit substrings, and the search radius."""

    mean: np.ndarray
    rotations: np.ndarray
    radius: int

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        bits = (vectors - self.mean) @ self.rotations > 0
        padded = np.pad(bits, ((0, 0), (0, -bits.shape[1] % 16)))
        return np.packbits(padded, axis=1).view(np.uint16)


def _rotation(centred: np.ndarray, rng: np.random.Generator, rounds: int = 15) -> np.ndarray:
    """The rotation that brings the sample closest to its own signs, from a random start."""
    size = centred.shape[1]
    turn = np.linalg.qr(rng.normal(size=(size, size)))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.sign(centred @ turn).T @ centred)
        turn = (left @ right).T
    return turn


def learn_codes(sample: np.ndarray, neighbours: int = 10, rotations: int = ROTATIONS) -> Codes:
    """Fit the rotations, and the radius from how far the codes of true neighbours differ."""
    rng = np.random.default_rng(5)
    mean = sample.mean(0)
    turns = np.hstack([_rotation(sample - mean, rng) for _ in range(rotations)])
    codes = Codes(mean, turns, 0)
    bits, differ = codes.encode(sample), [0]
    for i in range(0, len(sample), max(1, len(sample) // 200)):
        near = np.argsort(((sample - sample[i]) ** 2).sum(1), kind="stable")[1 : neighbours + 1]
        differ += _ONES[bits[near] ^ bits[i]].sum(1).tolist()
    return codes._replace(radius=int(np.quantile(differ, RECALL)))


class SubstringIndex:
    """Rows of a block of codes by the value of each substring."""

    def __init__(self, codes: np.ndarray) -> None:
        self.codes = codes
        self.tables = []
        for column in codes.T:
            order = np.argsort(column, kind="stable")
            values, starts = np.unique(column[order], return_index=True)
            self.tables.append((order, values, np.append(starts, len(order))))

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Rows whose codes differ from ``code`` in at most ``radius`` bits."""
        reach, found = radius // len(self.tables), np.zeros(len(self.codes), bool)
        for (order, values, starts), part in zip(self.tables, code):
            hit = _ONES[values ^ part] <= reach
            found[order[np.repeat(hit, np.diff(starts))]] = True
        rows = np.flatnonzero(found)
        return rows[_ONES[self.codes[rows] ^ code].sum(1, dtype=np.int64) <= radius]


def _usable(vectors: DataFrame, size: int | None = None) -> DataFrame:
    """``vec_id, embedding`` (doubles) of vectors without null, NaN or infinite components that
    aren't all zero and, if given, have ``size`` components."""
    typed = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    sound = "vec_id is not null and forall(embedding, x -> x is not null and abs(x) < double('infinity')) and exists(embedding, x -> x <> 0)"
    return typed.where(sound + (f" and size(embedding) = {size}" if size else ""))


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def nearest(vectors: DataFrame, queries: DataFrame, neighbours: int = 10) -> DataFrame:
    """The nearest rows of ``vectors`` to every row of ``queries``, found within the codes' radius.

    Both have ``vec_id`` and ``embedding``; a query's own vec_id is no candidate. Vectors that are
    null, zero, or hold null or non-finite components take no part, nor do those of another length
    than most. Where fewer than ``neighbours`` codes lie within the radius in a block of rows, the
    radius grows until there are enough, so a query gets all candidates if they are few.

    Returns ``query_id, rank`` (from 1), ``vec_id, score`` (Euclidean distance in double
    precision), ties to the smaller vec_id. Repeated rows count once; no vectors give no rows.
    """
    spark = vectors.sparkSession
    common = _usable(vectors).groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if common is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    size = common["size"]
    rows, asked = _usable(vectors, size), _usable(queries, size).dropDuplicates(["vec_id"])
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).toArrow()
    codes = learn_codes(_matrix(sample["embedding"].combine_chunks(), size), neighbours)
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    found = None
    for block in range(blocks):
        table = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow()
        ids, points = table["vec_id"].to_numpy(), _matrix(table["embedding"].combine_chunks(), size)
        shared = spark.sparkContext.broadcast((ids, points, codes))
        part = rows.mapInArrow(_search(shared, size, neighbours), "query_id long, vec_id long, score double")
        found = part if found is None else found.union(part)
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= neighbours)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _search(shared, size: int, neighbours: int):
    """Search one partition for all queries of a block, keeping the best rows of each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked_ids, asked, codes = shared.value
        asked_codes = codes.encode(asked) if len(asked) else []
        best = [(np.zeros(0, np.int64), np.zeros(0)) for _ in asked_ids]
        for batch in batches:
            ids, points = batch.column(0).to_numpy(), _matrix(batch.column(1), size)
            if not len(ids):
                continue
            index = SubstringIndex(codes.encode(points))
            for i, (own, code) in enumerate(zip(asked_ids, asked_codes)):
                radius = codes.radius
                near = index.within(code, radius)
                while len(near) <= neighbours and len(near) < len(ids):
                    radius += 16
                    near = index.within(code, radius)
                near = near[ids[near] != own]
                score = np.concatenate((best[i][1], np.sqrt(((points[near] - asked[i]) ** 2).sum(1))))
                found = np.concatenate((best[i][0], ids[near]))
                found, first = np.unique(found, return_index=True)
                kept = np.lexsort((found, score[first]))[:neighbours]
                best[i] = found[kept], score[first][kept]
        owner = np.repeat(asked_ids, [len(b[0]) for b in best])
        if len(owner):
            columns = [pa.array(owner), pa.array(np.concatenate([b[0] for b in best])), pa.array(np.concatenate([b[1] for b in best]))]
            yield pa.RecordBatch.from_arrays(columns, ["query_id", "vec_id", "score"])

    return run
