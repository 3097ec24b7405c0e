"""Whitening of embeddings: uncorrelated components of equal variance.

The components are the leading eigenvectors of the vectors' covariance, which is never built. Spark
only multiplies it with a few columns at a time, in one pass over centred vectors. The eigenvectors come from
the Jacobi-Davidson method: the best vectors of a growing subspace (Rayleigh-Ritz) are corrected by
equations that MINRES solves roughly, and locked once their residuals reach double precision.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.staging import stage

COMPONENTS = 16
#: Steps of MINRES for each correction; every step is a pass over the vectors.
CORRECTION_STEPS = 4
#: Residuals, as a share of the largest eigenvalue, that count as double precision.
PRECISION = 1e-13

Product = Callable[[np.ndarray], np.ndarray]


class Whitening(NamedTuple):
    """Number and sums of the vectors fitted on, total variance, and a column of ``axes`` with its
    variance for each component, largest first."""

    count: int
    sums: np.ndarray
    total: float
    axes: np.ndarray
    variances: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        return self.sums / max(self.count, 1)


def usable(vectors: DataFrame, column: str = "embedding", size: int | None = None) -> DataFrame:
    """The rows whose vector is there, without null, NaN or infinite entries and, if given, of ``size``."""
    sound = f"`{column}` is not null and forall(`{column}`, x -> x is not null and abs(cast(x as double)) < double('infinity'))"
    return vectors.where(sound + (f" and size(`{column}`) = {size}" if size is not None else ""))


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _summed(points: DataFrame, size: int, columns: int, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over all ``points`` of a matrix with ``size`` rows, which ``part`` gives for a block of them."""
    names = [f"c{i}" for i in range(columns)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, columns))
        for batch in batches:
            total += part(_matrix(batch.column(0), size))
        yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int32()), *map(pa.array, np.ascontiguousarray(total.T))], ["at", *names])

    rows = points.mapInArrow(run, ", ".join(["at int", *(f"{n} double" for n in names)]))
    found = np.zeros((size, columns))
    for at, *values in rows.groupBy("at").agg(*(F.sum(n) for n in names)).collect():
        found[at] = values
    return found


def covariance_product(points: DataFrame, count: int, mean: np.ndarray) -> Product:
    """A function that multiplies the covariance of ``points`` with a matrix."""

    def product(block: np.ndarray) -> np.ndarray:
        def part(rows: np.ndarray) -> np.ndarray:
            centred = rows - mean
            return centred.T @ (centred @ block)

        return _summed(points, len(mean), block.shape[1], part) / count

    return product


def minres(product: Product, right: np.ndarray, steps: int) -> np.ndarray:
    """Rough solutions, one for each column of ``right``, of symmetric systems that ``product`` applies."""
    tiny = np.finfo(float).tiny
    norm = np.linalg.norm(right, axis=0)
    solution = np.zeros_like(right)
    before, now, beta = np.zeros_like(right), right / np.maximum(norm, tiny), np.zeros_like(norm)
    wide, last = np.zeros_like(right), np.zeros_like(right)
    cos, cos_before, sin, sin_before = np.ones_like(norm), np.ones_like(norm), np.zeros_like(norm), np.zeros_like(norm)
    left = norm.copy()
    for _ in range(steps):
        ahead = product(now) - beta * before
        alpha = (now * ahead).sum(0)
        ahead -= alpha * now
        grown = np.linalg.norm(ahead, axis=0)
        pivot = cos * alpha - cos_before * sin * beta
        first = np.maximum(np.hypot(pivot, grown), tiny)
        second, third = sin * alpha + cos_before * cos * beta, sin_before * beta
        cos_before, sin_before, cos, sin = cos, sin, pivot / first, grown / first
        wide, last = last, (now - third * wide - second * last) / first
        solution += cos * left * last
        left = -sin * left
        before, now, beta = now, ahead / np.maximum(grown, tiny), grown
    return solution


def _orthonormal(block: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``block`` adds to the columns of ``others``."""
    for _ in range(2):
        for other in others:
            block = block - other @ (other.T @ block)
        norms = np.linalg.norm(block, axis=0)
        block = block[:, norms > 0] / norms[norms > 0]
    if not block.size:
        return block[:, :0]
    basis, sizes, _ = np.linalg.svd(block, full_matrices=False)
    basis = basis[:, sizes > 1e-8]
    for other in others:
        basis = basis - other @ (other.T @ basis)
    return np.linalg.qr(basis)[0]


def leading_eigenvectors(product: Product, size: int, wanted: int, steps: int = CORRECTION_STEPS, widest: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues, in falling order, and their unit eigenvectors as columns.

    ``product`` applies a symmetric matrix of ``size`` rows. The subspace is cut back to its best
    vectors before it gets wider than ``widest``.
    """
    wanted = min(wanted, size)
    widest = max(widest or 6 * wanted, 3 * wanted)
    rng = np.random.default_rng(11)
    locked, values = np.zeros((size, 0)), np.zeros(0)
    basis = _orthonormal(rng.normal(size=(size, min(size, wanted + 4))))
    image = product(basis)
    while True:
        inner = basis.T @ image
        ritz, turn = np.linalg.eigh((inner + inner.T) / 2)
        ritz, turn = ritz[::-1], turn[:, ::-1]
        basis, image = basis @ turn, image @ turn
        residual = image - basis * ritz
        residual -= locked @ (locked.T @ residual)
        scale = max(np.abs(ritz).max(initial=0), np.abs(values).max(initial=0))
        # A subspace that spans everything can't be improved.
        whole = locked.shape[1] + basis.shape[1] == size
        good = np.linalg.norm(residual, axis=0) <= PRECISION * scale
        front = len(good) if whole or good.all() else int(np.argmin(good))
        locked, values = np.hstack([locked, basis[:, :front]]), np.append(values, ritz[:front])
        basis, image, ritz, residual = basis[:, front:], image[:, front:], ritz[front:], residual[:, front:]
        kept = np.argsort(-values, kind="stable")[:wanted]
        if len(kept) == wanted and (not len(ritz) or ritz[0] <= values[kept[-1]]):
            return values[kept], locked[:, kept]
        if basis.shape[1] + wanted > widest:
            basis, image, ritz, residual = (a[..., : 2 * wanted] for a in (basis, image, ritz, residual))
        active = max(1, wanted - len(kept))
        theta, current = ritz[:active], basis[:, :active]

        def projected(block: np.ndarray) -> np.ndarray:
            block = block - locked @ (locked.T @ block)
            return block - current * (current * block).sum(0)

        def correction(block: np.ndarray) -> np.ndarray:
            block = projected(block)
            return projected(product(block) - block * theta)

        added = _orthonormal(projected(minres(correction, -projected(residual[:, :active]), steps)), locked, basis)
        if not added.shape[1]:
            added = _orthonormal(rng.normal(size=(size, 1)), locked, basis)
        basis, image = np.hstack([basis, added]), np.hstack([image, product(added)])


def fit(vectors: DataFrame, column: str = "embedding", components: int = COMPONENTS) -> tuple[Whitening, float]:
    """Fit on every distinct vector of ``column`` once; also returns the largest error of the
    whitened vectors' covariance against the identity, measured in a pass of its own.

    Vectors that are null or hold null or non-finite entries take no part, nor do those of another
    length than most. Directions without variance give no component; no vectors give none at all.
    """
    lengths = usable(vectors, column).groupBy(F.size(column).alias("size")).count().orderBy(F.desc("count"), "size").first()
    size = lengths["size"] if lengths else 0
    if not size:
        return Whitening(0, np.zeros(0), 0.0, np.zeros((0, 0)), np.zeros(0)), 0.0
    points = stage(usable(vectors, column, size).select(F.col(column).cast("array<double>").alias("point")).distinct(), "points")
    count = points.count()
    sums = _summed(points, size, 1, lambda rows: rows.sum(0)[:, None])[:, 0]
    mean = sums / count
    spread = _summed(points, size, 1, lambda rows: ((rows - mean) ** 2).sum(0)[:, None])
    total = float(spread.sum() / count)
    product = covariance_product(points, count, mean)
    variances, axes = leading_eigenvectors(product, size, components) if total else (np.zeros(0), np.zeros((size, 0)))
    real = variances > size * np.finfo(float).eps * variances.max(initial=0)
    model = Whitening(count, sums, total, axes[:, real], variances[real])
    scaled = model.axes / np.sqrt(model.variances)
    error = np.abs(scaled.T @ product(scaled) - np.eye(scaled.shape[1])).max() if scaled.shape[1] else 0.0
    return model, float(error)


def with_whitened(vectors: DataFrame, model: Whitening, column: str = "embedding", to: str = "whitened") -> DataFrame:
    """The rows with a usable vector, with an array ``to`` of its components; other columns are kept."""
    scaled = model.axes / np.sqrt(model.variances)

    @F.pandas_udf("array<double>")
    def whitened(points: pd.Series) -> pd.Series:
        return pd.Series(list((np.vstack(points.to_list()) - model.mean) @ scaled)) if len(points) else pd.Series([], dtype=object)

    return usable(vectors, column, len(model.sums)).withColumn(to, whitened(F.col(column).cast("array<double>")))
