"""Quality scores: random-indexing word vectors, pooled per document, into a small neural network.

Every token has a sparse random index vector that follows from its hash. A token's word vector is
the sum of the index vectors of its neighbours over the whole corpus, so tokens used alike have
like vectors. A document is the mean and spread of its tokens' vectors; a two-layer network turns
that into a probability, whose temperature is set on rows it wasn't fitted on.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.labelled import training_rows
from fleetlens.llm.text import WORDS_AND_MARKS, slices, tokens, utf8

#: Word vectors are kept for this many hashed tokens and have this many dimensions.
VOCABULARY = 1 << 13
DIMENSIONS = 32
#: Neighbours on either side that count as a token's context.
WINDOW = 2
#: The network is fitted on at most this many labelled documents, of at most this many bytes each.
TRAINING_ROWS = 16000
TRAINING_BYTES = 65536


class Network(NamedTuple):
    """Input scaling, the two layers and the temperature."""

    centre: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    output: np.ndarray
    temperature: float


def _cells(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Vocabulary cell, hash and owner of every token; case and punctuation marks count."""
    hashes, owner = tokens(texts, WORDS_AND_MARKS, fold_case=False)
    return (hashes % np.uint64(VOCABULARY)).astype(np.int64), hashes, owner


def _context_sums(texts: list[bytes]) -> np.ndarray:
    """Sum of the neighbours' index vectors for every vocabulary cell. An index vector has one +1
    and one -1, at places taken from the token's hash."""
    sums = np.zeros(VOCABULARY * DIMENSIONS)
    for _, part in slices(texts, 1 << 22):
        cell, hashes, owner = _cells(part)
        plus = ((hashes >> np.uint64(40)) % np.uint64(DIMENSIONS)).astype(np.int64)
        minus = (plus + 1 + ((hashes >> np.uint64(50)) % np.uint64(DIMENSIONS - 1)).astype(np.int64)) % DIMENSIONS
        for gap in range(1, WINDOW + 1):
            same = np.flatnonzero(owner[gap:] == owner[:-gap])
            for at, near in ((same, same + gap), (same + gap, same)):
                base = cell[at] * DIMENSIONS
                sums += np.bincount(base + plus[near], minlength=len(sums))
                sums -= np.bincount(base + minus[near], minlength=len(sums))
    return sums.reshape(VOCABULARY, DIMENSIONS)


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Word vectors from all documents, one row of unit length for each vocabulary cell.

    Each task sums up its own texts; the sums are combined by Spark, one row per cell and task.
    """
    names = [f"d{i}" for i in range(DIMENSIONS)]

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((VOCABULARY, DIMENSIONS))
        for batch in batches:
            sums += _context_sums(batch.column(0).to_pylist())
        used = np.flatnonzero(np.abs(sums).sum(1))
        columns = [pa.array(used, pa.int64()), *(pa.array(c, pa.float64()) for c in sums[used].T)]
        yield pa.RecordBatch.from_arrays(columns, ["cell", *names])

    parts = docs.select(utf8("text").alias("text")).mapInArrow(partial, "cell long, " + ", ".join(f"{n} double" for n in names))
    total = parts.groupBy("cell").agg(*(F.sum(n).alias(n) for n in names)).toPandas()
    vectors = np.zeros((VOCABULARY, DIMENSIONS), np.float32)
    vectors[total["cell"].to_numpy(np.int64)] = total[names].to_numpy(np.float32)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def pooled(texts: list[bytes], vectors: np.ndarray) -> np.ndarray:
    """Mean and spread of each text's word vectors, and its length on a log scale."""
    out = np.zeros((len(texts), 2 * DIMENSIONS + 1))
    for first, part in slices(texts):
        cell, _, owner = _cells(part)
        count = np.bincount(owner, minlength=len(part))
        filled = np.flatnonzero(count)
        if len(filled):
            starts = np.concatenate(([0], np.cumsum(count[filled])[:-1]))
            found = vectors[cell]
            mean = np.add.reduceat(found, starts) / count[filled, None]
            square = np.add.reduceat(found * found, starts) / count[filled, None]
            spread = np.sqrt(np.maximum(square - mean**2, 0))
            out[first + filled] = np.hstack([mean, spread, np.log1p(count[filled])[:, None]])
    return out


def _forward(inputs: np.ndarray, net: Network) -> tuple[np.ndarray, np.ndarray]:
    """Hidden activations (with a constant one) and the raw output."""
    scaled = np.hstack([(inputs - net.centre) / net.scale, np.ones((len(inputs), 1))])
    hidden = np.hstack([np.tanh(scaled @ net.hidden), np.ones((len(inputs), 1))])
    return hidden, hidden @ net.output


def probability(inputs: np.ndarray, net: Network) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(_forward(inputs, net)[1] / net.temperature, -35, 35)))


def _temperature(raw: np.ndarray, labels: np.ndarray) -> float:
    """The temperature with the least log loss, from a grid."""
    grid = np.geomspace(0.25, 8, 61)
    signed = np.where(labels == 1, -raw, raw)
    return float(grid[np.argmin([np.logaddexp(0, signed / t).mean() for t in grid])]) if len(raw) else 1.0


def fit_network(inputs: np.ndarray, labels: np.ndarray, units: int = 32, epochs: int = 40, rate: float = 0.004) -> Network:
    """Fit by Adam on four fifths of the rows and calibrate on the rest. Without rows every score is 0.5."""
    rng = np.random.default_rng(11)
    width = inputs.shape[1]
    if not len(inputs):
        return Network(np.zeros(width), np.ones(width), np.zeros((width + 1, units)), np.zeros(units + 1), 1.0)
    kept_back = np.arange(len(inputs)) % 5 == 4
    x, y = inputs[~kept_back], labels[~kept_back]
    net = Network(x.mean(0), x.std(0) + 1e-6, rng.normal(0, width**-0.5, (width + 1, units)), np.zeros(units + 1), 1.0)
    layers = [net.hidden, net.output]
    first, second, step = [0 * a for a in layers], [0 * a for a in layers], 0
    for _ in range(epochs):
        for at in np.array_split(rng.permutation(len(x)), max(1, len(x) // 128)):
            hidden, raw = _forward(x[at], net)
            error = (1 / (1 + np.exp(-np.clip(raw, -35, 35))) - y[at]) / len(at)
            back = np.outer(error, net.output[:-1]) * (1 - hidden[:, :-1] ** 2)
            scaled = np.hstack([(x[at] - net.centre) / net.scale, np.ones((len(at), 1))])
            step += 1
            for i, slope in enumerate((scaled.T @ back + 1e-4 * net.hidden, hidden.T @ error + 1e-4 * net.output)):
                first[i] = 0.9 * first[i] + 0.1 * slope
                second[i] = 0.999 * second[i] + 0.001 * slope**2
                layers[i] -= rate * first[i] / (1 - 0.9**step) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    return net._replace(temperature=_temperature(_forward(inputs[kept_back], net)[1], labels[kept_back]))


def train(docs: DataFrame, labels: DataFrame, target: str = "quality", rows: int = TRAINING_ROWS) -> tuple[np.ndarray, Network]:
    """Word vectors from all documents, and the network from a bounded sample of the labelled
    documents that aren't held out."""
    vectors = word_vectors(docs)
    shared = docs.sparkSession.sparkContext.broadcast(vectors)

    @F.pandas_udf("array<double>")
    def inputs(texts: pd.Series) -> pd.Series:
        return pd.Series(list(pooled(texts.tolist(), shared.value)))

    sample = (
        training_rows(docs, labels, target, rows, TRAINING_BYTES)
        .select("doc_id", "label", inputs(utf8("text")).alias("inputs"))
        .toPandas()
        .sort_values("doc_id")
    )
    matrix = np.array(sample["inputs"].tolist(), np.float64).reshape(-1, 2 * DIMENSIONS + 1)
    return vectors, fit_network(matrix, sample["label"].to_numpy(np.float64))


def with_quality(docs: DataFrame, vectors: np.ndarray, net: Network, column: str = "quality") -> DataFrame:
    """Add the score (0 to 1) of every whole text. Null and empty texts are scored as texts without
    tokens; a column already named ``column`` is replaced, all others are kept."""
    shared = docs.sparkSession.sparkContext.broadcast((vectors, net))

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(probability(pooled(batch.tolist(), shared.value[0]), shared.value[1]))

    return docs.withColumn(column, score(utf8("text")))
