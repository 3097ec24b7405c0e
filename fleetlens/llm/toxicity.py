"""Toxicity scores from a sparse logistic regression over hashed word n-grams and skip-grams.

The model is fitted by FTRL-proximal updates: each coordinate has its own learning rate, and the
L1 penalty keeps weights of uninformative features at exactly zero. What remains is a short list
of weights that every task gets as a broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.labelled import training_rows
from fleetlens.llm.staging import restored, set_aside
from fleetlens.llm.text import slices, tokens, utf8

#: Features are hashed into this many bits.
HASH_BITS = 20
#: The model is fitted on at most this many labelled documents, of at most this many bytes each.
TRAINING_ROWS = 8000
TRAINING_BYTES = 32768


class ToxicityModel(NamedTuple):
    """Non-zero weights by hashed feature, in order of the feature, and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def hashed_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Words, word pairs and pairs with one word skipped, as hashed features with their text's position."""
    words, owner = tokens(texts)
    found, owners = [words], [owner]
    for gap, factor in ((1, 0x9FB21C651E98DF25), (2, 0xA24BAED4963EE407)):
        same = owner[gap:] == owner[:-gap]
        found.append((words[:-gap] * np.uint64(factor) + words[gap:])[same])
        owners.append(owner[gap:][same])
    return (np.concatenate(found) >> np.uint64(64 - HASH_BITS)).astype(np.int64), np.concatenate(owners)


def fit_ftrl(
    examples: list[np.ndarray],
    labels: list[int],
    alpha: float = 1.0,
    beta: float = 1.0,
    l1: float = 10.0,
    l2: float = 1.0,
    passes: int = 3,
) -> ToxicityModel:
    """Fit on examples given as arrays of distinct feature numbers. Without examples the score is 0.5."""
    z, n = np.zeros(2**HASH_BITS + 1), np.zeros(2**HASH_BITS + 1)
    bias = 2**HASH_BITS

    def weights(at: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1 * (at != bias), 0)
        return -shrunk / ((beta + np.sqrt(n[at])) / alpha + l2 * (at != bias))

    order = np.random.default_rng(7)
    for _ in range(passes):
        for i in order.permutation(len(examples)):
            at = np.append(examples[i].astype(np.int64), bias)
            w = weights(at)
            error = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - labels[i]
            z[at] += error - (np.sqrt(n[at] + error**2) - np.sqrt(n[at])) / alpha * w
            n[at] += error**2
    final = weights(np.arange(bias + 1))
    used = np.flatnonzero(final[:-1])
    return ToxicityModel(used, final[used], float(final[-1]))


def score_texts(texts: list[bytes], model: ToxicityModel) -> np.ndarray:
    """Probability that each text is toxic; every distinct feature of the whole text counts once."""
    totals = np.full(len(texts), model.bias)
    known = np.zeros(2**HASH_BITS, bool)
    known[model.features] = True
    for first, part in slices(texts):
        features, owner = hashed_features(part)
        hit = known[features]
        pairs = np.unique(owner[hit] * 2**HASH_BITS + features[hit])
        weights = model.weights[np.searchsorted(model.features, pairs % 2**HASH_BITS)]
        totals[first : first + len(part)] += np.bincount(pairs >> HASH_BITS, weights, len(part))
    return 1 / (1 + np.exp(-np.clip(totals, -35, 35)))


def train(docs: DataFrame, labels: DataFrame, target: str = "toxic", rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Fit on a bounded sample of the labelled documents that aren't held out."""

    @F.pandas_udf("binary")
    def distinct_features(texts: pd.Series) -> pd.Series:
        return pd.Series([np.unique(hashed_features([t])[0]).astype("<u4").tobytes() for t in texts])

    sample = (
        training_rows(docs, labels, target, rows, TRAINING_BYTES)
        .select("doc_id", "label", distinct_features(utf8("text")).alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    return fit_ftrl([np.frombuffer(x.as_buffer(), "<u4") for x in sample["features"]], sample["label"].to_pylist())


def with_toxicity(docs: DataFrame, model: ToxicityModel, column: str = "toxicity") -> DataFrame:
    """Add the score (0 to 1) of every whole text. Null and empty texts get the model's bias;
    a column already named ``column`` is replaced, all others are kept."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(score_texts(batch.tolist(), shared.value))

    return docs.withColumn(column, score(utf8("text")))


def drop_toxic(docs: DataFrame, model: ToxicityModel, limit: float) -> DataFrame:
    """The documents that score below ``limit``, with their columns."""
    scored = with_toxicity(set_aside(docs, "text"), model, "toxicity")
    return restored(scored.where(F.col("toxicity") < limit), docs.columns, "text")
