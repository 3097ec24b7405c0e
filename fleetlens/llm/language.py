"""Language identification by the nearest of several centroids per language.

A text is a TF-IDF vector over hashed byte n-grams of its letters, scaled to unit length. The
labelled texts of each language are clustered into a few centroids; a text takes the language of
the centroid with the largest cosine. Texts far from every centroid, measured against how far the
centroid's own members lie, are marked as rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.labelled import held_out
from fleetlens.llm.staging import stage
from fleetlens.llm.text import slices, utf8

#: n-grams are hashed into this many dimensions.
DIMENSIONS = 1 << 12
#: Centroids are fitted on at most this many documents of each language.
ROWS_PER_LANGUAGE = 2000
TRAINING_BYTES = 65536
UNDETERMINED = "und"
#: Texts whose vectors are held in memory at a time.
_TEXTS = 256

_LETTER = re.compile(r"[^\W\d_]")
_BYTES = np.arange(256)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
#: Lower-case letters as they are, everything else as one gap.
_LETTERS = np.where(_UPPER, _BYTES + 32, np.where((_BYTES >= 97) & (_BYTES <= 122) | (_BYTES >= 128), _BYTES, 32)).astype(np.uint32)


class LanguageModel(NamedTuple):
    """Inverse document frequencies, unit centroids with their languages, and the least cosine of each."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    least: np.ndarray


def ngram_counts(texts: list[bytes]) -> np.ndarray:
    """How often each hashed n-gram of two and of three bytes occurs in each text."""
    # Between two gaps, no text shares an n-gram with its neighbours.
    data = _LETTERS[np.frombuffer(b"\n" + b"\n\n".join(texts) + b"\n\n\n", np.uint8)]
    length = np.fromiter(map(len, texts), np.int64, len(texts)) + 2
    base = np.repeat(np.arange(len(texts)) * DIMENSIONS, length)
    pairs = data[:-1] * np.uint32(256) + data[1:]
    triples = pairs[:-1] * np.uint32(256) + data[2:]
    counts = np.zeros(len(texts) * DIMENSIONS, np.int64)
    for grams in (pairs[: len(base)], triples[: len(base)]):
        hashed = (grams * np.uint32(2654435761)) >> np.uint32(32 - DIMENSIONS.bit_length() + 1)
        hashed[(grams & 0xFFFF == 0x2020) | (grams >> 8 & 0xFFFF == 0x2020)] = 0
        counts += np.bincount(base[: len(grams)] + hashed, minlength=len(counts))
    counts = counts.reshape(len(texts), DIMENSIONS)
    counts[:, 0] = 0  # gaps
    return counts


def unit_vectors(texts: list[bytes], idf: np.ndarray) -> np.ndarray:
    """TF-IDF vectors of unit length, with term frequencies on a log scale; empty texts give zeros."""
    weighted = np.log1p(ngram_counts(texts)) * idf
    return weighted / np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-12)


def inverse_frequencies(docs: DataFrame) -> np.ndarray:
    """Smoothed inverse document frequency of each dimension over all of ``docs``."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(DIMENSIONS + 1, np.int64)
        for batch in batches:
            for _, part in slices(batch.column(0).to_pylist(), most=_TEXTS):
                found[:-1] += (ngram_counts(part) > 0).sum(0)
                found[-1] += len(part)
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(found[used])], ["at", "n"])

    rows = docs.select(utf8("text").alias("text")).mapInArrow(partial, "at long, n long").groupBy("at").agg(F.sum("n").alias("n"))
    counts = np.zeros(DIMENSIONS + 1)
    for at, n in rows.collect():
        counts[at] = n
    return np.log((1 + counts[-1]) / (1 + counts[:-1])) + 1


def _clustered(points: np.ndarray, clusters: int, rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Spherical k-means: unit centroids, and for each the cosine that 99.9 % of its members reach."""
    centres = points[np.linspace(0, len(points) - 1, min(clusters, len(points))).astype(int)]
    for _ in range(rounds):
        member = np.argmax(points @ centres.T, axis=1)
        sums = np.array([points[member == c].sum(0) if (member == c).any() else centres[c] for c in range(len(centres))])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    cosine = points @ centres.T
    member = np.argmax(cosine, axis=1)
    least = [np.quantile(cosine[member == c, c], 0.001) if (member == c).any() else 1.0 for c in range(len(centres))]
    return centres, np.array(least)


def _sample(known: DataFrame, idf: np.ndarray, rows: int) -> DataFrame:
    """``lang, vector`` of at most ``rows`` documents of each language: those with the smallest id hashes.

    The ids are chosen first, so that only the chosen texts are looked up."""
    shared = known.sparkSession.sparkContext.broadcast(idf)

    @F.pandas_udf("binary")
    def packed(texts: pd.Series) -> pd.Series:
        return pd.Series([v.astype(np.float32).tobytes() for _, part in slices(texts.tolist(), most=_TEXTS) for v in unit_vectors(part, shared.value)])

    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = known.select("lang", "doc_id").withColumn("at", F.row_number().over(order)).where(F.col("at") <= rows)
    return stage(known.join(chosen.select("lang", "doc_id").distinct(), ["lang", "doc_id"]).select("lang", "doc_id", packed(utf8("text")).alias("vector")), "languages")


def train(docs: DataFrame, clusters: int = 4, rows: int = ROWS_PER_LANGUAGE) -> LanguageModel:
    """Learn from the documents that have a language and aren't held out: frequencies from all of them,
    centroids from at most ``rows`` of each language, none longer than ``TRAINING_BYTES``. A language whose texts
    hold no letters isn't learned."""
    known = docs.where(F.col("lang").isNotNull() & ~held_out())
    idf = inverse_frequencies(known)
    sample = _sample(known.where(F.octet_length("text") <= TRAINING_BYTES), idf, rows)
    centroids, names, least = [np.zeros((0, DIMENSIONS))], [], [np.zeros(0)]
    for language in sorted(r[0] for r in sample.select("lang").distinct().collect()):
        found = sample.where(F.col("lang") == language).orderBy("doc_id").select("vector").toArrow()["vector"]
        points = np.frombuffer(b"".join(v.as_buffer() for v in found), np.float32).reshape(-1, DIMENSIONS)
        points = points[points.any(axis=1)]
        if len(points):
            centres, reach = _clustered(points, clusters)
            centroids.append(centres)
            least.append(reach)
            names += [language] * len(centres)
    return LanguageModel(idf, np.vstack(centroids), names, np.concatenate(least))


def identify(texts: list[bytes], model: LanguageModel) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Language, cosine to the nearest centroid, and whether that is too far, of each text."""
    names, scores, far = [], np.zeros(len(texts)), np.ones(len(texts), bool)
    for first, part in slices(texts, most=_TEXTS):
        cosine = unit_vectors(part, model.idf) @ model.centroids.T
        for i, text in enumerate(part):
            if not len(model.languages) or not _LETTER.search(text.decode("utf-8", "replace")):
                names.append(UNDETERMINED)
                continue
            best = int(np.argmax(cosine[i]))
            names.append(model.languages[best])
            scores[first + i] = min(1.0, max(0.0, cosine[i, best]))
            far[first + i] = cosine[i, best] < model.least[best]
    return names, scores, far


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` (cosine, 0 to 1) and ``rejected`` for every whole text.

    ``lang_pred`` is ``und`` for null texts and texts without a letter, else the nearest language,
    also where the text is rejected as too far from it. Columns of those names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, rejected boolean")
    def found(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            names, scores, far = identify(batch.tolist(), shared.value)
            yield pd.DataFrame({"lang_pred": names, "score": scores, "rejected": far})

    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("lang_pred", "score", "rejected")]
    return docs.select(*kept, found(utf8("text")).alias("_found")).select(*kept, "_found.*")
