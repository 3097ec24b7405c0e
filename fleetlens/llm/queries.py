"""The operators applied to whole stored tables, each as a function of ``(spark, folder)``."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import chat, decontamination, language, neighbours, packing, prefixes, quality, simhash, toxicity, warc, whitening
from fleetlens.llm.labelled import held_out
from fleetlens.llm.staging import new_folder
from fleetlens.sources.tables import read_table

#: Scores from here on count as good text, and as toxic text.
GOOD, TOXIC = 0.3, 0.5


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format all conversations and read turns and loss text back from the result."""
    return chat.training_digest(chat.format_conversations(conversations))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its ids."""
    pieces = packing.pack(read_table(spark, folder, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labels outside the held-out fold."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = quality.with_quality(docs, *quality.train(docs, read_table(spark, folder, "labels")), "score")
    return scored.select("doc_id", held_out().alias("held_out"), "score").withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages and list what the archives hold, in order of URL and time."""
    files = warc.write_archives(read_table(spark, folder, "pages"), new_folder(spark, "warc"))
    return warc.capture_history(files).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at", "file", "offset"
    )


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents, with edit distance and passage."""
    return decontamination.leaked_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the languages outside the held-out fold."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    found = language.with_language(docs, language.train(docs))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels outside the held-out fold."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = toxicity.with_toxicity(docs, toxicity.train(docs, read_table(spark, folder, "labels")), "score")
    return scored.select("doc_id", held_out().alias("held_out"), "score").withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    vectors = read_table(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 100 = 0"))


def conversation_prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every distinct beginning of the conversations and what storing it once saves."""
    return prefixes.prefix_tree(turns, conversations).withColumnRenamed("saved_bytes", "saved_tokens")


def whitened_components(vectors: DataFrame) -> DataFrame:
    """A row for each vector (``vec_id, x``, whole numbers) and component, with the vector's deviation from
    the mean: ``n`` times its squared distance, in whole numbers, null beyond a long."""
    model, error = whitening.fit(vectors, "x")
    sums = model.sums.astype("int64")

    @F.pandas_udf("long")
    def deviation(points: pd.Series) -> pd.Series:
        apart = model.count * np.vstack(points.to_list()) - sums if len(points) else np.zeros((0, 0), "int64")
        fits = (apart.astype(float) ** 2).sum(1) < 9.2e18
        return pd.Series(np.where(fits, (apart * apart).sum(1), 0), dtype="Int64").mask(~fits)

    rows = whitening.with_whitened(vectors, model, "x").withColumn("deviation", deviation("x"))
    shares = F.array(*(F.lit(float(v / model.total)) for v in model.variances)).cast("array<double>")
    placed = rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return placed.select(
        "vec_id",
        (F.col("at") + 1).cast("int").alias("component"),
        F.lit(model.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("at")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
