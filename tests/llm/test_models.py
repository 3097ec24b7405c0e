"""Held-out accuracy of the text models on small made-up corpora, and odd inputs."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlens.llm import language, quality, toxicity
from fleetlens.llm.labelled import held_out, training_rows

# Made up for the tests: one word stands for toxic text, marks stand for junk.
PLAIN = "the river runs past old houses and green fields where people walk every day".split()
OTHER = "der fluss fliesst durch alte felder und die leute gehen jeden tag über wiesen".split()


def corpus(spark, count=400):
    rng = random.Random(1)
    docs, labels = [], []
    for i in range(count):
        parts = [rng.choice(PLAIN if i % 2 else OTHER) for _ in range(rng.randint(20, 80))]
        toxic, junk = i % 5 == 1, i % 3 == 0
        if toxic:
            parts.insert(rng.randrange(len(parts)), "zorbish")
        if junk:
            parts = [p + "##" for p in parts]
        docs.append((i, " ".join(parts), "en" if i % 2 else "de", 1.0))
        labels.append((i, int(not junk), int(toxic)))
    docs += [(900, None, None, 1.0), (901, "", "en", 1.0), (902, "12 !?", None, 1.0), (903, "river " * 200_000, None, 1.0)]
    return (
        spark.createDataFrame(docs, "doc_id long, text string, lang string, score double").repartition(3),
        spark.createDataFrame([*labels, labels[0], (900, None, None)], "doc_id long, quality int, toxic int"),
    )


def accuracy(scored, labels, target, column, limit=0.5):
    right = (F.col(column) >= limit).cast("int") == F.col(target)
    return scored.where(held_out()).join(labels.distinct(), "doc_id").where(f"{target} is not null").agg(F.avg(right.cast("int"))).first()[0]


def test_toxicity_on_held_out_documents(spark):
    docs, labels = corpus(spark)
    model = toxicity.train(docs, labels)
    scored = toxicity.with_toxicity(docs, model, "score")
    assert accuracy(scored, labels, "toxic", "score") > 0.95
    assert scored.columns == docs.columns and scored.where("score between 0 and 1").count() == docs.count()


def test_rare_toxic_words_get_a_weight():
    """A word of five toxic texts among fifty counts."""
    examples = [np.array([i + 100, 7] if i < 5 else [i + 100]) for i in range(50)]
    model = toxicity.fit_ftrl(examples, [int(i < 5) for i in range(50)])
    assert model.features.tolist() == [7] and model.weights[0] > 0


def test_quality_on_held_out_documents(spark):
    docs, labels = corpus(spark)
    scored = quality.with_quality(docs, *quality.train(docs, labels), "score")
    assert accuracy(scored, labels, "quality", "score") > 0.95
    assert scored.where("score between 0 and 1").count() == docs.count()


def test_language_on_held_out_documents(spark):
    docs, _ = corpus(spark)
    found = language.with_language(docs, language.train(docs)).cache()
    assert found.where(held_out()).where("lang is not null and text <> ''").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98
    odd = {r.doc_id: r.lang_pred for r in found.where("doc_id >= 900").collect()}
    assert odd == {900: "und", 901: "und", 902: "und", 903: "en"}


def test_far_texts_are_rejected(spark):
    docs, _ = corpus(spark)
    model = language.train(docs)
    _, _, far = language.identify([" ".join(PLAIN * 3).encode(), "ξενη γλωσσα που δεν ειναι γνωστη".encode()], model)
    assert far.tolist() == [False, True]


@pytest.mark.parametrize("target", ["quality", "toxic"])
def test_learns_only_from_rows_that_are_not_held_out(spark, target):
    docs, labels = corpus(spark)
    rows = training_rows(docs, labels, target, 50, 10_000)
    assert rows.count() == 50 and rows.where(held_out()).count() == 0


def test_without_labels_or_documents(spark):
    docs, labels = corpus(spark, 20)
    none = labels.limit(0)
    assert {r.score for r in toxicity.with_toxicity(docs, toxicity.train(docs, none), "score").collect()} == {0.5}
    assert {r.score for r in quality.with_quality(docs, *quality.train(docs, none), "score").collect()} == {0.5}
    empty = docs.limit(0)
    assert language.with_language(empty, language.train(empty)).count() == 0


def test_language_model_ignores_held_out_texts(spark):
    docs, _ = corpus(spark, 150)
    changed = docs.withColumn("text", F.when(held_out(), "ganz anders").otherwise(F.col("text")))
    one, two = language.train(docs), language.train(changed)
    assert np.array_equal(one.idf, two.idf) and np.allclose(one.centroids, two.centroids) and one.languages == two.languages


def test_a_language_without_letters_is_not_learned(spark):
    docs, _ = corpus(spark, 60)
    digits = spark.createDataFrame([(i, "12 34", "num", 1.0) for i in range(1000, 1020)], docs.schema)
    assert set(language.train(docs.union(digits)).languages) == {"de", "en"}
