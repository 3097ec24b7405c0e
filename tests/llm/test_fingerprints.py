"""Document fingerprints: equality, insertion and deletion of paragraphs, and likeness, on made-up texts."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from fleetlens.llm.fingerprints import as_text, fingerprint, likeness, minus, plus


def paragraphs(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return [" ".join("".join(rng.choices("abcdefghij", k=5)) + rng.choice([",", ".", ""]) for _ in range(12)) for _ in range(count)]


def marks(spark, texts: list[str | None]) -> list[list[int]]:
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    return [r.mark for r in docs.select("doc_id", fingerprint("text").alias("mark")).orderBy("doc_id").collect()]


def test_only_the_paragraphs_count(spark):
    parts = paragraphs(1, 9)
    text, turned = "\n".join(parts), "\r\n \n".join(reversed(parts))
    found = marks(spark, [text, turned, "\n".join(parts[1:]), text + "\n" + parts[0], text.replace(", ", ". ", 1), None, "", "\n \n"])
    assert found[0] == found[1] and found[5] == found[6] == found[7] == [0] * len(found[0])
    assert len({tuple(f) for f in found}) == 5


def test_insertion_and_deletion(spark):
    """Far more repeats of one paragraph than a place can count still cancel out."""
    parts = paragraphs(2, 6) + ["again"] * 20_000
    docs = spark.createDataFrame([("\n".join(parts), "\n".join(parts[:3]), "\n".join(parts[3:]))], "whole string, a string, b string")
    row = docs.select(*(fingerprint(c).alias(c) for c in docs.columns)).select("*", plus(F.col("a"), F.col("b")).alias("sum"), minus(F.col("whole"), F.col("a")).alias("rest")).first()
    assert row["sum"] == row.whole and row.rest == row.b


def test_likeness_follows_the_shared_part(spark):
    rows = []
    for shared in (0, 10, 20, 30, 40):
        for i in range(20):
            common = paragraphs(100 + i, shared)
            rows.append((shared / 40, "\n".join(common + paragraphs(200 + i, 40 - shared)), "\n".join(common + paragraphs(300 + i, 40 - shared))))
    rows += [(1.0, None, ""), (0.0, "", "text")]
    pairs = spark.createDataFrame(rows, "share double, a string, b string").repartition(4)
    found = pairs.select("share", fingerprint("a").alias("a"), fingerprint("b").alias("b")).select("share", likeness(F.col("a"), F.col("b")).alias("near")).collect()
    assert all(0 <= r.near <= 1 and abs(r.near - r.share) < 0.35 for r in found)
    for share in {r.share for r in found}:
        near = [r.near for r in found if r.share == share]
        assert abs(sum(near) / len(near) - share) < 0.08
    assert all(r.near == 1 for r in found if r.share == 1)


def test_text_form(spark):
    row = spark.createDataFrame([("one\ntwo",)], "text string").select(fingerprint("text").alias("f")).select("f", as_text(F.col("f")).alias("hex")).first()
    assert [int(row.hex[i : i + 16], 16) for i in range(0, len(row.hex), 16)] == row.f


def test_an_empty_table(spark):
    assert spark.createDataFrame([], "text string").select(fingerprint("text")).count() == 0
