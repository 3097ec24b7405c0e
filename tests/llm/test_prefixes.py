"""The prefix tree of conversations against one built from lists, on made-up turns."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from fleetlens.llm.prefixes import prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string, key int, node string"


@pytest.fixture
def many_ranges(spark):
    """Small ranges aren't merged, so that the tree spans several."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    yield spark
    spark.conf.set(name, before)


def tree(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, ends, below = defaultdict(list), defaultdict(list), defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
        ends[tuple(turns)].append(conv_id)
    for start in members:
        if start:
            below[start[:-1]].append(start)

    def total(start: tuple, value) -> int:
        return value(start) + sum(total(child, value) for child in below[start])

    rows = set()
    for start, ids in members.items():
        saved = total(start, lambda s: (len(members[s]) - 1) * len(s[-1][1].encode()) if s else 0)
        digest = hashlib.sha256(",".join(map(str, ends[start])).encode()).hexdigest()
        rows.add((ids[0], len(start), members[start[:-1]][0] if start else None, len(ids), len(below[start]), total(start, lambda s: not below[s]), saved, digest))
    return rows


def found(spark, conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    rows = [(c, None if i == 0 else i, role or None, text or None, 1, "clash") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations] + [(None,)], "conv_id long")
    got = [tuple(r) for r in prefix_tree(spark.createDataFrame([*rows, (None, 1, "user", "lost", 1, "")], SCHEMA).repartition(3), ids).collect()]
    assert len(got) == len(set(got))
    return set(got)


@pytest.mark.parametrize("seed", range(3))
def test_random_conversations(many_ranges, seed):
    rng = random.Random(seed)
    conversations = {i * 3: [(rng.choice(["user", "assistant", ""]), rng.choice(["", "yes", "é", "no"])) for _ in range(rng.randrange(6))] for i in range(150)}
    assert found(many_ranges, conversations) == tree(conversations)


def test_copies_and_long_conversations_span_ranges(many_ranges):
    """Made-up: most conversations are equal, some go on from there, one is long."""
    common = [("user", "hello"), ("assistant", "ünder")]
    conversations = {i: common for i in range(900)} | {i: [*common, ("user", str(i % 7))] for i in range(900, 1000)}
    conversations[5000] = [*common, *(("user", str(i)) for i in range(300))]
    conversations[5001] = []
    assert found(many_ranges, conversations) == tree(conversations)


def test_an_empty_table(spark):
    assert prefix_tree(spark.createDataFrame([], SCHEMA)).count() == 0
