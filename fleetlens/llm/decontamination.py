"""Benchmark passages in documents, up to a share of edits.

An item of a benchmark may be edited in ``k`` places and still count as leaked. Cut into ``k + 1``
pieces, at least one piece must then survive untouched, so documents are searched for all pieces
at once, and only around a hit is the edit distance of the whole item computed.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.staging import restored, set_aside
from fleetlens.llm.text import utf8

#: Edits allowed, as a share of an item's characters.
ERROR_SHARE = 0.08
#: Items shorter than this, after normalisation, only count where they occur unedited, as whole words.
MIN_ITEM_BYTES = 24
#: Items of fewer words can't be told from chance and are ignored.
MIN_ITEM_WORDS = 3
#: Benchmark text held by a task at a time; larger benchmarks are searched in several blocks.
BLOCK_BYTES = 8 << 20

_TABLE = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))

LEAKS = "array<struct<item_id: bigint, distance: int, passage: string>>"


class Item(NamedTuple):
    item_id: int
    text: str
    budget: int


def normalised(text: bytes) -> str:
    """Lower-case letters and digits, everything else as single spaces; a character for each byte."""
    return b" ".join(text.translate(_TABLE).split()).decode("latin-1")


def pieces(text: str, budget: int) -> list[tuple[int, str]]:
    """``budget + 1`` consecutive pieces of nearly equal length, with their positions."""
    cuts = [len(text) * i // (budget + 1) for i in range(budget + 2)]
    return [(a, text[a:b]) for a, b in zip(cuts, cuts[1:])]


def best_match(pattern: str, text: str) -> tuple[int, int]:
    """Smallest edit distance of ``pattern`` to any part of ``text``, and where that part ends.

    Myers' algorithm: a column of the distance table as bits of two integers."""
    full, last = (1 << len(pattern)) - 1, 1 << len(pattern) - 1
    masks: dict[str, int] = {}
    for i, c in enumerate(pattern):
        masks[c] = masks.get(c, 0) | 1 << i
    up, down, distance = full, 0, len(pattern)
    best = (distance, 0)
    for at, c in enumerate(text, 1):
        equal = masks.get(c, 0)
        diagonal = (((equal & up) + up) ^ up) | equal | down
        right, left = down | ~(diagonal | up) & full, up & diagonal
        distance += bool(right & last) - bool(left & last)
        right, left = right << 1 & full, left << 1 & full
        up, down = left | ~(diagonal | right) & full, right & diagonal
        best = min(best, (distance, at))
    return best


class Searcher:
    """Finds the leaks of a block of items in a text."""

    def __init__(self, items: list[Item]) -> None:
        self.items = items
        places: dict[str, list[tuple[int, int]]] = {}
        for i, item in enumerate(items):
            for at, piece in pieces(item.text, item.budget):
                places.setdefault(piece, []).append((i, at))
        self.automaton = ahocorasick.Automaton()
        for piece, found in places.items():
            self.automaton.add_word(piece, (len(piece), found))
        self.automaton.make_automaton()

    def leaks(self, text: bytes) -> list[tuple[int, int, str]]:
        """Item, distance and passage of the best match of every leaked item."""
        body, best, tried = normalised(text), {}, {}
        for end, (length, found) in self.automaton.iter(body):
            for i, at in found:
                item = self.items[i]
                start, margin = end + 1 - length - at, 2 * item.budget
                if not item.budget and (body[start - 1 : start].strip() or body[end + 1 : end + 2].strip()):
                    continue
                # The window around an earlier hit this close already held every alignment.
                if i in tried and abs(start - tried[i]) <= item.budget:
                    continue
                tried[i] = start
                low = max(0, start - margin)
                distance, stop = best_match(item.text, body[low : start + len(item.text) + margin])
                if distance <= item.budget and distance < best.get(i, (item.budget + 1,))[0]:
                    best[i] = distance, body[max(low, low + stop - len(item.text)) : low + stop]
        return [(self.items[i].item_id, d, p.encode("latin-1").decode("utf-8", "ignore")) for i, (d, p) in sorted(best.items())]


def benchmark_blocks(benchmark: DataFrame, error_share: float = ERROR_SHARE) -> Iterator[list[Item]]:
    """The benchmark's items in blocks of bounded size. Null and too short items are left out."""
    block, size = [], 0
    rows = benchmark.where("text is not null and item_id is not null").select(F.col("item_id").cast("long"), utf8("text"))
    for item_id, text in rows.distinct().toLocalIterator():
        text = normalised(bytes(text))
        if text.count(" ") + 1 >= MIN_ITEM_WORDS:
            if size + len(text) > BLOCK_BYTES and block:
                yield block
                block, size = [], 0
            block.append(Item(item_id, text, int(len(text) * error_share) if len(text) >= MIN_ITEM_BYTES else 0))
            size += len(text)
    if block:
        yield block


def with_leaks(docs: DataFrame, benchmark: DataFrame, column: str = "leaks", error_share: float = ERROR_SHARE) -> DataFrame:
    """Add the benchmark items that each whole text contains, as an array of ``item_id``, edit
    ``distance`` and the ``passage`` in normalised form.

    Null and empty texts contain none. A column already named ``column`` is replaced, all others
    are kept. Items that repeat an item_id are all searched for.
    """
    context = docs.sparkSession.sparkContext
    found = F.array().cast(LEAKS)
    for block in benchmark_blocks(benchmark, error_share):
        found = F.concat(found, _leaks_of(context.broadcast(block))(utf8("text")))
    return docs.withColumn(column, found)


def _leaks_of(shared):
    @F.pandas_udf(LEAKS)
    def leaks(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        searcher = Searcher(shared.value)
        for batch in texts:
            yield pd.Series([[dict(zip(("item_id", "distance", "passage"), leak)) for leak in searcher.leaks(text)] for text in batch])

    return leaks


def leaked_items(docs: DataFrame, benchmark: DataFrame, error_share: float = ERROR_SHARE) -> DataFrame:
    """``doc_id, item_id, distance, passage`` for every document and benchmark item it contains."""
    found = with_leaks(docs.select("doc_id", "text"), benchmark, "leaks", error_share)
    return found.select("doc_id", F.inline("leaks"))


def drop_leaking(docs: DataFrame, benchmark: DataFrame, error_share: float = ERROR_SHARE) -> DataFrame:
    """The documents that contain no benchmark item, with their columns."""
    found = with_leaks(set_aside(docs, "text"), benchmark, "leaks", error_share)
    return restored(found.where(F.size("leaks") == 0), docs.columns, "text")
