"""The tree of shared conversation beginnings: which prefixes recur, and what storing them once saves.

Conversations are sorted by their turns, so those that begin alike lie next to each other, and how
many turns two neighbours share says how deep they part. Joining neighbours in order of falling depth
(union-find) builds the tree from its tips: each join makes a branching node. Every task does so for
a range of the order. Only the nodes on the paths of a range's first and last conversation can go on
in the next range; these are few, and are merged across ranges afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.staging import stage
from fleetlens.llm.text import utf8

#: Hex digits of a turn's checksum.
_DIGITS = 32
#: Ids of conversations that end at a node on a range's edge are passed on in rows of this many.
_IDS = 256

TREE = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
    "saved_bytes long, ends_sha256 string"
)
#: ``node`` names a node on a range's edge, ``parent`` such a node above, ``own_bytes`` its last turn's size,
#: ``ends`` a run of ids of conversations that end there.
_PARTS = f"{TREE}, node string, parent string, own_bytes long, ends string"
_NAMES = [part.split()[0] for part in _PARTS.split(", ")]
_TYPES = [pa.string() if part.endswith("string") else pa.int64() for part in _PARTS.split(", ")]


def _batch(rows: list[dict], names: list[str] = _NAMES) -> pa.RecordBatch:
    kinds = dict(zip(_NAMES, _TYPES))
    return pa.RecordBatch.from_arrays([pa.array([r.get(n) for r in rows], kinds[n]) for n in names], names)


def _digest(ids: list[int]) -> str:
    return hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()


def _shared(a: str, b: str) -> int:
    """How many turns two conversations have in common from the start."""
    low, high = 0, min(len(a), len(b)) // _DIGITS
    if a[: high * _DIGITS] == b[: high * _DIGITS]:
        return high
    while low < high:
        middle = (low + high + 1) // 2
        if a[: middle * _DIGITS] == b[: middle * _DIGITS]:
            low = middle
        else:
            high = middle - 1
    return low


class _Node:
    """A point where conversations part or end: those from ``first`` to ``last`` of the range pass it.

    ``leaves`` and ``saved`` sum up the complete nodes below. Nodes on the range's edges also have a ``name``,
    the running checksum of their turns, and that of the ``parent``."""

    __slots__ = ("depth", "first", "last", "least", "ends", "below", "leaves", "saved", "name", "parent")

    def __init__(self, depth: int, first: int, last: int, least: int) -> None:
        self.depth, self.first, self.last, self.least = depth, first, last, least
        self.ends: list[int] = []
        self.below: list[_Node] = []
        self.leaves = self.saved = 0
        self.name = self.parent = None


def _at(node: _Node, depth: int) -> _Node:
    """The node itself if it lies at ``depth``, else a new one there with ``node`` below."""
    if node.depth == depth:
        return node
    above = _Node(depth, node.first, node.last, node.least)
    above.below.append(node)
    return above


def range_tree(ids: list[int], keys: list[str]) -> _Node:
    """The tree of sorted conversations, given by their ids and turn checksums; returns its root."""
    top = []
    for i, (conv_id, key) in enumerate(zip(ids, keys)):
        top.append(_Node(len(key) // _DIGITS, i, i, conv_id))
        top[i].ends.append(conv_id)
    group = list(range(len(ids)))

    def find(i: int) -> int:
        while group[i] != i:
            group[i] = group[group[i]]
            i = group[i]
        return i

    shared = [_shared(a, b) for a, b in zip(keys, keys[1:])]
    for i in sorted(range(len(shared)), key=lambda i: -shared[i]):
        left, right = find(i), find(i + 1)
        into, other = _at(top[left], shared[i]), _at(top[right], shared[i])
        into.last, into.least = other.last, min(into.least, other.least)
        into.ends += other.ends
        into.below += other.below
        group[right], top[left] = left, into
    return _at(top[find(0)], 0)


def _edge_row(node: _Node, depth: int, name: str, parent: str | None, sizes: list[list[int]]) -> dict:
    own = sizes[node.last][depth - 1] if depth else 0
    row = {"node": name, "parent": parent, "conv_id": node.least, "depth": depth, "n_convs": node.last - node.first + 1, "own_bytes": own}
    if depth < node.depth:
        return row | {"n_children": 0, "n_leaves": 0, "saved_bytes": 0}
    return row | {"n_children": sum(child.name is None for child in node.below), "n_leaves": node.leaves, "saved_bytes": node.saved}


def tree_rows(ids: list[int], keys: list[str], sizes: list[list[int]]) -> Iterator[dict]:
    """Every node of a range's tree, also those with a single way on. Nodes on the edges, which may go on in
    other ranges, are named by their turns and hold only what this range adds to them."""
    order: list[tuple[_Node, _Node | None]] = [(range_tree(ids, keys), None)]
    for node, _ in order:
        order += [(child, node) for child in node.below]
    for node, above in order:
        if node.first == 0 or node.last == len(ids) - 1:
            node.name, node.parent = (above.name.copy(), above.name.hexdigest()) if above else (hashlib.md5(), None)
            for depth in range(above.depth + 1 if above else 1, node.depth + 1):
                node.name.update(keys[node.last][(depth - 1) * _DIGITS : depth * _DIGITS].encode())
                if depth < node.depth:
                    yield _edge_row(node, depth, node.name.hexdigest(), node.parent, sizes)
                    node.parent = node.name.hexdigest()
            for at in range(0, len(node.ends), _IDS):
                yield {"node": node.name.hexdigest(), "conv_id": node.ends[at], "ends": ",".join(map(str, node.ends[at : at + _IDS]))}
    for node, above in reversed(order):
        if node.name:
            yield _edge_row(node, node.depth, node.name.hexdigest(), node.parent, sizes)
            continue
        node.leaves = max(1, node.leaves)
        for depth in range(node.depth, above.depth, -1):
            node.saved += (node.last - node.first) * sizes[node.last][depth - 1]
            first, last = depth == above.depth + 1, depth == node.depth
            yield {
                "conv_id": node.least,
                "depth": depth,
                "parent_conv_id": above.least if first else node.least,
                "n_convs": node.last - node.first + 1,
                "n_children": len(node.below) if last else 1,
                "n_leaves": node.leaves,
                "saved_bytes": node.saved,
                "ends_sha256": _digest(node.ends if last else []),
                "parent": above.name.hexdigest() if first and above.name else None,
            }
        above.leaves += node.leaves
        above.saved += node.saved


def _range_tree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ids, keys, sizes = [], [], []
    for batch in batches:
        for column, values in zip(batch.columns, (ids, keys, sizes)):
            values += column.to_pylist()
    rows = tree_rows(ids, keys, sizes) if ids else iter(())
    while part := list(islice(rows, 10_000)):
        yield _batch(part)


def _merged_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Complete the nodes on the edges of ranges, deepest first. There are at most two paths a range."""
    nodes = {row["node"]: row for batch in batches for row in batch.to_pylist()}
    for row in sorted(nodes.values(), key=lambda r: -r["depth"]):
        row["n_leaves"] = max(1, row["n_leaves"])
        row["saved_bytes"] += (row["n_convs"] - 1) * row["own_bytes"]
        if above := nodes.get(row["parent"]):
            row["parent_conv_id"] = above["conv_id"]
            above["n_children"] += 1
            above["n_leaves"] += row["n_leaves"]
            above["saved_bytes"] += row["saved_bytes"]
    names = [n for n in _NAMES if n not in ("ends", "ends_sha256", "own_bytes")]
    if nodes:
        yield _batch(list(nodes.values()), names)


def _joined_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Checksum of all ids of each node, whose runs follow each other in order."""
    node, digest = None, None
    for batch in batches:
        for name, ends in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
            if name == node:
                digest.update(b",")
            else:
                if node:
                    yield _batch([{"node": node, "ends_sha256": digest.hexdigest()}], ["node", "ends_sha256"])
                node, digest = name, hashlib.sha256()
            digest.update(ends.encode())
    if node:
        yield _batch([{"node": node, "ends_sha256": digest.hexdigest()}], ["node", "ends_sha256"])


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """A row for every distinct beginning of a conversation, from the empty one (depth 0) on.

    ``turns`` has ``conv_id, turn, role, text``, a row per turn; ``conversations``, if given, adds ids
    (``conv_id``) that may have no turns. Turns go by number, those without one first; equal numbers
    go by checksum; null roles and texts are empty; turns without a conv_id are left out; other columns play
    no part; an empty table gives no rows. A conversation's checksums are held by one task.

    Returns ``conv_id`` (the smallest that begins so), ``depth`` in turns, ``parent_conv_id`` (that of
    the beginning one turn shorter), ``n_convs`` that begin so, ``n_children``, ``n_leaves`` (ways to go on to
    the end), ``saved_bytes`` (text that need not be stored again, from here on) and ``ends_sha256``, a
    checksum of the comma-separated ids of the conversations that end here.
    """
    role, text = F.coalesce("role", F.lit("")), utf8("text")
    code = F.md5(F.concat(F.octet_length(role).cast("string").cast("binary"), F.lit(":").cast("binary"), role.cast("binary"), text))
    entry = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn", code.alias("code"), F.octet_length(text).alias("bytes"))
    coded = turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), entry.alias("entry"))
    if conversations is not None:
        ids = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"))
        coded = coded.union(ids.withColumn("entry", F.lit(None).cast(coded.schema["entry"].dataType)))
    ordered = coded.groupBy("conv_id").agg(F.array_sort(F.collect_list("entry")).alias("entries"))
    keyed = ordered.select("conv_id", F.array_join("entries.code", "").alias("key"), F.col("entries.bytes").alias("sizes"))
    ranges = keyed.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id")
    parts = stage(ranges.mapInArrow(_range_tree, _PARTS), "prefixes")

    edges = parts.where("node is not null and ends is null").groupBy("node", "parent", "depth", "own_bytes")
    summed = edges.agg(F.min("conv_id").alias("conv_id"), *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_bytes")))
    schema = ", ".join(part for part in _PARTS.split(", ") if part.split()[0] not in ("ends", "ends_sha256", "own_bytes"))
    merged = stage(summed.coalesce(1).mapInArrow(_merged_edges, schema), "edges")
    runs = parts.where("ends is not null").select("node", "conv_id", "ends").repartition("node").sortWithinPartitions("node", "conv_id")
    ended = merged.join(runs.mapInArrow(_joined_ends, "node string, ends_sha256 string"), "node", "left")
    ended = ended.withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)))

    inner = parts.where("node is null").drop("node")
    above = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    placed = inner.join(above, "parent", "left").withColumn("parent_conv_id", F.coalesce("above", "parent_conv_id"))
    columns = [part.split()[0] for part in TREE.split(", ")]
    return placed.select(columns).union(ended.select(columns))
