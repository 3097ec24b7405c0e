"""Packing documents into training sequences along a space-filling curve.

Each document gets a vector from its hashed tokens, projected to a few dimensions. Sorting by the
position on a Hilbert curve through that space puts similar documents next to each other, and
neighbours are packed into the same sequences. Documents are cut where a sequence is full, so
sequences carry no padding; what is left at the end of a range of the curve is cut into sequences
whose lengths are powers of two.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.staging import stage
from fleetlens.llm.text import utf8

SEQUENCE_TOKENS = 2048
#: Closes every document.
END_TOKEN = 1
#: Dimensions of the curve's space and bits of each coordinate.
AXES, BITS = 4, 12
#: A worker remembers the token ids of this many white-space separated pieces, and of this many parts of them,
#: which cost more to find again. It keeps them between tasks, so both count towards an executor's memory.
_PIECES, _PARTS = 200_000, 400_000
#: Latin text without control characters: its pieces are cut and lower-cased here as the tokenizer would.
_LATIN = re.compile("[!-~\u00a1-\u00ac\u00ae-\u024f]+")

#: Stands for a line break among token ids, which are smaller.
_GAP = 2**32 - 1
_BETWEEN = _GAP.to_bytes(4, "little")

PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


class TextTokenizer:
    """Token ids of UTF-8 texts, for tokenizers that never join characters across white space.

    White-space separated pieces recur, so each is tokenized once and its ids are kept as bytes. If the tokenizer
    ignores case and cuts pieces by a pattern, the parts of new pieces are mostly known as well.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        # Spark runs a task per core already.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[bytes, bytes] = {}
        self.parts: dict[str, bytes] = {}
        layout = json.loads(self.tokenizer.to_str())
        steps = [step["type"] for step in (layout["normalizer"] or {}).get("normalizers", [])]
        cutter = next(iter((layout["pre_tokenizer"] or {}).get("pretokenizers", [])), {})
        cuts = steps == ["NFC", "Replace", "Lowercase"] and cutter.get("type") == "Split" and cutter["invert"] and cutter["behavior"] == "Removed"
        self.cut = regex.compile("\n|" + cutter["pattern"]["Regex"]).findall if cuts else None
        self.marks = [token["content"] for token in layout["added_tokens"]]
        suffix = layout["model"].get("end_of_word_suffix")
        vocabulary = self.tokenizer.get_vocab() if cuts and suffix else {}
        #: Whether a token ends a part, by its id.
        self.ends = np.zeros(max(vocabulary.values(), default=-1) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True

    def _encoded(self, texts: list[str]) -> Iterator[bytes]:
        return (array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False))

    def _encoded_parts(self, parts: list[str]) -> Iterable[bytes]:
        """Token ids of each part. Encoding all as one text is faster, if their last tokens tell them apart."""
        if len(self.ends):
            ids = np.frombuffer(next(self._encoded([" ".join(parts)])), "<u4")
            ends = np.flatnonzero(self.ends[ids]) + 1
            if len(ends) == len(parts) and ends[-1:].sum() == len(ids):
                data, at = ids.tobytes(), [0, *(4 * ends).tolist()]
                return [data[a:b] for a, b in pairwise(at)]
        return self._encoded(parts)

    def _known_parts(self, texts: list[str]) -> list[bytes] | None:
        """Token ids of Latin pieces, put together from those of their parts. ``None`` if they can't be cut as one text."""
        parts = self.cut("\n".join(texts).lower())
        if parts.count("\n") != len(texts) - 1:
            return None
        if len(self.parts) > _PARTS:
            self.parts = {}
        self.parts["\n"] = _BETWEEN
        new = list(set(parts).difference(self.parts))
        self.parts.update(zip(new, self._encoded_parts(new)))
        data = b"".join(map(self.parts.__getitem__, parts))
        gaps = (4 * np.flatnonzero(np.frombuffer(data, "<u4") == _GAP)).tolist()
        return [data[a:b] for a, b in zip([0, *(gap + 4 for gap in gaps)], [*gaps, len(data)])]

    def _learn(self, pieces: list[bytes]) -> None:
        joined = b"\n".join(pieces).decode("utf-8", "replace")
        texts = joined.split("\n")
        if self.cut and not any(mark in joined for mark in self.marks):
            latin = [match is not None for match in map(_LATIN.fullmatch, texts)]
            found = self._known_parts(list(compress(texts, latin))) if any(latin) else None
            if found is not None:
                self.known.update(zip(compress(pieces, latin), found))
                other = [not plain for plain in latin]
                pieces, texts = list(compress(pieces, other)), list(compress(texts, other))
        self.known.update(zip(pieces, self._encoded(texts)))

    def ids(self, texts: pa.BinaryArray) -> list[np.ndarray]:
        split = pc.ascii_split_whitespace(texts.view(pa.string()))
        recurring = split.flatten().dictionary_encode()
        pieces = recurring.dictionary.view(pa.binary()).to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > _PIECES:
            self.known = {}
        # White space at either end of a text leaves an empty piece.
        self.known[b""] = b""
        new = [piece for piece in pieces if piece not in self.known]
        if new:
            self._learn(new)
        found = [self.known[piece] for piece in pieces]
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        starts, order = np.cumsum(sizes) - sizes, recurring.indices.to_numpy()
        lengths = sizes[order]
        ends = np.append(0, np.cumsum(lengths))
        places = np.arange(ends[-1]) + np.repeat(starts[order] - ends[:-1], lengths)
        ids = np.frombuffer(b"".join(found), "<u4")[places]
        offsets = split.offsets.to_numpy()
        return np.split(ids, ends[offsets[1:-1] - offsets[0]])


@cache
def text_tokenizer(path: str) -> TextTokenizer:
    """The worker's own tokenizer for a file: what one task has learned serves the next."""
    return TextTokenizer(path)


def projections(ids: np.ndarray) -> np.ndarray:
    """Pseudo-random coordinates in [-1, 1] of each token id, one column per axis."""
    mixed = ids.astype(np.uint64)[:, None] * np.uint64(0x9E3779B97F4A7C15) + np.arange(1, AXES + 1, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return ((mixed >> np.uint64(40)).astype(np.float32)) / np.float32(1 << 23) - 1


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position on the Hilbert curve of points with whole coordinates below ``2**bits``.

    ``points`` has a row per point. Neighbouring positions differ by one in one coordinate.
    """
    axes = [points[:, i].astype(np.int64) for i in range(points.shape[1])]
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for i, axis in enumerate(axes):
            turned = (axis >> level & 1).astype(bool)
            swap = np.where(turned, 0, (axes[0] ^ axis) & low)
            axes[0] = np.where(turned, axes[0] ^ low, axes[0] ^ swap)
            axes[i] = axes[i] ^ swap if i else axes[0]
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    flip = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(axes[-1] >> level & 1, (1 << level) - 1, 0)
    key = np.zeros_like(axes[0])
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            key = key << 1 | ((axis ^ flip) >> level & 1)
    return key


def tokenized(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id, curve_key, ids`` of every document, the ids compressed."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, packer = text_tokenizer(tokenizer_path), zstandard.ZstdCompressor(level=1)
        table = projections(np.arange(1 << 16))
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                ids = tokenizer.ids(part.column(1))
                means = np.array([table[i & 0xFFFF].mean(0) if len(i) else np.zeros(AXES) for i in ids])
                cells = np.clip((np.clip(means * 2, -1, 1) + 1) * (1 << BITS - 1), 0, (1 << BITS) - 1)
                closed = [np.append(i, np.uint32(END_TOKEN)).astype("<u4") for i in ids]
                # Most ids use two bytes of four: stored byte plane by byte plane they compress better.
                packed = [packer.compress(i.view(np.uint8).reshape(-1, 4).T.tobytes()) for i in closed]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(hilbert_keys(cells)), pa.array(packed, pa.binary())], ["doc_id", "curve_key", "ids"]
                )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), utf8("text").alias("text")).mapInArrow(run, "doc_id long, curve_key long, ids binary")


def _powers_of_two(total: int) -> list[int]:
    return [1 << b for b in range(total.bit_length() - 1, -1, -1) if total >> b & 1]


class _Sequences:
    """Cuts a run of documents into sequences and numbers them from ``first_id``."""

    def __init__(self, first_id: int, tokens: int) -> None:
        self.next_id, self.tokens, self.waiting, self.held = first_id, tokens, [], 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> Iterator[tuple]:
        at = 0
        while at < len(ids):
            take = min(len(ids) - at, self.tokens - self.held)
            self.waiting.append((doc_id, at, ids[at : at + take], len(ids)))
            self.held += take
            at += take
            if self.held == self.tokens:
                yield from self._sequence(self.waiting)
                self.waiting, self.held = [], 0

    def _sequence(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for doc_id, start, ids, doc_tokens in pieces:
            yield doc_id, start, len(ids), doc_tokens, self.next_id, offset, ids.tobytes()
            offset += len(ids)
        self.next_id += 1

    def close(self) -> Iterator[tuple]:
        """Cut what is left into sequences of power-of-two lengths."""
        rest, sizes = self.waiting, _powers_of_two(self.held)
        for size in sizes:
            part = []
            while size:
                doc_id, start, ids, doc_tokens = rest.pop(0)
                part.append((doc_id, start, ids[:size], doc_tokens))
                if len(ids) > size:
                    rest.insert(0, (doc_id, start + size, ids[size:], doc_tokens))
                size -= len(part[-1][2])
            yield from self._sequence(part)


def pack(docs: DataFrame, tokenizer_path: str | None = None, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack every whole text into sequences of at most ``sequence_tokens`` tokens.

    ``tokenizer_path`` names a tokenizer file that every worker can read; by default it is
    ``word_bpe_49k.json`` in the folder named by ``TOKENIZER_DIR``. Its ids must lie below 2**32.

    Returns one row per piece of a document: ``doc_id``, ``start`` (the document's tokens before
    it), ``length``, ``doc_tokens`` (with the closing token), ``sequence_id``, ``offset`` (tokens
    before it in its sequence) and ``ids`` (little-endian unsigned 32-bit token ids). Null and
    empty texts are a closing token alone. Rows that repeat a doc_id are packed separately; other
    columns play no part; an empty table gives no rows.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = _Sequences(TaskContext.get().partitionId() << 40, sequence_tokens)
        unpacker = zstandard.ZstdDecompressor()
        names = [part.split()[0] for part in PIECES.split(", ")]
        kinds = [pa.int64()] * 6 + [pa.binary()]

        def table(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

        rows: list[tuple] = []
        for batch in batches:
            for doc_id, packed in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
                planes = np.frombuffer(unpacker.decompress(packed), np.uint8).reshape(4, -1)
                rows += sequences.add(doc_id, np.ascontiguousarray(planes.T).view("<u4").ravel())
                if len(rows) >= 2000:
                    yield table(rows)
                    rows = []
        rows += sequences.close()
        if rows:
            yield table(rows)

    ordered = stage(tokenized(docs, path), "tokens").repartitionByRange("curve_key", "doc_id")
    return ordered.sortWithinPartitions("curve_key", "doc_id").mapInArrow(run, PIECES)
