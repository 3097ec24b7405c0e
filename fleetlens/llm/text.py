"""Words of many texts at once, as numpy arrays of 64-bit hashes.

A batch of UTF-8 texts is laid end to end and cut into tokens by byte class. The hash of a token
comes from running sums of a polynomial over the bytes, so the cost is a few array passes,
however many tokens there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Texts are hashed in slices of about this many bytes, so that the arrays stay in cache.
SLICE_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C15
_BYTES = np.arange(256)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_LETTER = _UPPER | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_SPACE = _BYTES <= 32

#: Byte classes; class 0 separates tokens. Letters take in every byte of a non-ASCII character.
WORDS = (_LETTER | _DIGIT).astype(np.uint8)
WORDS_AND_MARKS = np.select([_SPACE, _LETTER, _DIGIT], [0, 1, 2], 3).astype(np.uint8)
_FOLDED = np.where(_UPPER, _BYTES + 32, _BYTES).astype(np.uint8)


class Tokens(NamedTuple):
    """Hashes of a slice's tokens in text order, and each token's text as a position in the slice."""

    hashes: np.ndarray
    owner: np.ndarray


def utf8(column: str | Column) -> Column:
    """A text column as bytes, null as empty."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit("")).cast("binary")


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used: as an array's only element."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def slices(texts: list[bytes], limit: int = SLICE_BYTES, most: int = 1 << 16) -> Iterator[tuple[int, list[bytes]]]:
    """Cut ``texts`` into runs of about ``limit`` bytes and at most ``most`` texts, each with the
    position of its first text."""
    first = size = 0
    for i, text in enumerate(texts):
        if i - first == most or size and size + len(text) > limit:
            yield first, texts[first:i]
            first, size = i, 0
        size += len(text) + 1
    if first < len(texts):
        yield first, texts[first:]


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


class _Powers:
    """Powers of the polynomial's base and of its inverse, kept for the longest slice so far."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def of(cls, size: int) -> tuple[np.ndarray, np.ndarray]:
        if size > len(cls.up):
            size = max(size, 2 * SLICE_BYTES)
            cls.up, cls.down = (
                np.cumprod(np.append(np.uint64(1), np.full(size, base, np.uint64)), dtype=np.uint64)
                for base in (_BASE, pow(_BASE, -1, 2**64))
            )
        return cls.up, cls.down


def tokens(texts: list[bytes], classes: np.ndarray = WORDS, fold_case: bool = True) -> Tokens:
    """Hash every maximal run of bytes of one class; equal runs have equal hashes everywhere."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    kind = classes[data]
    starts = np.concatenate(([0], np.flatnonzero(kind[1:] != kind[:-1]) + 1))
    ends = np.concatenate((starts[1:], [len(data)]))
    kept = kind[starts] != 0
    starts, ends = starts[kept], ends[kept]
    up, down = _Powers.of(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_FOLDED[data] if fold_case else data) * up[: len(data)] + up[: len(data)], out=sums[1:])
    text_ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)
    return Tokens(mixed((sums[ends] - sums[starts]) * down[starts]), np.searchsorted(text_ends, starts, "right"))
