"""Document fingerprints that add up: a homomorphic hash of a text's paragraphs.

Every paragraph stands for wide vectors of 1 and -1, hashed from its whole text and from each of its
phrases. A document's fingerprint is the sum of these vectors, each place modulo a power of two. So the
order of paragraphs doesn't matter, a paragraph is inserted or deleted by adding or subtracting its own
fingerprint, and the size of the difference of two fingerprints tells how much of the texts differs.
Everything here is a column expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlens.llm.text import once

#: Bits of a place. Four places share a long; the two spare bits of each take up carries.
PLACE_BITS = 14
#: Hashes of a paragraph or phrase; each gives 64 places.
HASHES = 2
PLACES = 64 * HASHES

_ONES = 0x0001_0001_0001_0001
_PLACE = (1 << PLACE_BITS) - 1
_KEPT = _ONES * _PLACE
_PHRASE_END = r"[\p{P}\p{S}]+\s*"


def _long(value: int) -> Column:
    return F.lit(value).cast("long")


def _hashes(text: Column) -> Column:
    """A hash of every paragraph and of every phrase in it. Blank paragraphs and phrases don't count."""
    paragraphs = F.filter(F.split(text, "[\r\n]+"), lambda p: p.rlike(r"(?U)\S"))

    def hashed(paragraph: Column) -> Column:
        phrases = F.filter(F.split(paragraph, _PHRASE_END), lambda s: s != "")
        return F.concat(F.array(F.xxhash64(F.lit("paragraph"), paragraph)), F.transform(phrases, lambda s: F.xxhash64(s)))

    return F.flatten(F.transform(paragraphs, hashed))


def fingerprint(text: str | Column) -> Column:
    """Fingerprint of a text column as an array of longs, each holding four places.

    A null text counts as empty, and a text without any word gives zeros. Texts with the same
    paragraphs in another order have the same fingerprint; so have texts that differ in blank lines only.
    """
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    shifts = F.array(*(F.lit(i) for i in range(16)))

    def added(ones: Column, hashed: Column) -> Column:
        # Each shift puts 4 of the hash's 64 bits at the places of one long.
        return F.zip_with(ones, shifts, lambda n, i: (n + F.call_function("shiftrightunsigned", hashed, i).bitwiseAND(_long(_ONES))).bitwiseAND(_long(_KEPT)))

    def summed(hashes: Column) -> Column:
        more = [hashes]
        for _ in range(1, HASHES):
            more.append(F.transform(more[-1], lambda h: F.xxhash64(h)))
        ones = F.concat(*(F.aggregate(h, F.array_repeat(_long(0), 16), added) for h in more))
        # As many ones as counted, and -1 for every other vector: twice the ones less all.
        count = F.size(hashes).cast("long").bitwiseAND(_long(_PLACE)) * _long(_ONES)
        return once(count, lambda c: F.transform(ones, lambda n: _less(F.shiftleft(n, 1).bitwiseAND(_long(_KEPT)), c)))

    return once(_hashes(text), summed)


def _less(a: Column, b: Column) -> Column:
    """Difference of the places of two longs. With the bit above each place set, none borrows from the next."""
    return (a.bitwiseOR(_long(_ONES << PLACE_BITS)) - b).bitwiseAND(_long(_KEPT))


def plus(a: Column, b: Column) -> Column:
    """Fingerprint of both texts' paragraphs together: paragraphs of ``b`` are inserted."""
    return F.zip_with(a, b, lambda x, y: (x + y).bitwiseAND(_long(_KEPT)))


def minus(a: Column, b: Column) -> Column:
    """Fingerprint of the paragraphs of ``a`` without those of ``b``, which it must hold."""
    return F.zip_with(a, b, _less)


def _size(fingerprint: Column) -> Column:
    """Sum of the squares of all places: about ``PLACES`` times the number of vectors, if all differ."""
    half = 1 << PLACE_BITS - 1

    def added(total: Column, packed: Column) -> Column:
        signed = [F.shiftright(packed, at).bitwiseAND(_long(_PLACE)).bitwiseXOR(_long(half)) - half for at in (0, 16, 32, 48)]
        return total + sum(x * x for x in signed)

    return F.aggregate(fingerprint, _long(0), added)


def likeness(a: Column, b: Column) -> Column:
    """How much of two texts is the same, from 0 to 1, estimated from their fingerprints.

    Equal fingerprints give 1, those of two empty texts included; unrelated texts lie near 0, with an
    error of about one over the root of ``PLACES``."""
    parts = once(F.try_divide(_size(minus(a, b)), _size(a) + _size(b)), lambda share: F.greatest(F.lit(0.0), 1 - share))
    return F.when(a == b, 1.0).otherwise(parts)


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as lower-case hex digits, 16 for each long."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lower(F.lpad(F.hex(x), 16, "0"))), "")
