"""Document fingerprints by one-permutation MinHash.

A text's five-word shingles are hashed once, and the leading bits of a hash name the bin
it falls into; each bin keeps its smallest hash.  An empty bin borrows from the first
filled one on a walk of its own through all bins (optimal densification), so texts that
fill the same bins borrow alike.  Of each bin only four low-order bits are stored, sixteen
bins to a 64-bit number: 128 bytes for each text, whatever its length.  Unequal bins still agree
in those bits once in sixteen times, which the estimated similarity corrects for.

Everything is built-in DataFrame functions on single rows: nothing is shuffled.

Defined results: words are split at white space and compared without regard to case;
a text of one to four words is one shingle; texts without words, null ones included,
have the same fingerprint, unlike all others.  Equal texts have equal fingerprints.
Very long texts are read whole; their shingle hashes must fit in memory, about as many
bytes as the text.  Rows that repeat and null ids don't matter, and an empty table stays empty.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
BIN_BITS = 8
BINS = 1 << BIN_BITS
#: Low-order bits kept of each bin, and bins packed into one 64-bit number.
KEPT_BITS = 4
PACKED = 64 // KEPT_BITS
#: A hash sorts by its bin; the rest of it is its value in the bin.
_VALUE_BITS = 64 - BIN_BITS
_VALUE = (1 << _VALUE_BITS) - 1


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def _shingles(text: Column) -> Column:
    """64-bit hashes of the text's shingles."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), lambda w: w != "")

    def of(ids: Column) -> Column:
        short = F.array(F.xxhash64(ids))
        starts = F.sequence(F.lit(0), F.size(ids) - SHINGLE_WORDS)
        full = F.transform(starts, lambda i: F.xxhash64(*(F.get(ids, i + j) for j in range(SHINGLE_WORDS))))
        return F.when(F.size(ids) < SHINGLE_WORDS, short).otherwise(full)

    return _let(F.transform(words, lambda w: F.xxhash64(w)), of)


def _filled(bins: Column) -> Column:
    """Each bin's value, mixed with its number; an empty (null) bin takes that of the first filled one on its walk."""
    # Each step turns other bits of the number, so all bins are met and no two borrowers stand at the same one.
    steps = [step * 167 % BINS for step in range(BINS)]

    def of(number: Column) -> Column:
        return F.xxhash64(F.coalesce(*(F.get(bins, number.bitwiseXOR(F.lit(step))) for step in steps)), number)

    return F.transform(F.sequence(F.lit(0), F.lit(BINS - 1)), of)


def fingerprint(text: Column) -> Column:
    """The text's fingerprint, an array of 64-bit numbers."""
    # A mark below each bin's values: whatever follows one is the bin's smallest value, or the next mark if it is empty.
    numbers = F.sequence(F.lit(-BINS // 2), F.lit(BINS // 2 - 1))
    marks = F.transform(numbers, lambda b: F.shiftleft(b.cast("long"), _VALUE_BITS))

    def smallest(ordered: Column) -> Column:
        found = F.filter(ordered, lambda h, i: F.get(ordered, i - 1).bitwiseAND(F.lit(_VALUE)) == 0)
        return F.transform(found, lambda h: F.nullif(h.bitwiseAND(F.lit(_VALUE)), F.lit(0)))

    def packed(filled: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.lit(BINS - 1), F.lit(PACKED)),
            lambda start: F.aggregate(
                F.slice(filled, start + 1, PACKED),
                F.lit(0).cast("long"),
                lambda bits, h: F.shiftleft(bits, KEPT_BITS).bitwiseOR(h.bitwiseAND(F.lit((1 << KEPT_BITS) - 1))),
            ),
        )

    bins = _let(F.sort_array(F.concat(_shingles(text), marks)), smallest)
    return _let(_let(bins, _filled), packed)


def similarity(a: Column, b: Column) -> Column:
    """Estimated share of common shingles of two texts, 0 to 1, from their fingerprints."""
    low = F.lit(0x1111111111111111)

    def unequal(x: Column, y: Column) -> Column:
        bits = x.bitwiseXOR(y)
        bits = bits.bitwiseOR(F.shiftrightunsigned(bits, 1))
        return F.bit_count(bits.bitwiseOR(F.shiftrightunsigned(bits, 2)).bitwiseAND(low))

    counts = F.zip_with(a, b, unequal)
    agree = 1 - F.aggregate(counts, F.lit(0), lambda total, c: total + c) / BINS
    chance = 2.0**-KEPT_BITS
    return F.greatest((agree - chance) / (1 - chance), F.lit(0.0))


def as_hex(prints: Column) -> Column:
    """A fingerprint as one string of hexadecimal digits."""
    return F.lower(F.array_join(F.transform(prints, lambda n: F.lpad(F.hex(n), 16, "0")), ""))


def add_fingerprints(documents: DataFrame, text: str = "text", out: str = "fingerprint") -> DataFrame:
    """The documents with their fingerprints in column ``out``, which replaces one of that name."""
    return documents.withColumn(out, fingerprint(documents[text]))
