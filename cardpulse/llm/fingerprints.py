"""Short fingerprints of texts whose agreement estimates how alike two texts are.

One-permutation MinHash: every five-word shingle is hashed once, the upper bits
of the hash name one of 256 bins, and each bin keeps its smallest hash. An empty
bin borrows from a filled one that is chosen by the bin's own fixed sequence of
probes (optimal densification), so that two texts with the same filled bins
borrow alike. Of every bin only the four lowest bits are stored, packed sixteen
to a number. Different hashes agree in four bits once in sixteen times, which
``likeness`` corrects for.

Everything here is a column expression, so a fingerprint can be selected,
filtered and joined like any other column.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
BIN_BITS, KEPT_BITS = 8, 4
BINS, PER_NUMBER = 1 << BIN_BITS, 64 // KEPT_BITS
# Hashes have 63 bits, so that they sort by bin as signed numbers.
REST_BITS = 63 - BIN_BITS
KEPT = (1 << KEPT_BITS) - 1
PROBES = 16
SPACES = r"[\x20\x09-\x0D]+"


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def shingles(text: Column | str) -> Column:
    """A 63-bit hash for every five consecutive words. A shorter text is one shingle, one without words has none."""

    def hashes(words: Column) -> Column:
        count = F.greatest(F.size(words) - (SHINGLE_WORDS - 1), F.least(F.size(words), F.lit(1)))

        def shingle(word: Column, i: Column) -> Column:
            return F.shiftrightunsigned(F.xxhash64(word, *[F.get(words, i + k) for k in range(1, SHINGLE_WORDS)]), 1)

        return F.transform(F.slice(words, F.lit(1), count), shingle)

    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    return bound(F.array_remove(F.split(text, SPACES), ""), hashes)


def _bin(value: Column) -> Column:
    return F.shiftright(value, REST_BITS)


def _smallest(hashes: Column) -> Column:
    """The smallest hash of each bin, in the order of the bins, and null for an empty one."""
    rest = (1 << REST_BITS) - 1
    # Every bin gets the largest number it can hold, so each occurs in the sorted list.
    last = F.array(*[F.lit((j << REST_BITS) + rest) for j in range(BINS)])

    def firsts(ordered: Column) -> Column:
        return F.filter(ordered, lambda value, i: F.coalesce(_bin(value) != _bin(F.get(ordered, i - 1)), F.lit(True)))

    return F.transform(bound(F.sort_array(F.concat(hashes, last)), firsts), lambda v: F.when(v.bitwiseAND(rest) != rest, v))


def _probe(j: Column, turn: int) -> Column:
    """The bin that bin ``j`` tries to borrow from in this turn."""
    return F.shiftrightunsigned(F.xxhash64(j, F.lit(turn)), 64 - BIN_BITS).cast("int")


def _densified(smallest: Column) -> Column:
    """The kept bits of every bin, borrowed where a bin is empty."""

    def fill(values: Column, filled: Column) -> Column:
        def own_or_borrowed(value: Column, j: Column) -> Column:
            tried = [F.get(values, _probe(j, turn)) for turn in range(PROBES)]
            # After the probes, the filled bin that comes first in an order of the empty bin's own.
            first = F.array_min(F.transform(filled, lambda v: F.struct(F.xxhash64(j, _bin(v)), v.alias("value"))))
            # Mixed with the bin, or a text of one shingle would hold the same four bits everywhere.
            borrowed = F.xxhash64(F.coalesce(*tried, first["value"]), j)
            return F.coalesce(value, borrowed).bitwiseAND(F.lit(KEPT))

        return F.transform(values, own_or_borrowed)

    return bound(smallest, lambda values: bound(F.array_compact(values), lambda filled: fill(values, filled)))


def fingerprint(text: Column | str) -> Column:
    """The fingerprint of a text: 256 bins of four bits in sixteen numbers.

    Texts with the same shingles have the same fingerprint, whatever their
    white space. Null and empty texts, and those of white space only, share
    the fingerprint of no shingles, in which every bit is set.
    """

    def number(bits: Column) -> Column:
        return F.aggregate(bits, F.lit(0).cast("long"), lambda so_far, own: F.shiftleft(so_far, KEPT_BITS).bitwiseOR(own))

    def packed(bits: Column) -> Column:
        return F.array(*[number(F.slice(bits, i + 1, PER_NUMBER)) for i in range(0, BINS, PER_NUMBER)])

    def of(hashes: Column) -> Column:
        nothing = F.array_repeat(F.lit(-1).cast("long"), BINS // PER_NUMBER)
        return F.when(F.size(hashes) == 0, nothing).otherwise(bound(_densified(_smallest(hashes)), packed))

    return bound(shingles(text), of)


def likeness(one: Column | str, other: Column | str) -> Column:
    """An estimate, from 0 to 1, of the share of shingles that two texts have in common, from their fingerprints.

    The estimate is unbiased but for the cut at 0; its standard error is at
    most 0.035 for texts of many shingles. Equal fingerprints give 1.
    """

    def differing(a: Column, b: Column) -> Column:
        """How many of the groups of four bits differ."""
        return bound(
            a.bitwiseXOR(b),
            lambda x: F.bit_count(
                x.bitwiseOR(F.shiftrightunsigned(x, 1))
                .bitwiseOR(F.shiftrightunsigned(x, 2))
                .bitwiseOR(F.shiftrightunsigned(x, 3))
                .bitwiseAND(F.lit(0x1111111111111111))
            ),
        )

    apart = F.aggregate(F.zip_with(one, other, differing), F.lit(0), lambda total, n: total + n)
    by_chance = 2.0**-KEPT_BITS
    return F.greatest(F.lit(0.0), 1 - apart / F.lit(BINS * (1 - by_chance)))


def as_text(packed: Column | str) -> Column:
    """A fingerprint as 256 hexadecimal digits, one for each bin."""
    return F.array_join(F.transform(packed, lambda number: F.lpad(F.lower(F.hex(number)), 16, "0")), "")


def fingerprints(docs: DataFrame) -> DataFrame:
    """``docs`` with a ``fingerprint`` column for its ``text``.

    Rows and other columns stay as they are; a column of that name is replaced.
    An empty table stays empty.
    """
    return docs.withColumn("fingerprint", fingerprint("text"))
