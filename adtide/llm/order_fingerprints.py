"""Document fingerprints that are sensitive to edit distance: order MinHash.

A text is a sequence of words, and every run of ``run_words`` of them is numbered by how
often it occurred before, so repeated passages count each time.  The hashes of these numbered
runs are dealt to ``bins`` ranges.  Of each range the ``chosen`` smallest runs are taken, put
back into the order in which they stand in the text, and hashed together.  Two texts agree in
a range only if they share its smallest runs and have them in the same order, so moved
passages count as edits, unlike in a fingerprint of plain sets.

Everything is an expression over one row: no text is split over rows or moved, and the work
grows with n log n of its words.

Defined results for odd input: a null text is an empty text; a text with fewer words than a
run is one run; a text without words has an empty fingerprint, which is like another empty
one and unlike all others; an empty table gives an empty result; an input column named like
the new one is replaced, and rows that repeat an id are handled one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RUN_WORDS, BINS, CHOSEN = 3, 64, 2
_SPACE = " \t\n\x0b\f\r"


def _placed(code: Column, at: Column) -> Column:
    """A hash (upper half) and a position (lower half) in one number, which sorts fast."""
    return F.shiftleft(F.shiftright(code, 32), 32).bitwiseOR(at.cast("long"))


def _lower(number: Column) -> Column:
    return number.bitwiseAND(0xFFFFFFFF)


def _same(a: Column, b: Column, dropped_bits: int) -> Column:
    return F.shiftright(a, dropped_bits) == F.shiftright(b, dropped_bits)


def _starts(numbers: str, dropped_bits: int) -> Column:
    """Positions at which sorted numbers differ from the one before in more than the last bits."""
    return F.filter(F.transform(numbers, lambda x, i: F.when(
        (i == 0) | ~_same(x, F.get(numbers, i - 1), dropped_bits), i)), lambda i: i.isNotNull())


def _lengths(starts: str, numbers: str) -> Column:
    """Distance from each start to the next one, or to the end."""
    return F.transform(starts, lambda a, i: F.coalesce(F.get(starts, i + 1), F.size(numbers)) - a)


def with_fingerprint(docs: DataFrame, text_col: str = "text", into: str = "fingerprint",
                     run_words: int = RUN_WORDS, bins: int = BINS, chosen: int = CHOSEN) -> DataFrame:
    """Add the fingerprint of each text: one number for each range that holds a run.

    ``bins`` is a power of two.  The top bits of a number are its range, the others the hash
    of the range's smallest runs in text order.
    """
    kept = [c for c in docs.columns if c != into]
    bits = bins.bit_length() - 1
    top = 64 - bits

    # Each step is a column of its own, so that no step is evaluated anew for each element.
    text = F.btrim(F.coalesce(text_col, F.lit("")), F.lit(_SPACE))
    words = F.when(text != "", F.split(text, r"[\x20\x09-\x0D]+")).otherwise(F.array().cast("array<string>"))
    step = docs.select(*kept, F.transform(words, lambda w: F.xxhash64(w)).alias("_words"))
    last = F.greatest(F.size("_words") - run_words, F.lit(0))
    step = step.select(*kept, F.transform(F.slice("_words", F.lit(1), last + 1), lambda w, i: F.xxhash64(
        w, *[F.get("_words", i + n) for n in range(1, run_words)])).alias("_runs"))
    # Equal runs stand together once sorted, earliest first, and are numbered in that order.
    step = step.select(*kept, "_runs", F.sort_array(F.transform("_runs", _placed)).alias("_sorted"))
    step = step.select(*kept, "_runs", "_sorted", _starts("_sorted", 32).alias("_starts"))
    times = F.flatten(F.transform(_lengths("_starts", "_sorted"), lambda n: F.when(
        n == 1, F.array(F.lit(1))).otherwise(F.sequence(F.lit(1), n))))

    def numbered(x: Column, n: Column) -> Column:
        return F.when(n == 1, x).otherwise(_placed(F.xxhash64(F.get("_runs", _lower(x)), n), _lower(x)))

    step = step.select(*kept, F.when(F.size("_starts") == F.size("_sorted"), F.col("_sorted")).otherwise(
        F.sort_array(F.zip_with("_sorted", times, numbered))).alias("_sorted"))
    # The smallest runs of each range.
    step = step.select(*kept, F.filter("_sorted", lambda x, i: (i < chosen) | ~_same(
        x, F.get("_sorted", i - chosen), top)).alias("_chosen"))
    step = step.select(*kept, "_chosen", _starts("_chosen", top).alias("_starts"))

    def signature(start: Column, length: Column) -> Column:
        in_order = F.sort_array(F.transform(F.slice("_chosen", start + 1, length), lambda x: F.shiftleft(
            x, 32).bitwiseOR(F.shiftrightunsigned(x, 32))))
        mixed = F.xxhash64(F.transform(in_order, _lower))
        return F.shiftleft(F.shiftright(F.get("_chosen", start), top), top).bitwiseOR(
            F.shiftrightunsigned(mixed, bits))

    return step.select(*kept, F.zip_with("_starts", _lengths("_starts", "_chosen"), signature).alias(into))


def likeness(a: Column | str, b: Column | str, bins: int = BINS) -> Column:
    """Share of ranges, of those that either text fills, in which two fingerprints agree."""
    a, b = (F.col(c) if isinstance(c, str) else c for c in (a, b))
    top = 64 - (bins.bit_length() - 1)
    filled = F.size(F.array_union(*[F.transform(c, lambda x: F.shiftright(x, top)) for c in (a, b)]))
    return F.when(filled == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / filled)


def as_string(fingerprint: Column | str) -> Column:
    """The numbers of a fingerprint in hexadecimal."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x), 16, "0")), "")
