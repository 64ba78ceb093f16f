"""Strict text-to-value parsing as column expressions.

Vendor exports carry every number as text.  Spark's own casts are lenient in
ways the warehouse tables must not be (they trim white space, accept ``1d`` or
``Infinity``), so each cast is guarded by a pattern and only well-formed text
is converted; anything else becomes NULL instead of failing the batch.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optionally signed run of ASCII digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# Optionally signed decimal with optional fraction and exponent, no spaces.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Calendar date written yyyy-MM-dd.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_long(c: Column | str) -> Column:
    """bigint from an integer string; NULL for empty, fractional or bad text."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("bigint"))


def to_double(c: Column | str) -> Column:
    """double from a decimal or exponent string; NULL otherwise."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def to_date(c: Column | str) -> Column:
    """date from ``yyyy-MM-dd``; NULL for other shapes or impossible dates."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_PATTERN),
                  F.try_to_date(c, "yyyy-MM-dd"))


def report_date(c: Column | str) -> Column:
    """date from ``yyyy/MM/dd`` or ``yyyy-MM-dd``, as reports write it; NULL otherwise."""
    return to_date(F.regexp_replace(_col(c), r"^([0-9]{4})/([0-9]{2})/([0-9]{2})\z", "$1-$2-$3"))


def cast_text(c: Column | str, spark_type: str) -> Column:
    """Cast text to a warehouse type with the strict rules above."""
    t = spark_type.lower()
    if t in ("bigint", "long", "int", "integer", "smallint", "tinyint"):
        out = to_long(c)
        return out if t in ("bigint", "long") else out.try_cast(t)
    if t in ("double", "float"):
        out = to_double(c)
        return out if t == "double" else out.try_cast(t)
    if t == "date":
        return to_date(c)
    if t in ("string",):
        return _col(c)
    return _col(c).try_cast(t)


def blank_to_null(c: Column | str, tokens: tuple[str, ...] = ("",)) -> Column:
    """NULL when the whole value equals one of the missing-value tokens."""
    c = _col(c)
    return F.when(~c.isin(*tokens), c)


def strip_text(c: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, CR, LF, ...)."""
    return F.regexp_replace(_col(c), r"(?U)\A\s+|\s+\z", "")
