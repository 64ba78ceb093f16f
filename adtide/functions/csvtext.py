"""CSV inside a text column: lines, quote-aware records and fields.

Report documents arrive whole, one row each.  These helpers work on the text
of one row with Spark's array functions, so a document never leaves the JVM
and is split in a single linear pass.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One CSV record: runs of unquoted characters other than line breaks, or
# quoted sections that may span line breaks (a doubled quote ends one section
# and begins the next).  The possessive repeats (``++``, ``*+``) match in a loop;
# plain ones would use the stack for every character of a long record.
RECORD_PATTERN = r'(?:[^"\r\n]++|"[^"]*+(?:"|\z))++'
# One field with the comma before it (a comma is put before the first field):
# quoted, or plain up to the next comma.  Every match consumes its comma, so
# no match is ever empty and an empty first field is not skipped.  A doubled
# quote belongs to the field only if another quote follows to close it.
FIELD_PATTERN = r',("(?:[^"]++|""(?=[^"]*+"))*+"|[^,]*+)'
# A blank line or record: empty or white space only.
BLANK_PATTERN = r"^\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lines(text: Column | str) -> Column:
    """Lines split at LF; a CR right before the LF stays on the line."""
    return F.split(_col(text), "\n")


def line_text(line: Column) -> Column:
    """A line without the CR that belongs to its break."""
    return F.regexp_replace(line, "\r$", "")


def is_blank(c: Column) -> Column:
    return c.rlike(BLANK_PATTERN)


def first_true(flags: Column) -> Column:
    """0-based index of the first true flag, else NULL.

    Flags are computed element by element beforehand, so no lambda refers to
    the whole array and every rule stays linear in the document's length.
    """
    pos = F.array_position(flags, True)
    return F.when(pos > 0, pos - 1)


def last_false(flags: Column) -> Column:
    """0-based index of the last false flag, else NULL."""
    pos = F.array_position(F.reverse(flags), False)
    return F.when(pos > 0, F.size(flags) - pos)


def csv_records(text: Column | str) -> Column:
    """Non-blank CSV records of a text, splitting at breaks outside quotes."""
    records = F.regexp_extract_all(_col(text), F.lit(RECORD_PATTERN), 0)
    return F.filter(records, lambda r: ~is_blank(r))


def unquote(field: Column) -> Column:
    """A quoted field without its quotes, doubled quotes made single."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.regexp_replace(field.substr(F.lit(2), F.length(field) - 2), '""', '"')
    return F.when(quoted, inner).otherwise(field)


def csv_fields(record: Column) -> Column:
    """Fields of one CSV record, unquoted."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD_PATTERN), 1)
    return F.transform(raw, unquote)
