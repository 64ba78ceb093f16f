"""Framed report documents: cut the CSV table out of its surrounding text.

CM reports put a preamble and a ``Report Fields`` marker before the table and
a ``Grand Total:`` line after it.  DV reports start with the header and end
with a totals line that starts with a comma, a blank line and a footer.  All
cuts are expressions over the document's text or its array of lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtide.functions.csvtext import (csv_fields, csv_records, first_true,
                                      is_blank, last_false, line_text, lines)
from adtide.functions.parsing import strip_text

# Text a reporting service writes instead of a table when there is no data.
NO_DATA_MARKER = "No data returned by the reporting service"
# CM framing markers.
CM_TABLE_START = "Report Fields"
CM_TABLE_END = "Grand Total:"
# Whole-cell tokens that mean a missing value in report cells.
MISSING_TOKENS = ("-", "")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cm_body(text: Column | str) -> Column:
    """After the last ``Report Fields`` (all of it when absent) and before the
    first following ``Grand Total:``, stripped of surrounding white space."""
    after = F.substring_index(_col(text), CM_TABLE_START, -1)
    return strip_text(F.substring_index(after, CM_TABLE_END, 1))


def _blank_flags(ls: Column) -> Column:
    return F.transform(ls, lambda x: is_blank(line_text(x)))


def _comma_flags(ls: Column) -> Column:
    return F.transform(ls, lambda x: line_text(x).startswith(","))


def _head(ls: Column, n: Column) -> Column:
    """The first ``n`` lines (all of them when ``n`` is NULL)."""
    return F.when(n.isNull(), ls).when(n == 0, F.array().cast("array<string>")) \
        .otherwise(F.slice(ls, F.lit(1), n))


def _with_line_flags(docs: DataFrame, text: str) -> DataFrame:
    """Add the document's lines and per-line flags as columns.

    Each step is its own projection, so the split and the flags are computed
    once per document and later rules refer to them by name.
    """
    with_lines = docs.withColumn("_ls", lines(text))
    return with_lines.withColumns({"_blank": _blank_flags(F.col("_ls")),
                                   "_comma": _comma_flags(F.col("_ls"))})


def with_api_body(docs: DataFrame, text: str = "text", body: str = "body",
                  cut: str = "cut") -> DataFrame:
    """Add the DV 'api' cut: ``body`` and whether a ``cut`` line was found.

    The cut line is the first line starting with a comma that is followed by
    a blank line and then by at least one non-blank line.  The body is the
    text before it with trailing white space removed.
    """
    flagged = _with_line_flags(docs, text)
    blank = F.col("_blank")
    next_blank = F.concat(F.slice(blank, F.lit(2), F.greatest(F.size(blank) - 1, F.lit(0))),
                          F.array(F.lit(False)))
    first = first_true(F.zip_with(F.col("_comma"), next_blank, lambda c, b: c & b))
    located = flagged.withColumn(
        "_cut_at", F.when(first + 1 < last_false(blank), first))
    cut_at = F.col("_cut_at")
    text_body = F.when(cut_at.isNull(), F.col(text)).otherwise(
        F.array_join(_head(F.col("_ls"), cut_at), "\n"))
    return located.withColumns({
        body: F.regexp_replace(text_body, r"(?U)\s+\z", ""),
        cut: cut_at.isNotNull()}).drop("_ls", "_blank", "_comma", "_cut_at")


def with_mail_body(docs: DataFrame, text: str = "text", body: str = "body",
                   rule: str = "line") -> DataFrame:
    """Add the DV cut used for mailed and fetched reports.

    Rule ``line`` (the default): data ends at the first line that starts with
    a comma (the totals line), or failing that at the first blank line.  Rule
    ``literal`` cuts at the first ``,,,`` anywhere instead, which also fires
    on two empty cells in a row inside the data.
    """
    if rule == "literal":
        return docs.withColumn(body, dv_body_literal(text))
    if rule != "line":
        raise ValueError(f"unknown DV cut rule {rule!r}")
    flagged = _with_line_flags(docs, text)
    end = F.coalesce(first_true(F.col("_comma")), first_true(F.col("_blank")))
    return flagged.withColumn(body, F.array_join(_head(F.col("_ls"), end), "\n")) \
        .drop("_ls", "_blank", "_comma")


def dv_body_literal(text: Column | str) -> Column:
    """The literal mail rule: cut at the first ``,,,`` anywhere, or failing
    that at the first blank line.  ``,,,`` also matches two empty cells in a
    row inside data, so this rule is kept only as an option."""
    t = _col(text)
    blank_cut = F.split(t, r"\r?\n[ \t]*\r?\n", 2)[0]
    return F.when(t.contains(",,,"), F.substring_index(t, ",,,", 1)).otherwise(blank_cut)


def dv_lines(text: Column | str) -> Column:
    """Line-wise DV rule: lines before the first empty line (all if none),
    without the last of them when two or more were taken."""
    ls = F.transform(lines(text), line_text)
    empty = first_true(F.transform(ls, lambda x: F.length(x) == 0))
    taken = _head(ls, empty)
    return F.when(F.size(taken) >= 2, F.slice(taken, F.lit(1), F.size(taken) - 1)) \
        .otherwise(taken)


def with_table_records(docs: DataFrame, body: str = "body", header: str = "header",
                       records: str = "records") -> DataFrame:
    """Add a cut body's header fields and its data records as columns."""
    split = docs.withColumn("_records", csv_records(F.col(body)))
    recs = F.col("_records")
    data = F.when(F.size(recs) > 1, F.slice(recs, F.lit(2), F.size(recs) - 1)) \
        .otherwise(F.array().cast("array<string>"))
    return split.withColumns({header: csv_fields(F.get(recs, 0)), records: data}) \
        .drop("_records")


def nullify(c: Column, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """NULL when the whole cell is a missing-value token."""
    return F.when(~c.isin(*tokens), c)


def explode_positions(df: DataFrame, array_col: str, names: tuple[str, str],
                      *keep: str) -> DataFrame:
    """One row per element with its 0-based position.

    The outer form is used with an explicit filter: the plain form makes the
    optimizer add a non-empty test that it pushes below the projections,
    which would evaluate the whole parse a second time.
    """
    out = df.select(*keep, F.posexplode_outer(array_col).alias(*names))
    return out.filter(F.col(names[0]).isNotNull())


def report_cells(docs: DataFrame, id_col: str, body: str = "body") -> DataFrame:
    """One row per field of each data record: the long form of a report.

    Header and records are materialised before exploding, so each document is
    parsed once however many records it has.
    """
    parsed = with_table_records(docs.select(id_col, body), body, "_header", "_data")
    recs = explode_positions(parsed, "_data", ("_rec", "_record"), id_col, "_header")
    fields = recs.withColumn("_fields", csv_fields(F.col("_record")))
    cells = explode_positions(fields, "_fields", ("_pos", "value"),
                              id_col, "_header", "_rec") \
        .withColumn("record_no", F.col("_rec") + 1)
    return cells.select(
        id_col, F.col("record_no").cast("int"),
        (F.col("_pos") + 1).cast("int").alias("field_no"),
        F.get(F.col("_header"), F.col("_pos")).alias("column_name"),
        "value")


def unwrap_dv_report(docs: DataFrame) -> DataFrame:
    return with_api_body(docs).select("doc_id", "body", "cut")


def cm_lines(docs: DataFrame, text: str = "text", kept: str = "_kept") -> DataFrame:
    """Line-wise CM rule: the lines after the first ``Report Fields`` line
    (all lines when there is none) and before the last ``Grand Total:`` line
    (to the end when there is none)."""
    with_lines = docs.withColumn("_ls", F.transform(lines(text), line_text))
    flagged = with_lines.withColumns({
        "_start": F.transform(F.col("_ls"), lambda x: x.startswith(CM_TABLE_START)),
        "_end": F.transform(F.col("_ls"), lambda x: x.startswith(CM_TABLE_END))})
    ls = F.col("_ls")
    first = first_true(F.col("_start"))
    begin = F.coalesce(first + 1, F.lit(0))
    last_end = F.size(F.col("_end")) - F.array_position(F.reverse(F.col("_end")), True)
    has_end = F.array_position(F.reverse(F.col("_end")), True) > 0
    end = F.when(has_end, last_end).otherwise(F.size(ls))
    count = F.greatest(end - begin, F.lit(0))
    body = F.when(count > 0, F.slice(ls, begin + 1, count)) \
        .otherwise(F.array().cast("array<string>"))
    return flagged.withColumns({kept: body, "_offset": begin}) \
        .drop("_ls", "_start", "_end")


def unwrap_report_lines(docs: DataFrame, kind: str = "dv",
                        header: str | None = None) -> DataFrame:
    """Kept lines of each document by the line-wise rule of its ``kind``
    (``dv`` or ``cm``), optionally with the first kept line replaced by
    ``header``."""
    if kind == "dv":
        kept = docs.select("doc_id", dv_lines("text").alias("_kept"),
                           F.lit(0).alias("_offset"))
    elif kind == "cm":
        kept = cm_lines(docs.select("doc_id", "text")).select("doc_id", "_kept", "_offset")
    else:
        raise ValueError(f"unknown report kind {kind!r}")
    if header is not None:
        kept = kept.withColumn("_kept", F.when(
            F.size("_kept") > 0,
            F.concat(F.array(F.lit(header)), F.slice("_kept", F.lit(2), F.size("_kept"))))
            .otherwise(F.col("_kept")))
    exploded = explode_positions(kept, "_kept", ("_i", "line"), "doc_id", "_offset")
    return exploded.select("doc_id", (F.col("_offset") + F.col("_i") + 1).cast("int")
                           .alias("line_no"), "line")


def parse_report_rows(docs: DataFrame) -> DataFrame:
    return report_cells(with_api_body(docs.select("doc_id", "text")), "doc_id")


def nullify_tokens(cells: DataFrame) -> DataFrame:
    return cells.select("doc_id", "record_no", "field_no",
                        nullify(F.col("value")).alias("value"))


def flag_empty_reports(docs: DataFrame) -> DataFrame:
    parsed = with_table_records(with_api_body(docs.select("doc_id", "text")))
    reason = (F.when(F.col("text").contains(NO_DATA_MARKER), F.lit("no_data_marker"))
              .when(F.size("records") == 0, F.lit("no_data_rows")))
    return parsed.select("doc_id", reason.isNotNull().alias("empty"),
                         reason.alias("reason"))
