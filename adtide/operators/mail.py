"""Report mail: envelopes, validation, routing and target tables.

A scheduled report arrives as a mail message whose snippet names the report
id, the report name and the attached file; the attachment is the message's
second part.  Each message gets its envelope fields, its first reject reason,
a route group from the report registry and a target table.  Bad mail becomes
a row with a reason and never stops the run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtide.operators import joins
from adtide.operators.joins import bounded_broadcast

# Snippet wording: the Russian form applies when the snippet contains its
# report-id label, the English form otherwise.
RUSSIAN_MARKER = "Идентификатор отчета"
ENGLISH_PATTERNS = {
    "report_id": r"Report ID: ([A-Za-z0-9_]+)",
    "report_name": r"Report Name: [REPORT]*(!_[A-Za-z0-9_]+)",
    "announced_file": r"File Name:\s+(.+\.(csv|zip))",
}
RUSSIAN_PATTERNS = {
    "report_id": r"Идентификатор отчета: ([A-Za-z0-9_]+)",
    "report_name": r"Название отчета: [REPORT]*(!_[A-Za-z0-9_]+)",
    "announced_file": r"Имя файла:\s+(.+\.(csv|zip))",
}
# Attachment name inside a part header, and the stamp inside its stem.
FILENAME_PATTERN = r'filename="([^"]*?)\.(csv|zip)'
STAMP_PATTERN = r"(20[0-9]{6})_([0-9]{6})"

REJECT_ORDER = ("no_attachment_name", "no_report_name", "file_name_mismatch",
                "no_report_id", "no_stamp")

# Prefix some registry table names carry; it is not part of the table name.
TABLE_MARKER = "!_"


def distinct_messages(messages: DataFrame) -> DataFrame:
    """Each message id once (a message listed twice is an identical copy)."""
    return messages.dropDuplicates(["id"])


def under_labels(messages: DataFrame, labels: tuple[str, ...]) -> DataFrame:
    """Messages filed under any of the labels, each id once."""
    wanted = F.array(*[F.lit(x) for x in labels])
    return distinct_messages(
        messages.filter(F.arrays_overlap(F.col("labelIds"), wanted)))


def _snippet_field(name: str) -> Column:
    snippet = F.col("snippet")
    ru = snippet.contains(RUSSIAN_MARKER)
    value = F.when(ru, F.regexp_extract(snippet, RUSSIAN_PATTERNS[name], 1)) \
        .otherwise(F.regexp_extract(snippet, ENGLISH_PATTERNS[name], 1))
    return F.nullif(value, F.lit(""))


def _second_part() -> Column:
    return F.get(F.col("payload.parts"), 1)


def _header_values() -> Column:
    """Values of every part header, parts in order and headers in order."""
    return F.flatten(F.transform(
        F.col("payload.parts"),
        lambda p: F.transform(F.coalesce(p["headers"], F.array().cast(
            "array<struct<name:string,value:string>>")), lambda h: h["value"])))


def envelope_columns() -> list[Column]:
    return_path = F.get(F.filter(F.col("payload.headers"),
                                 lambda h: h["name"] == "Return-Path"), 0)["value"]
    return [
        _snippet_field("report_id").alias("report_id"),
        _snippet_field("report_name").alias("report_name"),
        _snippet_field("announced_file").alias("announced_file"),
        return_path.alias("return_path"),
        _second_part()["body"]["attachmentId"].alias("att_id"),
        _second_part()["mimeType"].alias("mime_type"),
    ]


def extract_envelope(messages: DataFrame) -> DataFrame:
    """Report id, name, announced file, sender and attachment of each message."""
    return distinct_messages(messages).select("id", *envelope_columns())


def stamp_columns() -> list[Column]:
    named = F.get(F.filter(_header_values(),
                           lambda v: v.rlike(FILENAME_PATTERN)), 0)
    stem = F.nullif(F.regexp_extract(named, FILENAME_PATTERN, 1), F.lit(""))
    ext = F.regexp_extract(named, FILENAME_PATTERN, 2)
    stamps = F.regexp_extract_all(stem, F.lit(STAMP_PATTERN), 0)
    valid = F.filter(stamps, lambda s: F.try_to_date(F.substring(s, 1, 8),
                                                     "yyyyMMdd").isNotNull())
    stamp = F.get(valid, 0)
    return [
        stem.alias("file_stem"),
        F.when(stem.isNotNull(), F.concat(stem, F.lit("."), ext)).alias("attached_file"),
        F.try_to_date(F.substring(stamp, 1, 8), "yyyyMMdd").alias("stamp_date"),
        F.substring(stamp, 10, 2).cast("int").alias("stamp_hour"),
        F.substring(stamp, 10, 6).alias("stamp_time"),
    ]


def extract_file_stamp(messages: DataFrame) -> DataFrame:
    """Attachment file stem and the first valid date-and-hour stamp in it."""
    return distinct_messages(messages).select("id", *stamp_columns()).select(
        "id", "file_stem", "stamp_date", "stamp_hour")


def envelopes(messages: DataFrame) -> DataFrame:
    """Envelope, stamp and reject reason of each distinct message."""
    env = distinct_messages(messages).select(
        "id", "threadId", "internalDate", *envelope_columns(), *stamp_columns())
    reason = (
        F.when(F.col("file_stem").isNull(), F.lit("no_attachment_name"))
        .when(F.col("report_name").isNull(), F.lit("no_report_name"))
        .when(F.col("announced_file").isNotNull()
              & (F.col("announced_file") != F.col("attached_file")),
              F.lit("file_name_mismatch"))
        .when(F.col("report_id").isNull(), F.lit("no_report_id"))
        .when(F.col("stamp_date").isNull(), F.lit("no_stamp")))
    return env.withColumn("reject_reason", reason)


def validate_envelopes(messages: DataFrame) -> DataFrame:
    return envelopes(messages).select("id", "reject_reason")


def filter_fresh(env: DataFrame, as_of: dt.date, max_hour: int = 17) -> DataFrame:
    """Mail stamped on the run day no later than ``max_hour`` (17:59 passes)."""
    return env.filter((F.col("stamp_date") == F.lit(as_of))
                      & (F.col("stamp_hour") <= max_hour))


def winning_routes(routes: DataFrame) -> DataFrame:
    """Per report id, the registered entry with the smallest priority.

    Ties are broken by group, then table name, so routing is deterministic.
    """
    best = routes.groupBy("report_id").agg(F.min(F.struct(
        "priority", "route_group", "table_name", "column_names")).alias("_w"))
    return best.select(
        "report_id",
        F.col("_w.route_group").alias("route_group"),
        F.col("_w.priority").alias("priority"),
        F.col("_w.table_name").alias("registered_name"),
        F.col("_w.column_names").alias("column_names"))


def table_name_of(registered: Column) -> Column:
    """Warehouse table name: the registry name with every ``!_`` removed."""
    return F.replace(registered, F.lit(TABLE_MARKER), F.lit(""))


def route(valid: DataFrame, routes: DataFrame) -> DataFrame:
    """Attach the winning route of each message's report id; else unknown.

    The registry is a small configuration table: it is broadcast behind a
    row-count check and joined by sort-merge beyond it.
    """
    win = bounded_broadcast(winning_routes(routes))
    joined = valid.join(win, "report_id", "left")
    return joined.withColumn(
        "route_group", F.coalesce(F.col("route_group"), F.lit("unknown"))) \
        .withColumn("table_name", table_name_of(F.col("registered_name")))


def route_reports(messages: DataFrame, routes: DataFrame) -> DataFrame:
    valid = envelopes(messages).filter(F.col("reject_reason").isNull())
    return route(valid, routes).select("id", "report_id", "route_group", "priority")


def resolve_targets(messages: DataFrame, routes: DataFrame) -> DataFrame:
    valid = envelopes(messages).filter(F.col("reject_reason").isNull())
    routed = route(valid, routes)
    status = F.when(F.col("route_group") == "unknown", F.lit("unregistered")) \
        .otherwise(F.lit("resolved"))
    return routed.select("id", "table_name", status.alias("status"))


def tables_to_refresh(resolved: DataFrame,
                      keep_history: tuple[str, ...] = ("dcm_geo_traffic",
                                                       "dcm_geo_traffic_dv")) -> DataFrame:
    """Distinct targets that received mail, except the history tables."""
    return resolved.filter((F.col("status") == "resolved")
                           & ~F.col("table_name").isin(*keep_history)) \
        .select("table_name").distinct()


def consumed_threads(env: DataFrame, routes: DataFrame) -> DataFrame:
    """Threads to retire: routed and unknown report mail, stale included."""
    valid = env.filter(F.col("reject_reason").isNull())
    return valid.select(F.col("threadId").alias("thread_id")).distinct()


def lookup_first(routes: DataFrame, messages: DataFrame) -> DataFrame:
    """For each registry entry, the newest message carrying its report id.

    Listing order is newest first (greater internal date, then greater id).
    """
    env = distinct_messages(messages).select(
        F.col("id").alias("message_id"), F.col("internalDate").alias("internal_date"),
        _snippet_field("report_id").alias("message_report_id"))
    entries = routes.select("report_id", "route_group").distinct()
    return joins.lookup_first(entries, env, "report_id", "message_report_id",
                              [F.col("internal_date"), F.col("message_id")],
                              ["message_id", "internal_date"], largest=True)


def registry_columns(routes: DataFrame) -> DataFrame:
    """Column names of each registered table, by position.

    Per table (without ``!_``) the entry with the smallest priority, then the
    smallest report id, supplies the comma-separated display names; a column
    name is the display name lower-cased with spaces removed.
    """
    named = routes.withColumn("table_name", table_name_of(F.col("table_name")))
    best = named.groupBy("table_name").agg(
        F.min(F.struct("priority", "report_id", "column_names")).alias("_e"))
    exploded = best.select(
        "table_name",
        F.posexplode(F.split(F.col("_e.column_names"), ",")).alias("_i", "_name"))
    display = F.trim(F.col("_name"))
    return exploded.select(
        "table_name", (F.col("_i") + 1).cast("int").alias("position"),
        display.alias("display_name"),
        F.replace(F.lower(display), F.lit(" "), F.lit("")).alias("column_name"))
