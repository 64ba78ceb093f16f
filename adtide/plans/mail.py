"""The morning mail job: report mail to warehouse tables.

Steps, all as DataFrame operations over the landed mailbox:

1. messages under the report labels, each id once, with envelope, file stamp
   and first reject reason;
2. routing by report id through the registry (lowest priority wins);
3. the freshness rule (stamped on the run day, hour at most 17);
4. attachment decoding (CSV text or the first member of a ZIP);
5. framing (DV groups cut at the totals line, CM groups between
   ``Report Fields`` and ``Grand Total:``), emptiness and header-width checks;
6. one write per target table by policy: history tables append, floodlight
   tables keep the latest-stamped report, every other table is refreshed with
   all of its reports; columns are named by registry position and missing
   cells stored as NULL.

Every message ends with one outcome, so the audit accounts for all mail.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtide.functions.csvtext import csv_fields
from adtide.functions.parsing import report_date, to_long
from adtide.operators import attachments as att
from adtide.operators import framing, mail
from adtide.plans.common import DEFAULT_RUN_DAY, REPORT_LABELS
from adtide.sinks.reports import registry_names, table_cells, write_report_tables
from adtide.sinks.tables import LoadRecord, Warehouse
from adtide.sources.tables import read_table

DV_GROUPS = ("dv", "dv_append")
FLOODLIGHT_GROUP = "floodlight"
# Geo-traffic tables keep their history: mail is appended, never refreshed.
HISTORY_TABLES = ("dcm_geo_traffic", "dcm_geo_traffic_dv")

# Column added to every mail table: the message a row came from.
SOURCE_COLUMN = "source_message_id"


@dataclass
class MailRun:
    """Result of one run of the mail job: every message's outcome, the table
    loads, and the warehouse holding the tables, the audit and the threads to
    retire."""

    outcomes: DataFrame
    loads: list[LoadRecord] = field(default_factory=list)
    warehouse: Warehouse | None = None


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (read_table(spark, root, "mail_messages"),
            read_table(spark, root, "mail_attachments"),
            read_table(spark, root, "report_routes"))


def mail_outcomes(messages: DataFrame, attachments: DataFrame, routes: DataFrame,
                  as_of: dt.date = DEFAULT_RUN_DAY,
                  labels: tuple[str, ...] = REPORT_LABELS,
                  max_hour: int = 17, every_day: bool = False) -> DataFrame:
    """One row per message under the labels with its outcome and, for loadable
    mail, the cut table body and its records.

    Mail is fresh on the run day only or, with ``every_day``, on the day of its own stamp up
    to the run day: the outcome it had in that day's run.
    """
    env = mail.envelopes(mail.under_labels(messages, labels))
    routed = mail.route(env, routes)
    due = F.col("stamp_date") <= F.lit(as_of) if every_day else F.col("stamp_date") == F.lit(as_of)
    fresh = due & (F.col("stamp_hour") <= max_hour)
    routed = routed.withColumn("fresh", F.coalesce(fresh, F.lit(False)))
    candidate = (F.col("reject_reason").isNull() & (F.col("route_group") != "unknown")
                 & F.col("fresh"))
    texts = att.decoded_texts(routed.filter(candidate), attachments)
    docs = routed.join(texts, "id", "left")
    is_dv = F.col("route_group").isin(*DV_GROUPS)
    docs = framing.with_mail_body(docs, "text", "_dv_body")
    docs = docs.withColumn("body", F.when(is_dv, F.col("_dv_body"))
                           .otherwise(framing.cm_body("text"))).drop("_dv_body")
    docs = framing.with_table_records(docs)
    width = F.size(F.split(F.col("column_names"), ","))
    outcome = (
        F.when(F.col("reject_reason").isNotNull(), F.col("reject_reason"))
        .when(F.col("route_group") == "unknown", F.lit("unknown_report"))
        .when(~F.col("fresh"), F.lit("stale"))
        .when(F.col("text").isNull(), F.lit("undecodable"))
        .when(F.col("text").contains(framing.NO_DATA_MARKER)
              | (F.size("records") == 0), F.lit("empty"))
        .when(F.size("header") != width, F.lit("column_count"))
        .otherwise(F.lit("loaded")))
    return docs.withColumn("outcome", outcome)


def loaded_reports(outcomes: DataFrame) -> DataFrame:
    """Row per loaded message: its table, group and number of data rows."""
    return outcomes.filter(F.col("outcome") == "loaded").select(
        F.col("id").alias("message_id"), "table_name", "route_group",
        F.size("records").cast("bigint").alias("data_rows"))


def current_reports(reports: DataFrame) -> DataFrame:
    """The loaded reports whose rows are in their tables after the runs of all their days.

    ``reports`` has ``id``, ``table_name``, ``route_group``, ``stamp_date`` and ``stamp_time``.
    History tables hold every report; any other table those of the last day on which one came,
    and if that is floodlight mail, only the one with the latest stamp (ties: greater id).  All
    of this is two small aggregates, however many days there are.
    """
    is_history = F.col("table_name").isin(*HISTORY_TABLES)
    newest = reports.groupBy("table_name").agg(F.max("stamp_date").alias("_day"))
    latest = reports.filter(F.col("route_group") == FLOODLIGHT_GROUP).groupBy("table_name").agg(
        F.max(F.struct("stamp_date", "stamp_time", "id")).alias("_latest"))
    joined = reports.join(newest, "table_name").join(latest, "table_name", "left")
    keeps = (F.col("route_group") != FLOODLIGHT_GROUP) | (F.col("id") == F.col("_latest.id"))
    return joined.filter(is_history | ((F.col("stamp_date") == F.col("_day")) & keeps)) \
        .select(*reports.columns)


def _stamped(outcomes: DataFrame) -> DataFrame:
    return outcomes.filter(F.col("outcome") == "loaded").select(
        "id", "table_name", "route_group", "stamp_date", "stamp_time",
        F.size("records").cast("bigint").alias("data_rows"))


def table_rows(outcomes: DataFrame) -> DataFrame:
    """Data records of the reports that their tables hold, one row each, with their fields."""
    loaded = outcomes.filter(F.col("outcome") == "loaded")
    chosen = loaded.join(current_reports(_stamped(outcomes)).select("id"), "id", "left_semi")
    recs = chosen.select("table_name", "id",
                         F.posexplode_outer("records").alias("_r", "_record")) \
        .filter(F.col("_r").isNotNull())
    return recs.select(
        "table_name", F.col("id").alias(SOURCE_COLUMN),
        (F.col("_r") + 1).cast("int").alias("record_no"),
        F.transform(csv_fields(F.col("_record")), lambda v: framing.nullify(v))
        .alias("fields"))


def table_policy(table: str) -> str:
    """History tables append, others refresh."""
    return "append" if table in HISTORY_TABLES else "refresh"


def write_mail_tables(spark: SparkSession, outcomes: DataFrame, routes: DataFrame,
                      warehouse: Warehouse) -> list[LoadRecord]:
    """One write per target table."""
    return write_report_tables(warehouse, table_rows(outcomes),
                               registry_names(routes), table_policy, SOURCE_COLUMN)


def run_mail_job(spark: SparkSession, root: str, warehouse: Warehouse | None = None,
                 as_of: dt.date = DEFAULT_RUN_DAY, every_day: bool = False) -> MailRun:
    """Run the mail job once and write its tables.

    With ``every_day`` the result is that of one run for each day up to ``as_of``: history
    tables gain the reports of all days, the others hold those of their last one.
    """
    messages, attachments, routes = _inputs(spark, root)
    warehouse = warehouse or Warehouse(spark)
    outcomes = mail_outcomes(messages, attachments, routes, as_of, every_day=every_day)
    run = warehouse.stage(outcomes, "mail_outcomes")
    loads = write_mail_tables(spark, run, routes, warehouse)
    # One audit record per run day, and the threads the mailbox should retire.
    day = F.coalesce(F.when(F.col("fresh"), F.col("stamp_date")), F.lit(as_of)).alias("as_of")
    audit = load_audit(run.withColumn("as_of", day), ["as_of"]).select(
        "kind", "name", "messages", "data_rows", "as_of")
    warehouse.write_table(audit, "mail_load_audit", "append")
    threads = run.filter(F.col("reject_reason").isNull()).select(
        F.col("threadId").alias("thread_id")).distinct().withColumn("as_of", F.lit(as_of))
    warehouse.write_table(threads, "mail_retired_threads", "append")
    warehouse.record_loads("mail", as_of, loads)
    return MailRun(run, loads, warehouse)


def mail_reports_load_job(spark: SparkSession, root: str,
                          as_of: dt.date = DEFAULT_RUN_DAY) -> DataFrame:
    """Run the mail job; return one row per loaded message."""
    return loaded_reports(run_mail_job(spark, root, as_of=as_of).outcomes)


def load_audit(outcomes: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Rows loaded per target table and messages rejected per reason (and per column ``by``)."""
    by = by or []
    loaded = outcomes.filter(F.col("outcome") == "loaded").groupBy("table_name", *by).agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum(F.size("records")).cast("bigint").alias("data_rows"))
    tables = loaded.select(*by, F.lit("table").alias("kind"),
                           F.col("table_name").alias("name"), "messages", "data_rows")
    rejects = outcomes.filter(F.col("outcome") != "loaded").groupBy("outcome", *by).agg(
        F.count(F.lit(1)).alias("messages")).select(
        *by, F.lit("reject").alias("kind"), F.col("outcome").alias("name"), "messages",
        F.lit(0).cast("bigint").alias("data_rows"))
    return tables.unionByName(rejects)


def load_audit_job(spark: SparkSession, root: str,
                   as_of: dt.date = DEFAULT_RUN_DAY) -> DataFrame:
    messages, attachments, routes = _inputs(spark, root)
    return load_audit(mail_outcomes(messages, attachments, routes, as_of))


def consumed_threads_job(spark: SparkSession, root: str) -> DataFrame:
    messages, _, routes = _inputs(spark, root)
    env = mail.envelopes(mail.under_labels(messages, REPORT_LABELS))
    return mail.consumed_threads(env, routes)


def write_routed_job(spark: SparkSession, root: str,
                     as_of: dt.date = DEFAULT_RUN_DAY) -> DataFrame:
    """Run the mail job twice into fresh tables; report what each table holds
    per source message and how many copies of its rows it carries."""
    messages, attachments, routes = _inputs(spark, root)
    warehouse = Warehouse(spark)
    run = warehouse.stage(mail_outcomes(messages, attachments, routes, as_of),
                          "mail_outcomes")
    loads = []
    for _ in range(2):
        loads = write_mail_tables(spark, run, routes, warehouse)
    sizes = loaded_reports(run).select(
        F.col("message_id").alias(SOURCE_COLUMN), "table_name", "data_rows")
    held = held_reports(warehouse, [r.table for r in loads]).withColumnsRenamed(
        {"message_id": SOURCE_COLUMN, "data_rows": "_rows"})
    joined = held.join(sizes, ["table_name", SOURCE_COLUMN])
    return joined.select(
        "table_name", F.col(SOURCE_COLUMN).alias("message_id"),
        (F.col("_rows") / F.col("data_rows")).cast("int").alias("copies"),
        "data_rows")


def held_reports(warehouse: Warehouse, tables: list[str]) -> DataFrame:
    """Rows that each message has in the stored tables."""
    held = warehouse.spark.createDataFrame([], "table_name string, message_id string, data_rows bigint")
    for table in tables:
        held = held.unionByName(warehouse.read(table).groupBy(F.col(SOURCE_COLUMN).alias("message_id")).agg(
            F.count(F.lit(1)).alias("data_rows")).withColumn("table_name", F.lit(table)))
    return held


def mail_backfill_job(spark: SparkSession, root: str,
                      as_of: dt.date = DEFAULT_RUN_DAY) -> DataFrame:
    """Load the mail of all days into one warehouse; what each table then holds, and since when."""
    run = run_mail_job(spark, root, as_of=as_of, every_day=True)
    days = run.outcomes.select(F.col("id").alias("message_id"), F.col("stamp_date").alias("run_day"))
    return held_reports(run.warehouse, [r.table for r in run.loads]).join(days, "message_id").select(
        "table_name", "message_id", "run_day", "data_rows")


def geo_traffic(outcomes: DataFrame) -> DataFrame:
    """Daily traffic per country over all reports that the history tables hold.

    Reports overlap in dates, so a date of a report counts from one message: the one with the
    latest file stamp that has a row of it.
    """
    loaded = outcomes.filter((F.col("outcome") == "loaded") & F.col("table_name").isin(*HISTORY_TABLES))
    names = F.transform(F.split("column_names", ","), lambda name: F.trim(name))
    places = {c: F.nullif(F.array_position(names, c), F.lit(0)).cast("int").alias(c)
              for c in ("Date", "Country", "Impressions", "Clicks")}
    stamp = F.struct("stamp_date", "stamp_time", "id").alias("stamp")
    rows = loaded.select("table_name", "report_id", stamp, "records", *places.values()).select(
        "*", F.explode_outer("records").alias("_record")).withColumn(
        "_fields", F.transform(csv_fields(F.col("_record")), lambda v: framing.nullify(v)))
    cells = {c: F.get("_fields", F.col(c) - 1) for c in places}
    days = rows.select("table_name", "report_id", "stamp", report_date(cells["Date"]).alias("date"),
                       cells["Country"].alias("country"), to_long(cells["Impressions"]).alias("impressions"),
                       to_long(cells["Clicks"]).alias("clicks")) \
        .filter(F.col("date").isNotNull()).groupBy("table_name", "report_id", "stamp", "date", "country").agg(
        F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"))
    key = ["table_name", "report_id", "date"]
    latest = days.groupBy(*key).agg(F.max("stamp").alias("stamp"))
    return days.join(latest, [*key, "stamp"], "left_semi").groupBy("table_name", "date", "country").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("impressions", "clicks")])


def geo_traffic_history_job(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_RUN_DAY) -> DataFrame:
    """Daily traffic per country from the mail of all days up to the run day."""
    return geo_traffic(mail_outcomes(*_inputs(spark, root), as_of, every_day=True))


def floodlight_tables_job(spark: SparkSession, root: str,
                          as_of: dt.date = DEFAULT_RUN_DAY) -> DataFrame:
    """Run the mail job; the message that each floodlight table holds, with its file stamp."""
    run = run_mail_job(spark, root, as_of=as_of)
    reports = run.outcomes.filter((F.col("outcome") == "loaded") & (F.col("route_group") == FLOODLIGHT_GROUP)) \
        .select(F.col("id").alias("message_id"), F.concat_ws(
            "_", F.date_format("stamp_date", "yyyyMMdd"), "stamp_time").alias("stamp"))
    return held_reports(run.warehouse, [r.table for r in run.loads]).join(reports, "message_id").select(
        "table_name", "message_id", "stamp", "data_rows")


def report_coverage_job(spark: SparkSession, root: str,
                        as_of: dt.date = DEFAULT_RUN_DAY) -> DataFrame:
    """Per registered report: whether it loaded on the run day, and when it last came."""
    messages, attachments, routes = _inputs(spark, root)
    outcomes = mail_outcomes(messages, attachments, routes, as_of)
    came = outcomes.filter(F.col("reject_reason").isNull()).groupBy("report_id").agg(
        F.count_if(F.col("outcome") == "loaded").alias("loaded"),
        F.max(F.when(F.col("stamp_date") <= F.lit(as_of), F.col("stamp_date"))).alias("last_stamp"))
    registered = routes.groupBy("report_id").agg(F.min(F.struct("priority", "table_name")).alias("_entry"))
    loaded = F.coalesce("loaded", F.lit(0))
    status = F.when(loaded > 0, "loaded").when(F.col("last_stamp") == F.lit(as_of), "not_loaded") \
        .otherwise("missing")
    return registered.join(came, "report_id", "left").select(
        "report_id", mail.table_name_of(F.col("_entry.table_name")).alias("table_name"),
        status.alias("status"), loaded.alias("loaded"), "last_stamp")


def mail_table_contents_job(spark: SparkSession, root: str,
                            as_of: dt.date = DEFAULT_RUN_DAY) -> DataFrame:
    """Every loaded mail table as a reader sees it, one row per cell."""
    run = run_mail_job(spark, root, as_of=as_of)
    return table_cells(run.warehouse, run.loads, SOURCE_COLUMN, "message_id")


# ---------------------------------------------------------------------------
# Envelope-level jobs: each step of the mail job on its own.

def scan_mailbox_job(spark: SparkSession, root: str,
                     labels: tuple[str, ...] = REPORT_LABELS) -> DataFrame:
    """Every message under the report labels, once per id."""
    messages = mail.under_labels(read_table(spark, root, "mail_messages"), labels)
    return messages.select(
        "id", "threadId", "snippet", "internalDate",
        F.size(F.array_distinct("labelIds")).alias("label_count"))


def extract_envelope_job(spark: SparkSession, root: str) -> DataFrame:
    return mail.extract_envelope(read_table(spark, root, "mail_messages"))


def extract_file_stamp_job(spark: SparkSession, root: str) -> DataFrame:
    return mail.extract_file_stamp(read_table(spark, root, "mail_messages"))


def validate_envelopes_job(spark: SparkSession, root: str) -> DataFrame:
    return mail.validate_envelopes(read_table(spark, root, "mail_messages"))


def filter_fresh_job(spark: SparkSession, root: str,
                     as_of: dt.date = DEFAULT_RUN_DAY) -> DataFrame:
    stamps = mail.extract_file_stamp(read_table(spark, root, "mail_messages"))
    return mail.filter_fresh(stamps, as_of).select("id", "stamp_date", "stamp_hour")


def route_reports_job(spark: SparkSession, root: str) -> DataFrame:
    messages, _, routes = _inputs(spark, root)
    return mail.route_reports(messages, routes)


def resolve_targets_job(spark: SparkSession, root: str) -> DataFrame:
    messages, _, routes = _inputs(spark, root)
    return mail.resolve_targets(messages, routes)


def tables_to_refresh_job(spark: SparkSession, root: str) -> DataFrame:
    messages, _, routes = _inputs(spark, root)
    return mail.tables_to_refresh(mail.resolve_targets(messages, routes))


def attach_payloads_job(spark: SparkSession, root: str) -> DataFrame:
    """Each message paired with its attachment body (size in characters)."""
    messages, attachments, _ = _inputs(spark, root)
    env = mail.extract_envelope(messages).filter(F.col("att_id").isNotNull())
    joined = env.join(att.bodies(env, attachments), ["id", "att_id"])
    return joined.select(F.col("id").alias("message_id"), "att_id",
                         F.length("data").cast("bigint").alias("data_chars"))


def decode_attachments_job(spark: SparkSession, root: str) -> DataFrame:
    messages, attachments, _ = _inputs(spark, root)
    env = _with_second_part(messages).filter(
        F.coalesce(F.col("mime_type") != att.ZIP_MIME, F.lit(True)))
    out = att.decode_csv(env, attachments)
    return out.select(F.col("id").alias("message_id"), "att_id", "text", "error")


def _with_second_part(messages: DataFrame) -> DataFrame:
    """Envelopes of messages that have a second part."""
    env = mail.distinct_messages(messages).filter(
        F.get(F.col("payload.parts"), 1).isNotNull())
    return env.select("id", *mail.envelope_columns())


def unzip_attachments_job(spark: SparkSession, root: str) -> DataFrame:
    messages, attachments, _ = _inputs(spark, root)
    env = _with_second_part(messages).filter(F.col("mime_type") == att.ZIP_MIME)
    out = att.unzip(env, attachments)
    return out.select(F.col("id").alias("message_id"), "member_name", "members", "text")


def unwrap_cm_report_job(spark: SparkSession, root: str) -> DataFrame:
    """CM-framed report texts cut down to their table."""
    messages, attachments, routes = _inputs(spark, root)
    env = _with_second_part(messages)
    routed = env.join(mail.bounded_broadcast(mail.winning_routes(routes)), "report_id") \
        .filter(F.col("route_group").isin("cm", "cm_top", FLOODLIGHT_GROUP))
    texts = att.decoded_texts(routed, attachments).filter(F.col("text").isNotNull())
    return texts.select(
        F.col("id").alias("message_id"), framing.cm_body("text").alias("body"),
        F.col("text").contains(framing.CM_TABLE_START).alias("marker_found"))


def lookup_first_job(spark: SparkSession, root: str) -> DataFrame:
    messages, _, routes = _inputs(spark, root)
    return mail.lookup_first(routes, messages)


def rename_by_position_job(spark: SparkSession, root: str) -> DataFrame:
    return mail.registry_columns(read_table(spark, root, "report_routes"))


# ---------------------------------------------------------------------------
# SQL twins (DuckDB) of the envelope-level jobs.

_DISTINCT_MESSAGES_SQL = "(SELECT DISTINCT ON (id) * FROM mail_messages)"


def _snippet_sql(name: str) -> str:
    ru = mail.RUSSIAN_PATTERNS[name].replace("'", "''")
    en = mail.ENGLISH_PATTERNS[name].replace("'", "''")
    return (f"nullif(CASE WHEN contains(snippet, '{mail.RUSSIAN_MARKER}') "
            f"THEN regexp_extract(snippet, '{ru}', 1) "
            f"ELSE regexp_extract(snippet, '{en}', 1) END, '')")


_ENVELOPE_SQL = f"""
  {_snippet_sql('report_id')} AS report_id,
  {_snippet_sql('report_name')} AS report_name,
  {_snippet_sql('announced_file')} AS announced_file,
  list_filter(payload.headers, lambda h: h.name = 'Return-Path')[1].value AS return_path,
  payload.parts[2].body.attachmentId AS att_id,
  payload.parts[2].mimeType AS mime_type"""

_NAMED_SQL = """list_filter(flatten(list_transform(payload.parts,
    lambda p: list_transform(coalesce(p.headers, []), lambda h: h.value))),
    lambda v: regexp_matches(v, 'filename="([^"]*?)\\.(csv|zip)'))[1]"""

_STAMP_SQL = f"""list_filter(regexp_extract_all(
    nullif(regexp_extract({_NAMED_SQL}, 'filename="([^"]*?)\\.(csv|zip)', 1), ''),
    '(20[0-9]{{6}})_([0-9]{{6}})'),
    lambda s: try_strptime(s[1:8], '%Y%m%d') IS NOT NULL)[1]"""

_STAMPED_SQL = f"""
  nullif(regexp_extract({_NAMED_SQL}, 'filename="([^"]*?)\\.(csv|zip)', 1), '') AS file_stem,
  nullif(regexp_extract({_NAMED_SQL}, 'filename="([^"]*?)\\.(csv|zip)', 1), '') || '.'
    || regexp_extract({_NAMED_SQL}, 'filename="([^"]*?)\\.(csv|zip)', 2) AS attached_file,
  CAST(try_strptime(({_STAMP_SQL})[1:8], '%Y%m%d') AS DATE) AS stamp_date,
  CAST(({_STAMP_SQL})[10:11] AS INTEGER) AS stamp_hour"""

_ENVELOPES_SQL = f"""
env AS (
  SELECT id, threadId, internalDate, {_ENVELOPE_SQL}, {_STAMPED_SQL}
  FROM {_DISTINCT_MESSAGES_SQL}
), checked AS (
  SELECT *, CASE
    WHEN file_stem IS NULL THEN 'no_attachment_name'
    WHEN report_name IS NULL THEN 'no_report_name'
    WHEN announced_file IS NOT NULL AND announced_file <> attached_file
      THEN 'file_name_mismatch'
    WHEN report_id IS NULL THEN 'no_report_id'
    WHEN stamp_date IS NULL THEN 'no_stamp' END AS reject_reason
  FROM env
), win AS (
  SELECT report_id, min({{'p': priority, 'g': route_group, 't': table_name}}) AS w
  FROM report_routes GROUP BY report_id
)"""

EXTRACT_ENVELOPE_SQL = f"SELECT id, {_ENVELOPE_SQL}\nFROM {_DISTINCT_MESSAGES_SQL}\n"

EXTRACT_FILE_STAMP_SQL = f"""
SELECT id, file_stem, stamp_date, stamp_hour FROM (
  SELECT id, {_STAMPED_SQL} FROM {_DISTINCT_MESSAGES_SQL})
"""

VALIDATE_ENVELOPES_SQL = f"WITH {_ENVELOPES_SQL}\nSELECT id, reject_reason FROM checked\n"

FILTER_FRESH_SQL = f"""
SELECT id, stamp_date, stamp_hour FROM (
  SELECT id, {_STAMPED_SQL} FROM {_DISTINCT_MESSAGES_SQL})
WHERE stamp_date = DATE '2026-11-01' AND stamp_hour <= 17
"""

ROUTE_REPORTS_SQL = f"""WITH {_ENVELOPES_SQL}
SELECT c.id, c.report_id, coalesce(w.w.g, 'unknown') AS route_group, w.w.p AS priority
FROM checked c LEFT JOIN win w USING (report_id)
WHERE c.reject_reason IS NULL
"""

RESOLVE_TARGETS_SQL = f"""WITH {_ENVELOPES_SQL}
SELECT c.id, replace(w.w.t, '!_', '') AS table_name,
  CASE WHEN w.w.t IS NULL THEN 'unregistered' ELSE 'resolved' END AS status
FROM checked c LEFT JOIN win w USING (report_id)
WHERE c.reject_reason IS NULL
"""

TABLES_TO_REFRESH_SQL = f"""WITH {_ENVELOPES_SQL}
SELECT DISTINCT replace(w.w.t, '!_', '') AS table_name
FROM checked c JOIN win w USING (report_id)
WHERE c.reject_reason IS NULL
  AND replace(w.w.t, '!_', '') NOT IN ('dcm_geo_traffic', 'dcm_geo_traffic_dv')
"""

CONSUMED_THREADS_SQL = f"""WITH {_ENVELOPES_SQL.replace(
    f"FROM {_DISTINCT_MESSAGES_SQL}",
    "FROM (SELECT DISTINCT ON (id) * FROM mail_messages "
    "WHERE list_has_any(labelIds, ['Label_cm', 'Label_dv']))")}
SELECT DISTINCT threadId AS thread_id FROM checked WHERE reject_reason IS NULL
"""

ATTACH_PAYLOADS_SQL = f"""
WITH env AS (SELECT id, {_ENVELOPE_SQL} FROM {_DISTINCT_MESSAGES_SQL}),
body AS (SELECT DISTINCT ON (message_id, att_id) * FROM mail_attachments)
SELECT e.id AS message_id, e.att_id, CAST(length(b.data) AS BIGINT) AS data_chars
FROM env e JOIN body b ON e.id = b.message_id AND e.att_id = b.att_id
"""

SCAN_MAILBOX_SQL = """
SELECT id, threadId, snippet, internalDate,
  CAST(len(list_distinct(labelIds)) AS INTEGER) AS label_count
FROM (SELECT DISTINCT ON (id) * FROM mail_messages
      WHERE list_has_any(labelIds, ['Label_cm', 'Label_dv']))
"""

LOOKUP_FIRST_SQL = f"""
WITH env AS (
  SELECT id, internalDate, {_snippet_sql('report_id')} AS report_id
  FROM {_DISTINCT_MESSAGES_SQL}
), first AS (
  SELECT report_id, arg_max(id, (internalDate, id)) AS message_id,
    max(internalDate) AS internal_date
  FROM env WHERE report_id IS NOT NULL GROUP BY report_id
)
SELECT r.report_id, r.route_group, f.message_id, f.internal_date
FROM (SELECT DISTINCT report_id, route_group FROM report_routes) r
LEFT JOIN first f USING (report_id)
"""

RENAME_BY_POSITION_SQL = """
WITH best AS (
  SELECT replace(table_name, '!_', '') AS table_name,
    min({'p': priority, 'r': report_id, 'c': column_names}).c AS column_names
  FROM report_routes GROUP BY 1
), names AS (
  SELECT table_name, unnest(string_split(column_names, ',')) AS name,
    generate_subscripts(string_split(column_names, ','), 1) AS position
  FROM best
)
SELECT table_name, CAST(position AS INTEGER) AS position, trim(name) AS display_name,
  replace(lower(trim(name)), ' ', '') AS column_name
FROM names
"""
