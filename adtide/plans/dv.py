"""DV saved-query job: fetched report documents to their target tables.

Each fetched document names its target table in its query title.  The job
skips documents carrying the no-data notice, naming no registered table or
holding no data row; cuts the totals line and footer; parses the CSV records;
and refreshes each target table once with the rows of all of its documents
(the first partner's documents replace the table, the second's append, so
the table ends up holding both).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtide.functions.csvtext import csv_fields, csv_records
from adtide.functions.parsing import report_date, strip_text, to_double, to_long
from adtide.operators import framing, mail
from adtide.operators.joins import bounded_broadcast
from adtide.plans.common import DEFAULT_RUN_DAY
from adtide.sinks.reports import (declared_tables, is_misfit, registry_names, table_cells,
                                  write_report_tables)
from adtide.sinks.tables import LoadRecord, Warehouse
from adtide.sources.tables import read_table

DV_GROUPS = ("dv", "dv_append")
SOURCE_COLUMN = "source_doc_id"


def _docs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "report_files")


def _routes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "report_routes")


def registered_tables(routes: DataFrame, groups: tuple[str, ...] | None = None) -> DataFrame:
    """Per table (without ``!_``, lower-cased for matching), the entry with the
    smallest priority, then the smallest report id."""
    rows = routes if groups is None else routes.filter(F.col("route_group").isin(*groups))
    named = rows.withColumn("table_name", mail.table_name_of(F.col("table_name")))
    best = named.groupBy(F.lower("table_name").alias("match_name")).agg(
        F.min(F.struct("priority", "report_id", "table_name", "column_names"))
        .alias("_e"))
    return best.select("match_name", F.col("_e.table_name").alias("table_name"),
                       F.col("_e.column_names").alias("column_names"))


def with_target(docs: DataFrame, routes: DataFrame,
                groups: tuple[str, ...] | None = None) -> DataFrame:
    """Documents with their registered target (NULL when none matches)."""
    targets = bounded_broadcast(registered_tables(routes, groups))
    key = F.lower(strip_text(F.col("query_title")))
    return docs.join(targets, key == targets["match_name"], "left").drop("match_name")


def scan_report_files_job(spark: SparkSession, root: str) -> DataFrame:
    docs = _docs(spark, root)
    text = F.col("text")
    return docs.select(
        "doc_id", "query_title", F.length(text).cast("bigint").alias("chars"),
        (F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))))
        .cast("bigint").alias("line_breaks"),
        text.contains("\r\n").alias("crlf"))


def unwrap_dv_report_job(spark: SparkSession, root: str) -> DataFrame:
    return framing.unwrap_dv_report(_docs(spark, root))


def unwrap_report_lines_job(spark: SparkSession, root: str) -> DataFrame:
    return framing.unwrap_report_lines(_docs(spark, root))


def parse_report_rows_job(spark: SparkSession, root: str) -> DataFrame:
    return framing.parse_report_rows(_docs(spark, root))


def nullify_tokens_job(spark: SparkSession, root: str) -> DataFrame:
    return framing.nullify_tokens(framing.parse_report_rows(_docs(spark, root)))


def flag_empty_reports_job(spark: SparkSession, root: str) -> DataFrame:
    return framing.flag_empty_reports(_docs(spark, root))


def check_column_count_job(spark: SparkSession, root: str) -> DataFrame:
    """Header width of each matched document against its registry width."""
    docs = with_target(_docs(spark, root), _routes(spark, root)) \
        .filter(F.col("table_name").isNotNull())
    header = csv_fields(F.get(csv_records("text"), 0))
    registry = F.size(F.split(F.col("column_names"), ","))
    out = docs.select("doc_id", "table_name",
                      F.size(header).cast("int").alias("header_width"),
                      registry.cast("int").alias("registry_width"))
    return out.withColumn("ok", F.col("header_width") == F.col("registry_width"))


def dv_documents(docs: DataFrame, routes: DataFrame, targets: DataFrame | None = None) -> DataFrame:
    """Each document with its target, skip reason and parsed data records.

    With ``targets``, the declared columns of the target tables, a document must also name a
    declared table and have a header of the declared width; ``types`` has the declared types.
    """
    matched = with_target(docs, routes, DV_GROUPS)
    known = F.col("table_name").isNotNull()
    if targets is not None:
        declared = declared_tables(targets).select(
            F.lower("table_name").alias("declared_name"), F.col("columns.type").alias("types"))
        matched = matched.join(bounded_broadcast(declared), F.lower("table_name") == F.col("declared_name"), "left")
        known = F.col("declared_name").isNotNull()
        matched = matched.withColumn("table_name", F.when(known, F.col("table_name")))
    parsed = framing.with_table_records(framing.with_mail_body(matched))
    reason = (F.when(F.col("text").contains(framing.NO_DATA_MARKER), F.lit("no_data"))
              .when(~known, F.lit("unregistered"))
              .when(F.size("records") == 0, F.lit("empty")))
    if targets is not None:
        reason = reason.when(F.size("header") != F.size("types"), F.lit("column_count"))
    return parsed.withColumn("skip_reason", reason)


def dv_records(documents: DataFrame) -> DataFrame:
    """Data records of the loaded documents, one row each, fields nullified."""
    loaded = documents.filter(F.col("skip_reason").isNull())
    recs = loaded.select("table_name", "doc_id",
                         F.posexplode_outer("records").alias("_r", "_record")) \
        .filter(F.col("_r").isNotNull())
    return recs.select(
        "table_name", F.col("doc_id").alias(SOURCE_COLUMN),
        (F.col("_r") + 1).cast("int").alias("record_no"),
        F.transform(csv_fields(F.col("_record")), lambda v: framing.nullify(v))
        .alias("fields"))


def declared_columns(targets: DataFrame) -> dict[str, list[tuple[str, str]]]:
    """Names and Spark types of each declared table's columns, by its lower-case name."""
    return {r["table_name"].lower(): [(c["name"], c["type"]) for c in r["columns"]]
            for r in declared_tables(targets).collect()}  # a small registry


def run_dv_job(spark: SparkSession, root: str, warehouse: Warehouse | None = None,
               as_of: dt.date = DEFAULT_RUN_DAY, check_width: bool = False
               ) -> tuple[DataFrame, list[LoadRecord], Warehouse]:
    """Run the DV job once: staged documents, the table loads, the warehouse.

    Tables get the names and types declared for them.  With ``check_width``, documents whose
    header is wider or narrower than their declared table are skipped too; without it, fields
    beyond the declared columns are kept as ``column_<position>``.  The documents it skips are added to ``dv_skipped_documents`` with their reason.
    """
    warehouse = warehouse or Warehouse(spark)
    routes = _routes(spark, root)
    targets = read_table(spark, root, "target_columns")
    documents = warehouse.stage(dv_documents(
        _docs(spark, root), routes, targets if check_width else None), "dv_documents")
    loads = write_report_tables(warehouse, dv_records(documents), registry_names(routes),
                                lambda table: "refresh", SOURCE_COLUMN, declared=declared_columns(targets))
    warehouse.record_loads("dv", as_of, loads)
    warehouse.write_table(
        skipped_documents(documents).select(F.lit(as_of).cast("date").alias("as_of"), "*"),
        "dv_skipped_documents", "append")
    return documents, loads, warehouse


def skipped_documents(documents: DataFrame) -> DataFrame:
    """Documents the DV job did not load, with the reason."""
    return documents.filter(F.col("skip_reason").isNotNull()).select(
        "doc_id", "query_title", "skip_reason")


def dv_reports_load_job(spark: SparkSession, root: str) -> DataFrame:
    """Run the DV job; one row per loaded document with its data rows."""
    documents, _, _ = run_dv_job(spark, root)
    return loaded_documents(documents)


def loaded_documents(documents: DataFrame) -> DataFrame:
    return documents.filter(F.col("skip_reason").isNull()).select(
        "doc_id", "table_name", F.size("records").cast("bigint").alias("data_rows"))


def target_audit(documents: DataFrame) -> DataFrame:
    """Per document: its table, why it was skipped, and how its cells fit the declared columns."""
    records = documents.filter(F.col("skip_reason").isNull()).select(
        "doc_id", "types", F.explode_outer("records").alias("_record"))
    fields = records.select("doc_id", "types", F.transform(
        csv_fields(F.col("_record")), lambda v: framing.nullify(v)).alias("_fields"))
    wrong = F.filter("_fields", lambda v, i: is_misfit(v, F.get("types", i)))
    counts = fields.groupBy("doc_id").agg(F.count("*").alias("data_rows"), F.sum(F.size(wrong)).alias("misfits"))
    return documents.join(counts, "doc_id", "left").select(
        "doc_id", "table_name", F.col("skip_reason").alias("reason"),
        F.coalesce("data_rows", F.lit(0)).cast("bigint").alias("data_rows"),
        F.coalesce("misfits", F.lit(0)).cast("bigint").alias("misfits"))


def dv_target_audit_job(spark: SparkSession, root: str) -> DataFrame:
    """Load the DV reports that match their declared tables; one audit row per document."""
    documents, _, _ = run_dv_job(spark, root, check_width=True)
    return target_audit(documents)


def delivery_daily(documents: DataFrame) -> DataFrame:
    """Daily delivery per table, partner account and advertiser from the loaded documents.

    Cells are found by each document's own header.  Fetches overlap, so a day of a table and
    account counts from one document: the latest fetched that has a row of it.
    """
    loaded = documents.filter(F.col("skip_reason").isNull())
    columns = {"_date": "Date", "advertiser": "Advertiser", "_impressions": "Impressions", "_clicks": "Clicks",
               "_revenue": "Revenue (Adv Currency)"}
    places = loaded.select("doc_id", "table_name", "account", "fetched_at", "records", *[
        F.nullif(F.array_position("header", name), F.lit(0)).cast("int").alias(c) for c, name in columns.items()])
    rows = places.select("*", F.explode_outer("records").alias("_record")).withColumn(
        "_fields", F.transform(csv_fields(F.col("_record")), lambda v: framing.nullify(v)))
    cells = {c: F.get("_fields", F.col(c) - 1) for c in columns}
    decimal = cells["_revenue"].rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z")
    typed = rows.select(
        "doc_id", "table_name", "account", "fetched_at", report_date(cells["_date"]).alias("date"),
        cells["advertiser"].alias("advertiser"), to_long(cells["_impressions"]).alias("impressions"),
        to_long(cells["_clicks"]).alias("clicks"), F.when(decimal, to_double(cells["_revenue"])).alias("revenue"))
    key = ["table_name", "account", "date"]
    days = typed.filter(F.col("date").isNotNull()).groupBy("doc_id", "fetched_at", *key, "advertiser").agg(
        *[F.sum(c).alias(c) for c in ("impressions", "clicks", "revenue")])
    counted = days.groupBy(*key).agg(F.max(F.struct("fetched_at", "doc_id"))["doc_id"].alias("doc_id"))
    return days.join(counted, ["doc_id", *key], "left_semi").select(
        *key, "advertiser", "impressions", "clicks", "revenue")


def dv_delivery_daily_job(spark: SparkSession, root: str) -> DataFrame:
    return delivery_daily(dv_documents(_docs(spark, root), _routes(spark, root)))


def dv_table_contents_job(spark: SparkSession, root: str) -> DataFrame:
    """Every DV target table as a reader sees it, one row per cell."""
    _, loads, warehouse = run_dv_job(spark, root)
    return table_cells(warehouse, loads, SOURCE_COLUMN, "doc_id")


def export_clean_csv(cells: DataFrame, path: str) -> None:
    """Write cleaned report cells as UTF-8 CSV with a header; NULL is empty."""
    (cells.write.mode("errorifexists").option("header", True)
     .option("encoding", "UTF-8").option("nullValue", "").option("emptyValue", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def read_clean_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read exported cells back, all as text, an empty field as ''."""
    df = (spark.read.option("header", True).option("multiLine", True)
          .option("encoding", "UTF-8").option("ignoreLeadingWhiteSpace", False)
          .option("ignoreTrailingWhiteSpace", False).csv(path))
    return df.na.fill("")


def export_clean_csv_job(spark: SparkSession, root: str) -> DataFrame:
    """Export the cleaned cells of every document and read them back."""
    from adtide.session import scratch_path
    cells = framing.nullify_tokens(framing.parse_report_rows(_docs(spark, root)))
    path = scratch_path(spark, "clean-csv")
    export_clean_csv(cells, path)
    return read_clean_csv(spark, path)


SCAN_REPORT_FILES_SQL = """
SELECT doc_id, query_title, CAST(length(text) AS BIGINT) AS chars,
  CAST(length(text) - length(replace(text, chr(10), '')) AS BIGINT) AS line_breaks,
  contains(text, chr(13) || chr(10)) AS crlf
FROM report_files
"""


# ---------------------------------------------------------------------------
# Bulk loading a folder of CSV files.

def load_csv_folder(spark: SparkSession, folder: str, width: int | None = None) -> DataFrame:
    """Read every CSV file of a folder, all fields as text, one row per record.

    Files may differ in width, so records are read without a header into
    ``width`` text columns (by default an upper bound from the widest line)
    and each file's first record is kept as its header.  Quotes are escaped
    by doubling, blank lines are skipped and an empty field reads as NULL.
    Partition folders such as ``doc_id=7`` become columns.  Records keep their
    order within a file through the read position.
    """
    if width is None:
        width = spark.read.text(folder).select(
            F.max(F.size(F.split("value", ",")))).first()[0] or 1
    fields = [f"_c{i}" for i in range(width)]
    schema = ", ".join(f"{c} string" for c in fields)
    raw = (spark.read.schema(schema).option("header", False).option("multiLine", True)
           .option("quote", '"').option("escape", '"').option("mode", "PERMISSIVE")
           .csv(folder))
    # The header's own width, also where its last names are empty.
    header = spark.read.text(folder, wholetext=True).select(
        F.input_file_name().alias("_file"),
        F.size(csv_fields(F.get(csv_records("value"), 0))).alias("_width"))
    placed = raw.withColumn("_file", F.input_file_name()).withColumn("_pos", F.monotonically_increasing_id())
    return placed.join(header, "_file")


def load_json_folder(warehouse: Warehouse, folder: str, schema: str, table: str,
                     mode: str = "overwrite") -> LoadRecord:
    """Load a folder of newline-delimited JSON into a table with a declared schema.

    ``mode`` replaces (``overwrite``) or adds (``append``) rows.  Lines that do not fit the
    schema are added to ``<table>_rejected`` as they are, not loaded in part.
    """
    raw = warehouse.spark.read.schema(f"{schema}, `__line` string") \
        .option("columnNameOfCorruptRecord", "__line").json(folder)
    # Written once, as a line's fate is only known once all its fields are parsed.
    parsed = warehouse.stage(raw, "json-rows")
    bad = F.col("__line").isNotNull()
    rejected = parsed.filter(bad).select(F.col("__line").alias("line"))
    if not rejected.isEmpty():
        warehouse.write_table(rejected, f"{table}_rejected", "append")
    return warehouse.write_table(parsed.filter(~bad).drop("__line"), table, mode)


def csv_folder_cells(rows: DataFrame, key: str = "doc_id") -> DataFrame:
    """Long form of a loaded CSV folder: one row per field within the header
    width of its file, records numbered from 1 after the header."""
    from pyspark.sql import Window
    fields = [c for c in rows.columns if c.startswith("_c")]
    ordered = rows.withColumn("_n", F.row_number().over(
        Window.partitionBy("_file").orderBy("_pos")) - 1)
    data = ordered.filter(F.col("_n") > 0)
    cells = data.select(key, F.col("_n").cast("int").alias("record_no"), "_width",
                        F.posexplode(F.array(*fields)).alias("_i", "value"))
    return cells.filter(F.col("_i") < F.col("_width")).select(
        F.col(key).cast("bigint").alias(key), "record_no",
        (F.col("_i") + 1).cast("int").alias("field_no"), "value")
