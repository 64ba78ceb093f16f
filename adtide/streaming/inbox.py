"""Inbox stream: each landed report mail routed, loaded once, then retired.

Each batch of landed messages under the report labels drops ids already
handled by earlier batches (a message listed twice is handled once), computes
every new message's outcome with the morning job's rules, and writes the
outcomes, the records of loaded reports and the thread ids to retire as the
batch's own partitions.  A replayed batch replaces them, so no report is
written twice and no message gets two outcomes.

Given a warehouse, each batch then brings the target tables up to date that its reports feed.
The outcomes of all batches are the state from which each table's current reports follow, so
the order of the mail does not matter.  History tables gain the batch's reports as a partition
of their own; any other table is published anew from its current reports.  Both can be
repeated after a failure at any point.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtide.operators import mail as mail_ops
from adtide.plans import mail as mail_job
from adtide.plans.common import DEFAULT_RUN_DAY, REPORT_LABELS
from adtide.sinks.reports import registry_names, write_report_tables
from adtide.sinks.tables import Warehouse
from adtide.streaming.common import BATCH_COLUMN, drain, write_batch

FAILED = ("undecodable", "empty", "column_count")


def outcome_class(outcome: str) -> F.Column:
    """The inbox's outcome classes from the morning job's outcomes."""
    o = F.col(outcome)
    return (F.when(o == "loaded", F.lit("loaded"))
            .when(o == "stale", F.lit("stale"))
            .when(o == "unknown_report", F.lit("unknown"))
            .when(o.isin(*FAILED), F.lit("failed"))
            .otherwise(F.lit("rejected")))


def load_batch(batch: DataFrame, batch_id: int, attachments: DataFrame,
               routes: DataFrame, outcomes_path: str, records_path: str,
               as_of: dt.date, warehouse: Warehouse | None = None) -> None:
    spark = batch.sparkSession
    messages = mail_ops.under_labels(batch, REPORT_LABELS)
    try:
        seen = spark.read.parquet(outcomes_path).filter(F.col(BATCH_COLUMN) != batch_id)
        messages = messages.join(seen.select(F.col("message_id").alias("id")), "id",
                                 "left_anti")
    except AnalysisException:
        pass
    outcomes = mail_job.mail_outcomes(messages, attachments, routes, as_of).cache()
    try:
        cls = outcome_class("outcome")
        write_batch(outcomes.select(F.col("id").alias("message_id"),
                                    F.col("threadId").alias("thread_id"),
                                    cls.alias("outcome"),
                                    (cls != "rejected").alias("retired"),
                                    "table_name", "route_group", "stamp_date", "stamp_time"),
                    outcomes_path, batch_id)
        write_batch(mail_job.table_rows(outcomes), records_path, batch_id,
                    extra_partitions=("table_name",))
    finally:
        outcomes.unpersist()
    if warehouse is not None:
        publish_tables(warehouse, batch_id, routes, outcomes_path, records_path)


def loaded_reports(spark: SparkSession, outcomes_path: str) -> DataFrame:
    """The loaded reports of all batches."""
    return spark.read.parquet(outcomes_path).filter("outcome = 'loaded'").withColumnRenamed("message_id", "id")


def publish_tables(warehouse: Warehouse, batch_id: int, routes: DataFrame, outcomes_path: str,
                   records_path: str) -> None:
    """Bring the tables up to date that the batch's reports feed."""
    spark = warehouse.spark
    reports = loaded_reports(spark, outcomes_path)
    # Registered tables that got mail: a short list.
    fed = [r[0] for r in reports.filter(F.col(BATCH_COLUMN) == batch_id).select("table_name").distinct().collect()]
    if not fed:
        return
    current = mail_job.current_reports(reports.filter(F.col("table_name").isin(*fed)))
    is_new = ~F.col("table_name").isin(*mail_job.HISTORY_TABLES) | (F.col(BATCH_COLUMN) == batch_id)
    records = spark.read.parquet(records_path).filter(F.col("table_name").isin(*fed) & is_new)
    held = current.select(F.col("id").alias(mail_job.SOURCE_COLUMN))
    write_report_tables(warehouse, records.join(held, mail_job.SOURCE_COLUMN, "left_semi").drop(BATCH_COLUMN),
                        registry_names(routes), mail_job.table_policy, mail_job.SOURCE_COLUMN, batch=batch_id)


def drain_inbox(spark: SparkSession, landing: str, schema: T.StructType,
                attachments: DataFrame, routes: DataFrame, outcomes_path: str,
                records_path: str, checkpoint: str, as_of: dt.date = DEFAULT_RUN_DAY,
                max_files: int = 1, warehouse: Warehouse | None = None) -> None:
    """Drain the landed mail; with a warehouse, into its target tables."""
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files)
              .parquet(landing))
    drain(stream, lambda b, i: load_batch(b, i, attachments, routes, outcomes_path,
                                          records_path, as_of, warehouse), checkpoint)


def table_reports(warehouse: Warehouse, outcomes_path: str) -> DataFrame:
    """The messages whose rows are in the target tables, with the number of rows."""
    tables = loaded_reports(warehouse.spark, outcomes_path).select("table_name").distinct().collect()
    return mail_job.held_reports(warehouse, [r[0] for r in tables])


def read_outcomes(spark: SparkSession, outcomes_path: str) -> DataFrame:
    return spark.read.parquet(outcomes_path).select(
        "message_id", "thread_id", "outcome", "retired")


def retired_threads(spark: SparkSession, outcomes_path: str) -> DataFrame:
    """Thread ids to retire in the mailbox: every thread of non-rejected mail."""
    return read_outcomes(spark, outcomes_path).filter("retired") \
        .select("thread_id").distinct()
