"""Hourly delivery stream: events to hourly campaign counts, exactly once.

Each batch of landed events is deduplicated against the fact partitions of
the days it touches (an event delivered twice, in one batch or in two, counts
once), its new events are appended as the batch's own fact partitions, and
the hourly rows of every touched day are recomputed from the facts and
replace that day's partition.  A late event lands in its own hour and day; a
replayed batch rewrites its own fact partitions and the same days.

The deduplication reads only the touched days' fact partitions and only the
event id column, so the cost of a batch follows the days it touches, not the
size of the history.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtide.operators.facts import count_type
from adtide.streaming.common import BATCH_COLUMN, drain

HOURLY_COLUMNS = ("campaign_id", "hour", "impressions", "clicks", "cost_micros")


def _facts_of_days(spark: SparkSession, facts_path: str, days: list) -> DataFrame | None:
    try:
        facts = spark.read.parquet(facts_path)
    except AnalysisException:
        return None
    return facts.filter(F.col("event_date").isin(*days))


def hourly_rows(facts: DataFrame) -> DataFrame:
    """Impressions, clicks and cost per campaign and hour, with the hour's day."""
    hour = F.date_trunc("hour", F.col("ts")).cast("timestamp_ntz")
    return facts.groupBy("campaign_id", hour.alias("hour"), "event_date").agg(
        count_type("impression").alias("impressions"),
        count_type("click").alias("clicks"),
        F.coalesce(F.sum("cost_micros"), F.lit(0)).cast("bigint").alias("cost_micros"))


def load_batch(batch: DataFrame, batch_id: int, facts_path: str, hourly_path: str) -> None:
    spark = batch.sparkSession
    events = batch.select("event_id", "ts", "campaign_id", "event_type", "cost_micros") \
        .dropDuplicates(["event_id"]).withColumn("event_date", F.to_date("ts"))
    # The days a batch touches: a handful of dates, collected to plan pruning.
    days = [r[0] for r in events.select("event_date").distinct().collect()]
    if not days:
        return
    known = _facts_of_days(spark, facts_path, days)
    if known is not None:
        known = known.filter(F.col(BATCH_COLUMN) != batch_id).select("event_id")
        events = events.join(known, "event_id", "left_anti")
    (events.withColumn(BATCH_COLUMN, F.lit(batch_id))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("event_date", BATCH_COLUMN).parquet(facts_path))
    facts = _facts_of_days(spark, facts_path, days)
    (hourly_rows(facts).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("event_date").parquet(hourly_path))


def delivery_hourly_stream(spark: SparkSession, landing: str, schema: T.StructType,
                           facts_path: str, hourly_path: str, checkpoint: str,
                           max_files: int = 1) -> None:
    """Drain landed delivery events into the hourly table."""
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files)
              .parquet(landing))
    drain(stream, lambda b, i: load_batch(b, i, facts_path, hourly_path), checkpoint)


def read_hourly(spark: SparkSession, hourly_path: str) -> DataFrame:
    return spark.read.parquet(hourly_path).select(*HOURLY_COLUMNS)
