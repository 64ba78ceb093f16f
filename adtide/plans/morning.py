"""One morning's loads, each into the databases that its tables belong to."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtide.operators import ads, social
from adtide.plans import dv, mail
from adtide.plans.ads import report_table
from adtide.plans.common import DEFAULT_RUN_DAY
from adtide.plans.social import insight_rows, write_social_tables
from adtide.sinks.tables import LoadRecord, Warehouse
from adtide.sources.tables import read_table

#: Datasets of the mail tables and the route groups that feed them.
MAIL_DATASETS = {"CM_Morning": ("cm", "cm_top"), "DV360_Morning": mail.DV_GROUPS,
                 "Frequency_CM": (mail.FLOODLIGHT_GROUP,)}
SOCIAL_TABLES = {"adgroups_daily": "FB_AdGroups_Daily", "adgroups_total": "FB_AdGroups_Total",
                 "campaigns_daily": "FB_Campaigns_Daily", "campaigns_total": "FB_Campaigns_Total"}
DATASETS = (*MAIL_DATASETS, "DV360", "Google_Ads", "FB_Data")


def load_mail(spark: SparkSession, root: str, as_of: dt.date, warehouses: dict[str, Warehouse]) -> dict:
    """Read the mailbox once and write each dataset's tables."""
    messages, attachments, routes = (read_table(spark, root, t) for t in (
        "mail_messages", "mail_attachments", "report_routes"))
    outcomes = warehouses["CM_Morning"].stage(
        mail.mail_outcomes(messages, attachments, routes, as_of), "mail_outcomes")
    return {dataset: mail.write_mail_tables(
        spark, outcomes.filter(F.col("route_group").isin(*groups)), routes, warehouses[dataset])
        for dataset, groups in MAIL_DATASETS.items()}


def load_dv(spark: SparkSession, root: str, as_of: dt.date, warehouses: dict[str, Warehouse]) -> dict:
    return {"DV360": dv.run_dv_job(spark, root, warehouses["DV360"], as_of)[1]}


def load_ads(spark: SparkSession, root: str, as_of: dt.date, warehouses: dict[str, Warehouse]) -> dict:
    return {"Google_Ads": [warehouses["Google_Ads"].refresh_table(spec.table, report_table(spark, root, spec, as_of))
                           for spec in ads.LIVE_REPORTS]}


def load_social(spark: SparkSession, root: str, as_of: dt.date, warehouses: dict[str, Warehouse]) -> dict:
    rows = warehouses["FB_Data"].stage(social.social_tables(insight_rows(spark, root)), "social")
    return {"FB_Data": write_social_tables(rows, warehouses["FB_Data"], names=SOCIAL_TABLES)}


LOADS = {"mail": load_mail, "dv": load_dv, "ads": load_ads, "social": load_social}


def run_morning(spark: SparkSession, root: str, warehouses: dict[str, Warehouse],
                as_of: dt.date = DEFAULT_RUN_DAY, loads: dict[str, Callable] = LOADS
                ) -> tuple[dict[str, list[LoadRecord]], dict[str, str]]:
    """Run all loads; the tables written per dataset, and the error of each load that failed.

    A failed load leaves its tables as they were and does not stop the others.  Each dataset's
    ``load_log`` keeps what was written.
    """
    written: dict[str, list[LoadRecord]] = {}
    failed: dict[str, str] = {}
    for name, load in loads.items():
        try:
            written |= load(spark, root, as_of, warehouses)
        except Exception as error:  # whatever it is, the other loads go on
            failed[name] = f"{type(error).__name__}: {error}"
    for dataset, records in written.items():
        if dataset != "DV360":  # its job keeps the log itself
            warehouses[dataset].record_loads("morning", as_of, records)
    return written, failed


def warehouse_refresh_job(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_RUN_DAY) -> DataFrame:
    """Run one morning into an empty warehouse; the rows that each table then holds."""
    warehouses = {dataset: Warehouse(spark) for dataset in DATASETS}
    written, failed = run_morning(spark, root, warehouses, as_of)
    if failed:
        raise RuntimeError(f"loads failed: {failed}")
    counts = [warehouses[dataset].read(record.table).agg(F.count("*").alias("row_count")).select(
        F.lit(dataset).alias("dataset"), F.lit(record.table).alias("table_name"), "row_count")
        for dataset, records in written.items() for record in records]
    empty = spark.createDataFrame([], "dataset string, table_name string, row_count bigint")
    return reduce(DataFrame.unionByName, counts, empty).filter("row_count > 0")
