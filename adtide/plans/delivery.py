"""Delivery-log jobs: the fact table and its rollups over a landed folder.

Each job takes the session and the folder holding the landed tables and
returns a lazy DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from adtide.operators import attribution, audience
from adtide.operators import facts as facts_ops
from adtide.operators import rollups
from adtide.plans.common import DEFAULT_RUN_DAY
from adtide.sinks.tables import Warehouse
from adtide.sources.tables import read_table


def _log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "delivery_log")


def ad_group_daily_job(spark: SparkSession, root: str,
                       as_of: dt.date = DEFAULT_RUN_DAY) -> DataFrame:
    return rollups.ad_group_daily(_log(spark, root), as_of)


def demographic_daily_job(spark: SparkSession, root: str,
                          as_of: dt.date = DEFAULT_RUN_DAY) -> DataFrame:
    return rollups.demographic_daily(_log(spark, root), as_of)


def insights_rollup_job(spark: SparkSession, root: str,
                        as_of: dt.date = DEFAULT_RUN_DAY) -> DataFrame:
    return rollups.insights_rollup(_log(spark, root), as_of)


def keyword_report_job(spark: SparkSession, root: str,
                       as_of: dt.date = DEFAULT_RUN_DAY) -> DataFrame:
    return rollups.keyword_report(_log(spark, root), as_of)


def partner_device_report_job(spark: SparkSession, root: str,
                              as_of: dt.date = DEFAULT_RUN_DAY) -> DataFrame:
    """The grouped report as scheduled for the Social partner: last 7 days by
    date and device, with impressions, clicks and cost."""
    first, last = facts_ops.lookback_bounds(as_of, 7)
    return rollups.grouped_report(
        _log(spark, root), group_bys=("date", "device"),
        metrics=("impressions", "clicks", "cost_micros"),
        date_range=(first, last), filters={"platform": ["facebook"]})


def insights_by_breakdown_job(spark: SparkSession, root: str,
                              as_of: dt.date = DEFAULT_RUN_DAY) -> DataFrame:
    return rollups.insights_by_breakdown(_log(spark, root), as_of)


def video_funnel_job(spark: SparkSession, root: str,
                     as_of: dt.date = DEFAULT_RUN_DAY) -> DataFrame:
    return rollups.video_funnel(_log(spark, root), as_of)


def frequency_distribution_job(spark: SparkSession, root: str,
                               as_of: dt.date = DEFAULT_RUN_DAY) -> DataFrame:
    return rollups.frequency_distribution(_log(spark, root), as_of)


def late_arrivals_report_job(spark: SparkSession, root: str) -> DataFrame:
    return rollups.late_arrivals_report(_log(spark, root))


def approx_reach_daily_job(spark: SparkSession, root: str,
                           as_of: dt.date = DEFAULT_RUN_DAY) -> DataFrame:
    return rollups.approx_reach_daily(_log(spark, root), as_of)


def conversion_attribution_job(spark: SparkSession, root: str,
                               as_of: dt.date = DEFAULT_RUN_DAY) -> DataFrame:
    return attribution.conversion_attribution(_log(spark, root), as_of)


def audience_overlap_job(spark: SparkSession, root: str,
                         as_of: dt.date = DEFAULT_RUN_DAY) -> DataFrame:
    """People that each pair of campaigns reached in common."""
    return audience.audience_overlap(_log(spark, root), as_of)


def rolling_reach_job(spark: SparkSession, root: str,
                      as_of: dt.date = DEFAULT_RUN_DAY) -> DataFrame:
    """Store a reach summary per campaign and day; answer weeks and four weeks from them."""
    warehouse = Warehouse(spark)
    warehouse.write_table(rollups.reach_summaries(_log(spark, root), as_of), "reach_summaries", "overwrite",
                          partition_by=("date",))
    return rollups.rolling_reach(warehouse.read("reach_summaries"), as_of)


def approx_reach_window_job(spark: SparkSession, root: str,
                            as_of: dt.date = DEFAULT_RUN_DAY) -> DataFrame:
    return rollups.approx_reach_window(_log(spark, root), as_of)


def approx_cost_quantiles_job(spark: SparkSession, root: str,
                              as_of: dt.date = DEFAULT_RUN_DAY) -> DataFrame:
    return rollups.approx_cost_quantiles(_log(spark, root), as_of)


def delivery_facts_job(spark: SparkSession, root: str) -> DataFrame:
    """All delivery events once each, with their event day."""
    return facts_ops.delivery_facts(_log(spark, root))
