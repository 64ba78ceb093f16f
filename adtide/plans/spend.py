"""Reports on what advertising cost: by account, by kind of action, by keyword."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtide.operators import ads, rollups
from adtide.operators.social import social_tables
from adtide.plans.ads import MAIN_METRIC_LOAD_SQL, report_table
from adtide.plans.common import DEFAULT_RUN_DAY
from adtide.plans.social import SOCIAL_INSIGHTS_LOAD_SQL, insight_rows
from adtide.sources.tables import read_table


def _social_campaign_days(spark: SparkSession, root: str) -> DataFrame:
    return social_tables(insight_rows(spark, root)).filter(F.col("report") == "campaigns_daily")


def account_daily_spend_job(spark: SparkSession, root: str,
                            as_of: dt.date = DEFAULT_RUN_DAY) -> DataFrame:
    """Spend per vendor account, day and currency, for budget pacing.

    Ads rows carry the cost of 1,000 impressions in millionths of the currency.
    Amounts stay in their own currency.
    """
    ads_rows = report_table(spark, root, ads.MAIN_METRIC_DAILY, as_of).select(
        F.lit("google_ads").alias("vendor"), F.col("client_id").alias("account_id"), "date",
        F.col("campaign_currency").alias("currency"),
        (F.col("average_cpm") * F.col("impressions") / 1e9).alias("spend"))
    social_rows = _social_campaign_days(spark, root).select(
        F.lit("facebook").alias("vendor"), F.col("account_id").cast("string").alias("account_id"),
        F.col("date_start").alias("date"), F.col("account_currency").alias("currency"), "spend")
    return ads_rows.unionByName(social_rows).groupBy(
        "vendor", "account_id", "date", "currency").agg(
        F.coalesce(F.sum("spend"), F.lit(0.0)).alias("spend"))


def social_action_costs_job(spark: SparkSession, root: str) -> DataFrame:
    """What each kind of action cost per Social campaign, with its attribution.

    Every action type of a campaign is set against the campaign's whole spend.
    """
    days = _social_campaign_days(spark, root)
    spend = days.groupBy("campaign_id").agg(F.coalesce(F.sum("spend"), F.lit(0.0)).alias("spend"))
    counts = days.select("campaign_id", F.inline("actions")).groupBy("campaign_id", "action_type").agg(
        F.sum("value").cast("bigint").alias("action_count"),
        F.sum("PC").cast("double").alias("post_click"),
        F.sum("PV").cast("double").alias("post_view"))
    return counts.join(spend, "campaign_id").withColumn(
        "cost_per_action", F.try_divide("spend", "action_count"))


def keyword_variants_job(spark: SparkSession, root: str,
                         as_of: dt.date = DEFAULT_RUN_DAY) -> DataFrame:
    """Keywords of an ad group that differ only in case or trailing spaces."""
    report = rollups.keyword_report(read_table(spark, root, "delivery_log"), as_of)
    common = F.rtrim(F.lower("keyword"))
    return (report.groupBy("account_id", "ad_group_id", common.alias("common")).agg(
        F.array_sort(F.collect_set("keyword")).alias("spellings"),
        F.sum("cost_micros").cast("bigint").alias("cost_micros"))
        .filter(F.size("spellings") > 1)
        .select("account_id", "ad_group_id", F.col("common").alias("keyword"), "spellings",
                "cost_micros"))


ACCOUNT_DAILY_SPEND_SQL = f"""
WITH a AS ({MAIN_METRIC_LOAD_SQL}),
s AS ({SOCIAL_INSIGHTS_LOAD_SQL}),
spent AS (
  SELECT 'google_ads' AS vendor, client_id AS account_id, date, campaign_currency AS currency,
    average_cpm * impressions / 1e9 AS spend FROM a
  UNION ALL
  SELECT 'facebook', CAST(account_id AS VARCHAR), date_start, account_currency, spend
  FROM s WHERE report = 'campaigns_daily'
)
SELECT vendor, account_id, date, currency, coalesce(sum(spend), 0.0) AS spend
FROM spent GROUP BY ALL
"""

SOCIAL_ACTION_COSTS_SQL = f"""
WITH s AS (SELECT * FROM ({SOCIAL_INSIGHTS_LOAD_SQL}) WHERE report = 'campaigns_daily'),
spent AS (SELECT campaign_id, coalesce(sum(spend), 0.0) AS spend FROM s GROUP BY campaign_id),
each_action AS (SELECT campaign_id, unnest(actions) AS x FROM s),
counted AS (
  SELECT campaign_id, x.action_type AS action_type, CAST(sum(x.value) AS BIGINT) AS action_count,
    CAST(sum(x.PC) AS DOUBLE) AS post_click, CAST(sum(x.PV) AS DOUBLE) AS post_view
  FROM each_action GROUP BY ALL
)
SELECT campaign_id, action_type, action_count, post_click, post_view, spend,
  spend / nullif(action_count, 0) AS cost_per_action
FROM counted JOIN spent USING (campaign_id)
"""

KEYWORD_VARIANTS_SQL = f"""
SELECT account_id, ad_group_id, rtrim(lower(keyword), ' ') AS keyword,
  list_sort(list(keyword)) AS spellings, CAST(sum(cost_micros) AS BIGINT) AS cost_micros
FROM ({rollups.KEYWORD_REPORT_SQL})
GROUP BY account_id, ad_group_id, rtrim(lower(keyword), ' ')
HAVING count(*) > 1
"""
