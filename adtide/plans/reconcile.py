"""Reports that line up several sources: vendors, facts and the media plan."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtide.functions.parsing import to_long
from adtide.operators import ads, rollups, social
from adtide.operators.facts import lookback_bounds, window_facts
from adtide.operators.social import social_tables
from adtide.operators.rollups import AD_GROUP_DAILY_SQL
from adtide.plans.ads import ACTIVE_ACCOUNTS_SQL, MAIN_METRIC_LOAD_SQL, report_table
from adtide.plans.common import DEFAULT_RUN_DAY
from adtide.plans.social import SOCIAL_INSIGHTS_LOAD_SQL, insight_rows
from adtide.sources.tables import read_table


def cross_vendor_campaign_daily_job(spark: SparkSession, root: str,
                                    as_of: dt.date = DEFAULT_RUN_DAY) -> DataFrame:
    """Daily campaign delivery of Ads and Social loads in one table.

    Ids are text on both sides (Social ids written as decimal strings), so
    campaigns of the two vendors line up in one key space.
    """
    ads_rows = report_table(spark, root, ads.MAIN_METRIC_DAILY, as_of).select(
        F.lit("google_ads").alias("vendor"), F.col("client_id").alias("account_id"),
        "campaign_id", "date", "impressions", "clicks")
    social_rows = social_tables(insight_rows(spark, root)) \
        .filter(F.col("report") == "campaigns_daily").select(
        F.lit("facebook").alias("vendor"),
        F.col("account_id").cast("string").alias("account_id"),
        F.col("campaign_id").cast("string").alias("campaign_id"),
        F.col("date_start").alias("date"), "impressions", "clicks")
    both = ads_rows.unionByName(social_rows)
    return both.groupBy("vendor", "campaign_id", "date").agg(
        F.max("account_id").alias("account_id"),
        F.coalesce(F.sum("impressions"), F.lit(0)).cast("bigint").alias("impressions"),
        F.coalesce(F.sum("clicks"), F.lit(0)).cast("bigint").alias("clicks")) \
        .select("vendor", "account_id", "campaign_id", "date", "impressions", "clicks")


def ads_vs_delivery_reconcile_job(spark: SparkSession, root: str,
                                  as_of: dt.date = DEFAULT_RUN_DAY) -> DataFrame:
    """Vendor-reported Ads impressions against impressions counted from events."""
    vendor = report_table(spark, root, ads.MAIN_METRIC_DAILY, as_of) \
        .groupBy("ad_group_id", "date").agg(
        F.sum("impressions").cast("bigint").alias("vendor_impressions"))
    facts = rollups.ad_group_daily(read_table(spark, root, "delivery_log"), as_of) \
        .groupBy(F.col("ad_group_id").cast("string").alias("ad_group_id"), "date").agg(
        F.sum("impressions").cast("bigint").alias("fact_impressions"))
    joined = vendor.join(facts, ["ad_group_id", "date"], "full_outer")
    diff = F.coalesce("vendor_impressions", F.lit(0)) - F.coalesce("fact_impressions", F.lit(0))
    return joined.select("ad_group_id", "date", "vendor_impressions",
                         "fact_impressions", diff.cast("bigint").alias("diff"))


def date_gaps(accounts: DataFrame, loaded: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Runs of days without a loaded row, per account.

    ``accounts`` has ``vendor`` and ``account_id``, ``loaded`` also ``date``.
    """
    days = accounts.distinct().select("vendor", "account_id", F.explode(
        F.sequence(F.lit(first), F.lit(last))).alias("date"))
    missing = days.join(loaded.select(*days.columns).distinct(), days.columns, "left_anti")
    # Consecutive days less their place in order share one date.
    place = F.row_number().over(Window.partitionBy("vendor", "account_id").orderBy("date"))
    return missing.withColumn("_run", F.date_sub("date", place)).groupBy("vendor", "account_id", "_run").agg(
        F.min("date").alias("gap_start"), F.max("date").alias("gap_end"),
        F.count("*").cast("int").alias("days")).drop("_run")


def load_gaps_job(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_RUN_DAY, days: int = 90) -> DataFrame:
    """Days for which an active Ads or Social account has no loaded rows."""
    insights = insight_rows(spark, root)
    accounts = ads.active_accounts(read_table(spark, root, "ads_accounts")).select(
        F.lit("google_ads").alias("vendor"), F.col("client_id").alias("account_id"))
    kept = social.active_accounts_of_run(insights).select(
        F.lit("facebook").alias("vendor"), to_long("account_id").cast("string").alias("account_id"))
    ads_days = report_table(spark, root, ads.MAIN_METRIC_DAILY, as_of).select(
        F.lit("google_ads").alias("vendor"), F.col("client_id").alias("account_id"), "date")
    social_days = social_tables(insights).filter("report = 'campaigns_daily'").select(
        F.lit("facebook").alias("vendor"), F.col("account_id").cast("string"), F.col("date_start").alias("date"))
    return date_gaps(accounts.unionByName(kept).filter(F.col("account_id").isNotNull()),
                     ads_days.unionByName(social_days), *lookback_bounds(as_of, days))


def plan_delivery_pacing_job(spark: SparkSession, root: str,
                             as_of: dt.date = DEFAULT_RUN_DAY,
                             vendors: tuple[str, ...] = ("facebook", "instagram"),
                             days: int = 90) -> DataFrame:
    """Media-plan Social campaigns still running against their delivery.

    Facts are reduced per campaign before they meet the plan, so the join
    sees one row per delivered campaign.  Plan campaigns without a usable id have zeros.
    """
    cutoff = as_of - dt.timedelta(days=days)
    plan = read_table(spark, root, "media_plan").filter(
        F.col("vendor").isin(*vendors) & (F.col("end_date") > F.lit(cutoff)))
    ids = plan.select("campaign_name", F.explode_outer(F.split("campaign_id", ",")).alias("_id")) \
        .select("campaign_name", F.nullif(F.trim("_id"), F.lit("")).alias("id")).distinct()
    facts = window_facts(read_table(spark, root, "delivery_log"), as_of, days,
                         platform="facebook",
                         columns=("campaign_id", "event_type", "cost_micros"))
    delivered = facts.groupBy(F.col("campaign_id").cast("string").alias("id")).agg(
        F.count_if(F.col("event_type") == "impression").alias("impressions"),
        F.sum("cost_micros").alias("cost"))
    joined = ids.join(delivered, "id", "left")
    return joined.groupBy("campaign_name").agg(
        F.count("id").alias("planned_ids"),
        F.count("impressions").alias("delivered_ids"),
        F.coalesce(F.sum("impressions"), F.lit(0)).cast("bigint").alias("impressions"),
        F.coalesce(F.sum("cost") / F.lit(1e6), F.lit(0.0)).alias("spend"))



# ---------------------------------------------------------------------------
# SQL twins (DuckDB), composed from the per-source twins.

CROSS_VENDOR_CAMPAIGN_DAILY_SQL = f"""
WITH a AS ({MAIN_METRIC_LOAD_SQL}),
s AS ({SOCIAL_INSIGHTS_LOAD_SQL}),
both_sides AS (
  SELECT 'google_ads' AS vendor, client_id AS account_id, campaign_id, date,
    impressions, clicks FROM a
  UNION ALL
  SELECT 'facebook', CAST(account_id AS VARCHAR), CAST(campaign_id AS VARCHAR),
    date_start, impressions, clicks FROM s WHERE report = 'campaigns_daily'
)
SELECT vendor, max(account_id) AS account_id, campaign_id, date,
  CAST(coalesce(sum(impressions), 0) AS BIGINT) AS impressions,
  CAST(coalesce(sum(clicks), 0) AS BIGINT) AS clicks
FROM both_sides GROUP BY vendor, campaign_id, date
"""

ADS_VS_DELIVERY_RECONCILE_SQL = f"""
WITH v AS (
  SELECT ad_group_id, date, CAST(sum(impressions) AS BIGINT) AS vendor_impressions
  FROM ({MAIN_METRIC_LOAD_SQL}) GROUP BY ALL
), f AS (
  SELECT CAST(ad_group_id AS VARCHAR) AS ad_group_id, date,
    CAST(sum(impressions) AS BIGINT) AS fact_impressions
  FROM ({AD_GROUP_DAILY_SQL}) GROUP BY ALL
)
SELECT coalesce(v.ad_group_id, f.ad_group_id) AS ad_group_id,
  coalesce(v.date, f.date) AS date, vendor_impressions, fact_impressions,
  coalesce(vendor_impressions, 0) - coalesce(fact_impressions, 0) AS diff
FROM v FULL OUTER JOIN f ON v.ad_group_id = f.ad_group_id AND v.date = f.date
"""

LOAD_GAPS_SQL = f"""
WITH a AS ({MAIN_METRIC_LOAD_SQL}),
s AS ({SOCIAL_INSIGHTS_LOAD_SQL}),
accounts AS (
  SELECT 'google_ads' AS vendor, client_id AS account_id FROM ({ACTIVE_ACCOUNTS_SQL})
  UNION SELECT 'facebook', CAST(TRY_CAST(account_id AS BIGINT) AS VARCHAR) FROM insight_rows
  WHERE report = 'adgroups_daily' AND TRY_CAST(account_id AS BIGINT) IS NOT NULL
), loaded AS (
  SELECT 'google_ads' AS vendor, client_id AS account_id, date FROM a
  UNION SELECT 'facebook', CAST(account_id AS VARCHAR), date_start FROM s WHERE report = 'campaigns_daily'
), missing AS (
  SELECT vendor, account_id, CAST(d AS DATE) AS date
  FROM accounts, generate_series(DATE '2026-11-01' - 90, DATE '2026-11-01' - 1, INTERVAL 1 DAY) t(d)
  WHERE NOT EXISTS (SELECT 1 FROM loaded l WHERE l.vendor = accounts.vendor
    AND l.account_id = accounts.account_id AND l.date = d)
), runs AS (
  SELECT *, date - CAST(row_number() OVER (PARTITION BY vendor, account_id ORDER BY date) AS INTEGER) AS run
  FROM missing
)
SELECT vendor, account_id, min(date) AS gap_start, max(date) AS gap_end, CAST(count(*) AS INTEGER) AS days
FROM runs GROUP BY vendor, account_id, run
"""

PLAN_DELIVERY_PACING_SQL = """
WITH ids AS (
  SELECT DISTINCT campaign_name, nullif(trim(x), '') AS id
  FROM (SELECT campaign_name, unnest(string_split(coalesce(campaign_id, ''), ',')) AS x
        FROM media_plan
        WHERE vendor IN ('facebook', 'instagram')
          AND end_date > DATE '2026-11-01' - 90)
), facts AS (
  SELECT DISTINCT ON (event_id) * FROM delivery_log
  WHERE platform = 'facebook'
    AND CAST(ts AS DATE) BETWEEN DATE '2026-11-01' - 90 AND DATE '2026-11-01' - 1
), d AS (
  SELECT CAST(campaign_id AS VARCHAR) AS id,
    count(*) FILTER (WHERE event_type = 'impression') AS impressions,
    sum(cost_micros) AS cost
  FROM facts GROUP BY 1
)
SELECT campaign_name, count(id) AS planned_ids, count(d.impressions) AS delivered_ids,
  CAST(coalesce(sum(d.impressions), 0) AS BIGINT) AS impressions,
  coalesce(sum(d.cost) / 1e6, 0.0) AS spend
FROM ids LEFT JOIN d USING (id)
GROUP BY campaign_name
"""
