"""Ads jobs over a landed folder: accounts, extracts and the three tables.

The live job unloads ``main_metric_daily``, ``demographic_gender`` and
``demographic_age`` for every active client account.  Each table job reads
the landed result rows, keeps the report's rows of active accounts within its
trailing window (a page landed twice counts once), flattens and types them by
the declared mapping, replaces the warehouse table and returns what it holds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from adtide.operators import ads
from adtide.plans.common import DEFAULT_RUN_DAY
from adtide.sinks.tables import Warehouse, union_batches
from adtide.sources.tables import read_table


def _results(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ads_results")


def _accounts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ads_accounts")


def report_table(spark: SparkSession, root: str, spec: ads.ReportSpec,
                 as_of: dt.date = DEFAULT_RUN_DAY) -> DataFrame:
    """Typed rows of one Ads table, without writing them."""
    return ads.load_report(_results(spark, root), _accounts(spark, root), spec, as_of)


def load_ads_table(spark: SparkSession, root: str, spec: ads.ReportSpec,
                   warehouse: Warehouse | None = None,
                   as_of: dt.date = DEFAULT_RUN_DAY) -> DataFrame:
    """Replace one Ads table with this run's rows and return its contents."""
    warehouse = warehouse or Warehouse(spark)
    record = warehouse.refresh_table(spec.table, report_table(spark, root, spec, as_of))
    warehouse.record_loads(f"ads:{spec.table}", as_of, [record])
    return warehouse.read(spec.table)


def main_metric_load_job(spark: SparkSession, root: str,
                         as_of: dt.date = DEFAULT_RUN_DAY) -> DataFrame:
    return load_ads_table(spark, root, ads.MAIN_METRIC_DAILY, as_of=as_of)


def demographic_gender_load_job(spark: SparkSession, root: str,
                                as_of: dt.date = DEFAULT_RUN_DAY) -> DataFrame:
    return load_ads_table(spark, root, ads.DEMOGRAPHIC_GENDER, as_of=as_of)


def demographic_age_load_job(spark: SparkSession, root: str,
                             as_of: dt.date = DEFAULT_RUN_DAY) -> DataFrame:
    return load_ads_table(spark, root, ads.DEMOGRAPHIC_AGE, as_of=as_of)


def keywords_load_job(spark: SparkSession, root: str,
                      as_of: dt.date = DEFAULT_RUN_DAY) -> DataFrame:
    return load_ads_table(spark, root, ads.KEYWORDS_METRIC, as_of=as_of)


def active_accounts_job(spark: SparkSession, root: str) -> DataFrame:
    return ads.active_accounts(_accounts(spark, root))


def flatten_results_job(spark: SparkSession, root: str) -> DataFrame:
    return ads.flatten_structs(_results(spark, root))


def main_metric_mapping_job(spark: SparkSession, root: str) -> DataFrame:
    """The main-metric mapping applied to every flattened result row."""
    flat = ads.flatten_structs(_results(spark, root))
    return ads.apply_mapping(flat, ads.MAIN_METRIC_DAILY.mapping)


def decode_demographics_job(spark: SparkSession, root: str) -> DataFrame:
    return ads.decode_demographics(_results(spark, root))


def keyword_lookback_job(spark: SparkSession, root: str,
                         as_of: dt.date = DEFAULT_RUN_DAY) -> DataFrame:
    return ads.keyword_rows(_results(spark, root), as_of)


def scan_main_metric_pages_job(spark: SparkSession, root: str) -> DataFrame:
    return ads.scan_ads_pages(_results(spark, root), "main_metric_daily")


def page_completeness_job(spark: SparkSession, root: str) -> DataFrame:
    return ads.page_completeness(_results(spark, root))


def expand_extracts_job(spark: SparkSession, root: str,
                        as_of: dt.date = DEFAULT_RUN_DAY) -> DataFrame:
    return ads.expand_extracts(_accounts(spark, root), as_of)


def resume_extracts_job(spark: SparkSession, root: str,
                        as_of: dt.date = DEFAULT_RUN_DAY) -> DataFrame:
    extracts = ads.expand_extracts(_accounts(spark, root), as_of)
    return ads.resume_extracts(extracts, read_table(spark, root, "load_ledger"))


def demographic_batches_job(spark: SparkSession, root: str,
                            as_of: dt.date = DEFAULT_RUN_DAY) -> DataFrame:
    """Gender and age rows as one bag; each side NULL in the other's columns."""
    return union_batches(report_table(spark, root, ads.DEMOGRAPHIC_GENDER, as_of),
                         report_table(spark, root, ads.DEMOGRAPHIC_AGE, as_of))


def demographic_share_job(spark: SparkSession, root: str,
                          as_of: dt.date = DEFAULT_RUN_DAY) -> DataFrame:
    return ads.demographic_share(report_table(spark, root, ads.DEMOGRAPHIC_GENDER, as_of))


# ---------------------------------------------------------------------------
# SQL twins (DuckDB) of the Ads jobs, over views named after landed tables.

def _sql_long(x: str) -> str:
    return (f"CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') "
            f"THEN TRY_CAST({x} AS BIGINT) END")


def _sql_double(x: str) -> str:
    return (f"CASE WHEN regexp_full_match({x}, "
            f"'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN TRY_CAST({x} AS DOUBLE) END")


def _sql_date(x: str) -> str:
    return (f"CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN TRY_CAST({x} AS DATE) END")


def _sql_value(source: str, wtype: str) -> str:
    parent, leaf = source.split("__")
    x = f"nullif({parent}.\"{leaf}\", '')"
    return {"STRING": x, "INTEGER": _sql_long(x), "FLOAT": _sql_double(x),
            "DATE": _sql_date(x)}[wtype]


def _sql_select(spec: ads.ReportSpec) -> str:
    return ",\n  ".join(f"{_sql_value(s, t)} AS \"{n}\"" for s, n, t in spec.mapping)


_ACTIVE_SQL = """
active AS (
  SELECT regexp_replace(customerClient.clientCustomer, '^customers/', '') AS client_id
  FROM ads_accounts
  WHERE NOT coalesce(customerClient.manager, false)
    AND NOT coalesce(customerClient.status IN ('CANCELED', 'CLOSED', 'SUSPENDED'), false)
)"""


def _sql_report_rows(name: str, report: str, days: int) -> str:
    return f"""{name} AS (
  SELECT DISTINCT * FROM ads_results
  WHERE report = '{report}'
    AND customer_id IN (SELECT client_id FROM active)
    AND {_sql_date('segments.date')}
        BETWEEN DATE '2026-11-01' - {days} AND DATE '2026-11-01' - 1
)"""


def _sql_rows(report: str, days: int) -> str:
    return f"WITH {_ACTIVE_SQL},\n{_sql_report_rows('rows', report, days)}"


_GENDER_DECODE_SQL = """coalesce(CASE regexp_extract(genderView.resourceName, '([0-9]+)$', 1)
    WHEN '10' THEN 'Male' WHEN '11' THEN 'Female' WHEN '20' THEN 'Undetermined' END,
    nullif(genderView.resourceName, ''))"""

_AGE_DECODE_SQL = """coalesce(CASE regexp_extract(ageRangeView.resourceName, '([0-9]+)$', 1)
    WHEN '503001' THEN '18-24' WHEN '503002' THEN '25-34' WHEN '503003' THEN '35-44'
    WHEN '503004' THEN '45-54' WHEN '503005' THEN '55-64' WHEN '503006' THEN '65 or more'
    WHEN '503999' THEN 'Undetermined' END, nullif(ageRangeView.resourceName, ''))"""

MAIN_METRIC_LOAD_SQL = _sql_rows("main_metric_daily", 90) + f"""
SELECT
  {_sql_select(ads.MAIN_METRIC_DAILY)}
FROM rows
"""

DEMOGRAPHIC_GENDER_LOAD_SQL = _sql_rows("demographic_gender", 60) + f"""
SELECT
  {_sql_select(ads.DEMOGRAPHIC_GENDER)},
  {_GENDER_DECODE_SQL} AS gender
FROM rows
"""

DEMOGRAPHIC_AGE_LOAD_SQL = _sql_rows("demographic_age", 60) + f"""
SELECT
  {_sql_select(ads.DEMOGRAPHIC_AGE)},
  {_AGE_DECODE_SQL} AS age_range
FROM rows
"""

KEYWORDS_LOAD_SQL = _sql_rows("keywords_metric", 20) + f"""
SELECT customer.descriptiveName AS client_name, customer.id AS client_id, customer.currencyCode AS currency,
  campaign.id AS campaign_id, adGroup.id AS ad_group_id, {_sql_date('segments.date')} AS date,
  adGroupCriterion.displayName AS keyword, adGroupCriterion.negative AS negative,
  {_sql_long('metrics.costMicros')} AS cost_micros, {_sql_long('metrics.impressions')} AS impressions,
  {_sql_long('metrics.clicks')} AS clicks, {_sql_long('metrics.videoViews')} AS video_views,
  {_sql_long('metrics.interactions')} AS interactions, {_sql_double('metrics.conversions')} AS conversions,
  {_sql_double('metrics.allConversions')} AS all_conversions
FROM rows WHERE {_sql_long('metrics.costMicros')} > 0
"""

ACTIVE_ACCOUNTS_SQL = """
SELECT regexp_replace(customerClient.clientCustomer, '^customers/', '') AS client_id,
  customerClient.descriptiveName AS client_name,
  customerClient.currencyCode AS currency,
  customerClient.status AS status
FROM ads_accounts
WHERE NOT coalesce(customerClient.manager, false)
  AND NOT coalesce(customerClient.status IN ('CANCELED', 'CLOSED', 'SUSPENDED'), false)
"""

DECODE_DEMOGRAPHICS_SQL = f"""
SELECT DISTINCT 'gender' AS dimension, genderView.resourceName AS value,
  {_GENDER_DECODE_SQL} AS label
FROM ads_results
WHERE report = 'demographic_gender' AND genderView.resourceName IS NOT NULL
UNION ALL
SELECT DISTINCT 'age_range', ageRangeView.resourceName, {_AGE_DECODE_SQL}
FROM ads_results
WHERE report = 'demographic_age' AND ageRangeView.resourceName IS NOT NULL
"""

KEYWORD_LOOKBACK_SQL = f"""
SELECT customer_id, adGroup.id AS ad_group_id,
  adGroupCriterion.displayName AS keyword,
  {_sql_date('segments.date')} AS date,
  {_sql_long('metrics.costMicros')} AS cost_micros
FROM ads_results
WHERE report = 'keywords_metric'
  AND {_sql_date('segments.date')}
      BETWEEN DATE '2026-11-01' - 20 AND DATE '2026-11-01' - 1
  AND {_sql_long('metrics.costMicros')} > 0
"""

SCAN_MAIN_METRIC_PAGES_SQL = """
SELECT customer_id, page_no, adGroup.id AS ad_group_id, segments.date AS date,
  metrics.impressions AS impressions
FROM (SELECT DISTINCT * FROM ads_results WHERE report = 'main_metric_daily')
"""

PAGE_COMPLETENESS_SQL = """
WITH d AS (
  SELECT report, customer_id, page_no, count(*) AS copies
  FROM ads_results GROUP BY ALL
), g AS (
  SELECT report, customer_id, page_no, sum(copies) AS n, count(*) AS distinct_rows
  FROM (SELECT *, count(*) AS copies FROM ads_results GROUP BY ALL)
  GROUP BY ALL
)
SELECT report, customer_id, count(*) AS pages, max(page_no) AS max_page_no,
  greatest(CAST(max(page_no) AS BIGINT) + 1
           - count(*) FILTER (WHERE page_no >= 0), 0) AS missing_pages,
  CAST(sum(n) AS BIGINT) AS rows,
  CAST(sum(n) - sum(distinct_rows) AS BIGINT) AS repeated_rows
FROM g GROUP BY ALL
"""

EXPAND_EXTRACTS_SQL = f"""
WITH {_ACTIVE_SQL},
specs(table_name, days) AS (
  VALUES ('main_metric_daily', 90), ('demographic_gender', 60),
         ('demographic_age', 60)
)
SELECT client_id, table_name, 'Google_Ads' AS dataset,
  CAST(DATE '2026-11-01' - days AS DATE) AS date_from,
  CAST(DATE '2026-11-01' - 1 AS DATE) AS date_to
FROM active, specs
"""

RESUME_EXTRACTS_SQL = f"""
WITH {_ACTIVE_SQL},
specs(table_name) AS (
  VALUES ('main_metric_daily'), ('demographic_gender'), ('demographic_age')
), extracts AS (
  SELECT client_id, table_name, 'Google_Ads' AS dataset FROM active, specs
), tokens AS (
  SELECT client_id, "table" AS table_name, dataset, min(token COLLATE "binary") AS token
  FROM load_ledger
  WHERE script = 'ads_unloading' AND token IS NOT NULL AND token <> ''
  GROUP BY ALL
)
SELECT e.client_id, e.table_name, t.token,
  CASE WHEN t.token IS NULL OR t.token = 'CODE' THEN 'start' ELSE 'resume' END AS mode
FROM extracts e LEFT JOIN tokens t USING (client_id, table_name, dataset)
WHERE t.token IS NOT NULL OR NOT EXISTS (SELECT 1 FROM tokens)
"""

DEMOGRAPHIC_SHARE_SQL = _sql_rows("demographic_gender", 60) + f"""
, g AS (
  SELECT customer.id AS client_id, campaign.id AS campaign_id,
    {_GENDER_DECODE_SQL} AS gender,
    CAST(coalesce(sum({_sql_long("nullif(metrics.impressions, '')")}), 0) AS BIGINT)
      AS impressions
  FROM rows GROUP BY ALL
)
SELECT *, CASE WHEN sum(impressions) OVER (PARTITION BY client_id, campaign_id) <> 0
  THEN impressions / sum(impressions) OVER (PARTITION BY client_id, campaign_id) END
  AS share
FROM g
"""

UNION_DEMOGRAPHIC_BATCHES_SQL = f"""
WITH {_ACTIVE_SQL},
{_sql_report_rows("g_rows", "demographic_gender", 60)},
{_sql_report_rows("a_rows", "demographic_age", 60)}
SELECT
  {_sql_select(ads.DEMOGRAPHIC_GENDER)},
  {_GENDER_DECODE_SQL} AS gender
FROM g_rows
UNION ALL BY NAME
SELECT
  {_sql_select(ads.DEMOGRAPHIC_AGE)},
  {_AGE_DECODE_SQL} AS age_range
FROM a_rows
"""

# Leaves of a landed result row, in schema order, as (record, leaf).
_RESULT_LEAVES = (
    [("customer", x) for x in ("resourceName", "id", "descriptiveName", "currencyCode")]
    + [("campaign", x) for x in ("resourceName", "id", "name")]
    + [("adGroup", x) for x in ("resourceName", "id", "name", "status")]
    + [("segments", "date"), ("genderView", "resourceName"),
       ("ageRangeView", "resourceName"), ("adGroupCriterion", "displayName"),
       ("adGroupCriterion", "negative")]
    + [("metrics", x) for x in (
        "impressions", "clicks", "averageCpm", "activeViewImpressions", "videoViews",
        "videoQuartileP25Rate", "videoQuartileP50Rate", "videoQuartileP75Rate",
        "videoQuartileP100Rate", "conversions", "conversionsValue",
        "activeViewViewability", "contentRankLostImpressionShare",
        "searchRankLostImpressionShare", "costMicros", "interactions",
        "allConversions")]
)

FLATTEN_RESULTS_SQL = "SELECT\n  " + ",\n  ".join(
    f"coalesce(CAST({p}.\"{leaf}\" AS VARCHAR), '') AS \"{p}__{leaf}\""
    for p, leaf in _RESULT_LEAVES) + "\nFROM ads_results\n"

MAIN_METRIC_MAPPING_SQL = f"""
SELECT
  {_sql_select(ads.MAIN_METRIC_DAILY)}
FROM ads_results
"""


RESUMABLE_LOAD_SQL = f"""
WITH m AS ({MAIN_METRIC_LOAD_SQL}), g AS ({DEMOGRAPHIC_GENDER_LOAD_SQL}),
a AS ({DEMOGRAPHIC_AGE_LOAD_SQL})
SELECT 'main_metric_daily' AS table_name, client_id, ad_group_id, date, impressions FROM m
UNION ALL
SELECT 'demographic_gender', client_id, ad_group_id, date, impressions FROM g
UNION ALL
SELECT 'demographic_age', client_id, ad_group_id, date, impressions FROM a
"""
