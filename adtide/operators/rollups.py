"""Delivery rollups computed from row-level facts.

Every rollup reads the deduplicated facts of its window and aggregates with
map-side partial aggregation, so only one small row per group and task
crosses the shuffle.  Distinct people (reach, unique clicks, frequency
buckets) are counted in two steps, first per (group, user) and then per
group, which keeps any single hot campaign from landing in one task as a set
of users.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtide.functions.demographics import decode_criterion
from adtide.operators.facts import (count_type, lookback_bounds,
                                    window_facts)

# Reads delivery_log; the trailing window ends the day before the run.
_FACTS_SQL = """
WITH facts AS (
  SELECT DISTINCT ON (event_id) *, CAST(ts AS DATE) AS event_date
  FROM delivery_log
)
"""


def ad_group_daily(log: DataFrame, as_of: dt.date | str, days: int = 90) -> DataFrame:
    """Daily delivery, video and conversion metrics per Ads ad group.

    Rates are ratios of summed counts, NULL when the denominator is zero.
    """
    facts = window_facts(
        log, as_of, days, platform="google_ads",
        columns=("account_id", "campaign_id", "ad_group_id", "event_type",
                 "cost_micros", "conversion_value"))
    is_conv = F.col("event_type") == "conversion"
    daily = facts.groupBy(
        "account_id", "campaign_id", "ad_group_id",
        F.col("event_date").alias("date")).agg(
        count_type("impression").alias("impressions"),
        count_type("click").alias("clicks"),
        F.coalesce(F.sum("cost_micros"), F.lit(0)).cast("bigint").alias("cost_micros"),
        count_type("video_view").alias("video_views"),
        count_type("video_p25").alias("_p25"),
        count_type("video_p50").alias("_p50"),
        count_type("video_p75").alias("_p75"),
        count_type("video_p100").alias("_p100"),
        count_type("conversion").alias("conversions"),
        F.coalesce(F.sum(F.when(is_conv, F.col("conversion_value"))),
                   F.lit(0.0)).alias("conversions_value"),
    )

    def rate(num: str) -> Column:
        return F.when(F.col("video_views") != 0,
                      F.col(num) / F.col("video_views"))

    return daily.select(
        "account_id", "campaign_id", "ad_group_id", "date", "impressions",
        "clicks", "cost_micros",
        F.when(F.col("impressions") != 0,
               F.col("cost_micros") / F.lit(1e6) / F.col("impressions") * F.lit(1000.0)
               ).alias("average_cpm"),
        "video_views",
        rate("_p25").alias("video_quartile_25_rate"),
        rate("_p50").alias("video_quartile_50_rate"),
        rate("_p75").alias("video_quartile_75_rate"),
        rate("_p100").alias("video_quartile_100_rate"),
        "conversions", "conversions_value")


AD_GROUP_DAILY_SQL = _FACTS_SQL + """
SELECT account_id, campaign_id, ad_group_id, event_date AS date,
  count(*) FILTER (WHERE event_type = 'impression') AS impressions,
  count(*) FILTER (WHERE event_type = 'click') AS clicks,
  CAST(coalesce(sum(cost_micros), 0) AS BIGINT) AS cost_micros,
  CASE WHEN count(*) FILTER (WHERE event_type = 'impression') <> 0 THEN
    coalesce(sum(cost_micros), 0) / 1e6
      / count(*) FILTER (WHERE event_type = 'impression') * 1000.0 END AS average_cpm,
  count(*) FILTER (WHERE event_type = 'video_view') AS video_views,
  CASE WHEN count(*) FILTER (WHERE event_type = 'video_view') <> 0 THEN
    count(*) FILTER (WHERE event_type = 'video_p25')
      / count(*) FILTER (WHERE event_type = 'video_view') END AS video_quartile_25_rate,
  CASE WHEN count(*) FILTER (WHERE event_type = 'video_view') <> 0 THEN
    count(*) FILTER (WHERE event_type = 'video_p50')
      / count(*) FILTER (WHERE event_type = 'video_view') END AS video_quartile_50_rate,
  CASE WHEN count(*) FILTER (WHERE event_type = 'video_view') <> 0 THEN
    count(*) FILTER (WHERE event_type = 'video_p75')
      / count(*) FILTER (WHERE event_type = 'video_view') END AS video_quartile_75_rate,
  CASE WHEN count(*) FILTER (WHERE event_type = 'video_view') <> 0 THEN
    count(*) FILTER (WHERE event_type = 'video_p100')
      / count(*) FILTER (WHERE event_type = 'video_view') END AS video_quartile_100_rate,
  count(*) FILTER (WHERE event_type = 'conversion') AS conversions,
  coalesce(sum(conversion_value) FILTER (WHERE event_type = 'conversion'), 0.0)
    AS conversions_value
FROM facts
WHERE platform = 'google_ads'
  AND event_date BETWEEN DATE '2026-11-01' - 90 AND DATE '2026-11-01' - 1
GROUP BY ALL
"""


def demographic_daily(log: DataFrame, as_of: dt.date | str,
                      days: int = 60) -> DataFrame:
    """Impressions per Ads ad group, day and gender or age range, decoded.

    One pass with grouping sets: each fact row is expanded to its two
    dimensions map-side and counted before the shuffle.
    """
    facts = window_facts(
        log, as_of, days, platform="google_ads",
        where=F.col("event_type") == "impression",
        columns=("ad_group_id", "gender", "age_range"))
    counted = facts.groupingSets(
        [["ad_group_id", "event_date", "gender"],
         ["ad_group_id", "event_date", "age_range"]],
        "ad_group_id", "event_date", "gender", "age_range").agg(
        F.count(F.lit(1)).alias("impressions"),
        F.grouping("gender").alias("_no_gender"))
    by_gender = F.col("_no_gender") == 0
    dimension = F.when(by_gender, F.lit("gender")).otherwise(F.lit("age_range"))
    code = F.when(by_gender, F.col("gender")).otherwise(F.col("age_range"))
    return counted.select(
        "ad_group_id", F.col("event_date").alias("date"),
        dimension.alias("dimension"), code.alias("code"),
        decode_criterion(dimension, code).alias("label"),
        "impressions")


DEMOGRAPHIC_DAILY_SQL = _FACTS_SQL + """
, imp AS (
  SELECT * FROM facts
  WHERE platform = 'google_ads' AND event_type = 'impression'
    AND event_date BETWEEN DATE '2026-11-01' - 60 AND DATE '2026-11-01' - 1
), coded AS (
  SELECT ad_group_id, event_date, 'gender' AS dimension, gender AS code FROM imp
  UNION ALL
  SELECT ad_group_id, event_date, 'age_range', age_range FROM imp
)
SELECT ad_group_id, event_date AS date, dimension, code,
  coalesce(CASE
    WHEN dimension = 'gender' THEN
      CASE code WHEN '10' THEN 'Male' WHEN '11' THEN 'Female'
                WHEN '20' THEN 'Undetermined' END
    ELSE
      CASE code WHEN '503001' THEN '18-24' WHEN '503002' THEN '25-34'
                WHEN '503003' THEN '35-44' WHEN '503004' THEN '45-54'
                WHEN '503005' THEN '55-64' WHEN '503006' THEN '65 or more'
                WHEN '503999' THEN 'Undetermined' END
  END, code) AS label,
  count(*) AS impressions
FROM coded
GROUP BY ALL
"""

# The four Social report grains: (report name, keeps the ad set, is daily).
INSIGHT_GRAINS = (
    ("adgroups_daily", True, True),
    ("adgroups_total", True, False),
    ("campaigns_daily", False, True),
    ("campaigns_total", False, False),
)


def _per_person(facts: DataFrame, *keys: str) -> DataFrame:
    """Impressions, clicks, link clicks and cost of each person within the keys."""
    return facts.groupBy(*keys, "user_id").agg(
        count_type("impression").alias("imp"),
        count_type("click", "link_click").alias("clk"),
        count_type("link_click").alias("lnk"),
        F.sum("cost_micros").alias("cost"))


def insights_rollup(log: DataFrame, as_of: dt.date | str, days: int = 90,
                    grains: Sequence[tuple[str, bool, bool]] = INSIGHT_GRAINS
                    ) -> DataFrame:
    """Social insights at ad-set or campaign level, daily or whole window.

    Reach and unique clicks are distinct people, so whole-window rows are
    computed from the facts, never summed from daily rows.  Events are first
    reduced to one row per ad set, day and person; those rows, not the events, are
    repeated for each grain, then reduced per (grain, person) and per grain.
    """
    first, last = lookback_bounds(as_of, days)
    facts = window_facts(
        log, as_of, days, platform="facebook",
        columns=("campaign_id", "ad_group_id", "user_id", "event_type",
                 "cost_micros"))
    grain_rows = F.array(*[
        F.struct(
            F.lit(name).alias("report"),
            (F.col("ad_group_id") if keep_adset
             else F.lit(None).cast("bigint")).alias("adset_id"),
            (F.col("event_date") if daily else F.lit(first)).alias("date_start"),
            (F.col("event_date") if daily else F.lit(last)).alias("date_stop"))
        for name, keep_adset, daily in grains])
    tagged = _per_person(facts, "campaign_id", "ad_group_id", "event_date").select(
        "campaign_id", "user_id", "imp", "clk", "lnk", "cost", F.inline(grain_rows))
    keys = ["report", "campaign_id", "adset_id", "date_start", "date_stop"]
    per_person = tagged.groupBy(*keys, "user_id").agg(*[F.sum(c).alias(c) for c in ("imp", "clk", "lnk", "cost")])
    rolled = per_person.groupBy(*keys).agg(
        F.sum("imp").alias("impressions"),
        F.count(F.when(F.col("imp") > 0, F.col("user_id"))).alias("reach"),
        F.sum("clk").alias("clicks"),
        F.sum("lnk").alias("inline_link_clicks"),
        F.count(F.when(F.col("clk") > 0, F.col("user_id"))).alias("unique_clicks"),
        F.sum("cost").alias("cost"))
    return rolled.select(
        "report", "campaign_id", "adset_id", "date_start", "date_stop",
        F.col("impressions").cast("bigint").alias("impressions"),
        "reach",
        F.when(F.col("reach") != 0,
               F.col("impressions") / F.col("reach")).alias("frequency"),
        F.col("clicks").cast("bigint").alias("clicks"),
        F.col("inline_link_clicks").cast("bigint").alias("inline_link_clicks"),
        "unique_clicks",
        (F.col("cost") / F.lit(1e6)).alias("spend"))


INSIGHTS_ROLLUP_SQL = _FACTS_SQL + """
, f AS (
  SELECT * FROM facts WHERE platform = 'facebook'
    AND event_date BETWEEN DATE '2026-11-01' - 90 AND DATE '2026-11-01' - 1
), g AS (
  SELECT 'adgroups_daily' AS report, campaign_id, ad_group_id AS adset_id,
         event_date AS date_start, event_date AS date_stop, * EXCLUDE (campaign_id)
  FROM f
  UNION ALL
  SELECT 'adgroups_total', campaign_id, ad_group_id, DATE '2026-11-01' - 90,
         DATE '2026-11-01' - 1, * EXCLUDE (campaign_id) FROM f
  UNION ALL
  SELECT 'campaigns_daily', campaign_id, CAST(NULL AS BIGINT), event_date,
         event_date, * EXCLUDE (campaign_id) FROM f
  UNION ALL
  SELECT 'campaigns_total', campaign_id, CAST(NULL AS BIGINT),
         DATE '2026-11-01' - 90, DATE '2026-11-01' - 1, * EXCLUDE (campaign_id) FROM f
)
SELECT report, campaign_id, adset_id, CAST(date_start AS DATE) AS date_start,
  CAST(date_stop AS DATE) AS date_stop,
  count(*) FILTER (WHERE event_type = 'impression') AS impressions,
  count(DISTINCT user_id) FILTER (WHERE event_type = 'impression') AS reach,
  CASE WHEN count(DISTINCT user_id) FILTER (WHERE event_type = 'impression') <> 0
    THEN count(*) FILTER (WHERE event_type = 'impression')
         / count(DISTINCT user_id) FILTER (WHERE event_type = 'impression') END
    AS frequency,
  count(*) FILTER (WHERE event_type IN ('click', 'link_click')) AS clicks,
  count(*) FILTER (WHERE event_type = 'link_click') AS inline_link_clicks,
  count(DISTINCT user_id) FILTER (WHERE event_type IN ('click', 'link_click'))
    AS unique_clicks,
  sum(cost_micros) / 1e6 AS spend
FROM g
GROUP BY report, campaign_id, adset_id, date_start, date_stop
"""


def keyword_report(log: DataFrame, as_of: dt.date | str, days: int = 20) -> DataFrame:
    """Cost and conversions per Ads keyword, keywords with positive cost only.

    Keywords are compared exactly: case and trailing spaces are kept.
    """
    facts = window_facts(
        log, as_of, days, platform="google_ads",
        where=F.col("keyword").isNotNull(),
        columns=("account_id", "ad_group_id", "keyword", "event_type",
                 "cost_micros"))
    out = facts.groupBy("account_id", "ad_group_id", "keyword").agg(
        F.sum("cost_micros").cast("bigint").alias("cost_micros"),
        count_type("impression").alias("impressions"),
        count_type("click").alias("clicks"),
        count_type("conversion").alias("conversions"))
    return out.filter(F.col("cost_micros") > 0)


KEYWORD_REPORT_SQL = _FACTS_SQL + """
SELECT account_id, ad_group_id, keyword,
  CAST(sum(cost_micros) AS BIGINT) AS cost_micros,
  count(*) FILTER (WHERE event_type = 'impression') AS impressions,
  count(*) FILTER (WHERE event_type = 'click') AS clicks,
  count(*) FILTER (WHERE event_type = 'conversion') AS conversions
FROM facts
WHERE platform = 'google_ads' AND keyword IS NOT NULL
  AND event_date BETWEEN DATE '2026-11-01' - 20 AND DATE '2026-11-01' - 1
GROUP BY ALL
HAVING sum(cost_micros) > 0
"""

# Metrics a grouped report may ask for, as aggregate expressions over facts.
REPORT_METRICS = {
    "impressions": lambda: count_type("impression"),
    "clicks": lambda: count_type("click", "link_click"),
    "conversions": lambda: count_type("conversion"),
    "video_views": lambda: count_type("video_view"),
    "cost_micros": lambda: F.sum("cost_micros").cast("bigint"),
    "conversions_value": lambda: F.sum(
        F.when(F.col("event_type") == "conversion", F.col("conversion_value"))),
    "reach": lambda: F.count_distinct(
        F.when(F.col("event_type") == "impression", F.col("user_id"))),
}

# Dimensions a grouped report may group by, as fact expressions.
REPORT_DIMENSIONS = {
    "date": lambda: F.col("event_date"),
    "platform": lambda: F.col("platform"),
    "account_id": lambda: F.col("account_id"),
    "campaign_id": lambda: F.col("campaign_id"),
    "ad_group_id": lambda: F.col("ad_group_id"),
    "ad_id": lambda: F.col("ad_id"),
    "device": lambda: F.col("device"),
    "gender": lambda: F.col("gender"),
    "age_range": lambda: F.col("age_range"),
    "keyword": lambda: F.col("keyword"),
}


def grouped_report(log: DataFrame, group_bys: Sequence[str],
                   metrics: Sequence[str], date_range: tuple[dt.date, dt.date],
                   filters: dict[str, Sequence[object]] | None = None) -> DataFrame:
    """A configurable delivery report: filters, a date range, dimensions, metrics.

    ``date_range`` is inclusive; ``filters`` maps a fact column to the values
    it may take (the partner filter is ``{"platform": [...]}``).
    """
    first, last = date_range
    span = (last - first).days + 1
    where = None
    for column, values in (filters or {}).items():
        cond = F.col(column).isin(*values)
        where = cond if where is None else where & cond
    facts = window_facts(log, last + dt.timedelta(days=1), span, where=where)
    dims = [REPORT_DIMENSIONS[d]().alias(d) for d in group_bys]
    aggs = [REPORT_METRICS[m]().alias(m) for m in metrics]
    return facts.groupBy(*dims).agg(*aggs)


GROUPED_REPORT_SQL = _FACTS_SQL + """
SELECT event_date AS date, device,
  count(*) FILTER (WHERE event_type = 'impression') AS impressions,
  count(*) FILTER (WHERE event_type IN ('click', 'link_click')) AS clicks,
  CAST(sum(cost_micros) AS BIGINT) AS cost_micros
FROM facts
WHERE platform = 'facebook'
  AND event_date BETWEEN DATE '2026-11-01' - 7 AND DATE '2026-11-01' - 1
GROUP BY ALL
"""


def insights_by_breakdown(log: DataFrame, as_of: dt.date | str,
                          days: int = 90) -> DataFrame:
    """Daily Social campaign insights by demography (gender|age) or by device."""
    facts = window_facts(
        log, as_of, days, platform="facebook",
        columns=("campaign_id", "user_id", "event_type", "cost_micros",
                 "gender", "age_range", "device"))
    demography = F.concat(F.coalesce("gender", F.lit("")), F.lit("|"),
                          F.coalesce("age_range", F.lit("")))
    people = _per_person(facts, "campaign_id", "event_date", "gender", "age_range", "device")
    tagged = people.select(
        "campaign_id", "event_date", "user_id", "imp", "clk", "cost",
        F.inline(F.array(
            F.struct(F.lit("demography").alias("breakdown"),
                     demography.alias("value")),
            F.struct(F.lit("device").alias("breakdown"),
                     F.col("device").alias("value")))))
    keys = ["breakdown", "campaign_id", "event_date", "value"]
    per_person = tagged.groupBy(*keys, "user_id").agg(*[F.sum(c).alias(c) for c in ("imp", "clk", "cost")])
    out = per_person.groupBy(*keys).agg(
        F.sum("imp").cast("bigint").alias("impressions"),
        F.count(F.when(F.col("imp") > 0, F.col("user_id"))).alias("reach"),
        F.sum("clk").cast("bigint").alias("clicks"),
        (F.sum("cost") / F.lit(1e6)).alias("spend"))
    return out.select("breakdown", "campaign_id",
                      F.col("event_date").alias("date"), "value",
                      "impressions", "reach", "clicks", "spend")


INSIGHTS_BY_BREAKDOWN_SQL = _FACTS_SQL + """
, f AS (
  SELECT * FROM facts WHERE platform = 'facebook'
    AND event_date BETWEEN DATE '2026-11-01' - 90 AND DATE '2026-11-01' - 1
), t AS (
  SELECT 'demography' AS breakdown, campaign_id, event_date,
    coalesce(gender, '') || '|' || coalesce(age_range, '') AS value,
    user_id, event_type, cost_micros FROM f
  UNION ALL
  SELECT 'device', campaign_id, event_date, device, user_id, event_type,
    cost_micros FROM f
)
SELECT breakdown, campaign_id, event_date AS date, value,
  count(*) FILTER (WHERE event_type = 'impression') AS impressions,
  count(DISTINCT user_id) FILTER (WHERE event_type = 'impression') AS reach,
  count(*) FILTER (WHERE event_type IN ('click', 'link_click')) AS clicks,
  sum(cost_micros) / 1e6 AS spend
FROM t
GROUP BY ALL
"""


def video_funnel(log: DataFrame, as_of: dt.date | str, days: int = 90) -> DataFrame:
    """Views and quartile completions per campaign, with a completion rate."""
    video = ("video_view", "video_p25", "video_p50", "video_p75", "video_p100")
    facts = window_facts(
        log, as_of, days, where=F.col("event_type").isin(*video),
        columns=("platform", "campaign_id", "event_type"))
    out = facts.groupBy("platform", "campaign_id").agg(
        count_type("video_view").alias("views"),
        count_type("video_p25").alias("p25"),
        count_type("video_p50").alias("p50"),
        count_type("video_p75").alias("p75"),
        count_type("video_p100").alias("p100"))
    return out.withColumn(
        "completion_rate",
        F.when(F.col("views") != 0, F.col("p100") / F.col("views")))


VIDEO_FUNNEL_SQL = _FACTS_SQL + """
SELECT platform, campaign_id,
  count(*) FILTER (WHERE event_type = 'video_view') AS views,
  count(*) FILTER (WHERE event_type = 'video_p25') AS p25,
  count(*) FILTER (WHERE event_type = 'video_p50') AS p50,
  count(*) FILTER (WHERE event_type = 'video_p75') AS p75,
  count(*) FILTER (WHERE event_type = 'video_p100') AS p100,
  CASE WHEN count(*) FILTER (WHERE event_type = 'video_view') <> 0 THEN
    count(*) FILTER (WHERE event_type = 'video_p100')
      / count(*) FILTER (WHERE event_type = 'video_view') END AS completion_rate
FROM facts
WHERE event_type IN ('video_view', 'video_p25', 'video_p50', 'video_p75', 'video_p100')
  AND event_date BETWEEN DATE '2026-11-01' - 90 AND DATE '2026-11-01' - 1
GROUP BY ALL
"""


def frequency_distribution(log: DataFrame, as_of: dt.date | str, days: int = 90,
                           cap: int = 10) -> DataFrame:
    """People per campaign by how often they saw it: 1, 2, ..., cap or more."""
    facts = window_facts(
        log, as_of, days,
        where=(F.col("event_type") == "impression") & F.col("user_id").isNotNull(),
        columns=("platform", "campaign_id", "user_id"))
    per_person = facts.groupBy("platform", "campaign_id", "user_id").agg(
        F.count(F.lit(1)).alias("n"))
    bucket = F.when(F.col("n") >= cap, F.lit(f"{cap}+")).otherwise(
        F.col("n").cast("string"))
    return per_person.groupBy("platform", "campaign_id", bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("users"))


FREQUENCY_DISTRIBUTION_SQL = _FACTS_SQL + """
, p AS (
  SELECT platform, campaign_id, user_id, count(*) AS n FROM facts
  WHERE event_type = 'impression' AND user_id IS NOT NULL
    AND event_date BETWEEN DATE '2026-11-01' - 90 AND DATE '2026-11-01' - 1
  GROUP BY ALL
)
SELECT platform, campaign_id,
  CASE WHEN n >= 10 THEN '10+' ELSE CAST(n AS VARCHAR) END AS bucket,
  count(*) AS users
FROM p GROUP BY ALL
"""


def late_arrivals_report(log: DataFrame) -> DataFrame:
    """Events and late events per platform and event day, with the worst lag.

    An event is late when it arrived on a later calendar day than it happened.
    """
    events = log.select("event_id", "platform", "ts", "received_at") \
        .dropDuplicates(["event_id"])
    late = F.to_date("received_at") > F.to_date("ts")
    lag = F.expr("timestampdiff(SECOND, ts, received_at)")
    return events.groupBy("platform", F.to_date("ts").alias("event_date")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(late).alias("late_events"),
        F.max(F.when(late, lag)).cast("bigint").alias("max_lag_seconds"))


LATE_ARRIVALS_REPORT_SQL = _FACTS_SQL + """
SELECT platform, event_date,
  count(*) AS events,
  count(*) FILTER (WHERE CAST(received_at AS DATE) > event_date) AS late_events,
  max((epoch_us(received_at) - epoch_us(ts)) // 1000000)
    FILTER (WHERE CAST(received_at AS DATE) > event_date) AS max_lag_seconds
FROM facts
GROUP BY ALL
"""


#: Size of reach sketches (log2 of their cells): a standard error of 0.8 %, and exact
#: counts for small groups, whose sketches stay small.
SKETCH_SIZE = 14


def approx_reach_daily(log: DataFrame, as_of: dt.date | str, days: int = 90) -> DataFrame:
    """Approximate daily reach per Social campaign."""
    facts = window_facts(
        log, as_of, days, platform="facebook",
        where=F.col("event_type") == "impression",
        columns=("campaign_id", "user_id"))
    return facts.groupBy("campaign_id", F.col("event_date").alias("date")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", SKETCH_SIZE)).cast("double").alias("reach_estimate"))


def reach_summaries(log: DataFrame, as_of: dt.date | str, days: int = 90) -> DataFrame:
    """A sketch of the people that each campaign reached on each day."""
    facts = window_facts(log, as_of, days, where=F.col("event_type") == "impression",
                         columns=("platform", "campaign_id", "user_id"))
    return facts.groupBy("platform", "campaign_id", F.col("event_date").alias("date")).agg(
        F.hll_sketch_agg("user_id", SKETCH_SIZE).alias("people"))


def _merged_ranges(sketches: DataFrame, days: int, step: int, count: int, first: dt.date,
                   last: dt.date) -> DataFrame:
    """Sketches of longer ranges from ``count`` sketches whose ends lie ``step`` days apart."""
    ends = F.transform(F.sequence(F.lit(0), F.lit(count - 1)), lambda i: F.date_add("date", i * step))
    spread = sketches.select("platform", "campaign_id", "people", F.explode(ends).alias("date"))
    return spread.filter(F.col("date").between(F.lit(first + dt.timedelta(days=days - 1)), F.lit(last))) \
        .groupBy("platform", "campaign_id", "date").agg(F.hll_union_agg("people").alias("people"))


def rolling_reach(summaries: DataFrame, as_of: dt.date | str, days: int = 90) -> DataFrame:
    """Reach of each campaign in the 7 and the 28 days up to each day, from daily summaries.

    Four weeks are merged from single weeks, so a summary is read 11 times, not 35.
    """
    first, last = lookback_bounds(as_of, days)
    weeks = _merged_ranges(summaries, 7, 1, 7, first, last)
    months = _merged_ranges(weeks, 28, 7, 4, first, last)
    both = weeks.withColumn("days", F.lit(7)).unionByName(months.withColumn("days", F.lit(28)))
    return both.select("platform", "campaign_id", "days", F.col("date").alias("date_to"),
                       F.hll_sketch_estimate("people").cast("double").alias("reach_estimate"))


def approx_reach_window(log: DataFrame, as_of: dt.date | str, days: int = 90,
                        rsd: float = 0.01) -> DataFrame:
    """Exact events and approximate whole-window reach per account."""
    facts = window_facts(log, as_of, days,
                         columns=("platform", "account_id", "user_id"))
    return facts.groupBy("platform", "account_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.approx_count_distinct("user_id", rsd).cast("double").alias("reach_estimate"))


def approx_cost_quantiles(log: DataFrame, as_of: dt.date | str, days: int = 90,
                          accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of click cost per account."""
    facts = window_facts(
        log, as_of, days,
        where=(F.col("event_type") == "click") & F.col("cost_micros").isNotNull(),
        columns=("platform", "account_id", "cost_micros"))
    q = F.percentile_approx("cost_micros", [0.5, 0.95], accuracy)
    out = facts.groupBy("platform", "account_id").agg(
        F.count(F.lit(1)).alias("clicks"), q.alias("_q"))
    return out.select(
        "platform", "account_id", "clicks",
        F.col("_q")[0].cast("bigint").alias("p50_cost_micros"),
        F.col("_q")[1].cast("bigint").alias("p95_cost_micros"))
