"""Conversion attribution: the last ad that a person clicked or saw before converting.

The events of a person are never paired with each other.  Within the hour of a conversion, a
running maximum finds the latest earlier click and view.  For the 24 hours before it, only the
latest click and view of each hour matter, so a conversion looks up 24 hourly summaries.  Both
steps are spread by person and hour, so a person with very many events does not meet in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtide.operators.facts import dedupe_events, lookback_bounds, ts_on_days

CLICKS = ("click", "link_click")
VIEWS = ("impression",)
CONVERSION = "conversion"
HOURS = 24


def _latest(types: tuple[str, ...]) -> Column:
    """The latest event of the given types: greatest time, then greatest id."""
    touch = F.struct("ts", "event_id", "platform", "campaign_id")
    return F.max(F.when(F.col("event_type").isin(*types), touch))


def conversion_attribution(log: DataFrame, as_of: dt.date | str, days: int = 90) -> DataFrame:
    """One row per conversion of the window with the touch that gets the credit.

    The latest click within 24 hours before the conversion wins, else the latest view; touches
    may be on any platform.
    """
    first, last = lookback_bounds(as_of, days)
    events = dedupe_events(log.filter(
        ts_on_days("ts", first - dt.timedelta(days=1), last)
        & F.col("event_type").isin(*CLICKS, *VIEWS, CONVERSION)).select(
        "event_id", "ts", "platform", "campaign_id", "user_id", "event_type", "conversion_value"))
    events = events.withColumns({"hour": F.date_trunc("hour", "ts").cast("timestamp_ntz"),
                                 "at": F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01', ts)")})
    is_conversion = (F.col("event_type") == CONVERSION) & ts_on_days("ts", first, last)
    anonymous = events.filter(is_conversion & F.col("user_id").isNull())
    known = events.filter(F.col("user_id").isNotNull())

    earlier = Window.partitionBy("user_id", "hour").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    columns = ["event_id", "ts", "platform", "campaign_id", "conversion_value", "user_id", "hour"]
    conversions = known.select(*columns, "event_type", _latest(CLICKS).over(earlier).alias("click"),
                               _latest(VIEWS).over(earlier).alias("view")).filter(is_conversion)
    hourly = known.filter(F.col("event_type") != CONVERSION).groupBy("user_id", "hour").agg(
        _latest(CLICKS).alias("click"), _latest(VIEWS).alias("view"))
    hours = F.transform(F.sequence(F.lit(1), F.lit(HOURS)),
                        lambda h: F.col("hour") - F.make_dt_interval(hours=h))
    asked = conversions.select("event_id", "user_id", "ts", F.explode(hours).alias("hour"))
    found = asked.withColumnsRenamed({"event_id": "conversion", "ts": "converted"}).join(hourly, ["user_id", "hour"])
    oldest = F.col("converted") - F.make_dt_interval(hours=F.lit(HOURS))
    before = found.groupBy("conversion").agg(
        *[F.max(F.when(F.col(c)["ts"] >= oldest, F.col(c))).alias(f"earlier_{c}") for c in ("click", "view")])

    joined = conversions.join(before, F.col("event_id") == F.col("conversion"), "left")
    click, view = (F.coalesce(c, f"earlier_{c}") for c in ("click", "view"))
    credited = joined.select("event_id", "platform", "campaign_id", "conversion_value",
                             F.when(click.isNotNull(), "click").when(view.isNotNull(), "view").otherwise("none")
                             .alias("credit"), F.coalesce(click, view).alias("touch"))
    nobody = anonymous.select("event_id", "platform", "campaign_id", "conversion_value", F.lit("none").alias("credit"),
                              F.lit(None).cast(credited.schema["touch"].dataType).alias("touch"))
    return credited.unionByName(nobody).select(
        "event_id", "platform", "campaign_id", "conversion_value", "credit",
        F.col("touch.event_id").alias("touch_event_id"), F.col("touch.platform").alias("touch_platform"),
        F.col("touch.campaign_id").alias("touch_campaign_id"))


# Compares each conversion with all touches of its person.
CONVERSION_ATTRIBUTION_SQL = """
WITH facts AS (SELECT DISTINCT ON (event_id) * FROM delivery_log),
c AS (
  SELECT * FROM facts WHERE event_type = 'conversion'
    AND CAST(ts AS DATE) BETWEEN DATE '2026-11-01' - 90 AND DATE '2026-11-01' - 1
), pairs AS (
  SELECT c.event_id AS conversion, t.event_id, t.platform, t.campaign_id,
    row_number() OVER (PARTITION BY c.event_id
      ORDER BY t.event_type = 'impression', t.ts DESC, t.event_id DESC) AS place,
    CASE WHEN t.event_type = 'impression' THEN 'view' ELSE 'click' END AS credit
  FROM c JOIN facts t ON t.user_id = c.user_id AND t.ts < c.ts AND t.ts >= c.ts - INTERVAL 24 HOUR
    AND t.event_type IN ('click', 'link_click', 'impression')
)
SELECT c.event_id, c.platform, c.campaign_id, c.conversion_value, coalesce(p.credit, 'none') AS credit,
  p.event_id AS touch_event_id, p.platform AS touch_platform, p.campaign_id AS touch_campaign_id
FROM c LEFT JOIN pairs p ON p.conversion = c.event_id AND p.place = 1
"""
