"""Audience overlap: how many people two campaigns reached in common.

Most people see few campaigns, and many see the same ones.  People are therefore first
grouped by the set of campaigns that reached them; pairs are taken from each distinct set
once and weighted by its people.  Each pair of a set is a row of the report, so no person,
however active, adds more pairs than the report has rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtide.operators.facts import lookback_bounds, ts_on_days


def campaign_sets(log: DataFrame, as_of: dt.date | str, days: int = 90) -> DataFrame:
    """Each distinct set of campaigns (sorted) that reached somebody, with its ``people``.

    Events delivered twice reach nobody new, so they need no deduplication.
    """
    first, last = lookback_bounds(as_of, days)
    shown = log.filter(ts_on_days("ts", first, last) & (F.col("event_type") == "impression")
                       & F.col("user_id").isNotNull())
    seen = shown.groupBy("user_id").agg(F.collect_set(F.struct("platform", "campaign_id")).alias("campaigns"))
    return seen.groupBy(F.sort_array("campaigns").alias("campaigns")).agg(F.count("*").alias("people"))


def audience_overlap(log: DataFrame, as_of: dt.date | str, days: int = 90) -> DataFrame:
    """One row per pair of campaigns, of any platform, that reached a person in common.

    Campaign a is the one with the smaller platform, then the smaller id.  Reach counts all
    people of a campaign, also those it shares with none.
    """
    sets = campaign_sets(log, as_of, days)
    reach = sets.select(F.explode("campaigns").alias("campaign"), "people").groupBy("campaign").agg(
        F.sum("people").alias("reach"))
    later = F.slice("campaigns", F.col("place") + 2, F.size("campaigns"))
    pairs = (sets.filter(F.size("campaigns") > 1)
             .select("campaigns", "people", F.posexplode("campaigns").alias("place", "a"))
             .select("a", F.explode(later).alias("b"), "people")
             .groupBy("a", "b").agg(F.sum("people").alias("shared_reach")))
    reach_a, reach_b = (reach.withColumnsRenamed({"campaign": c, "reach": f"reach_{c}"}) for c in ("a", "b"))
    return pairs.join(reach_a, "a").join(reach_b, "b").select(
        F.col("a.platform").alias("platform_a"), F.col("a.campaign_id").alias("campaign_a"),
        F.col("b.platform").alias("platform_b"), F.col("b.campaign_id").alias("campaign_b"),
        "reach_a", "reach_b", "shared_reach")


# Joins the people of every two campaigns.
AUDIENCE_OVERLAP_SQL = """
WITH reached AS (
  SELECT DISTINCT platform, campaign_id, user_id FROM delivery_log
  WHERE event_type = 'impression' AND user_id IS NOT NULL
    AND CAST(ts AS DATE) BETWEEN DATE '2026-11-01' - 90 AND DATE '2026-11-01' - 1
), reach AS (SELECT platform, campaign_id, count(*) AS people FROM reached GROUP BY ALL),
shared AS (
  SELECT a.platform AS platform_a, a.campaign_id AS campaign_a, b.platform AS platform_b,
    b.campaign_id AS campaign_b, count(*) AS shared_reach
  FROM reached a JOIN reached b ON a.user_id = b.user_id
    AND (a.platform < b.platform OR (a.platform = b.platform AND a.campaign_id < b.campaign_id))
  GROUP BY ALL
)
SELECT platform_a, campaign_a, platform_b, campaign_b, ra.people AS reach_a, rb.people AS reach_b, shared_reach
FROM shared
JOIN reach ra ON ra.platform = platform_a AND ra.campaign_id = campaign_a
JOIN reach rb ON rb.platform = platform_b AND rb.campaign_id = campaign_b
"""
