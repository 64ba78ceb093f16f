"""Social insight operators: unpack, key, coerce, merge and compare.

Insight rows land with every number as text and with lists of action
records.  Loading a Social table unpacks the lists, drops accounts that were
idle in the run's first report, keeps the latest fetch of each key, types the
columns and replaces the table.  The stored daily table is merged with new
rows so that non-NULL new cells win.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtide.functions.insights import (first_action_value,
                                       first_action_value_or_zero,
                                       normalize_actions)
from adtide.functions.parsing import (INTEGER_PATTERN, cast_text, to_date,
                                      to_double, to_long)

# The four Social reports, in the order the job requests them.
SOCIAL_REPORTS = ("adgroups_daily", "adgroups_total", "campaigns_daily",
                  "campaigns_total")

# The report whose accounts count as active for the whole run.
FIRST_REPORT = "adgroups_daily"

VIDEO_COLUMNS = ("video_play_actions", "video_p25_watched_actions",
                 "video_p50_watched_actions", "video_p75_watched_actions",
                 "video_p100_watched_actions")

_TEXT = T.StringType()
_VALUE_LIST = T.ArrayType(T.StructType([T.StructField("value", _TEXT)]))

# Declared schema of landed insight rows: numbers stay text until typed.
INSIGHT_ROW_SCHEMA = T.StructType(
    [T.StructField("report", _TEXT)]
    + [T.StructField(name, _TEXT) for name in (
        "account_name", "account_id", "campaign_name", "campaign_id",
        "adset_name", "adset_id", "account_currency", "impressions", "reach",
        "frequency", "inline_link_clicks", "clicks", "spend", "unique_clicks",
        "date_start", "date_stop")]
    + [T.StructField("actions", T.ArrayType(T.StructType([
        T.StructField("action_type", _TEXT), T.StructField("value", _TEXT),
        T.StructField("1d_click", _TEXT), T.StructField("1d_view", _TEXT)])))]
    + [T.StructField(name, _VALUE_LIST) for name in VIDEO_COLUMNS + ("website_ctr",)]
    + [T.StructField("body_asset", T.StructType([T.StructField("text", _TEXT)])),
       T.StructField("title_asset", T.StructType([T.StructField("text", _TEXT)])),
       T.StructField("link_url_asset", T.StructType([
           T.StructField("website_url", _TEXT)])),
       T.StructField("image_asset", T.StructType([
           T.StructField("url", _TEXT), T.StructField("name", _TEXT)])),
       T.StructField("fetched_at", T.TimestampNTZType())])

# Typed layout of a loaded Social table (without the report column).
SOCIAL_TABLE_COLUMNS = (
    ("account_name", "string"), ("account_id", "bigint"),
    ("campaign_name", "string"), ("campaign_id", "bigint"),
    ("adset_name", "string"), ("adset_id", "bigint"),
    ("account_currency", "string"), ("impressions", "bigint"),
    ("reach", "bigint"), ("frequency", "double"),
    ("inline_link_clicks", "bigint"), ("clicks", "bigint"),
    ("spend", "double"), ("unique_clicks", "bigint"),
    ("date_start", "date"), ("date_stop", "date"),
    ("actions", "array<struct<action_type:string,value:bigint,PC:double,PV:double>>"),
) + tuple((name, "double") for name in VIDEO_COLUMNS)

# Key of a Social row: the ad set is NULL at campaign level.
SOCIAL_KEY = ("campaign_id", "adset_id", "date_start")

_ROW_IDS = ("report", "campaign_id", "adset_id", "date_start", "fetched_at")


def scan_insights(rows: DataFrame, report: str) -> DataFrame:
    """Insight rows of one report, all accounts as one table (a bag)."""
    return rows.filter(F.col("report") == report)


def first_action_values(rows: DataFrame) -> DataFrame:
    """First element value of each video array and of the CTR array."""
    return rows.select(
        *_ROW_IDS,
        *[first_action_value(c).alias(c) for c in VIDEO_COLUMNS + ("website_ctr",)])


def normalized_actions(rows: DataFrame) -> DataFrame:
    return rows.select(*_ROW_IDS, normalize_actions("actions").alias("actions"))


def _asset_text(record: str) -> Column:
    return F.when(F.col(record).isNotNull(), F.coalesce(F.col(record)["text"], F.lit("Text missing")))


def extract_assets(rows: DataFrame) -> DataFrame:
    """Creative texts, link and image of rows that carry any asset record."""
    assets = ("body_asset", "title_asset", "link_url_asset", "image_asset")
    any_asset = reduce(lambda a, b: a | b, [F.col(a).isNotNull() for a in assets])
    return rows.filter(any_asset).select(
        *_ROW_IDS,
        _asset_text("body_asset").alias("body_text"),
        _asset_text("title_asset").alias("title_text"),
        F.col("link_url_asset.website_url").alias("link_url"),
        F.col("image_asset.url").alias("img_url"),
        F.col("image_asset.name").alias("img_name"))


def creative_report(rows: DataFrame, report: str = FIRST_REPORT) -> DataFrame:
    """How each creative part performed over the loaded rows of one report.

    A row counts in full for its body, title, link and image, so parts overlap.
    """
    loaded = latest_per_key(prune_inactive(rows).filter(F.col("report") == report))
    parts = {"body": _asset_text("body_asset"), "title": _asset_text("title_asset"),
             "link": F.col("link_url_asset.website_url"), "image": F.col("image_asset.url")}
    spread = loaded.select(
        to_long("account_id").alias("account_id"), F.col("account_currency").alias("currency"),
        to_long("adset_id").alias("_adset"), *[to_long(c).alias(c) for c in ("impressions", "clicks")],
        to_double("spend").alias("spend"), F.inline(F.array(*[
            F.struct(F.lit(part).alias("part"), value.alias("value")) for part, value in parts.items()])))
    totals = spread.filter(F.col("value").isNotNull()).groupBy("account_id", "currency", "part", "value").agg(
        F.count_distinct("_adset").alias("ad_sets"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast(kind).alias(c)
          for c, kind in (("impressions", "bigint"), ("clicks", "bigint"), ("spend", "double"))])
    return totals.withColumn("ctr", F.when(F.col("impressions") != 0, F.col("clicks") / F.col("impressions")))


def coerce_metrics(rows: DataFrame) -> DataFrame:
    """Typed ids, counts, money and dates of insight rows (a bag)."""
    return rows.select(
        "report",
        *[to_long(c).alias(c) for c in (
            "account_id", "campaign_id", "adset_id", "impressions", "reach",
            "clicks", "unique_clicks")],
        F.coalesce(to_long("inline_link_clicks"), F.lit(0).cast("bigint"))
        .alias("inline_link_clicks"),
        to_double("spend").alias("spend"),
        to_double("frequency").alias("frequency"),
        to_date("date_start").alias("date_start"),
        to_date("date_stop").alias("date_stop"),
        *[first_action_value_or_zero(c).alias(c) for c in VIDEO_COLUMNS])


ZERO_FILLED = ("inline_link_clicks", *VIDEO_COLUMNS)


def typed_social_rows(rows: DataFrame, zeros: bool = True) -> DataFrame:
    """Insight rows in the warehouse layout, with the report column first.

    Missing link clicks and video counts are 0, or NULL without ``zeros``.
    """
    link_clicks = to_long("inline_link_clicks")
    typed = {
        "inline_link_clicks": F.coalesce(link_clicks, F.lit(0).cast("bigint")) if zeros else link_clicks,
        "actions": normalize_actions("actions"),
    }
    cols = [F.col("report")]
    for name, spark_type in SOCIAL_TABLE_COLUMNS:
        if name in typed:
            value = typed[name]
        elif name in VIDEO_COLUMNS:
            value = first_action_value_or_zero(name) if zeros else first_action_value(name)
        else:
            value = cast_text(F.col(name), spark_type)
        cols.append(value.alias(name))
    return rows.select(*cols)


def active_accounts_of_run(rows: DataFrame, first_report: str = FIRST_REPORT) -> DataFrame:
    """Accounts with at least one row in the run's first report."""
    return rows.filter(F.col("report") == first_report).select("account_id").distinct()


def prune_inactive(rows: DataFrame, first_report: str = FIRST_REPORT) -> DataFrame:
    """Rows of accounts that had rows in the run's first report (semi join)."""
    return rows.join(active_accounts_of_run(rows, first_report), "account_id",
                     "left_semi")


def account_activity(rows: DataFrame, first_report: str = FIRST_REPORT) -> DataFrame:
    """Per account: whether it is kept, and its rows over all reports."""
    return rows.groupBy("account_id").agg(
        F.max(F.col("report") == first_report).alias("kept"),
        F.count(F.lit(1)).alias("rows"))


def latest_per_key(rows: DataFrame, key: tuple[str, ...] = ("report",) + SOCIAL_KEY
                   ) -> DataFrame:
    """The row with the latest ``fetched_at`` for each key (NULLs group).

    Two different rows fetched at the same instant are resolved
    deterministically: the greatest row wins, comparing columns in table
    order with NULL below any value, so a filled cell beats a missing one.
    One aggregate with map-side combining: each task keeps its best row per
    key, so a key fetched many times never gathers its rows in one place.
    """
    others = [c for c in rows.columns if c not in key and c != "fetched_at"]
    latest = rows.groupBy(*key).agg(
        F.max(F.struct("fetched_at", *others)).alias("_row"))
    return latest.select(*key, *[F.col("_row")[c].alias(c)
                                 for c in ["fetched_at"] + others]) \
        .select(*rows.columns)


def social_tables(rows: DataFrame) -> DataFrame:
    """All four Social tables as one typed frame with a ``report`` column."""
    kept = prune_inactive(rows)
    return typed_social_rows(latest_per_key(kept)).select(
        "report", *[c for c, _ in SOCIAL_TABLE_COLUMNS])


def with_placeholder_row(table: DataFrame, level: str = "adset") -> DataFrame:
    """Add the zero-metric placeholder row old loads carried (opt-in).

    The row has ids 13, fixed names, currency UAH, date 2014-01-01, zero
    metrics and three zero actions.  At campaign level the ad set is NULL.
    """
    adset = level == "adset"
    zero_actions = F.array(*[
        F.struct(F.lit(t).alias("action_type"), F.lit(0).cast("bigint").alias("value"),
                 F.lit(0.0).alias("PC"), F.lit(0.0).alias("PV"))
        for t in PLACEHOLDER_ACTIONS])
    values = {
        "account_name": F.lit("ZAGLUSHKA_ACC"),
        "account_id": F.lit(13),
        "campaign_name": F.lit("ZAGLUSHKA_CAMP"),
        "campaign_id": F.lit(13),
        "adset_name": F.lit("ZAGLUSHKA_ADSET") if adset else F.lit(None),
        "adset_id": F.lit(13) if adset else F.lit(None),
        "account_currency": F.lit("UAH"),
        "date_start": F.lit(PLACEHOLDER_DATE),
        "date_stop": F.lit(PLACEHOLDER_DATE),
        "actions": zero_actions,
    }
    schema = {f.name: f.dataType for f in table.schema.fields}
    row = table.sparkSession.range(1).select(*[
        (values[name] if name == "actions"
         else values.get(name, F.lit(0)).cast(schema[name])).alias(name)
        for name in table.columns])
    return table.unionByName(row)


# Placeholder row constants: action types of its three zero actions, its date.
PLACEHOLDER_ACTIONS = ("link_click", "page_engagement", "post_engagement")
PLACEHOLDER_DATE = dt.date(2014, 1, 1)


def _null_safe_key(old: DataFrame, new: DataFrame, key: tuple[str, ...]) -> Column:
    return reduce(lambda a, b: a & b,
                  [old[k].eqNullSafe(new[k]) for k in key])


def one_row_per_key(table: DataFrame, key: tuple[str, ...] = SOCIAL_KEY) -> DataFrame:
    """The greatest row of each key: columns in table order, filled above NULL."""
    row = F.struct(*[F.col(c) for c in table.columns])
    return table.groupBy(*key).agg(F.max(row).alias("_row")).select("_row.*")


def upsert_non_null(old: DataFrame, new: DataFrame,
                    key: tuple[str, ...] = SOCIAL_KEY) -> DataFrame:
    """Merge new rows into stored rows: non-NULL new cells win.

    Matched keys take each new cell unless it is NULL; keys on one side only
    keep that side's row.  A key that repeats in the stored table keeps its
    greatest row (:func:`one_row_per_key`).  Keys are compared NULL-safely.  The result has the
    stored table's columns; new-only columns are ignored.  Both sides are
    shuffled on the key once (a full outer sort-merge join).
    """
    o = one_row_per_key(old, key).alias("o")
    n = new.alias("n")
    joined = o.join(n, _null_safe_key(o, n, key), "full_outer")
    new_cols = set(new.columns)
    cols = []
    for name in old.columns:
        if name in new_cols:
            cols.append(F.coalesce(F.col(f"n.{name}"), F.col(f"o.{name}")).alias(name))
        else:
            cols.append(F.col(f"o.{name}").alias(name))
    return joined.select(*cols)


def history_changes(old: DataFrame, new: DataFrame,
                    key: tuple[str, ...] = SOCIAL_KEY) -> DataFrame:
    """Classify each key of a merge as new, old_only, changed or unchanged."""
    o = one_row_per_key(old, key).withColumn("_present", F.lit(True)).alias("o")
    n = new.withColumn("_present", F.lit(True)).alias("n")
    joined = o.join(n, _null_safe_key(o, n, key), "full_outer")
    in_old = F.col("o._present").isNotNull()
    in_new = F.col("n._present").isNotNull()
    new_cols = set(new.columns)
    differs = [
        ~F.coalesce(F.col(f"n.{c}"), F.col(f"o.{c}")).eqNullSafe(F.col(f"o.{c}"))
        for c in old.columns if c in new_cols and c != "_present"]
    changed = reduce(lambda a, b: a | b, differs) if differs else F.lit(False)
    status = (F.when(~in_old, F.lit("new"))
              .when(~in_new, F.lit("old_only"))
              .when(changed, F.lit("changed"))
              .otherwise(F.lit("unchanged")))
    return joined.select(
        *[F.coalesce(F.col(f"o.{k}"), F.col(f"n.{k}")).alias(k) for k in key],
        status.alias("status"))


def plan_campaign_map(plan: DataFrame, rows: DataFrame, as_of: dt.date,
                      vendors: tuple[str, ...] = ("facebook", "instagram"),
                      days: int = 90) -> DataFrame:
    """Media-plan campaigns still running, mapped to delivering accounts.

    Plan rows of the vendors ending after ``as_of - days`` are joined on the
    exact campaign id text to distinct (campaign, account) pairs of the daily
    campaign report, grouped by plan name, account and CM campaign; their
    campaign ids are joined with commas in ascending order, repeats kept.
    """
    cutoff = as_of - dt.timedelta(days=days)
    running = plan.filter(F.col("vendor").isin(*vendors)
                          & (F.col("end_date") > F.lit(cutoff)))
    pairs = rows.filter(F.col("report") == "campaigns_daily").select(
        "campaign_id", "account_id").distinct()
    joined = running.join(pairs, "campaign_id")
    grouped = joined.groupBy(
        "campaign_name", to_long("account_id").alias("account_id"), "campaign_cm").agg(
        F.array_join(F.sort_array(F.collect_list("campaign_id")), ",")
        .alias("campaign_ids"))
    return grouped


def conform_to_table(df: DataFrame, target: T.StructType) -> DataFrame:
    """Give columns the target's names and types by position.

    Casts follow the strict text rules; a failed cast is NULL.
    """
    cols = []
    for source, field in zip(df.columns, target.fields):
        value = F.col(source)
        if isinstance(df.schema[source].dataType, T.StringType):
            value = cast_text(value, field.dataType.simpleString())
        cols.append(value.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def infer_numeric(rows: DataFrame, exclude: tuple[str, ...] = ("report",)) -> DataFrame:
    """Which text columns are numeric (every value parses) and integral.

    One aggregation pass over all rows; a column with no value is not numeric.
    """
    names = [f.name for f in rows.schema.fields
             if isinstance(f.dataType, T.StringType) and f.name not in exclude]
    number = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
    aggs = []
    for i, name in enumerate(names):
        c = F.col(name)
        aggs += [F.count(c).alias(f"n{i}"),
                 F.count_if(~c.rlike(number)).alias(f"bad{i}"),
                 F.count_if(~c.rlike(INTEGER_PATTERN)).alias(f"frac{i}")]
    summary = rows.agg(*aggs)
    per_column = F.array(*[
        F.struct(F.lit(name).alias("column_name"),
                 ((F.col(f"n{i}") > 0) & (F.col(f"bad{i}") == 0)).alias("numeric"),
                 ((F.col(f"n{i}") > 0) & (F.col(f"bad{i}") == 0)
                  & (F.col(f"frac{i}") == 0)).alias("integral"))
        for i, name in enumerate(names)])
    return summary.select(F.inline(per_column))
