"""Social jobs over a landed folder: insight loads, merges and checks.

The live job loads four insight reports (ad set or campaign, daily or whole
window) into four tables.  Insight rows are read with a declared schema so a
batch never changes the table types, then pruned, keyed, typed and written.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtide.functions.insights import has_cyrillic, row_key
from adtide.operators import social
from adtide.plans.common import DEFAULT_RUN_DAY
from adtide.sinks.tables import LoadRecord, Warehouse
from adtide.sources.tables import read_table, table_path


def insight_rows(spark: SparkSession, root: str) -> DataFrame:
    """Landed insight rows under the declared schema."""
    return spark.read.schema(social.INSIGHT_ROW_SCHEMA).parquet(
        table_path(root, "insight_rows"))


def _history(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "insight_history")


def write_social_tables(tables: DataFrame, warehouse: Warehouse,
                        reports: tuple[str, ...] = social.SOCIAL_REPORTS,
                        names: dict[str, str] | None = None) -> list[LoadRecord]:
    """Replace each report's table with its rows; one write per table.

    A table is called like its report, or as ``names`` says.
    The four writes are independent jobs and are submitted together.
    """
    def write(report: str) -> LoadRecord:
        rows = tables.filter(F.col("report") == report).drop("report")
        return warehouse.refresh_table((names or {}).get(report, report), rows)

    with ThreadPoolExecutor(max_workers=len(reports)) as pool:
        return list(pool.map(write, reports))


def social_insights_load_job(spark: SparkSession, root: str,
                             warehouse: Warehouse | None = None,
                             as_of: dt.date = DEFAULT_RUN_DAY) -> DataFrame:
    """Load the four Social tables and return their rows, tagged by report.

    The typed rows are staged once under the work folder and each table is
    published from that staging, so the four writes share one computation.
    """
    warehouse = warehouse or Warehouse(spark)
    warehouse.write_table(social.social_tables(insight_rows(spark, root)),
                          "social_staging", "overwrite")
    loads = write_social_tables(warehouse.read("social_staging"), warehouse)
    warehouse.record_loads("social", as_of, loads)
    parts = [warehouse.read(r).select(F.lit(r).alias("report"), "*")
             for r in social.SOCIAL_REPORTS]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


HISTORY_REPORTS = ("adgroups_daily", "campaigns_daily")


def merge_history(warehouse: Warehouse, table: str, new: DataFrame) -> LoadRecord:
    """Merge new daily rows into a stored table, replacing only the days that they touch."""
    days = [r[0] for r in new.select("date_start").distinct().collect()]  # at most the run's window
    touched = F.col("date_start").isin([d for d in days if d]) | (
        F.col("date_start").isNull() if None in days else F.lit(False))
    stored = warehouse.read(table)
    known = stored.filter(touched)
    missing = new.select("campaign_id", "adset_id", "date_start", F.lit(True).alias("_new"))
    merged = social.upsert_non_null(known, new)
    same = [merged[k].eqNullSafe(missing[k]) for k in social.SOCIAL_KEY]
    filled = {c: F.when(F.col("_new"), F.coalesce(merged[c], F.lit(0).cast(merged.schema[c].dataType)))
              .otherwise(merged[c]).alias(c) for c in social.ZERO_FILLED}
    rows = merged.join(missing, same, "left").select(*[filled.get(c, merged[c]) for c in stored.columns])
    # Written first: the merge reads the days that it replaces.
    return warehouse.overwrite_partitions(warehouse.stage(rows, f"{table}-merged"), table, ("date_start",))


def social_history_load_job(spark: SparkSession, root: str, warehouse: Warehouse | None = None,
                            as_of: dt.date = DEFAULT_RUN_DAY) -> DataFrame:
    """Merge this run's daily Social rows into tables that keep all earlier days.

    A table that does not exist yet starts from the landed history.
    """
    warehouse = warehouse or Warehouse(spark)
    fresh = warehouse.stage(social.typed_social_rows(social.latest_per_key(
        social.prune_inactive(insight_rows(spark, root))), zeros=False), "social-rows")
    loads, parts = [], []
    for report in HISTORY_REPORTS:
        table = f"{report}_history"
        if not warehouse.exists(table):
            landed = _history(spark, root).filter(F.col("report") == report).select(
                *[c for c, _ in social.SOCIAL_TABLE_COLUMNS])
            warehouse.write_table(social.one_row_per_key(landed), table, "overwrite", ("date_start",))
        new = fresh.filter(F.col("report") == report).drop("report")
        loads.append(merge_history(warehouse, table, new))
        parts.append(warehouse.read(table).select(F.lit(report).alias("report"), *[
            c for c, _ in social.SOCIAL_TABLE_COLUMNS]))
    warehouse.record_loads("social history", as_of, loads)
    return parts[0].unionByName(parts[1])


def first_action_value_job(spark: SparkSession, root: str) -> DataFrame:
    return social.first_action_values(insight_rows(spark, root))


def creative_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Ad sets, delivery and click rate of each ad text, title, link and image."""
    return social.creative_report(insight_rows(spark, root))


def normalize_actions_job(spark: SparkSession, root: str) -> DataFrame:
    return social.normalized_actions(insight_rows(spark, root))


def extract_assets_job(spark: SparkSession, root: str) -> DataFrame:
    return social.extract_assets(insight_rows(spark, root))


def coerce_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    return social.coerce_metrics(insight_rows(spark, root))


def row_key_job(spark: SparkSession, root: str) -> DataFrame:
    rows = insight_rows(spark, root)
    return rows.select("report", "fetched_at",
                       row_key("campaign_id", "adset_id", "date_start").alias("row_key"))


def has_cyrillic_job(spark: SparkSession, root: str) -> DataFrame:
    names = insight_rows(spark, root).select("campaign_name") \
        .filter(F.col("campaign_name").isNotNull()).distinct()
    return names.select("campaign_name", has_cyrillic("campaign_name").alias("has_cyrillic"))


def prune_inactive_job(spark: SparkSession, root: str) -> DataFrame:
    return social.account_activity(insight_rows(spark, root))


def scan_insights_job(spark: SparkSession, root: str) -> DataFrame:
    rows = social.scan_insights(insight_rows(spark, root), "adgroups_daily")
    return rows.select(
        "account_id", "campaign_id", "adset_id", "date_start",
        F.when(F.col("actions").isNotNull(), F.size("actions")).alias("n_actions"))


def scan_history_job(spark: SparkSession, root: str) -> DataFrame:
    """The stored Social table read back without its action lists."""
    return _history(spark, root).drop("actions")


def conform_insights_job(spark: SparkSession, root: str) -> DataFrame:
    """Landed insight text conformed by position to the stored table's types."""
    rows = read_table(spark, root, "insight_rows")
    target = _history(spark, root).schema
    width = 17
    source = rows.select(*rows.columns[:width])
    return social.conform_to_table(source, type(target)(target.fields[:width]))


def infer_numeric_job(spark: SparkSession, root: str) -> DataFrame:
    return social.infer_numeric(read_table(spark, root, "insight_rows"))


def _daily_sides(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    old = _history(spark, root).filter(F.col("report") == "adgroups_daily") \
        .drop("report")
    rows = insight_rows(spark, root).filter(F.col("report") == "adgroups_daily")
    new = social.typed_social_rows(social.latest_per_key(rows)).drop("report")
    return old, new


def upsert_daily_job(spark: SparkSession, root: str) -> DataFrame:
    old, new = _daily_sides(spark, root)
    return social.upsert_non_null(old, new)


def history_changes_job(spark: SparkSession, root: str) -> DataFrame:
    old, new = _daily_sides(spark, root)
    return social.history_changes(old, new)


def placeholder_daily_job(spark: SparkSession, root: str) -> DataFrame:
    """Loaded daily ad-set rows plus the opt-in placeholder row."""
    tables = social.social_tables(insight_rows(spark, root))
    daily = tables.filter(F.col("report") == "adgroups_daily").drop("report")
    return social.with_placeholder_row(daily, level="adset")


def plan_campaign_map_job(spark: SparkSession, root: str,
                          as_of: dt.date = DEFAULT_RUN_DAY) -> DataFrame:
    return social.plan_campaign_map(read_table(spark, root, "media_plan"),
                                    insight_rows(spark, root), as_of)


# ---------------------------------------------------------------------------
# SQL twins (DuckDB) of the Social jobs.

SOCIAL_CREATIVE_REPORT_SQL = """
WITH active AS (SELECT DISTINCT account_id FROM insight_rows WHERE report = 'adgroups_daily'),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY campaign_id, adset_id, date_start ORDER BY fetched_at DESC) AS place
  FROM insight_rows WHERE report = 'adgroups_daily' AND account_id IN (SELECT account_id FROM active)
), parts AS (
  SELECT r.*, unnest([
    {'part': 'body', 'value': CASE WHEN body_asset IS NOT NULL THEN coalesce(body_asset.text, 'Text missing') END},
    {'part': 'title', 'value': CASE WHEN title_asset IS NOT NULL THEN coalesce(title_asset.text, 'Text missing') END},
    {'part': 'link', 'value': link_url_asset.website_url}, {'part': 'image', 'value': image_asset.url}]) AS p
  FROM ranked r WHERE place = 1
), typed AS (
  SELECT TRY_CAST(account_id AS BIGINT) AS account_id, account_currency AS currency, p.part, p.value,
    TRY_CAST(adset_id AS BIGINT) AS adset, TRY_CAST(impressions AS BIGINT) AS i, TRY_CAST(clicks AS BIGINT) AS c,
    TRY_CAST(nullif(spend, '') AS DOUBLE) AS s
  FROM parts WHERE p.value IS NOT NULL
)
SELECT account_id, currency, part, value, count(DISTINCT adset) AS ad_sets,
  CAST(coalesce(sum(i), 0) AS BIGINT) AS impressions, CAST(coalesce(sum(c), 0) AS BIGINT) AS clicks,
  coalesce(sum(s), 0.0) AS spend,
  CASE WHEN coalesce(sum(i), 0) <> 0 THEN coalesce(sum(c), 0) / sum(i) END AS ctr
FROM typed GROUP BY ALL
"""


def _long(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN TRY_CAST({x} AS BIGINT) END"


def _double(x: str) -> str:
    return (f"CASE WHEN regexp_full_match({x}, "
            f"'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN TRY_CAST({x} AS DOUBLE) END")


def _date(x: str) -> str:
    return (f"CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN TRY_CAST({x} AS DATE) END")


def _first_value(x: str) -> str:
    return _double(f"({x})[1].value")


_ACTIONS = """list_transform(actions, lambda a: {
    'action_type': coalesce(a.action_type, 'link_click_null_newage'),
    'value': coalesce(""" + _long("a.value") + """, 0),
    'PC': coalesce(""" + _double('a."1d_click"') + """, 0.0),
    'PV': coalesce(""" + _double('a."1d_view"') + """, 0.0)})"""

_TYPED_COLUMNS = ",\n  ".join([
    "account_name", f"{_long('account_id')} AS account_id", "campaign_name",
    f"{_long('campaign_id')} AS campaign_id", "adset_name",
    f"{_long('adset_id')} AS adset_id", "account_currency",
    f"{_long('impressions')} AS impressions", f"{_long('reach')} AS reach",
    f"{_double('frequency')} AS frequency",
    f"coalesce({_long('inline_link_clicks')}, 0) AS inline_link_clicks",
    f"{_long('clicks')} AS clicks", f"{_double('spend')} AS spend",
    f"{_long('unique_clicks')} AS unique_clicks",
    f"{_date('date_start')} AS date_start", f"{_date('date_stop')} AS date_stop",
    f"{_ACTIONS} AS actions",
] + [f"coalesce({_first_value(c)}, 0.0) AS {c}" for c in social.VIDEO_COLUMNS])

_TIE_ORDER = ", ".join(
    f'"{f.name}" DESC NULLS LAST' for f in social.INSIGHT_ROW_SCHEMA.fields
    if f.name not in ("report", "campaign_id", "adset_id", "date_start", "fetched_at"))


def _latest_sql(where: str = "TRUE") -> str:
    return f"""
  SELECT * FROM (SELECT DISTINCT * FROM insight_rows WHERE {where})
  QUALIFY row_number() OVER (
    PARTITION BY report, campaign_id, adset_id, date_start
    ORDER BY fetched_at DESC, {_TIE_ORDER}) = 1
"""


_LATEST_SQL = _latest_sql()
_PRUNED_LATEST_SQL = _latest_sql(
    "account_id IN (SELECT account_id FROM insight_rows WHERE report = 'adgroups_daily')")

SOCIAL_INSIGHTS_LOAD_SQL = f"""
WITH latest AS ({_PRUNED_LATEST_SQL})
SELECT report,
  {_TYPED_COLUMNS}
FROM latest
"""

FIRST_ACTION_VALUE_SQL = "SELECT report, campaign_id, adset_id, date_start, fetched_at,\n  " \
    + ",\n  ".join(f"{_first_value(c)} AS {c}"
                   for c in social.VIDEO_COLUMNS + ("website_ctr",)) \
    + "\nFROM insight_rows\n"

NORMALIZE_ACTIONS_SQL = f"""
SELECT report, campaign_id, adset_id, date_start, fetched_at, {_ACTIONS} AS actions
FROM insight_rows
"""

EXTRACT_ASSETS_SQL = """
SELECT report, campaign_id, adset_id, date_start, fetched_at,
  CASE WHEN body_asset IS NOT NULL THEN coalesce(body_asset.text, 'Text missing') END
    AS body_text,
  CASE WHEN title_asset IS NOT NULL THEN coalesce(title_asset.text, 'Text missing') END
    AS title_text,
  link_url_asset.website_url AS link_url, image_asset.url AS img_url,
  image_asset.name AS img_name
FROM insight_rows
WHERE body_asset IS NOT NULL OR title_asset IS NOT NULL
  OR link_url_asset IS NOT NULL OR image_asset IS NOT NULL
"""

COERCE_METRICS_SQL = "SELECT report,\n  " + ",\n  ".join(
    [f"{_long(c)} AS {c}" for c in ("account_id", "campaign_id", "adset_id",
                                     "impressions", "reach", "clicks", "unique_clicks")]
    + [f"coalesce({_long('inline_link_clicks')}, 0) AS inline_link_clicks",
       f"{_double('spend')} AS spend", f"{_double('frequency')} AS frequency",
       f"{_date('date_start')} AS date_start", f"{_date('date_stop')} AS date_stop"]
    + [f"coalesce({_first_value(c)}, 0.0) AS {c}" for c in social.VIDEO_COLUMNS]
) + "\nFROM insight_rows\n"

ROW_KEY_SQL = f"""
SELECT report, fetched_at,
  CASE WHEN campaign_id IS NOT NULL AND {_date('date_start')} IS NOT NULL THEN
    concat_ws('_', campaign_id, adset_id, strftime({_date('date_start')}, '%Y_%m_%d'))
  END AS row_key
FROM insight_rows
"""

HAS_CYRILLIC_SQL = """
SELECT DISTINCT campaign_name,
  regexp_matches(campaign_name, '[\\x{0400}-\\x{04FF}]') AS has_cyrillic
FROM insight_rows WHERE campaign_name IS NOT NULL
"""

PRUNE_INACTIVE_SQL = """
SELECT account_id, bool_or(report = 'adgroups_daily') AS kept, count(*) AS rows
FROM insight_rows GROUP BY account_id
"""

SCAN_INSIGHTS_SQL = """
SELECT account_id, campaign_id, adset_id, date_start,
  CAST(len(actions) AS INTEGER) AS n_actions
FROM insight_rows WHERE report = 'adgroups_daily'
"""

SCAN_HISTORY_SQL = "SELECT * EXCLUDE (actions) FROM insight_history"

CONFORM_INSIGHTS_SQL = f"""
SELECT report, account_name, {_long('account_id')} AS account_id, campaign_name,
  {_long('campaign_id')} AS campaign_id, adset_name, {_long('adset_id')} AS adset_id,
  account_currency, {_long('impressions')} AS impressions, {_long('reach')} AS reach,
  {_double('frequency')} AS frequency,
  {_long('inline_link_clicks')} AS inline_link_clicks, {_long('clicks')} AS clicks,
  {_double('spend')} AS spend, {_long('unique_clicks')} AS unique_clicks,
  {_date('date_start')} AS date_start, {_date('date_stop')} AS date_stop
FROM insight_rows
"""

_INFER_COLUMNS = ("account_name", "account_id", "campaign_name", "campaign_id",
                  "adset_name", "adset_id", "account_currency", "impressions",
                  "reach", "frequency", "inline_link_clicks", "clicks", "spend",
                  "unique_clicks", "date_start", "date_stop")

INFER_NUMERIC_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name,
  count({c}) > 0 AND count(*) FILTER (WHERE NOT regexp_full_match({c},
    '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?')) = 0 AS numeric,
  count({c}) > 0 AND count(*) FILTER (WHERE NOT regexp_full_match({c},
    '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?')) = 0
    AND count(*) FILTER (WHERE NOT regexp_full_match({c}, '[+-]?[0-9]+')) = 0 AS integral
FROM insight_rows""" for c in _INFER_COLUMNS)

_TABLE_COLUMNS = [c for c, _ in social.SOCIAL_TABLE_COLUMNS]

_DAILY_SIDES_SQL = f"""
WITH old AS (
  SELECT * EXCLUDE (report), TRUE AS _in FROM insight_history
  WHERE report = 'adgroups_daily'
  QUALIFY row_number() OVER (PARTITION BY campaign_id, adset_id, date_start
    ORDER BY {', '.join(f'{c} DESC NULLS LAST' for c in _TABLE_COLUMNS)}) = 1
), new AS (
  SELECT {_TYPED_COLUMNS}, TRUE AS _in
  FROM ({_LATEST_SQL}) WHERE report = 'adgroups_daily'
)"""

UPSERT_DAILY_SQL = _DAILY_SIDES_SQL + "\nSELECT\n  " + ",\n  ".join(
    f"coalesce(n.{c}, o.{c}) AS {c}" for c in _TABLE_COLUMNS) + """
FROM old o FULL OUTER JOIN new n
  ON o.campaign_id IS NOT DISTINCT FROM n.campaign_id
 AND o.adset_id IS NOT DISTINCT FROM n.adset_id
 AND o.date_start IS NOT DISTINCT FROM n.date_start
"""

HISTORY_CHANGES_SQL = _DAILY_SIDES_SQL + """
, j AS (
  SELECT o._in IS NOT NULL AS in_old, n._in IS NOT NULL AS in_new,
         coalesce(o.campaign_id, n.campaign_id) AS campaign_id,
         coalesce(o.adset_id, n.adset_id) AS adset_id,
         coalesce(o.date_start, n.date_start) AS date_start,
         (""" + " OR ".join(
    f"coalesce(n.{c}, o.{c}) IS DISTINCT FROM o.{c}" for c in _TABLE_COLUMNS) + """
         ) AS changed
  FROM old o FULL OUTER JOIN new n
    ON o.campaign_id IS NOT DISTINCT FROM n.campaign_id
   AND o.adset_id IS NOT DISTINCT FROM n.adset_id
   AND o.date_start IS NOT DISTINCT FROM n.date_start
)
SELECT campaign_id, adset_id, date_start,
  CASE WHEN NOT in_old THEN 'new' WHEN NOT in_new THEN 'old_only'
       WHEN changed THEN 'changed' ELSE 'unchanged' END AS status
FROM j
"""

PLAN_CAMPAIGN_MAP_SQL = """
WITH pairs AS (
  SELECT DISTINCT campaign_id, account_id FROM insight_rows
  WHERE report = 'campaigns_daily'
)
SELECT p.campaign_name, CAST(q.account_id AS BIGINT) AS account_id, p.campaign_cm,
  string_agg(p.campaign_id, ',' ORDER BY p.campaign_id COLLATE "binary") AS campaign_ids
FROM media_plan p JOIN pairs q ON p.campaign_id = q.campaign_id
WHERE p.vendor IN ('facebook', 'instagram')
  AND p.end_date > DATE '2026-11-01' - 90
GROUP BY p.campaign_name, CAST(q.account_id AS BIGINT), p.campaign_cm
"""

PLACEHOLDER_DAILY_SQL = f"""
WITH latest AS ({_PRUNED_LATEST_SQL})
SELECT
  {_TYPED_COLUMNS}
FROM latest WHERE report = 'adgroups_daily'
UNION ALL
SELECT 'ZAGLUSHKA_ACC', 13, 'ZAGLUSHKA_CAMP', 13, 'ZAGLUSHKA_ADSET', 13, 'UAH',
  0, 0, 0.0, 0, 0, 0.0, 0, DATE '2014-01-01', DATE '2014-01-01',
  [{{'action_type': 'link_click', 'value': 0, 'PC': 0.0, 'PV': 0.0}},
   {{'action_type': 'page_engagement', 'value': 0, 'PC': 0.0, 'PV': 0.0}},
   {{'action_type': 'post_engagement', 'value': 0, 'PC': 0.0, 'PV': 0.0}}],
  0.0, 0.0, 0.0, 0.0, 0.0
"""
