"""Warehouse maintenance jobs: write modes, fact tables, ledgers, reloads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtide.operators import ads, facts as facts_ops, rollups
from adtide.plans import ads as ads_sql
from adtide.plans.common import DEFAULT_RUN_DAY
from adtide.sinks.ledger import LEDGER_COLUMNS, publish_ledger, replace_checkpoints
from adtide.sinks.reports import declared_tables
from adtide.sinks.tables import LoadRecord, Warehouse
from adtide.sources.tables import read_table

FACT_TABLE = "delivery_facts"
FACT_COLUMNS = ("event_id", "event_date", "ts", "platform", "account_id",
                "campaign_id", "ad_group_id", "ad_id", "user_id", "event_type",
                "gender", "age_range", "device", "keyword", "cost_micros",
                "conversion_value")


def write_table_job(spark: SparkSession, root: str) -> DataFrame:
    """Create a table by overwrite, append the same rows, read it back."""
    warehouse = Warehouse(spark)
    accounts = ads.active_accounts(read_table(spark, root, "ads_accounts"))
    warehouse.write_table(accounts, "active_accounts", "overwrite")
    warehouse.write_table(accounts, "active_accounts", "append")
    return warehouse.read("active_accounts")


def ensure_declared_tables(warehouse: Warehouse, targets: DataFrame) -> DataFrame:
    """Create each declared table that does not exist; the columns that all of them then have."""
    found = []
    for row in declared_tables(targets).collect():  # a small registry
        schema = T.StructType([T.StructField(c["name"], T.DataType.fromDDL(c["type"])) for c in row["columns"]])
        warehouse.ensure_table(row["table_name"], schema)
        found += [(row["table_name"], i, name, kind)
                  for i, (name, kind) in enumerate(warehouse.read(row["table_name"]).dtypes, 1)]
    return warehouse.spark.createDataFrame(
        found, "table_name string, position bigint, column_name string, column_type string")


def ensure_table_job(spark: SparkSession, root: str) -> DataFrame:
    """Create the declared DV tables in an empty warehouse; a second time nothing changes."""
    warehouse, targets = Warehouse(spark), read_table(spark, root, "target_columns")
    ensure_declared_tables(warehouse, targets)
    return ensure_declared_tables(warehouse, targets)


def load_delivery_facts(warehouse: Warehouse, log: DataFrame,
                        days: list[dt.date] | None = None) -> LoadRecord:
    """Write deduplicated delivery facts partitioned by event day.

    With ``days`` only those days are recomputed and only their partitions
    are replaced; every other day stays as it was.
    """
    if days is None:
        return warehouse.write_table(facts_ops.delivery_facts(log), FACT_TABLE, "overwrite",
                                     partition_by=("event_date",))
    # Copies of an event share its time, so other days go before deduplication.
    wanted = F.lit(False)
    for day in days:
        wanted = wanted | facts_ops.ts_on_days("ts", day, day)
    rows = facts_ops.delivery_facts(log.filter(wanted))
    return warehouse.overwrite_partitions(rows, FACT_TABLE, ("event_date",))


def delivery_facts_load_job(spark: SparkSession, root: str) -> DataFrame:
    warehouse = Warehouse(spark)
    load_delivery_facts(warehouse, read_table(spark, root, "delivery_log"))
    return warehouse.read(FACT_TABLE).select(*FACT_COLUMNS)


def replace_checkpoints_job(spark: SparkSession, root: str,
                            as_of: dt.date = DEFAULT_RUN_DAY,
                            script: str = "ads_unloading") -> DataFrame:
    """Replace the script's ledger rows with its unfinished extracts."""
    warehouse = Warehouse(spark)
    ledger = read_table(spark, root, "load_ledger")
    accounts = ads.active_accounts(read_table(spark, root, "ads_accounts"))
    extracts = ads.expand_extracts(read_table(spark, root, "ads_accounts"), as_of)
    progress = ads.resume_extracts(extracts, ledger, script).withColumn(
        "token", F.coalesce(F.col("token"), F.lit("CODE")))
    publish_ledger(warehouse, replace_checkpoints(ledger, progress, accounts, script,
                                                  ads.ADS_DATASET))
    return warehouse.read("load_ledger").select(*LEDGER_COLUMNS)


DAILY_METRICS = ("impressions", "clicks", "cost_micros")
DAILY_TABLE = "ad_group_daily"


def daily_rollup(log: DataFrame, as_of: dt.date, days: int = 90) -> DataFrame:
    """The daily ad-group rollup's delivery counts, in table layout."""
    return rollups.ad_group_daily(log, as_of, days).select(
        "account_id", "campaign_id", "ad_group_id", *DAILY_METRICS, "date")


def reload_trailing_days(warehouse: Warehouse, log: DataFrame, as_of: dt.date,
                         reload_days: int = 7, table: str = DAILY_TABLE) -> LoadRecord:
    """Recompute the last ``reload_days`` days from all events and replace
    exactly those date partitions of the daily table."""
    first, last = facts_ops.lookback_bounds(as_of, reload_days)
    fresh = daily_rollup(log, as_of, reload_days).filter(
        F.col("date").between(F.lit(first), F.lit(last)))
    return warehouse.overwrite_partitions(fresh, table, ("date",))


def read_daily(warehouse: Warehouse, table: str = DAILY_TABLE) -> DataFrame:
    return warehouse.read(table).select(
        "account_id", "campaign_id", "ad_group_id", "date", *DAILY_METRICS)


# ---------------------------------------------------------------------------
# SQL twins (DuckDB).

DELIVERY_FACTS_SQL = """
SELECT DISTINCT ON (event_id) event_id, CAST(ts AS DATE) AS event_date, ts, platform,
  account_id, campaign_id, ad_group_id, ad_id, user_id, event_type, gender,
  age_range, device, keyword, cost_micros, conversion_value
FROM delivery_log
"""

WRITE_TABLE_SQL = f"""
WITH a AS ({ads_sql.ACTIVE_ACCOUNTS_SQL})
SELECT * FROM a UNION ALL SELECT * FROM a
"""

REPLACE_CHECKPOINTS_SQL = f"""
WITH progress AS ({ads_sql.RESUME_EXTRACTS_SQL}),
accounts AS ({ads_sql.ACTIVE_ACCOUNTS_SQL})
SELECT script, dataset, "table", token, client_name, client_id
FROM load_ledger WHERE script IS DISTINCT FROM 'ads_unloading'
UNION ALL
SELECT 'ads_unloading', 'Google_Ads', p.table_name, coalesce(p.token, 'CODE'),
  a.client_name, p.client_id
FROM progress p LEFT JOIN accounts a USING (client_id)
WHERE coalesce(p.token, 'CODE') <> ''
"""
