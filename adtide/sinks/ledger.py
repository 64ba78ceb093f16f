"""The saved-token ledger of resumable Ads loads.

The ledger keeps, per script, the page token each unfinished extract must
resume from (``CODE`` for one that never started).  A script's rows are
replaced as a whole and only after the loads they describe were written;
other scripts' rows are never touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtide.sinks.tables import LoadRecord, Warehouse

LEDGER_COLUMNS = ("script", "dataset", "table", "token", "client_name", "client_id")
NOT_STARTED = "CODE"


def progress_rows(progress: DataFrame, accounts: DataFrame, script: str,
                  dataset: str) -> DataFrame:
    """Ledger rows for unfinished extracts: ``(client_id, table_name, token)``
    rows with a non-empty token, named from the active accounts."""
    names = accounts.select("client_id", "client_name")
    pending = progress.filter(F.col("token").isNotNull() & (F.col("token") != ""))
    joined = pending.join(names, "client_id", "left")
    return joined.select(
        F.lit(script).alias("script"), F.lit(dataset).alias("dataset"),
        F.col("table_name").alias("table"), "token", "client_name", "client_id")


def replace_checkpoints(ledger: DataFrame, progress: DataFrame, accounts: DataFrame,
                        script: str, dataset: str) -> DataFrame:
    """The new ledger: other scripts' rows plus this script's unfinished work."""
    others = ledger.filter(~F.col("script").eqNullSafe(F.lit(script))) \
        .select(*LEDGER_COLUMNS)
    return others.unionByName(progress_rows(progress, accounts, script, dataset))


def publish_ledger(warehouse: Warehouse, ledger: DataFrame,
                   table: str = "load_ledger") -> LoadRecord:
    """Publish a new ledger version; an empty script section is a valid state,
    so this is a plain staged overwrite."""
    return warehouse.write_table(ledger, table, "overwrite")
