"""Resumable Ads load: the three tables in bounded rounds with a token ledger.

An extract is one active account and one live report.  A run works in rounds:
each round takes at most ``round_size`` unfinished extracts, loads their next
``pages_per_round`` landed pages and writes the rows as the round's own
partition of each table.  Rounds of different extracts, up to ``extracts_at_once``,
are loaded side by side, so that the number of Spark jobs does not follow the
number of accounts.  Only when their rows are written are the script's ledger
rows replaced with the next page token of every unfinished extract (``CODE``
when not started).  A run may stop at any point; the next run resumes from the
ledger.  Rounds lie in a folder named after the state of the ledger from which
they start: rounds replayed after a stop replace that folder, and no other.
A fresh start (no ledger rows for the script) begins with empty tables.

A fresh start also copies the landed pages of all extracts in the order in which
rounds take them, so a round reads its own part instead of all pages.  Pages that
land later belong to the next load.

Only the range of accounts of each table that the rounds take reaches the driver;
ledger, pages and rows stay in Spark.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtide.operators import ads
from adtide.plans.common import DEFAULT_RUN_DAY
from adtide.sinks.ledger import LEDGER_COLUMNS, NOT_STARTED
from adtide.sinks.tables import Warehouse
from adtide.sources.tables import read_table

SCRIPT = "ads_unloading"
STATE_COLUMN = "ledger_state"
ROUND_COLUMN = "round_no"
STARTED = "resumable_started"  # exists once a fresh start is complete; names the folder of its pages


class ResumableAdsLoad:
    """One resumable Ads load over a landed folder and a warehouse."""

    def __init__(self, spark: SparkSession, root: str, warehouse: Warehouse,
                 as_of: dt.date = DEFAULT_RUN_DAY, script: str = SCRIPT,
                 round_size: int = 30, pages_per_round: int = 2, extracts_at_once: int = 7680):
        self.spark, self.warehouse, self.as_of = spark, warehouse, as_of
        self.script, self.round_size, self.pages_per_round = script, round_size, pages_per_round
        self.rounds_at_once = max(1, extracts_at_once // round_size)
        self.results = read_table(spark, root, "ads_results")
        self.accounts = read_table(spark, root, "ads_accounts")
        self.landed_ledger = read_table(spark, root, "load_ledger")
        self.specs = {spec.table: spec for spec in ads.LIVE_REPORTS}

    # -- state ------------------------------------------------------------------
    def _table_path(self, table: str) -> str:
        return f"{self.warehouse.location}/resumable/{table}"

    def ledger(self) -> DataFrame:
        if not self.warehouse.exists("load_ledger"):
            self.warehouse.write_table(self.landed_ledger.select(*LEDGER_COLUMNS),
                                       "load_ledger", "overwrite")
        return self.warehouse.read("load_ledger")

    def _arrange_pages(self) -> str:
        """Copy the landed pages of live reports and active accounts, in order of report and account."""
        path = f"{self.warehouse.location}/resumable/_pages-{uuid.uuid4().hex[:12]}"
        live = ads.for_active_accounts(self.results.filter(F.col("report").isin(*self.specs)), self.accounts)
        live.orderBy("report", "customer_id").write.parquet(path)
        return path

    def _landed(self) -> DataFrame:
        path = self.warehouse.read(STARTED).first()["pages"]
        return self.spark.read.schema(self.results.schema).parquet(path)

    def _fresh_start(self) -> None:
        """One not-started ledger row per extract; other scripts' rows kept.

        This warehouse holds none of an earlier run's pages, so earlier
        tokens of the script cannot be resumed here without losing rows.
        """
        extracts = ads.expand_extracts(self.accounts, self.as_of)
        names = ads.active_accounts(self.accounts).select("client_id", "client_name")
        rows = extracts.join(names, "client_id").select(
            F.lit(self.script).alias("script"), F.col("dataset"),
            F.col("table_name").alias("table"), F.lit(NOT_STARTED).alias("token"),
            "client_name", "client_id")
        others = self.ledger().filter(~F.col("script").eqNullSafe(F.lit(self.script)))
        staged = self.warehouse.stage(others.unionByName(rows), "ledger")
        self.warehouse.write_table(staged, "load_ledger", "overwrite")
        self.warehouse.write_table(self.spark.createDataFrame([(self._arrange_pages(),)], "pages string"),
                                   STARTED, "overwrite")

    # -- rounds -------------------------------------------------------------------
    def run_rounds(self, most: int) -> int:
        """Load up to ``most`` rounds side by side; return how many there were."""
        ledger = self.ledger()
        mine = ledger.filter((F.col("script") == self.script)
                             & F.col("token").isNotNull() & (F.col("token") != ""))
        # At most ``most * round_size`` extracts are numbered, not the whole ledger.
        first = mine.groupBy(F.col("table").alias("report"), F.col("client_id").alias("customer_id")).agg(
            F.min("token").alias("token")).orderBy("report", "customer_id").limit(most * self.round_size)
        position = F.row_number().over(Window.orderBy("report", "customer_id")) - 1
        chosen = self.warehouse.stage(first.withColumn(
            ROUND_COLUMN, F.floor(position / self.round_size).cast("int")), "round_extracts")
        ranges = {r["report"]: r for r in chosen.groupBy("report").agg(
            F.min("customer_id").alias("low"), F.max("customer_id").alias("high"),
            F.max(ROUND_COLUMN).alias("last")).collect()}
        if not ranges:
            return 0
        state = mine.agg(F.sum(F.xxhash64("client_id", "table", "token")
                               .cast("decimal(38,0)"))).first()[0]
        landed = self._landed()
        within = F.lit(False)
        for r in ranges.values():
            within |= (F.col("report") == r["report"]) & F.col("customer_id").between(r["low"], r["high"])
        pages = landed.filter(within).groupBy("report", "customer_id", "page_no").agg(
            F.min("page_token").alias("page_token")).join(chosen, ["report", "customer_id"])
        # The first page to load: page 0 of an extract not started, else that of its token.
        start = F.when(F.col("token") == NOT_STARTED, F.lit(0)).otherwise(
            F.min(F.when(F.col("page_token") == F.col("token"), F.col("page_no"))).over(
                Window.partitionBy("report", "customer_id")))
        pages = self.warehouse.stage(pages.withColumn("start", start).filter(
            F.col("page_no") >= F.col("start")), "round_pages")
        in_round = F.col("page_no") < F.col("start") + self.pages_per_round
        window = pages.filter(in_round)

        def write(table: str) -> None:
            # Every table is written, if only with no rows: rounds stopped earlier may have left some.
            wanted = window.filter(F.col("report") == table).select("customer_id", "page_no", ROUND_COLUMN)
            rows = landed.filter((F.col("report") == table) & within).join(wanted, ["customer_id", "page_no"])
            typed = ads.load_report(rows, self.accounts, self.specs[table], self.as_of, kept=(ROUND_COLUMN,))
            typed.hint("rebalance", ROUND_COLUMN).write.mode("overwrite").partitionBy(ROUND_COLUMN).parquet(
                f"{self._table_path(table)}/{STATE_COLUMN}=state{state}")

        with ThreadPoolExecutor(max_workers=len(self.specs)) as pool:
            list(pool.map(write, self.specs))
        # The next page is the first landed page after this round's range, so
        # a gap in the page numbers never ends an extract early.
        next_pages = pages.filter(~in_round).groupBy("report", "customer_id").agg(
            F.min(F.struct("page_no", "page_token")).alias("_next")).select(
            F.col("report").alias("table"), F.col("customer_id").alias("client_id"),
            F.col("_next.page_token").alias("next_token"))
        progress = mine.join(chosen.select(F.col("report").alias("table"), F.col("customer_id").alias("client_id")),
                             ["client_id", "table"], "left_anti")
        advanced = mine.join(next_pages, ["client_id", "table"]).withColumn("token", F.col("next_token"))
        others = ledger.filter(~F.col("script").eqNullSafe(F.lit(self.script)))
        new = others.unionByName(progress.select(*LEDGER_COLUMNS)) \
            .unionByName(advanced.select(*LEDGER_COLUMNS))
        self.warehouse.write_table(new, "load_ledger", "overwrite")
        return max(r["last"] for r in ranges.values()) + 1

    def run(self, max_rounds: int | None = None) -> bool:
        """Run rounds until done or ``max_rounds`` ran; True when done."""
        if not self.warehouse.exists(STARTED):
            self._fresh_start()
        rounds = 0
        while max_rounds is None or rounds < max_rounds:
            most = self.rounds_at_once if max_rounds is None else min(self.rounds_at_once, max_rounds - rounds)
            ran = self.run_rounds(most)
            if not ran:
                return True
            rounds += ran
        return self.ledger().filter(F.col("script") == self.script).isEmpty()

    # -- result ---------------------------------------------------------------------
    def loaded(self) -> DataFrame:
        parts = []
        for table in self.specs:
            try:
                rows = self.spark.read.parquet(self._table_path(table))
            except AnalysisException:
                continue
            parts.append(rows.select(F.lit(table).alias("table_name"), "client_id",
                                     "ad_group_id", "date", "impressions"))
        out = self.spark.createDataFrame(
            [], "table_name string, client_id string, ad_group_id string, date date, "
                "impressions bigint")
        for p in parts:
            out = out.unionByName(p)
        return out
