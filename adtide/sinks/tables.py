"""Warehouse tables: a catalog view over the current version of each table.

Rows lie in Parquet folders that catalog tables describe, one for each *version* of a table.
Readers use a view of the table's own name.  Overwrites and refreshes write a new version and
then replace the view, one catalog step: readers see the old rows or the new ones, also when
columns change, and a failure at any point leaves the old ones.  Appends add files to the
current version; columns that appear later are added to its description, and old rows read as
NULL there.  Columns whose name begins with two underscores are kept but not shown by the view.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtide.session import scratch_path


@dataclass(frozen=True)
class LoadRecord:
    """What one write did: the audit line of a load."""

    table: str
    mode: str
    rows: int
    columns: int


def union_batches(*batches: DataFrame) -> DataFrame:
    """Bag union by column name; a column missing from a batch is NULL there."""
    return reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), batches)


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _misfits(rows: DataFrame, wanted: dict[str, str]) -> set[str]:
    """Columns with a value that changes when it is cast to the wanted type."""
    kinds = dict(rows.dtypes)
    differ = [c for c, kind in wanted.items() if c in kinds and kind not in (kinds[c], "string")]
    if not differ:
        return set()
    tests = []
    for c in differ:
        value = F.col(_quoted(c))
        back = value.try_cast(wanted[c]).try_cast(kinds[c])
        tests.append(F.bool_or(value.isNotNull() & ~value.eqNullSafe(back)).alias(c))
    found = rows.agg(*tests).first()
    return {c for c, misfit in zip(differ, found) if misfit}


def _cast_to(rows: DataFrame, wanted: dict[str, str]) -> DataFrame:
    """Rows with columns of the wanted types (a value that has no such form is NULL)."""
    return rows.select(*[F.col(_quoted(c)).try_cast(wanted[c]).alias(c) if wanted.get(c, kind) != kind
                         else F.col(_quoted(c)) for c, kind in rows.dtypes])


class Warehouse:
    """A catalog database whose tables live under one shared folder.

    ``location`` should be a shared file system path on a cluster; without
    one, a fresh folder under the session's work folder is used.  The session
    settings ``spark.adtide.database`` and ``spark.adtide.location`` name both for
    every job that is not given a warehouse.
    """

    def __init__(self, spark: SparkSession, database: str | None = None,
                 location: str | None = None):
        self.spark = spark
        database = database or spark.conf.get("spark.adtide.database", None)
        location = location or spark.conf.get("spark.adtide.location", None)
        self.database = database or f"adtide_{uuid.uuid4().hex[:10]}"
        self.location = (location or scratch_path(spark, self.database)).rstrip("/")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` "
                  f"LOCATION '{self.location}/_db'")

    # -- names and state -------------------------------------------------
    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{table}")

    def read(self, table: str, drop: tuple[str, ...] = ()) -> DataFrame:
        """Read a table back, optionally without some columns."""
        return self.spark.table(self.name(table)).drop(*drop)

    def _version(self, table: str) -> tuple[str, str]:
        """The catalog table behind the view, and its folder."""
        kept = dict(tuple(r) for r in self.spark.sql(f"SHOW TBLPROPERTIES {self.name(table)}").collect())
        return kept["adtide.version"], kept["adtide.path"]

    def stored(self, table: str) -> DataFrame:
        """All columns of a table, those that its view hides included."""
        return self.spark.table(self.name(self._version(table)[0]))

    def _new_version(self, table: str) -> str:
        return f"{self.location}/{table}/v-{uuid.uuid4().hex[:12]}"

    def _publish(self, table: str, path: str, schema: T.StructType,
                 partition_by: tuple[str, ...] = ()) -> None:
        """Describe the rows in ``path`` and let the table's view show them.

        The version before the current one keeps its description, for readers that are
        about to use it; the one before that loses it.  No data is removed.
        """
        version = f"{table}__{uuid.uuid4().hex[:12]}"
        if partition_by:
            last = [f for c in partition_by for f in schema if f.name == c]
            fields = [f for f in schema if f.name not in partition_by] + last
            columns = ", ".join(f"{_quoted(f.name)} {f.dataType.simpleString()}" for f in fields)
            self.spark.sql(f"CREATE TABLE {self.name(version)} ({columns}) USING parquet PARTITIONED BY "
                           f"({', '.join(map(_quoted, partition_by))}) LOCATION '{path}'")
            self.spark.sql(f"ALTER TABLE {self.name(version)} RECOVER PARTITIONS")
            schema = T.StructType(fields)
        else:
            self.spark.catalog.createTable(f"{self.database}.{version}", path=path, source="parquet",
                                           schema=T.StructType([T.StructField(f.name, f.dataType) for f in schema]))
        replaced, outdated = "", ""
        if self.exists(table):
            kept = dict(tuple(r) for r in self.spark.sql(f"SHOW TBLPROPERTIES {self.name(table)}").collect())
            replaced, outdated = kept["adtide.version"], kept["adtide.replaced"]
        shown = ", ".join(_quoted(f.name) for f in schema if not f.name.startswith("__"))
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.name(table)} TBLPROPERTIES ('adtide.version' = '{version}', "
            f"'adtide.path' = '{path}', 'adtide.replaced' = '{replaced}') AS SELECT {shown} FROM {self.name(version)}")
        if outdated:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name(outdated)}")

    @staticmethod
    def _observed(df: DataFrame, partition_by: tuple[str, ...] = ()
                  ) -> tuple[DataFrame, Observation]:
        """Count rows while they are written, without a second pass.

        The rebalance hint lets adaptive execution size the output files
        evenly (and split a hot partition value across tasks) instead of
        writing one small file per shuffle partition.
        """
        obs = Observation(f"load_{uuid.uuid4().hex[:8]}")
        balanced = df.hint("rebalance", *partition_by)
        return balanced.observe(obs, F.count(F.lit(1)).alias("rows")), obs

    def ensure_table(self, table: str, schema) -> bool:
        """Create an empty table with ``schema`` unless it exists.

        Returns True when the table was created.  The table lives in this
        warehouse's own database, whatever database name a caller has in mind.
        """
        if self.exists(table):
            return False
        empty = self.spark.createDataFrame([], schema)
        self.write_table(empty, table, "overwrite")
        return True

    def record_loads(self, job: str, as_of, loads: list[LoadRecord],
                     table: str = "load_log") -> None:
        """Append one audit row per load: job, run day, table, mode, rows,
        columns.  The log is the record of what each run wrote."""
        if not loads:
            return
        entries = [F.struct(F.lit(job).alias("job"), F.lit(as_of).cast("date").alias("as_of"),
                            F.lit(r.table).alias("table_name"), F.lit(r.mode).alias("mode"),
                            F.lit(int(r.rows)).cast("bigint").alias("rows"),
                            F.lit(int(r.columns)).cast("int").alias("columns"))
                   for r in loads]
        log = self.spark.range(1).select(F.inline(F.array(*entries)))
        self.write_table(log, table, "append")

    # -- writes ----------------------------------------------------------
    def stage(self, df: DataFrame, purpose: str,
              partition_by: tuple[str, ...] = ()) -> DataFrame:
        """Write intermediate rows once under the shared folder and read them
        back: later steps reuse them without recomputing, and a lost
        executor costs a re-read instead of the whole lineage.  Rows of a
        partition are gathered first, so that not every task writes a file to each."""
        path = f"{self.location}/_staging/{purpose}-{uuid.uuid4().hex[:12]}"
        writer = (df.hint("rebalance", *partition_by) if partition_by else df).write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def write_table(self, df: DataFrame, table: str, mode: str = "append",
                    partition_by: tuple[str, ...] = ()) -> LoadRecord:
        """Append to or overwrite a table, creating it on first write.

        Appended rows take the stored types and partitioning.  Only when a value does not fit
        its stored type is the table written anew, once, with a type that fits both (text at worst).
        """
        if mode not in ("append", "overwrite"):
            raise ValueError(f"unsupported mode {mode!r}")
        if mode == "append" and self.exists(table):
            return self._add(df, table, "append")
        path = self._new_version(table)
        observed, obs = self._observed(df, partition_by)
        writer = observed.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        self._publish(table, path, df.schema, partition_by)
        return LoadRecord(table, mode, obs.get["rows"], len(df.columns))

    def _add(self, df: DataFrame, table: str, mode: str) -> LoadRecord:
        """Add rows to the current version, or replace the partitions that they fill."""
        version, path = self._version(table)
        stored = self.spark.table(self.name(version))
        partition_by = tuple(c.name for c in self.spark.catalog.listColumns(f"{self.database}.{version}")
                             if c.isPartition)
        misfits = _misfits(df, dict(stored.dtypes))
        if misfits:
            new = {c: kind for c, kind in df.dtypes if c in misfits}
            new |= dict.fromkeys(_misfits(stored, new), "string")
            self.write_table(_cast_to(stored, new), table, "overwrite", partition_by)
            return self._add(df, table, mode)
        fitting = _cast_to(df, dict(stored.dtypes))
        for c in partition_by:
            if c not in fitting.columns:
                fitting = fitting.withColumn(c, F.lit(None).cast(dict(stored.dtypes)[c]))
        observed, obs = self._observed(fitting, partition_by)
        writer = observed.write.mode(mode).option("partitionOverwriteMode", "dynamic")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        added = [f for f in fitting.schema if f.name not in stored.columns]
        if added:
            self._publish(table, path, T.StructType([*stored.schema, *added]), partition_by)
        elif partition_by:
            self.spark.sql(f"ALTER TABLE {self.name(version)} RECOVER PARTITIONS")
        self.spark.sql(f"REFRESH TABLE {self.name(self._version(table)[0])}")
        return LoadRecord(table, "append" if mode == "append" else "partitions", obs.get["rows"], len(df.columns))

    def refresh_table(self, table: str, primary: DataFrame,
                      *secondary: DataFrame) -> LoadRecord:
        """Replace a table with a primary feed plus appended secondary feeds.

        The feeds are staged in one write.  When they hold no rows at all the
        earlier contents stay: a run with nothing accepted never empties a
        table.
        """
        feed = union_batches(primary, *secondary)
        path = self._new_version(table)
        observed, obs = self._observed(feed)
        observed.write.mode("errorifexists").parquet(path)
        rows = obs.get["rows"]
        if rows == 0 and self.exists(table):
            return LoadRecord(table, "kept", 0, len(feed.columns))
        self._publish(table, path, feed.schema)
        return LoadRecord(table, "refresh", rows, len(feed.columns))

    def overwrite_partitions(self, df: DataFrame, table: str,
                             partition_by: tuple[str, ...]) -> LoadRecord:
        """Replace only the partitions present in ``df``; others stay."""
        if not self.exists(table):
            return self.write_table(df, table, "overwrite", partition_by)
        return self._add(df, table, "overwrite")
