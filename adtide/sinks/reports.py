"""Writing parsed report records into their registered tables.

Report records arrive as ``(table_name, source id, record_no, fields)``
rows.  Where a table's columns are declared, its rows take the declared names and types by
position, and a cell that its column can't hold is NULL.  Other tables' columns are named by
registry position (lower case, spaces removed) and typed with the narrowest type every stored cell fits:
integer, decimal, date or text.  A type fits only if it keeps what the cell says:
leading zeros, very long numbers and impossible dates stay text.  Fields beyond
the registered columns are stored as ``column_<position>``.  The records are staged once under the work
folder, partitioned by table, and every table is then written exactly once
from its own partition.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtide.functions.parsing import cast_text, report_date
from adtide.operators.mail import registry_columns
from adtide.sinks.tables import LoadRecord, Warehouse

#: Hidden column of appended rows: the streaming batch that wrote them.
BATCH_COLUMN = "__batch"
# Type tests, narrowest first, and the Spark type a column of such cells gets.
CELL_TYPES = (
    ("bigint", r"^[+-]?(0|[1-9][0-9]{0,17})\z"),
    ("double", r"^[+-]?((0|[1-9][0-9]{0,14})(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]{1,2})?\z"),
    ("date", r"^[0-9]{4}[-/][0-9]{2}[-/][0-9]{2}\z"),
)


#: Declared column types and the Spark types of their cells; any other type is text.
DECLARED_TYPES = {"STRING": "string", "INTEGER": "bigint", "FLOAT": "double", "DATE": "date",
                  "DATETIME": "timestamp_ntz"}


def declared_cell(value: Column, spark_type: str) -> Column:
    """A report cell as its declared column holds it; NULL if it can't."""
    if spark_type in ("date", "timestamp_ntz"):
        return report_date(value).cast(spark_type)
    return cast_text(value, spark_type)


def is_misfit(value: Column, spark_type: Column) -> Column:
    """Whether a filled cell does not fit a column of the named type (no column: NULL)."""
    wrong = F.when(spark_type.isNull(), True)
    for kind in ("bigint", "double", "date", "timestamp_ntz"):
        wrong = wrong.when(spark_type == kind, declared_cell(value, kind).isNull())
    return value.isNotNull() & wrong.otherwise(False)


def declared_tables(targets: DataFrame) -> DataFrame:
    """One row per declared table with its columns in order: ``columns`` of name and Spark type."""
    kind = F.coalesce(*[F.when(F.col("column_type") == k, v) for k, v in DECLARED_TYPES.items()], F.lit("string"))
    column = F.struct("position", F.col("column_name").alias("name"), kind.alias("type"))
    return targets.groupBy("table_name").agg(F.sort_array(F.collect_set(column)).alias("columns"))


def infer_cell_types(rows: DataFrame) -> DataFrame:
    """Per table and position, which type tests every non-NULL cell passes,
    and how many non-NULL cells there are (no cell: the column is text)."""
    cells = rows.select("table_name", F.posexplode_outer("fields").alias("position", "v"))
    v = F.col("v")
    aggs = [F.bool_and(v.isNull() | (v.rlike(p) & typed_cell(v, t).isNotNull())).alias(t)
            for t, p in CELL_TYPES]
    return cells.groupBy("table_name", "position").agg(
        *aggs, F.count(v).alias("filled"))


def typed_cell(value: Column, spark_type: str) -> Column:
    if spark_type == "date":
        return F.coalesce(F.try_to_date(value, "yyyy-MM-dd"),
                          F.try_to_date(value, "yyyy/MM/dd"))
    if spark_type == "string":
        return value
    return value.try_cast(spark_type)


def unique_names(names: list[str]) -> list[str]:
    """Column names made unique: a repeated name gets ``_2``, ``_3``, ..."""
    seen: dict[str, int] = {}
    out = []
    for name in names:
        seen[name] = seen.get(name, 0) + 1
        out.append(name if seen[name] == 1 else f"{name}_{seen[name]}")
    return out


def registry_names(routes: DataFrame) -> dict[str, list[str]]:
    """Column names of every registered table (a small registry summary)."""
    names: dict[str, list[tuple[int, str]]] = {}
    for r in registry_columns(routes).collect():
        names.setdefault(r["table_name"], []).append((r["position"], r["column_name"]))
    return {t: unique_names([n for _, n in sorted(v)]) for t, v in names.items()}


def write_report_tables(warehouse: Warehouse, records: DataFrame,
                        columns: dict[str, list[str]],
                        policy: Callable[[str], str],
                        source_column: str,
                        parallel_writes: int = 8,
                        declared: dict[str, list[tuple[str, str]]] | None = None,
                        batch: int | None = None) -> list[LoadRecord]:
    """Write each table's records once: ``policy(table)`` is ``append`` or
    ``refresh``.  ``declared`` has the columns (name, Spark type) of tables, by lower-case name.
    With a ``batch`` number, appended rows replace those of an earlier try of the same batch.  Only the per-column type summary and the list of tables
    reach the driver."""
    rows = warehouse.stage(records, "report_records", partition_by=("table_name",))
    types: dict[tuple[str, int], str] = {}
    targets_seen = set()
    for r in infer_cell_types(rows).collect():
        targets_seen.add(r["table_name"])
        kind = next((t for t, _ in CELL_TYPES if r[t]), "string") if r["filled"] else "string"
        types[(r["table_name"], r["position"])] = kind
    targets = sorted(targets_seen)

    def write(table: str) -> LoadRecord:
        fixed = (declared or {}).get(table.lower(), [])
        names = [name for name, _ in fixed] or columns.get(table, [])
        width = max([p + 1 for t, p in types if t == table and p is not None], default=0)
        names = unique_names([*names, *[f"column_{i + 1}" for i in range(len(names), width)]])
        part = rows.filter(F.col("table_name") == table)
        cells = [F.get(F.col("fields"), i) for i in range(len(names))]
        select = [declared_cell(cell, fixed[i][1]).alias(name) if i < len(fixed)
                  else typed_cell(cell, types.get((table, i), "string")).alias(name)
                  for i, (name, cell) in enumerate(zip(names, cells))]
        frame = part.select(*select, source_column)
        if policy(table) == "append" and batch is not None:
            return warehouse.overwrite_partitions(
                frame.withColumn(BATCH_COLUMN, F.lit(batch)), table, (BATCH_COLUMN,))
        if policy(table) == "append":
            return warehouse.write_table(frame, table, "append")
        return warehouse.refresh_table(table, frame)

    # The table writes are independent jobs; submitting them together lets
    # the scheduler run them side by side instead of one after another.
    with ThreadPoolExecutor(max_workers=max(1, min(len(targets), parallel_writes))) as pool:
        return list(pool.map(write, targets))


CELL_SCHEMA = ("table_name string, {source} string, column_name string, "
               "column_type string, value string")


def table_cells(warehouse: Warehouse, loads: list[LoadRecord], source_column: str,
                source_alias: str) -> DataFrame:
    """Every loaded table as a reader sees it, one row per cell: the cell as
    text next to its column's stored type."""
    parts = []
    for load in loads:
        table = warehouse.read(load.table)
        kinds = dict(table.dtypes)
        cols = [c for c in table.columns if c != source_column]
        cells = F.array(*[F.struct(F.lit(c).alias("column_name"),
                                   F.lit(kinds[c]).alias("column_type"),
                                   F.col(f"`{c}`").cast("string").alias("value"))
                          for c in cols])
        parts.append(table.select(
            F.lit(load.table).alias("table_name"),
            F.col(source_column).cast("string").alias(source_alias), F.inline(cells)))
    if not parts:
        return warehouse.spark.createDataFrame(
            [], CELL_SCHEMA.format(source=source_alias))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
