"""DV loads into declared tables, against a version with Python's CSV module."""

from __future__ import annotations

import csv
import datetime as dt
import io
import re

import pytest

from adtide.operators.framing import NO_DATA_MARKER
from adtide.plans import dv
from adtide.sinks.tables import Warehouse

KINDS = {"INTEGER": "bigint", "FLOAT": "double", "DATE": "date", "DATETIME": "timestamp_ntz"}


def fits(cell, kind):
    if kind == "INTEGER":
        return bool(re.fullmatch(r"[+-]?[0-9]+", cell)) and abs(int(cell)) < 2 ** 63
    if kind == "FLOAT":
        return bool(re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", cell))
    if kind in ("DATE", "DATETIME"):
        try:
            return bool(re.fullmatch(r"\d{4}([-/])\d\d\1\d\d", cell)) and bool(
                dt.date(*map(int, re.split("[-/]", cell))))
        except ValueError:
            return False
    return True


def table_rows(text):
    """Records of the table in a report: up to the totals line, else the first blank line."""
    lines = [line.removesuffix("\r") for line in text.split("\n")]
    ends = [i for i, line in enumerate(lines) if line.startswith(",")]
    ends = ends or [i for i, line in enumerate(lines) if not line.strip()] or [len(lines)]
    return [r for r in csv.reader(io.StringIO("\n".join(lines[:ends[0]]))) if any(c.strip() for c in r)]


def expected_audit(spark, root):
    def rows(name):
        return spark.read.parquet(f"{root}/{name}.parquet").collect()
    declared, registered = {}, {}
    for position, table, kind in sorted({(r.position, r.table_name, r.column_type) for r in rows("target_columns")}):
        declared.setdefault(table.lower(), []).append(kind)
    for r in rows("report_routes"):
        if r.route_group in ("dv", "dv_append"):
            name = r.table_name.replace("!_", "")
            registered[name.lower()] = name
    audit = {}
    for doc in rows("report_files"):
        name = doc.query_title.strip().lower()
        table = registered.get(name) if name in declared else None
        records = table_rows(doc.text)
        reason = ("no_data" if NO_DATA_MARKER in doc.text else "unregistered" if table is None
                  else "empty" if len(records) < 2
                  else "column_count" if len(records[0]) != len(declared[name]) else None)
        wrong = sum(cell not in ("", "-") and (i >= len(declared[name]) or not fits(cell, declared[name][i]))
                    for record in records[1:] for i, cell in enumerate(record)) if reason is None else 0
        audit[doc.doc_id] = (table, reason, len(records) - 1 if reason is None else 0, wrong)
    return audit


@pytest.mark.parametrize("folder", ["odd", "medium"])
def test_audit_of_declared_tables(spark, folder, request):
    root = request.getfixturevalue(folder)
    found = {r.doc_id: tuple(r)[1:] for r in dv.dv_target_audit_job(spark, root).collect()}
    assert found == expected_audit(spark, root)


def test_each_reason_and_misfit(spark):
    # Made-up reports, registry and declaration.
    texts = {1: "Date,Cost\n2026/01/02,1.5\n2026-02-30,2\n-,x\n2026-01-03,,late\n,,\n\nend",
             2: "Date\n2026-01-02\n,\n", 3: "Date,Cost\n,,\n", 4: NO_DATA_MARKER, 5: "a,b\n1,2\n"}
    docs = spark.createDataFrame([(i, " T " if i < 5 else "other", t) for i, t in texts.items()],
                                 "doc_id long, query_title string, text string")
    routes = spark.createDataFrame([("1", "dv", 1, "!_t", "Date, Cost"), ("2", "dv", 1, "other", "A, B")],
                                   "report_id string, route_group string, priority int, table_name string, "
                                   "column_names string")
    targets = spark.createDataFrame([("T", 1, "day", "DATETIME"), ("T", 3, "cost", "INTEGER")],
                                    "table_name string, position long, column_name string, column_type string")
    audit = dv.target_audit(dv.dv_documents(docs, routes, targets))
    assert {r.doc_id: tuple(r)[1:] for r in audit.collect()} == {
        1: ("t", None, 4, 4), 2: ("t", "column_count", 0, 0), 3: ("t", "empty", 0, 0), 4: ("t", "no_data", 0, 0),
        5: (None, "unregistered", 0, 0)}


def test_loaded_tables_have_declared_names_and_types(spark, odd):
    warehouse = Warehouse(spark)
    _, loads, _ = dv.run_dv_job(spark, odd, warehouse, check_width=True)
    declared = {}
    for r in spark.read.parquet(f"{odd}/target_columns.parquet").orderBy("position").collect():
        columns = declared.setdefault(r.table_name.lower(), [])
        if r.column_name not in [c for c, _ in columns]:
            columns.append((r.column_name, KINDS.get(r.column_type, "string")))
    assert loads
    for load in loads:
        assert warehouse.read(load.table).dtypes[:-1] == declared[load.table.lower()]


def test_a_day_counts_from_its_latest_fetch(spark):
    # Made-up reports: the second fetch repeats a day and lacks the advertiser's column.
    head = "Impressions,Date,Advertiser,Revenue (Adv Currency)"
    texts = [(1, "north", 1, f"{head}\n5,2026/01/02,A,1.5\n2,2026-01-02,A,1e3\nx,2026/01/03,-,-\n7,soon,A,1"),
             (2, "north", 2, "Date,Clicks\n2026-01-02,3\n2026-01-02,-"), (3, "south", 1, f"{head}\n9,2026/01/02,A,")]
    docs = spark.createDataFrame([(i, a, "t", dt.datetime(2026, 2, f), t) for i, a, f, t in texts],
                                 "doc_id long, account string, query_title string, fetched_at timestamp_ntz, text string")
    routes = spark.createDataFrame([("1", "dv", 1, "!_t", "Date")], "report_id string, route_group string, "
                                   "priority int, table_name string, column_names string")
    rows = dv.delivery_daily(dv.dv_documents(docs, routes)).collect()
    assert {(r.account, r.date.day, *tuple(r)[3:]) for r in rows} == {
        ("north", 2, None, None, 3, None), ("north", 3, None, None, None, None), ("south", 2, "A", 9, None, None)}
