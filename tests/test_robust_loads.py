"""Loads of long, malformed and changing input.  All rows are made up for the tests."""

from __future__ import annotations

import base64
import io
import zipfile

import pytest
from pyspark.sql import functions as F

from adtide.functions.csvtext import csv_fields, csv_records
from adtide.operators.ads import load_report, page_completeness
from adtide.operators.attachments import _open_first_member
from adtide.operators.social import upsert_non_null
from adtide.plans import dv
from adtide.plans.ads_resume import ResumableAdsLoad
from adtide.sinks.reports import infer_cell_types
from adtide.sinks.tables import Warehouse


def test_csv_of_any_length_is_parsed(spark):
    long_field = "x" * 1_000_000
    texts = [f'a,"{long_field}"\nb,c', "a," + '"' + '""' * 100_000 + '"', "y" * 50_000 + ",1",
             'a,"stray\n' + "short line\n" * 3_000]
    rows = (spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
            .select("i", F.posexplode(csv_records("text")).alias("n", "record"))
            .select("i", "n", csv_fields(F.col("record")).alias("fields")).orderBy("i", "n").collect())
    assert [(r.i, r.n, len(r.fields)) for r in rows[:4]] == [(0, 0, 2), (0, 1, 2), (1, 0, 2), (2, 0, 2)]
    assert rows[0].fields[1] == long_field
    assert rows[2].fields[1] == '"' * 100_000
    assert len([r for r in rows if r.i == 3]) == 1


def test_corrupt_archive_is_unreadable_and_raises_nothing():
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr("report.csv", "a,b\n" * 500)
    broken = bytearray(packed.getvalue())
    broken[45:60] = b"\xff" * 15
    data = base64.urlsafe_b64encode(bytes(broken)).decode()
    assert _open_first_member(data) == (None, None, None)


def test_value_in_another_column_is_no_repeat(spark):
    rows = spark.createDataFrame(
        [("r", "1", 0, 3, None), ("r", "1", 0, None, 3), ("r", "1", 0, None, 3)],
        "report string, customer_id string, page_no int, clicks int, conversions int")
    assert page_completeness(rows).first()["repeated_rows"] == 1


def test_repeated_stored_key_is_merged_once(spark):
    kind = "k int, a string, b string"
    old = spark.createDataFrame([(1, "x", None), (1, "x", "y"), (2, "z", None)], kind)
    new = spark.createDataFrame([(1, None, "n")], kind)
    merged = {tuple(r) for r in upsert_non_null(old, new, ("k",)).collect()}
    assert merged == {(1, "x", "n"), (2, "z", None)}


def test_append_of_another_type_keeps_all_values(spark):
    warehouse = Warehouse(spark)
    warehouse.write_table(spark.createDataFrame([(7,)], "v long"), "history", "append")
    load = warehouse.write_table(spark.createDataFrame([("n/a", 1)], "v string, w int"), "history", "append")
    assert load.rows == 1
    assert {tuple(r) for r in warehouse.read("history").select("v", "w").collect()} == {("7", None), ("n/a", 1)}


def test_cells_that_a_type_would_change_stay_text(spark):
    rows = spark.createDataFrame(
        [("t", ["12345678901234567890", "00123", "2026-02-30", "5", "1.5", "2026-02-28"])],
        "table_name string, fields array<string>")
    kinds = {r["position"]: next((t for t in ("bigint", "double", "date") if r[t]), "string")
             for r in infer_cell_types(rows).collect()}
    assert [kinds[i] for i in range(6)] == ["string", "string", "string", "bigint", "double", "date"]


def test_load_stopped_before_its_ledger_is_saved_loses_and_repeats_nothing(spark, small):
    whole = ResumableAdsLoad(spark, small, Warehouse(spark), round_size=10 ** 6, pages_per_round=10 ** 6)
    assert not whole.run(max_rounds=0) and whole.run()
    warehouse = Warehouse(spark)
    stopped = ResumableAdsLoad(spark, small, warehouse, round_size=20, pages_per_round=10 ** 6)
    stopped.run(max_rounds=0)

    def stop(*_):
        raise InterruptedError

    warehouse.write_table = stop
    with pytest.raises(InterruptedError):
        stopped.run()
    del warehouse.write_table
    resumed = ResumableAdsLoad(spark, small, warehouse, round_size=10 ** 6, pages_per_round=10 ** 6)
    assert resumed.run()
    expected, found = whole.loaded(), resumed.loaded()
    assert expected.count() == found.count() > 0
    assert expected.exceptAll(found).count() == 0


def test_rounds_of_different_accounts_are_loaded_side_by_side(spark, small):
    warehouse = Warehouse(spark)
    load = ResumableAdsLoad(spark, small, warehouse, round_size=3, pages_per_round=10 ** 6)
    load.run(max_rounds=0)
    extracts = load.ledger().filter("script = 'ads_unloading'").count()
    written, write = [], warehouse.write_table
    warehouse.write_table = lambda df, table, *args: written.append(table) or write(df, table, *args)
    assert load.run()
    assert extracts > 3 and written == ["load_ledger"]
    for table, spec in load.specs.items():
        found = spark.read.parquet(load._table_path(table))
        assert found.count() == load_report(load.results, load.accounts, spec, load.as_of).count() > 0
        sizes = found.groupBy("round_no").agg(F.countDistinct("client_id").alias("accounts")).collect()
        assert len(sizes) > 1 and all(r.accounts <= 3 for r in sizes)


def test_skipped_dv_documents_are_kept_with_their_reason(spark, odd):
    documents, _, warehouse = dv.run_dv_job(spark, odd)
    skipped = warehouse.read("dv_skipped_documents")
    assert skipped.count() + dv.loaded_documents(documents).count() == documents.count()
    assert skipped.count() > 0 and skipped.filter("skip_reason IS NULL").count() == 0
