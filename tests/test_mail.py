"""Mail decoding and the mail job, checked against plain-Python versions."""

from __future__ import annotations

import base64
import io
import re
import zipfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from adtide.operators import attachments as att
from adtide.operators import framing, mail
from adtide.plans import mail as mail_job
from adtide.plans.common import REPORT_LABELS
from test_framing import py_mail_body, py_records

ZIP_MIME = "application/zip"


def py_bytes(data: str) -> bytes | None:
    try:
        return base64.b64decode(data.replace("-", "+").replace("_", "/")
                                + "=" * (-len(data) % 4), validate=True)
    except ValueError:
        return None


def py_decode(data: str | None, mime: str | None) -> tuple[str | None, str | None]:
    if mime != "text/csv":
        return None, "unknown_mime"
    if data is None:
        return None, "no_body"
    raw = py_bytes(data)
    try:
        return raw.decode("utf-8").strip(), None
    except (AttributeError, UnicodeDecodeError):
        return None, "invalid_utf8"


def py_unzip(data: str | None) -> tuple[str | None, int | None, str | None]:
    if data is None:
        return None, None, None
    try:
        with zipfile.ZipFile(io.BytesIO(py_bytes(data))) as z:
            infos = z.infolist()
            content = z.read(infos[0])
    except Exception:
        return None, None, None
    try:
        return infos[0].filename, len(infos), content.decode("utf-8").strip()
    except UnicodeDecodeError:
        return infos[0].filename, len(infos), None


@pytest.fixture(scope="module")
def mailbox(spark, odd):
    messages = spark.read.parquet(f"{odd}/mail_messages.parquet")
    attachments = spark.read.parquet(f"{odd}/mail_attachments.parquet")
    routes = spark.read.parquet(f"{odd}/report_routes.parquet")
    bodies = {(r["message_id"], r["att_id"]): r["data"] for r in attachments.collect()}
    seconds = {}
    for m in messages.collect():
        parts = m["payload"]["parts"] or []
        if len(parts) > 1:
            seconds[m["id"]] = (parts[1]["mimeType"], parts[1]["body"]["attachmentId"])
    return messages, attachments, routes, bodies, seconds


def test_csv_bodies_decode_like_python(spark, odd, mailbox):
    _, _, _, bodies, seconds = mailbox
    got = {r["message_id"]: (r["text"], r["error"])
           for r in mail_job.decode_attachments_job(spark, odd).collect()}
    want = {mid: py_decode(bodies.get((mid, aid)), mime)
            for mid, (mime, aid) in seconds.items() if mime != ZIP_MIME}
    assert got == want


def test_zip_bodies_open_like_python(spark, odd, mailbox):
    _, _, _, bodies, seconds = mailbox
    got = {r["message_id"]: (r["member_name"], r["members"], r["text"])
           for r in mail_job.unzip_attachments_job(spark, odd).collect()}
    want = {mid: py_unzip(bodies.get((mid, aid)))
            for mid, (mime, aid) in seconds.items() if mime == ZIP_MIME}
    assert got == want


def test_invented_archives(spark):
    # Invented archives: two members, a non-UTF-8 member and a broken body.
    def pack(members):
        buf = io.BytesIO()
        with zipfile.ZipFile(buf, "w") as z:
            for name, data in members:
                z.writestr(name, data)
        return base64.urlsafe_b64encode(buf.getvalue()).decode().rstrip("=")
    rows = [("a", "x", pack([("first.csv", "A,B\n1,2\n"), ("second.csv", "C\n3\n")])),
            ("b", "x", pack([("bad.csv", b"\xff\xfe")])),
            ("c", "x", "bm90IGEgemlw")]
    attachments = spark.createDataFrame(rows, "message_id string, att_id string, data string")
    env = spark.createDataFrame([(m, "x", ZIP_MIME) for m in "abcd"],
                                "id string, att_id string, mime_type string")
    got = {r["id"]: (r["member_name"], r["members"], r["text"], r["error"])
           for r in att.unzip(env, attachments).collect()}
    assert got["a"] == ("first.csv", 2, "A,B\n1,2", None)
    assert got["b"] == ("bad.csv", 1, None, "invalid_utf8")
    assert got["c"] == (None, None, None, "bad_archive")
    assert got["d"] == (None, None, None, "no_body")


def test_invented_snippets(spark):
    # Invented snippets in both wordings, with and without the name marker.
    parts = [{"mimeType": "multipart/alternative", "headers": [], "body": {"attachmentId": None}},
             {"mimeType": "text/csv",
              "headers": [{"name": "Content-Disposition",
                           "value": 'attachment; filename="rep_20240130_175900.csv"'}],
              "body": {"attachmentId": "A1"}}]
    payload = {"headers": [{"name": "Return-Path", "value": "<a@x>"},
                           {"name": "Return-Path", "value": "<b@x>"}], "parts": parts}
    rows = [("1", "Report ID: 1001 Report Name: !_daily File Name: rep_20240130_175900.csv"),
            ("2", "Идентификатор отчета: 1002 Название отчета: !_reach "
                  "Имя файла: rep_20240130_175900.csv"),
            ("3", "Report ID: 1003 Report Name: daily File Name: rep_20240130_175900.csv"),
            ("4", "Report ID: 1004 Report Name: !_x File Name: other_20240130_175900.csv"),
            ("5", "Report ID: 1005 Report Name: REPORT!_y")]
    schema = ("id string, snippet string, payload struct<headers:array<struct<name:string,"
              "value:string>>, parts:array<struct<mimeType:string,headers:array<struct<"
              "name:string,value:string>>,body:struct<attachmentId:string>>>>")
    messages = spark.createDataFrame([(i, s, payload) for i, s in rows], schema)
    messages = messages.withColumn("threadId", F.col("id")) \
        .withColumn("internalDate", F.lit(None).cast("timestamp_ntz"))
    env = {r["id"]: r for r in mail.envelopes(messages).collect()}
    assert env["1"]["report_id"] == "1001" and env["1"]["report_name"] == "!_daily"
    assert env["2"]["report_id"] == "1002" and env["2"]["report_name"] == "!_reach"
    assert env["1"]["return_path"] == "<a@x>" and env["1"]["att_id"] == "A1"
    assert str(env["1"]["stamp_date"]) == "2024-01-30" and env["1"]["stamp_hour"] == 17
    assert env["1"]["reject_reason"] is None and env["2"]["reject_reason"] is None
    assert env["3"]["reject_reason"] == "no_report_name"
    assert env["4"]["reject_reason"] == "file_name_mismatch"
    assert env["5"]["reject_reason"] is None and env["5"]["report_name"] == "!_y"


def py_outcomes(spark, odd, mailbox, as_of="2026-11-01"):
    """The whole morning job on plain Python, from the envelope onwards."""
    messages, _, routes, bodies, seconds = mailbox
    env = {r["id"]: r for r in mail.envelopes(
        mail.under_labels(messages, REPORT_LABELS)).collect()}
    best = {}
    for r in routes.collect():
        key = (r["priority"], r["route_group"], r["table_name"], r["column_names"])
        if r["report_id"] not in best or key < best[r["report_id"]]:
            best[r["report_id"]] = key
    out = {}
    for mid, e in env.items():
        if e["reject_reason"]:
            out[mid] = (e["reject_reason"], None)
            continue
        route = best.get(e["report_id"])
        if route is None:
            out[mid] = ("unknown_report", None)
            continue
        if str(e["stamp_date"]) != as_of or e["stamp_hour"] > 17:
            out[mid] = ("stale", None)
            continue
        mime, aid = seconds.get(mid, (None, None))
        text = py_unzip(bodies.get((mid, aid)))[2] if mime == ZIP_MIME \
            else py_decode(bodies.get((mid, aid)), mime)[0]
        if text is None:
            out[mid] = ("undecodable", None)
            continue
        if route[1] in ("dv", "dv_append"):
            body = py_mail_body(text)
        else:
            body = text.split("Report Fields")[-1].split("Grand Total:")[0].strip()
        recs = py_records(body)
        if "No data returned by the reporting service" in text or len(recs) < 2:
            out[mid] = ("empty", None)
        elif len(recs[0]) != len(route[3].split(",")):
            out[mid] = ("column_count", None)
        else:
            out[mid] = ("loaded", (route[2].replace("!_", ""), route[1], len(recs) - 1))
    return out


def test_mail_load_matches_python(spark, odd, mailbox):
    want = py_outcomes(spark, odd, mailbox)
    got = {r["message_id"]: (r["table_name"], r["route_group"], r["data_rows"])
           for r in mail_job.mail_reports_load_job(spark, odd).collect()}
    assert got == {m: v[1] for m, v in want.items() if v[0] == "loaded"}


def test_audit_accounts_for_every_message(spark, odd, mailbox):
    want = py_outcomes(spark, odd, mailbox)
    audit = mail_job.load_audit_job(spark, odd).collect()
    assert sum(r["messages"] for r in audit) == len(want)
    rejects = {r["name"]: r["messages"] for r in audit if r["kind"] == "reject"}
    assert rejects == dict(Counter(v[0] for v in want.values() if v[0] != "loaded"))


def test_routed_tables_hold_each_report_once_or_twice(spark, odd):
    rows = mail_job.write_routed_job(spark, odd).collect()
    for r in rows:
        expected = 2 if r["table_name"] in mail_job.HISTORY_TABLES else 1
        assert r["copies"] == expected
    flood = [r for r in rows if r["table_name"].startswith("floodlight")]
    assert len({r["table_name"] for r in flood}) == len(flood)


def test_backfill_holds_what_daily_runs_leave(spark, odd, mailbox):
    messages = mailbox[0]
    env = {r["id"]: r for r in mail.envelopes(mail.under_labels(messages, REPORT_LABELS)).collect()}
    held = {}
    for day in sorted({str(e["stamp_date"]) for e in env.values() if e["stamp_date"] and not e["reject_reason"]}):
        tables = {}
        for mid, (outcome, loaded) in py_outcomes(spark, odd, mailbox, day).items():
            if outcome == "loaded" and day <= "2026-11-01":
                tables.setdefault(loaded[0], []).append((mid, loaded[1], loaded[2]))
        for table, reports in tables.items():
            if reports[0][1] == "floodlight":
                reports = [max(reports, key=lambda r: (env[r[0]]["stamp_time"], r[0]))]
            kept = held.get(table, {}) if table in mail_job.HISTORY_TABLES else {}
            held[table] = kept | {mid: (day, rows) for mid, _, rows in reports}
    found = {(r.table_name, r.message_id): (str(r.run_day), r.data_rows)
             for r in mail_job.mail_backfill_job(spark, odd).collect()}
    assert found == {(t, m): v for t, reports in held.items() for m, v in reports.items()}


def test_coverage_and_floodlight_tables(spark, odd, mailbox):
    messages, _, routes, _, _ = mailbox
    env = {r["id"]: r for r in mail.envelopes(mail.under_labels(messages, REPORT_LABELS)).collect()}
    loaded = {m: v[1] for m, v in py_outcomes(spark, odd, mailbox).items() if v[0] == "loaded"}
    found = {r.report_id: tuple(r)[2:] for r in mail_job.report_coverage_job(spark, odd).collect()}
    for report_id in {r.report_id for r in routes.collect()}:
        mails = [e for e in env.values() if e.report_id == report_id and not e.reject_reason]
        count = sum(e.id in loaded for e in mails)
        last = max((e.stamp_date for e in mails if str(e.stamp_date) <= "2026-11-01"), default=None)
        status = "loaded" if count else "not_loaded" if str(last) == "2026-11-01" else "missing"
        assert found.pop(report_id) == (status, count, last)
    assert not found
    best = {}
    for m, (table, group, rows) in loaded.items():
        if group == "floodlight":
            stamp = f"{env[m].stamp_date:%Y%m%d}_{env[m].stamp_time}"
            best[table] = max(best.get(table, ("",)), (stamp, m, rows))
    assert {r.table_name: (r.stamp, r.message_id, r.data_rows)
            for r in mail_job.floodlight_tables_job(spark, odd).collect()} == best


def test_a_resent_report_doubles_no_day(spark):
    # Made-up reports: "b" repeats a day of "a" with a later stamp, "c" is another report.
    names = "Country, Date, Clicks, Impressions"
    rows = [("a", "1", "090000", ["UA,2026-10-01,1,10", "UA,2026/10/02,1,20", "-,2026-10-02,x,5", "UA,soon,9,9"]),
            ("b", "1", "100000", ["UA,2026-10-02,2,7", "UA,2026-10-02,,3"]), ("c", "2", "080000", ["UA,2026-10-02,4,-"])]
    outcomes = spark.createDataFrame(
        [(i, r, "loaded", "dcm_geo_traffic", names, "2026-10-03", t, records) for i, r, t, records in rows],
        "id string, report_id string, outcome string, table_name string, column_names string, stamp_date string, "
        "stamp_time string, records array<string>")
    assert {(r.date.day, *tuple(r)[2:]) for r in mail_job.geo_traffic(outcomes).collect()} == {
        (1, "UA", 10, 1), (2, "UA", 10, 6)}


def test_cm_body_cuts_between_markers(spark):
    # Invented CM report text.
    text = ("Daily delivery\nReport Fields\nold\nReport Fields\nDate,Campaign\n"
            "2024-01-29,\"Winter, brand\"\nGrand Total:,1\nGrand Total:,2\n")
    df = spark.createDataFrame([(text,)], "text string")
    body = df.select(framing.cm_body("text")).first()[0]
    assert body == "Date,Campaign\n2024-01-29,\"Winter, brand\""
    assert re.search("Report Fields|Grand Total", body) is None


def test_mail_run_records_audit_threads_and_loads(spark, odd):
    run = mail_job.run_mail_job(spark, odd)
    wh = run.warehouse
    audit = wh.read("mail_load_audit").collect()
    assert sum(r["messages"] for r in audit) == run.outcomes.count()
    threads = {r["thread_id"] for r in wh.read("mail_retired_threads").collect()}
    kept = {r["threadId"] for r in run.outcomes.filter("reject_reason IS NULL").collect()}
    assert threads == kept
    log = wh.read("load_log").collect()
    assert {r["table_name"] for r in log} == {r.table for r in run.loads}
    assert all(r["job"] == "mail" and r["rows"] > 0 for r in log)
