"""Report framing and CSV parsing against plain-Python versions.

The plain-Python versions below use the standard ``csv`` module and string
methods, an implementation independent of the Spark expressions.
"""

from __future__ import annotations

import csv
import io

import pytest
from pyspark.sql import functions as F

from adtide.operators import framing
from adtide.plans import dv


def py_lines(text: str) -> list[str]:
    return [x[:-1] if x.endswith("\r") else x for x in text.split("\n")]


def py_blank(line: str) -> bool:
    return line.strip() == ""


def py_api_body(text: str) -> tuple[str, bool]:
    ls = text.split("\n")
    bare = py_lines(text)
    last_filled = max((i for i, x in enumerate(bare) if not py_blank(x)), default=-1)
    for i, x in enumerate(bare):
        if x.startswith(",") and i + 1 < len(bare) and py_blank(bare[i + 1]) \
                and last_filled > i + 1:
            return "\n".join(ls[:i]).rstrip(), True
    return text.rstrip(), False


def py_mail_body(text: str) -> str:
    ls = text.split("\n")
    bare = py_lines(text)
    end = next((i for i, x in enumerate(bare) if x.startswith(",")), None)
    if end is None:
        end = next((i for i, x in enumerate(bare) if py_blank(x)), None)
    return "\n".join(ls if end is None else ls[:end])


def py_records(body: str) -> list[list[str]]:
    rows = list(csv.reader(io.StringIO(body, newline="")))
    return [r for r in rows if not (len(r) <= 1 and "".join(r).strip() == "")]


def py_cells(doc_id: int, text: str) -> list[tuple]:
    body, _ = py_api_body(text)
    recs = py_records(body)
    if not recs:
        return []
    header, data = recs[0], recs[1:]
    out = []
    for r, rec in enumerate(data, start=1):
        for f, value in enumerate(rec, start=1):
            name = header[f - 1] if f <= len(header) else None
            out.append((doc_id, r, f, name, value))
    return out


def py_report_lines(doc_id: int, text: str) -> list[tuple]:
    bare = py_lines(text)
    k = next((i for i, x in enumerate(bare) if x == ""), None)
    taken = bare if k is None else bare[:k]
    if len(taken) >= 2:
        taken = taken[:-1]
    return [(doc_id, i + 1, x) for i, x in enumerate(taken)]


# Invented report documents covering the awkward cases of the DV layout.
INVENTED = [
    (1, "Date,Advertiser,Impressions\n2024/01/29,Acme,900\n2024/01/29,\"Acme, Inc\",100\n"
        ",,1000\n\nReport Time:,2024/01/30 06:15\n"),
    (2, "Date,Name,Clicks\r\n2024/01/29,\"say \"\"hi\"\"\",7\r\n2024/01/30,\"two\r\nlines\",-\r\n"
        ",,7\r\n\r\nfooter\r\n"),
    (3, "Date,A,B,C\n2024/01/29,x,,,\n2024/01/30,,,y\n,,,\n\nfoot\n"),
    (4, "Date,A\n2024/01/29,only\n"),
    (5, "No data returned by the reporting service.\n"),
    (6, "Date,A,B\n"),
    (7, "Date,A\n2024/01/29,Ёлка\n,1\n\n\n"),
]


@pytest.fixture(scope="module")
def invented(spark):
    return spark.createDataFrame(INVENTED, "doc_id bigint, text string")


@pytest.fixture(scope="module")
def landed(spark, odd):
    return spark.read.parquet(f"{odd}/report_files.parquet").select("doc_id", "text")


@pytest.mark.parametrize("source", ["invented", "landed"])
def test_api_body_matches_python(request, source):
    docs = request.getfixturevalue(source)
    got = {r["doc_id"]: (r["body"], r["cut"])
           for r in framing.unwrap_dv_report(docs).collect()}
    want = {r["doc_id"]: py_api_body(r["text"]) for r in docs.collect()}
    assert got == want


@pytest.mark.parametrize("source", ["invented", "landed"])
def test_cells_match_python_csv(request, source):
    docs = request.getfixturevalue(source)
    got = sorted(tuple(r) for r in framing.parse_report_rows(docs).collect())
    want = sorted(c for r in docs.collect() for c in py_cells(r["doc_id"], r["text"]))
    assert got == want


@pytest.mark.parametrize("source", ["invented", "landed"])
def test_report_lines_match_python(request, source):
    docs = request.getfixturevalue(source)
    got = sorted(tuple(r) for r in framing.unwrap_report_lines(docs).collect())
    want = sorted(x for r in docs.collect() for x in py_report_lines(r["doc_id"], r["text"]))
    assert got == want


def test_mail_body_cuts_at_totals_then_blank(spark, invented):
    got = {r["doc_id"]: r["body"] for r in
           framing.with_mail_body(invented).select("doc_id", "body").collect()}
    want = {doc_id: py_mail_body(text) for doc_id, text in INVENTED}
    assert got == want


def test_two_empty_cells_do_not_cut_a_report(spark, invented):
    # Document 3 has ",,," inside a data row; only a totals line ends the data.
    cells = framing.parse_report_rows(invented.filter("doc_id = 3")).collect()
    assert max(c["record_no"] for c in cells) == 2


def test_empty_reports_are_flagged(spark, invented):
    got = {r["doc_id"]: r["reason"] for r in framing.flag_empty_reports(invented).collect()}
    assert got[5] == "no_data_marker"
    assert got[6] == "no_data_rows"
    assert got[1] is None and got[4] is None


def test_nullify_keeps_lookalike_tokens(spark):
    # Invented cells: only whole-cell '-' and '' mean missing.
    cells = spark.createDataFrame(
        [(1, 1, i, v) for i, v in enumerate(["-", "", " - ", "--", "NA", "N/A", "null", "x"])],
        "doc_id bigint, record_no int, field_no int, value string")
    got = [r["value"] for r in framing.nullify_tokens(cells).orderBy("field_no").collect()]
    assert got == [None, None, " - ", "--", "NA", "N/A", "null", "x"]


def test_dv_load_rows_match_python(spark, odd):
    docs = spark.read.parquet(f"{odd}/report_files.parquet").collect()
    routes = spark.read.parquet(f"{odd}/report_routes.parquet").collect()
    registered = {r["table_name"].replace("!_", "").lower(): r["table_name"].replace("!_", "")
                  for r in routes if r["route_group"] in ("dv", "dv_append")}
    want = {}
    for d in docs:
        name = registered.get(d["query_title"].strip().lower())
        if "No data returned by the reporting service" in d["text"] or name is None:
            continue
        recs = py_records(py_mail_body(d["text"]))
        if len(recs) > 1:
            want[d["doc_id"]] = (name, len(recs) - 1)
    got = {r["doc_id"]: (r["table_name"], r["data_rows"])
           for r in dv.dv_reports_load_job(spark, odd).collect()}
    assert got == want


def test_export_round_trip_keeps_text(spark, odd, tmp_path):
    docs = spark.read.parquet(f"{odd}/report_files.parquet")
    cells = framing.nullify_tokens(framing.parse_report_rows(docs))
    path = str(tmp_path / "clean")
    dv.export_clean_csv(cells, path)
    back = dv.read_clean_csv(spark, path)
    want = sorted((str(r[0]), str(r[1]), str(r[2]), r[3] if r[3] is not None else "")
                  for r in cells.collect())
    assert sorted(tuple(r) for r in back.collect()) == want


def test_literal_rule_cuts_inside_data(spark, invented):
    # The literal rule stops at ",,," even inside a data row (document 3).
    line = {r["doc_id"]: r["body"] for r in framing.with_mail_body(invented).collect()}
    literal = {r["doc_id"]: r["body"] for r in
               framing.with_mail_body(invented, rule="literal").collect()}
    assert literal[3] == "Date,A,B,C\n2024/01/29,x"
    assert line[3].count("\n") == 2
    # Document 1 has no ",,,": the literal rule cuts at the first blank line.
    assert literal[1] == INVENTED[0][1].split("\n\n")[0]


def py_cm_lines(text: str) -> list[str]:
    bare = py_lines(text)
    start = next((i for i, x in enumerate(bare) if x.startswith("Report Fields")), None)
    begin = 0 if start is None else start + 1
    ends = [i for i, x in enumerate(bare) if x.startswith("Grand Total:")]
    end = ends[-1] if ends else len(bare)
    return bare[begin:end]


def test_cm_lines_match_python(spark):
    # Invented CM documents: markers, no markers, a far-away total, CRLF.
    far = "Report Fields\nDate,A\nGrand Total:,1\n" + "x\n" * 600
    texts = [(1, "Preamble\nReport Fields\nDate,A\n2024-01-29,1\nGrand Total:,1\n"),
             (2, "Date,A\n2024-01-29,1\n"),
             (3, far),
             (4, "Report Fields\r\nDate,A\r\n1,2\r\nGrand Total:,2\r\nGrand Total:,3\r\n")]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string")
    got = {}
    for r in framing.unwrap_report_lines(docs, kind="cm").collect():
        got.setdefault(r["doc_id"], []).append((r["line_no"], r["line"]))
    for doc_id, text in texts:
        assert [x for _, x in sorted(got.get(doc_id, []))] == py_cm_lines(text)
    with_header = framing.unwrap_report_lines(docs.filter("doc_id = 1"), kind="cm",
                                              header="day,amount").collect()
    assert sorted((r["line_no"], r["line"]) for r in with_header)[0] == (3, "day,amount")
    assert sorted(got[1]) == [(3, "Date,A"), (4, "2024-01-29,1")]


def test_ensure_table_creates_once(spark):
    from adtide.sinks.tables import Warehouse
    wh = Warehouse(spark)
    assert wh.ensure_table("t", "k int, v string") is True
    assert wh.ensure_table("t", "k int, v string") is False
    assert wh.read("t").columns == ["k", "v"] and wh.read("t").count() == 0


def test_csv_write_then_parse_is_identity(spark):
    # Random made-up field values: commas, quotes, line breaks, Cyrillic, spaces.
    import random
    rng = random.Random(7)
    alphabet = ["a", "b", "Ж", "ё", " ", ",", '"', "\n", "\r\n", "-", "1", "."]
    docs, want = [], {}
    for doc_id in range(300):
        width = rng.randint(1, 6)
        rows = [[f"h{i}" for i in range(width)]]
        for _ in range(rng.randint(1, 5)):
            rows.append(["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 8)))
                         for _ in range(width)])
        buf = io.StringIO()
        csv.writer(buf, lineterminator="\n").writerows(rows)
        docs.append((doc_id, buf.getvalue()))
        # A written line is blank only for one unquoted, white-space field.
        want[doc_id] = [r for r in rows if not (
            len(r) == 1 and r[0] and not r[0].strip()
            and not any(c in r[0] for c in '\r\n",'))]
    df = spark.createDataFrame(docs, "doc_id bigint, text string")
    from adtide.functions.csvtext import csv_fields, csv_records
    parsed = df.select("doc_id", F.transform(csv_records("text"), csv_fields).alias("rows"))
    got = {r["doc_id"]: [list(x) for x in r["rows"]] for r in parsed.collect()}
    assert got == want
