"""Report documents read from files equal those of the landed table."""

from __future__ import annotations

import pytest

from adtide.operators import framing
from adtide.sources.report_files import read_report_folder, with_file_texts
from adtide.sources.tables import read_table


def save(folder, path, data):
    file = folder / path
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_bytes(data)


@pytest.mark.parametrize("encoding", ["utf-8", "utf-8-sig", "utf-16"])
def test_files_give_the_rows_of_the_landed_table(spark, odd, tmp_path, encoding):
    landed = read_table(spark, odd, "report_files")
    for row in landed.collect():
        save(tmp_path, row.path, row.text.encode(encoding))
    files = read_report_folder(spark, f"file://{tmp_path}/", encoding.removesuffix("-sig"))
    docs = with_file_texts(landed.drop("text"), files)
    assert sorted(map(str, docs.select(*landed.columns).collect())) == sorted(map(str, landed.collect()))
    parsed = [sorted(map(str, framing.parse_report_rows(d).collect())) for d in (docs, landed)]
    assert parsed[0] == parsed[1] and parsed[0]


def test_odd_files(spark, tmp_path):
    # Made-up documents, one of them in another encoding than the rest.
    save(tmp_path, "a/empty.csv", b"")
    save(tmp_path, "a/b c%20d.csv", "Дата,Клики\r\n".encode("cp1251"))
    save(tmp_path, "notes.txt", b"no report")
    files = {r.path: (r.text, r.error, r.bytes) for r in read_report_folder(spark, str(tmp_path)).collect()}
    assert files == {"a/b c%20d.csv": (None, "invalid_text", 12)}
    cyrillic = read_report_folder(spark, str(tmp_path), "cp1251").first()
    assert (cyrillic.text, cyrillic.error) == ("Дата,Клики\r\n", None)
    index = spark.createDataFrame([(1, "a/empty.csv"), (2, "gone.csv")], "doc_id long, path string")
    assert sorted(map(tuple, with_file_texts(index, read_report_folder(spark, str(tmp_path))).collect())) == [
        (1, "a/empty.csv", None), (2, "gone.csv", None)]
