"""All loads of one morning."""

from __future__ import annotations

from adtide.plans import mail, morning
from adtide.sinks.tables import Warehouse


def test_a_failing_load_does_not_stop_the_others(spark, odd):
    def broken(*_):
        raise OSError("made-up failure")

    warehouses = {dataset: Warehouse(spark) for dataset in morning.DATASETS}
    loads = {"dv": broken, "mail": morning.load_mail, "social": morning.load_social}
    written, failed = morning.run_morning(spark, odd, warehouses, loads=loads)
    assert failed == {"dv": "OSError: made-up failure"}
    single = mail.run_mail_job(spark, odd)
    rows = {r.table: r.rows for r in single.loads}
    assert {r.table: r.rows for d in morning.MAIL_DATASETS for r in written[d]} == rows
    assert {r.table for r in written["FB_Data"]} == set(morning.SOCIAL_TABLES.values())
    log = warehouses["FB_Data"].read("load_log").collect()
    assert {r.table_name for r in log} == set(morning.SOCIAL_TABLES.values())
