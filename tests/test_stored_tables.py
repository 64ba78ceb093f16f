"""Tables that are declared, merged day by day, summarised or loaded from files."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from adtide.operators import attribution, rollups, social
from adtide.plans import delivery, dv, warehouse as warehouse_job
from adtide.plans import social as social_job
from adtide.sinks.tables import Warehouse

DAY = dt.date(2026, 10, 30)


def test_declared_tables_are_created_once(spark):
    # A made-up declaration, out of order and with a gap.
    targets = spark.createDataFrame(
        [("Sales", 5, "sum", "FLOAT"), ("Sales", 2, "day", "DATE"), ("Sales", 3, "n", "INTEGER"), ("x", 1, "a", "?")],
        "table_name string, position long, column_name string, column_type string")
    warehouse = Warehouse(spark)
    warehouse.write_table(spark.createDataFrame([(1,)], "kept int"), "x", "overwrite")
    expected = {("Sales", 1, "day", "date"), ("Sales", 2, "n", "bigint"), ("Sales", 3, "sum", "double"),
                ("x", 1, "kept", "int")}
    for _ in range(2):
        assert {tuple(r) for r in warehouse_job.ensure_declared_tables(warehouse, targets).collect()} == expected
    assert warehouse.read("Sales").count() == 0 and warehouse.read("x").count() == 1


def test_bad_json_lines_are_kept_aside(spark, tmp_path):
    # Made-up lines: one has text in a number, one is cut off.
    (tmp_path / "a.json").write_text('{"n": 1, "t": "0012", "l": [{"v": 2}]}\n{"n": "x", "t": "b"}\n{"n": 3\n{"t": "Ж\\n"}\n')
    warehouse = Warehouse(spark)
    schema = "n long, t string, l array<struct<v: long>>"
    assert dv.load_json_folder(warehouse, str(tmp_path), schema, "j").rows == 2
    assert dv.load_json_folder(warehouse, str(tmp_path), schema, "j", "append").rows == 2
    rows = warehouse.read("j").collect()
    assert sorted((r.n or 0, r.t, r.l and r.l[0].v) for r in rows) == [(0, "Ж\n", None)] * 2 + [(1, "0012", 2)] * 2
    assert warehouse.read("j_rejected").count() == 4


def test_csv_header_with_an_empty_name(spark, tmp_path):
    (tmp_path / "doc_id=4").mkdir()
    (tmp_path / "doc_id=4" / "a.csv").write_text('a,,"c"\n1,2,3\n\n4,,"6\n7"\n9\n')
    cells = dv.csv_folder_cells(dv.load_csv_folder(spark, str(tmp_path)))
    assert {tuple(r)[1:] for r in cells.collect()} == {
        (1, 1, "1"), (1, 2, "2"), (1, 3, "3"), (2, 1, "4"), (2, 2, None), (2, 3, "6\n7"),
        (3, 1, "9"), (3, 2, None), (3, 3, None)}


def test_weeks_of_reach_come_from_daily_summaries(spark, medium):
    found = {tuple(r)[:4]: r.reach_estimate for r in delivery.rolling_reach_job(spark, medium).collect()}
    log = spark.read.parquet(f"{medium}/delivery_log.parquet").filter("event_type = 'impression'")
    people = defaultdict(set)
    for r in log.select("platform", "campaign_id", F.to_date("ts").alias("day"), "user_id").distinct().collect():
        people[r.platform, r.campaign_id, r.day].add(r.user_id)
    first, last = dt.date(2026, 8, 3), dt.date(2026, 10, 31)
    exact = defaultdict(set)
    for (platform, campaign, day), users in people.items():
        for days in (7, 28):
            for n in range(days):
                end = day + dt.timedelta(days=n)
                if end <= last and end - dt.timedelta(days=days - 1) >= first:
                    exact[platform, campaign, days, end] |= users
    assert found.keys() == exact.keys()
    for key, users in exact.items():
        assert abs(found[key] - len(users - {None})) <= 0.05 * len(users - {None})


def test_reach_of_unknown_people_is_zero(spark):
    # Made-up impressions without a person.
    log = spark.createDataFrame([(1, dt.datetime(2026, 10, 5), "facebook", 7, None, "impression")],
                                "event_id long, ts timestamp_ntz, platform string, campaign_id long, user_id long, "
                                "event_type string")
    assert [r.reach_estimate for r in rollups.approx_reach_daily(log, "2026-11-01").collect()] == [0]
    weeks = rollups.rolling_reach(rollups.reach_summaries(log, "2026-11-01"), "2026-11-01").collect()
    assert len(weeks) == 7 + 27 and {r.reach_estimate for r in weeks} == {0}


def test_attribution_at_the_edges_of_the_day(spark):
    # Made-up events of person 1 around conversions 10 and 11.
    at = dt.datetime(2026, 10, 20, 12, 30)
    def event(i, hours, kind, user=1):
        return (i, at + dt.timedelta(hours=hours), "facebook", i, user, kind, 1.0)
    rows = [event(1, -24, "click"), event(2, -1, "impression"), event(3, 0, "click"), event(10, 0, "conversion"),
            event(4, 25, "impression"), event(5, 25, "impression"), event(11, 25.2, "conversion"),
            event(12, 60, "conversion"), event(13, 1, "conversion", None)]
    log = spark.createDataFrame(rows, "event_id long, ts timestamp_ntz, platform string, campaign_id long, "
                                      "user_id long, event_type string, conversion_value double")
    found = {r.event_id: (r.credit, r.touch_event_id)
             for r in attribution.conversion_attribution(log, "2026-11-01").collect()}
    assert found == {10: ("click", 1), 11: ("view", 5), 12: ("none", None), 13: ("none", None)}


def test_history_keeps_old_days_and_filled_cells(spark, odd):
    warehouse = Warehouse(spark)
    rows = {(r.report, r.campaign_id, r.adset_id, r.date_start): r
            for r in social_job.social_history_load_job(spark, odd, warehouse).collect()}
    columns = [c for c, _ in social.SOCIAL_TABLE_COLUMNS]
    old = {}
    for report in social_job.HISTORY_REPORTS:
        landed = spark.read.parquet(f"{odd}/insight_history.parquet").filter(F.col("report") == report).select(*columns)
        old |= {(report, r.campaign_id, r.adset_id, r.date_start): r for r in social.one_row_per_key(landed).collect()}
    loaded = social.typed_social_rows(social.latest_per_key(social.prune_inactive(
        social_job.insight_rows(spark, odd))), zeros=False).filter(F.col("report").isin(*social_job.HISTORY_REPORTS))
    new = {(r.report, r.campaign_id, r.adset_id, r.date_start): r for r in loaded.collect()}
    assert rows.keys() == old.keys() | new.keys() and old.keys() & new.keys()
    for key, row in rows.items():
        for c in columns:
            value = new[key][c] if key in new and new[key][c] is not None else old[key][c] if key in old else None
            if key in new and value is None and c in social.ZERO_FILLED:
                value = 0
            assert row[c] == value, (key, c)
    again = social_job.social_history_load_job(spark, odd, warehouse).collect()
    assert sorted(map(repr, again)) == sorted(map(repr, rows.values()))
