"""Sinks, merge laws, column helpers, approximations and plan shapes."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from adtide.functions import insights, parsing
from adtide.operators import ads, facts, rollups, social
from adtide.plans import delivery
from adtide.plans import social as social_job
from adtide.plans import warehouse as warehouse_job
from adtide.sinks.ledger import replace_checkpoints
from adtide.sinks.tables import Warehouse


# -- sinks -------------------------------------------------------------------

def test_staged_partitions_are_single_files(spark):
    rows = spark.range(0, 400, 1, 4).selectExpr("id", "id % 5 AS kind")
    staged = Warehouse(spark).stage(rows, "rows", partition_by=("kind",))
    assert staged.count() == 400
    assert len(staged.inputFiles()) == 5


def test_write_modes(spark):
    wh = Warehouse(spark)
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    wh.write_table(rows, "t", "overwrite")
    wh.write_table(rows, "t", "append")
    assert wh.read("t").count() == 4
    wh.write_table(rows, "t", "overwrite")
    assert sorted(tuple(r) for r in wh.read("t").collect()) == [(1, "a"), (2, "b")]


def test_refresh_publishes_feeds_and_keeps_table_when_empty(spark):
    wh = Warehouse(spark)
    old = spark.createDataFrame([(9, "old")], "k int, v string")
    wh.write_table(old, "t", "overwrite")
    primary = spark.createDataFrame([(1, "p")], "k int, v string")
    extra = spark.createDataFrame([(2, "s", True)], "k int, v string, flag boolean")
    rec = wh.refresh_table("t", primary, extra)
    assert rec.rows == 2
    assert sorted(tuple(r) for r in wh.read("t").collect()) == [(1, "p", None), (2, "s", True)]
    wh.refresh_table("t", primary.limit(0))
    assert wh.read("t").count() == 2


def test_partition_overwrite_replaces_only_given_days(spark):
    wh = Warehouse(spark)
    d1, d2 = dt.date(2026, 10, 1), dt.date(2026, 10, 2)
    first = spark.createDataFrame([(1, d1), (2, d2)], "v int, day date")
    wh.write_table(first, "p", "overwrite", partition_by=("day",))
    wh.overwrite_partitions(spark.createDataFrame([(3, d2)], "v int, day date"), "p", ("day",))
    assert sorted((r["v"], r["day"]) for r in wh.read("p").collect()) == [(1, d1), (3, d2)]


def test_rows_appended_to_new_partitions_can_be_read(spark):
    wh = Warehouse(spark)
    days = [dt.date(2026, 10, d) for d in (1, 2, 3)]
    wh.write_table(spark.createDataFrame([(1, days[0])], "v int, day date"), "p", "overwrite", ("day",))
    more = spark.createDataFrame([(2, days[1]), (3, days[2])], "v int, day date")
    assert wh.write_table(more, "p", "append").rows == 2
    assert sorted(tuple(r) for r in wh.read("p").collect()) == [(i + 1, d) for i, d in enumerate(days)]


def test_append_rewrites_only_for_values_that_do_not_fit(spark):
    wh = Warehouse(spark)
    wh.write_table(spark.createDataFrame([(1, "x")], "n long, v string"), "t", "overwrite")
    first = wh._version("t")
    wh.write_table(spark.createDataFrame([("2", 5)], "n string, v int"), "t", "append")
    assert wh._version("t") == first and wh.read("t").dtypes == [("n", "bigint"), ("v", "string")]
    wh.write_table(spark.createDataFrame([(2.5, "y")], "n double, v string"), "t", "append")
    assert wh._version("t")[1] != first[1]
    widened = wh._version("t")
    wh.write_table(spark.createDataFrame([(3, "z", True)], "n long, v string, w boolean"), "t", "append")
    assert wh._version("t")[1] == widened[1]
    assert {tuple(r) for r in wh.read("t").collect()} == {
        (1.0, "x", None), (2.0, "5", None), (2.5, "y", None), (3.0, "z", True)}


def test_a_failed_publish_leaves_the_old_rows(spark, monkeypatch):
    wh = Warehouse(spark)
    wh.write_table(spark.createDataFrame([(1,)], "a int"), "t", "overwrite")

    def fail(*_, **__):
        raise OSError("the catalog is away")

    with monkeypatch.context() as broken:
        broken.setattr(type(spark.catalog), "createTable", fail)
        with pytest.raises(OSError):
            wh.refresh_table("t", spark.createDataFrame([("new",)], "other string"))
    assert [tuple(r) for r in wh.read("t").collect()] == [(1,)]
    wh.refresh_table("t", spark.createDataFrame([("new",)], "other string"))
    assert wh.read("t").columns == ["other"]


def test_hidden_columns_are_stored_only(spark):
    wh = Warehouse(spark)
    rows = spark.createDataFrame([(1, 7)], "v int, __batch int")
    wh.write_table(rows, "h", "overwrite", partition_by=("__batch",))
    for _ in range(2):
        wh.overwrite_partitions(spark.createDataFrame([(2, 8)], "v int, __batch int"), "h", ("__batch",))
    assert wh.read("h").columns == ["v"] and wh.read("h").count() == 2
    assert wh.stored("h").columns == ["v", "__batch"]


def test_fact_reload_of_a_day_replaces_that_day_only(spark, odd):
    wh = Warehouse(spark)
    log = spark.read.parquet(f"{odd}/delivery_log.parquet")
    warehouse_job.load_delivery_facts(wh, log)
    before = wh.read("delivery_facts").count()
    day = wh.read("delivery_facts").select("event_date").first()[0]
    warehouse_job.load_delivery_facts(wh, log, days=[day])
    assert wh.read("delivery_facts").count() == before
    assert wh.read("delivery_facts").select("event_id").distinct().count() == before


def test_ledger_replacement_keeps_other_scripts(spark):
    # Invented ledger rows for two scripts.
    ledger = spark.createDataFrame(
        [("ads_unloading", "Google_Ads", "main_metric_daily", "t1", "n", "1"),
         ("other", "Archive", "main_metric_daily", "t9", "n", "1")],
        "script string, dataset string, `table` string, token string, "
        "client_name string, client_id string")
    progress = spark.createDataFrame([("2", "demographic_age", "CODE"), ("3", "x", "")],
                                     "client_id string, table_name string, token string")
    accounts = spark.createDataFrame([("2", "two")], "client_id string, client_name string")
    new = replace_checkpoints(ledger, progress, accounts, "ads_unloading", "Google_Ads")
    assert sorted(tuple(r) for r in new.collect()) == [
        ("ads_unloading", "Google_Ads", "demographic_age", "CODE", "two", "2"),
        ("other", "Archive", "main_metric_daily", "t9", "n", "1")]


# -- merge laws ----------------------------------------------------------------

def test_upsert_is_idempotent(spark, odd):
    old, new = social_job._daily_sides(spark, odd)
    once = social.upsert_non_null(old, new)
    twice = social.upsert_non_null(once, new)
    assert sorted(map(tuple, once.collect()), key=repr) == \
        sorted(map(tuple, twice.collect()), key=repr)


def test_upsert_new_nulls_keep_old_cells(spark):
    # Invented stored and new rows sharing one key, with a NULL new cell.
    old = spark.createDataFrame([(1, None, dt.date(2026, 1, 1), 10, 1.0)],
                                "campaign_id bigint, adset_id bigint, date_start date, "
                                "impressions bigint, spend double")
    new = spark.createDataFrame([(1, None, dt.date(2026, 1, 1), None, 2.0),
                                 (2, 5, dt.date(2026, 1, 1), 7, None)], old.schema)
    got = sorted(tuple(r) for r in social.upsert_non_null(old, new).collect())
    assert got == [(1, None, dt.date(2026, 1, 1), 10, 2.0), (2, 5, dt.date(2026, 1, 1), 7, None)]


def test_placeholder_row_is_added_once(spark, odd):
    rows = social_job.placeholder_daily_job(spark, odd)
    marks = rows.filter(F.col("account_name") == "ZAGLUSHKA_ACC").collect()
    assert len(marks) == 1 and marks[0]["adset_id"] == 13
    assert [a["action_type"] for a in marks[0]["actions"]] == list(social.PLACEHOLDER_ACTIONS)


# -- column helpers ----------------------------------------------------------------

def test_strict_casts(spark):
    values = ["12", "+3", "-4", "12.0", "", " 5", "1e3", "abc", None, "2024-02-30", "2024-01-05", "12\n"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select(parsing.to_long("v"), parsing.to_double("v"), parsing.to_date("v")).collect()
    longs = [r[0] for r in got]
    doubles = [r[1] for r in got]
    assert longs == [12, 3, -4] + [None] * 9
    assert doubles[:7] == [12.0, 3.0, -4.0, 12.0, None, None, 1000.0]
    assert [r[2] for r in got][-3:-1] == [None, dt.date(2024, 1, 5)]


def test_row_key_and_cyrillic(spark):
    df = spark.createDataFrame([("5", "7", "2026-10-01", "Ёлка"), ("5", None, "2026-10-01", "Eлка"),
                                (None, "7", "2026-10-01", "plain"), ("5", "7", "bad", "ascii")],
                               "c string, a string, d string, n string")
    got = df.select(insights.row_key("c", "a", "d"), insights.has_cyrillic("n")).collect()
    assert [tuple(r) for r in got] == [("5_7_2026_10_01", True), ("5_2026_10_01", True),
                                       (None, False), (None, False)]


def test_normalized_actions_keep_order_and_defaults(spark):
    rows = [([("a", "1", "2.5", None), (None, None, "x", "4")],), (None,), ([],)]
    df = spark.createDataFrame(rows, "actions array<struct<action_type:string,value:string,"
                                     "`1d_click`:string,`1d_view`:string>>")
    got = [r[0] for r in df.select(insights.normalize_actions("actions")).collect()]
    assert [tuple(x) for x in got[0]] == [("a", 1, 2.5, 0.0), ("link_click_null_newage", 0, 0.0, 4.0)]
    assert got[1] is None and got[2] == []


# -- approximations ------------------------------------------------------------------

def test_approximate_reach_within_five_percent(spark, medium):
    log = spark.read.parquet(f"{medium}/delivery_log.parquet")
    approx = rollups.approx_reach_window(log, "2026-11-01")
    exact = facts.window_facts(log, "2026-11-01", 90).groupBy("platform", "account_id").agg(
        F.count_distinct("user_id").alias("exact"))
    for r in approx.join(exact, ["platform", "account_id"]).collect():
        assert abs(r["reach_estimate"] - r["exact"]) <= 0.05 * r["exact"]


def test_cost_quantiles_within_rank_tolerance(spark, medium):
    log = spark.read.parquet(f"{medium}/delivery_log.parquet")
    got = rollups.approx_cost_quantiles(log, "2026-11-01").collect()
    costs = facts.window_facts(
        log, "2026-11-01", 90,
        where=(F.col("event_type") == "click") & F.col("cost_micros").isNotNull()) \
        .groupBy("platform", "account_id").agg(F.sort_array(F.collect_list("cost_micros"))
                                               .alias("c")).collect()
    by_key = {(r["platform"], r["account_id"]): r["c"] for r in costs}
    for r in got:
        values = by_key[(r["platform"], r["account_id"])]
        n = len(values)
        for q, got_value in ((0.5, r["p50_cost_micros"]), (0.95, r["p95_cost_micros"])):
            ranks = [i + 1 for i, v in enumerate(values) if v == got_value]
            assert min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


# -- plan shapes ----------------------------------------------------------------------

def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_window_filter_reaches_the_scan(spark, small):
    plan = _plan(delivery.ad_group_daily_job(spark, small))
    assert "PushedFilters" in plan and "GreaterThanOrEqual(ts" in plan


def test_only_the_archive_reader_runs_python(spark, small):
    assert "ArrowEvalPython" not in _plan(delivery.insights_rollup_job(spark, small))
    assert "ArrowEvalPython" not in _plan(ads.load_report(
        spark.read.parquet(f"{small}/ads_results.parquet"),
        spark.read.parquet(f"{small}/ads_accounts.parquet"), ads.MAIN_METRIC_DAILY,
        "2026-11-01"))


@pytest.mark.parametrize("days", [20, 60, 90])
def test_lookback_bounds(days):
    first, last = facts.lookback_bounds(dt.date(2026, 11, 1), days)
    assert last == dt.date(2026, 10, 31) and (last - first).days == days - 1


def test_lookup_first_takes_first_match_in_listing_order(spark):
    # Invented profile listing: two profiles share a user name.
    from adtide.operators.joins import lookup_first
    wanted = spark.createDataFrame([("ann",), ("bob",), ("cid",)], "user string")
    listing = spark.createDataFrame([(2, "ann", "p2"), (1, "ann", "p1"), (3, "bob", "p3"),
                                     (4, None, "p4")], "pos int, name string, profile string")
    got = {r["user"]: r["profile"] for r in lookup_first(
        wanted, listing, "user", "name", [F.col("pos")], ["profile"]).collect()}
    assert got == {"ann": "p1", "bob": "p3", "cid": None}


def test_registry_join_is_broadcast(spark, small):
    from adtide.plans import mail as mail_job
    plan = _plan(mail_job.route_reports_job(spark, small))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_command_line_lists_and_runs_a_job(spark, small, tmp_path, capsys):
    from adtide.__main__ import main
    assert main(["--list"]) == 0
    assert "ad_group_daily" in capsys.readouterr().out.split()
    out = str(tmp_path / "daily")
    assert main(["keyword_report", small, out]) == 0
    assert spark.read.parquet(out).columns[:3] == ["account_id", "ad_group_id", "keyword"]


def test_grouped_report_with_other_dimensions(spark, odd):
    from collections import Counter
    log = spark.read.parquet(f"{odd}/delivery_log.parquet")
    first, last = dt.date(2026, 10, 1), dt.date(2026, 10, 31)
    got = {(r["account_id"], r["gender"]): (r["impressions"], r["conversions"])
           for r in rollups.grouped_report(
               log, ("account_id", "gender"), ("impressions", "conversions"),
               (first, last), {"platform": ["google_ads"]}).collect()}
    events = {r["event_id"]: r for r in log.collect()}
    imps, convs = Counter(), Counter()
    for e in events.values():
        if e["platform"] == "google_ads" and first <= e["ts"].date() <= last:
            key = (e["account_id"], e["gender"])
            imps[key] += e["event_type"] == "impression"
            convs[key] += e["event_type"] == "conversion"
    assert got == {k: (imps[k], convs[k]) for k in imps}


def test_broadcast_only_within_the_row_bound(spark):
    from adtide.operators.joins import bounded_broadcast
    small_side = spark.range(10)
    big = spark.range(1000).join(bounded_broadcast(small_side, max_rows=100), "id")
    assert "BroadcastHashJoin" in _plan(big)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        beyond = spark.range(1000).join(bounded_broadcast(small_side, max_rows=5), "id")
        assert "BroadcastHashJoin" not in _plan(beyond)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
