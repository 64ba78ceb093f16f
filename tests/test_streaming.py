"""The hourly delivery stream on invented events, against plain Python.

The events are made up for the test: a duplicate delivered in a later drop,
a late event for an earlier hour, and a batch replayed after its commit
record is removed.
"""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

from pathlib import Path

import pytest
from adtide.session import local_path
from adtide.streaming.deliveries import delivery_hourly_stream, read_hourly

SCHEMA = ("event_id bigint, ts timestamp_ntz, received_at timestamp_ntz, "
          "campaign_id bigint, event_type string, cost_micros bigint")

T0 = dt.datetime(2026, 10, 30, 9, 15)


def event(i, minutes, arrival, campaign, kind, cost):
    return (i, T0 + dt.timedelta(minutes=minutes), T0 + dt.timedelta(minutes=arrival),
            campaign, kind, cost)


DROPS = [
    [event(1, 0, 1, 7, "impression", 10), event(2, 5, 6, 7, "click", None),
     event(3, 70, 71, 8, "impression", 5)],
    [event(1, 0, 1, 7, "impression", 10), event(4, 10, 2000, 7, "impression", 3),
     event(5, 1500, 1501, 8, "click", 4)],
    [event(6, 1501, 1502, 8, "impression", None), event(3, 70, 71, 8, "impression", 5)],
]


def python_hours(drops):
    seen, out = {}, defaultdict(lambda: [0, 0, 0])
    for drop in drops:
        for e in drop:
            seen[e[0]] = e
    for _, ts, _, campaign, kind, cost in seen.values():
        row = out[(campaign, ts.replace(minute=0, second=0, microsecond=0))]
        row[0] += kind == "impression"
        row[1] += kind == "click"
        row[2] += cost or 0
    return sorted((k[0], k[1], *v) for k, v in out.items())


def test_hourly_stream_counts_each_event_once(spark, tmp_path):
    base = str(tmp_path)
    landing, checkpoint = f"{base}/landing", f"{base}/checkpoint"
    facts, hourly = f"{base}/facts", f"{base}/hourly"

    def land(rows):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(landing)

    def run():
        delivery_hourly_stream(spark, landing, spark.createDataFrame([], SCHEMA).schema,
                               facts, hourly, checkpoint)

    land(DROPS[0])
    run()
    land(DROPS[1])
    land(DROPS[2])
    run()
    commits = os.path.join(local_path(checkpoint), "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    run()
    got = sorted(tuple(r) for r in read_hourly(spark, hourly).collect())
    assert got == python_hours(DROPS)


@pytest.fixture
def separate_partitions(spark):
    """Small shuffle partitions stay apart, as those of large tables do."""
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    yield
    spark.conf.set(key, before)


def files_by_folder(path) -> dict[str, int]:
    found = defaultdict(int)
    for file in Path(local_path(str(path))).rglob("*.parquet"):
        found[str(file.parent)] += 1
    return found
