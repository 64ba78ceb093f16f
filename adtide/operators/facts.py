"""Row-level delivery facts: the base of every delivery rollup.

Delivery events can be delivered twice as identical rows, so facts keep each
``event_id`` once.  The window filter is applied to the raw log first, as a
range on ``ts`` that Parquet can push into the scan; deduplication then
shuffles only the rows of the window, hashed on the unique event id, which
spreads evenly however skewed accounts or users are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def lookback_bounds(as_of: dt.date | str, days: int) -> tuple[dt.date, dt.date]:
    """Inclusive ``[as_of - days, as_of - 1]``: the trailing window of a run."""
    day = as_date(as_of)
    return day - dt.timedelta(days=days), day - dt.timedelta(days=1)


def ts_on_days(ts: Column | str, first: dt.date, last: dt.date) -> Column:
    """``ts`` falls on a calendar day in ``[first, last]``.

    Written as a half-open timestamp range so the predicate reaches the scan.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    return (ts >= ntz_midnight(first)) & (ts < ntz_midnight(last + dt.timedelta(days=1)))


def ntz_midnight(day: dt.date) -> Column:
    """Midnight of ``day`` as a zone-free timestamp literal.

    Built from text, so neither the session's nor the process's time zone
    can shift it.
    """
    return F.lit(f"{day.isoformat()} 00:00:00").cast("timestamp_ntz")


def dedupe_events(log: DataFrame) -> DataFrame:
    """Keep each event once; repeated deliveries are identical rows."""
    return log.dropDuplicates(["event_id"])


def with_event_date(events: DataFrame) -> DataFrame:
    return events.withColumn("event_date", F.to_date("ts"))


def window_facts(log: DataFrame, as_of: dt.date | str, days: int,
                 platform: str | None = None,
                 where: Column | None = None,
                 columns: tuple[str, ...] | None = None) -> DataFrame:
    """Deduplicated events of one platform in the trailing window of a run.

    ``columns`` limits what is read and shuffled; ``where`` adds a predicate
    applied before deduplication (it must depend only on the event's own row,
    which copies share).
    """
    first, last = lookback_bounds(as_of, days)
    cond = ts_on_days("ts", first, last)
    if platform is not None:
        cond = cond & (F.col("platform") == platform)
    if where is not None:
        cond = cond & where
    rows = log.filter(cond)
    if columns is not None:
        keep = list(dict.fromkeys(("event_id", "ts") + tuple(columns)))
        rows = rows.select(*keep)
    return with_event_date(dedupe_events(rows))


def delivery_facts(log: DataFrame) -> DataFrame:
    """All events once each, with ``event_date``, in the fact-table layout."""
    facts = with_event_date(dedupe_events(log))
    return facts.select(
        "event_id", "event_date", "ts", "platform", "account_id",
        "campaign_id", "ad_group_id", "ad_id", "user_id", "event_type",
        "gender", "age_range", "device", "keyword", "cost_micros",
        "conversion_value")


def count_type(*types: str) -> Column:
    """Number of events whose type is one of ``types``."""
    return F.count_if(F.col("event_type").isin(*types))
