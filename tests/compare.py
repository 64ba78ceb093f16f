"""Compare a Spark result with the same result computed by DuckDB SQL.

The SQL runs over views named after the landed tables of a folder.  Rows are
compared as bags after normalising values (floats rounded, arrays and structs
turned into tuples), and column names must agree.
"""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb

FLOAT_DIGITS = 9


def duck_connection(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(
            f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con


def normalise(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, FLOAT_DIGITS)
    if isinstance(value, decimal.Decimal):
        return round(float(value), FLOAT_DIGITS)
    if hasattr(value, "asDict"):
        return tuple((k, normalise(v)) for k, v in value.asDict().items())
    if isinstance(value, dict):
        return tuple((k, normalise(v)) for k, v in value.items())
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def spark_rows(df) -> tuple[list[str], Counter]:
    rows = df.collect()
    return list(df.columns), Counter(tuple(normalise(v) for v in r) for r in rows)


def duck_rows(root: str, sql: str) -> tuple[list[str], Counter]:
    con = duck_connection(root)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    rows = cur.fetchall()
    return names, Counter(tuple(normalise(v) for v in r) for r in rows)


def assert_same(df, root: str, sql: str) -> None:
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(root, sql)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    if s_rows != d_rows:
        only_s = list((s_rows - d_rows).elements())[:5]
        only_d = list((d_rows - s_rows).elements())[:5]
        raise AssertionError(
            f"rows differ: spark {sum(s_rows.values())} duck "
            f"{sum(d_rows.values())}\nonly spark: {only_s}\nonly duck: {only_d}")
