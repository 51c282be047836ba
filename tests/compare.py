"""Compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("android_phone_battery_level", "android_phone_step_count", "android_phone_step_count_legacy")


def duckdb_over(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def rows_of_spark(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


def rows_of_duckdb(con, sql):
    return sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=repr)


def assert_same(df, con, sql, drop_seq: bool = False):
    cols = [d[0] for d in con.execute(sql).description]
    assert df.columns == cols
    a, b = rows_of_spark(df), rows_of_duckdb(con, sql)
    if drop_seq:
        i = cols.index("seq")
        a = sorted((r[:i] + r[i + 1:] for r in a), key=repr)
        b = sorted((r[:i] + r[i + 1:] for r in b), key=repr)
    assert len(a) == len(b)
    assert a == b
