"""Compare a Spark result with the same question answered by DuckDB over the raw tables."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
import os
from collections import Counter

import duckdb

TABLES = [
    "circuits", "races", "constructors", "drivers", "results", "pit_stops", "lap_times",
    "qualifying", "shop_users", "purchases_raw", "event_envelopes", "member_feed", "products",
]


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(sf_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def norm(v):
    """A hashable, order-insensitive canonical form of one value."""
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((str(k), norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(sorted((str(k), norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def _row(row, json_cols):
    return tuple(norm(json_norm(x)) if i in json_cols else norm(x) for i, x in enumerate(row))


def spark_rows(df, json_cols=()) -> Counter:
    idx = {df.columns.index(c) for c in json_cols}
    return Counter(_row(row, idx) for row in df.collect())


def duck_rows(con, sql: str, json_cols=()) -> Counter:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    idx = {names.index(c) for c in json_cols}
    return Counter(_row(row, idx) for row in cur.fetchall())


def assert_same(df, con, sql: str, json_cols=()) -> None:
    got, want = spark_rows(df, json_cols), duck_rows(con, sql, json_cols)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(
            f"rows differ: spark={sum(got.values())} duckdb={sum(want.values())}\n"
            f"only in spark: {extra}\nonly in duckdb: {missing}"
        )


def json_norm(text):
    return None if text is None else json.loads(text)
