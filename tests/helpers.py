"""Comparison helpers: Spark results against DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with every Parquet table under ``root`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(os.listdir(root)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{root}/{f}')")
    return con


def _norm(v):
    if v is None:
        return "<null>"
    if isinstance(v, float):
        if math.isnan(v):
            return "<null>"
        return f"{v:.6g}"
    if isinstance(v, bool):
        return str(v)
    if isinstance(v, int):
        return f"{float(v):.6g}"
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return str(v)


def rows_of(records, cols) -> list[tuple]:
    return sorted(tuple(_norm(r[c]) for c in cols) for r in records)


def spark_rows(df, cols=None):
    cols = cols or df.columns
    return rows_of([r.asDict() for r in df.select(*cols).collect()], cols)


def duck_rows(con, sql, cols):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    return rows_of([dict(zip(names, r)) for r in res.fetchall()], cols)


def assert_same(df, con, sql, cols=None, ignore=("ingested_at",)):
    cols = [c for c in (cols or df.columns) if c not in ignore]
    got = spark_rows(df, cols)
    want = duck_rows(con, sql, cols)
    if got != want:
        gs, ws = set(got), set(want)
        extra = sorted(gs - ws)[:5]
        missing = sorted(ws - gs)[:5]
        raise AssertionError(
            f"rows differ: spark {len(got)} vs reference {len(want)}\n extra {extra}\n missing {missing}"
        )
    return len(got)
