"""Comparison of a Spark result with DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb
import pandas as pd


def duck(tables_dir: str, sql: str):
    """Column names and rows (as Python values) of ``sql`` over the folder's tables."""
    con = duckdb.connect()
    for path in glob.glob(f"{tables_dir}/*.parquet"):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [dict(zip(cols, r)) for r in cur.fetchall()]


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits)
    if isinstance(v, float):
        return round(v, digits)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v
    if isinstance(v, bool):
        return v
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def rows(records, columns, digits=6):
    out = []
    for r in records:
        out.append(tuple(_norm(r[c], digits) for c in columns))
    return out


def _key(t):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in t)


def spark_rows(df, digits=6):
    cols = df.columns
    return cols, sorted(rows([r.asDict() for r in df.collect()], cols, digits), key=_key)


def duck_rows(recs, columns, digits=6):
    return sorted(rows(recs, columns, digits), key=_key)


def assert_same(df, tables_dir: str, sql: str, digits: int = 6):
    cols, got = spark_rows(df, digits)
    want_cols, want_recs = duck(tables_dir, sql)
    assert want_cols == cols, (want_cols, cols)
    want = duck_rows(want_recs, cols, digits)
    assert len(got) == len(want), (len(got), len(want))
    for i, (g, w) in enumerate(zip(got, want)):
        assert g == w, (i, g, w)
