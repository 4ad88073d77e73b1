"""Comparison helpers: a Spark result against plain SQL run in DuckDB over the same files."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["meter_readings_wide", "meter_usage_wide", "user_data", "user_import", "user_daily",
          "user_cluster", "center_docs", "industry_series"]


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    return tuple((0, "") if v is None else (1, repr(v)) for v in row)


def rows_of_spark(df, columns):
    return [tuple(r[c] for c in columns) for r in df.select(*columns).collect()]


def rows_of_duck(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(r[i] for i in idx) for r in rel.fetchall()]


def assert_same_rows(got, want, rel_tol=1e-9, abs_tol=1e-6):
    """Both row lists hold the same multiset of rows, floats within tolerance."""
    assert len(got) == len(want), f"row counts differ: {len(got)} != {len(want)}"
    g = sorted(got, key=lambda r: _sort_key(tuple(_norm(v) for v in r)))
    w = sorted(want, key=lambda r: _sort_key(tuple(_norm(v) for v in r)))
    for a, b in zip(g, w):
        assert len(a) == len(b)
        for x, y in zip(a, b):
            _close(x, y, rel_tol, abs_tol, a, b)


def _close(x, y, rel_tol, abs_tol, a, b):
    if isinstance(x, (list, tuple)) and isinstance(y, (list, tuple)):
        assert len(x) == len(y), (a, b)
        for p, q in zip(x, y):
            _close(p, q, rel_tol, abs_tol, a, b)
        return
    if isinstance(x, float) or isinstance(y, float):
        if x is None or y is None:
            assert x is None and y is None, (a, b)
            return
        if math.isnan(x) or math.isnan(y):
            assert math.isnan(x) and math.isnan(y), (a, b)
            return
        assert math.isclose(x, y, rel_tol=rel_tol, abs_tol=abs_tol), (a, b)
        return
    assert x == y, (a, b)


def compare_with_sql(df, source_dir, sql, columns=None, **tol):
    columns = columns or df.columns
    got = rows_of_spark(df, columns)
    want = rows_of_duck(duck(source_dir), sql, columns)
    assert_same_rows(got, want, **tol)
