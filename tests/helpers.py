"""Comparison helpers: Spark results against DuckDB or hand-written rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("readings", "landing_lines", "parameter_specs", "api_requests", "dashboard_views")


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()[:10] if not isinstance(v, dt.datetime) else v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{round(v, 5):.5f}"))
        else:
            out.append((2, str(v)))
    return out


def close(a, b, rel=1e-7, abs_tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if a == "nan" or b == "nan":
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(got, want, columns=None, rel=1e-7, abs_tol=1e-9, ordered=False):
    assert len(got) == len(want), f"row counts differ: {len(got)} vs {len(want)}"
    if not ordered:
        got = sorted(got, key=_sort_key)
        want = sorted(want, key=_sort_key)
    bad = []
    for g, w in zip(got, want):
        if len(g) != len(w) or not all(close(x, y, rel, abs_tol) for x, y in zip(g, w)):
            bad.append((g, w))
    if bad:
        g, w = bad[0]
        diffs = [
            (columns[i] if columns else i, x, y) for i, (x, y) in enumerate(zip(g, w)) if not close(x, y, rel, abs_tol)
        ]
        raise AssertionError(f"{len(bad)} rows differ; first: {diffs[:6]}")
