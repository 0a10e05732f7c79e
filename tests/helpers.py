"""Comparison of Spark results with DuckDB SQL over the project's tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["view_lines", "dump_files", "saved_totals", "run_requests"]


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(sf_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _sort_key(row):
    return tuple((x is None, "" if isinstance(x, float) else repr(x)) for x in row)


def same_rows(actual, expected) -> str | None:
    """None when both are the same multiset of rows (doubles to 1e-12 relative)."""
    a = sorted((tuple(_norm(v) for v in r) for r in actual), key=_sort_key)
    b = sorted((tuple(_norm(v) for v in r) for r in expected), key=_sort_key)
    if len(a) != len(b):
        return f"{len(a)} rows vs {len(b)} expected"
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) or isinstance(v, float):
                if not (u is None and v is None) and not math.isclose(u, v, rel_tol=1e-12):
                    return f"{x!r} vs {y!r}"[:500]
            elif u != v:
                return f"{x!r} vs {y!r}"[:500]
    return None


def compare_with_sql(df, sql: str, sf_dir: str) -> str | None:
    con = duck(sf_dir)
    expected = con.execute(sql).fetchall()
    cols = [d[0] for d in con.description]
    if list(df.columns) != cols:
        return f"columns {df.columns} vs {cols}"
    return same_rows(df.collect(), expected)
