"""Helpers for tests: DuckDB over the input tables and frame comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = ["users", "connections", "posts", "interactions", "edge_events", "engagements",
          "user_state", "rec_state", "score_snapshots", "ranking_weights"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB connection with one view per input table."""
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Column names and rows of ``sql`` run by DuckDB over the tables in ``data_dir``."""
    con = duck(data_dir)
    try:
        cur = con.execute(sql)
        names = [d[0] for d in cur.description]
        return names, [tuple(r) for r in cur.fetchall()]
    finally:
        con.close()


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def _norm(value):
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, Decimal):
        return float(value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(_norm(v) for v in value.values())
    return value


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6e}"))
        else:
            out.append((1, str(v)))
    return tuple(out)


def _close(va, vb, rel, abs_tol) -> bool:
    if isinstance(va, tuple) and isinstance(vb, tuple):
        return len(va) == len(vb) and all(_close(x, y, rel, abs_tol) for x, y in zip(va, vb))
    if isinstance(va, (int, float)) and isinstance(vb, (int, float)) and not isinstance(va, bool) \
            and not isinstance(vb, bool):
        return math.isclose(float(va), float(vb), rel_tol=rel, abs_tol=abs_tol)
    return va == vb


def same_rows(actual: tuple[list[str], list[tuple]], expected: tuple[list[str], list[tuple]],
              rel: float = 1e-9, abs_tol: float = 1e-12) -> tuple[bool, str]:
    """Compare two ``(columns, rows)`` results as multisets with a float tolerance."""
    (ca, ra), (cb, rb) = actual, expected
    if list(ca) != list(cb):
        return False, f"columns differ: {list(ca)} vs {list(cb)}"
    a = sorted((tuple(_norm(v) for v in r) for r in ra), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in rb), key=_key)
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}"
    for x, y in zip(a, b):
        if not _close(x, y, rel, abs_tol):
            return False, f"rows differ: {x} vs {y}"
    return True, "ok"
