"""Result comparison for tests: rows as multisets, numbers with tolerance."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb

TABLES = ["order_feed", "order_updates", "feed_lines", "order_messages", "poll_responses"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("set TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"create view {t} as select * from read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float, decimal.Decimal)):
        f = float(v)
        return None if math.isnan(f) else f
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    return str(v)


def _key(row):
    return tuple((0, "") if x is None else (1, repr(x) if not isinstance(x, float) else f"{x:.6g}") for x in row)


def normalize(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(actual, expected, label: str = "") -> None:
    a = normalize(actual)
    e = normalize(expected)
    assert len(a) == len(e), f"{label}: {len(a)} rows, expected {len(e)}"
    for i, (x, y) in enumerate(zip(a, e)):
        assert len(x) == len(y), f"{label}: row width {len(x)} vs {len(y)}"
        for j, (u, v) in enumerate(zip(x, y)):
            assert _close(u, v), f"{label}: row {i} col {j}: {u!r} != {v!r}\n{x}\n{y}"
