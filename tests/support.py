"""Helpers for tests: result normalisation and comparison with DuckDB statements."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("sensor_readings", "smoke_levels", "filter_switches", "text_lines", "event_lines",
          "fault_records", "page_edits", "keyed_values", "tag_lists")


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return int(v.timestamp() * 1000)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


def _close(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=2e-6)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(p, q) for p, q in zip(x, y))
    return x == y


def _coarse(v):
    if isinstance(v, float):
        return round(v, 3)
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    return v


def _tolerant_equal(a: Counter, b: Counter) -> bool:
    """Same rows up to float rounding: pair rows sorted on a coarse key, compare closely."""
    left, right = sorted(a.elements(), key=lambda r: repr(_coarse(r))), \
        sorted(b.elements(), key=lambda r: repr(_coarse(r)))
    return len(left) == len(right) and all(_close(x, y) for x, y in zip(left, right))


def diff(spark_rows, duck_rows, limit: int = 5) -> str:
    a, b = normalise(spark_rows), normalise(duck_rows)
    if a == b or _tolerant_equal(a, b):
        return ""
    only_a, only_b = a - b, b - a
    return (f"spark {sum(a.values())} rows, sql {sum(b.values())} rows; "
            f"only spark: {list(only_a.items())[:limit]}; only sql: {list(only_b.items())[:limit]}")
