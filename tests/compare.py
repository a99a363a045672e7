"""Order-insensitive comparison of query results with reference rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("bank_txns", "feed_lines", "rate_files", "rate_messages")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def diff(actual_rows, expected_rows, limit: int = 5) -> str:
    """Empty when equal as multisets (floats to 9 significant digits)."""
    a, e = normalized(actual_rows), normalized(expected_rows)
    if a == e:
        return ""
    extra = list((a - e).elements())[:limit]
    missing = list((e - a).elements())[:limit]
    return (
        f"{sum(a.values())} rows vs {sum(e.values())} expected; "
        f"unexpected {extra}; missing {missing}"
    )
