"""Compare a Spark query with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("asset_master", "price_landing", "feed_items", "title_scores", "news_feeds")


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else (round(x, 6) if isinstance(x, float) else str(x)))
                 for x in row)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same_rows(df, root: str, sql: str, rel: float = 1e-9) -> None:
    """The DataFrame holds exactly the statement's rows (as multisets, columns by name)."""
    cols, expected = duckdb_rows(root, sql)
    got = [tuple(r[c] for c in cols) for r in df.select(*cols).collect()]
    exp_n = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    got_n = sorted((tuple(_norm(v) for v in r) for r in got), key=_key)
    assert len(got_n) == len(exp_n), f"{len(got_n)} rows, expected {len(exp_n)}"
    for g, e in zip(got_n, exp_n):
        assert all(_close(a, b, rel) for a, b in zip(g, e)), f"row {g} != expected {e}"
