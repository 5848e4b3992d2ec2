"""Run a reference SQL statement in DuckDB over the landed tables and compare rows with a job."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["ticks", "candles", "daily_bars", "trades", "order_events", "accounts", "balances", "holdings", "news",
          "headline_logits", "fundamentals", "option_quotes"]


def duck_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row, idx):
    return tuple((0, "") if row[i] is None else (1, row[i]) for i in idx)


def same_values(a, b, rel=1e-9, abs_=1e-12) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return abs(a - b) <= max(abs_, rel * max(abs(a), abs(b)))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same_values(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def compare(spark_df, root: str, sql: str, keys: list[str], rel: float = 1e-9) -> None:
    cols, want = duck_rows(root, sql)
    got_rows = [tuple(r[c] for c in cols) for r in spark_df.select(*cols).collect()]
    want = [tuple(_norm(v) for v in r) for r in want]
    got_rows = [tuple(_norm(v) for v in r) for r in got_rows]
    assert len(got_rows) == len(want), f"row count {len(got_rows)} != {len(want)}"
    idx = [cols.index(k) for k in keys]
    got_rows.sort(key=lambda r: _key(r, idx))
    want.sort(key=lambda r: _key(r, idx))
    for g, w in zip(got_rows, want):
        for c, x, y in zip(cols, g, w):
            assert same_values(x, y, rel), f"{c}: {x!r} != {y!r} in {g} vs {w}"
