"""Compare a Spark result with a DuckDB reference query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ("historical_optys_raw", "opty_changes", "revenue_seasonality_raw", "revenue_targets_raw")


def duckdb_rows(sql: str, source_dir: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def _split(row):
    """(exact part, float part) of a normalized row."""
    exact = tuple("<float>" if isinstance(v, float) else v for v in row)
    floats = tuple(v for v in row if isinstance(v, float))
    return exact, floats


def _close(a, b) -> bool:
    return all(math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-12) for x, y in zip(a, b))


def assert_same_rows(spark_df, sql: str, source_dir: str) -> None:
    """Same multiset of rows; doubles may differ by summation order (relative 1e-9)."""
    got = normalized(tuple(r) for r in spark_df.collect())
    want = normalized(duckdb_rows(sql, source_dir))
    if got == want:
        return
    groups: dict = {}
    for rows, sign in ((got, 0), (want, 1)):
        for row, n in rows.items():
            exact, floats = _split(row)
            groups.setdefault(exact, ([], []))[sign].extend([floats] * n)
    bad = []
    for exact, (g, w) in groups.items():
        g.sort(key=lambda t: tuple((x is None, x) for x in t))
        w.sort(key=lambda t: tuple((x is None, x) for x in t))
        if len(g) != len(w) or not all(_close(a, b) for a, b in zip(g, w)):
            bad.append((exact, g[:3], w[:3]))
    if bad:
        raise AssertionError(
            f"{sum(got.values())} rows vs {sum(want.values())} expected; "
            f"{len(bad)} groups differ, e.g. {bad[:3]}"
        )
