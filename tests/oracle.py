"""Compare a Spark result with reference SQL run in DuckDB over the same files."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from pitwall.sources.schemas import SCHEMAS


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, float):
        if math.isnan(v):
            return (2, "nan")
        return (2, f"{v:.6g}")
    if isinstance(v, decimal.Decimal):
        return (3, format(v.normalize(), "f"))
    if isinstance(v, int):
        return (3, str(v))
    if isinstance(v, dt.datetime):
        return (4, v.isoformat())
    if isinstance(v, dt.date):
        return (5, v.isoformat())
    if isinstance(v, (list, tuple)):
        return (6, repr([_norm(x) for x in v]))
    return (7, str(v))


def normalized(rows) -> list:
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def assert_matches_sql(df, sql: str, tables_dir: str) -> int:
    """Assert ``df`` holds the same rows (any order) as ``sql``; return the count."""
    con = duck(tables_dir)
    expected_rel = con.sql(sql)
    expected = expected_rel.fetchall()
    cols = [c.lower() for c in expected_rel.columns]
    assert [c.lower() for c in df.columns] == cols, (df.columns, cols)
    got = [tuple(r) for r in df.collect()]
    assert len(got) == len(expected), (len(got), len(expected))
    a, b = normalized(got), normalized(expected)
    if a != b:
        diff = [(x, y) for x, y in zip(a, b) if x != y][:5]
        raise AssertionError(f"rows differ, first differences: {diff}")
    return len(got)
