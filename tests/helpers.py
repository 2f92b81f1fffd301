"""Shared helpers of the tests: DuckDB views over a table folder and row comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("guests", "guest_dump", "service_lines", "hits", "limit_rules")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        return v + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _key(row) -> str:
    return repr(tuple(float(f"{x:.6g}") if isinstance(x, float) else x for x in row))


def normalized(rows) -> list:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def same_rows(got, expected) -> list:
    """Pairs of rows that differ after sorting both sides (empty when equal)."""
    a, b = normalized(got), normalized(expected)
    if len(a) != len(b):
        return [("row count", len(a), len(b))]
    return [(x, y) for x, y in zip(a, b) if not _close(x, y)]


def assert_same_rows(spark_df, sql: str, data_dir: str) -> None:
    con = duck(data_dir)
    expected = con.sql(sql)
    got = spark_df.collect()
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in expected.columns], (
        spark_df.columns,
        expected.columns,
    )
    diff = same_rows(got, expected.fetchall())
    assert not diff, diff[:5]
