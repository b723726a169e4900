"""Comparing a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as _dt
import decimal
from collections import Counter

import duckdb

TABLES = ("questions", "answers", "tracked_hosts", "tracked_users", "score_periods")


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(value):
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, _dt.datetime):
        return value.isoformat()
    if isinstance(value, _dt.date):
        return value.isoformat()
    if isinstance(value, decimal.Decimal):
        return int(value) if value == int(value) else float(value)
    if isinstance(value, float):
        return round(value, 6)
    return value


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def rows_of_duckdb(con, sql_text: str) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in con.execute(sql_text).fetchall()]


def compare(df, con, sql_text: str) -> tuple[bool, str]:
    """Multiset equality of rows, with a short description of the difference."""
    got = rows_of_spark(df)
    want = rows_of_duckdb(con, sql_text)
    g, w = Counter(got), Counter(want)
    if g == w:
        return True, f"{len(got)} rows"
    missing = list((w - g).elements())[:3]
    extra = list((g - w).elements())[:3]
    return False, f"spark {len(got)} rows, duckdb {len(want)}; missing {missing}; extra {extra}"
