"""Helpers to compare a Spark result with rows from DuckDB as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ["residents", "move_history", "registrations", "ledger", "send_receipts", "municipalities", "letter_templates"]


def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def norm(v, digits: int = 6):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if hasattr(v, "item"):
        return v.item()
    return v


def spark_rows(df):
    return [tuple(norm(x) for x in row) for row in df.collect()]


def duck_rows(con, sql: str):
    return [tuple(norm(x) for x in row) for row in con.execute(sql).fetchall()]


def diff(actual, expected, limit: int = 5) -> str:
    a, e = Counter(actual), Counter(expected)
    missing = list((e - a).elements())[:limit]
    extra = list((a - e).elements())[:limit]
    return f"{len(actual)} rows vs {len(expected)} expected; missing {missing}; unexpected {extra}"
