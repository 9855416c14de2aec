"""Comparing Spark results with DuckDB reference queries."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb

SHOP_TABLES = ["products", "suppliers", "lots", "alerts", "sale_requests", "scan_reads", "price_history",
               "purchases", "purchase_lines", "category_rules", "staff_signups", "inbox_lines"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SHOP_TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def bind(sql: str, as_of: dt.date) -> str:
    return sql.replace("{as_of}", f"DATE '{as_of.isoformat()}'")


def _norm(value):
    if isinstance(value, decimal.Decimal):
        return value.normalize() if value == value.to_integral() else value.quantize(decimal.Decimal("0.000001"))
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None) if value.tzinfo is None else value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(_norm(v) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value)
    return value


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, [tuple(_norm(v) for v in row) for row in rel.fetchall()]


def assert_same_rows(df, con, sql: str) -> None:
    columns, expected = rows_of_duck(con, sql)
    assert df.columns == columns, f"columns differ: {df.columns} vs {columns}"
    got = rows_of_spark(df)
    missing = Counter(expected) - Counter(got)
    extra = Counter(got) - Counter(expected)
    assert not missing and not extra, (
        f"{len(got)} rows vs {len(expected)} expected; missing {list(missing.items())[:3]}; "
        f"extra {list(extra.items())[:3]}")
