"""Comparing Spark results with DuckDB reference SQL as bags of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

RAW_TABLES = (
    "raw_customers", "raw_orders", "raw_order_items", "raw_products", "raw_stores",
    "raw_inventory", "raw_payments", "raw_customer_events", "product_extracts", "inventory_extracts",
)


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in RAW_TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(value):
    if isinstance(value, (decimal.Decimal, float)):
        f = float(value)
        return None if math.isnan(f) else round(f, 6)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    return value


def bag(rows) -> list[tuple]:
    return sorted((tuple(norm(v) for v in r) for r in rows), key=repr)
