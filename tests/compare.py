"""Helpers comparing a Spark result with DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = ("order_lines", "kit_orders", "supply_plan", "crosswalk", "indicators", "stock", "shipments", "stock_policy")


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        if not os.path.exists(f"{folder}/{t}.parquet"):
            continue
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    if isinstance(v, int) and not isinstance(v, bool):
        return float(v) if abs(v) < 2**53 else v
    return v


def normalise(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def diff(spark_rows, duck_rows_, ordered: bool) -> str | None:
    a, b = normalise(spark_rows), normalise(duck_rows_)
    if ordered:
        if a == b:
            return None
        for i, (x, y) in enumerate(zip(a, b)):
            if x != y:
                return f"first difference at row {i}: spark={x} duckdb={y}"
        return f"row counts differ: spark={len(a)} duckdb={len(b)}"
    ca, cb = Counter(a), Counter(b)
    if ca == cb:
        return None
    only_a = list((ca - cb).elements())[:5]
    only_b = list((cb - ca).elements())[:5]
    return f"spark rows={len(a)} duckdb rows={len(b)}; only spark: {only_a}; only duckdb: {only_b}"
