"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = (
    "crimes_2010_2019",
    "crimes_2020_2025",
    "police_stations",
    "mo_code_lines",
    "census_population",
    "median_income",
)


def duckdb_rows(root: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, decimal.Decimal):
        return ("f", float(v))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, dt.datetime):
        return ("d", v.date() if v.time() == dt.time() else v)
    return ("v", v)


def _sort_key(row):
    def k(v):
        kind, x = v
        if kind == "f":
            return ("f", "nan" if math.isnan(x) else f"{x:.6e}")
        if kind == "l":
            return ("l", repr(x))
        return (kind, "" if x is None else repr(x))
    return tuple(k(v) for v in row)


def _close(a, b) -> bool:
    (ka, va), (kb, vb) = a, b
    if va is None or vb is None:
        return va is None and vb is None
    if ka == "f" or kb == "f":
        if isinstance(va, (int, float)) and isinstance(vb, (int, float)):
            return math.isclose(float(va), float(vb), rel_tol=1e-9, abs_tol=1e-9)
        return False
    if ka == "l" and kb == "l":
        return len(va) == len(vb) and all(_close(x, y) for x, y in zip(va, vb))
    return va == vb


def assert_same_rows(spark_rows, duck_rows, label=""):
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_sort_key)
    b = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_sort_key)
    assert len(a) == len(b), f"{label}: {len(a)} rows from Spark, {len(b)} from DuckDB"
    for i, (x, y) in enumerate(zip(a, b)):
        assert len(x) == len(y) and all(_close(p, q) for p, q in zip(x, y)), f"{label}: row {i} differs:\n{x}\n{y}"
