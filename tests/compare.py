"""Comparison of a Spark result with a DuckDB reference statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

INPUT_TABLES = ["sku_header", "sku_detail", "observed_skus", "transaction_lines", "customer_log"]


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalized(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def close(a, b, rel: float = 1e-9, abs_tol: float = 1e-9) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol) or (math.isnan(a) and math.isnan(b))
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def sort_key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, float) else round(x, 6)) for x in row)


def assert_same_rows(spark_cols, spark_rows, ref_cols, ref_rows, name: str = "") -> None:
    """Same columns, and the same multiset of rows with floats equal to about 1e-9 relative."""
    assert list(spark_cols) == list(ref_cols), f"{name}: columns {spark_cols} != {ref_cols}"
    assert len(spark_rows) == len(ref_rows), f"{name}: {len(spark_rows)} rows != {len(ref_rows)}"
    left = sorted((tuple(r) for r in spark_rows), key=sort_key)
    right = sorted((tuple(r) for r in ref_rows), key=sort_key)
    for a, b in zip(left, right):
        ok = len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
        assert ok, f"{name}: row {a} != {b}"
