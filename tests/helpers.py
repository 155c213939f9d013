"""Comparison helpers for Spark results against DuckDB or hand-written rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd

RAW_VIEWS = ["raw_customers", "raw_products", "raw_orders", "raw_order_items", "category_map", "scenarios"]


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the raw tables of ``folder`` as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_VIEWS:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (decimal.Decimal, int, float)) and not isinstance(v, bool):
        return float(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v) if not isinstance(v, float) else f"{v:.4f}") for v in row)


def rows_of(records, columns):
    out = [tuple(_norm(r[c]) for c in columns) for r in records]
    return sorted(out, key=_key)


def assert_same_rows(actual, expected, tol: float = 1e-6):
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for i, (a, e) in enumerate(zip(actual, expected)):
        assert len(a) == len(e)
        for j, (x, y) in enumerate(zip(a, e)):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None, f"row {i} col {j}: {x!r} vs {y!r}"
                assert math.isclose(x, y, rel_tol=tol, abs_tol=tol), f"row {i} col {j}: {x!r} vs {y!r}\n{a}\n{e}"
            else:
                assert x == y, f"row {i} col {j}: {x!r} vs {y!r}\n{a}\n{e}"


def compare_with_sql(df, con, sql: str, tol: float = 1e-6):
    """Compare a Spark DataFrame with a DuckDB statement (same column names)."""
    columns = df.columns
    spark_rows = rows_of([r.asDict() for r in df.collect()], columns)
    result = con.execute(sql).fetchdf()
    missing = [c for c in columns if c not in result.columns]
    assert not missing, f"reference lacks columns {missing}"
    records = result.astype(object).where(result.notna(), None).to_dict("records")
    duck_rows = rows_of(records, columns)
    assert_same_rows(spark_rows, duck_rows, tol)
