"""Run reference SQL with DuckDB and compare it with a Spark result."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd
import pytest

TABLES = ("fact_orders", "dim_date", "dim_restaurants", "dim_locations", "dim_dish", "restaurant_outlets", "order_customers")


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def connect(star_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with the order tables of a folder as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(star_dir, name + '.parquet')}')")
    return con


def duck(star_dir: str, sql: str) -> pd.DataFrame:
    return connect(star_dir).execute(sql).df()


def column_types(star_dir: str, sql: str) -> list[str]:
    """Types of the SQL's columns under Spark's names."""
    names = {"varchar": "string", "integer": "int", "timestamp with time zone": "timestamp"}
    found = [str(t).lower() for t in connect(star_dir).sql(sql).types]
    return [names.get(t, t) for t in found]


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        v = datetime.datetime(v.year, v.month, v.day)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        v = v.replace(tzinfo=None)
    try:
        import decimal
        if isinstance(v, decimal.Decimal):
            return float(v)
    except Exception:
        pass
    if hasattr(v, "item"):
        v = v.item()
    return v


def rows(df: pd.DataFrame, in_order: bool = False) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in df.itertuples(index=False, name=None)]
    return out if in_order else sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def same_value(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    return a == b


def assert_same(spark_df: pd.DataFrame, ref_df: pd.DataFrame, rel=1e-9, in_order: bool = False) -> None:
    assert list(spark_df.columns) == list(ref_df.columns), (list(spark_df.columns), list(ref_df.columns))
    a, b = rows(spark_df, in_order), rows(ref_df, in_order)
    assert len(a) == len(b), f"{len(a)} rows against {len(b)}"
    for i, (x, y) in enumerate(zip(a, b)):
        assert all(same_value(p, q, rel) for p, q in zip(x, y)), f"row {i}: {x} != {y}"
