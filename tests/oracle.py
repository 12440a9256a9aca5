"""Helpers to compare Spark results with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from pathlib import Path

import duckdb

TABLES = ["src_customers", "src_products", "src_orders", "order_feed", "customer_updates",
          "customer", "nation", "part", "orders", "lineitem", "events"]


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


def sf_dir(sf: str = "0.01") -> str:
    return str(data_root() / f"sf{sf}")


def data_folder(name: str) -> str:
    return str(data_root() / name)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = Path(folder) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def run_sql(folder: str, sql: str) -> list[tuple]:
    con = duck(folder)
    try:
        return [tuple(r) for r in con.execute(sql).fetchall()]
    finally:
        con.close()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", round(v, 6))
    if isinstance(v, decimal.Decimal):
        return ("f", round(float(v), 6)) if v != v.to_integral_value() or abs(v) < 2**53 else ("d", str(v))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("f", float(v))
    if isinstance(v, dt.datetime):
        return ("t", v.isoformat())
    if isinstance(v, dt.date):
        return ("t", v.isoformat())
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if v is None:
        return ("n",)
    return ("s", str(v))


def normalize(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in rows]


def _close(a, b) -> bool:
    if a == b:
        return True
    if a[0] == "f" and b[0] == "f":
        return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-6)
    return False


def assert_same_rows(actual, expected, ordered: bool = False) -> None:
    """Rows equal as multisets (or in order), floats and decimals compared with a tolerance."""
    a, e = normalize(actual), normalize(expected)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    if not ordered:
        a, e = sorted(a, key=repr), sorted(e, key=repr)
    for i, (ra, re_) in enumerate(zip(a, e)):
        assert len(ra) == len(re_), f"row {i}: widths differ {ra} vs {re_}"
        for va, ve in zip(ra, re_):
            assert _close(va, ve), f"row {i} differs:\n  spark  {ra}\n  oracle {re_}"
