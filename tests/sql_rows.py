"""Compare Spark results with SQL on DuckDB."""

from __future__ import annotations

import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = [
    "stock_register", "products", "storehouses", "intake_docs", "intake_lines", "defect_docs", "defect_lines",
    "supplier_replies", "territories", "cities", "branch_regions", "branches",
]


def duck(sql: str, data_dir: str):
    """Run ``sql`` on DuckDB with every source table of ``data_dir`` as a view; returns (columns, rows)."""
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.isdir(path):
            path = os.path.join(path, "*.parquet")
        elif not os.path.exists(path):
            continue
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, bytearray):
        return bytes(v)
    return v


def as_multiset(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(df, sql: str, data_dir: str):
    """The Spark DataFrame and the DuckDB query return the same columns and the same multiset of rows."""
    cols, expected = duck(sql, data_dir)
    assert df.columns == cols, (df.columns, cols)
    got = as_multiset(df.collect())
    want = as_multiset(expected)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(f"rows differ: {sum(got.values())} vs {sum(want.values())}; "
                             f"extra={extra} missing={missing}")
