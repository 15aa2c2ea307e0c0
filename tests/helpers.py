"""Shared test helpers: order-free result comparison and DuckDB runs over the stored tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

from corpdesk.schema import TABLE_NAMES


def data_dir(name: str) -> str:
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, name)


def _norm(v):
    if isinstance(v, Decimal):
        return ("n", Decimal(v).normalize() if v == v else v)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", Decimal(v).normalize())
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan", 0)
        return ("n", Decimal(repr(round(v, 9))).normalize())
    if isinstance(v, dt.datetime):
        return ("ts", v.replace(tzinfo=None))
    if isinstance(v, dt.date):
        return ("d", v)
    if v is None:
        return ("z", 0)
    return ("s", v)


def normalize(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=repr)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLE_NAMES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def duck_rows(root: str, sql: str) -> list[tuple]:
    con = duck(root)
    try:
        return con.execute(sql).fetchall()
    finally:
        con.close()


def assert_same_rows(spark_rows, expected_rows, label: str = ""):
    a, b = normalize([tuple(r) for r in spark_rows]), normalize(expected_rows)
    if a != b:
        sa, sb = set(a), set(b)
        only_a = [r for r in a if r not in sb][:5]
        only_b = [r for r in b if r not in sa][:5]
        raise AssertionError(
            f"{label}: {len(a)} rows from Spark, {len(b)} expected; only in Spark {only_a}; only expected {only_b}"
        )
