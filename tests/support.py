"""Helpers shared by the tests: DuckDB views over the tables and result comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter
from pathlib import Path

import os

import duckdb

TABLES = ("borrowers", "contracts", "invoices", "debt_collection", "invoice_snapshots", "collection_archive")


def data_root() -> Path:
    """Folder holding sf0.001, sf0.01, sf0.1 and the dirty copy, from TEST_DATA_DIR."""
    return Path(os.environ["TEST_DATA_DIR"])


def duck(location: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = Path(location) / f"{t}.parquet"
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def sql_rows(location: str, sql: str) -> list[tuple]:
    return duck(location).sql(sql).fetchall()


def _norm(value, digits: int):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits) + 0.0
    if isinstance(value, decimal.Decimal):
        return value.normalize()
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, list):
        return tuple(_norm(v, digits) for v in value)
    return value


def normalized(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def assert_same_rows(actual, expected, digits: int = 9) -> None:
    """Compares two row collections as multisets, floats to ``digits`` places."""
    a, e = normalized(actual, digits), normalized(expected, digits)
    missing = e - a
    extra = a - e
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}, extra e.g. {list(extra)[:3]}"
    )
