"""Shared test helpers: DuckDB views over the stored tables and an exact
comparison of a Spark result with a SQL result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("transactions", "client_profiles", "produits", "agences", "temps", "transaction_feed")


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


def scale_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, decimal.Decimal):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__), str(x)) for x in row)


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def sql_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def assert_same(df, con, sql: str, ordered: bool = False) -> None:
    """The Spark DataFrame and the SQL give the same columns and rows
    (as multisets unless ``ordered``), values compared exactly."""
    cols, expected = sql_rows(con, sql)
    assert list(df.columns) == list(cols), (df.columns, cols)
    got = spark_rows(df)
    if not ordered:
        got = sorted(got, key=_key)
        expected = sorted(expected, key=_key)
    assert len(got) == len(expected), (len(got), len(expected))
    for g, e in zip(got, expected):
        assert g == e, (g, e)
