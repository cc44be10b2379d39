"""Helpers to compare a Spark DataFrame with a DuckDB query as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ["train_flights", "test_flights", "movement_csv_lines", "run_options", "documents", "labels"]


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR, no default)."""
    return os.environ["TEST_DATA_DIR"]


def sf_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of the folder registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits) + 0.0
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def rows_of_spark(df, digits: int = 6) -> list[tuple]:
    return [tuple(_norm(x, digits) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str, digits: int = 6) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    cols = rel.columns
    return cols, [tuple(_norm(x, digits) for x in r) for r in rel.fetchall()]


def _key(row):
    return tuple((x is None, "" if x is None else str(type(x).__name__), str(x)) for x in row)


def assert_same_rows(df, con, sql: str, digits: int = 6) -> None:
    """Same column names and the same multiset of (rounded) rows."""
    cols, expected = rows_of_duck(con, sql, digits)
    assert df.columns == cols, f"columns differ: {df.columns} vs {cols}"
    got = rows_of_spark(df, digits)
    assert len(got) == len(expected), f"row count {len(got)} vs {len(expected)}"
    g, e = sorted(got, key=_key), sorted(expected, key=_key)
    for a, b in zip(g, e):
        assert a == b, f"row differs:\n spark {a}\n duck  {b}"
