"""Shared fixtures: one local Spark session, the test landing folders, DuckDB views."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

LANDED_TABLES = ["commodity_dim", "contract_bars", "contract_calendar", "fetch_runs", "fetch_windows", "futures_bars",
                 "fx_quotes", "indicator_catalog", "indicator_payloads", "table_payloads"]


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[*]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    """The small landing copy with nulls, repeated rows and repeated keys."""
    return os.path.join(data_dir(), "odd")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for table in LANDED_TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{root}/{table}.parquet')")
    return con


def _norm(value):
    if isinstance(value, float):
        return ("nan",) if math.isnan(value) else ("f", value)
    if value is None or (not isinstance(value, (list, dict, tuple, str)) and pd.isna(value)):
        return ("null",)
    if hasattr(value, "isoformat"):
        return ("t", value.isoformat())
    return ("v", value)


def _key(row):
    out = []
    for v in row:
        n = _norm(v)
        out.append((n[0], round(n[1], 6) if n[0] == "f" else (n[1] if len(n) > 1 else "")))
    return tuple(str(x) for x in out)


def _close(a, b) -> bool:
    na, nb = _norm(a), _norm(b)
    if na[0] == "f" and nb[0] == "f":
        return math.isclose(na[1], nb[1], rel_tol=1e-9, abs_tol=1e-9)
    if na[0] == "f" and nb[0] == "v" or na[0] == "v" and nb[0] == "f":
        return math.isclose(float(na[1]), float(nb[1]), rel_tol=1e-9, abs_tol=1e-9)
    return na == nb


def assert_same_rows(actual: list[tuple], expected: list[tuple], columns: list[str]):
    """Multiset equality of rows, doubles compared with a relative tolerance."""
    assert len(actual) == len(expected), f"row counts differ: {len(actual)} vs {len(expected)}"
    a = sorted(actual, key=_key)
    e = sorted(expected, key=_key)
    for ra, re_ in zip(a, e):
        for name, x, y in zip(columns, ra, re_):
            assert _close(x, y), f"column {name}: {x!r} != {y!r}\n spark {ra}\n sql   {re_}"


def _plain(v):
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(_plain(v) for v in r) for r in df.collect()]


def sql_rows(con, sql: str) -> list[tuple]:
    return [tuple(_plain(v) for v in r) for r in con.execute(sql).fetchall()]
