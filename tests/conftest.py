"""Shared fixtures: one local Spark session and a DuckDB runner for the SQL checks."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from touchline.session import build_session
from touchline.sources.tables import SCHEMAS

TABLES = list(SCHEMAS)


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="touchline-test-ckpt-")
    session = build_session("local[4]", "touchline-tests", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": ckpt})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(data_dir)
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v, digits=None):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits) if digits is not None else v
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return _norm(tuple(v), digits)
    return v


def _sort_key(row):
    return _key(tuple(_norm(x, 4) for x in row))


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same_rows(spark_df, data_dir: str, sql: str, rel_tol: float = 1e-6):
    """Spark result equals the SQL result as a multiset of rows (floats within tolerance)."""
    cols, expected = run_sql(data_dir, sql)
    assert list(spark_df.columns) == list(cols), (spark_df.columns, cols)
    got = [tuple(r) for r in spark_df.collect()]
    assert len(got) == len(expected), (len(got), len(expected))
    g = sorted((tuple(_norm(x) for x in r) for r in got), key=_sort_key)
    e = sorted((tuple(_norm(x) for x in r) for r in expected), key=_sort_key)
    for a, b in zip(g, e):
        assert len(a) == len(b)
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, (float, int)):
                assert math.isclose(x, y, rel_tol=rel_tol, abs_tol=1e-6), (a, b)
            elif isinstance(y, float) and isinstance(x, int):
                assert math.isclose(x, y, rel_tol=rel_tol, abs_tol=1e-6), (a, b)
            else:
                assert x == y, (a, b)
