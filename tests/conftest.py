"""Shared fixtures: one local Spark session and DuckDB over the stored test tables."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from pagemill.schemas import TABLES
from pagemill.session import local_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8, partitions=8, app="pagemill-tests", folder=tempfile.mkdtemp(prefix="pagemill-test-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def duck(base: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with one view per stored table of ``base``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(base, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def rows(df) -> list[tuple]:
    """Spark rows as plain tuples, sorted so that order-free results compare equal."""
    return sorted((tuple(r) for r in df.collect()), key=_key)


def duck_rows(con, sql: str) -> list[tuple]:
    return sorted((tuple(r) for r in con.execute(sql).fetchall()), key=_key)


def _key(row):
    return tuple((v is None, repr(type(v)), v if v is not None else 0) for v in row)


def normalise(value):
    """Compare numbers by value and lists element-wise across the two engines."""
    if isinstance(value, list):
        return [normalise(v) for v in value]
    if isinstance(value, float):
        return round(value, 9)
    return value
