"""Shared fixtures: one local Spark session and DuckDB views over the test tables."""

from __future__ import annotations

import glob
import os

import duckdb
import pytest

from streamkit.session import build_session


def data_dir() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", shuffle_partitions=8, app="streamkit-tests")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def tables():
    """``tables(name)`` gives the folder of a data set: ``sf0.01``, ``odd``, ..."""
    return lambda name: os.path.join(data_dir(), name)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for p in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(p)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{p}')")
    return con
