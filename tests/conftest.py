"""Shared fixtures: one local Spark session and DuckDB views over the test tables.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` table folders
comes from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import glob
import os
import tempfile

import duckdb
import pytest

from termflow.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="termflow-tests", shuffle_partitions=4, driver_memory="4g")
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="termflow-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_small() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf_medium() -> str:
    return os.path.join(data_root(), "sf0.01")


def duck_for(folder: str, pattern: str = "*.parquet") -> duckdb.DuckDBPyConnection:
    """DuckDB with a view for every table of the folder; a table in several files is given by ``pattern``."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(folder, pattern)):
        name = os.path.relpath(path, folder).split(".parquet")[0]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture()
def scratch(tmp_path) -> str:
    return str(tmp_path)
