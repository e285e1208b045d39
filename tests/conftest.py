"""Shared fixtures: one local Spark session for the test run and the test-data folders."""

from __future__ import annotations

import collections
import os
import tempfile

import duckdb
import pytest

from podium.schema import MODEL_TABLES
from podium.session import build_session

TABLES = (*MODEL_TABLES, "result_lines")


def data_dir(scale: str) -> str:
    """Folder of one scale (``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="podium-tests-")


@pytest.fixture(scope="session")
def spark(scratch):
    session = build_session(
        "podium-tests",
        master="local[*]",
        conf={
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
        },
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with every table of ``folder`` registered as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return con


def bag(rows) -> collections.Counter:
    """Rows as a multiset of tuples (order ignored)."""
    return collections.Counter(tuple(r) for r in rows)
