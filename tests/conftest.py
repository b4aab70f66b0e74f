"""Shared fixtures: one local Spark session and the small test tables."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))
sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from postpulse.session import build_session

    session = build_session(
        "local[4]",
        app_name="postpulse-tests",
        **{"spark.sql.shuffle.partitions": "4", "spark.default.parallelism": "4"},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="postpulse-tests-"))
    yield session


@pytest.fixture(scope="session")
def tables_dir():
    from support import data_dir

    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def duck(tables_dir):
    from support import duckdb_with_tables

    return duckdb_with_tables(tables_dir)


@pytest.fixture()
def scratch():
    """A fresh folder for one test's outputs."""
    return tempfile.mkdtemp(prefix="postpulse-test-")
