"""Shared fixtures: one local session for the whole test run and the test-data folders."""

from __future__ import annotations

import os
import tempfile
import time

os.environ["TZ"] = "UTC"
time.tzset()

import pytest

from shoplake.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "shoplake-tests", **{"spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shoplake-ckpt-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")
