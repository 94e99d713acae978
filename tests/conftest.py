"""Shared fixtures: one local Spark session and the sample data folders."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

from bridgeflow.session import build_session

sys.path.insert(0, os.path.dirname(__file__))


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="bridgeflow-test-ckpt-")
    session = build_session("local[4]", 8, app_name="bridgeflow-tests",
                            extra={"spark.checkpoint.dir": ckpt, "spark.driver.memory": "4g"})
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def sf0001() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
