"""Shared fixtures: one local Spark session and the test-table folders.

The folder holding the sf0.001, sf0.01 and sf0.1 table sets comes from the
``TEST_DATA_DIR`` environment variable."""

from __future__ import annotations

import os
import tempfile

import pytest

from callboard.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding the test tables")
    return root


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", shuffle_partitions=4)
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="callboard-test-ckpt-"))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture()
def scratch(spark) -> str:
    return tempfile.mkdtemp(prefix="callboard-test-")
