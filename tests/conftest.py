"""Shared fixtures: one local Spark session and the test table folders."""

from __future__ import annotations

import tempfile

import pytest
from helpers import data_root

from skein.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        app_name="skein-tests",
        master="local[8]",
        shuffle_partitions=8,
    )
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="skein-test-checkpoints-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_root() -> str:
    return data_root("sf0.001")


@pytest.fixture(scope="session")
def odd_root() -> str:
    return data_root("odd")
