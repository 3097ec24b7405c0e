"""Shared fixtures: one local session for the whole run and the test-data folders."""

from __future__ import annotations

import os

import pytest

from fleetlens.session import build_session
from tests.helpers import data_root


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        master="local[8]",
        app_name="fleetlens-tests",
        shuffle_partitions=8,
        extra_conf={"spark.driver.memory": "8g"},
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(data_root(), "sf0.01")
