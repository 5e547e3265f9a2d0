"""Shared fixtures: one local Spark session and the test data folders."""

from __future__ import annotations

import os

import pytest

from ledgerline.session import local_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8, shuffle_partitions=8, app="ledgerline-tests")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def root() -> str:
    return data_root()
