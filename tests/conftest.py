"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from velocam.session import local_session


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="velocam-test-ckpt-", dir="/tmp")
    session = local_session(cores=8, shuffle_partitions=8, checkpoint_dir=checkpoints)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table sets."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def workdir() -> str:
    """A new scratch folder for one test."""
    return tempfile.mkdtemp(prefix="velocam-test-", dir="/tmp")
