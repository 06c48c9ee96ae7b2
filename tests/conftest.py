"""Shared fixtures: one local Spark session and the folders of recorded tables."""

from __future__ import annotations

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(__file__))

from eventflow.session import build_session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoints = tmp_path_factory.mktemp("checkpoints")
    session = build_session(master="local[4]", shuffle_partitions=8,
                            conf={"spark.checkpoint.dir": str(checkpoints)})
    yield session
    session.stop()
