"""Shared fixtures: one local Spark session and the test-data folders.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01`` and
``sf0.1``; it has no default.
"""

from __future__ import annotations

import contextlib
import io
import os
import tempfile

import pytest

from graphloom.session import OUTPUT_CONF, build_session, ensure_checkpoint_dir


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", shuffle_partitions=4, app="graphloom-tests")
    scratch = tempfile.mkdtemp(prefix="graphloom-tests-", dir="/tmp")
    ensure_checkpoint_dir(s, scratch + "/checkpoints")
    s.conf.set(OUTPUT_CONF, scratch + "/tables")
    yield s


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf01(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture
def broadcasts():
    """How many broadcasts the plan of a DataFrame has."""
    def count(df) -> int:
        shown = io.StringIO()
        with contextlib.redirect_stdout(shown):
            df.explain()
        return shown.getvalue().count("BroadcastExchange")
    return count
