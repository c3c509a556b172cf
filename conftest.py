"""Shared fixtures: one local Spark session and the test-table folders."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.abspath(__file__))
sys.path.insert(0, ROOT)
# Python workers import the library as well.
os.environ["PYTHONPATH"] = os.pathsep.join([ROOT, os.environ.get("PYTHONPATH", "")])


@pytest.fixture(scope="session")
def spark():
    from keyedstreams.session import build_session
    # The jobs keep their state below spark.checkpoint.dir; give the tests a
    # folder of their own when the installation does not name one.
    probe = build_session("local[4]", "keyedstreams-tests", 8)
    if not probe.conf.get("spark.checkpoint.dir", None):
        probe.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ks-tests-"))
    yield probe


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root):
    return os.path.join(data_root, "odd")
