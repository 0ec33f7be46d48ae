"""Shared fixtures: one local Spark session and the test-table folders.

The folder holding the sf0.001, sf0.01 and sf0.1 table sets is read from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


def data_dir() -> str:
    value = os.environ.get("TEST_DATA_DIR")
    if not value:
        pytest.skip("TEST_DATA_DIR is not set")
    return value


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    repo = str(Path(__file__).resolve().parents[1])
    os.environ["PYTHONPATH"] = os.pathsep.join(
        p for p in [repo, os.environ.get("PYTHONPATH", "")] if p)
    session = (SparkSession.builder.master("local[4]")
               .appName("tributary-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tributary-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_root():
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture(scope="session")
def medium_root():
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def odd_root():
    root = os.path.join(data_dir(), "odd")
    if not os.path.isdir(root):
        pytest.skip("no odd table set")
    return root


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="tributary-test-")
