"""Shared Spark session and table folders for the tests.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR. If the
session has no shared folder (spark.checkpoint.dir), the tests give it a fresh
temporary one, as a local run needs nothing more.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(name: str) -> str:
    """A table folder under TEST_DATA_DIR; tests of a folder that is absent are skipped."""
    path = os.path.join(data_dir(), name)
    if not os.path.isdir(path):
        pytest.skip(f"no {name} tables under TEST_DATA_DIR")
    return path


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[8]")
               .appName("slotlens-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="slotlens-tests-"))
    yield session
    session.stop()
