"""Shared Spark session for the tests (local mode, UTC, a scratch checkpoint folder)."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import SparkSession

from kelvin.session import ensure_conf


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="kelvin-tests-")
    session = (SparkSession.builder.master("local[4]").appName("kelvin-tests")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.driver.memory", "4g")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", f"{scratch}/checkpoints")
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    ensure_conf(session)
    yield session
    session.stop()


@pytest.fixture
def scratch_dir():
    """A fresh folder for one test's output."""
    return tempfile.mkdtemp(prefix="kelvin-test-")
