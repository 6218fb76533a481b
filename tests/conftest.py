"""Shared fixtures: one local Spark session and the stored test tables.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01`` and
``sf0.1``.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession



@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="draftwise-test-")
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("draftwise-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getConf().get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(scratch + "/checkpoints")
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_small(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def sf_mid(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture()
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="draftwise-out-")
