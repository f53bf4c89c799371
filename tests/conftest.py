"""Shared fixtures: one local Spark session and the sample data folders.

The folder holding the sample data (with ``sf0.001``, ``sf0.01``, ``sf0.1``
and ``odd`` inside) comes from the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from classlake.session import configure


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding the sample data")
    return root


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (SparkSession.builder.master("local[8]")
               .appName("classlake-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.driver.memory", "8g")
               .config("spark.sql.warehouse.dir", os.path.join(run, "warehouse"))
               .config("spark.checkpoint.dir", os.path.join(run, "checkpoints"))
               .config("spark.local.dir", os.path.join(run, "local"))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    session.conf.set("spark.classlake.store.dir", os.path.join(run, "store"))
    configure(session)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def small():
    return data_dir("sf0.001")
