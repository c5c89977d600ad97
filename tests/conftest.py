"""Shared fixtures: one local Spark session and the test data folders.

TEST_DATA_DIR names the folder that holds sf0.001, sf0.01, sf0.1 and odd.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from cardpulse.session import build_session


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_folder(name: str) -> str:
    return os.path.join(data_dir(), name)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session(app_name="cardpulse-tests", master="local[4]", conf=conf)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getConf().get("spark.checkpoint.dir", None):
        # No cluster folder is named: use a fresh scratch folder of our own.
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cardpulse-tests-", dir="/tmp"))
    return session


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="cardpulse-run-", dir="/tmp")
