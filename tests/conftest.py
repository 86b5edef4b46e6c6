"""Shared fixtures for Spark sessions and input folders."""

import os
from pathlib import Path

import pytest

from skyledger.session import ROWS_PER_TASK, build_session
from tests.support.odd_airline import generate_edge_case_tables
from tests.support.tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def strained_spark(spark):
    """A session with a low hot-key threshold, auto-broadcast disabled, and a time zone with daylight saving time."""
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK, "40")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    return session


@pytest.fixture(scope="session")
def data_root():
    """The folder that holds the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("odd airline"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def inputs(spark, strained_spark, data_root, sample_dir, odd_dir):
    """The session and input folder for each test scenario. The ``untidy`` dataset contains nulls and duplicates."""
    return {
        "sample": (spark, sample_dir),
        "untidy": (spark, str(data_root / "odd")),
        "odd": (strained_spark, odd_dir),
    }
