"""Shared fixtures for Spark sessions and study datasets."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from clutchwork.operators.skew import MIN_HEAVY_ROWS_CONF
from clutchwork.session import build_session
from tests.odd_study import write_edge_case_study
from tests.support import write_study


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    # On data this small, the JVM's optimising JIT compiler costs more time than it saves.
    os.environ.setdefault(
        "SPARK_SUBMIT_OPTS", "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    )
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.retainedExecutions": "5",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.maxMetadataStringLength": "2000",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def crowded_spark(spark) -> SparkSession:
    """Return a session that simulates large data by lowering the skew threshold and disabling auto-broadcast joins."""
    session = spark.newSession()
    session.conf.set(MIN_HEAVY_ROWS_CONF, "20")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def larger_sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_edge_case_study(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_study(tmp_path_factory.mktemp("empty"))
