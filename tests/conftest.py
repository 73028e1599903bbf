"""Shared fixtures for Spark sessions and input data directories."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.small_fleet import generate_small_fleet_tables
from tests.support import TIME_ZONE, session_with_limit, write_fleet
from wearwatch.session import build_session


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Provide a session where every test series fits in one task, using a time zone with DST transitions."""
    config = {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.sql.session.timeZone": TIME_ZONE,
        "spark.driver.memory": "4g",
    }
    session = build_session("local[*]", config)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def splitting_spark(spark: SparkSession) -> SparkSession:
    """Provide a session where only the small fleet's test rig exceeds the per-task row limit."""
    return session_with_limit(spark, 1200)


@pytest.fixture(scope="session", params=["whole", "split"])
def either_spark(
    request: pytest.FixtureRequest, spark: SparkSession, splitting_spark: SparkSession
) -> SparkSession:
    """Parametrize a test over ``spark`` and ``splitting_spark``."""
    return spark if request.param == "whole" else splitting_spark


@pytest.fixture(scope="session")
def fleet_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the ``small_fleet`` tables to a temporary directory and return its path."""
    return write_fleet(
        tmp_path_factory.mktemp("fleet"), **generate_small_fleet_tables()
    )


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of the smallest sample dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR names no folder of sample tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
