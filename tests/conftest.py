"""Shared fixtures for the Spark session, lakes and test data directories."""

import os
from contextlib import ExitStack

import pytest

from larder.session import build_session, default_settings
from larder.storage.lake import Lake
from tests.odd_tables import generate_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    # Allow one retry per task, since failed tasks are retried on a cluster.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture(scope="session")
def sample_tables():
    """Return a directory of realistic sample tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory):
    """Return a directory of small edge-case tables with nulls, duplicates and extreme values."""
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    """Return a directory of empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def session_settings(spark):
    """Yield a function that sets Spark configs for one test, provided they are still at their defaults."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(default_settings(spark, settings))


@pytest.fixture
def without_broadcasts(session_settings):
    """Disable automatic broadcast joins to simulate tables that outgrow the threshold on a cluster."""
    session_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
