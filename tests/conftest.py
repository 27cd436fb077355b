"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from rollbook.session import build_session
from tests.odd_tables import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        # The data is tiny, so whole-stage code generation would take longer than running the stages.
        "spark.sql.codegen.wholeStage": "false",
        "spark.buffer.pageSize": "1m",
        "spark.sql.shuffle.partitions": "2",
        "spark.default.parallelism": "2",
        "spark.rollbook.schoolGroups": "2",
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the session time zone.
        "spark.sql.session.timeZone": "Australia/Adelaide",
    }
    # Eight cores, and up to two attempts per task.
    session = build_session("local[8, 2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark settings for the duration of one test."""
    original_values = {}

    def override_settings(overrides):
        for name, value in overrides.items():
            original_values.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_values.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(scope="session")
def small_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    """Path to a dataset large enough to measure the accuracy of models and estimates."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def mixed_dir(spark, small_dir, tmp_path_factory):
    """Path to the small dataset combined with the edge-case schools."""
    tables = {
        name: pq.read_table(f"{small_dir}/{name}.parquet").to_pylist() + rows
        for name, rows in generate_edge_case_tables().items()
    }
    return write_tables(tmp_path_factory.mktemp("mixed"), tables)


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    """Path to a dataset containing only the edge-case schools."""
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})
