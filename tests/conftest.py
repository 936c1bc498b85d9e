"""Shared pytest fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.messy_tables import write_messy_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        # On small test tables, JIT-optimising generated code and capturing call sites cost more than the queries.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def set_conf(spark):
    """Override Spark session config for one test and restore it on teardown."""
    original_conf = {}

    def apply_overrides(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_overrides
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("messy")
    write_messy_tables(output_dir)
    return str(output_dir)


@pytest.fixture
def root(tmp_path) -> str:
    return str(tmp_path)
