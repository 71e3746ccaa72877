"""Shared fixtures. TEST_DATA_DIR points to the directory containing the sample datasets."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from registrail.operators import ordered
from registrail.session import start_session
from tests.odd_tables import write_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = start_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "6g",
            # The optimizing JIT compiler costs more than it saves on thousands of tiny jobs.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            # Use a time zone with daylight saving time; results must not depend on it.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="class")
def many_slices(spark):
    """Split even keys with few rows into slices, and stop AQE from coalescing their partitions."""
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, "false")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ordered, "MIN_SLICE_ROWS", 2)
        patch.setattr(ordered, "SAMPLES_PER_SLICE", 2)
        yield
    spark.conf.unset(config_key)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """A dataset that is empty except for column metadata for two countries."""
    column_metadata = [
        {"table_name": name, "ordinal": 1, "column_name": "name", "data_type": "STRING"}
        for name in ("KE_DATA", "UG_DATA")
    ]
    return write_tables(tmp_path_factory.mktemp("empty"), table_columns=column_metadata)
