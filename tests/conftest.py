"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from orderlens.session import build_session
from tests import shops
from tests.support import as_if_large, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    options = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        # Use a time zone with DST to expose timestamps that are not treated as wall-clock time.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def large_data_paths(spark) -> Iterator[None]:
    with as_if_large(spark):
        yield


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if not (root := os.environ.get("TEST_DATA_DIR")):
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return os.path.join(root, "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("messy"), shops.messy())


@pytest.fixture(scope="session")
def seven_orders_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("seven"), shops.seven_orders())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})
