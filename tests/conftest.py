"""Shared fixtures for the Spark session and source data folders."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from tallyhouse.session import start_session
from tests import datasets
from tests.running import routes_of_large_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    folder = tmp_path_factory.mktemp("spark")
    session = start_session(
        # Retry failed tasks, as a cluster would.
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # Disable the C2 JIT compiler: its overhead outweighs the benefit for thousands of tiny jobs.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.checkpoint.dir": str(folder / "shared"),
            "spark.sql.warehouse.dir": str(folder / "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark):
    with routes_of_large_tables(spark):
        yield


@pytest.fixture(params=["small", "large"])
def at_both_sizes(request):
    """Run a test twice: with default settings, and with ``as_if_large`` forcing the large-table code paths."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture(scope="session")
def small() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return datasets.write_source_folder(
        tmp_path_factory.mktemp("awkward"), datasets.make_edge_case_tables(), files=3
    )


@pytest.fixture(scope="session")
def blank(tmp_path_factory) -> str:
    return datasets.write_source_folder(
        tmp_path_factory.mktemp("blank"), datasets.make_null_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return datasets.write_source_folder(tmp_path_factory.mktemp("empty"), {})
