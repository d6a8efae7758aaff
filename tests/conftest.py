"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os

import pytest

from martwright.session import create_session
from martwright.sources.warehouse import Warehouse
from tests.awkward_data import generate_edge_case_tables
from tests.support import large_cluster_paths, write_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = create_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(base_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(base_dir / "catalog"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "mart"))


def get_test_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir():
    return get_test_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return get_test_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return get_test_data_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_data_dir(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_data_dir(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_large(spark):
    with large_cluster_paths(spark):
        yield
