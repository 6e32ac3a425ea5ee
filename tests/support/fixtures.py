"""Pytest fixtures for the Spark session and the sample, edge-case and empty datasets."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.support.awkward import make_edge_case_tables
from tests.support.books import write_tables
from tests.support.session import local_session


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = local_session()
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the sample data directory: a few thousand realistic claims and related tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the sample tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a data directory where every table except `saved_filters` is empty."""
    saved_filters = make_edge_case_tables()["saved_filters"]
    return write_tables(
        tmp_path_factory.mktemp("empty"), {"saved_filters": saved_filters}
    )


@pytest.fixture(scope="session", params=["sample_dir", "awkward_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample and edge-case data directories."""
    return request.getfixturevalue(request.param)
