"""Shared pytest fixtures for the SparkSession and test data directories."""

from __future__ import annotations

import os
import uuid

import pytest

from forecourt.session import build_session
from forecourt.sources.namespace import Namespace
from tests import samples
from tests.support import LARGE_TABLE_SETTINGS, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_TABLE_SETTINGS):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request, spark):
    """Run a test with both the small-table and large-table query plans."""
    with settings(spark, LARGE_TABLE_SETTINGS if request.param == "large" else {}):
        yield


@pytest.fixture
def target(spark, tmp_path):
    return Namespace(spark, f"test_{uuid.uuid4().hex}", str(tmp_path / "target"))


@pytest.fixture(scope="session")
def dealer_dir():
    """Return the path to a realistic dealer dataset with 20,000 staging rows."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return samples.write_folder(
        tmp_path_factory.mktemp("odd"), samples.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return samples.write_folder(tmp_path_factory.mktemp("empty"), {})
