"""Shared fixtures: the Spark session and the data directories for end-to-end query tests."""

import os
from pathlib import Path

import pytest

from tallybox.session import build_session
from tallybox.sources.tables import read_table
from tests.support import awkward
from tests.support.build import write_table


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="awkward,sf0.01",
        help="data folders to check whole queries on: awkward, empty, or any folder in TEST_DATA_DIR",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        metafunc.parametrize(
            "data_dir", metafunc.config.getoption("tables").split(","), indirect=True
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.buffer.pageSize": "1m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # Deliberately far from UTC: results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session(spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    directory = tmp_path_factory.mktemp("awkward")
    for name, rows in awkward.TABLES.items():
        write_table(directory, name, rows)
    return str(directory)


@pytest.fixture(scope="session")
def table(spark, awkward_dir):
    """Return a function that reads an edge-case table by name."""
    return lambda name: read_table(spark, awkward_dir, name)


@pytest.fixture
def settings(spark):
    """Yield a function that overrides the session config for the duration of one test."""
    original_conf = {}

    def override_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    directory = tmp_path_factory.mktemp("empty")
    for name in awkward.TABLES:
        write_table(directory, name, [])
    return str(directory)


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="module")
def data_dir(request):
    if request.param in ("awkward", "empty"):
        return request.getfixturevalue(f"{request.param}_dir")
    return str(Path(os.environ["TEST_DATA_DIR"], request.param))
