"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from dipwatch.runtime import build_session
from tests import messy
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A local session in a time zone with daylight saving, to catch results that depend on the session time zone."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


def _sample_data_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.001 and sf0.01.",
            returncode=4,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def sample_dir():
    """An input directory with realistic sample tables for about 120 games."""
    return _sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def tiny_dir():
    """An input directory with realistic sample tables for a dozen games."""
    return _sample_data_path("sf0.001")


@pytest.fixture(scope="session")
def messy_tables():
    """Small tables with many nulls, duplicates, ties, boundary values and malformed strings."""
    return messy.make_tables(seed=1)


@pytest.fixture(scope="session")
def messy_dir(messy_tables, tmp_path_factory):
    """An input directory containing the messy tables."""
    return write_tables(tmp_path_factory.mktemp("messy"), **messy_tables)


@pytest.fixture
def out(tmp_path):
    """The path of an output directory that does not exist yet."""
    return str(tmp_path / "out")
