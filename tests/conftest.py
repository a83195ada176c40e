"""Shared pytest fixtures for the Spark session and input data."""

import os
from pathlib import Path

import pytest

from stallbook.session import start_session
from tests.comparing import Expected
from tests.tables import generate_edge_case_tables, write_input_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Spark session in a time zone with daylight saving time, which must not affect results."""
    session = start_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Path to a sample dataset with 18 months of a small seller's exports."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def sample_expected(sample_dir) -> Expected:
    return Expected(sample_dir)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Path to a few hundred edge-case rows: blanks, malformed values, duplicates and conflicts."""
    return write_input_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def awkward_expected(awkward_dir) -> Expected:
    return Expected(awkward_dir)
