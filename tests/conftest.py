"""Shared pytest fixtures for the Spark session and sample tables."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from clinlake import Run, build_session, load_contracts
from clinlake.operators.skew import MAX_BROADCAST_ROWS_SETTING, MIN_HOT_ROWS_SETTING
from clinlake.queries import DEMO
from clinlake.sinks.lake import Lake
from tests.awkward import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("clinlake-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def strained(spark):
    """Return a non-UTC, non-ANSI session that forces shuffle joins and skew handling even on small tables."""
    session = spark.newSession()
    session.conf.set(MIN_HOT_ROWS_SETTING, "10")
    session.conf.set(MAX_BROADCAST_ROWS_SETTING, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    session.conf.set("spark.sql.ansi.enabled", "false")
    return session


@pytest.fixture(params=["spark", "strained"])
def either_session(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def setups(spark, strained, awkward_dir):
    """Return a function mapping ``sample`` or ``awkward`` to a session and data directory. Every query runs on both."""
    return lambda name: (
        (spark, get_sample_data_dir("sf0.01"))
        if name == "sample"
        else (strained, awkward_dir)
    )


@pytest.fixture(params=["sample", "awkward"])
def setup(request, setups):
    return setups(request.param)


def get_sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return get_sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def contracts():
    return load_contracts()


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def run() -> Run:
    return Run(DEMO.run_date, DEMO.salt, "first")
