"""Shared fixtures: the Spark session, sample tables and small synthetic market datasets."""

import os
from pathlib import Path

import pytest

from factorsieve.session import build_session
from tests.odd_market import generate_edge_case_tables
from tests.support import write_market


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            # Results must not depend on the session time zone, so test with one far from UTC.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample datasets sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_market(tmp_path_factory) -> str:
    return write_market(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_market(tmp_path_factory) -> str:
    return write_market(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def markets(samples, odd_market, empty_market) -> list[str]:
    """Return the paths of the sample, edge-case and empty datasets that every job must handle correctly."""
    return [str(samples / "sf0.01"), odd_market, empty_market]


@pytest.fixture
def market(tmp_path_factory):
    """Return a factory that writes a market dataset from rows and returns its path. Omitted tables are empty."""
    return lambda **tables: write_market(tmp_path_factory.mktemp("market"), **tables)
