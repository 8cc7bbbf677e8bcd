"""Fixtures for the shared Spark session, sample snapshots, and a per-test warehouse."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from comanda.session import build_session
from comanda.storage.warehouse import Warehouse
from comanda.streaming.runner import StreamRun
from tests.awkward_snapshot import generate_edge_case_tables
from tests.support import write_snapshot


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a time zone with DST to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample snapshots sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Write a small snapshot with many nulls, duplicates, ties and malformed values."""
    return write_snapshot(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
    )


@pytest.fixture(params=["awkward", "sf0.01"])
def snapshot(request, awkward, samples) -> str:
    """Parametrize a test over the edge-case snapshot and a realistic sample."""
    return awkward if request.param == "awkward" else str(samples / request.param)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def run(warehouse, tmp_path) -> StreamRun:
    return StreamRun(warehouse, str(tmp_path / "checkpoint"), state_partitions=2)
