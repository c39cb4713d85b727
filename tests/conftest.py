"""Shared Spark session and dataset fixtures."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from loglens.operators import ordered
from loglens.session import SESSION_SETTINGS
from tests import awkward_data


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a local session. Its time zone's half-hour offset and DST must not affect results."""
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=SESSION_SETTINGS)
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def thin_slices(monkeypatch: pytest.MonkeyPatch) -> None:
    """Force even keys with few rows to be split into slices, as hot keys are."""
    monkeypatch.setattr(ordered, "CANDIDATE_SHARE", 1000)
    monkeypatch.setattr(ordered, "MIN_CUTS_PER_KEY", 1)


@pytest.fixture(scope="session")
def recorded() -> str:
    """Return the path to realistic datasets covering four days."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large() -> str:
    """Return the path to datasets large enough to measure model accuracy."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to small datasets with boundary values, ties, nulls and unusual text."""
    return awkward_data.write_datasets(
        tmp_path_factory.mktemp("awkward"), awkward_data.build_datasets()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to an empty version of every dataset."""
    return awkward_data.write_datasets(tmp_path_factory.mktemp("empty"), {})
