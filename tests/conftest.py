"""Shared Spark session and dataset fixtures."""

import os
from pathlib import Path

import pytest

from rentroll.session import start_session
from rentroll.sources.warehouse import Warehouse
from tests.support import awkward


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A session with task retries and a daylight saving time zone, since no result may depend on the time zone."""
    session = start_session(
        {
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Atlantic/Azores",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("spark-tables")),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Yield a function that overrides session settings for the duration of one test."""
    original_values = {}

    def override_settings(overrides):
        for name, value in overrides.items():
            original_values.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_values.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture(scope="session")
def small_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return awkward.write_dataset(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session", params=["sample_dir", "awkward_dir"])
def data_dir(request):
    """A realistic dataset, and a small edge-case dataset with ties, nulls, duplicates and boundary values."""
    return request.getfixturevalue(request.param)
