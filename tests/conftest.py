"""Shared fixtures: the Spark session and the input snapshots for query tests."""

import os
from pathlib import Path

import pytest

from skyledger.session import build_session
from skyledger.sources.dimensions import read_stations, read_weather_codes
from skyledger.sources.folders import Folder
from skyledger.sources.warehouse import Warehouse
from tests import awkward_data
from tests.support import write_snapshot


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.shuffle.partitions": "3",
        # Use a time zone with DST to expose any accidental conversion of wall-clock timestamps.
        "spark.sql.session.timeZone": "Europe/Bucharest",
    }
    session = build_session(cores=4, settings=settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_snapshot(tmp_path_factory.mktemp("awkward"), **awkward_data.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_snapshot(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, tmp_path / "out")


@pytest.fixture
def warehouse(spark, folder):
    return Warehouse(folder, read_stations(spark), read_weather_codes(spark))


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
