"""Shared fixtures for the Spark session and input locations."""

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from callgauge.session import build_session
from tests.awkward import make_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Yield a local session in a time zone with DST; results must not depend on the time zone."""
    settings = {
        "spark.master": "local[4]",
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("callgauge tests", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, object], None]]:
    """Override session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the location of a realistic dataset of about 60,000 reports."""
    if not (data_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Return the location of a dataset with many nulls, duplicates, ties and malformed values."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Return the location of a dataset of empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward"])
def location(request) -> str:
    """Parametrize a test over the realistic and edge-case datasets."""
    return request.getfixturevalue(request.param)
