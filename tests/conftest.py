"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from adtally import build_session
from adtally.operators.joins import BROADCAST_LIMIT_SETTING
from tests.awkward_data import make_edge_case_datasets
from tests.support import write_datasets


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Use a zone with daylight saving time to verify that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        # The tests run thousands of tiny jobs, so compilation time outweighs execution time.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.driver.memory": "4g",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_data():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_data():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return write_datasets(tmp_path_factory.mktemp("awkward"), make_edge_case_datasets())


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_datasets(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["medium_data", "awkward_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request, spark):
    """Run a test once with the default join settings and once with broadcast joins disabled."""
    settings = {
        BROADCAST_LIMIT_SETTING: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    if request.param == "shuffle":
        for key, value in settings.items():
            spark.conf.set(key, value)
    yield request.param
    for key in settings:
        spark.conf.unset(key)
