"""Shared fixtures for the Spark session and input data directories."""

import os
from pathlib import Path

import pytest

from billweave.session import build_session, session_settings
from billweave.sources.scratch import scratch_scope
from tests.awkward import generate_edge_case_tables
from tests.support import write_inputs

SPARK_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-Xms3g -XX:+UseParallelGC -XX:MetaspaceSize=512m -XX:ReservedCodeCacheSize=512m",
    # The tests run thousands of tiny tasks, each of which would otherwise zero out a large memory page.
    "spark.buffer.pageSize": "2m",
}


@pytest.fixture(scope="session")
def spark():
    """Create a local Spark session that retries failed tasks, as a cluster would."""
    session = build_session("local[*,2]", SPARK_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(autouse=True)
def free_scratch_tables():
    with scratch_scope():
        yield


@pytest.fixture
def as_if_large(spark):
    """Disable auto-broadcast joins and AQE partition coalescing so small inputs are planned like large ones."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture(scope="session")
def small_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_inputs(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    """Parametrize a test over the realistic and edge-case datasets."""
    return request.getfixturevalue(request.param)
