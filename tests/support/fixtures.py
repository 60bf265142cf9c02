"""Pytest fixtures for the Spark session and test datasets."""

import os
from contextlib import contextmanager

import pytest

from quotemill.operators.joins import BROADCAST_LIMIT_SETTING
from quotemill.session import build_session
from tests.support import samples


@contextmanager
def settings(spark, changed):
    original_conf = {name: spark.conf.get(name, None) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@pytest.fixture(scope="session")
def spark():
    # Allow two attempts per task, and use a time zone far from UTC to expose zone-dependent dates.
    session = build_session(
        "local[4,2]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_large(spark):
    """Disable broadcast joins and partition coalescing to exercise the large-data code paths."""
    overrides = {
        BROADCAST_LIMIT_SETTING: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, overrides):
        yield


def _sample_collection_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir():
    return _sample_collection_path("sf0.001")


@pytest.fixture(scope="session")
def data_dir():
    return _sample_collection_path("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return _sample_collection_path("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return samples.write_collection(
        tmp_path_factory.mktemp("odd"), **samples.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return samples.write_collection(tmp_path_factory.mktemp("empty"))
