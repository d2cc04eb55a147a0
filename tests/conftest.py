"""Shared test fixtures. The TEST_DATA_DIR environment variable points to the sample datasets."""

from __future__ import annotations

import os

import pytest

from runcast import build_session

pytest.register_assert_rewrite("tests.comparing", "tests.model_checks")


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "4", "spark.driver.memory": "6g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _dataset_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_data() -> str:
    return _dataset_path("sf0.001")


@pytest.fixture(scope="session")
def sample_data() -> str:
    return _dataset_path("sf0.01")


@pytest.fixture(scope="session")
def odd_data() -> str | None:
    """Path to the sample dataset with extra nulls, duplicate rows and duplicate keys, or None if unavailable."""
    return _dataset_path("odd") if os.path.isdir(_dataset_path("odd")) else None


@pytest.fixture(scope="session")
def spread_spark(spark):
    """A session that plans small tables like large ones, with auto-broadcast and partition coalescing disabled.

    Its time zone has an unusual UTC offset and daylight saving time, neither of which should affect any result.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.session.timeZone", "Pacific/Chatham")
    return session


@pytest.fixture(params=["spark", "spread_spark"])
def either_spark(request):
    return request.getfixturevalue(request.param)
