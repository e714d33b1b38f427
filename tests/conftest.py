"""Shared SparkSession and dataset fixtures."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from beatgrid.operators.lookup import BROADCAST_LIMIT_SETTING
from beatgrid.session import build_session
from beatgrid.warehouse.city import RawCity
from tests.awkward import build_edge_case_tables
from tests.support import data_folder, write_city


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "beatgrid-tests",
        {
            # Retry failed tasks once to mimic cluster behavior.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Use a large UTC offset to expose any dependence on the time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.fixture
def as_if_huge(configure: Callable[[str, str], None]) -> None:
    """Disable broadcasts and shuffle partition coalescing so small inputs exercise the large-data code paths."""
    configure(BROADCAST_LIMIT_SETTING, "0")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture(scope="session")
def generated() -> str:
    """Return the path to a generated dataset large enough to train the models."""
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def generated_city(spark: SparkSession, generated: str) -> RawCity:
    return RawCity.of(spark, generated)


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to a small city dataset of edge cases."""
    return write_city(tmp_path_factory.mktemp("awkward"), **build_edge_case_tables())


@pytest.fixture(scope="session")
def awkward_city(spark: SparkSession, awkward: str) -> RawCity:
    return RawCity.of(spark, awkward)


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to a dataset of empty tables."""
    return write_city(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def empty_city(spark: SparkSession, empty: str) -> RawCity:
    return RawCity.of(spark, empty)


@pytest.fixture(params=["generated", "awkward", "empty"])
def dataset(request: pytest.FixtureRequest) -> tuple[str, RawCity]:
    """Return the path and `RawCity` for each of the three datasets."""
    return request.getfixturevalue(request.param), request.getfixturevalue(
        f"{request.param}_city"
    )
