"""Shared Spark session and test data fixtures."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.made_up_tables import write_synthetic_tables
from wardline.operators.slicing import MIN_ROWS_SETTING
from wardline.session import create_session, session_settings
from wardline.sources.sizes import MAX_BROADCAST_SETTING

# Lower the threshold so a few dozen rows are sliced like a heavily skewed patient key.
FORCE_SLICING_SETTINGS = {MIN_ROWS_SETTING: "12"}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "3g",
        # Test queries are too short-lived to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    session = create_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def slicing(spark: SparkSession) -> Iterator[None]:
    with session_settings(spark, FORCE_SLICING_SETTINGS):
        yield


@pytest.fixture
def shuffled_lookups(spark: SparkSession) -> Iterator[None]:
    """Disable size-based broadcasting to force shuffle joins."""
    with session_settings(
        spark,
        {MAX_BROADCAST_SETTING: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        yield


@pytest.fixture(scope="session")
def small_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def made_up_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_synthetic_tables(tmp_path_factory.mktemp("made_up"))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_synthetic_tables(tmp_path_factory.mktemp("empty"), empty=True)
