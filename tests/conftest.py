"""Shared fixtures for the Spark session and input tables."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from quadflow.sources.properties import write_properties
from quadflow.sources.scratch import SHARED_FOLDER_SETTING
from quadflow.store import Store
from tests.awkward_tables import (
    generate_edge_case_tables,
    build_settings_rows,
    write_tables,
)
from tests.builders import PROPERTIES
from tests.sessions import LARGE_SCALE_SETTINGS, create_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = (
        SparkSession.builder.master("local[4]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        # The suite runs thousands of short queries, which do not benefit from the JVM's optimising JIT compiler.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.shuffle.partitions", "2")
        # Results must not depend on the session time zone, so run the tests in one with daylight saving time.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows", "true")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    if session.conf.get(SHARED_FOLDER_SETTING, None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture
def large(spark) -> SparkSession:
    return create_session(spark, LARGE_SCALE_SETTINGS)


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def properties_file(spark, tmp_path) -> str:
    path = str(tmp_path / "given.properties")
    write_properties(spark, path, PROPERTIES)
    return path


@pytest.fixture(scope="session")
def test_data() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample(test_data) -> str:
    return os.path.join(test_data, "sf0.01")


@pytest.fixture(scope="session")
def full_sample(test_data) -> str:
    return os.path.join(test_data, "sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), {"app_settings": build_settings_rows()}
    )
