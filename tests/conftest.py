"""Shared fixtures for the Spark session and test data folders."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from epilake.sources.lake import Lake
from epilake.sources.scratch import SHARED_FOLDER_SETTING
from epilake.sources.tables import TABLES, Tables
from tests.odd_rows import EDGE_CASE_ROWS
from tests.small_lake import FILES
from tests.support import append_table_file, write_files

# The tests run thousands of tiny jobs, too short to benefit from the JVM's optimising JIT compiler.
_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session in a time zone with daylight saving to expose time zone dependencies."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", _FAST_STARTUP_JVM_OPTIONS)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.executorEnv.PYTHONPATH", str(Path(__file__).parents[1]))
        .getOrCreate()
    )
    if not session.conf.get(SHARED_FOLDER_SETTING, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the folder containing sample tables at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 1
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def larger_dir(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def largest_dir(data_dir) -> str:
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("odd")
    for name, rows in EDGE_CASE_ROWS.items():
        append_table_file(folder, name, rows)
    return str(folder)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("empty")
    for name in TABLES:
        append_table_file(folder, name, [])
    return str(folder)


@pytest.fixture(params=["sample", "odd", "empty"])
def tables_dir(request) -> str:
    """Parametrize a test over the sample, edge-case and empty tables."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def odd(spark, odd_dir) -> Tables:
    return Tables(spark, odd_dir)


@pytest.fixture
def lake_root(tmp_path) -> Path:
    return tmp_path / "the lake"


@pytest.fixture
def lake(spark, lake_root) -> Lake:
    return Lake(spark, str(lake_root))


@pytest.fixture
def small_lake(lake, lake_root) -> Lake:
    """Return a lake with a few hand-written files in its raw and lookup zones."""
    write_files(lake_root, FILES)
    return lake
