"""Shared SparkSession and test data fixtures."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward import write_edge_case_tables
from tests.tables import build_archive_rows, write_rows
from tickloom.operators.skew import MAX_GROUP_ROWS_SETTING
from tickloom.session import settings
from tickloom.sources.tables import read_ticks

CHECKPOINT_FILE_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.default.parallelism", "3")
        .config("spark.driver.memory", "6g")
        # The tests run thousands of tiny stages. These four settings reduce per-stage setup and compilation overhead.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # On a local filesystem, Spark's default checkpoint file manager spawns several processes per commit.
        .config(
            "spark.sql.streaming.checkpointFileManagerClass", CHECKPOINT_FILE_MANAGER
        )
        .config("spark.sql.streaming.checkpoint.fileChecksum.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def small_groups(spark):
    """Lower the maximum group size to 25 rows so that small tables trigger skew handling."""
    with settings(spark, {MAX_GROUP_ROWS_SETTING: "25"}):
        yield


@pytest.fixture
def make_ticks(spark, tmp_path_factory):
    """Return a factory that builds a DataFrame of valid ticks from ``(symbol, seconds, price)`` tuples."""

    def create_ticks_df(ticks):
        path = tmp_path_factory.mktemp("ticks") / "ticks.parquet"
        return read_ticks(
            spark, write_rows(path, "price_ticks", build_archive_rows(ticks))
        )

    return create_ticks_df
