"""Schemas and readers for the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickloom.functions.prices import is_valid_tick
from tickloom.sources.messages import decode_stats, decode_ticks
from tickloom.sources.topics import FolderTopic, PollLog

TICK_SCHEMA = "tick_id bigint, symbol string, price double, event_time timestamp_ltz, received_at timestamp_ltz"
SCORE_SCHEMA = (
    "event_time timestamp_ltz, symbol string, window_name string, zscore_price double"
)
# ``ts`` is stored without a time zone; reading it as ``timestamp_ltz`` interprets it as UTC.
EVENT_SCHEMA = "event_id bigint, ts timestamp_ltz, event_type string, value double"


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read all rows of a tick archive, including invalid ones."""
    return spark.read.schema(TICK_SCHEMA).parquet(path)


def read_ticks(spark: SparkSession, path: str) -> DataFrame:
    """Read an archive's valid ticks as ``tick_id``, ``symbol``, ``price`` and ``event_time``."""
    return read_archive(spark, path).filter(is_valid_tick()).drop("received_at")


def as_ticks(series: DataFrame, key: str, value: str, time: str) -> DataFrame:
    """Convert a keyed numeric time series to ticks, dropping invalid rows and preserving other columns."""
    return series.select(
        *series.drop(key, value, time).columns,
        col(key).cast("string").alias("symbol"),
        col(value).cast("double").alias("price"),
        col(time).alias("event_time"),
    ).filter(is_valid_tick())


def read_scores(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SCORE_SCHEMA).parquet(path)


class Tables:
    """The tables in a data directory, each stored as a Parquet file or directory named ``<table>.parquet``."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self._spark = spark
        self._folder = data_dir
        self.archive = f"{data_dir}/price_ticks.parquet"
        self.score_table = f"{data_dir}/zscore_rows.parquet"
        self.polls = PollLog(f"{data_dir}/poll_responses.parquet")
        self.tick_topic = FolderTopic(f"{data_dir}/tick_messages.parquet")
        self.stats_topic = FolderTopic(f"{data_dir}/moving_messages.parquet")
        self.score_topic = FolderTopic(f"{data_dir}/zscore_messages.parquet")

    def ticks(self) -> DataFrame:
        return read_ticks(self._spark, self.archive)

    def scores(self) -> DataFrame:
        return read_scores(self._spark, self.score_table)

    def published_ticks(self) -> DataFrame:
        return decode_ticks(self.tick_topic.read(self._spark))

    def published_stats(self) -> DataFrame:
        return decode_stats(self.stats_topic.read(self._spark))

    def events_as_ticks(self) -> DataFrame:
        events = self._spark.read.schema(EVENT_SCHEMA).parquet(
            f"{self._folder}/events.parquet"
        )
        return as_ticks(events, key="event_type", value="value", time="ts")
