"""Batch jobs for tick ingestion and archive maintenance. Rerunning a job overwrites its previous output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnan, isnotnull, when

from tickloom.durations import GRID_INTERVAL, HORIZON, Micros
from tickloom.functions.prices import is_finite, is_valid_tick
from tickloom.functions.times import floor_time
from tickloom.operators.archive import (
    TICK_DEDUP_KEYS,
    deduplicate_ticks,
    merge_ticks,
    filter_recent_ticks,
)
from tickloom.sources import messages
from tickloom.sources.storage import cached, update_table, write_table
from tickloom.sources.tables import read_archive, read_ticks
from tickloom.sources.topics import PollLog, Topic


def extract_polls(
    spark: SparkSession, source: PollLog, sink: Topic, grid: Micros = GRID_INTERVAL
) -> None:
    """Publish one tick message per successful poll, deduplicating repeated log entries."""
    ticks = messages.decode_responses(source.read(spark), grid).distinct()
    sink.publish(messages.encode_ticks(ticks, "poll_id"))


def validate_ticks(
    spark: SparkSession, source: Topic, table: str, quarantine: str
) -> tuple[DataFrame, DataFrame]:
    """Write a topic's valid ticks to a typed table and quarantine invalid raw messages with their rejection reason."""
    is_valid = col("verdict") == "ok"
    validated = messages.judge_ticks(source.read(spark)).withColumn(
        "payload", when(~is_valid, col("payload"))
    )
    with cached(validated):
        accepted = validated.filter(is_valid).select(
            "message_id", "symbol", "price", "event_time", "received_at"
        )
        rejected = validated.filter(~is_valid).drop("symbol", "price", "event_time")
        return write_table(accepted, table), write_table(rejected, quarantine)


def republish_archive(
    spark: SparkSession, archive: str, sink: Topic, grid: Micros = GRID_INTERVAL
) -> None:
    """Replay archived ticks as messages, with their event times floored to the grid."""
    ticks = read_archive(spark, archive).filter(
        isnotnull("symbol") & is_finite("price")
    )
    sink.publish(
        messages.encode_ticks(
            ticks.withColumn("event_time", floor_time("event_time", grid)), "tick_id"
        )
    )


def merge_archive(
    spark: SparkSession, archive: str, source: Topic, output: str
) -> DataFrame:
    """Merge a topic's new ticks with a raw or previously merged archive and write the result."""
    return write_table(
        merge_ticks(
            spark.read.parquet(archive), messages.decode_ticks(source.read(spark))
        ),
        output,
    )


def compact_archive(
    spark: SparkSession, archive: str, output: str, quarantine: str
) -> DataFrame:
    """Write a deduplicated archive, partitioned by date and sorted by symbol and time. Quarantine invalid rows."""
    write_table(read_archive(spark, archive).filter(~is_valid_tick()), quarantine)
    sorted_ticks = deduplicate_ticks(read_ticks(spark, archive)).orderBy(
        "event_date", *TICK_DEDUP_KEYS
    )
    return write_table(sorted_ticks, output, ["event_date"])


def refresh_buffer(
    spark: SparkSession, new_ticks: str, buffer: str, length: Micros = HORIZON
) -> DataFrame:
    """Merge new ticks into a stored buffer, retaining those within ``length`` of its latest tick."""
    is_usable = isnotnull("event_time") & isnotnull("price") & ~isnan("price")
    incoming_ticks = (
        read_archive(spark, new_ticks).filter(is_usable).drop("received_at")
    )

    def merge_incoming_ticks(existing_ticks: DataFrame) -> DataFrame:
        return filter_recent_ticks(
            existing_ticks.unionByName(incoming_ticks), length
        ).distinct()

    return update_table(spark, buffer, incoming_ticks.schema, merge_incoming_ticks)
