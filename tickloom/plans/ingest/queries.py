"""Named queries for ingestion. Those that run a job write to a scratch folder and read the result back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get_json_object, lit

from tickloom.plans.ingest import jobs
from tickloom.sources import messages
from tickloom.sources.storage import scratch_folder
from tickloom.sources.tables import Tables
from tickloom.sources.topics import FolderTopic


def extract_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Extract tick messages from the logged price service responses."""
    topic = FolderTopic(f"{scratch_folder(spark)}/ticks")
    jobs.extract_polls(spark, Tables(spark, folder).polls, topic)
    published_ticks = messages.decode_trusted(
        topic.read(spark), messages.TICK_PAYLOAD_SCHEMA
    )
    return published_ticks.select(
        col("message_id").alias("poll_id"), "symbol", "price", "event_time"
    )


def tick_message_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Return the validation result for every tick message, with typed tick fields for valid messages."""
    topic = Tables(spark, folder).tick_topic
    scratch_dir = scratch_folder(spark)
    accepted, rejected = jobs.validate_ticks(
        spark, topic, f"{scratch_dir}/ticks", f"{scratch_dir}/quarantine"
    )
    valid_ticks = accepted.select(
        "message_id", lit("ok").alias("verdict"), "symbol", "price", "event_time"
    )
    return valid_ticks.unionByName(
        rejected.select("message_id", "verdict"), allowMissingColumns=True
    )


def moving_message_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten the statistics topic to one row per ``windows`` array entry."""
    entries = messages.flatten_entries(
        messages.decode_stats(Tables(spark, folder).stats_topic.read(spark)), "windows"
    )
    window_end = col("event_time").alias("window_end")
    return entries.select(
        "message_id",
        "entry_no",
        window_end,
        "symbol",
        "window_name",
        "avg_price",
        "std_price",
    )


def tick_archive_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the archive as keyed JSON messages that the streaming jobs can consume."""
    topic = FolderTopic(f"{scratch_folder(spark)}/ticks")
    jobs.republish_archive(spark, Tables(spark, folder).archive, topic)
    payload = col("payload").cast("string")
    return topic.read(spark).select(
        col("message_id").alias("tick_id"),
        "message_key",
        get_json_object(payload, "$.event_time").alias("time_text"),
        payload.alias("payload"),
    )


def tick_archive_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Return the archive merged with the ticks found only in the topic."""
    tables = Tables(spark, folder)
    return jobs.merge_archive(
        spark, tables.archive, tables.tick_topic, f"{scratch_folder(spark)}/merged"
    )


def tick_archive_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Return the archive's valid ticks, deduplicated."""
    scratch_dir = scratch_folder(spark)
    return jobs.compact_archive(
        spark,
        Tables(spark, folder).archive,
        f"{scratch_dir}/ticks",
        f"{scratch_dir}/quarantine",
    )


def recent_tick_buffer(spark: SparkSession, folder: str) -> DataFrame:
    """Load the full archive into a buffer and return the last 20 seconds of ticks that it retains."""
    return jobs.refresh_buffer(
        spark, Tables(spark, folder).archive, f"{scratch_folder(spark)}/buffer"
    )
