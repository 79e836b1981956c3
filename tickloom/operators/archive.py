"""Tick archive maintenance: merging, deduplication and retention."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, current_timestamp, lit, min_by

from tickloom.durations import HORIZON, Micros
from tickloom.functions.times import shift_time, utc_date

# Rows that match on these columns are duplicates of the same tick.
TICK_DEDUP_KEYS = ["symbol", "event_time", "price"]


def merge_ticks(archive: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return all archive rows plus the first occurrence of each decoded tick message not yet archived.

    ``origin`` and ``source_id`` record each row's lineage. The result can be used as the archive
    for the next merge.
    """
    if "origin" not in archive.columns:
        archive = archive.withColumns(
            {"origin": lit("archive"), "source_id": col("tick_id")}
        )
    new_ticks = (
        incoming.groupBy(TICK_DEDUP_KEYS)
        .agg(
            F.min("message_id").alias("source_id"),
            min_by("received_at", "message_id").alias("received_at"),
        )
        .join(archive.select(TICK_DEDUP_KEYS).distinct(), TICK_DEDUP_KEYS, "left_anti")
        .withColumn("origin", lit("topic"))
    )
    return archive.select(
        "origin", "source_id", "symbol", "price", "event_time", "received_at"
    ).unionByName(new_ticks)


def deduplicate_ticks(ticks: DataFrame) -> DataFrame:
    """Deduplicate ticks, keeping the lowest ``tick_id`` and adding ``event_date`` and the row count ``copies``."""
    return (
        ticks.groupBy(TICK_DEDUP_KEYS)
        .agg(F.min("tick_id").alias("tick_id"), count("*").alias("copies"))
        .select(
            "tick_id",
            utc_date("event_time").alias("event_date"),
            "symbol",
            "price",
            "event_time",
            "copies",
        )
    )


def get_latest_date(ticks: DataFrame) -> date:
    """Return the UTC date of the latest tick, or the current UTC date if there are no ticks."""
    return ticks.select(
        utc_date(coalesce(F.max("event_time"), current_timestamp()))
    ).first()[0]


def filter_recent_ticks(ticks: DataFrame, retention: Micros = HORIZON) -> DataFrame:
    """Return the ticks at most ``retention`` older than the latest tick across all symbols."""
    latest_time = ticks.select(F.max("event_time")).scalar()
    return ticks.filter(col("event_time") >= shift_time(latest_time, -retention))
