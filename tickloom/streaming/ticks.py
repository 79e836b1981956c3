"""Streaming aggregations over the tick topic using Spark's built-in stateful operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, max_by, session_window

from tickloom.durations import DAY, Micros
from tickloom.functions.prices import tick_sort_key
from tickloom.functions.times import floor_time, shift_time
from tickloom.operators.archive import TICK_DEDUP_KEYS
from tickloom.operators.bars import ohlc_aggregates
from tickloom.streaming.running import (
    SETTLES_AT,
    transfer_watermark,
    with_watermark_key,
)

# Spark drops sessions that end before 1970, so shift timestamps far enough that even year 0 falls after the epoch.
SESSION_CLOCK_SHIFT = 1_000_000 * DAY


def deduplicate_ticks(ticks: DataFrame) -> DataFrame:
    """Deduplicate watermarked ticks, emitting and evicting each once the watermark passes its event time.

    Unlike ``dropDuplicates``, an aggregation combines bursts of retries before the shuffle.
    """
    return (
        with_watermark_key(ticks, "event_time")
        .groupBy(SETTLES_AT, *TICK_DEDUP_KEYS)
        .count()
        .drop(SETTLES_AT, "count")
    )


def build_ohlc_bars(ticks: DataFrame, interval: Micros) -> DataFrame:
    """Aggregate watermarked ticks into OHLC bars, emitting each once the watermark passes its end."""
    return (
        with_watermark_key(
            ticks.withColumn("bar_start", floor_time("event_time", interval)),
            shift_time("bar_start", interval),
        )
        .groupBy(SETTLES_AT, "symbol", "bar_start")
        .agg(
            *ohlc_aggregates("message_id"),
            avg("price").alias("avg_price"),
            count("*").alias("tick_count"),
        )
        .drop(SETTLES_AT)
    )


def sessionize_ticks(ticks: DataFrame, max_gap: Micros) -> DataFrame:
    """Group watermarked ticks at most ``max_gap`` apart into sessions, emitting each once it can't be extended.

    The input watermark must be shifted by ``SESSION_CLOCK_SHIFT``.
    """
    shifted = ticks.withColumn(
        SETTLES_AT, shift_time("event_time", SESSION_CLOCK_SHIFT)
    )
    return (
        transfer_watermark(shifted, "received_at", SETTLES_AT)
        .groupBy("symbol", session_window(SETTLES_AT, f"{max_gap} microseconds"))
        .agg(
            F.min("event_time").alias("started_at"),
            F.max("event_time").alias("ended_at"),
            count("*").alias("tick_count"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
        .drop("session_window")
    )


def get_latest_prices(ticks: DataFrame) -> DataFrame:
    """Return the latest tick by event time and the total tick count for each symbol."""
    return ticks.groupBy("symbol").agg(
        F.max("event_time").alias("event_time"),
        *(
            max_by(name, tick_sort_key("message_id")).alias(name)
            for name in ("price", "message_id")
        ),
        count("*").alias("tick_count"),
    )
