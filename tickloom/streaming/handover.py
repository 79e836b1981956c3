"""Streaming scores with windows bootstrapped from archived history.

The stream keeps panes from both sources and buffers each live tick until its slot is finalized. Statistics for
the windows ending at that slot are emitted in the same micro-batch, so joining them to ticks needs no extra state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, timestamp_micros

from tickloom.durations import Ladder, Micros
from tickloom.functions.reshape import explode_by_window
from tickloom.functions.times import floor_time, shift_time
from tickloom.operators.moving import Ends
from tickloom.operators.scores import zscore_for_span
from tickloom.operators.skew import SALT, Crowds
from tickloom.streaming.moving import compute_streaming_plateaus
from tickloom.streaming.running import SETTLES_AT, with_watermark_key

HISTORY_SCHEMA = "symbol string, event_time timestamp_ltz, price double"

_TICK_COLUMNS = ["source_id", "symbol", "event_time", "price"]


def buffer_with_windows(
    ticks: DataFrame, history: DataFrame, windows: Ladder, grid: Micros
) -> DataFrame:
    """Buffer watermarked ticks and emit them, floored to the grid, together with their window statistics.

    Rows with a null ``price`` hold the statistics of the windows that end at their ``event_time``.
    ``history`` is a stream of earlier ticks that all arrive in the first batch. They only contribute to the statistics.
    """
    plateaus = compute_streaming_plateaus(
        ticks.unionByName(history, allowMissingColumns=True),
        windows,
        grid,
        Ends.AT_TICKS,
    )
    window_stats = plateaus.withColumn(
        "event_time", timestamp_micros(col("window_ends")[0])
    ).drop("window_ends")
    floored = ticks.withColumn("event_time", floor_time("event_time", grid))
    buffered = (
        with_watermark_key(floored, shift_time("event_time", grid))
        .groupBy(SETTLES_AT, *_TICK_COLUMNS)
        .count()
        .select(_TICK_COLUMNS)
    )
    return buffered.unionByName(window_stats, allowMissingColumns=True)


def score_released(batch: DataFrame, windows: Ladder) -> DataFrame:
    """Score a batch from :func:`buffer_with_windows`, one row per tick and window. Skewed join keys are salted."""
    join_keys = ["symbol", "event_time"]
    ticks = batch.filter(isnotnull("price")).select(_TICK_COLUMNS)
    window_stats = batch.filter(isnull("price")).drop("source_id", "price")
    if hot_keys := Crowds.find(ticks, join_keys):
        ticks = hot_keys.scatter(ticks)
        window_stats = hot_keys.replicate(window_stats)
        join_keys = [*join_keys, SALT]
    scores = explode_by_window(
        windows, lambda name: {"zscore_price": zscore_for_span(name)}
    )
    return ticks.join(window_stats, join_keys).select(
        "source_id", "symbol", "event_time", scores
    )
