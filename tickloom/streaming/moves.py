"""Streaming wait times to the next higher and lower price.

The stream only buffers ticks until the watermark passes their whole horizon, and then emits them
together with the prices in that horizon. The emitted rows are processed by the same operator as
archived data. State is keyed by tick, so a high-volume symbol causes no partition skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    isnotnull,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from tickloom.durations import Micros
from tickloom.functions.times import (
    floor_time,
    timestamp_literal,
    period_index,
    shift_time,
)
from tickloom.operators.crossings import min_max_prices
from tickloom.operators.moves import find_eager_moves, next_moves
from tickloom.operators.skew import get_max_group_rows
from tickloom.sources.storage import make_directory, write_table
from tickloom.streaming.running import SETTLES_AT, with_watermark_key

# More releases reduce latency, but each timestamp's prices are stored once for every release that needs them.
_RELEASES_PER_HORIZON = 2


def release_interval(horizon: Micros) -> Micros:
    """Return the time span covered by each group of ticks that is released together."""
    return -(-horizon // _RELEASES_PER_HORIZON)


def buffer_until_horizon(ticks: DataFrame, horizon: Micros) -> DataFrame:
    """Buffer watermarked ticks and emit them group by group. Rows with a null ``message_id`` are lookahead prices."""
    interval = release_interval(horizon)
    groups_back = col("groups_back")
    replicated = ticks.withColumn(
        "groups_back", explode(lit(list(range(_RELEASES_PER_HORIZON + 1))))
    ).withColumns(
        {
            "release_at": timestamp_micros(
                (period_index("event_time", interval) - groups_back + 1) * interval
                + horizon
            ),
            "message_id": when(groups_back == 0, col("message_id")),
        }
    )
    keys = [SETTLES_AT, "release_at", "message_id", "symbol", "event_time"]
    return min_max_prices(with_watermark_key(replicated, "release_at"), keys).drop(
        SETTLES_AT
    )


def compute_released_waits(batch: DataFrame, horizon: Micros) -> DataFrame | None:
    """Return wait times for the ticks in a batch from :func:`buffer_until_horizon`, or ``None`` if it has no ticks."""
    is_tick = isnotnull("message_id")
    last_release, fits_in_task = _get_max_time_and_fits_task(
        batch, when(is_tick, col("release_at"))
    )
    if last_release is None:
        return None
    # Lookahead rows are only needed after the last group. Until then, the released ticks contain every price.
    is_after_last_group = col("event_time") >= timestamp_literal(last_release - horizon)
    candidates = batch.filter(is_tick | is_after_last_group).drop("release_at")
    return next_moves(candidates, horizon, asks=is_tick, fits_a_task=fits_in_task)


def buffer_until_interval_end(ticks: DataFrame, interval: Micros) -> DataFrame:
    """Buffer watermarked ticks and emit them in complete arrival intervals, regardless of micro-batch boundaries."""
    batch_end = shift_time(floor_time("received_at", interval), interval - 1)
    watermarked = with_watermark_key(
        ticks.withColumn("batch_end", batch_end), "batch_end"
    )
    return (
        watermarked.groupBy(watermarked.columns)
        .count()
        .drop(SETTLES_AT, "count")
        .withColumnRenamed("batch_end", "received_at")
    )


def compute_eager_waits(
    batch: DataFrame, batch_id: int, buffer_dir: str, horizon: Micros, interval: Micros
) -> DataFrame:
    """Compute eager wait times for a batch from :func:`buffer_until_interval_end`, and add the batch to the buffer.

    Batches alternate between two buffers in ``buffer_dir``, so a retried batch reads
    the same buffer as its first attempt.
    """
    spark = batch.sparkSession
    read_path, write_path = (
        f"{buffer_dir}/{index % 2}" for index in (batch_id - 1, batch_id)
    )
    make_directory(spark, read_path)
    buffer = spark.read.schema(batch.schema).parquet(read_path)
    combined = buffer.withColumn("is_new", lit(False)).unionByName(
        batch.withColumn("is_new", lit(True))
    )
    max_event_time, fits_in_task = _get_max_time_and_fits_task(
        combined, col("event_time")
    )
    write_table(
        combined.filter(
            col("event_time") >= timestamp_literal((max_event_time or 0) - horizon)
        ).drop("is_new"),
        write_path,
    )
    return find_eager_moves(
        combined, horizon, interval, asks=col("is_new"), fits_a_task=fits_in_task
    )


def _get_max_time_and_fits_task(
    batch: DataFrame, time_col: Column
) -> tuple[Micros | None, bool]:
    """Return the maximum of ``time_col`` and whether the batch fits in a single task, computed in one pass."""
    max_time, row_count = batch.agg(unix_micros(F.max(time_col)), count("*")).first()
    return max_time, row_count <= get_max_group_rows(batch.sparkSession)
