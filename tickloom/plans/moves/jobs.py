"""Batch jobs that compute wait times until the next higher and lower price."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.durations import BATCH_INTERVAL, HORIZON, Micros
from tickloom.operators.archive import filter_recent_ticks
from tickloom.operators.moves import find_eager_moves, next_moves
from tickloom.sources import messages
from tickloom.sources.storage import materialize, write_table
from tickloom.sources.tables import read_ticks
from tickloom.sources.topics import Topic


def backfill_moves(
    spark: SparkSession,
    archive: str,
    higher: str,
    lower: str,
    horizon: Micros = HORIZON,
) -> DataFrame:
    """Overwrite two tables with each archived tick's wait times until a higher and a lower price."""
    waits = materialize(next_moves(read_ticks(spark, archive), horizon))
    write_table(waits.drop("lower_window"), higher)
    write_table(waits.drop("higher_window"), lower)
    return waits


def publish_eager_moves(
    spark: SparkSession,
    source: Topic,
    higher: Topic,
    lower: Topic,
    buffer: str,
    horizon: Micros = HORIZON,
    interval: Micros = BATCH_INTERVAL,
) -> DataFrame:
    """Publish each tick's wait times as of its arrival batch and write the final buffer."""
    ticks = materialize(messages.decode_ticks_leniently(source.read(spark)))
    waits = materialize(find_eager_moves(ticks, horizon, interval))
    higher.publish(messages.encode_waits(waits, "higher_window", interval))
    lower.publish(messages.encode_waits(waits, "lower_window", interval))
    write_table(filter_recent_ticks(ticks, horizon), buffer)
    return waits
