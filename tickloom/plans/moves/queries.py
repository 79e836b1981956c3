"""Named queries on the price moves that follow each tick."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.durations import HOUR
from tickloom.operators import chains, moves
from tickloom.plans.moves import jobs
from tickloom.sources.storage import scratch_folder
from tickloom.sources.tables import Tables
from tickloom.sources.topics import FolderTopic


def next_move_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each archived tick's wait times until a higher and a lower price, with a 20-second horizon."""
    scratch_dir = scratch_folder(spark)
    return jobs.backfill_moves(
        spark,
        Tables(spark, folder).archive,
        f"{scratch_dir}/higher",
        f"{scratch_dir}/lower",
    )


def next_move_eager(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each tick message's wait times eagerly from its arrival batch and a 20-second buffer."""
    scratch_dir = scratch_folder(spark)
    higher_topic = FolderTopic(f"{scratch_dir}/higher")
    lower_topic = FolderTopic(f"{scratch_dir}/lower")
    return jobs.publish_eager_moves(
        spark,
        Tables(spark, folder).tick_topic,
        higher_topic,
        lower_topic,
        f"{scratch_dir}/buffer",
    )


def events_next_move(spark: SparkSession, folder: str) -> DataFrame:
    """Compute wait times until a higher and a lower value in a sparse keyed series, with a one-hour horizon."""
    return moves.next_moves(Tables(spark, folder).events_as_ticks(), HOUR)


def next_move_unbounded(spark: SparkSession, folder: str) -> DataFrame:
    """Find when the next higher and lower prices occur after each tick, with no time limit."""
    return moves.find_unbounded_moves(Tables(spark, folder).ticks())


def next_move_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Determine whether the price first rises or falls by five basis points within five minutes."""
    return moves.find_barrier_moves(Tables(spark, folder).ticks())


def next_move_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize next-move direction and wait times per symbol and hour."""
    return moves.summarize_hourly_moves(Tables(spark, folder).ticks())


def next_move_wait_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the fraction of ticks followed by a move within 1 to 20 seconds, to help choose a horizon."""
    return moves.compute_wait_cdf(Tables(spark, folder).ticks())


def forward_window_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the quote count and price excursion over the 20 seconds after each tick."""
    return moves.compute_forward_stats(Tables(spark, folder).ticks())


def rising_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the size and length of the rally starting at each tick."""
    return chains.rising_chains(Tables(spark, folder).ticks())
