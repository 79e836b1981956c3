"""Batch jobs that compute z-scores for archived ticks."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tickloom.durations import (
    DAY,
    GRID_INTERVAL,
    DEFAULT_WINDOWS,
    TICK_ALLOWED_LATENESS,
    Ladder,
    Micros,
)
from tickloom.functions.prices import is_valid_tick
from tickloom.functions.times import timestamp_literal, date_to_epoch_micros, utc_date
from tickloom.operators.archive import get_latest_date
from tickloom.operators.published import score_at_instant
from tickloom.operators.scores import (
    compute_late_corrections,
    compute_score_rows,
    score_ticks,
)
from tickloom.sources.messages import decode_stats, decode_ticks
from tickloom.sources.storage import write_table
from tickloom.sources.tables import read_archive, read_ticks
from tickloom.sources.topics import Topic


def backfill_scores(
    spark: SparkSession,
    archive: str,
    output: str,
    ladder: Ladder = DEFAULT_WINDOWS,
    grid: Micros = GRID_INTERVAL,
) -> DataFrame:
    """Overwrite a table, partitioned by window, with the z-scores of all archived ticks."""
    scores = compute_score_rows(read_ticks(spark, archive), ladder, grid)
    return write_table(scores, output, ["window_name"], open_files=len(ladder.names))


def score_day(
    spark: SparkSession,
    archive: str,
    output: str,
    run_date: date | None = None,
    ladder: Ladder = DEFAULT_WINDOWS,
    grid: Micros = GRID_INTERVAL,
) -> DataFrame:
    """Overwrite one UTC date partition of a score table, defaulting to the archive's latest date.

    Reads only that date plus a lookback equal to the longest window.
    """
    ticks = read_ticks(spark, archive)
    run_date = run_date or get_latest_date(ticks)
    day_start = date_to_epoch_micros(run_date)
    event_time = col("event_time")
    input_ticks = ticks.filter(
        (event_time >= timestamp_literal(day_start - ladder.longest))
        & (event_time < timestamp_literal(day_start + DAY + grid))
    )
    scores = score_ticks(
        input_ticks, ladder, grid, only=utc_date(event_time) == lit(run_date)
    ).drop("price")
    daily_scores = write_table(scores, f"{output}/event_date={run_date.isoformat()}")
    return daily_scores.select(
        "tick_id",
        lit(run_date).alias("event_date"),
        *daily_scores.drop("tick_id").columns,
    )


def repair_scores(
    spark: SparkSession,
    archive: str,
    output: str,
    ladder: Ladder = DEFAULT_WINDOWS,
    grid: Micros = GRID_INTERVAL,
    allowance: Micros = TICK_ALLOWED_LATENESS,
) -> DataFrame:
    """Write the scores that must be added or corrected to account for the archive's late-arriving ticks."""
    ticks = read_archive(spark, archive).filter(is_valid_tick())
    return write_table(compute_late_corrections(ticks, ladder, grid, allowance), output)


def rescore_topics(
    spark: SparkSession,
    ticks: Topic,
    stats: Topic,
    output: str,
    ladder: Ladder = DEFAULT_WINDOWS,
) -> DataFrame:
    """Score a tick topic against a statistics topic and overwrite a table partitioned by window.

    Use this to catch up after an outage: no message is treated as late, and no streaming state is needed.
    """
    scores = score_at_instant(
        decode_ticks(ticks.read(spark)), decode_stats(stats.read(spark)), ladder
    )
    return write_table(scores, output, ["window_name"], open_files=len(ladder.names))
