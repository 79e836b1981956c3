"""Batch job that backfills moving statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.durations import GRID_INTERVAL, DEFAULT_WINDOWS, Ladder, Micros
from tickloom.functions.times import utc_date
from tickloom.operators.moving import moving_stats
from tickloom.sources.storage import write_table
from tickloom.sources.tables import read_ticks

_DATES_PER_WRITE = 4


def backfill_stats(
    spark: SparkSession,
    archive: str,
    output: str,
    ladder: Ladder = DEFAULT_WINDOWS,
    grid: Micros = GRID_INTERVAL,
) -> DataFrame:
    """Overwrite a date-partitioned table with the archive's moving statistics at every grid point."""
    stats = moving_stats(read_ticks(spark, archive), ladder, grid).withColumn(
        "window_date", utc_date("window_end")
    )
    return write_table(stats, output, ["window_date"], open_files=_DATES_PER_WRITE)
