"""Batch job that maintains feed coverage summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.durations import GRID_INTERVAL, Micros
from tickloom.operators.sketches import hourly_coverage
from tickloom.sources.storage import write_table
from tickloom.sources.tables import read_ticks


def summarise_coverage(
    spark: SparkSession, archive: str, output: str, grid: Micros = GRID_INTERVAL
) -> DataFrame:
    """Write hourly coverage sketches that can be rolled up to longer periods without rereading the ticks."""
    return write_table(hourly_coverage(read_ticks(spark, archive), grid), output)
