"""Tick aggregations over tumbling windows, and statistics of one-second closes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    isnotnull,
    lag,
    lit,
    log,
    max_by,
    min_by,
    regr_slope,
    sqrt,
    when,
)

from tickloom.durations import (
    GRID_INTERVAL,
    HOUR,
    DEFAULT_WINDOWS,
    SECOND,
    Ladder,
    Micros,
)
from tickloom.functions.prices import correlation, is_constant, tick_sort_key
from tickloom.functions.reshape import explode_by_window
from tickloom.functions.times import floor_time, micros_between
from tickloom.operators.ordering import with_count_below


def ohlc_aggregates(id_column: str = "tick_id") -> list[Column]:
    """Return aggregate expressions for the open, high, low and close price, ordering ticks by time and then id."""
    return [
        min_by("price", tick_sort_key(id_column)).alias("open_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        max_by("price", tick_sort_key(id_column)).alias("close_price"),
    ]


def conflate(ticks: DataFrame, interval: Micros = GRID_INTERVAL) -> DataFrame:
    """Aggregate ticks into one summary row per symbol and non-empty time bucket."""
    return ticks.groupBy(
        "symbol", floor_time("event_time", interval).alias("slot_start")
    ).agg(
        count("*").alias("tick_count"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        avg("price").alias("avg_price"),
        max_by("price", tick_sort_key()).alias("last_price"),
    )


def build_ohlc_bars(ticks: DataFrame, windows: Ladder = DEFAULT_WINDOWS) -> DataFrame:
    """Build OHLC bars for each window length. Longer bars are rolled up from the shortest."""
    windows.require_multiples_of(windows.shortest)
    base_bars = ticks.groupBy(
        "symbol", floor_time("event_time", windows.shortest).alias("start")
    ).agg(*ohlc_aggregates(), F.sum("price").alias("total"), count("*").alias("ticks"))
    bar_starts = explode_by_window(
        windows, lambda name: {"bar_start": floor_time("start", windows.lengths[name])}
    )
    return (
        base_bars.select("*", bar_starts)
        .groupBy("symbol", "window_name", "bar_start")
        .agg(
            min_by("open_price", "start").alias("open_price"),
            F.max("high_price").alias("high_price"),
            F.min("low_price").alias("low_price"),
            max_by("close_price", "start").alias("close_price"),
            (F.sum("total") / F.sum("ticks")).alias("avg_price"),
            F.sum("ticks").alias("tick_count"),
        )
    )


def _closes_with_previous(ticks: DataFrame) -> DataFrame:
    """Pair each second's ``close`` with the symbol's ``previous`` close in the same hour and the time ``elapsed``."""
    hourly_window = Window.partitionBy("symbol", "hour_start").orderBy("second")
    return (
        ticks.groupBy("symbol", floor_time("event_time", SECOND).alias("second"))
        .agg(max_by("price", tick_sort_key()).alias("close"))
        .withColumn("hour_start", floor_time("second", HOUR))
        .withColumns(
            {
                "previous": lag("close").over(hourly_window),
                "elapsed": micros_between(lag("second").over(hourly_window), "second"),
            }
        )
        .filter(isnotnull("previous"))
    )


def rank_by_volatility(ticks: DataFrame) -> DataFrame:
    """Rank symbols within each hour by the realized volatility of their one-second closes, highest first."""
    log_return = log(col("close") / col("previous"))
    hourly = (
        _closes_with_previous(ticks)
        .groupBy("hour_start", "symbol")
        .agg(
            count("*").alias("return_count"),
            sqrt(F.sum(log_return * log_return)).alias("volatility"),
        )
        .withColumn("calmness", -F.round("volatility", 10))
    )
    return with_count_below(hourly, ["hour_start"], "calmness", lit(1)).select(
        "hour_start",
        "symbol",
        "return_count",
        "volatility",
        (col("count_below") + 1).cast("int").alias("rank_no"),
    )


def fit_mean_reversion(ticks: DataFrame, min_pairs: int = 3) -> DataFrame:
    """Fit a least-squares regression of each second's close on the previous second's, per symbol and hour."""
    return (
        _closes_with_previous(ticks)
        .filter(col("elapsed") == SECOND)
        .groupBy("symbol", "hour_start")
        .agg(
            count("*").alias("pair_count"),
            when(~is_constant("previous"), regr_slope("close", "previous")).alias(
                "slope"
            ),
            F.pow(correlation("previous", "close"), 2).alias("r_squared"),
        )
        .filter((col("pair_count") >= min_pairs) & isnotnull("slope"))
    )
