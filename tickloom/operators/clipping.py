"""Sigma clipping: window statistics with iterative outlier removal."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tickloom.durations import MINUTE, Micros
from tickloom.functions.prices import (
    SCORE_ROUNDING_TOLERANCE,
    stable_stddev_samp,
    stable_mean,
)
from tickloom.functions.ranges import RangeMoments
from tickloom.functions.reshape import to_ddl_schema
from tickloom.functions.times import floor_time
from tickloom.operators.groups import map_groups
from tickloom.operators.measures import moments_to_arrow
from tickloom.operators.skew import Crowds
from tickloom.sources.storage import materialize

_WINDOW_KEYS = ["symbol", "window_start"]
_OUTPUT_COLUMNS = {
    "symbol": "string",
    "window_start": "timestamp_ltz",
    "tick_count": "bigint",
    "kept_count": "bigint",
    "rounds": "int",
    "avg_price": "double",
    "std_price": "double",
}


def clipped_stats(
    ticks: DataFrame, window_length: Micros = 5 * MINUTE, sigmas: float = 3.0
) -> DataFrame:
    """Compute sigma-clipped price statistics per symbol and window.

    Ticks more than ``sigmas`` standard deviations from the mean are dropped, repeating until no outliers
    remain. Windows that fit in one task are clipped in memory after a single shuffle. Larger ones need
    one distributed aggregation per iteration.
    """
    prices = ticks.select(
        "symbol", floor_time("event_time", window_length).alias("window_start"), "price"
    )
    threshold = sigmas + SCORE_ROUNDING_TOLERANCE
    hot_keys = Crowds.find(prices, _WINDOW_KEYS)
    if not hot_keys:
        return _clip_in_tasks(prices, threshold)
    return _clip_in_tasks(hot_keys.outside(prices), threshold).unionByName(
        _clip_distributed(hot_keys.inside(prices), threshold)
    )


def _clip_in_tasks(prices: DataFrame, threshold: float) -> DataFrame:
    def clip_batch(
        batch: pa.RecordBatch, window_ids: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        # Prices are sorted, so a window's retained rows always form a contiguous range.
        price = batch["price"].to_numpy()
        row_index = np.arange(len(price))
        range_moments = RangeMoments(
            np.ones_like(row_index), price, np.zeros_like(price)
        )
        sizes = np.bincount(window_ids)
        stop = np.cumsum(sizes)
        start = stop - sizes
        keys = batch.select(_WINDOW_KEYS).take(start).columns
        iterations = np.zeros(len(sizes), dtype=np.int32)
        while True:
            count, mean, stddev = range_moments.over(start, stop)
            residual = price - mean[window_ids]
            is_retained = (row_index >= start[window_ids]) & (
                row_index < stop[window_ids]
            )
            is_outlier = (
                is_retained
                & (stddev[window_ids] > 0)
                & (np.abs(residual) >= threshold * stddev[window_ids])
            )
            if not is_outlier.any():
                break
            num_below, num_above = (
                np.bincount(window_ids[is_outlier & side], minlength=len(sizes))
                for side in (residual < 0, residual > 0)
            )
            start = start + num_below
            stop = stop - num_above
            iterations = iterations + (num_below + num_above > 0)
        kept_count, *stats = moments_to_arrow(count, mean, stddev)
        yield pa.record_batch(
            [*keys, pa.array(sizes), kept_count, pa.array(iterations), *stats],
            names=list(_OUTPUT_COLUMNS),
        )

    return map_groups(
        prices, _WINDOW_KEYS, "price", clip_batch, to_ddl_schema(_OUTPUT_COLUMNS)
    )


def _clip_distributed(prices: DataFrame, threshold: float) -> DataFrame:
    """Narrow each window's price range ``[low, high]`` until neither bound is an outlier."""
    prices = materialize(prices)
    moments = [
        F.count("*").alias("kept_count"),
        stable_mean("price").alias("avg_price"),
        stable_stddev_samp("price").alias("std_price"),
        F.min("price").alias("low"),
        F.max("price").alias("high"),
    ]
    clip_distance = threshold * col("std_price")

    def is_outlier(column: str) -> Column:
        return coalesce(
            (clip_distance > 0)
            & (F.abs(col(column) - col("avg_price")) >= clip_distance),
            lit(False),
        )

    has_outliers = is_outlier("low") | is_outlier("high")
    initial_stats = prices.groupBy(_WINDOW_KEYS).agg(
        F.count("*").alias("tick_count"), lit(0).alias("rounds"), *moments
    )
    window_stats = materialize(initial_stats)
    while not window_stats.filter(has_outliers).isEmpty():
        clipped = (
            prices.join(window_stats.filter(has_outliers), _WINDOW_KEYS)
            .filter(
                col("price").between(col("low"), col("high")) & ~is_outlier("price")
            )
            .groupBy(*_WINDOW_KEYS, "tick_count", (col("rounds") + 1).alias("rounds"))
            .agg(*moments)
        )
        window_stats = materialize(
            window_stats.filter(~has_outliers).unionByName(clipped)
        )
    return window_stats.select(*_OUTPUT_COLUMNS)
