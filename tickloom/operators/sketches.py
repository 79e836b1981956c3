"""Approximate aggregations using sketches whose size doesn't grow with the row count."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lead,
    least,
    lit,
    percentile_approx,
    sequence,
    timestamp_micros,
    when,
    xxhash64,
)

from tickloom.durations import GRID_INTERVAL, HOUR, MINUTE, Ladder, Micros
from tickloom.functions.prices import is_finite
from tickloom.functions.reshape import explode_by_label, explode_by_window
from tickloom.functions.times import (
    floor_div,
    floor_time,
    period_index,
    seconds_between,
)

MEDIAN_LADDER = Ladder.parse("5m,1h")

# 2 ** 14 registers give distinct counts with a standard error of 0.8%.
_HLL_LOG_REGISTERS = 14
# A KLL sketch of this size has a rank error of at most 0.35% with 99% confidence.
_KLL_SIZE = 800
_SLICE_IN_LONGEST_WINDOWS = 12


def _approx_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    per_mille: Sequence[int],
    rank_error: float,
) -> DataFrame:
    """Return the exact ``count`` and a quantile ``estimate`` within ``rank_error`` per group and ``per_mille``."""
    estimates = percentile_approx(
        value, [quantile / 1000 for quantile in per_mille], round(1 / rank_error)
    )

    def build_fields(quantile: int) -> dict[str, Column]:
        return {
            "count": col("count"),
            "estimate": col("estimates")[per_mille.index(quantile)],
        }

    return (
        df.groupBy(*keys)
        .agg(count("*").alias("count"), estimates.alias("estimates"))
        .select(*keys, explode_by_label("per_mille", per_mille, build_fields))
    )


def score_quantiles(
    scores: DataFrame, per_mille: Sequence[int] = (1, 10, 50, 500, 950, 990, 999)
) -> DataFrame:
    """Estimate each window's z-score quantiles across all symbols, within 0.02% rank error."""
    finite_scores = scores.filter(is_finite("zscore_price"))
    quantiles = _approx_quantiles(
        finite_scores,
        ["window_name"],
        col("zscore_price"),
        per_mille,
        rank_error=0.0002,
    )
    return quantiles.withColumnRenamed("count", "score_count")


def delay_quantiles(
    ticks: DataFrame, per_mille: Sequence[int] = (500, 950, 990)
) -> DataFrame:
    """Estimate arrival delay quantiles of decoded ticks per topic partition and hour, within 0.1% rank error."""
    ticks_with_hour = ticks.withColumn("hour_start", floor_time("received_at", HOUR))
    delay = seconds_between("event_time", "received_at")
    quantiles = _approx_quantiles(
        ticks_with_hour,
        ["partition_no", "hour_start"],
        delay,
        per_mille,
        rank_error=0.001,
    )
    return quantiles.withColumnsRenamed({"count": "tick_count", "estimate": "delay_s"})


def hourly_coverage(ticks: DataFrame, grid: Micros = GRID_INTERVAL) -> DataFrame:
    """Compute hourly tick counts and HyperLogLog sketches of distinct symbols and (symbol, grid slot) pairs."""
    return ticks.groupBy(floor_time("event_time", HOUR).alias("hour_start")).agg(
        count("*").alias("tick_count"),
        # Hash first so that empty-string symbols, which the sketch would skip, are counted.
        hll_sketch_agg(xxhash64("symbol"), _HLL_LOG_REGISTERS).alias("symbols"),
        hll_sketch_agg(
            xxhash64("symbol", period_index("event_time", grid)), _HLL_LOG_REGISTERS
        ).alias("slots"),
    )


def roll_up_coverage(hourly_sketches: DataFrame, period: Micros) -> DataFrame:
    """Roll up :func:`hourly_coverage` to ``period``, which must be a whole number of hours."""
    if period % HOUR:
        raise ValueError("hourly summaries can only be merged into whole hours")
    return hourly_sketches.groupBy(
        floor_time("hour_start", period).alias("period_start")
    ).agg(
        F.sum("tick_count").alias("tick_count"),
        *(
            hll_sketch_estimate(hll_union_agg(name)).alias(f"{name}_seen")
            for name in ("symbols", "slots")
        ),
    )


def moving_quartiles(
    ticks: DataFrame, ladder: Ladder = MEDIAN_LADDER, slide: Micros = MINUTE
) -> DataFrame:
    """Estimate sliding-window price quartiles from one KLL sketch per symbol and slide interval.

    Merging the sketches with window functions avoids shuffling a copy for every overlapping window.
    """
    window_lengths = dict(zip(ladder.names, ladder.in_slots(slide)))
    pane = col("pane")
    slice_width = _SLICE_IN_LONGEST_WINDOWS * max(window_lengths.values())
    last_slot = pane + max(window_lengths.values()) - 1
    slice_window = Window.partitionBy("symbol", "slice")
    # Generate the empty slots after each pane, since windows end there too.
    slots = sequence(
        pane, least(lead(pane).over(slice_window.orderBy(pane)) - 1, last_slot)
    )
    merged_sketch = kll_merge_agg_double(
        when(col("slot") == pane, col("sketch")), _KLL_SIZE
    )
    frames = {
        name: slice_window.orderBy("slot").rangeBetween(1 - length, 0)
        for name, length in window_lengths.items()
    }
    return (
        ticks.groupBy("symbol", period_index("event_time", slide).alias("pane"))
        .agg(kll_sketch_agg_double("price", _KLL_SIZE).alias("sketch"))
        .withColumn(
            "slice",
            explode(
                sequence(
                    floor_div(pane, slice_width), floor_div(last_slot, slice_width)
                )
            ),
        )
        .withColumn("slots", slots)
        .withColumn("slot", explode("slots"))
        .withColumns(
            {
                f"merged_{name}": merged_sketch.over(frame)
                for name, frame in frames.items()
            }
        )
        .filter(floor_div(col("slot"), slice_width) == col("slice"))
        .select(
            "symbol",
            "slot",
            explode_by_window(ladder, lambda name: {"sketch": col(f"merged_{name}")}),
        )
        .withColumn("tick_count", kll_sketch_get_n_double("sketch"))
        .filter(col("tick_count") > 0)
        .withColumn(
            "quartiles",
            kll_sketch_get_quantile_double("sketch", lit([0.25, 0.5, 0.75])),
        )
        .select(
            "symbol",
            "window_name",
            timestamp_micros((col("slot") + 1) * slide).alias("window_end"),
            "tick_count",
            *(
                col("quartiles")[index].alias(f"p{percentile}_price")
                for index, percentile in enumerate((25, 50, 75))
            ),
        )
    )
