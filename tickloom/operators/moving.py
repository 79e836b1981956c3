"""Moving price statistics over multiple window lengths.

Ticks are first pre-aggregated into one *pane* per symbol and grid slot. After that, cost scales
with the time range rather than the tick count, and ticks are never duplicated across overlapping
windows. Statistics change only when a pane enters or leaves a window, so they are computed once
per *plateau*: a run of consecutive window ends between two such changes.
"""

from __future__ import annotations

from collections.abc import Iterator
from enum import StrEnum

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from tickloom.durations import (
    GRID_INTERVAL,
    DEFAULT_WINDOWS,
    MINUTE,
    SECOND,
    Ladder,
    Micros,
)
from tickloom.functions.prices import stable_mean, stable_stddev_pop
from tickloom.functions.ranges import RangeMoments
from tickloom.functions.reshape import explode_by_window, to_ddl_schema
from tickloom.functions.times import floor_div, floor_time, period_index, shift_time
from tickloom.operators.groups import map_groups
from tickloom.operators.measures import (
    PriceRange,
    Moments,
    moments_to_arrow,
    trailing_spans,
)
from tickloom.operators.ordering import with_hourly_buckets, lag_and_filter
from tickloom.operators.slices import measure_ticks

# A symbol's window ends are partitioned into slices. Each slice's input overlaps the previous one by the longest window.
SLICE_IN_LONGEST_WINDOWS = 4

# A weight of 0.5 ** age underflows to zero in double precision once the age exceeds this many half-lives.
_HALF_LIVES_TO_UNDERFLOW = 1_075
_HALF_LIVES_PER_BLOCK = 10


class Ends(StrEnum):
    """Controls which grid points are used as window ends."""

    AT_TICKS = "at-ticks"
    SHORTEST_FILLED = "shortest-filled"
    ANY_FILLED = "any-filled"

    def leads(self, lengths: list[int]) -> tuple[int, int]:
        """Return the offsets, in slots, from a pane to the first and last window ends it generates."""
        if self is Ends.AT_TICKS:
            return 0, 0
        return 1, lengths[0] if self is Ends.SHORTEST_FILLED else lengths[-1]


def plateau_columns(windows: Ladder) -> dict[str, str]:
    """Return the plateau column names and types: first and last end in microseconds, and each window's moments."""
    moments = {
        f"{result}_{name}": data_type
        for name in windows.names
        for result, data_type in Moments.results.items()
    }
    return {"first_end": "bigint", "last_end": "bigint", **moments}


def find_plateaus(
    slots: np.ndarray, first_ends: np.ndarray, last_ends: np.ndarray, lengths: list[int]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split the panes' window-end ranges ``[first_ends, last_ends]`` wherever a pane enters or leaves a window.

    All arguments are in grid slots, and the per-pane arrays must be sorted ascending. Returns each
    plateau's source pane index, first window end and last window end.
    """
    exit_slots = (
        [slots + 1 + length for length in lengths]
        if (last_ends > first_ends).any()
        else []
    )
    change_points = np.concatenate([first_ends, *exit_slots])
    plateau_starts = np.sort(
        change_points[
            (change_points >= first_ends[0]) & (change_points <= last_ends[-1])
        ]
    )
    pane_idx = np.searchsorted(first_ends, plateau_starts, side="right") - 1
    plateau_ends = np.minimum(
        np.append(plateau_starts[1:] - 1, last_ends[-1]), last_ends[pane_idx]
    )
    is_plateau = (pane_idx >= 0) & (plateau_starts <= plateau_ends)
    return pane_idx[is_plateau], plateau_starts[is_plateau], plateau_ends[is_plateau]


def compute_moments_at(
    ends: np.ndarray, slots: np.ndarray, panes: RangeMoments, lengths: list[int]
) -> list[pa.Array]:
    """Compute the count, mean and standard deviation for each window length at the given window ends."""
    stop = np.searchsorted(slots, ends)
    window_moments = (
        panes.over(np.searchsorted(slots, ends - length), stop) for length in lengths
    )
    return [array for moments in window_moments for array in moments_to_arrow(*moments)]


def with_window_ends(plateaus: DataFrame, grid: Micros) -> DataFrame:
    """Replace each plateau's bounds with a ``window_ends`` array, in microseconds."""
    ends = sequence("first_end", "last_end", lit(grid))
    return plateaus.withColumn("window_ends", ends).drop("first_end", "last_end")


def compute_window_moments(
    ticks: DataFrame, windows: Ladder, grid: Micros, end_mode: Ends
) -> DataFrame:
    """Compute ``count_<w>``, ``avg_<w>`` and ``std_<w>`` over ``[end - w, end)`` per ``symbol`` and ``window_end``."""
    lengths = windows.in_slots(grid)
    first_offset, last_offset = end_mode.leads(lengths)
    slice_width = SLICE_IN_LONGEST_WINDOWS * lengths[-1]
    columns = {"symbol": "string", **plateau_columns(windows)}

    def compute_plateaus(
        panes: pa.RecordBatch, group_idx: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        # Concatenate the slices on one axis, spaced so that no window overlaps two slices.
        origin = group_idx * 2 * slice_width
        slot_offsets = panes["slice"].to_numpy() * slice_width - origin
        slots = panes["slot"].to_numpy() - slot_offsets
        end_ranges = np.maximum(slots + first_offset, origin), np.minimum(
            slots + last_offset, origin + slice_width - 1
        )
        pane_idx, first_ends, last_ends = find_plateaus(slots, *end_ranges, lengths)
        bounds = [
            pa.array((end + slot_offsets[pane_idx]) * grid)
            for end in (first_ends, last_ends)
        ]
        moments = RangeMoments(
            *(panes[name].to_numpy() for name in ("count", "mean", "spread"))
        )
        values = [
            panes["symbol"].take(pane_idx),
            *bounds,
            *compute_moments_at(first_ends, slots, moments, lengths),
        ]
        yield pa.record_batch(values, names=list(columns))

    slot = col("slot")
    slices = sequence(
        floor_div(slot + first_offset, slice_width),
        floor_div(slot + lengths[-1], slice_width),
    )
    panes = (
        ticks.groupBy("symbol", period_index("event_time", grid).alias("slot"))
        .agg(
            count("*").alias("count"),
            stable_mean("price").alias("mean"),
            stable_stddev_pop("price").alias("spread"),
        )
        .withColumn("slice", explode(slices))
    )
    # A few panes can expand into many window ends, so partitions must not be coalesced based on input size.
    num_partitions = int(ticks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    schema = to_ddl_schema(columns)
    plateaus = with_window_ends(
        map_groups(
            panes, ["symbol", "slice"], "slot", compute_plateaus, schema, num_partitions
        ),
        grid,
    )
    return plateaus.withColumn("end", explode("window_ends")).select(
        "symbol",
        timestamp_micros("end").alias("window_end"),
        *plateaus.drop("symbol", "window_ends").columns,
    )


def moving_stats(
    ticks: DataFrame, windows: Ladder = DEFAULT_WINDOWS, grid: Micros = GRID_INTERVAL
) -> DataFrame:
    """Compute every window's mean and standard deviation at each grid point whose shortest window is non-empty."""
    return compute_window_moments(ticks, windows, grid, Ends.SHORTEST_FILLED).drop(
        *(f"count_{name}" for name in windows.names)
    )


def _moment_columns(name: str) -> dict[str, Column]:
    return {
        "tick_count": col(f"count_{name}"),
        "avg_price": col(f"avg_{name}"),
        "std_price": col(f"std_{name}"),
    }


def stats_at_ticks(
    ticks: DataFrame, windows: Ladder = DEFAULT_WINDOWS, grid: Micros = GRID_INTERVAL
) -> DataFrame:
    """Return one row per non-empty window ending at a slot with a tick. Window lengths are independent."""
    moments = compute_window_moments(ticks, windows, grid, Ends.AT_TICKS)
    return moments.select(
        "symbol", "window_end", explode_by_window(windows, _moment_columns)
    ).filter(col("tick_count") > 0)


def sliding_stats(
    ticks: DataFrame, windows: Ladder = DEFAULT_WINDOWS, slide: Micros = 10 * SECOND
) -> DataFrame:
    """Return one row per non-empty window ending at a multiple of ``slide``. Window lengths are independent."""

    def build_window_columns(name: str) -> dict[str, Column]:
        bounds = {
            "window_end": col("window_end"),
            "window_start": shift_time("window_end", -windows.lengths[name]),
        }
        return bounds | _moment_columns(name)

    moments = compute_window_moments(ticks, windows, slide, Ends.ANY_FILLED)
    return moments.select(
        "symbol", explode_by_window(windows, build_window_columns)
    ).filter(col("tick_count") > 0)


def compute_price_ranges(
    ticks: DataFrame, windows: Ladder = DEFAULT_WINDOWS, grid: Micros = GRID_INTERVAL
) -> DataFrame:
    """Compute the price range of each tick's non-empty trailing windows and flag breakouts."""
    aligned_ticks = ticks.withColumn("event_time", floor_time("event_time", grid))
    ranges = measure_ticks(aligned_ticks, [PriceRange(trailing_spans(windows))]).select(
        "tick_id",
        "price",
        explode_by_window(
            windows,
            lambda name: {
                "min_price": col(f"min_{name}"),
                "max_price": col(f"max_{name}"),
            },
        ),
    )
    price = col("price")
    breakout = (
        when(price > col("max_price"), "high")
        .when(price < col("min_price"), "low")
        .otherwise("none")
    )
    return (
        ranges.filter(isnotnull("min_price"))
        .withColumn("breakout", breakout)
        .drop("price")
    )


def find_average_crossovers(
    ticks: DataFrame,
    fast: str = "1m",
    slow: str = "15m",
    grid: Micros = GRID_INTERVAL,
    tolerance: float = 1e-9,
) -> DataFrame:
    """Find the slots where the fast moving average crosses the slow moving average.

    Slots where the ratio of the averages is within ``tolerance`` of 1 have no direction and are skipped.
    """
    relative_diff = col(f"avg_{fast}") / col(f"avg_{slow}") - 1
    signals = (
        compute_window_moments(
            ticks, Ladder.parse(f"{fast},{slow}"), grid, Ends.AT_TICKS
        )
        .select(
            "symbol",
            col("window_end").alias("event_time"),
            when(relative_diff > tolerance, "up")
            .when(relative_diff < -tolerance, "down")
            .alias("direction"),
            f"avg_{fast}",
            f"avg_{slow}",
        )
        .filter(isnotnull("direction"))
    )
    direction = col("direction")
    return lag_and_filter(
        with_hourly_buckets(signals, "event_time"),
        ["symbol"],
        "event_time",
        direction,
        direction != col("previous"),
    ).drop("previous")


def exponential_moving_average(
    ticks: DataFrame, half_life: Micros = MINUTE
) -> DataFrame:
    """Compute the weighted mean of all prices up to each timestamp, with weights halving every ``half_life``.

    Within a short time block, weights are expressed relative to the block start, which turns the
    recurrence into a running sum. The carry-over from earlier blocks is computed on one row per block,
    and from earlier seconds of the same block on one row per second, so no window partition holds
    more than one second of individual timestamps.
    """
    block_length = _HALF_LIVES_PER_BLOCK * half_life
    growth_factor = F.pow(
        2.0, pmod(unix_micros("event_time"), block_length) / half_life
    )
    bucketed_ticks = ticks.withColumns(
        {
            "block": period_index("event_time", block_length),
            "second": period_index("event_time", SECOND),
        }
    )
    weighted_sums = [
        F.sum(growth_factor).alias("weight"),
        F.sum(growth_factor * col("price")).alias("value"),
    ]

    lookback_blocks = _HALF_LIVES_TO_UNDERFLOW // _HALF_LIVES_PER_BLOCK + 1
    preceding_blocks = (
        Window.partitionBy("symbol").orderBy("block").rangeBetween(-lookback_blocks, -1)
    )

    def sum_decayed_blocks(column: str) -> Column:
        def add_decayed(acc: Column, prior_block: Column) -> Column:
            return acc + prior_block[column] * F.pow(
                0.5, (col("block") - prior_block["block"]) * _HALF_LIVES_PER_BLOCK
            )

        return aggregate("earlier", lit(0.0), add_decayed).alias(f"carried_{column}")

    per_second_sums = bucketed_ticks.groupBy("symbol", "block", "second").agg(
        *weighted_sums
    )
    block_carryover = (
        per_second_sums.groupBy("symbol", "block")
        .agg(F.sum("weight").alias("weight"), F.sum("value").alias("value"))
        .withColumn(
            "earlier",
            collect_list(struct("block", "weight", "value")).over(preceding_blocks),
        )
        .select(
            "symbol", "block", sum_decayed_blocks("weight"), sum_decayed_blocks("value")
        )
    )

    def sum_with_carryover(column: str, window: WindowSpec) -> Column:
        return coalesce(F.sum(column).over(window), lit(0.0)) + col(f"carried_{column}")

    preceding_seconds = (
        Window.partitionBy("symbol", "block")
        .orderBy("second")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    per_second_carryover = (
        per_second_sums.join(block_carryover, ["symbol", "block"])
        .withColumns(
            {
                f"carried_{column}": sum_with_carryover(column, preceding_seconds)
                for column in ("weight", "value")
            }
        )
        .drop("weight", "value")
    )

    partition_keys = ["symbol", "block", "second"]
    running_window = (
        Window.partitionBy(partition_keys)
        .orderBy("event_time")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    weight, value = (
        sum_with_carryover(column, running_window) for column in ("weight", "value")
    )
    return (
        bucketed_ticks.groupBy(*partition_keys, "event_time")
        .agg(*weighted_sums)
        .join(per_second_carryover, partition_keys)
        .select(
            "symbol",
            "event_time",
            (weight / growth_factor).alias("total_weight"),
            (value / weight).alias("avg_price"),
        )
    )
