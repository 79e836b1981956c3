"""Streaming moving statistics.

The state holds one pane per non-empty slot of the longest window, regardless of tick rate. It is keyed
by symbol and time slice, so a long backlog for one symbol is spread over many bounded groups.

Panes are stored in time-based chunks, each written once. A batch rewrites only one summary per chunk
and the latest panes, and reads only the chunks that contain a window boundary.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, greatest, least, sequence

from tickloom.durations import GRID_INTERVAL, DEFAULT_WINDOWS, Ladder, Micros
from tickloom.functions.ranges import RangeMoments
from tickloom.functions.times import floor_div, period_index
from tickloom.operators.groups import sort_and_group_batch
from tickloom.operators.moving import (
    SLICE_IN_LONGEST_WINDOWS,
    Ends,
    find_plateaus,
    compute_moments_at,
    plateau_columns,
    with_window_ends,
)
from tickloom.streaming.folds import (
    ChunkedStatefulFold,
    FoldResult,
    find_time_group_starts,
)


def compute_streaming_plateaus(
    ticks: DataFrame,
    ladder: Ladder = DEFAULT_WINDOWS,
    grid: Micros = GRID_INTERVAL,
    end_mode: Ends = Ends.SHORTEST_FILLED,
) -> DataFrame:
    """Compute moving-window moments of watermarked ticks. Each row lists the ``window_ends`` that share its values.

    Every window end whose shortest window contains a tick is emitted once, when it is finalized. See
    :mod:`tickloom.operators.moving`.
    """
    slice_width = SLICE_IN_LONGEST_WINDOWS * ladder.longest
    slot_start = period_index("event_time", grid) * grid
    slice_start = col("slice") * slice_width
    slices = explode(
        sequence(
            floor_div(slot_start, slice_width),
            floor_div(slot_start + ladder.longest, slice_width),
        )
    )
    sliced_ticks = ticks.select(
        "symbol",
        slices.alias("slice"),
        (slot_start + grid).alias("due"),
        "price",
        "received_at",
    )
    plateaus = (
        _MovingWindowFold(ladder, grid, end_mode)
        .apply(sliced_ticks)
        .withColumn("first_end", greatest("first_end", slice_start))
        .withColumn("last_end", least("last_end", slice_start + slice_width - grid))
        .filter(
            (col("first_end") <= col("last_end"))
            & (col(f"count_{ladder.names[0]}") > 0)
        )
    )
    return with_window_ends(plateaus.drop("slice"), grid)


def _merge_panes(panes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Merge the consecutive panes beginning at each index in ``starts`` into one, keeping the first pane's ``due``."""
    group_ids = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(panes)))
    merged = panes[starts]
    merged["count"] = np.add.reduceat(panes["count"], starts)
    weights = panes["count"] / merged["count"][group_ids]
    merged["mean"] += np.add.reduceat(
        weights * (panes["mean"] - merged["mean"][group_ids]), starts
    )
    # Scale by the mean price to keep the squares within the range of a double.
    scale = merged["mean"][group_ids]
    squares = (panes["spread"] / scale) ** 2 + ((panes["mean"] - scale) / scale) ** 2
    merged["spread"] = merged["mean"] * np.sqrt(
        np.add.reduceat(weights * squares, starts)
    )
    return merged


class _MovingWindowFold(ChunkedStatefulFold):
    """Keeps one summary pane per closed chunk (with its last pane's ``due``), followed by the open chunk's panes."""

    keys = {"symbol": "string", "slice": "bigint"}
    record = memory = np.dtype(
        [("due", "<i8"), ("count", "<i8"), ("mean", "<f8"), ("spread", "<f8")]
    )

    def __init__(self, ladder: Ladder, grid: Micros, end_mode: Ends) -> None:
        self.output = plateau_columns(ladder)
        self._grid = grid
        self._longest = ladder.longest
        self._lengths = ladder.in_slots(grid)
        self._first_lead, self._last_lead = end_mode.leads(self._lengths)
        # The main state is smallest when the number of chunks equals the number of slots per chunk.
        self._chunk = math.isqrt(self._lengths[-1]) * grid

    def condense(self, rows: pa.Table) -> pa.Table:
        ticks, pane_ids = sort_and_group_batch(
            rows.combine_chunks().to_batches()[0], [*self.keys, "due"], "due"
        )
        tick_panes = np.zeros(len(ticks), self.record)
        tick_panes["count"], tick_panes["mean"] = 1, ticks["price"]
        starts = np.flatnonzero(np.diff(pane_ids, prepend=-1))
        panes = _merge_panes(tick_panes, starts)
        keys = {name: ticks[name].take(starts) for name in (*self.keys, "due")}
        return pa.table(
            keys | {name: panes[name] for name in ("count", "mean", "spread")}
        )

    def advance(
        self, finalized: np.ndarray, state: np.ndarray, since: int, until: int
    ) -> FoldResult:
        panes = np.concatenate(
            [state, _merge_panes(finalized, find_time_group_starts(finalized))]
        )
        if not len(panes):
            return FoldResult([], panes)
        latest_due = panes["due"][-1]
        last_emit_time = latest_due + (self._last_lead - self._first_lead) * self._grid
        summaries, recent_panes = self._split_at_open_chunk(panes, since)
        window_panes = np.concatenate(
            [
                *self._opened_at_edges(summaries, since, min(until, last_emit_time)),
                recent_panes,
            ]
        )

        is_expired = summaries["due"] <= until - self._longest
        for chunk_id in self._chunk_numbers(summaries[is_expired]):
            self.discard(chunk_id)
        closed_panes, open_panes = self._split_at_open_chunk(
            recent_panes[recent_panes["due"] > until - self._longest], until
        )
        return FoldResult(
            [self._plateaus_between(window_panes, since, until)],
            np.concatenate(
                [summaries[~is_expired], self._seal(closed_panes), open_panes]
            ),
            until + 1 if last_emit_time > until else latest_due + self._longest,
        )

    def _chunk_numbers(self, panes: np.ndarray) -> np.ndarray:
        return (panes["due"] - 1) // self._chunk

    def _split_at_open_chunk(
        self, panes: np.ndarray, watermark: int
    ) -> list[np.ndarray]:
        return np.split(
            panes,
            [np.searchsorted(self._chunk_numbers(panes), watermark // self._chunk)],
        )

    def _seal(self, panes: np.ndarray) -> np.ndarray:
        """Write the panes of closed chunks to the map state, and return one summary per chunk."""
        chunk_ids, starts, sizes = np.unique(
            self._chunk_numbers(panes), return_index=True, return_counts=True
        )
        for chunk_id, chunk in zip(chunk_ids, np.split(panes, starts[1:])):
            self.shelve(chunk_id, chunk)
        summaries = _merge_panes(panes, starts)
        summaries["due"] = panes["due"][starts + sizes - 1]
        return summaries

    def _opened_at_edges(
        self, summaries: np.ndarray, first_end: int, last_end: int
    ) -> Iterator[np.ndarray]:
        """Yield the summaries in order, expanding to panes any chunk where a window ending in the given range starts."""
        chunk_ids = self._chunk_numbers(summaries)
        lengths = np.array(self._lengths)[:, None] * self._grid
        has_boundary = (chunk_ids >= (first_end - lengths) // self._chunk) & (
            chunk_ids <= (last_end - lengths) // self._chunk
        )
        offset = 0
        for index in np.flatnonzero(has_boundary.any(axis=0)):
            yield summaries[offset:index]
            yield self.fetch(chunk_ids[index])
            offset = index + 1
        yield summaries[offset:]

    def _plateaus_between(
        self, panes: np.ndarray, since: int, until: int
    ) -> dict[str, np.ndarray]:
        slots = panes["due"] // self._grid - 1
        # A window end is finalized together with the last slot that could cause it to be emitted.
        _, first_ends, last_ends = find_plateaus(
            slots,
            np.maximum(slots, since // self._grid) + self._first_lead,
            np.minimum(
                slots + self._last_lead, until // self._grid - 1 + self._first_lead
            ),
            self._lengths,
        )
        # A batch has few new window ends and so few boundaries. Merge the panes between consecutive boundaries.
        is_boundary = np.zeros(len(panes) + 1, dtype=bool)
        is_boundary[0] = True
        for length in (0, *self._lengths):
            is_boundary[np.searchsorted(slots, first_ends - length)] = True
        starts = np.flatnonzero(is_boundary[:-1])
        merged = _merge_panes(panes, starts)
        moments = RangeMoments(merged["count"], merged["mean"], merged["spread"])
        arrays = compute_moments_at(first_ends, slots[starts], moments, self._lengths)
        values = (array.to_numpy(zero_copy_only=False) for array in arrays)
        return dict(
            zip(self.output, [first_ends * self._grid, last_ends * self._grid, *values])
        )
