"""Rising chains: follow each tick to the next higher price, repeating until the rally ends.

A *link* points from a tick to a later tick in its chain. The target is ``hops`` steps ahead and is
described by ``end_tick_id``, ``end_time`` and ``end_price``; ``is_open`` means the chain may continue
past it. Links are first resolved within each time slice. Pointer jumping over the few ticks where
chains enter a slice then resolves the open links in a logarithmic number of joins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, struct

from tickloom.durations import HORIZON, MINUTE, Micros
from tickloom.functions.ranges import RangeMaximum
from tickloom.functions.times import shift_time
from tickloom.operators.crossings import find_first_crossings
from tickloom.operators.measures import Measure, Span, QuoteAggregate, Timeline
from tickloom.operators.slices import TimeSlices
from tickloom.sources.storage import materialize

_SLICE_WIDTH = 30 * MINUTE
_END_COLUMNS = ("end_tick_id", "end_time", "end_price", "is_open")


def _highest_tick_id() -> Column:
    """Return an aggregate selecting the tick that chains use at a timestamp: highest price, then lowest id."""
    return F.min(struct(-col("price"), "tick_id"))["tick_id"]


class RisingChainMeasure(Measure):
    """Follows each query row's chain to its end, or to its first tick in the next slice."""

    results = {
        "hops": "bigint",
        "tick_id": "bigint",
        "wait": "bigint",
        "price": "double",
        "is_open": "boolean",
    }
    is_aggregate = False

    def summaries(self) -> dict[str, QuoteAggregate]:
        return {
            "_high": QuoteAggregate(col("price"), F.max("price")),
            "_top_id": QuoteAggregate(col("tick_id"), _highest_tick_id()),
        }

    def evaluate(self, timeline: Timeline) -> Iterator[pa.Array]:
        positions = timeline.quote_positions
        # Sort each timestamp's highest tick first, so that the first higher quote is the successor.
        order = np.lexsort(
            (timeline.quoted("_top_id"), -timeline.quoted("_high"), positions)
        )
        ids = timeline.quoted("_top_id")[order]
        prices = timeline.quoted("_high")[order]
        for span in self.spans:
            successor, can_advance = _find_successors(
                positions, prices, positions, prices, span
            )
            can_advance &= ~timeline.is_borrowed
            end = np.where(can_advance, successor, np.arange(len(successor)))
            hops = can_advance.astype(np.int64)
            while (extra_hops := hops[end]).any():
                end, hops = end[end], hops + extra_hops

            first, has_successor = _find_successors(
                positions, prices, timeline.ask_positions, timeline.asked("price"), span
            )
            last = end[first]
            yield pa.array(np.where(has_successor, hops[first] + 1, 0))
            yield pa.array(
                np.where(has_successor, ids[last], timeline.asked("tick_id"))
            )
            yield pa.array(
                np.where(has_successor, positions[last] - timeline.ask_positions, 0)
            )
            yield pa.array(
                np.where(has_successor, prices[last], timeline.asked("price"))
            )
            yield pa.array(has_successor & timeline.is_borrowed[last])


def _find_successors(
    positions: np.ndarray,
    prices: np.ndarray,
    query_positions: np.ndarray,
    query_prices: np.ndarray,
    span: Span,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of the first higher quote in each query's span, and whether one exists."""
    start, stop = (
        np.searchsorted(positions, query_positions + offset)
        for offset in (span.start, span.stop)
    )
    match_index = RangeMaximum(prices, (stop - start).max()).first_above(
        start, query_prices
    )
    return np.where(match_index < stop, match_index, 0), match_index < stop


def rising_chains(ticks: DataFrame, horizon: Micros = HORIZON) -> DataFrame:
    """Find the end of each tick's chain, where each hop goes to the first higher price within ``horizon``."""
    links = materialize(_build_initial_links(ticks, horizon))
    entry_ids = (
        links.filter("is_open").select(col("end_tick_id").alias("tick_id")).distinct()
    )
    entry_links = materialize(links.join(entry_ids, "tick_id", "left_semi"))
    while not entry_links.filter("is_open").isEmpty():
        entry_links = materialize(_extend_links(entry_links, entry_links))
    return _extend_links(links, entry_links).drop("is_open")


def _build_initial_links(ticks: DataFrame, horizon: Micros) -> DataFrame:
    slices = TimeSlices(
        ticks,
        [RisingChainMeasure([Span.after("end", horizon)])],
        min_width=_SLICE_WIDTH,
    )
    if slices.is_dense():
        return _build_single_hop_links(ticks, horizon)
    return slices.measure().select(
        "tick_id",
        col("hops_end").alias("hops"),
        col("tick_id_end").alias("end_tick_id"),
        shift_time("event_time", col("wait_end")).alias("end_time"),
        col("price_end").alias("end_price"),
        col("is_open_end").alias("is_open"),
    )


def _build_single_hop_links(ticks: DataFrame, horizon: Micros) -> DataFrame:
    """Build links of at most one hop, for feeds with more timestamps per slice than one task can process."""
    highest_ticks = ticks.groupBy("symbol", col("event_time").alias("next_time")).agg(
        _highest_tick_id().alias("next_id"), F.max("price").alias("next_price")
    )
    return (
        find_first_crossings(ticks, horizon)
        .withColumn("next_time", shift_time("event_time", col("higher_wait")))
        .join(materialize(highest_ticks), ["symbol", "next_time"], "left")
        .select(
            "tick_id",
            isnotnull("next_id").cast("bigint").alias("hops"),
            coalesce("next_id", "tick_id").alias("end_tick_id"),
            coalesce("next_time", "event_time").alias("end_time"),
            coalesce("next_price", "price").alias("end_price"),
            isnotnull("next_id").alias("is_open"),
        )
    )


def _extend_links(links: DataFrame, next_links: DataFrame) -> DataFrame:
    """Extend each open link with the link in ``next_links`` that starts at its end tick."""
    extended = (
        links.filter("is_open")
        .alias("link")
        .join(
            next_links.alias("onward"), col("link.end_tick_id") == col("onward.tick_id")
        )
        .select(
            "link.tick_id",
            (col("link.hops") + col("onward.hops")).alias("hops"),
            *(f"onward.{name}" for name in _END_COLUMNS),
        )
    )
    return links.filter(~col("is_open")).unionByName(extended)
