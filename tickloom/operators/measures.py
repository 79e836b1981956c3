"""Measures over the ticks in a time range around a query timestamp, evaluated by :mod:`.slices`."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import ClassVar, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct

from tickloom.durations import Ladder
from tickloom.functions.prices import stable_mean, stable_stddev_pop
from tickloom.functions.ranges import RangeMaximum, RangeMoments

AS_OF_COLUMN = "_at"


@dataclass(frozen=True)
class Span:
    """The interval ``[t + start, t + stop)`` relative to a timestamp ``t``."""

    name: str
    start: int
    stop: int

    @classmethod
    def before(cls, name: str, length: int) -> Span:
        """Return the span ``[t - length, t)``."""
        return cls(name, -length, 0)

    @classmethod
    def up_to(cls, name: str, length: int) -> Span:
        """Return the span ``(t - length, t]``."""
        return cls(name, 1 - length, 1)

    @classmethod
    def after(cls, name: str, length: int) -> Span:
        """Return the span ``(t, t + length]``."""
        return cls(name, 1, length + 1)


def trailing_spans(windows: Ladder) -> list[Span]:
    return [Span.before(name, length) for name, length in windows.lengths.items()]


class QuoteAggregate(NamedTuple):
    """An input column of a measure, defined both as a per-tick expression and as an aggregate."""

    of_tick: Column
    of_ticks: Column


def _min_price() -> QuoteAggregate:
    return QuoteAggregate(col("price"), F.min("price"))


def _max_price() -> QuoteAggregate:
    return QuoteAggregate(col("price"), F.max("price"))


@dataclass(frozen=True)
class Timeline:
    """Time slices concatenated on one axis, spaced so that no span overlaps two slices.

    ``asks`` holds the query rows to evaluate. ``quotes`` holds the raw or pre-aggregated ticks.
    """

    asks: pa.RecordBatch
    ask_positions: np.ndarray
    quotes: pa.RecordBatch
    quote_positions: np.ndarray
    is_borrowed: np.ndarray

    def quoted(self, column: str) -> np.ndarray:
        return self.quotes[column].to_numpy(zero_copy_only=False)

    def asked(self, column: str) -> np.ndarray:
        return self.asks[column].to_numpy(zero_copy_only=False)

    def quotes_in(self, spans: Sequence[Span]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return each query row's quote index range per span. Shared boundaries are searched only once."""
        offsets = {offset for span in spans for offset in (span.start, span.stop)}
        boundaries = {
            offset: np.searchsorted(self.quote_positions, self.ask_positions + offset)
            for offset in offsets
        }
        return [(boundaries[span.start], boundaries[span.stop]) for span in spans]


@dataclass(frozen=True)
class Measure(ABC):
    """Base class for measures, which add a ``<result>_<span name>`` column to query rows per span and result."""

    spans: Sequence[Span]

    results: ClassVar[dict[str, str]]
    # Whether ticks with different timestamps can be pre-aggregated when they all fall inside a span.
    is_aggregate: ClassVar[bool] = True

    @abstractmethod
    def summaries(self) -> dict[str, QuoteAggregate]:
        """Return the quote columns that this measure requires."""

    @abstractmethod
    def evaluate(self, timeline: Timeline) -> Iterator[pa.Array]:
        """Yield the result arrays for all query rows, in span order."""


class Moments(Measure):
    """Tick count, mean price and sample standard deviation (null for a single tick)."""

    results = {"count": "bigint", "avg": "double", "std": "double"}

    def summaries(self) -> dict[str, QuoteAggregate]:
        return {
            "_count": QuoteAggregate(lit(1).cast("bigint"), F.count("*")),
            "_mean": QuoteAggregate(col("price"), stable_mean("price")),
            "_spread": QuoteAggregate(lit(0.0), stable_stddev_pop("price")),
        }

    def evaluate(self, timeline: Timeline) -> Iterator[pa.Array]:
        moments = RangeMoments(
            timeline.quoted("_count"),
            timeline.quoted("_mean"),
            timeline.quoted("_spread"),
        )
        for start, stop in timeline.quotes_in(self.spans):
            yield from moments_to_arrow(*moments.over(start, stop))


def moments_to_arrow(
    count: np.ndarray, mean: np.ndarray, stddev: np.ndarray
) -> list[pa.Array]:
    """Convert moments to Arrow arrays. ``mean`` is null with no ticks, and ``stddev`` with fewer than two."""
    return [
        pa.array(count),
        pa.array(mean, mask=count < 1),
        pa.array(stddev, mask=count < 2),
    ]


@dataclass(frozen=True)
class TickCount(Measure):
    """Tick count, optionally limited to ticks where the boolean column ``flag`` is true."""

    flag: str | None = None

    results = {"tally": "bigint"}

    def summaries(self) -> dict[str, QuoteAggregate]:
        condition = col(self.flag) if self.flag else lit(True)
        return {"_tally": QuoteAggregate(condition.cast("bigint"), count_if(condition))}

    def evaluate(self, timeline: Timeline) -> Iterator[pa.Array]:
        prefix_sums = np.concatenate(([0], np.cumsum(timeline.quoted("_tally"))))
        for start, stop in timeline.quotes_in(self.spans):
            yield pa.array(prefix_sums[stop] - prefix_sums[start])


class PriceRange(Measure):
    """Minimum and maximum price."""

    results = {"min": "double", "max": "double"}

    def summaries(self) -> dict[str, QuoteAggregate]:
        return {"_low": _min_price(), "_high": _max_price()}

    def evaluate(self, timeline: Timeline) -> Iterator[pa.Array]:
        ranges = timeline.quotes_in(self.spans)
        max_length = max((stop - start).max() for start, stop in ranges)
        negated_lows = RangeMaximum(-timeline.quoted("_low"), max_length)
        highs = RangeMaximum(timeline.quoted("_high"), max_length)
        for start, stop in ranges:
            yield pa.array(-negated_lows.over(start, stop), mask=start == stop)
            yield pa.array(highs.over(start, stop), mask=start == stop)


class LastPrice(Measure):
    """Price of the latest tick, with ties broken by the highest ``tick_id``."""

    results = {"last": "double"}

    def summaries(self) -> dict[str, QuoteAggregate]:
        latest = F.max(struct(AS_OF_COLUMN, "tick_id", "price"))
        return {
            "_last": QuoteAggregate(col("price"), latest["price"]),
            "_last_id": QuoteAggregate(col("tick_id"), latest["tick_id"]),
        }

    def evaluate(self, timeline: Timeline) -> Iterator[pa.Array]:
        sort_indices = np.lexsort(
            (timeline.quoted("_last_id"), timeline.quote_positions)
        )
        previous_prices = np.append(np.nan, timeline.quoted("_last")[sort_indices])
        for start, stop in timeline.quotes_in(self.spans):
            yield pa.array(previous_prices[stop], mask=start == stop)


@dataclass(frozen=True)
class Barriers:
    """Price thresholds that define a move, as multiples of the starting price.

    By default, any strictly higher or lower price counts as a move.
    """

    upper: float = 1.0
    lower: float = 1.0
    touching_counts: bool = False


ANY_MOVE = Barriers()


@dataclass(frozen=True)
class Crossing(Measure):
    """Time from the query timestamp to the first crossing of the upper and of the lower barrier."""

    barriers: Barriers = ANY_MOVE

    results = {"higher": "bigint", "lower": "bigint"}
    is_aggregate = False

    def summaries(self) -> dict[str, QuoteAggregate]:
        return {"_low": _min_price(), "_high": _max_price()}

    def evaluate(self, timeline: Timeline) -> Iterator[pa.Array]:
        price = timeline.asked("price")
        positions = np.append(timeline.quote_positions, 0)
        # Negate the lows so that the same range-maximum search finds downward crossings.
        sides = [
            (timeline.quoted("_high"), price * self.barriers.upper),
            (-timeline.quoted("_low"), -price * self.barriers.lower),
        ]
        for start, stop in timeline.quotes_in(self.spans):
            for values, barrier in sides:
                threshold = (
                    np.nextafter(barrier, -np.inf)
                    if self.barriers.touching_counts
                    else barrier
                )
                crossing_idx = RangeMaximum(values, (stop - start).max()).first_above(
                    start, threshold
                )
                yield pa.array(
                    positions[crossing_idx] - timeline.ask_positions,
                    mask=crossing_idx >= stop,
                )
