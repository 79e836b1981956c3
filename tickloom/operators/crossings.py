"""Find when the price first crosses a barrier. All next-move analytics build on this search."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from tickloom.durations import HOUR, Micros
from tickloom.functions.reshape import explode_by_label
from tickloom.functions.times import period_index
from tickloom.operators.measures import ANY_MOVE, Barriers, Crossing, Span
from tickloom.operators.slices import TimeSlices
from tickloom.sources.storage import materialize

SIDES = ("higher", "lower")
_WAIT_COLUMNS = [f"{side}_wait" for side in SIDES]

_BLOCKS_PER_HORIZON = 1_000
# Exceeds the number of hours between any two timestamps.
_ALL_HOURS = 2**33


def find_first_crossings(
    ticks: DataFrame,
    horizon: Micros | None,
    barriers: Barriers = ANY_MOVE,
    *,
    asks: Column | bool = True,
    quotes: Column | bool = True,
    series: Sequence[str] = ("symbol",),
    fits_a_task: bool = False,
) -> DataFrame:
    """Add ``higher_wait`` and ``lower_wait`` to the query rows selected by ``asks``.

    These are the microseconds until a later quote in the same series first crosses the row's upper
    and lower barrier, or null if none does within ``horizon``. Without a horizon, the search runs to
    the end of the data.

    This usually takes one shuffle. If a horizon contains more timestamps than fit in one task, the
    search covers a shorter block first, then continues block by block for the unresolved rows.
    Set ``fits_a_task`` to skip this density check when every series fits in one task.
    """
    search_kwargs = {"asks": asks, "quotes": quotes, "series": series}
    if horizon is None:
        block, blocks_ahead = HOUR, _ALL_HOURS
    else:
        slices = TimeSlices(
            ticks,
            [Crossing([Span.after("wait", horizon)], barriers)],
            **search_kwargs,
            fits_a_task=fits_a_task,
        )
        block = horizon // _BLOCKS_PER_HORIZON
        if not block or not slices.is_dense():
            return slices.measure()
        blocks_ahead = horizon // block + 1

    first_pass = materialize(
        find_first_crossings(ticks, block, barriers, **search_kwargs)
    )
    # If every row is a query, the materialized first pass has all quotes, which avoids rescanning the input.
    search = _BlockSearch(
        (first_pass if asks is True else ticks).filter(lit(quotes)),
        barriers,
        series,
        block,
    )
    crossings = search.complete(first_pass, blocks_ahead)
    if horizon is None:
        return crossings
    return crossings.withColumns(
        {wait: when(col(wait) <= horizon, col(wait)) for wait in _WAIT_COLUMNS}
    )


def min_max_prices(quotes: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Return each group's minimum and maximum ``price``, which are enough to detect any crossing in the group."""
    extremes = quotes.groupBy(*keys).agg(
        F.min("price").alias("_low"), F.max("price").alias("_high")
    )
    return extremes.withColumn(
        "price", explode(array_distinct(array("_low", "_high")))
    ).drop("_low", "_high")


class _BlockSearch:
    """Coarse-to-fine search for distant crossings: finds the time block, then the exact time within it."""

    def __init__(
        self,
        quotes: DataFrame,
        barriers: Barriers,
        series: Sequence[str],
        block: Micros,
    ) -> None:
        self._quotes = quotes.select(*series, "event_time", "price")
        self._barriers = barriers
        self._series = list(series)
        self._block = block
        self._block_no = f"_block_of_{block}"

    def complete(self, first_pass: DataFrame, blocks_ahead: int) -> DataFrame:
        """Fill in the wait times left null by ``first_pass``, a materialized search over one block length."""
        results = first_pass.withColumn(
            self._block_no, period_index("event_time", self._block)
        )
        is_unresolved = isnull("higher_wait") | isnull("lower_wait")
        query_keys = [*self._series, self._block_no, "price"]

        blocks = materialize(
            self._find_blocks(
                results.filter(is_unresolved).select(query_keys).distinct(),
                blocks_ahead,
            )
        )
        times = (
            self._find_times(blocks)
            .groupBy(query_keys)
            .pivot("_side", list(SIDES))
            .max("_time")
        )
        waits = {
            wait: coalesce(wait, col(side) - unix_micros("event_time"))
            for side, wait in zip(SIDES, _WAIT_COLUMNS)
        }
        completed = (
            results.filter(is_unresolved)
            .join(materialize(times), query_keys, "left")
            .withColumns(waits)
        )
        return (
            results.filter(~is_unresolved)
            .select(first_pass.columns)
            .union(completed.select(first_pass.columns))
        )

    def _find_blocks(self, queries: DataFrame, blocks_ahead: int) -> DataFrame:
        """Return one row per query and ``_side`` with a crossing, timestamped just before the block containing it."""
        block_index = period_index("event_time", self._block).alias(self._block_no)
        extremes = materialize(
            min_max_prices(self._quotes, [*self._series, block_index])
        )
        crossings = TimeSlices(
            queries.withColumn("_asks", lit(True)).unionByName(
                extremes.withColumn("_asks", lit(False))
            ),
            [Crossing([Span.after("blocks", blocks_ahead)], self._barriers)],
            asks=col("_asks"),
            quotes=~col("_asks"),
            series=self._series,
            at=col(self._block_no),
        ).measure()

        def get_time_before_block(side: str) -> dict[str, Column]:
            block_start = (col(self._block_no) + col(f"{side}_blocks")) * self._block
            return {"event_time": timestamp_micros(block_start - 1)}

        return crossings.select(
            *queries.columns, explode_by_label("_side", SIDES, get_time_before_block)
        ).filter(isnotnull("event_time"))

    def _find_times(self, queries: DataFrame) -> DataFrame:
        """Add ``_time``, the crossing time in epoch microseconds within the block that follows each query."""
        is_query = isnotnull("_side")
        block_index = period_index("event_time", self._block)
        target_blocks = queries.select(
            *self._series, (block_index + 1).alias("_wanted")
        ).distinct()
        quotes = (
            self._quotes.withColumn("_wanted", block_index)
            .join(target_blocks, target_blocks.columns, "left_semi")
            .drop("_wanted")
        )
        combined = queries.unionByName(materialize(quotes), allowMissingColumns=True)
        crossings = find_first_crossings(
            combined,
            self._block,
            self._barriers,
            asks=is_query,
            quotes=~is_query,
            series=self._series,
        )
        wait = when(col("_side") == "higher", col("higher_wait")).otherwise(
            col("lower_wait")
        )
        return crossings.withColumn("_time", unix_micros("event_time") + wait)
