"""Windowed measures over ticks, computed without a self-join or a single task per symbol.

Measures are evaluated for query rows (``asks``) against reference rows (``quotes``).

Each series is partitioned into overlapping time slices. A slice includes the ticks from adjacent
slices that its spans cover, so slices are independent and one shuffle serves any number of spans.
Skewed slices are split further, in two steps:

*Phase bucketing.* All span lengths are multiples of a common period, so both bounds of a span have
the same phase within that period as its query row. Each bucket (lane) handles the query rows in
one phase range and needs individual ticks only for that range. Every other range lies entirely
inside or outside each span, so it is pre-aggregated to one summary per period.

*Salting.* Groups that are still too large, such as one timestamp with millions of ticks, are
pre-aggregated to one summary per timestamp. Their query rows are salted, and the summaries are
replicated to every salt.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    explode,
    least,
    lit,
    pmod,
    sequence,
    unix_micros,
)
from pyspark.sql.types import StructType

from tickloom.durations import GRID_INTERVAL
from tickloom.functions.times import floor_div
from tickloom.operators.groups import map_groups
from tickloom.operators.measures import AS_OF_COLUMN, Measure, Timeline
from tickloom.operators.skew import SALT_COUNT, SALT, Crowds, get_max_group_rows
from tickloom.sources.storage import materialize

_IS_ASK = "_is_ask"
_IS_QUOTE = "_is_quote"
_SLICE = "_slice"
_LANE = "_lane"

# Slice width as a multiple of lookback plus lookahead, so the overlap is a quarter of the width.
_SLICE_WIDTH_FACTOR = 4


def measure_ticks(
    ticks: DataFrame,
    measures: Sequence[Measure],
    *,
    asks: Column | bool = True,
    quotes: Column | bool = True,
) -> DataFrame:
    """Evaluate ``measures`` for rows matching ``asks`` against same-symbol rows matching ``quotes``."""
    return TimeSlices(ticks, measures, asks=asks, quotes=quotes).measure()


class TimeSlices:
    """Ticks partitioned into time slices for a set of measures.

    ``series`` lists the key columns that identify a series. ``at`` is a row's position on the axis
    the spans are defined on, and defaults to its event time in microseconds.

    The constructor eagerly counts rows per slice to detect skew. Set ``fits_a_task`` to skip the
    count when every series is known to fit in one task.
    """

    def __init__(
        self,
        ticks: DataFrame,
        measures: Sequence[Measure],
        *,
        asks: Column | bool = True,
        quotes: Column | bool = True,
        series: Sequence[str] = ("symbol",),
        at: Column | None = None,
        min_width: int = 1,
        fits_a_task: bool = False,
    ) -> None:
        spans = [span for measure in measures for span in measure.spans]
        lookback = max(0, *(-span.start for span in spans))
        lookahead = max(0, *(span.stop - 1 for span in spans))
        self._width = max(_SLICE_WIDTH_FACTOR * (lookback + lookahead), min_width)
        self._extent = lookback + self._width + lookahead
        self._period = math.gcd(*(span.stop - span.start for span in spans))
        self._measures = list(measures)
        self._summaries = {
            name: summary
            for measure in measures
            for name, summary in measure.summaries().items()
        }
        self._carried = ticks.schema
        self._limit = get_max_group_rows(ticks.sparkSession)

        position = col(AS_OF_COLUMN)
        slice_ids = sequence(
            floor_div(position - lookahead, self._width),
            floor_div(position + lookback, self._width),
        )
        self._keys = [*series, _SLICE]
        self._rows = (
            ticks.withColumn(
                AS_OF_COLUMN, unix_micros("event_time") if at is None else at
            )
            .withColumn(_SLICE, explode(slice_ids))
            .withColumns(
                {
                    _IS_ASK: lit(asks)
                    & (floor_div(position, self._width) == col(_SLICE)),
                    _IS_QUOTE: lit(quotes),
                }
            )
            .filter(col(_IS_ASK) | col(_IS_QUOTE))
        )
        self._crowds = None if fits_a_task else Crowds.find(self._rows, self._keys)
        if self._crowds:
            # Splitting reads the skewed rows several times, so materialize them to avoid repeated full scans.
            self._crowded = materialize(self._crowds.inside(self._rows))

    def is_dense(self) -> bool:
        """Return whether any slice has too many distinct timestamps for salting to help.

        Only timestamps off the feed's grid are counted, since a slice covers few grid points.
        """
        if not self._crowds or self._extent <= self._limit:
            return False
        off_grid_rows = self._crowded.filter(
            col(_IS_QUOTE) & (col(AS_OF_COLUMN) % GRID_INTERVAL != 0)
        )
        return (
            Crowds.find(
                off_grid_rows.select(*self._keys, AS_OF_COLUMN).distinct(), self._keys
            )
            is not None
        )

    def measure(self) -> DataFrame:
        """Return each query row with its original columns and the results of all measures."""
        if not self._crowds:
            return self._evaluate(self._as_single_ticks(self._rows), self._keys)
        non_skewed_results = self._evaluate(
            self._as_single_ticks(self._crowds.outside(self._rows)), self._keys
        )
        return non_skewed_results.union(self._measure_crowded(self._crowds))

    def _measure_crowded(self, skewed_groups: Crowds) -> DataFrame:
        df, keys, summaries = self._crowded, self._keys, []
        if all(measure.is_aggregate for measure in self._measures):
            df, lane_summaries = self._into_lanes(skewed_groups)
            keys, summaries = [*keys, _LANE], [lane_summaries]
            skewed_groups = Crowds.find(df, keys)
        tick_dfs = [
            self._as_single_ticks(skewed_groups.outside(df) if skewed_groups else df)
        ]
        if skewed_groups:
            skewed_rows = skewed_groups.inside(df)
            timestamp_summaries = self._summarise(
                skewed_rows, [*keys, col(AS_OF_COLUMN).alias("_cell")]
            )
            tick_dfs = [
                tick_dfs[0].withColumn(SALT, lit(0)),
                skewed_groups.scatter(skewed_rows.filter(col(_IS_ASK))).withColumn(
                    _IS_QUOTE, lit(False)
                ),
            ]
            keys, summaries = [*keys, SALT], [
                skewed_groups.replicate(summary)
                for summary in (*summaries, timestamp_summaries)
            ]
        combined = reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            tick_dfs + summaries,
        )
        return self._evaluate(combined, keys)

    def _into_lanes(self, skewed_groups: Crowds) -> tuple[DataFrame, DataFrame]:
        """Return the skewed rows with a lane assigned, and each lane's summaries replicated to all other lanes."""
        max_lanes = max(self._limit // math.ceil(self._extent / self._period), 2)
        lane_count = least(col(SALT_COUNT), lit(max_lanes))
        df = skewed_groups.tag(self._crowded).withColumn(
            _LANE,
            floor_div(pmod(AS_OF_COLUMN, self._period) * lane_count, self._period),
        )
        lane_summaries = self._summarise(
            df.filter(lane_count > 1),
            [
                *self._keys,
                SALT_COUNT,
                _LANE,
                floor_div(col(AS_OF_COLUMN), self._period).alias("_cell"),
            ],
        )
        other_lanes = array_remove(sequence(lit(0), lane_count - 1), col(_LANE))
        return df.drop(SALT_COUNT), lane_summaries.withColumn(
            _LANE, explode(other_lanes)
        ).drop(SALT_COUNT)

    def _as_single_ticks(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {name: summary.of_tick for name, summary in self._summaries.items()}
        )

    def _summarise(
        self, df: DataFrame, group_keys: Sequence[Column | str]
    ) -> DataFrame:
        aggregates = [
            summary.of_ticks.alias(name) for name, summary in self._summaries.items()
        ]
        return (
            df.filter(col(_IS_QUOTE))
            .groupBy(*group_keys)
            .agg(F.max(AS_OF_COLUMN).alias(AS_OF_COLUMN), *aggregates)
            .drop("_cell")
            .withColumns({_IS_ASK: lit(False), _IS_QUOTE: lit(True)})
        )

    def _evaluate(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        measures = self._measures
        passthrough_columns = self._carried.names
        width = self._width
        stride = self._extent + 1
        result_ddl = ", ".join(
            f"{result}_{span.name} {data_type}"
            for measure in measures
            for span in measure.spans
            for result, data_type in measure.results.items()
        )
        schema = StructType(
            [*self._carried.toNullable(), *StructType.fromDDL(result_ddl)]
        )
        output_columns = schema.names

        def evaluate_batch(
            batch: pa.RecordBatch, group_index: np.ndarray
        ) -> Iterator[pa.RecordBatch]:
            is_query, is_reference = (
                batch[flag].to_numpy(zero_copy_only=False)
                for flag in (_IS_ASK, _IS_QUOTE)
            )
            if not is_query.any():
                return
            offset = batch[AS_OF_COLUMN].to_numpy() - batch[_SLICE].to_numpy() * width
            position = group_index * stride + offset
            timeline = Timeline(
                asks=batch.select(passthrough_columns).filter(is_query),
                ask_positions=position[is_query],
                quotes=batch.drop_columns(passthrough_columns).filter(is_reference),
                quote_positions=position[is_reference],
                is_borrowed=offset[is_reference] // width != 0,
            )
            result_arrays = [
                array for measure in measures for array in measure.evaluate(timeline)
            ]
            yield pa.record_batch(
                [*timeline.asks.columns, *result_arrays], names=output_columns
            )

        return map_groups(df, keys, AS_OF_COLUMN, evaluate_batch, schema)
