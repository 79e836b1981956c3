"""Window functions over series that are too large for a single task.

Each runs in two stages: first within small range buckets of the series, then across buckets using
only the one or two rows per bucket that neighbouring buckets depend on.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    floor,
    greatest,
    lag,
    lead,
    lit,
    log2,
    monotonically_increasing_id,
    signum,
    struct,
    when,
)

from tickloom.durations import HOUR, MINUTE, Micros
from tickloom.functions.times import floor_div, micros_between, period_index
from tickloom.operators.skew import Crowds, get_max_group_rows
from tickloom.sources.storage import materialize

RANGE_BUCKET = "_stretch"

# Buckets are hash-partitioned across tasks, so the load is balanced only if each task gets several.
_BUCKETS_PER_TASK = 8
# The boundary rows of all buckets may be shuffled to one task. Past this limit, buckets get larger instead.
_MAX_BUCKETS = 500_000
# Values are grouped into logarithmic bands, with this many bands per power of two.
_BANDS_PER_DOUBLING = 32


def with_hourly_buckets(df: DataFrame, time_col: str) -> DataFrame:
    """Add an hourly ``RANGE_BUCKET`` to data already reduced to one row per series and timestamp."""
    return df.withColumn(RANGE_BUCKET, period_index(time_col, HOUR))


def with_bounded_buckets(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add ``RANGE_BUCKET`` to raw, possibly skewed rows. ``order`` must start with a timestamp column.

    Uses one-minute buckets if each fits in a task. Otherwise, splits the sorted table into equal-sized
    buckets, even within a single timestamp. Those are materialized because recomputing the sort could
    produce different boundaries.
    """
    bucketed_df = df.withColumn(RANGE_BUCKET, period_index(order[0], MINUTE))
    if not Crowds.find(bucketed_df, [*keys, RANGE_BUCKET]):
        return bucketed_df
    bucket_size = max(
        get_max_group_rows(df.sparkSession) / _BUCKETS_PER_TASK,
        df.count() / _MAX_BUCKETS,
    )
    bucket_id = floor_div(monotonically_increasing_id(), math.ceil(bucket_size))
    return materialize(df.orderBy(*keys, *order).withColumn(RANGE_BUCKET, bucket_id))


def with_preceding_max(
    df: DataFrame, order: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the maximum of ``value_col`` over all preceding rows in the table. ``df`` must include ``RANGE_BUCKET``."""
    preceding_buckets = Window.orderBy(RANGE_BUCKET).rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_rows = (
        Window.partitionBy(RANGE_BUCKET)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_carryover = (
        df.groupBy(RANGE_BUCKET)
        .agg(F.max(value_col).alias("_greatest"))
        .select(
            RANGE_BUCKET, F.max("_greatest").over(preceding_buckets).alias("_carried")
        )
    )
    return (
        df.withColumn(output_col, F.max(value_col).over(preceding_rows))
        .join(bucket_carryover, RANGE_BUCKET)
        .withColumn(output_col, greatest(output_col, "_carried"))
        .drop(RANGE_BUCKET, "_carried")
    )


def _boundary_partition_keys(keys: Sequence[str]) -> list[Column | str]:
    """Return partition keys that co-locate a series' boundary rows and keep interior rows partitioned by bucket."""
    return [*keys, when(~col("_is_border"), col(RANGE_BUCKET))]


def lag_and_filter(
    df: DataFrame, keys: Sequence[str], order: str, value: Column, is_wanted: Column
) -> DataFrame:
    """Add ``previous``, the ``value`` of the preceding row in the series, and filter by ``is_wanted``.

    ``df`` must include ``RANGE_BUCKET``. ``is_wanted`` may reference ``previous``.
    """
    bucket_window = Window.partitionBy(*keys, RANGE_BUCKET).orderBy(order)
    boundary_window = Window.partitionBy(*_boundary_partition_keys(keys)).orderBy(order)
    is_first = lag(order).over(bucket_window).isNull()
    return (
        df.withColumns(
            {
                "previous": lag(value).over(bucket_window),
                "_is_first": is_first,
                "_is_border": is_first | lead(order).over(bucket_window).isNull(),
            }
        )
        .filter(col("_is_border") | is_wanted)
        .withColumn(
            "previous",
            when(col("_is_first"), lag(value).over(boundary_window)).otherwise(
                col("previous")
            ),
        )
        .filter(is_wanted)
        .drop(RANGE_BUCKET, "_is_first", "_is_border")
    )


def find_runs(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    state: str,
    max_gap: Micros,
    totals: Mapping[str, Callable[[str], Column]],
    is_wanted: Column,
) -> DataFrame:
    """Find maximal runs of consecutive rows with the same ``state``, at most ``max_gap`` apart (gaps and islands).

    ``df`` must include ``RANGE_BUCKET``, and ``order`` must start with a timestamp column. Returns the runs
    matching ``is_wanted``, with ``keys``, ``state``, ``started_at``, ``ended_at`` and the aggregates in ``totals``.
    """

    def merge_runs(
        partial_runs: DataFrame,
        partition_keys: Sequence[str],
        order: Sequence[str],
        can_merge: Callable[[Window], Column],
    ):
        window = Window.partitionBy(*partition_keys).orderBy(*order)
        continues_run = (
            (lag(state).over(window) == col(state))
            & (micros_between(lag("ended_at").over(window), "started_at") <= max_gap)
            & can_merge(window)
        )
        is_boundary = (
            lag(state).over(window).isNull() | lead(state).over(window).isNull()
        )
        return (
            partial_runs.withColumns(
                {
                    "_opens": ~coalesce(continues_run, lit(False)),
                    "_is_border": is_boundary,
                }
            )
            .withColumn(
                "_run",
                count_if("_opens").over(
                    window.rowsBetween(Window.unboundedPreceding, 0)
                ),
            )
            .groupBy(*partition_keys, "_run", state)
            .agg(
                F.min("started_at").alias("started_at"),
                F.max("ended_at").alias("ended_at"),
                F.max("_is_border").alias("_is_border"),
                *(agg_func(name).alias(name) for name, agg_func in totals.items()),
            )
        )

    single_row_runs = df.withColumns(
        {"started_at": col(order[0]), "ended_at": col(order[0])}
    )
    partial_runs = merge_runs(
        single_row_runs, [*keys, RANGE_BUCKET], order, lambda window: lit(True)
    )
    partial_runs = partial_runs.filter(col("_is_border") | is_wanted).withColumn(
        "_scope", _boundary_partition_keys(keys)[-1]
    )
    # Never merge partial runs from the same bucket: the runs that separated them may have been filtered out.
    runs = merge_runs(
        partial_runs,
        [*keys, "_scope"],
        [RANGE_BUCKET, "_run"],
        lambda window: lag(RANGE_BUCKET).over(window) != col(RANGE_BUCKET),
    )
    return runs.filter(is_wanted).select(
        *keys, state, "started_at", "ended_at", *totals
    )


def with_count_below(
    df: DataFrame, keys: Sequence[str], value_col: str, weight: Column
) -> DataFrame:
    """Add weighted counts per group: ``count_below`` for rows with a smaller value and ``count_all`` for all rows."""
    magnitude = floor(log2(F.abs(value_col)) * _BANDS_PER_DOUBLING)
    banded_df = df.withColumn(
        "_band",
        struct(signum(value_col), coalesce(signum(value_col) * magnitude, lit(0))),
    )

    group_window = Window.partitionBy(*keys)
    band_offsets = (
        banded_df.groupBy(*keys, "_band")
        .agg(F.sum(weight).alias("_size"))
        .select(
            *keys,
            "_band",
            (F.sum("_size").over(group_window.orderBy("_band")) - col("_size")).alias(
                "_below_band"
            ),
            F.sum("_size").over(group_window).alias("count_all"),
        )
    )
    band_window = Window.partitionBy(*keys, "_band").orderBy(value_col)
    count_below_in_band = F.sum(weight).over(band_window) - F.sum(weight).over(
        Window.partitionBy(*keys, "_band", value_col)
    )
    return (
        banded_df.withColumn("count_below", count_below_in_band)
        .join(band_offsets, [*keys, "_band"])
        .withColumn("count_below", col("count_below") + col("_below_band"))
        .drop("_band", "_below_band")
    )
