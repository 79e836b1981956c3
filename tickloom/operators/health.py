"""Feed health diagnostics: late ticks, gaps, stale prices and failed polls."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from tickloom.durations import (
    GRID_INTERVAL,
    DEFAULT_WINDOWS,
    MINUTE,
    SECOND,
    TICK_ALLOWED_LATENESS,
    Micros,
)
from tickloom.functions.prices import is_late, is_valid_tick, tick_sort_key
from tickloom.functions.reshape import explode_by_label
from tickloom.functions.times import (
    floor_time,
    is_on_grid,
    micros_between,
    period_index,
    seconds_between,
)
from tickloom.operators.measures import Span, TickCount
from tickloom.operators.ordering import (
    with_bounded_buckets,
    with_hourly_buckets,
    find_runs,
    lag_and_filter,
    with_preceding_max,
)
from tickloom.operators.slices import measure_ticks


def lateness_by_allowance(
    ticks: DataFrame, allowances_s: Sequence[int] = (1, 2, 5, 10, 30, 60)
) -> DataFrame:
    """Count the ticks an event-time watermark would drop, per symbol and allowed lateness.

    ``ticks`` must include ``received_at``. A tick's lag is measured against the maximum event
    time of all ticks that arrived before it, across all symbols.
    """
    arrival_order = ["received_at", "tick_id"]
    lag = greatest(micros_between("event_time", "newest_before"), lit(0))

    def build_aggregates(allowance_s: int) -> dict[str, Column]:
        return {
            "tick_count": count("*"),
            "late_count": count_if(lag > allowance_s * SECOND),
            "max_lag_s": F.max(lag) / SECOND,
        }

    return (
        with_preceding_max(
            with_bounded_buckets(ticks.drop("price"), [], arrival_order),
            arrival_order,
            "event_time",
            "newest_before",
        )
        .groupBy("symbol")
        .agg(explode_by_label("allowance_s", allowances_s, build_aggregates))
    )


def find_unscored_ticks(
    archive: DataFrame,
    lookback: Micros = DEFAULT_WINDOWS.shortest,
    grid: Micros = GRID_INTERVAL,
    allowed_lateness: Micros = TICK_ALLOWED_LATENESS,
) -> DataFrame:
    """Return the raw archive rows that the live jobs would not score, with the first applicable ``reason``."""
    columns = ["tick_id", "symbol", "event_time"]
    is_accepted = is_valid_tick() & ~is_late(allowed_lateness)
    on_grid = is_on_grid("event_time", grid)
    skip_reason = (
        when(~is_valid_tick(), "invalid")
        .when(is_late(allowed_lateness), "late")
        .when(~on_grid, "off_grid")
    )

    accepted_ticks = archive.filter(is_accepted).select(columns)
    without_history = (
        measure_ticks(
            accepted_ticks,
            [TickCount([Span.before("history", lookback)])],
            asks=on_grid,
        )
        .filter(col("tally_history") == 0)
        .select(*columns, lit("no_history").alias("reason"))
    )
    return (
        archive.select(*columns, skip_reason.alias("reason"))
        .filter(isnotnull("reason"))
        .union(without_history)
    )


def find_feed_gaps(
    ticks: DataFrame, gap_threshold: Micros = DEFAULT_WINDOWS.shortest
) -> DataFrame:
    """Find gaps longer than ``gap_threshold`` between consecutive ticks of a symbol.

    Such a gap cannot fit inside a period of that length, so only each period's first and last ticks are needed.
    """
    periods = ticks.groupBy(
        "symbol", floor_time("event_time", gap_threshold).alias("period")
    ).agg(
        struct(
            F.min("event_time").alias("time"),
            min_by("price", tick_sort_key()).alias("price"),
        ).alias("first"),
        struct(
            F.max("event_time").alias("time"),
            max_by("price", tick_sort_key()).alias("price"),
        ).alias("last"),
    )
    is_gap = micros_between("previous.time", "first.time") > gap_threshold
    return lag_and_filter(
        with_hourly_buckets(periods, "period"),
        ["symbol"],
        "period",
        col("last"),
        is_gap,
    ).select(
        "symbol",
        col("previous.time").alias("gap_start"),
        col("first.time").alias("gap_end"),
        seconds_between("previous.time", "first.time").alias("gap_s"),
        col("previous.price").alias("price_before"),
        col("first.price").alias("price_after"),
    )


def find_stale_prices(
    ticks: DataFrame, min_duration: Micros = DEFAULT_WINDOWS.shortest
) -> DataFrame:
    """Find constant-price runs that last at least ``min_duration`` and contain no gap longer than that."""
    order = ["event_time", "tick_id"]
    return find_runs(
        with_bounded_buckets(ticks, ["symbol"], order).withColumn("tick_count", lit(1)),
        keys=["symbol"],
        order=order,
        state="price",
        max_gap=min_duration,
        totals={"tick_count": F.sum},
        is_wanted=micros_between("started_at", "ended_at") >= min_duration,
    ).select("symbol", "started_at", "ended_at", "price", "tick_count")


def summarize_poll_outcomes(
    polls: DataFrame, grid: Micros = GRID_INTERVAL
) -> DataFrame:
    """Aggregate price service outcomes, latency and grid slots served per requested symbol and minute."""
    is_ok = col("status_code") == 200
    return (
        polls.drop("response_body")
        .distinct()
        .groupBy(
            "requested_symbol", floor_time("polled_at", MINUTE).alias("minute_start")
        )
        .agg(
            count("*").alias("poll_count"),
            count_if(is_ok).alias("ok_count"),
            count_if(isnull("status_code")).alias("timeout_count"),
            count_if(~is_ok).alias("error_count"),
            count_distinct(when(is_ok, period_index("polled_at", grid))).alias(
                "slots_served"
            ),
            avg("latency_ms").alias("avg_latency_ms"),
            F.max("latency_ms").alias("max_latency_ms"),
        )
    )
