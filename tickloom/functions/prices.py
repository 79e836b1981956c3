"""Price validation, scoring and aggregate expressions shared by all jobs."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    greatest,
    isnotnull,
    least,
    lit,
    sqrt,
    stddev_pop,
    try_divide,
    unix_micros,
    when,
)

from tickloom.durations import MILLISECOND, Micros
from tickloom.functions.times import floor_div, micros_between

# Thresholds apply to scores rounded to four decimals, so floating-point error can't change the outcome.
SCORE_ROUNDING_TOLERANCE = 0.00005


def is_finite(value: Column | str) -> Column:
    """Return false for NaN (which Spark orders above infinity) and infinities, and null for null."""
    return F.abs(value) < float("inf")


def is_valid_price() -> Column:
    return (col("price") > 0) & (col("price") < float("inf"))


def is_valid_tick() -> Column:
    """Check that a tick has a symbol, an event time and a finite positive price. Never returns null."""
    return (
        isnotnull("symbol")
        & isnotnull("event_time")
        & isnotnull("price")
        & is_valid_price()
    )


def is_late(allowed_lateness: Micros) -> Column:
    """Check whether a record was received more than ``allowed_lateness`` after its event time."""
    return micros_between("event_time", "received_at") > allowed_lateness


def zscore(price: Column, mean: Column, stddev: Column) -> Column:
    """Return the z-score of a price: 0 if ``stddev`` is zero, null if it is null."""
    return when(stddev == 0, 0.0).otherwise((price - mean) / stddev)


def clamp(value: Column, low: float, high: float) -> Column:
    return least(greatest(value, lit(low)), lit(high))


def reaches_threshold(score: Column, threshold: float) -> Column:
    """Check whether the absolute score, rounded to four decimals, is at least ``threshold``."""
    return F.abs(score) >= threshold - SCORE_ROUNDING_TOLERANCE


def wait_seconds(micros: Column | str, horizon: Micros) -> Column:
    """Convert a wait time to seconds, rounded half up to milliseconds. Uses ``horizon`` if there was no price move."""
    return (
        floor_div(coalesce(micros, lit(horizon)) + MILLISECOND // 2, MILLISECOND) / 1000
    )


def tick_sort_key(id_column: str = "tick_id") -> Column:
    """Return a numeric sort key that orders ticks by event time and then ID, for ``min_by`` and ``max_by``.

    A struct gives the same ordering, but forces a sort aggregate instead of a hash aggregate.
    """
    return unix_micros("event_time") * lit(Decimal(2**64)) + col(id_column)


def is_constant(values: Column | str) -> Column:
    """Check whether all values in the group are equal."""
    return F.min(values) == F.max(values)


def stable_mean(values: Column | str) -> Column:
    """Return the group's mean, with no floating-point error when all values are equal."""
    return when(is_constant(values), F.min(values)).otherwise(avg(values))


def stable_stddev_pop(values: Column | str) -> Column:
    """Return the group's population standard deviation, exactly 0 when all values are equal.

    Values whose squares would overflow or underflow a double are scaled by a power of two, which is exact.
    """
    values = col(values) if isinstance(values, str) else values
    max_abs = greatest(F.max(values), -F.min(values))
    return (
        when(is_constant(values), 0.0)
        .when(max_abs > 2.0**400, stddev_pop(values * 2.0**-600) * 2.0**600)
        .when(max_abs < 2.0**-400, stddev_pop(values * 2.0**600) * 2.0**-600)
        .otherwise(stddev_pop(values))
    )


def stable_stddev_samp(values: Column | str) -> Column:
    """Return the group's sample standard deviation: null for a single value, exactly 0 when all are equal."""
    return stable_stddev_pop(values) * sqrt(
        try_divide(count(values), count(values) - 1)
    )


def correlation(left: Column | str, right: Column | str) -> Column:
    """Return the group's Pearson correlation, or null if either column is constant (where ``corr`` may fail)."""
    both_vary = ~is_constant(left) & ~is_constant(right)
    return when(
        both_vary,
        try_divide(covar_pop(left, right), stddev_pop(left) * stddev_pop(right)),
    )
