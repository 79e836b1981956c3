"""Backtest of a z-score mean-reversion strategy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    max_by,
    struct,
    unix_micros,
    when,
)

from tickloom.durations import GRID_INTERVAL, Ladder, Micros
from tickloom.functions.prices import zscore
from tickloom.functions.reshape import explode_by_label
from tickloom.functions.times import floor_time
from tickloom.operators.moving import Ends, compute_window_moments
from tickloom.operators.ordering import with_hourly_buckets, lag_and_filter


def backtest_mean_reversion(
    ticks: DataFrame,
    window: str = "5m",
    entry_threshold: float = 2.0,
    grid: Micros = GRID_INTERVAL,
) -> DataFrame:
    """Return trades that open when the absolute z-score reaches ``entry_threshold`` and close when it reverts to zero.

    Z-scores use each slot's last archived price and are rounded to four decimals. An entry signal for one
    side is an exit signal for the other, so the sides can be evaluated independently: each is open if and
    only if its latest signal was an entry. This avoids a sequential scan of each symbol's full history.
    Trades that never close have a null close time, close price and profit.
    """
    ticks_by_slot = ticks.groupBy(
        "symbol", floor_time("event_time", grid).alias("window_end")
    )
    last_prices = ticks_by_slot.agg(max_by("price", "tick_id").alias("last_price"))
    score = F.round(
        zscore(col("last_price"), col(f"avg_{window}"), col(f"std_{window}")), 4
    )

    def build_signal(side: str) -> dict[str, Column]:
        directional_score = score if side == "short" else -score
        return {
            "opens": when(directional_score >= entry_threshold, True).when(
                directional_score <= 0, False
            )
        }

    signals = (
        compute_window_moments(ticks, Ladder.parse(window), grid, Ends.AT_TICKS)
        .filter(col(f"std_{window}") > 0)
        .join(last_prices, ["symbol", "window_end"])
        .select(
            *last_prices.columns,
            explode_by_label("side", ("short", "long"), build_signal),
        )
        .filter(isnotnull("opens"))
    )
    series_keys = ["symbol", "side"]
    is_entry = col("opens")
    is_transition = is_entry != coalesce("previous", lit(False))
    transitions = lag_and_filter(
        with_hourly_buckets(signals, "window_end"),
        series_keys,
        "window_end",
        is_entry,
        is_transition,
    ).drop("previous")
    # In reverse chronological order, the transition preceding an entry is its exit.
    reversed_transitions = with_hourly_buckets(transitions, "window_end").withColumn(
        "countdown", -unix_micros("window_end")
    )
    trades = lag_and_filter(
        reversed_transitions,
        series_keys,
        "countdown",
        struct("window_end", "last_price"),
        is_entry,
    )
    price_change = col("previous.last_price") - col("last_price")
    return trades.select(
        *series_keys,
        col("window_end").alias("opened_at"),
        col("last_price").alias("open_price"),
        col("previous.window_end").alias("closed_at"),
        col("previous.last_price").alias("close_price"),
        when(col("side") == "short", -price_change)
        .otherwise(price_change)
        .alias("profit"),
    )
