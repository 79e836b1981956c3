"""Find each symbol's most correlated peers.

This is an all-pairs comparison, so symbols are hashed into blocks that fit in a task and each pair
of blocks is processed as one group. Each group returns only its top-k peers per symbol.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    log,
    max_by,
    pmod,
    row_number,
    sequence,
)

from tickloom.durations import SECOND, Micros
from tickloom.functions.prices import tick_sort_key
from tickloom.functions.times import period_index
from tickloom.operators.skew import get_max_group_rows
from tickloom.sources.storage import materialize

# Returns that vary by no more than this are treated as constant, since the variation is rounding error.
_MIN_RETURN_RANGE = 1e-9


def find_correlated_peers(
    ticks: DataFrame,
    bar_interval: Micros = 30 * SECOND,
    top_k: int = 5,
    min_shared_bars: int = 10,
) -> DataFrame:
    """Return each symbol's ``top_k`` peers by log-return correlation, over the bars where both have a return.

    Correlations are rounded to six decimal places for ranking, with ties broken by peer symbol.
    """

    def find_top_peers_in_block(
        left: pd.DataFrame, right: pd.DataFrame
    ) -> pd.DataFrame:
        right = right.sort_values(["symbol", "bar"])
        top_peers = []
        (peer_idx, peer_symbols), (bar_idx, bars) = pd.factorize(
            right["symbol"]
        ), pd.factorize(right["bar"])
        for symbol, symbol_returns in left.groupby("symbol"):
            aligned_returns = (
                symbol_returns.set_index("bar")["change"]
                .reindex(bars)
                .to_numpy()[bar_idx]
            )
            peers = _compute_correlations(
                peer_idx, aligned_returns, right["change"].to_numpy(), min_shared_bars
            )
            rows = [
                (symbol, -round(corr, 6), peer_symbols[peer], shared_bars, corr)
                for peer, shared_bars, corr in peers
            ]
            top_peers += sorted(row for row in rows if row[2] != symbol)[:top_k]
        return pd.DataFrame(
            top_peers,
            columns=["symbol", "distance", "peer_symbol", "shared_bars", "correlation"],
        )

    returns = materialize(_log_returns(ticks, bar_interval))
    num_blocks = 1 + 2 * returns.count() // get_max_group_rows(ticks.sparkSession)

    def group_by_block_pair(block_col: str, other_block_col: str) -> GroupedData:
        # Without fresh aliases, Spark treats both sides' columns as the same attributes and prunes them from one side.
        columns = [col(name).alias(name) for name in returns.columns]
        symbol_block = pmod(F.hash("symbol"), lit(num_blocks))
        all_blocks = sequence(lit(0), lit(num_blocks - 1))
        replicated_returns = returns.select(
            *columns,
            symbol_block.alias(block_col),
            explode(all_blocks).alias(other_block_col),
        )
        return replicated_returns.groupBy("left", "right")

    schema = "symbol string, distance double, peer_symbol string, shared_bars bigint, correlation double"
    rank = row_number().over(
        Window.partitionBy("symbol").orderBy("distance", "peer_symbol")
    )
    return (
        group_by_block_pair("left", "right")
        .cogroup(group_by_block_pair("right", "left"))
        .applyInPandas(find_top_peers_in_block, schema)
        .select(
            "symbol", rank.alias("rank_no"), "peer_symbol", "shared_bars", "correlation"
        )
        .where(col("rank_no") <= top_k)
    )


def _log_returns(ticks: DataFrame, bar_interval: Micros) -> DataFrame:
    bars = ticks.groupBy(
        "symbol", period_index("event_time", bar_interval).alias("bar")
    )
    closes = materialize(bars.agg(max_by("price", tick_sort_key()).alias("close")))
    previous_closes = closes.select(
        "symbol", (col("bar") + 1).alias("bar"), col("close").alias("before")
    )
    log_return = log(col("close") / col("before"))
    return closes.join(previous_closes, ["symbol", "bar"]).select(
        "symbol", "bar", log_return.alias("change")
    )


def _compute_correlations(
    peer_idx: np.ndarray,
    symbol_returns: np.ndarray,
    peer_returns: np.ndarray,
    min_shared_bars: int,
) -> list[tuple]:
    """Return the index, shared bar count and Pearson correlation of each eligible peer.

    Rows must be sorted by peer. ``symbol_returns`` is NaN for bars where the symbol has no return.
    """
    is_shared = ~np.isnan(symbol_returns)
    pairs = np.stack([symbol_returns[is_shared], peer_returns[is_shared]])
    peers, starts, shared_bars = np.unique(
        peer_idx[is_shared], return_index=True, return_counts=True
    )
    return_ranges = np.maximum.reduceat(pairs, starts, axis=1) - np.minimum.reduceat(
        pairs, starts, axis=1
    )
    is_eligible = (shared_bars >= min_shared_bars) & (
        return_ranges > _MIN_RETURN_RANGE
    ).all(axis=0)
    x, y = pairs - np.repeat(
        np.add.reduceat(pairs, starts, axis=1) / shared_bars, shared_bars, axis=1
    )
    xy, xx, yy = np.add.reduceat([x * y, x * x, y * y], starts, axis=1)[:, is_eligible]
    return list(
        zip(
            peers[is_eligible].tolist(),
            shared_bars[is_eligible].tolist(),
            (xy / np.sqrt(xx * yy)).tolist(),
        )
    )
