"""Named queries that aggregate prices over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.durations import MINUTE, SPARSE_WINDOWS
from tickloom.operators import bars, clipping, moving, peers, sketches
from tickloom.plans.moving import jobs
from tickloom.sources.storage import scratch_folder
from tickloom.sources.tables import Tables


def moving_stats_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the archive's moving means and standard deviations at 100 ms intervals."""
    output_path = f"{scratch_folder(spark)}/stats"
    return jobs.backfill_stats(spark, Tables(spark, folder).archive, output_path).drop(
        "window_date"
    )


def moving_stats_at_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the moving count, mean and standard deviation for grid slots that contain a tick."""
    return moving.stats_at_ticks(Tables(spark, folder).ticks())


def sliding_window_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the moving count, mean and standard deviation every 10 seconds, for charting long periods."""
    return moving.sliding_stats(Tables(spark, folder).ticks())


def events_moving_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute moving means and standard deviations of a sparse keyed series at 10-minute intervals."""
    return moving.moving_stats(
        Tables(spark, folder).events_as_ticks(), SPARSE_WINDOWS, 10 * MINUTE
    )


def moving_price_range(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each tick with the minimum and maximum price of its trailing windows."""
    return moving.compute_price_ranges(Tables(spark, folder).ticks())


def moving_average_crossovers(spark: SparkSession, folder: str) -> DataFrame:
    """Find crossovers between the 1-minute and 15-minute moving averages."""
    return moving.find_average_crossovers(Tables(spark, folder).ticks())


def decayed_moving_average(spark: SparkSession, folder: str) -> DataFrame:
    """Compute an exponential moving average with a one-minute half-life."""
    return moving.exponential_moving_average(Tables(spark, folder).ticks())


def sigma_clipped_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute five-minute means and standard deviations, sigma-clipping until no outliers remain."""
    return clipping.clipped_stats(Tables(spark, folder).ticks())


def approx_moving_median(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate moving medians and quartiles as a baseline that is robust to spikes."""
    return sketches.moving_quartiles(Tables(spark, folder).ticks())


def tick_grid_conflation(spark: SparkSession, folder: str) -> DataFrame:
    """Conflate ticks into one summary row per symbol and 100 ms slot."""
    return bars.conflate(Tables(spark, folder).ticks())


def price_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Build OHLC bars for all six window lengths."""
    return bars.build_ohlc_bars(Tables(spark, folder).ticks())


def volatility_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank symbols within each hour by the realized volatility of their one-second closes."""
    return bars.rank_by_volatility(Tables(spark, folder).ticks())


def mean_reversion_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the per-second mean reversion rate for each symbol and hour."""
    return bars.fit_mean_reversion(Tables(spark, folder).ticks())


def symbol_return_peers(spark: SparkSession, folder: str) -> DataFrame:
    """Find each symbol's five most correlated peers, based on 30-second returns."""
    return peers.find_correlated_peers(Tables(spark, folder).ticks())
