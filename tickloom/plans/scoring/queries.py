"""Named queries that score ticks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.durations import NO_GRID, SPARSE_WINDOWS
from tickloom.operators import scores, trades
from tickloom.plans.scoring import jobs
from tickloom.sources.storage import scratch_folder
from tickloom.sources.tables import Tables


def zscore_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each archived tick's z-scores against the six trailing windows that end just before it."""
    backfilled_scores = jobs.backfill_scores(
        spark, Tables(spark, folder).archive, f"{scratch_folder(spark)}/scores"
    )
    return backfilled_scores.select(
        "tick_id", "window_name", "symbol", "event_time", "zscore_price"
    )


def zscore_daily_increment(spark: SparkSession, folder: str) -> DataFrame:
    """Compute z-scores for the archive's latest date, with windows that look back into the previous day."""
    return jobs.score_day(
        spark, Tables(spark, folder).archive, f"{scratch_folder(spark)}/scores"
    )


def zscore_late_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Return the z-scores that change when ticks beyond the 10-second allowed lateness are included."""
    return jobs.repair_scores(
        spark, Tables(spark, folder).archive, f"{scratch_folder(spark)}/corrections"
    )


def events_zscores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each event in a sparse keyed series against the windows ending at its exact timestamp."""
    score_rows = scores.compute_score_rows(
        Tables(spark, folder).events_as_ticks(), SPARSE_WINDOWS, NO_GRID
    )
    return score_rows.withColumnRenamed("zscore_price", "zscore")


def zscore_topic_catch_up(spark: SparkSession, folder: str) -> DataFrame:
    """Score each tick message against the latest statistics for its exact timestamp, even if either is late."""
    tables = Tables(spark, folder)
    return jobs.rescore_topics(
        spark, tables.tick_topic, tables.stats_topic, f"{scratch_folder(spark)}/scores"
    )


def zscore_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Find archived ticks that are at least three standard deviations from a moving mean."""
    return scores.find_extreme_ticks(Tables(spark, folder).ticks())


def zscore_vs_next_move(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean wait times by z-score band to show whether extreme prices revert or keep trending."""
    return scores.waits_by_score_band(Tables(spark, folder).ticks())


def zscore_forward_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Compute forward returns after extreme 5-minute z-scores."""
    return scores.compute_signal_returns(Tables(spark, folder).ticks())


def zscore_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Return all trades from a mean reversion backtest on 5-minute z-scores, one position per symbol at a time."""
    return trades.backtest_mean_reversion(Tables(spark, folder).ticks())
