"""Named queries on stored scores."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import sketches, stored_scores
from tickloom.plans.store import jobs
from tickloom.sources.storage import scratch_folder
from tickloom.sources.tables import Tables
from tickloom.sources.topics import FolderTopic

RETENTION_CUTOFF = datetime(2024, 5, 13, tzinfo=UTC)


def zscore_store_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored scores after upserting the latest messages from the score topic."""
    tables = Tables(spark, folder)
    store_path = f"{scratch_folder(spark)}/store"
    jobs.set_up_store(spark, tables.score_table, store_path)
    return jobs.upsert_scores(spark, tables.score_topic, store_path).drop(
        "collection", "event_date"
    )


def zscore_store_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the stored scores as one nested record per symbol and timestamp."""
    return jobs.export_scores(
        spark,
        Tables(spark, folder).score_table,
        FolderTopic(f"{scratch_folder(spark)}/scores"),
    )


def zscore_store_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot the six collections to wide format, keeping only timestamps present in all of them."""
    return stored_scores.pivot_complete_scores(Tables(spark, folder).scores())


def zscore_store_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report missing and duplicate writes in each collection."""
    return stored_scores.audit_collections(Tables(spark, folder).scores())


def zscore_alert_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Group runs of extreme z-scores into episodes, so each price move produces a single incident."""
    return stored_scores.find_extreme_episodes(Tables(spark, folder).scores())


def zscore_top_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most extreme z-scores per symbol, window and day."""
    return stored_scores.get_top_extremes(Tables(spark, folder).scores())


def zscore_window_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each window's z-score distribution by hour."""
    return stored_scores.summarize_hourly_scores(Tables(spark, folder).scores())


def zscore_market_breadth(spark: SparkSession, folder: str) -> DataFrame:
    """Count the symbols with unusually high or low z-scores in each minute."""
    return stored_scores.compute_market_breadth(Tables(spark, folder).scores())


def zscore_window_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the z-score correlation between pairs of window lengths for each symbol."""
    return stored_scores.compute_window_correlations(Tables(spark, folder).scores())


def approx_zscore_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate z-score quantiles per window, for calibrating alert thresholds."""
    return sketches.score_quantiles(Tables(spark, folder).scores())


def zscore_store_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored scores, with those before the retention cutoff rolled up by symbol and minute."""
    scratch_dir = scratch_folder(spark)
    jobs.set_up_store(spark, Tables(spark, folder).score_table, f"{scratch_dir}/store")
    return jobs.expire_scores(
        spark, f"{scratch_dir}/store", f"{scratch_dir}/minutes", RETENTION_CUTOFF
    )
