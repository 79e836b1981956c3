"""Spark session setup."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# The row limit is enough to bound Arrow batches of ticks. With any other byte limit, Spark
# recomputes the batch size after every row, which takes four times as long as sending the rows.
ARROW_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1)}
JOB_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    **ROCKSDB_STATE_SETTINGS,
    **ARROW_BATCH_SETTINGS,
}


def open_session(
    app_name: str, defaults: Mapping[str, str] = JOB_DEFAULTS
) -> SparkSession:
    """Get or create the session for a CLI job. The master and resource settings come from spark-submit."""
    spark = SparkSession.builder.appName(app_name).getOrCreate()
    apply_default_settings(spark, defaults)
    if is_local(spark):
        # With the default 200 shuffle partitions, one machine would commit up to 1,000 state stores per micro-batch.
        apply_default_settings(
            spark,
            {
                "spark.sql.shuffle.partitions": str(
                    spark.sparkContext.defaultParallelism
                )
            },
        )
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local (single-process) mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def apply_default_settings(spark: SparkSession, values: Mapping[str, str]) -> None:
    """Apply SQL settings for the rest of the session, unless already set by the cluster or the caller."""
    for key, value in values.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override SQL settings within a ``with`` block and restore the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
