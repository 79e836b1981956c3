"""Batch jobs that process the output of the streaming jobs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from tickloom.durations import MINUTE
from tickloom.functions.times import floor_time
from tickloom.sources import messages
from tickloom.sources.score_store import ParquetScoreStore
from tickloom.sources.storage import write_table
from tickloom.sources.topics import Topic


def reconcile_outputs(
    spark: SparkSession,
    ticks: Topic,
    stats: Topic,
    scores: Topic,
    store: str,
    higher: Topic,
    lower: Topic,
    output: str,
) -> DataFrame:
    """Aggregate each streaming stage's output by symbol and minute to detect data loss between stages."""

    def read_topic_records(
        topic: Topic, time_field: str = "timestamp", *numeric_fields: str
    ) -> DataFrame:
        schema_ddl = ", ".join(
            [
                f"symbol string, {time_field} string",
                *(f"{name} double" for name in numeric_fields),
            ]
        )
        records = messages.decode_trusted(
            topic.read(spark), StructType.fromDDL(schema_ddl)
        )
        return records.withColumn("event_time", col(time_field).cast("timestamp_ltz"))

    metrics = {
        "tick_count": (read_topic_records(ticks, "event_time"), lit(1)),
        "stats_count": (
            messages.decode_trusted_instants(stats.read(spark), "windows"),
            lit(1),
        ),
        "scored_instants": (
            messages.decode_trusted_instants(scores.read(spark), "zscores"),
            lit(1),
        ),
        "stored_rows": (ParquetScoreStore(store).read(spark), lit(1)),
        "higher_seconds": (
            read_topic_records(higher, "timestamp", "higher_window"),
            col("higher_window"),
        ),
        "lower_seconds": (
            read_topic_records(lower, "timestamp", "lower_window"),
            col("lower_window"),
        ),
    }
    minute_start = floor_time("event_time", MINUTE).alias("minute_start")
    metric_dfs = (
        records.select("symbol", minute_start, value.alias(name))
        for name, (records, value) in metrics.items()
    )
    combined = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        metric_dfs,
    )
    totals = (coalesce(F.sum(name), lit(0)).alias(name) for name in metrics)
    return write_table(combined.groupBy("symbol", "minute_start").agg(*totals), output)
