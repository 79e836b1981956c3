"""Named queries that replay a streaming job over recorded topics and return its output."""

from __future__ import annotations

from collections.abc import Callable
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tickloom.durations import DEFAULT_WINDOWS
from tickloom.plans.live.jobs import reconcile_outputs
from tickloom.sources import messages
from tickloom.sources.score_store import ParquetScoreStore
from tickloom.sources.storage import scratch_folder
from tickloom.sources.tables import Tables
from tickloom.sources.topics import FolderFeed, FolderTopic, Topic
from tickloom.streaming import jobs
from tickloom.streaming.replay import replay
from tickloom.streaming.running import Run, Stage

# Each short poll log line fans out to dozens of statistics messages, which are buffered in compressed batches.
_CHAIN_GROWTH_FACTOR = 4
_CUTOVER_TIME = datetime(2024, 5, 15, tzinfo=UTC)


def _replay_into_table(
    spark: SparkSession, job: Callable[..., list[Stage]], *recordings: FolderFeed
) -> DataFrame:
    table_path = f"{scratch_folder(spark)}/table"
    replay(spark, partial(job, table=table_path), *recordings)
    return spark.read.parquet(table_path)


def _read_output_topic(
    topic: FolderTopic, spark: SparkSession, fields: StructType
) -> DataFrame:
    records = messages.decode_trusted(topic.read(spark), fields)
    return records.withColumn("event_time", col("timestamp").cast("timestamp_ltz"))


def stream_moving_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return the moving statistics published from the tick topic at 100 ms intervals."""
    sink = FolderTopic(f"{scratch_folder(spark)}/stats")
    replay(
        spark,
        partial(jobs.publish_moving_stats, sink=sink),
        Tables(spark, folder).tick_topic,
    )
    stat_columns = [
        col("windows")[index][f"{stat}_price"].alias(f"{stat}_{window_name}")
        for index, window_name in enumerate(DEFAULT_WINDOWS.names)
        for stat in ("avg", "std")
    ]
    return _read_output_topic(sink, spark, messages.STATS_PAYLOAD_SCHEMA).select(
        "symbol", col("event_time").alias("window_end"), *stat_columns
    )


def stream_zscores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the z-scores published from the tick and statistics topics."""
    tables = Tables(spark, folder)
    sink = FolderTopic(f"{scratch_folder(spark)}/scores")
    replay(
        spark,
        partial(jobs.publish_scores, sink=sink),
        tables.tick_topic,
        tables.stats_topic,
    )
    entries = messages.flatten_entries(
        _read_output_topic(sink, spark, messages.SCORES_PAYLOAD_SCHEMA), "zscores"
    )
    return entries.select("event_time", "symbol", "window_name", "zscore_price")


def stream_zscore_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the score topic into the store's six collections and return their contents."""
    store = ParquetScoreStore(f"{scratch_folder(spark)}/store")
    replay(
        spark, partial(jobs.load_scores, store=store), Tables(spark, folder).score_topic
    )
    return store.read(spark)


def stream_warm_start(
    spark: SparkSession, folder: str, handover: datetime = _CUTOVER_TIME
) -> DataFrame:
    """Return the contents of the six collections after scoring cuts over from the archive to the tick topic."""
    tables = Tables(spark, folder)
    store = ParquetScoreStore(f"{scratch_folder(spark)}/store")

    def warm_start_job(run: Run, source: Topic) -> list[Stage]:
        return jobs.hand_over_scoring(run, tables.archive, source, handover, store)

    replay(spark, warm_start_job, tables.tick_topic)
    stored_scores = store.read(spark, with_sources=True)
    return stored_scores.select(
        "source_id", "symbol", "event_time", "window_name", "zscore_price"
    )


def stream_polls_to_store(spark: SparkSession, folder: str) -> DataFrame:
    """Run the end-to-end pipeline on the poll log and return the contents of the six collections."""
    scratch_dir = scratch_folder(spark)
    topics = {
        name: FolderTopic(f"{scratch_dir}/{name}")
        for name in ("ticks", "stats", "scores")
    }
    store = ParquetScoreStore(f"{scratch_dir}/store")
    polls = Tables(spark, folder).polls
    replay(
        spark,
        partial(jobs.polls_to_store, store=store, **topics),
        polls,
        growth=_CHAIN_GROWTH_FACTOR,
    )
    return store.read(spark)


def stream_chain_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Run all five streaming stages on the poll log and return their output totals per symbol and minute."""
    scratch_dir = scratch_folder(spark)
    topics = {
        name: FolderTopic(f"{scratch_dir}/{name}")
        for name in ("ticks", "stats", "scores")
    }
    topics |= {
        direction: FolderTopic(scratch_folder(spark))
        for direction in ("higher", "lower")
    }
    job = partial(
        jobs.polls_to_all_outputs,
        store=ParquetScoreStore(f"{scratch_dir}/store"),
        **topics,
    )
    replay(spark, job, Tables(spark, folder).polls, growth=_CHAIN_GROWTH_FACTOR)
    return reconcile_outputs(
        spark, store=f"{scratch_dir}/store", output=f"{scratch_dir}/tallies", **topics
    )


def _replay_into_waits(
    spark: SparkSession, job: Callable[..., list[Stage]], ticks: FolderTopic
) -> DataFrame:
    higher_topic = FolderTopic(scratch_folder(spark))
    lower_topic = FolderTopic(scratch_folder(spark))
    replay(spark, partial(job, higher=higher_topic, lower=lower_topic), ticks)
    lower_waits = _read_output_topic(
        lower_topic, spark, messages.LOWER_WAIT_PAYLOAD_SCHEMA
    ).select("message_id", "lower_window")
    waits = _read_output_topic(
        higher_topic, spark, messages.HIGHER_WAIT_PAYLOAD_SCHEMA
    ).join(lower_waits, "message_id")
    return waits.select(
        "message_id", "symbol", "event_time", "higher_window", "lower_window"
    )


def stream_next_move(spark: SparkSession, folder: str) -> DataFrame:
    """Return the wait times until the next higher and lower price, as published from the tick topic."""
    return _replay_into_waits(
        spark, jobs.publish_next_moves, Tables(spark, folder).tick_topic
    )


def stream_next_move_eager(spark: SparkSession, folder: str) -> DataFrame:
    """Return the wait times published eagerly from each 5-second arrival batch and a 20-second buffer."""
    return _replay_into_waits(
        spark, jobs.publish_moves_at_once, Tables(spark, folder).tick_topic
    )


def stream_tick_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return the topic's on-time ticks, with duplicates caused by retries removed."""
    scratch_dir = scratch_folder(spark)
    job = partial(
        jobs.land_distinct_ticks,
        table=f"{scratch_dir}/timely",
        late_table=f"{scratch_dir}/late",
    )
    replay(spark, job, Tables(spark, folder).tick_topic)
    schema = "symbol string, event_time timestamp_ltz, price double, event_date date"
    return spark.read.schema(schema).parquet(f"{scratch_dir}/timely")


def stream_latest_price(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest price for each symbol after replaying the tick topic."""
    table_path = f"{scratch_folder(spark)}/table"
    replay(
        spark,
        partial(jobs.track_latest_prices, table=table_path),
        Tables(spark, folder).tick_topic,
    )
    schema = "symbol string, event_time timestamp_ltz, price double, message_id bigint, tick_count bigint"
    return spark.read.schema(schema).parquet(table_path).drop("bucket")


def stream_price_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Return the completed one-minute bars built from the tick topic."""
    return _replay_into_table(spark, jobs.record_bars, Tables(spark, folder).tick_topic)


def stream_feed_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sessions of continuous quote activity in the tick topic."""
    return _replay_into_table(
        spark, jobs.record_sessions, Tables(spark, folder).tick_topic
    )


def stream_unmatched_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Return on-time ticks whose matching statistics are missing or late."""
    tables = Tables(spark, folder)
    return _replay_into_table(
        spark, jobs.record_unmatched_ticks, tables.tick_topic, tables.stats_topic
    )


def stream_zscore_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return alerts for extreme z-scores, throttled to one per symbol and window in any minute."""
    return _replay_into_table(
        spark, jobs.record_alerts, Tables(spark, folder).score_topic
    )


def stream_anomaly_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return each scored timestamp's distance from the distribution of its symbol's earlier scores."""
    return _replay_into_table(
        spark, jobs.record_anomalies, Tables(spark, folder).score_topic
    )
