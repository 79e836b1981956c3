"""Batch jobs that maintain an updatable score table partitioned by window and date."""

from __future__ import annotations

import hashlib
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.types import StructType

from tickloom.durations import DEFAULT_WINDOWS, MINUTE, Ladder
from tickloom.functions.times import floor_time, utc_date
from tickloom.operators.stored_scores import (
    SCORE_GROUP_KEYS,
    summarize_minute_scores,
    nest_scores,
    get_latest_updates,
)
from tickloom.sources import messages
from tickloom.sources.storage import materialize, update_table, write_table
from tickloom.sources.tables import SCORE_SCHEMA, read_scores
from tickloom.sources.topics import Topic

_PARTITION_COLUMNS = ["collection", "event_date"]
_STORED_SCHEMA = (
    f"{SCORE_SCHEMA}, message_id bigint, collection string, event_date date"
)


def _with_partition_columns(scores: DataFrame, ladder: Ladder) -> DataFrame:
    """Add partition columns. Unknown window names map to ``other`` because they may not be path-safe."""
    collection = when(
        col("window_name").isin(*ladder.names), col("window_name")
    ).otherwise("other")
    return scores.withColumns(
        {"collection": collection, "event_date": utc_date("event_time")}
    )


def set_up_store(
    spark: SparkSession, scores: str, store: str, ladder: Ladder = DEFAULT_WINDOWS
) -> DataFrame:
    """Initialize an updatable score table from the given score rows, overwriting any existing data."""
    score_rows = read_scores(spark, scores).withColumn(
        "message_id", lit(None).cast("bigint")
    )
    return write_table(
        _with_partition_columns(score_rows, ladder).hint(
            "rebalance", *_PARTITION_COLUMNS
        ),
        store,
        _PARTITION_COLUMNS,
    )


def upsert_scores(
    spark: SparkSession, source: Topic, store: str, ladder: Ladder = DEFAULT_WINDOWS
) -> DataFrame:
    """Upsert the latest score message for each symbol, timestamp and window into the store.

    Only partitions for dates present in the messages are rewritten.
    """
    updates = materialize(
        _with_partition_columns(
            get_latest_updates(messages.decode_scores(source.read(spark)), ladder),
            ladder,
        )
    )
    # A filter on this side of the join enables dynamic partition pruning on the store.
    affected_dates = (
        updates.filter(col("collection").isin(*ladder.names))
        .select("event_date")
        .distinct()
    )

    def merge_updates(existing: DataFrame) -> DataFrame:
        unchanged = existing.join(affected_dates, "event_date", "left_semi").join(
            updates, SCORE_GROUP_KEYS, "left_anti"
        )
        return updates.unionByName(unchanged)

    return update_table(spark, store, updates.schema, merge_updates, _PARTITION_COLUMNS)


def export_scores(
    spark: SparkSession, scores: str, sink: Topic, ladder: Ladder = DEFAULT_WINDOWS
) -> DataFrame:
    """Republish stored score rows as one message per symbol and timestamp."""
    nested_scores = materialize(nest_scores(read_scores(spark, scores), ladder))
    sink.publish(messages.encode_scores(nested_scores))
    return nested_scores


def expire_scores(
    spark: SparkSession, store: str, summaries: str, cutoff: datetime
) -> DataFrame:
    """Replace scores in minutes before the cutoff with per-minute summaries, and return both retention tiers.

    Summaries are written first, to a path derived from a hash of the input file paths. If a run stops
    before modifying those files, the next run overwrites its summaries; otherwise it adds new ones.
    """

    def roll_up_and_drop_expired(existing: DataFrame) -> DataFrame:
        is_expired = coalesce(
            col("event_time") < floor_time(lit(cutoff), MINUTE), lit(False)
        )
        input_hash = hashlib.sha256(
            "\n".join(sorted(existing.inputFiles())).encode()
        ).hexdigest()[:16]
        write_table(
            summarize_minute_scores(existing.filter(is_expired)),
            f"{summaries}/from-{input_hash}",
        )
        return existing.filter(~is_expired)

    retained_scores = update_table(
        spark,
        store,
        StructType.fromDDL(_STORED_SCHEMA),
        roll_up_and_drop_expired,
        _PARTITION_COLUMNS,
        keep_other_partitions=False,
    ).select(*SCORE_GROUP_KEYS, "zscore_price")
    minute_summaries = spark.read.schema(
        summarize_minute_scores(retained_scores).schema
    ).parquet(summaries, recursiveFileLookup=True)
    raw_tier = retained_scores.withColumns({"tier": lit("raw"), "row_count": lit(1)})
    return minute_summaries.select(lit("minute").alias("tier"), "*").unionByName(
        raw_tier, allowMissingColumns=True
    )
