"""Assign per-symbol sequence numbers to streaming ticks in event-time order, regardless of arrival order.

Ticks are buffered until the watermark passes them, with state partitioned by tick. Each emitted batch is numbered
in two phases, within and across range buckets, so a high-volume symbol is never processed by a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lag, lit, max_by, row_number

from tickloom.functions.prices import tick_sort_key
from tickloom.operators.ordering import RANGE_BUCKET, with_bounded_buckets
from tickloom.sources.storage import make_directory, materialize, write_table
from tickloom.streaming.running import SETTLES_AT, with_watermark_key

_TOTALS_SCHEMA = "symbol string, ticks bigint, last_price double"


def buffer_until_watermark(ticks: DataFrame) -> DataFrame:
    """Buffer each watermarked tick until no earlier on-time tick can still arrive."""
    grouped = with_watermark_key(ticks, "event_time").groupBy(
        SETTLES_AT, "message_id", "symbol", "event_time", "price"
    )
    return grouped.count().drop(SETTLES_AT, "count")


def assign_sequence_numbers(
    batch_df: DataFrame, batch_id: int, totals_dir: str
) -> DataFrame:
    """Add ``seq_no`` and ``previous_price`` to one micro-batch from :func:`buffer_until_watermark`.

    Batches alternate between two tables of per-symbol running totals in ``totals_dir``, so a retried
    batch reads the same totals as its first attempt.
    """
    spark = batch_df.sparkSession
    order_cols = ["event_time", "message_id"]
    previous_path, current_path = (
        f"{totals_dir}/{index % 2}" for index in (batch_id - 1, batch_id)
    )
    make_directory(spark, previous_path)
    ticks = with_bounded_buckets(batch_df, ["symbol"], order_cols)
    last_price = max_by("price", tick_sort_key("message_id")).alias("last_price")
    previous_totals = (
        spark.read.schema(_TOTALS_SCHEMA)
        .parquet(previous_path)
        .withColumn(RANGE_BUCKET, lit(-(2**63)))
    )
    batch_totals = ticks.groupBy("symbol", RANGE_BUCKET).agg(
        count("*").alias("ticks"), last_price
    )
    bucket_totals = materialize(batch_totals.unionByName(previous_totals))
    total_aggs = F.sum("ticks").alias("ticks"), max_by(
        "last_price", RANGE_BUCKET
    ).alias("last_price")
    write_table(bucket_totals.groupBy("symbol").agg(*total_aggs), current_path)

    symbol_window = Window.partitionBy("symbol").orderBy(RANGE_BUCKET)
    bucket_window = Window.partitionBy("symbol", RANGE_BUCKET).orderBy(order_cols)
    bucket_offsets = bucket_totals.withColumns(
        {
            "ticks": F.sum("ticks").over(symbol_window) - col("ticks"),
            "last_price": lag("last_price").over(symbol_window),
        }
    )
    return ticks.join(bucket_offsets, ["symbol", RANGE_BUCKET]).select(
        *batch_df.columns,
        (col("ticks") + row_number().over(bucket_window)).alias("seq_no"),
        coalesce(lag("price").over(bucket_window), "last_price").alias(
            "previous_price"
        ),
    )
