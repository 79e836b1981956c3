"""Matching live ticks with live statistics by symbol and instant. Both inputs are clocked.

Either side is forgotten once its instant is settled on both topics.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    collect_list,
    explode,
    flatten,
    isnotnull,
    isnull,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    timestamp_micros,
    transform,
    unix_micros,
    when,
)

from tickloom.durations import BATCH_INTERVAL, GRID_INTERVAL, Micros
from tickloom.functions.prices import zscore
from tickloom.functions.times import is_on_grid, period_index
from tickloom.sources.messages import parse_stats_windows
from tickloom.streaming.packs import (
    PACKED_SCHEMA,
    UNPACKED_SCHEMA,
    pack_periods,
    unpack_at_ticks,
)
from tickloom.streaming.running import SETTLES_AT, with_watermark_key

_INSTANT_KEYS = [SETTLES_AT, "symbol", "event_time"]
# The ticks of one instant wait for their statistics in this many places.
_NUM_SALT_BUCKETS = 8
# A longer period makes fewer and tighter packs, but its first instant waits that much longer for its scores.
_PERIOD = BATCH_INTERVAL


def _key_by_instant(rows: DataFrame, *columns: str) -> DataFrame:
    return with_watermark_key(rows, "event_time").select(*_INSTANT_KEYS, *columns)


def compute_streaming_scores(ticks: DataFrame, stats: DataFrame) -> DataFrame:
    """One ``zscores`` list per instant: each of its ticks against each entry of its skimmed statistics.

    Statistics far outnumber ticks. They wait in compressed packs, by symbol and period, and only those that
    a tick calls for are parsed. The instants of a period are scored once its last one is settled.

    Equal ticks are counted and statistics packed before any shuffle, and each distinct pair is scored
    once. Only the finished list has every copy.
    """

    def against_all_stats(tick: Column) -> Column:
        def score(entry: Column) -> Column:
            value = zscore(tick["price"], entry["avg_price"], entry["std_price"])
            return struct(entry["window"].alias("window"), value.alias("zscore_price"))

        def pair(message: Column) -> Column:
            copies = (tick["count"] * message["count"]).cast("int")
            return struct(
                transform(message["windows"], score).alias("scores"),
                copies.alias("copies"),
            )

        return transform("stats", pair)

    def parse(message: Column) -> Column:
        return struct(
            parse_stats_windows(message["payload"]).alias("windows"),
            message["count"].alias("count"),
        )

    parsed = F.filter(
        transform("payloads", parse), lambda message: size(message["windows"]) > 0
    )
    # Sorting makes a message the same whichever way the batches were cut.
    pairs = sort_array(flatten(transform("ticks", against_all_stats)))
    lists = flatten(
        transform(pairs, lambda pair: array_repeat(pair["scores"], pair["copies"]))
    )
    return (
        _finalized_periods(ticks, stats)
        .mapInArrow(unpack_at_ticks, UNPACKED_SCHEMA)
        # Behind a generator, the payloads are parsed once and not for every tick.
        .select("symbol", "at", "ticks", explode(array(parsed)).alias("stats"))
        .filter(size("stats") > 0)
        .select(
            "symbol",
            timestamp_micros("at").alias("event_time"),
            flatten(lists).alias("zscores"),
        )
    )


def _finalized_periods(ticks: DataFrame, stats: DataFrame) -> DataFrame:
    """The counted ``ticks`` and ``packs`` of each symbol and period that has both."""

    def distinct(*columns: str) -> Column:
        return collect_list(when(isnotnull(columns[0]), struct(*columns, "count")))

    at = unix_micros("event_time").alias("at")
    period = period_index("event_time", _PERIOD).alias("period")
    period_end = timestamp_micros((col("period") + 1) * _PERIOD - 1)
    packs = (
        stats.filter("has_entries")
        .select("symbol", period, at, "payload")
        .mapInArrow(pack_periods, PACKED_SCHEMA)
    )
    prices = with_watermark_key(
        ticks.select("symbol", period, at, "price", "received_at"), period_end
    )
    both = prices.unionByName(
        with_watermark_key(packs, period_end, made_from=stats), allowMissingColumns=True
    )
    return (
        both.groupBy(both.columns)
        .count()
        .groupBy(SETTLES_AT, "symbol", "period")
        .agg(distinct("at", "price").alias("ticks"), distinct("pack").alias("packs"))
        .filter((size("ticks") > 0) & (size("packs") > 0))
        .select("symbol", "ticks", "packs")
    )


def find_unmatched_ticks(
    ticks: DataFrame, stats: DataFrame, grid: Micros = GRID_INTERVAL
) -> DataFrame:
    """The ticks whose instant settled without any statistics."""
    published = (
        _key_by_instant(stats.filter(size("windows") > 0))
        .groupBy(_INSTANT_KEYS)
        .count()
    )
    return (
        _key_by_instant(ticks, "message_id", "price")
        .withColumn("salt", pmod(F.hash("message_id"), lit(_NUM_SALT_BUCKETS)))
        .join(
            published.withColumn("salt", explode(lit(list(range(_NUM_SALT_BUCKETS))))),
            [*_INSTANT_KEYS, "salt"],
            "left",
        )
        .filter(isnull("count"))
        .select(
            "message_id",
            "symbol",
            "event_time",
            "price",
            is_on_grid("event_time", grid).alias("on_grid"),
        )
    )
