"""Streaming jobs. Each connects sources to sinks and returns stages for :func:`~.running.run_stages`."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, isnotnull, lit, pmod, when
from pyspark.sql.streaming import DataStreamWriter

from tickloom.durations import (
    BATCH_INTERVAL,
    GRID_INTERVAL,
    HORIZON,
    DEFAULT_WINDOWS,
    MINUTE,
    SCORE_ALLOWED_LATENESS,
    STATS_ALLOWED_LATENESS,
    TICK_ALLOWED_LATENESS,
    Ladder,
    Micros,
)
from tickloom.functions.prices import is_late
from tickloom.functions.times import floor_time, shift_time, utc_date
from tickloom.operators.moving import Ends
from tickloom.operators.scores import compute_score_rows
from tickloom.session import ROCKSDB_STATE_SETTINGS
from tickloom.sources import messages
from tickloom.sources.score_store import ScoreStore
from tickloom.sources.storage import (
    cached,
    short_lived_scratch,
    table_sink,
    update_table,
    write_table,
)
from tickloom.sources.tables import read_ticks
from tickloom.sources.topics import PollLog, Topic
from tickloom.streaming.alerts import throttle_alerts
from tickloom.streaming.anomalies import detect_anomalies
from tickloom.streaming.handover import (
    HISTORY_SCHEMA,
    buffer_with_windows,
    score_released,
)
from tickloom.streaming.moves import (
    compute_eager_waits,
    compute_released_waits,
    buffer_until_horizon,
    buffer_until_interval_end,
)
from tickloom.streaming.moving import compute_streaming_plateaus
from tickloom.streaming.polls import deduplicate_polls
from tickloom.streaming.running import Run, Stage
from tickloom.streaming.scores import compute_streaming_scores, find_unmatched_ticks
from tickloom.streaming.sequence import buffer_until_watermark, assign_sequence_numbers
from tickloom.streaming.ticks import (
    SESSION_CLOCK_SHIFT,
    build_ohlc_bars,
    sessionize_ticks,
    get_latest_prices,
    deduplicate_ticks,
)


def _drop_late_messages(
    decoded: DataFrame, observation_name: str, allowance: Micros
) -> DataFrame:
    """Drop late messages, and report their count under ``observation_name`` in each batch's query progress."""
    counts = count("*").alias("decoded"), count(when(is_late(allowance), True)).alias(
        "late"
    )
    return decoded.observe(observation_name, *counts).filter(~is_late(allowance))


def _read_on_time_ticks(
    run: Run, topic: Topic, allowance: Micros, clock_shift: Micros = 0
) -> DataFrame:
    return _drop_late_messages(
        messages.decode_ticks(run.read_clocked(topic, allowance, clock_shift)),
        "ticks",
        allowance,
    )


def _read_on_time_stats(
    run: Run,
    topic: Topic,
    allowance: Micros,
    decode: Callable[[DataFrame], DataFrame] = messages.decode_stats,
) -> DataFrame:
    stats = decode(run.read_clocked(topic, allowance))
    return _drop_late_messages(stats.filter(isnotnull("symbol")), "stats", allowance)


def _read_on_time_scores(run: Run, topic: Topic, allowance: Micros) -> DataFrame:
    scores = messages.decode_scores(run.read_clocked(topic, allowance))
    return _drop_late_messages(scores.filter(isnotnull("symbol")), "scores", allowance)


def _batch_sink(
    df: DataFrame, handler: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Wrap ``foreachBatch`` for handlers that read the batch more than once or use scratch space."""

    def handle_batch(batch: DataFrame, batch_id: int) -> None:
        with short_lived_scratch(batch.sparkSession), cached(batch):
            handler(batch, batch_id)

    return df.writeStream.foreachBatch(handle_batch)


def _publish_waits(
    waits: DataFrame, higher: Topic, lower: Topic, delay: Micros, batch_name: str
) -> None:
    with cached(waits):
        higher.publish_batch(
            messages.encode_waits(waits, "higher_window", delay), batch_name
        )
        lower.publish_batch(
            messages.encode_waits(waits, "lower_window", delay), batch_name
        )


def publish_ticks(
    run: Run, source: PollLog, sink: Topic, grid: Micros = GRID_INTERVAL
) -> list[Stage]:
    """Publish one tick per valid poll, even if the log has duplicate or out-of-order entries."""
    ticks = deduplicate_polls(messages.decode_responses(run.read(source), grid))
    return [Stage(run, sink.sink(messages.encode_ticks(ticks, "poll_id")))]


def publish_moving_stats(
    run: Run,
    source: Topic,
    sink: Topic,
    ladder: Ladder = DEFAULT_WINDOWS,
    grid: Micros = GRID_INTERVAL,
    ends: Ends = Ends.SHORTEST_FILLED,
    allowance: Micros = TICK_ALLOWED_LATENESS,
) -> list[Stage]:
    """Publish each symbol's moving means and standard deviations, by default at every grid point."""
    plateaus = compute_streaming_plateaus(
        _read_on_time_ticks(run, source, allowance), ladder, grid, ends
    )
    return [
        Stage(
            run,
            sink.sink(messages.encode_stats(plateaus, ladder)),
            ROCKSDB_STATE_SETTINGS,
        )
    ]


def publish_scores(
    run: Run,
    ticks: Topic,
    stats: Topic,
    sink: Topic,
    tick_allowance: Micros = TICK_ALLOWED_LATENESS,
    stats_allowance: Micros = STATS_ALLOWED_LATENESS,
) -> list[Stage]:
    """Score each tick against the published statistics for its event time, and publish the scores."""
    published_stats = _read_on_time_stats(
        run, stats, stats_allowance, messages.skim_stats
    )
    scores = compute_streaming_scores(
        _read_on_time_ticks(run, ticks, tick_allowance), published_stats
    )
    return [Stage(run, sink.sink(messages.encode_scores(scores)))]


def load_scores(
    run: Run, source: Topic, store: ScoreStore, ladder: Ladder = DEFAULT_WINDOWS
) -> list[Stage]:
    """Read the score topic once and store it as flat records, in one collection per window."""

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        store.append_batch(batch, run.batch_name(batch_id), ladder)

    entries = messages.flatten_entries(
        messages.decode_scores(run.read(source)), "zscores"
    )
    return [
        Stage(
            run,
            entries.filter(
                col("window_name").isin(*ladder.names)
            ).writeStream.foreachBatch(append_batch),
        )
    ]


def hand_over_scoring(
    run: Run,
    archive: str,
    source: Topic,
    handover: datetime,
    store: ScoreStore,
    ladder: Ladder = DEFAULT_WINDOWS,
    grid: Micros = GRID_INTERVAL,
    allowance: Micros = TICK_ALLOWED_LATENESS,
) -> list[Stage]:
    """Backfill scores from the archive up to ``handover``, then score the topic with windows bootstrapped from it.

    The archive is read once per checkpoint. Each record has the ``source_id`` of its tick or message.
    """
    is_archived = col("event_time") < handover

    def backfill(history_path: str) -> None:
        archived = (
            read_ticks(run.spark, archive)
            .filter(is_archived)
            .withColumnRenamed("tick_id", "source_id")
        )
        in_lookback = col("event_time") >= shift_time(
            floor_time(lit(handover), grid), -ladder.longest
        )
        write_table(
            archived.filter(in_lookback).select("symbol", "event_time", "price"),
            history_path,
        )
        with short_lived_scratch(run.spark):
            store.append_batch(
                compute_score_rows(archived, ladder, grid),
                f"{run.identity()}-archive",
                ladder,
            )

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        store.append_batch(
            score_released(batch, ladder), run.batch_name(batch_id), ladder
        )

    backfill_signature = (
        f"handover at {handover.timestamp()} with windows {ladder} on a grid of {grid}"
    )
    history = run.spark.readStream.schema(HISTORY_SCHEMA).parquet(
        run.prepare_once(backfill_signature, backfill)
    )
    ticks = (
        _read_on_time_ticks(run, source, allowance)
        .filter(~is_archived)
        .withColumnRenamed("message_id", "source_id")
    )
    return [
        Stage(
            run,
            _batch_sink(
                buffer_with_windows(ticks, history, ladder, grid), append_batch
            ),
            ROCKSDB_STATE_SETTINGS,
        )
    ]


def polls_to_store(
    run: Run,
    source: PollLog,
    ticks: Topic,
    stats: Topic,
    scores: Topic,
    store: ScoreStore,
    ladder: Ladder = DEFAULT_WINDOWS,
    grid: Micros = GRID_INTERVAL,
    ends: Ends = Ends.SHORTEST_FILLED,
) -> Iterator[Stage]:
    """Run the full pipeline: polls to ticks, to moving statistics, to scores, to the store."""
    yield from publish_ticks(run.part("ticks"), source, ticks, grid)
    yield from publish_moving_stats(
        run.downstream("stats"), ticks, stats, ladder, grid, ends
    )
    yield from publish_scores(run.downstream("scores"), ticks, stats, scores)
    yield from load_scores(run.downstream("load"), scores, store, ladder)


def polls_to_all_outputs(
    run: Run,
    source: PollLog,
    ticks: Topic,
    stats: Topic,
    scores: Topic,
    store: ScoreStore,
    higher: Topic,
    lower: Topic,
) -> Iterator[Stage]:
    """Run the pipeline from polls to the score store, and also publish each tick's wait times."""
    yield from polls_to_store(run, source, ticks, stats, scores, store)
    yield from publish_next_moves(run.downstream("waits"), ticks, higher, lower)


def publish_next_moves(
    run: Run,
    source: Topic,
    higher: Topic,
    lower: Topic,
    horizon: Micros = HORIZON,
    allowance: Micros = TICK_ALLOWED_LATENESS,
) -> list[Stage]:
    """Publish each tick's wait time to the next higher and lower price, once the watermark passes its horizon."""

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        if (waits := compute_released_waits(batch, horizon)) is not None:
            _publish_waits(
                waits, higher, lower, horizon + allowance, run.batch_name(batch_id)
            )

    ticks = _drop_late_messages(
        messages.decode_ticks_leniently(run.read_clocked(source, allowance)),
        "ticks",
        allowance,
    )
    return [
        Stage(run, _batch_sink(buffer_until_horizon(ticks, horizon), publish_batch))
    ]


def publish_moves_at_once(
    run: Run,
    source: Topic,
    higher: Topic,
    lower: Topic,
    horizon: Micros = HORIZON,
    batch_length: Micros = BATCH_INTERVAL,
) -> list[Stage]:
    """Publish each tick's wait times as soon as its arrival interval ends, using that interval's ticks and a buffer.

    Results arrive within seconds, but a move that hasn't arrived yet is reported as no move and never corrected.
    """

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        waits = compute_eager_waits(
            batch, batch_id, f"{run.checkpoint}/buffers", horizon, batch_length
        )
        _publish_waits(waits, higher, lower, batch_length, run.batch_name(batch_id))

    ticks = messages.decode_ticks_leniently(run.read_clocked(source, allowance=0))
    return [
        Stage(
            run,
            _batch_sink(buffer_until_interval_end(ticks, batch_length), publish_batch),
        )
    ]


def land_ticks(run: Run, source: Topic, table: str) -> list[Stage]:
    """Append every valid tick to a typed table, including late and duplicate ticks."""
    ticks = messages.decode_ticks(run.read(source)).select(
        "message_id", "symbol", "price", "event_time"
    )
    return [Stage(run, table_sink(ticks, table))]


def land_distinct_ticks(
    run: Run,
    source: Topic,
    table: str,
    late_table: str,
    allowance: Micros = TICK_ALLOWED_LATENESS,
) -> list[Stage]:
    """Append deduplicated on-time ticks to a date-partitioned table, and route late ticks to ``late_table``."""
    on_time_run = run.part("timely")
    deduplicated = deduplicate_ticks(
        _read_on_time_ticks(on_time_run, source, allowance)
    )
    with_date = deduplicated.withColumn("event_date", utc_date("event_time"))
    return [
        Stage(on_time_run, table_sink(with_date, table).partitionBy("event_date")),
        _build_late_ticks_stage(run.part("late"), source, late_table, allowance),
    ]


def resequence_ticks(
    run: Run,
    source: Topic,
    table: str,
    late_table: str,
    allowance: Micros = TICK_ALLOWED_LATENESS,
) -> list[Stage]:
    """Append on-time ticks to a table, numbered per symbol in event-time order, and route late ticks to ``late_table``."""
    on_time_run = run.part("timely")

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        sequenced = assign_sequence_numbers(
            batch, batch_id, f"{on_time_run.checkpoint}/totals"
        )
        write_table(sequenced, f"{table}/batch={on_time_run.batch_name(batch_id)}")

    return [
        Stage(
            on_time_run,
            _batch_sink(
                buffer_until_watermark(
                    _read_on_time_ticks(on_time_run, source, allowance)
                ),
                append_batch,
            ),
        ),
        _build_late_ticks_stage(run.part("late"), source, late_table, allowance),
    ]


def _build_late_ticks_stage(
    run: Run, source: Topic, table: str, allowance: Micros
) -> Stage:
    return Stage(
        run,
        table_sink(
            messages.decode_ticks(run.read(source)).filter(is_late(allowance)), table
        ),
    )


def track_latest_prices(
    run: Run, source: Topic, table: str, buckets: int = 16
) -> list[Stage]:
    """Upsert each symbol's latest price into a table.

    Symbols are hashed into a fixed number of ``buckets``, and a batch rewrites only the buckets that it changes.
    """

    def upsert_batch(prices: DataFrame, batch_id: int) -> None:
        updates = prices.withColumn("bucket", pmod(F.hash("symbol"), lit(buckets)))

        def merge_updates(existing: DataFrame) -> DataFrame:
            affected_rows = existing.join(
                broadcast(updates.select("bucket").distinct()), "bucket", "left_semi"
            )
            return updates.unionByName(
                affected_rows.join(updates, "symbol", "left_anti")
            )

        update_table(
            updates.sparkSession, table, updates.schema, merge_updates, ["bucket"]
        )

    prices = get_latest_prices(messages.decode_ticks(run.read(source)))
    return [Stage(run, _batch_sink(prices, upsert_batch).outputMode("update"))]


def record_bars(
    run: Run,
    source: Topic,
    table: str,
    length: Micros = MINUTE,
    allowance: Micros = TICK_ALLOWED_LATENESS,
) -> list[Stage]:
    """Append each completed OHLC bar to a table."""
    return [
        Stage(
            run,
            table_sink(
                build_ohlc_bars(_read_on_time_ticks(run, source, allowance), length),
                table,
            ),
        )
    ]


def record_sessions(
    run: Run,
    source: Topic,
    table: str,
    max_gap: Micros = DEFAULT_WINDOWS.shortest,
    allowance: Micros = TICK_ALLOWED_LATENESS,
) -> list[Stage]:
    """Append each symbol's quoting sessions to a table, once a gap in its ticks closes them."""
    ticks = _read_on_time_ticks(run, source, allowance, SESSION_CLOCK_SHIFT)
    return [Stage(run, table_sink(sessionize_ticks(ticks, max_gap), table))]


def record_unmatched_ticks(
    run: Run,
    ticks: Topic,
    stats: Topic,
    table: str,
    tick_allowance: Micros = TICK_ALLOWED_LATENESS,
    stats_allowance: Micros = STATS_ALLOWED_LATENESS,
) -> list[Stage]:
    """Append to a table the ticks that can't be scored because their statistics didn't arrive in time."""
    unmatched = find_unmatched_ticks(
        _read_on_time_ticks(run, ticks, tick_allowance),
        _read_on_time_stats(run, stats, stats_allowance),
    )
    return [Stage(run, table_sink(unmatched, table))]


def record_alerts(
    run: Run,
    source: Topic,
    table: str,
    ladder: Ladder = DEFAULT_WINDOWS,
    threshold: float = 3.0,
    pause: Micros = MINUTE,
    allowance: Micros = SCORE_ALLOWED_LATENESS,
) -> list[Stage]:
    """Append alerts for extreme scores, throttled to at most one per symbol and window in any ``pause`` interval."""
    entries = messages.flatten_entries(
        _read_on_time_scores(run, source, allowance), "zscores"
    )
    return [
        Stage(
            run, table_sink(throttle_alerts(entries, ladder, threshold, pause), table)
        )
    ]


def record_anomalies(
    run: Run,
    source: Topic,
    table: str,
    ladder: Ladder = DEFAULT_WINDOWS,
    false_alarm_rate: float = 1e-4,
    allowance: Micros = SCORE_ALLOWED_LATENESS,
) -> list[Stage]:
    """Run online anomaly detection on each symbol's scores, and append a result for every observation."""
    results = detect_anomalies(
        _read_on_time_scores(run, source, allowance), ladder, false_alarm_rate
    )
    return [Stage(run, table_sink(results, table))]
