"""Tests for streaming jobs: output timing, state eviction, and recovery from restarts and failures."""

from dataclasses import replace
from datetime import UTC, datetime
from threading import Timer

import pytest
from pyspark.errors import StreamingQueryException

from tests.comparing import assert_same_rows, run_sql
from tests.tables import (
    timestamp_at,
    build_message_rows,
    micros_at,
    collect_sorted_rows,
    build_score_message,
    build_stats_message,
    build_tick_message,
    write_rows,
)
from tickloom.durations import MILLISECOND, Ladder
from tickloom.operators.moving import moving_stats
from tickloom.plans.catalog import QUERIES
from tickloom.plans.statements import load_sql_statements
from tickloom.session import JOB_DEFAULTS, settings
from tickloom.sources import messages
from tickloom.sources.score_store import ParquetScoreStore
from tickloom.sources.storage import get_size_bytes
from tickloom.sources.tables import Tables
from tickloom.sources.topics import FolderTopic, PollLog, Start
from tickloom.streaming import jobs, replay
from tickloom.streaming.running import Clock, ClockOverrunError, Run, Until, run_stages

LIVE_STATEMENTS = {
    name: statement
    for name, statement in load_sql_statements().items()
    if name.startswith("stream_")
}


class MessageProducer:
    """Appends messages to a topic, writing one file per send."""

    def __init__(self, topic_dir):
        topic_dir.mkdir()
        self.topic = FolderTopic(str(topic_dir))
        self._sent = 0

    def send(self, *records):
        write_rows(
            f"{self.topic.path}/{self._sent:06d}.parquet",
            "tick_messages",
            build_message_rows(records, self._sent),
        )
        self._sent += len(records)


class UnreachableTopic(FolderTopic):
    def publish_batch(self, messages, batch_name):
        raise OSError("the topic is unreachable")


class FailAfterWriteStore(ParquetScoreStore):
    def append_batch(self, entries_df, batch_name, window_set):
        super().append_batch(entries_df, batch_name, window_set)
        if not self.read(entries_df.sparkSession).isEmpty():
            raise OSError("the write was not confirmed")


@pytest.fixture
def sender(tmp_path):
    return MessageProducer(tmp_path / "source")


@pytest.fixture
def run(spark, tmp_path):
    """Yield a run config for in-order sources, using the same state store as the CLI."""
    with settings(spark, JOB_DEFAULTS | {"spark.sql.shuffle.partitions": "2"}):
        yield Run(spark, str(tmp_path / "checkpoint"), Until.CAUGHT_UP, disorder=0)


@pytest.fixture
def deadline(spark):
    """Stop all active streaming queries after a timeout so they cannot run indefinitely."""
    timer = Timer(120, lambda: [query.stop() for query in spark.streams.active])
    timer.start()
    yield
    timer.cancel()


@pytest.mark.parametrize("name", LIVE_STATEMENTS)
def test_batch_boundaries_and_restarts_do_not_change_output(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr(
        replay, "even_cuts", lambda *_: [micros_at(3.07), micros_at(48)]
    )
    assert_same_rows(
        QUERIES[name](spark, awkward_dir), run_sql(LIVE_STATEMENTS[name], awkward_dir)
    )


@pytest.mark.parametrize("name", ["stream_next_move", "stream_next_move_eager"])
def test_typical_next_move_batch_skips_temp_table_and_skew_detection(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.delattr("tickloom.operators.skew.Crowds.find")
    monkeypatch.delattr("tickloom.sources.storage.scratch_folder")
    assert_same_rows(
        QUERIES[name](spark, awkward_dir), run_sql(LIVE_STATEMENTS[name], awkward_dir)
    )


def test_large_replay_input_is_split_into_equal_batches(spark, sender):
    sender.send(
        *(build_tick_message("A", second**2, 1.0, delay=0) for second in range(300))
    )
    size_bytes = get_size_bytes(spark, sender.topic.path)
    with settings(spark, {replay.WAVE_BYTES_SETTING: str(size_bytes // 3 + 1)}):
        first_boundary, second_boundary = replay.even_cuts(spark, [sender.topic], 1)
    assert micros_at(88**2) <= first_boundary <= micros_at(112**2)
    assert micros_at(188**2) <= second_boundary <= micros_at(212**2)


def test_window_is_published_after_allowed_lateness(spark, run, sender, tmp_path):
    sink = FolderTopic(str(tmp_path / "stats"))

    def run_and_collect_stats():
        run_stages(jobs.publish_moving_stats(run, sender.topic, sink))
        return collect_sorted_rows(
            messages.decode_stats(sink.read(spark)).selectExpr(
                "event_time", "windows[0].avg_price AS avg"
            )
        )

    sender.send(
        build_tick_message("A", 0, 2.0), build_tick_message("B", 10, 1.0, delay=0.1)
    )
    assert run_and_collect_stats() == []
    sender.send(
        build_tick_message("A", 0.1, 4.0, delay=10),
        build_tick_message("A", 0.1, 99.0, delay=10.15),
    )
    assert run_and_collect_stats() == [
        (timestamp_at(0.1), 2.0),
        (timestamp_at(0.2), 3.0),
    ]


def test_state_writes_per_batch_stay_small_with_full_windows(
    spark, run, sender, tmp_path
):
    sink = FolderTopic(str(tmp_path / "stats"))
    window_set = Ladder.parse("2s,1m,15m")

    def run_and_measure_state_writes(slots):
        sender.send(
            *(
                build_tick_message("A", slot / 10, 100 + slot * slot % 97)
                for slot in slots
                if slot % 1_000 > 40
            )
        )
        query = jobs.publish_moving_stats(run, sender.topic, sink, window_set)[
            0
        ].start()
        query.awaitTermination()
        metrics = (
            progress.stateOperators[0].customMetrics
            for progress in query.recentProgress
        )
        return max(
            batch_metrics["rocksdbTotalBytesWritten"] for batch_metrics in metrics
        )

    full_window_bytes = run_and_measure_state_writes(range(9_000))
    assert (
        0 < run_and_measure_state_writes(range(9_000, 9_050)) < full_window_bytes / 20
    )
    assert (
        0 < run_and_measure_state_writes(range(9_050, 9_150)) < full_window_bytes / 20
    )
    run_and_measure_state_writes(range(12_000, 12_300))
    run_stages(
        jobs.publish_moving_stats(
            replace(run, until=Until.DRAINED), sender.topic, sink, window_set
        )
    )
    stat_exprs = [
        f"windows[{index}].{stat}_price"
        for index in range(3)
        for stat in ("avg", "std")
    ]
    published_df = messages.decode_stats(sink.read(spark)).selectExpr(
        "symbol", "event_time", *stat_exprs
    )
    expected_df = moving_stats(
        messages.decode_ticks(sender.topic.read(spark)), window_set
    )
    assert_same_rows(published_df.toDF(*expected_df.columns), expected_df.toArrow())


def test_observed_metrics_count_late_messages(run, sender, tmp_path):
    sender.send(*(build_tick_message("A", 0, 1.0, delay) for delay in (1, 10, 11)))
    query = jobs.record_bars(run, sender.topic, str(tmp_path / "bars"))[0].start()
    query.awaitTermination()
    assert query.recentProgress[0].observedMetrics["ticks"].asDict() == {
        "decoded": 3,
        "late": 1,
    }


@pytest.mark.parametrize("job", ["statistics", "scores", "waits", "repeats"])
def test_state_does_not_grow_with_stream_length(run, sender, tmp_path, job):
    stats_producer = MessageProducer(tmp_path / "published")
    tick_topic = sender.topic
    first_sink, second_sink = (
        FolderTopic(str(tmp_path / name)) for name in ("first", "second")
    )
    build_stages = {
        "statistics": lambda: jobs.publish_moving_stats(
            run, tick_topic, first_sink, Ladder.parse("1s,1m")
        ),
        "scores": lambda: jobs.publish_scores(
            run, tick_topic, stats_producer.topic, first_sink
        ),
        "waits": lambda: jobs.publish_next_moves(
            run, tick_topic, first_sink, second_sink
        ),
        "repeats": lambda: jobs.land_distinct_ticks(
            run, tick_topic, first_sink.path, second_sink.path
        ),
    }[job]

    def run_and_count_state_rows(hour, num_symbols):
        event_keys = [(f"S{hour}-{index}", hour * 3600) for index in range(num_symbols)]
        sender.send(*(build_tick_message(*key, 1.0) for key in event_keys))
        stats_producer.send(
            *(build_stats_message(*key, [{"window": "1m"}]) for key in event_keys)
        )
        query = build_stages()[0].start()
        query.awaitTermination()
        return sum(
            operator.numRowsTotal for operator in query.lastProgress.stateOperators
        )

    assert (
        run_and_count_state_rows(hour=0, num_symbols=20)
        == 20 * run_and_count_state_rows(hour=1, num_symbols=1)
        > 0
    )


@pytest.mark.parametrize(
    "job, waits",
    [
        (jobs.publish_next_moves, [4.0, 1.0, 20.0]),
        (jobs.publish_moves_at_once, [20.0, 1.0, 20.0]),
    ],
)
def test_sink_error_fails_job_and_retry_writes_batch_exactly_once(
    spark, run, sender, tmp_path, job, waits
):
    higher_topic, lower_topic = (
        FolderTopic(str(tmp_path / name)) for name in ("higher", "lower")
    )
    sender.send(
        build_tick_message("A", 2, 5.0),
        build_tick_message("A", 1, 4.0, delay=4.5),
        build_tick_message("A", 6, 6.0),
    )
    run = replace(run, until=Until.DRAINED)
    with pytest.raises(StreamingQueryException, match="unreachable"):
        run_stages(
            job(run, sender.topic, higher_topic, UnreachableTopic(lower_topic.path))
        )
    run_stages(job(run, sender.topic, higher_topic, lower_topic))
    written_df = messages.decode_trusted(
        higher_topic.read(spark), messages.HIGHER_WAIT_PAYLOAD_SCHEMA
    )
    assert collect_sorted_rows(written_df, "message_id", "higher_window") == list(
        enumerate(waits)
    )
    assert lower_topic.read(spark).count() == 3


def test_retried_store_write_is_idempotent(spark, run, sender, tmp_path):
    store_path = str(tmp_path / "store")
    sender.send(
        build_score_message(
            "A", 0, [("1m", 1.0), ("1m", 1.0), ("1h", None), ("2h", 3.0)]
        )
    )
    with pytest.raises(StreamingQueryException, match="not confirmed"):
        run_stages(jobs.load_scores(run, sender.topic, FailAfterWriteStore(store_path)))
    run_stages(jobs.load_scores(run, sender.topic, ParquetScoreStore(store_path)))
    collection_df = spark.read.parquet(ParquetScoreStore(store_path).collection("1m"))
    assert (
        collect_sorted_rows(
            collection_df, "timestamp", "symbol", "window", "zscore_price"
        )
        == [(timestamp_at(0), "A", "1m", 1.0)] * 2
    )
    assert ParquetScoreStore(store_path).read(spark).count() == 3


def test_latest_start_position_skips_backlog_only_on_first_run(
    spark, run, sender, tmp_path
):
    run = replace(run, start=Start.LATEST)
    table_path = str(tmp_path / "ticks")
    for second in range(3):
        sender.send(build_tick_message("A", -100, second + 1.0, delay=100 + second))
        run_stages(jobs.land_ticks(run, sender.topic, table_path))
    assert collect_sorted_rows(spark.read.parquet(table_path), "price") == [
        (2.0,),
        (3.0,),
    ]


def test_late_ticks_are_quarantined_and_drained_job_cannot_restart(
    spark, run, sender, tmp_path
):
    table_paths = str(tmp_path / "ticks"), str(tmp_path / "late")
    sender.send(*(build_tick_message("A", -1, 5.0, delay) for delay in (0, 10, 10.001)))
    run_stages(
        jobs.land_distinct_ticks(
            replace(run, until=Until.DRAINED), sender.topic, *table_paths
        )
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{table_paths[0]}/event_date=2031-03-08")
    ) == [("A", timestamp_at(-1), 5.0)]
    assert collect_sorted_rows(spark.read.parquet(table_paths[1]), "message_id") == [
        (2,)
    ]
    with pytest.raises(RuntimeError, match="drained"):
        run_stages(jobs.land_distinct_ticks(run, sender.topic, *table_paths))


def test_pipeline_stages_run_concurrently_and_stop_when_one_fails(
    spark, run, deadline, tmp_path
):
    polls = [
        (n, "A", timestamp_at(n), 200, 5, f'{{"symbol":"A","price":"{n + 1}"}}')
        for n in range(90)
    ]
    write_rows(tmp_path / "polls" / "0.parquet", "poll_responses", polls)
    topics = [
        FolderTopic(str(tmp_path / name)) for name in ("ticks", "stats", "scores")
    ]
    store = FailAfterWriteStore(str(tmp_path / "store"))
    run = replace(run, until=Until.STOPPED, interval=200 * MILLISECOND)
    with pytest.raises(StreamingQueryException, match="not confirmed"):
        run_stages(
            jobs.polls_to_store(run, PollLog(str(tmp_path / "polls")), *topics, store)
        )
    assert not spark.streams.active
    assert (timestamp_at(3), "A", "30s", 2.0) in collect_sorted_rows(store.read(spark))


def test_rate_limited_pipeline_loses_no_rows_and_publishes_every_window(
    spark, run, awkward_dir, tmp_path
):
    poll_log = PollLog(str(tmp_path / "polls"))
    Tables(spark, awkward_dir).polls.read(spark).repartition(2).write.parquet(
        poll_log.path
    )
    tick_topic, stats_topic, score_topic = (
        FolderTopic(str(tmp_path / name)) for name in ("ticks", "stats", "scores")
    )
    store = ParquetScoreStore(str(tmp_path / "store"))
    run_stages(
        jobs.polls_to_store(
            replace(run, until=Until.DRAINED, batch_limit=1),
            poll_log,
            tick_topic,
            stats_topic,
            score_topic,
            store,
        )
    )
    assert_same_rows(
        store.read(spark),
        run_sql(LIVE_STATEMENTS["stream_polls_to_store"], awkward_dir),
    )
    expected_window_ends = collect_sorted_rows(
        moving_stats(messages.decode_ticks(tick_topic.read(spark))),
        "symbol",
        "window_end",
    )
    assert (
        collect_sorted_rows(
            messages.decode_stats(stats_topic.read(spark)), "symbol", "event_time"
        )
        == expected_window_ends
    )


def test_partition_lag_fails_job_only_beyond_default_one_minute_tolerance(
    spark, run, sender, tmp_path
):
    run, table_path = Run(spark, run.checkpoint, Until.CAUGHT_UP), str(
        tmp_path / "bars"
    )

    def send_tick_and_run(second):
        sender.send(build_tick_message("A", second, 1.0))
        run_stages(jobs.record_bars(run, sender.topic, table_path, length=MILLISECOND))

    for second in (60, 0, 300):
        send_tick_and_run(second)
    assert collect_sorted_rows(spark.read.parquet(table_path), "bar_start") == [
        (timestamp_at(0),),
        (timestamp_at(60),),
    ]
    with pytest.raises(ClockOverrunError, match="1 timely records"):
        send_tick_and_run(100)
    assert list((tmp_path / "checkpoint" / "overruns").iterdir())


def test_wall_clock_emits_wait_times_when_source_is_idle(spark, run, sender, tmp_path):
    higher_topic, lower_topic = (
        FolderTopic(str(tmp_path / name)) for name in ("higher", "lower")
    )
    batch_start = (datetime.now(UTC) - timestamp_at(0)).total_seconds() // 5 * 5 - 10
    sender.send(
        build_tick_message("A", batch_start, 1.0),
        build_tick_message("A", batch_start + 2, 2.0),
    )
    run_stages(
        jobs.publish_moves_at_once(
            replace(run, clock=Clock.WALL), sender.topic, higher_topic, lower_topic
        )
    )
    assert collect_sorted_rows(
        messages.decode_trusted(
            higher_topic.read(spark), messages.HIGHER_WAIT_PAYLOAD_SCHEMA
        ),
        "higher_window",
    ) == [(2.0,), (20.0,)]
    with pytest.raises(ValueError, match="backlog"):
        replace(run, clock=Clock.WALL, batch_limit=1)


def test_wall_clock_watermark_advances_after_restart_without_messages(
    spark, run, sender, tmp_path
):
    run, table_path = replace(run, clock=Clock.WALL), str(tmp_path / "bars")

    def run_and_get_watermark():
        query = jobs.record_bars(run, sender.topic, table_path)[0].start()
        query.awaitTermination()
        return query.lastProgress.eventTime["watermark"]

    assert "2000" < run_and_get_watermark() < run_and_get_watermark()


def test_polls_are_never_late_and_future_dated_poll_does_not_block_others(
    spark, run, tmp_path
):
    run = Run(spark, run.checkpoint)
    tick_topic = FolderTopic(str(tmp_path / "ticks"))
    table_path = str(tmp_path / "bars")
    batches = [{1: 0, 2: 50}, {3: 86_400}, {4: 9, 1: 0}, {5: 51, 3: 86_400}]
    for batch_index, batch in enumerate(batches):
        polls = [
            (poll_id, "A", timestamp_at(second), 200, 5, '{"symbol":"A","price":1}')
            for poll_id, second in batch.items()
        ]
        write_rows(
            tmp_path / "polls" / f"{batch_index}.parquet", "poll_responses", polls * 2
        )
        run = replace(
            run, until=Until.DRAINED if batch is batches[-1] else Until.CAUGHT_UP
        )
        run_stages(
            jobs.publish_ticks(
                run.part("ticks"), PollLog(str(tmp_path / "polls")), tick_topic
            )
        )
        run_stages(jobs.record_bars(run.part("bars"), tick_topic, table_path))
    assert collect_sorted_rows(
        spark.read.parquet(table_path), "bar_start", "tick_count"
    ) == [(timestamp_at(0), 4), (timestamp_at(86_400), 1)]


def test_run_with_new_checkpoint_appends_to_existing_outputs(
    spark, run, sender, tmp_path
):
    store, higher_topic, lower_topic = ParquetScoreStore(str(tmp_path / "store")), *(
        FolderTopic(str(tmp_path / name)) for name in "hl"
    )
    sender.send(
        build_tick_message("A", 0, 1.0), build_score_message("A", 0, [("1m", 1.0)])
    )
    for name in ("first", "second"):
        new_run = run.part(name, until=Until.DRAINED)
        run_stages(jobs.load_scores(new_run.part("load"), sender.topic, store))
        run_stages(
            jobs.publish_next_moves(
                new_run.part("waits"), sender.topic, higher_topic, lower_topic
            )
        )
    assert (
        store.read(spark).count()
        == higher_topic.read(spark).count()
        == lower_topic.read(spark).count()
        == 2
    )


def test_duplicates_on_hot_join_key_are_stored_as_counts(spark, run, sender, tmp_path):
    stats_producer = MessageProducer(tmp_path / "published")
    sink = FolderTopic(str(tmp_path / "scores"))
    sender.send(*[build_tick_message("A", 0, price) for price in (1.0, 3.0)] * 1_500)
    stats_producer.send(
        *[
            build_stats_message(
                "A", 0, [{"window": "1m", "avg_price": 2, "std_price": 1}]
            )
        ]
        * 20
    )
    query = jobs.publish_scores(run, sender.topic, stats_producer.topic, sink)[
        0
    ].start()
    query.awaitTermination()
    assert (
        sum(operator.numRowsTotal for operator in query.lastProgress.stateOperators)
        == 3
    )
    run_stages(
        jobs.publish_scores(
            replace(run, until=Until.DRAINED), sender.topic, stats_producer.topic, sink
        )
    )
    entries_df = messages.flatten_entries(
        messages.decode_trusted(sink.read(spark), messages.SCORES_PAYLOAD_SCHEMA),
        "zscores",
    )
    assert collect_sorted_rows(entries_df.groupBy("zscore_price").count()) == [
        (-1.0, 30_000),
        (1.0, 30_000),
    ]


def test_price_upsert_rewrites_only_affected_bucket(spark, run, sender, tmp_path):
    table_path = tmp_path / "prices"

    def upsert_and_list_files(*ticks):
        sender.send(*ticks)
        run_stages(
            jobs.track_latest_prices(run, sender.topic, str(table_path), buckets=4)
        )
        return set(table_path.rglob("*.parquet"))

    initial_files = upsert_and_list_files(
        *(build_tick_message(f"S{index}", 0, 1.0) for index in range(40))
    )
    assert (
        len(initial_files & upsert_and_list_files(build_tick_message("S7", 1, 2.0)))
        == len(initial_files) - 1
        == 3
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(table_path)).groupBy("price").count()
    ) == [(1.0, 39), (2.0, 1)]
