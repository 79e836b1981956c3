"""Tests for the scoring handover from the archive backfill to the live topic."""

from dataclasses import replace

import pytest

from tests.comparing import assert_same_rows, run_sql
from tests.tables import (
    build_archive_rows,
    timestamp_at,
    build_message_rows,
    micros_at,
    collect_sorted_rows,
    build_tick_message,
    write_rows,
)
from tickloom.durations import Ladder
from tickloom.plans.live.queries import stream_warm_start
from tickloom.plans.statements import load_sql_statements
from tickloom.session import settings
from tickloom.sources.score_store import ParquetScoreStore
from tickloom.sources.topics import FolderTopic
from tickloom.streaming import replay
from tickloom.streaming.jobs import hand_over_scoring
from tickloom.streaming.running import Run, Until, run_stages

STATEMENT = load_sql_statements()["stream_warm_start"]


def test_warm_start_matches_reference_sql_on_sample_data(spark, data_dir):
    sample_dir = data_dir / "sf0.01"
    assert_same_rows(
        stream_warm_start(spark, str(sample_dir)), run_sql(STATEMENT, sample_dir)
    )


def test_mid_slot_handover_handles_restart_and_skew(
    spark, awkward_dir, small_groups, monkeypatch
):
    monkeypatch.setattr(replay, "even_cuts", lambda *_: [micros_at(85)])
    statement = STATEMENT.replace("2024-05-15 00:00:00+00:00", str(timestamp_at(0.03)))
    assert_same_rows(
        stream_warm_start(spark, awkward_dir, timestamp_at(0.03)),
        run_sql(statement, awkward_dir),
    )


def test_new_checkpoint_appends_rows_and_existing_checkpoint_rejects_new_handover_time(
    spark, tmp_path
):
    archive_rows = build_archive_rows(
        [("A", -3, 1.0), ("A", -2, 2.0), ("A", -1, 3.0), ("A", 0, 50.0)]
    )
    archive = write_rows(tmp_path / "archive.parquet", "price_ticks", archive_rows)
    message_rows = build_message_rows(
        [build_tick_message("A", -1, 50.0), build_tick_message("A", 0, 5.0)],
        first_id=10,
    )
    write_rows(tmp_path / "topic" / "0.parquet", "tick_messages", message_rows)
    topic = FolderTopic(str(tmp_path / "topic"))
    store = ParquetScoreStore(str(tmp_path / "store"))
    window_set = Ladder(("1m",))
    run = Run(spark, str(tmp_path / "first"), Until.DRAINED)
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        for run_config in (run, replace(run, checkpoint=str(tmp_path / "second"))):
            run_stages(
                hand_over_scoring(
                    run_config, archive, topic, timestamp_at(0), store, window_set
                )
            )
    stored_rows = collect_sorted_rows(
        store.read(spark, with_sources=True), "source_id", "zscore_price"
    )
    assert (
        stored_rows[::2]
        == stored_rows[1::2]
        == [(1, None), (2, pytest.approx(1.5 * 2**0.5)), (11, 3.0)]
    )
    with pytest.raises(ValueError, match="was prepared for"):
        hand_over_scoring(run, archive, topic, timestamp_at(1), store, window_set)
