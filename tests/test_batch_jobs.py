"""Test recurring batch jobs: partition layout, idempotent reruns and recovery from interrupted runs."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.tables import (
    WINDOWS,
    build_archive_rows,
    timestamp_at,
    build_message_rows,
    collect_sorted_rows,
    build_score_message,
    build_tick_message,
    write_rows,
    write_tables,
)
from tickloom.durations import SECOND, Ladder
from tickloom.plans.ingest import jobs as ingest
from tickloom.plans.moves import jobs as moves
from tickloom.plans.moving import jobs as moving
from tickloom.plans.scoring import jobs as scoring
from tickloom.plans.store import jobs as store
from tickloom.sources import messages, storage
from tickloom.sources.tables import Tables, read_archive
from tickloom.sources.topics import FolderTopic

TWO_DAY_TICKS = [("A", -2, 1.0), ("A", -1, 3.0), ("A", 0, 2.0), ("A", 1, 4.0)]


@pytest.fixture
def awkward(spark, awkward_dir):
    return Tables(spark, awkward_dir)


@pytest.fixture
def archive(tmp_path):
    return write_rows(
        tmp_path / "archive.parquet", "price_ticks", build_archive_rows(TWO_DAY_TICKS)
    )


def list_subdirectories(path):
    return {entry.name for entry in path.iterdir() if entry.is_dir()}


def test_stats_are_partitioned_by_date_and_overwritten_on_rerun(
    spark, archive, tmp_path
):
    for _ in range(2):
        stats_df = moving.backfill_stats(
            spark, archive, str(tmp_path / "stats"), Ladder.parse("5s,1m"), SECOND
        )
    assert stats_df.count() == 8
    assert list_subdirectories(tmp_path / "stats") == {
        "window_date=2031-03-08",
        "window_date=2031-03-09",
    }


def test_scores_are_partitioned_by_window_and_overwritten_on_rerun(
    spark, archive, tmp_path
):
    for _ in range(2):
        scores_df = scoring.backfill_scores(spark, archive, str(tmp_path / "scores"))
    assert scores_df.count() == 3 * 6
    assert list_subdirectories(tmp_path / "scores") == {
        f"window_name={window}" for window in WINDOWS
    }


def test_daily_run_overwrites_only_its_date_partition(spark, archive, tmp_path):
    output_path = str(tmp_path / "scores")
    for run_date in (date(2031, 3, 8), None, date(2031, 3, 9)):
        scoring.score_day(spark, archive, output_path, run_date)
    assert collect_sorted_rows(
        spark.read.parquet(output_path), "tick_id", "event_date", "z_1h"
    ) == [
        (1, date(2031, 3, 8), None),
        (2, date(2031, 3, 9), 0.0),
        (3, date(2031, 3, 9), 2.0),
    ]


def test_higher_and_lower_wait_times_are_written_to_separate_tables(
    spark, archive, tmp_path
):
    higher_path = str(tmp_path / "higher")
    lower_path = str(tmp_path / "lower")
    moves.backfill_moves(spark, archive, higher_path, lower_path, horizon=5 * SECOND)
    assert collect_sorted_rows(
        spark.read.parquet(higher_path), "tick_id", "higher_window"
    ) == list(enumerate([1.0, 2.0, 1.0, 5.0]))
    assert collect_sorted_rows(
        spark.read.parquet(lower_path), "tick_id", "lower_window"
    ) == list(enumerate([5.0, 1.0, 5.0, 5.0]))


def test_compaction_accounts_for_every_row_and_sorts_each_file(
    spark, awkward, tmp_path
):
    compacted_df = ingest.compact_archive(
        spark, awkward.archive, str(tmp_path / "ticks"), str(tmp_path / "invalid")
    )
    invalid_count = spark.read.parquet(str(tmp_path / "invalid")).count()
    assert (
        compacted_df.groupBy().sum("copies").first()[0] + invalid_count
        == read_archive(spark, awkward.archive).count()
    )
    files = list((tmp_path / "ticks").glob("event_date=*/*.parquet"))
    assert len(files) >= 3
    for file in files:
        sort_keys = [
            (row["symbol"], row["event_time"])
            for row in pq.read_table(file).to_pylist()
        ]
        assert sort_keys == sorted(sort_keys)


def test_quarantined_messages_keep_their_payloads(spark, awkward, tmp_path):
    accepted_df, rejected_df = ingest.validate_ticks(
        spark, awkward.tick_topic, str(tmp_path / "ok"), str(tmp_path / "bad")
    )
    expected_df = awkward.tick_topic.read(spark).join(
        accepted_df, "message_id", "left_anti"
    )
    assert collect_sorted_rows(
        rejected_df, "message_id", "payload"
    ) == collect_sorted_rows(expected_df, "message_id", "payload")


def test_archive_merge_is_idempotent(spark, awkward, tmp_path):
    first_run_df = ingest.merge_archive(
        spark, awkward.archive, awkward.tick_topic, str(tmp_path / "once")
    )
    second_run_df = ingest.merge_archive(
        spark, str(tmp_path / "once"), awkward.tick_topic, str(tmp_path / "twice")
    )
    assert collect_sorted_rows(
        second_run_df, "origin", "source_id"
    ) == collect_sorted_rows(first_run_df, "origin", "source_id")


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 0, 2, 1)])
def test_buffer_is_independent_of_batch_order(spark, tmp_path, order):
    rows = build_archive_rows(
        [
            ("A", 0, 1.0),
            ("B", 9.999, 1.0),
            (None, 10, -1.0),
            ("A", 99, None),
            ("A", 30, 0.0),
        ]
    )
    for batch_id in order:
        batch_path = write_rows(
            tmp_path / f"{batch_id}.parquet",
            "price_ticks",
            rows[2 * batch_id : 2 * batch_id + 2],
        )
        buffer_df = ingest.refresh_buffer(spark, batch_path, str(tmp_path / "buffer"))
    assert collect_sorted_rows(buffer_df, "tick_id") == [(2,), (4,)]


def test_update_interrupted_after_truncation_loses_no_data(
    spark, archive, tmp_path, monkeypatch
):
    buffer_path = str(tmp_path / "buffer")
    write_table = storage.write_table
    new_ticks_path = write_rows(
        tmp_path / "later.parquet",
        "price_ticks",
        [(9, "A", 1.0, timestamp_at(20), timestamp_at(20))],
    )

    def fail_during_overwrite(df, path, *args, **options):
        if path != buffer_path:
            return write_table(df, path, *args, **options)
        write_table(df.limit(0), path)
        raise OSError("the job was stopped")

    ingest.refresh_buffer(spark, archive, buffer_path)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(storage, "write_table", fail_during_overwrite)
        ingest.refresh_buffer(spark, new_ticks_path, buffer_path)
    assert collect_sorted_rows(
        ingest.refresh_buffer(spark, new_ticks_path, buffer_path), "tick_id"
    ) == [(2,), (3,), (9,)]


def test_upsert_is_idempotent_and_preserves_other_date_partitions(spark, tmp_path):
    existing_rows = [
        (timestamp_at(-5), "A", "1m", 1.0),
        (timestamp_at(5), "A", "1m", 2.0),
        (timestamp_at(5), "A", "1m", 2.5),
        (timestamp_at(5), "A", "1h", 3.0),
    ]
    updates = [
        build_score_message("A", 5, [("1m", 7.0)]),
        build_score_message("A", 5, [("1m", None)], delay=90),
    ]
    tables = Tables(
        spark,
        write_tables(
            tmp_path,
            zscore_rows=existing_rows,
            zscore_messages=build_message_rows(updates),
        ),
    )
    path = tmp_path / "store"
    store.set_up_store(spark, tables.score_table, str(path))
    [previous_day_file] = path.glob("*/event_date=2031-03-08/*.parquet")
    for _ in range(2):
        upserted_df = store.upsert_scores(spark, tables.score_topic, str(path))
        assert collect_sorted_rows(upserted_df, "zscore_price", "message_id") == [
            (1.0, None),
            (3.0, None),
            (None, 1),
        ]
    assert previous_day_file.exists()


def test_refuses_to_overwrite_path_with_unrelated_files(spark, archive, tmp_path):
    for output_path in (archive, str(tmp_path)):
        with pytest.raises(FileExistsError, match="archive.parquet"):
            moving.backfill_stats(spark, archive, output_path)
    assert read_archive(spark, archive).count() == len(TWO_DAY_TICKS)


def test_scratch_context_removes_only_directories_created_inside_it(spark):
    dir_before = storage.scratch_folder(spark)
    with storage.short_lived_scratch(spark):
        dir_inside = storage.scratch_folder(spark)
    dir_after = storage.scratch_folder(spark)
    assert [
        storage.exists(spark, path) for path in (dir_before, dir_inside, dir_after)
    ] == [True, False, True]


def test_score_export_preserves_duplicates(spark, tmp_path):
    rows = [(timestamp_at(0), "A", "1m", 2.0)] * 2 + [
        (timestamp_at(0), "A", "1m", -0.0),
        (timestamp_at(0), "A", "30s", None),
    ]
    sink = FolderTopic(str(tmp_path / "scores"))
    store.export_scores(
        spark, write_rows(tmp_path / "rows.parquet", "zscore_rows", rows), sink
    )
    entries = [
        '{"window":"30s"}',
        *(f'{{"window":"1m","zscore_price":{score}}}' for score in (-0.0, 2.0, 2.0)),
    ]
    expected_json = f'{{"timestamp":"2031-03-09T00:00:00.000Z","symbol":"A","zscores":[{",".join(entries)}]}}'
    assert collect_sorted_rows(sink.read(spark), "message_key", "payload") == [
        ("A", expected_json.encode())
    ]


def test_eager_moves_publish_to_both_topics_and_buffer_latest_ticks(spark, tmp_path):
    tick_messages = [
        build_tick_message("A", second, price)
        for second, price in [(0, 2.0), (1, 3.0), (3, 1.0), (22, 9.0)]
    ]
    source = Tables(
        spark, write_tables(tmp_path, tick_messages=build_message_rows(tick_messages))
    ).tick_topic
    higher_topic, lower_topic = (
        FolderTopic(str(tmp_path / name)) for name in ("higher", "lower")
    )
    moves.publish_eager_moves(
        spark, source, higher_topic, lower_topic, str(tmp_path / "buffer")
    )
    assert [
        row[-1]
        for row in collect_sorted_rows(
            messages.decode_trusted(
                higher_topic.read(spark), messages.HIGHER_WAIT_PAYLOAD_SCHEMA
            )
        )
    ] == [1, 20, 20, 20]
    assert [
        row[-1]
        for row in collect_sorted_rows(
            messages.decode_trusted(
                lower_topic.read(spark), messages.LOWER_WAIT_PAYLOAD_SCHEMA
            )
        )
    ] == [3, 2, 20, 20]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "buffer")), "price"
    ) == [(1.0,), (9.0,)]
