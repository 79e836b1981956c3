"""Tests for delivering recorded data to a job during replay."""

from tests.tables import timestamp_at, micros_at, collect_sorted_rows, write_rows
from tickloom.sources.topics import PollLog
from tickloom.streaming.replay import replay


def test_replay_batches_of_time_ordered_input_have_at_least_one_file_per_core(
    spark, tmp_path
):
    for first_id in (0, 300):
        polls = [
            (poll_id, "A", timestamp_at(poll_id), 200, 5, "")
            for poll_id in range(first_id, first_id + 300)
        ]
        write_rows(tmp_path / f"{first_id}.parquet", "poll_responses", polls)
    delivered_batches = []

    def capture_batch(run, source):
        batch_df = spark.read.parquet(f"{source.path}/wave-{len(delivered_batches)}")
        assert len(batch_df.inputFiles()) >= spark.sparkContext.defaultParallelism
        delivered_batches.append(
            [poll_id for (poll_id,) in collect_sorted_rows(batch_df, "poll_id")]
        )
        return []

    replay(spark, capture_batch, PollLog(str(tmp_path)), cuts=[micros_at(300)])
    assert delivered_batches == [list(range(300)), list(range(300, 600))]
