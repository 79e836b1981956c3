"""Feed reading, watermarking and query execution for streaming jobs.

The watermark tracks message *arrival* time. A message is on time if it arrives within the allowed
lateness (``allowance``) of its event time, so once arrivals pass ``t + allowance`` the data for ``t``
is complete and ``t`` is *finalized*. An event-time watermark would not work: one future-dated tick
would make all other ticks late, and which ticks are dropped would depend on micro-batch boundaries.

A feed may deliver out of arrival order, e.g. when partitions lag, so the watermark is delayed by an
extra margin. An on-time message delivered beyond that margin can't be processed and fails the job.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, field, replace
from enum import StrEnum

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, greatest
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickloom.durations import BATCH_INTERVAL, DAY, MILLISECOND, MINUTE, Micros
from tickloom.functions.times import timestamp_literal, shift_time
from tickloom.session import settings
from tickloom.sources.storage import (
    PARQUET_SETTINGS,
    exists,
    make_directory,
    read_marker,
    write_note,
)
from tickloom.sources.topics import CLOCK, Feed, Start, Topic

SETTLES_AT = "settles_at"

# Later than any message timestamp, since those are limited to four-digit years.
_MAX_TIMESTAMP = 3_000_000 * DAY
# Metadata key Spark sets on the column that stateful operators compare with the watermark.
_WATERMARK_KEY = "spark.watermarkDelayMs"
# Spark retains the last 100 progress reports. No job produces that many within this interval.
_MONITOR_INTERVAL_SECONDS = 5


class ClockOverrunError(RuntimeError):
    """Raised when on-time messages are delivered behind the watermark and are missing from the output."""


class Until(StrEnum):
    """When a job terminates."""

    STOPPED = "stopped"
    """Run continuously until the job is stopped or fails."""
    CAUGHT_UP = "caught-up"
    """Process all available data and keep unfinalized records in state for the next run."""
    DRAINED = "drained"
    """The feeds have ended permanently: process the remaining data, then finalize all state."""


class Clock(StrEnum):
    """What advances a job's watermark. Fixed for the lifetime of a checkpoint."""

    ARRIVALS = "arrivals"
    """Message arrivals only. On an idle feed, pending results wait for the next message. Supports historical feeds."""
    WALL = "wall"
    """Arrivals and wall-clock time, so an idle feed doesn't delay results. Only for feeds that arrive in real time."""


@dataclass(frozen=True)
class Run:
    """Configuration shared by all streaming jobs.

    ``batch_limit`` caps the files or Kafka messages per micro-batch. ``disorder`` is how far out of
    arrival order a feed may deliver before the job fails; it adds the same amount to output latency.
    """

    spark: SparkSession
    checkpoint: str
    until: Until = Until.STOPPED
    interval: Micros = BATCH_INTERVAL
    start: Start = Start.EARLIEST
    batch_limit: int | None = None
    disorder: Micros = MINUTE
    clock: Clock = Clock.ARRIVALS

    def __post_init__(self) -> None:
        if self.clock is Clock.WALL and self.batch_limit:
            raise ValueError(
                "the wall clock would pass the backlog that a batch limit leaves; choose one of them"
            )

    def part(self, name: str, **overrides: object) -> Run:
        """Return the config for one stage of a larger job, with its own checkpoint."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}", **overrides)

    def downstream(self, name: str) -> Run:
        """Return the config for a stage that consumes all of an upstream stage's output, whenever it is published."""
        return self.part(name, start=Start.EARLIEST, clock=Clock.ARRIVALS)

    def read(self, feed: Feed) -> DataFrame:
        return feed.stream(self.spark, self.checkpoint, self.start, self.batch_limit)

    def read_clocked(
        self, topic: Topic, allowance: Micros, clock_shift: Micros = 0
    ) -> DataFrame:
        """Read a topic with a watermark trailing arrival time by ``allowance``; see :func:`with_watermark_key`.

        A drain signal in the checkpoint's signals directory advances the watermark past all messages.
        ``clock_shift`` offsets the watermark for operators that shift all their timestamps by that amount.
        """
        is_continuous = self.until is Until.STOPPED
        arrivals = topic.stream_with_clock(
            self.spark, self.checkpoint, self.start, self.batch_limit, is_continuous
        )
        messages = arrivals.unionByName(self._clock_signals(), allowMissingColumns=True)
        messages = messages.withColumn(CLOCK, shift_time(CLOCK, clock_shift))
        # Spark drops rows exactly on the watermark, so add 1 ms to the delay.
        watermarked = messages.withWatermark(
            CLOCK, f"{allowance + self.disorder + MILLISECOND} microseconds"
        )
        return transfer_watermark(watermarked, CLOCK, "received_at")

    def identity(self) -> str:
        """Return an ID that is unique to this checkpoint and stable across runs."""
        marker_path = f"{self.checkpoint}/id"
        if not read_marker(self.spark, marker_path):
            write_note(self.spark, marker_path, uuid.uuid4().hex)
        return read_marker(self.spark, marker_path)

    def batch_name(self, batch_id: int) -> str:
        """Return a batch name that is stable across retries and unique across checkpoints."""
        return f"{self.identity()}-{batch_id:010d}"

    def prepare_once(self, spec: str, prepare: Callable[[str], None]) -> str:
        """Return the directory populated by ``prepare`` for this checkpoint. All runs must pass the same ``spec``.

        Each run retries in a new directory until one attempt succeeds.
        """
        marker_path = f"{self.checkpoint}/prepared"
        if not read_marker(self.spark, marker_path):
            attempt_id = uuid.uuid4().hex
            prepare(f"{marker_path}-{attempt_id}")
            write_note(self.spark, marker_path, f"{attempt_id} {spec}")
        attempt_id, stored_spec = read_marker(self.spark, marker_path).split(" ", 1)
        if stored_spec != spec:
            raise ValueError(
                f"{self.checkpoint} was prepared for a {stored_spec}, not for a {spec}"
            )
        return f"{marker_path}-{attempt_id}"

    def _clock_signals(self) -> DataFrame:
        """Return control rows that advance the watermark: the drain signal and, in wall-clock mode, batch heartbeats."""
        make_directory(self.spark, self.signals)
        end_signal = self.spark.readStream.text(self.signals).select(
            timestamp_literal(_MAX_TIMESTAMP).alias(CLOCK)
        )
        if self.clock is Clock.ARRIVALS:
            return end_signal
        heartbeats = self.spark.readStream.load(
            format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
        )
        # In a stream, current_timestamp() is the batch timestamp, which is checkpointed and reused on retry.
        return end_signal.union(heartbeats.select(current_timestamp().alias(CLOCK)))

    @property
    def signals(self) -> str:
        return f"{self.checkpoint}/signals"


def transfer_watermark(
    df: DataFrame, source: str, target: str, made_from: DataFrame | None = None
) -> DataFrame:
    """Copy the watermark metadata from column ``source`` to ``target``, then drop ``source``.

    If ``df`` no longer has the source column, pass the upstream DataFrame that does as ``made_from``.
    """
    metadata = (df if made_from is None else made_from).schema[source].metadata
    if _WATERMARK_KEY not in metadata:
        raise ValueError(
            f"{source} carries no watermark, or this version of Spark marks it in another way"
        )
    return df.withMetadata(target, metadata).drop(source)


def with_watermark_key(
    df: DataFrame, time_col: Column | str, made_from: DataFrame | None = None
) -> DataFrame:
    """Replace the watermarked ``received_at`` column with ``SETTLES_AT``, for use as a state key.

    Stateful operators then emit and evict a group once the watermark passes its ``time_col``. Spark's
    watermark starts at the Unix epoch, so all earlier timestamps are finalized together just after it.
    """
    keyed_df = df.withColumn(
        SETTLES_AT, greatest(time_col, timestamp_literal(MILLISECOND))
    )
    return transfer_watermark(keyed_df, "received_at", SETTLES_AT, made_from)


@dataclass(frozen=True)
class Stage:
    """One of a job's streaming queries, ready to start, with its required SQL settings in ``needs``."""

    run: Run
    writer: DataStreamWriter
    needs: Mapping[str, str] = field(default_factory=dict)

    def start(self) -> StreamingQuery:
        run = self.run
        if run.until is not Until.DRAINED and exists(run.spark, self._end_signal):
            raise RuntimeError(
                f"{run.checkpoint} has been drained; every further message would be late"
            )
        if run.until is Until.STOPPED:
            self.writer.trigger(
                processingTime=f"{run.interval // MILLISECOND} milliseconds"
            )
        else:
            self.writer.trigger(availableNow=True)
        merge_before_shuffle = {
            "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
        }
        with settings(
            run.spark, {**PARQUET_SETTINGS, **merge_before_shuffle, **self.needs}
        ):
            return self.writer.start(checkpointLocation=f"{run.checkpoint}/query")

    def finish(self) -> None:
        """Process all available data. The drain signal is written only when no further batch can follow it."""
        is_draining = self.run.until is Until.DRAINED
        if self.run.batch_limit or not is_draining:
            _run_concurrently([self])
        if is_draining:
            write_note(self.run.spark, self._end_signal, "end of feed")
            _run_concurrently([self])

    def require_complete(self, progress: Mapping) -> None:
        """Write an overrun marker and raise if a batch's progress report shows rows dropped by the watermark."""
        if num_dropped := sum(
            operator["numRowsDroppedByWatermark"]
            for operator in progress["stateOperators"]
        ):
            error_message = (
                f"batch {progress['batchId']} of {self.run.checkpoint} brought {num_dropped} timely records too late to "
                "count them; run the job again from a new checkpoint with a greater disorder"
            )
            write_note(
                self.run.spark,
                f"{self.run.checkpoint}/overruns/{progress['batchId']}",
                error_message,
            )
            raise ClockOverrunError(error_message)

    @property
    def _end_signal(self) -> str:
        return f"{self.run.signals}/end"


def run_stages(stages: Iterable[Stage]) -> None:
    """Run a job to completion, propagating any stage failure.

    Bounded stages run sequentially, each finishing before the next is pulled from ``stages``.
    Continuous stages run concurrently, and all stop when any one terminates.
    """
    continuous_stages = []
    for stage in stages:
        if stage.run.until is Until.STOPPED:
            continuous_stages.append(stage)
        else:
            stage.finish()
    if continuous_stages:
        _run_concurrently(continuous_stages)


def _run_concurrently(stages: Sequence[Stage]) -> None:
    with ExitStack() as stack:
        queries = []
        for stage in stages:
            queries.append(stage.start())
            stack.callback(queries[-1].stop)
        terminated = False
        while not terminated:
            try:
                terminated = any(
                    query.awaitTermination(_MONITOR_INTERVAL_SECONDS / len(queries))
                    for query in queries
                )
            finally:
                for stage, query in zip(stages, queries):
                    for progress in query.recentProgress:
                        stage.require_complete(progress)
