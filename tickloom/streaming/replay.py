"""Replay recorded feeds through a streaming job for backfills or testing."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, size, unix_micros

from tickloom.session import ARROW_BATCH_SETTINGS, settings
from tickloom.sources.storage import (
    exists,
    move,
    scratch_folder,
    get_size_bytes,
    write_table,
)
from tickloom.sources.topics import FolderFeed, Start
from tickloom.streaming.running import Run, Stage, Until, run_stages

WAVE_BYTES_SETTING = "spark.tickloom.replayWaveBytes"

_DEFAULT_WAVE_BYTES_PER_CORE = 8 * 2**20


def replay(
    spark: SparkSession,
    job: Callable[..., Iterable[Stage]],
    *recordings: FolderFeed,
    cuts: Sequence[int] | None = None,
    start: Start = Start.EARLIEST,
    growth: int = 1,
    lag: Column | int = 0,
) -> None:
    """Run ``job(run, *feeds)`` over the recordings in arrival order, then drain it.

    A job keeps up to one micro-batch in state, so the input is split into chunks ("waves") and the job
    resumes from its checkpoint for each. ``cuts`` are the arrival-time boundaries between waves, in epoch
    microseconds. By default, waves are equally sized and scaled down by ``growth``, the ratio of the job's
    state size to its input size. ``lag`` delays a record's delivery by that many microseconds, to test
    how the job handles a feed that is consumed unevenly.
    """
    cuts = even_cuts(spark, recordings, growth) if cuts is None else cuts
    scratch_dir = scratch_folder(spark)
    feeds = [
        replace(recording, path=f"{scratch_dir}/feed-{index}")
        for index, recording in enumerate(recordings)
    ]
    for recording, feed in zip(recordings, feeds):
        write_table(
            _partition_into_waves(spark, recording, cuts, lag),
            f"{feed.path}-waiting",
            ["wave"],
        )
        # An empty file triggers a first batch, so the job creates its outputs even if the recording is empty.
        write_table(recording.read(spark).limit(0), feed.path)
    # Each state partition writes files in every batch, and more than one partition per core has no benefit.
    shuffle_conf = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    arrow_conf = {
        key: spark.conf.get(key, value) for key, value in ARROW_BATCH_SETTINGS.items()
    }
    with settings(spark, shuffle_conf | arrow_conf):
        for wave in range(len(cuts) + 1):
            for feed in feeds:
                if exists(spark, staging_path := f"{feed.path}-waiting/wave={wave}"):
                    move(spark, staging_path, f"{feed.path}/wave-{wave}")
            stop_condition = Until.CAUGHT_UP if wave < len(cuts) else Until.DRAINED
            run_stages(
                job(
                    Run(
                        spark, f"{scratch_dir}/checkpoint", stop_condition, start=start
                    ),
                    *feeds,
                )
            )


def _partition_into_waves(
    spark: SparkSession, recording: FolderFeed, cuts: Sequence[int], lag: Column | int
) -> DataFrame:
    passed_cuts = F.filter(
        lit(list(cuts)), lambda cut: cut <= unix_micros(recording.arrival_column) + lag
    )
    records = recording.read(spark).withColumn("wave", size(passed_cuts))
    if not cuts:
        return records
    # Recordings are stored in arrival order. Without repartitioning, a wave spans few files and leaves most cores idle.
    num_partitions = (len(cuts) + 1) * spark.sparkContext.defaultParallelism
    return records.repartitionByRange(
        num_partitions, "wave", recording.arrival_column, recording.id_column
    )


def even_cuts(
    spark: SparkSession, recordings: Sequence[FolderFeed], growth: int
) -> list[int]:
    """Return arrival-time boundaries that split the recordings into the fewest equal waves within the size limit."""
    default_bytes = _DEFAULT_WAVE_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    wave_bytes = int(spark.conf.get(WAVE_BYTES_SETTING, str(default_bytes)))
    num_waves = math.ceil(
        growth
        * sum(get_size_bytes(spark, recording.path) for recording in recordings)
        / wave_bytes
    )
    if num_waves <= 1:
        return []
    arrivals = (
        feed.read(spark).select(unix_micros(feed.arrival_column).alias("arrival"))
        for feed in recordings
    )
    probs = [wave / num_waves for wave in range(1, num_waves)]
    return sorted(
        {
            int(cut)
            for cut in reduce(DataFrame.union, arrivals).approxQuantile(
                "arrival", probs, 0.1 / num_waves
            )
        }
    )
