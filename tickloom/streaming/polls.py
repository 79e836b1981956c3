"""Deduplicate a stream of polls that may arrive arbitrarily far out of order.

Polls are never dropped as late, so seen IDs stay in state indefinitely. The IDs are densely clustered
request numbers, so each block of IDs is stored as a compressed bitmap using at most one bit per ID.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, timestamp_micros, unix_micros
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tickloom.durations import HOUR
from tickloom.functions.times import floor_div

_IDS_PER_BLOCK = 4096
_TIME_COLUMNS = ("event_time", "received_at")
_MAX_LEAD = HOUR


def deduplicate_polls(ticks: DataFrame) -> DataFrame:
    """Keep the first of the identical rows for each ``poll_id`` in a stream of decoded responses.

    ``received_at`` drives downstream watermarks. If a single poll is over an hour ahead of all others in
    its ID block, its ``received_at`` is clamped to the latest of theirs. Its ``event_time`` is unchanged.
    """
    # Convert to epoch microseconds to avoid the range limits of pandas timestamps.
    ticks_micros = ticks.withColumns(
        {name: unix_micros(name) for name in _TIME_COLUMNS}
    )
    bucketed = ticks_micros.withColumn(
        "block", floor_div(col("poll_id"), _IDS_PER_BLOCK)
    )
    deduplicated = (
        bucketed.mapInArrow(_drop_local_duplicates, bucketed.schema)
        .groupBy("block")
        .applyInPandasWithState(
            _filter_unseen_polls,
            bucketed.schema,
            "seen binary, latest binary",
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )
    return deduplicated.withColumns(
        {name: timestamp_micros(name) for name in _TIME_COLUMNS}
    ).drop("block")


def _drop_local_duplicates(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch by ``poll_id`` to avoid shuffling bursts of duplicates."""
    for batch in batches:
        yield batch.take(np.unique(batch["poll_id"].to_numpy(), return_index=True)[1])


def _filter_unseen_polls(
    _block: tuple, frames: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    bitmap, latest_bytes = state.getOption or (
        zlib.compress(bytes(_IDS_PER_BLOCK // 8)),
        b"",
    )
    seen = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8))
    unseen_frames = []
    for frame in frames:
        bit_offsets, row_indices = np.unique(
            frame["poll_id"].to_numpy() % _IDS_PER_BLOCK, return_index=True
        )
        unseen_frames.append(frame.iloc[row_indices[seen[bit_offsets] == 0]])
        seen[bit_offsets] = 1
    polls = pd.concat(unseen_frames)
    latest_two = np.sort(
        np.append(np.frombuffer(latest_bytes, np.int64), polls["received_at"])
    )[-2:]
    state.update((zlib.compress(np.packbits(seen)), latest_two.tobytes()))
    polls.loc[polls["received_at"] > latest_two[0] + _MAX_LEAD, "received_at"] = (
        latest_two[0]
    )
    yield polls
