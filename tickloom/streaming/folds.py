"""Stateful processing of each series in event-time order, for records that arrive out of order."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import least, lit, timestamp_micros
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.streaming.stateful_processor import (
    ExpiredTimerInfo,
    StatefulProcessor,
    StatefulProcessorHandle,
    TimerValues,
)

from tickloom.durations import DAY, MILLISECOND
from tickloom.functions.reshape import to_ddl_schema
from tickloom.streaming.running import with_watermark_key

_SQL_TYPES = {"i": "bigint", "f": "double"}
# Spark passes the watermarked column to pandas, whose timestamps end in 2262. A message may be dated later.
_MAX_PANDAS_TIME = 100_000 * DAY
# Placeholder until the first watermark is set: earlier than any time with a four-digit year.
_MIN_TIMESTAMP = -1_000_000 * DAY
_STATE_SCHEMA = "since bigint, waiting binary, memory binary"


class FoldResult(NamedTuple):
    """The result of one fold step: batches of output columns, the new state, and the next timeout."""

    output: Iterable[Mapping[str, np.ndarray]]
    memory: np.ndarray
    wake_at: int | None = None


class _SeriesBatchResult(NamedTuple):
    """A series' output for one micro-batch, its new state (``None`` to remove it), and its next timeout."""

    output: list[pd.DataFrame]
    state: tuple[int, bytes, bytes] | None
    wake_at: int | None


class StatefulFold(ABC):
    """Processes each series' finalized records in event-time order, keeping state between micro-batches.

    Records and state are NumPy structured arrays of 64-bit numbers, stored as bytes in Spark's state store.
    Times are in microseconds, and a record is finalized once the watermark reaches its ``due`` field.
    ``record`` and ``memory`` are the record and state dtypes. ``keys`` and ``output`` map columns to SQL types.
    """

    keys: Mapping[str, str] = {"symbol": "string"}
    record: np.dtype
    memory: np.dtype
    output: Mapping[str, str]

    @abstractmethod
    def condense(self, rows: pa.Table) -> pa.Table:
        """Pre-aggregate rows into keys and records before the shuffle, to limit the data sent for a hot key."""

    @abstractmethod
    def advance(
        self, finalized: np.ndarray, state: np.ndarray, since: int, until: int
    ) -> FoldResult:
        """Process the records finalized in ``(since, until]``. Return an empty ``memory`` to evict the series."""

    def apply(self, df: DataFrame) -> DataFrame:
        """Run the fold on a watermarked stream with the key columns and any columns that ``condense`` needs."""
        record_types = {
            name: _SQL_TYPES[self.record[name].kind] for name in self.record.names
        }
        preaggregated = df.drop("received_at").mapInArrow(
            self._condense_batches, to_ddl_schema({**self.keys, **record_types})
        )
        watermarked = with_watermark_key(
            preaggregated,
            timestamp_micros(least("due", lit(_MAX_PANDAS_TIME))),
            made_from=df,
        )
        return self._with_state(
            watermarked.groupBy(*self.keys), to_ddl_schema({**self.keys, **self.output})
        )

    def _with_state(self, grouped: GroupedData, schema: str) -> DataFrame:
        timeout = GroupStateTimeout.EventTimeTimeout
        return grouped.applyInPandasWithState(
            self._update, schema, _STATE_SCHEMA, "append", timeout
        )

    def _condense_batches(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from self.condense(pa.table(batch)).select(
                [*self.keys, *self.record.names]
            ).to_batches()

    def _update(
        self, key: tuple, frames: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        watermark_ms = state.getCurrentWatermarkMs()
        result = self._take_turn(key, frames, state.getOption, watermark_ms)
        yield from result.output
        if result.state is None:
            state.remove()
            return
        state.update(result.state)
        if result.wake_at is not None:
            # A timeout fires once the watermark passes it, and must not be set earlier than the watermark.
            state.setTimeoutTimestamp(
                max(result.wake_at // MILLISECOND - 1, watermark_ms, 1)
            )

    def _take_turn(
        self,
        key: tuple,
        frames: Iterable[pd.DataFrame],
        state: tuple | None,
        watermark_ms: int,
    ) -> _SeriesBatchResult:
        since, pending, fold_state = state or (_MIN_TIMESTAMP, b"", b"")
        incoming = (
            np.rec.fromarrays([frame[name] for name in self.record.names], self.record)
            for frame in frames
        )
        records = np.concatenate([np.frombuffer(pending, self.record), *incoming])
        records = records[np.argsort(records["due"], kind="stable")]

        until = watermark_ms * MILLISECOND or _MIN_TIMESTAMP
        finalized, pending = np.split(
            records, [np.searchsorted(records["due"], until, side="right")]
        )
        result = self.advance(
            finalized, np.frombuffer(fold_state, self.memory), since, until
        )
        non_empty = (
            columns for columns in result.output if any(map(len, columns.values()))
        )
        output = [
            pd.DataFrame({**dict(zip(self.keys, key)), **columns})
            for columns in non_empty
        ]
        if not len(pending) and not len(result.memory):
            return _SeriesBatchResult(output, None, None)
        timeouts = [
            int(time)
            for time in (result.wake_at, *pending["due"][:1])
            if time is not None
        ]
        return _SeriesBatchResult(
            output,
            (until, pending.tobytes(), result.memory.tobytes()),
            min(timeouts, default=None),
        )


class ChunkedStatefulFold(StatefulFold, StatefulProcessor):
    """A fold that also keeps numbered chunks in a map state for each series. Requires the RocksDB state store.

    The main state is rewritten in every batch. A chunk is written once, and read only when ``advance`` fetches it.
    """

    def shelve(self, chunk_id: int, chunk: np.ndarray) -> None:
        self._shelf.updateValue((int(chunk_id),), (chunk.tobytes(),))

    def fetch(self, chunk_id: int) -> np.ndarray:
        return np.frombuffer(self._shelf.getValue((int(chunk_id),))[0], self.memory)

    def discard(self, chunk_id: int) -> None:
        self._shelf.removeKey((int(chunk_id),))

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._timers = handle
        self._head = handle.getValueState("head", f"timer_ms bigint, {_STATE_SCHEMA}")
        self._shelf = handle.getMapState("shelf", "number bigint", "chunk binary")

    def handleInputRows(
        self, key: tuple, rows: Iterable[pd.DataFrame], timerValues: TimerValues
    ) -> Iterator[pd.DataFrame]:
        watermark_ms = timerValues.getCurrentWatermarkInMs()
        old_timer, *state = self._head.get() or (None,)
        result = self._take_turn(key, rows, tuple(state), watermark_ms)
        # Unlike a timeout, a timer fires as soon as the watermark reaches it.
        timer = (
            None
            if result.wake_at is None
            else max(-(-result.wake_at // MILLISECOND), watermark_ms + 1)
        )
        if old_timer not in (None, timer):
            self._timers.deleteTimer(old_timer)
        if timer not in (None, old_timer):
            self._timers.registerTimer(timer)
        if result.state is None:
            self._head.clear()
        else:
            self._head.update((timer, *result.state))
        return iter(result.output)

    def handleExpiredTimer(
        self, key: tuple, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo
    ) -> Iterator[pd.DataFrame]:
        return self.handleInputRows(key, (), timerValues)

    def _with_state(self, grouped: GroupedData, schema: str) -> DataFrame:
        return grouped.transformWithStateInPandas(
            self, schema, outputMode="append", timeMode="eventTime"
        )


def aggregate(
    table: pa.Table, keys: Iterable[str], **aggregates: tuple[str, str]
) -> pa.Table:
    """Aggregate an Arrow table by ``keys``. Each keyword maps an output name to a ``(column, function)`` pair."""
    grouped = table.group_by(list(keys), use_threads=False).aggregate(
        list(aggregates.values())
    )
    return grouped.rename_columns(
        {"_".join(spec): name for name, spec in aggregates.items()}
    )


def find_time_group_starts(records: np.ndarray) -> np.ndarray:
    """Return the first index of each distinct ``due`` in sorted records. Several tasks may emit the same ``due``."""
    return np.unique(records["due"], return_index=True)[1]
