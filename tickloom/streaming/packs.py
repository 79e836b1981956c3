"""Pack the messages for each symbol and period into one compressed value until they are matched with ticks.

Consecutive statistics messages share most of their text, so a pack is much smaller than the original
messages and takes only one row in a shuffle or state store.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql.pandas.types import from_arrow_schema

from tickloom.operators.groups import sort_and_group_batch

_PACKED_SCHEMA = pa.schema(
    {"symbol": pa.string(), "period": pa.int64(), "pack": pa.binary()}
)
_UNPACKED_SCHEMA = pa.schema(
    {
        "symbol": pa.string(),
        "at": pa.int64(),
        "ticks": pa.list_(pa.struct({"price": pa.float64(), "count": pa.int64()})),
        "payloads": pa.list_(pa.struct({"payload": pa.binary(), "count": pa.int64()})),
    }
)
PACKED_SCHEMA = from_arrow_schema(_PACKED_SCHEMA)
UNPACKED_SCHEMA = from_arrow_schema(_UNPACKED_SCHEMA)

_CODEC = "zstd"
# Periods are many times larger once decompressed, so limit how many a task holds in memory at once.
_PERIODS_PER_BATCH = 256


def pack_periods(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress each batch's ``at`` and ``payload`` values into one ``pack`` per ``symbol`` and ``period``."""
    for batch in batches:
        rows, group_ids = sort_and_group_batch(batch, ["symbol", "period"], "at")
        starts = np.flatnonzero(np.diff(group_ids, prepend=-1))
        timestamps, payloads = rows["at"].to_numpy(), rows["payload"].to_numpy(
            zero_copy_only=False
        )
        packs = [
            _pack(timestamps[start:stop], payloads[start:stop])
            for start, stop in zip(starts, [*starts[1:], None])
        ]
        yield pa.record_batch(
            [rows["symbol"].take(starts), rows["period"].take(starts), packs],
            _PACKED_SCHEMA,
        )


def unpack_at_ticks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Expand each period's aggregated ``ticks`` and ``packs`` into one row per timestamp present in both."""
    for batch in batches:
        for start in range(0, len(batch), _PERIODS_PER_BATCH):
            periods = batch.slice(start, _PERIODS_PER_BATCH).to_pylist()
            if matched_rows := [
                row for period in periods for row in _unpack_instants(**period)
            ]:
                yield pa.record_batch(list(zip(*matched_rows)), _UNPACKED_SCHEMA)


def _unpack_instants(
    symbol: str, ticks: list[dict], packs: list[dict]
) -> Iterator[tuple]:
    prices_by_ts = defaultdict(list)
    payloads_by_ts = defaultdict(Counter)
    for tick in ticks:
        prices_by_ts[tick["at"]].append((tick["price"], tick["count"]))
    for pack in packs:
        for ts, payload in _unpack(pack["pack"]):
            if ts in prices_by_ts:
                payloads_by_ts[ts][payload] += pack["count"]
    return (
        (symbol, ts, prices_by_ts[ts], list(counts.items()))
        for ts, counts in payloads_by_ts.items()
    )


def _pack(timestamps: np.ndarray, payloads: np.ndarray) -> bytes:
    """Serialize a header (message count, uncompressed size), then the compressed timestamps, lengths and payloads."""
    body = b"".join(
        [np.array([timestamps, list(map(len, payloads))], "<i8").tobytes(), *payloads]
    )
    return np.array([len(timestamps), len(body)], "<i8").tobytes() + pa.compress(
        body, _CODEC, asbytes=True
    )


def _unpack(pack: bytes) -> Iterator[tuple[int, bytes]]:
    count, uncompressed_size = header = np.frombuffer(pack, "<i8", 2)
    body = pa.decompress(pack[header.nbytes :], uncompressed_size, _CODEC, asbytes=True)
    index = np.frombuffer(body, "<i8", 2 * count).reshape(2, count)
    offset = index.nbytes
    for ts, length in zip(*index.tolist()):
        yield ts, body[offset : offset + length]
        offset += length
