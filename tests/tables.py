"""Helpers for building small test tables. Times are offsets in seconds from ``BASE_TIME``."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

BASE_TIME = datetime(2031, 3, 9, tzinfo=UTC)
WINDOWS = ("30s", "1m", "5m", "15m", "30m", "1h")

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_MESSAGE_COLUMNS = {
    "message_id": pa.int64(),
    "partition_no": pa.int32(),
    "message_key": pa.string(),
    "payload": pa.binary(),
    "received_at": _TIMESTAMP_TYPE,
}
_TABLE_COLUMNS = {
    "price_ticks": {
        "tick_id": pa.int64(),
        "symbol": pa.string(),
        "price": pa.float64(),
        "event_time": _TIMESTAMP_TYPE,
        "received_at": _TIMESTAMP_TYPE,
    },
    "poll_responses": {
        "poll_id": pa.int64(),
        "requested_symbol": pa.string(),
        "polled_at": _TIMESTAMP_TYPE,
        "status_code": pa.int32(),
        "latency_ms": pa.int32(),
        "response_body": pa.string(),
    },
    "tick_messages": _MESSAGE_COLUMNS,
    "moving_messages": _MESSAGE_COLUMNS,
    "zscore_messages": _MESSAGE_COLUMNS,
    "zscore_rows": {
        "event_time": _TIMESTAMP_TYPE,
        "symbol": pa.string(),
        "window_name": pa.string(),
        "zscore_price": pa.float64(),
    },
    "events": {
        "event_id": pa.int64(),
        "ts": pa.timestamp("us"),
        "event_type": pa.string(),
        "value": pa.float64(),
    },
}


def timestamp_at(seconds):
    return None if seconds is None else BASE_TIME + timedelta(seconds=seconds)


def micros_at(seconds):
    return round(timestamp_at(seconds).timestamp() * 1e6)


def iso_timestamp_at(seconds):
    return timestamp_at(seconds).isoformat(timespec="milliseconds")


def write_rows(path, table, rows):
    """Write tuples to a Parquet file using the schema of ``table``."""
    columns = _TABLE_COLUMNS[table]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(columns, row)) for row in rows], pa.schema(columns)
        ),
        path,
    )
    return str(path)


def write_tables(output_dir, **tables):
    """Write every table to ``output_dir``. Omitted tables are written with no rows."""
    for table in _TABLE_COLUMNS:
        write_rows(Path(output_dir) / f"{table}.parquet", table, tables.get(table, []))
    return str(output_dir)


def build_archive_rows(ticks):
    """Convert ``(symbol, seconds, price[, delay])`` tuples to archive rows with tick IDs starting at 0."""
    return [
        (
            tick_id,
            symbol,
            price,
            timestamp_at(seconds),
            timestamp_at((seconds or 0) + (delay[0] if delay else 0.05)),
        )
        for tick_id, (symbol, seconds, price, *delay) in enumerate(ticks)
    ]


def build_message_rows(messages, first_id=0):
    """Convert ``(arrival seconds, payload)`` pairs to topic rows in arrival order, serializing dicts as JSON."""

    def encode_payload(payload):
        text = json.dumps(payload) if isinstance(payload, dict) else payload
        return text.encode() if isinstance(text, str) else text

    sorted_messages = sorted(messages, key=lambda message: message[0])
    return [
        (
            message_id,
            message_id % 3,
            None,
            encode_payload(payload),
            timestamp_at(arrival),
        )
        for message_id, (arrival, payload) in enumerate(sorted_messages, first_id)
    ]


def build_tick_message(symbol, seconds, price, delay=0.05):
    return seconds + delay, {
        "symbol": symbol,
        "price": price,
        "event_time": iso_timestamp_at(seconds),
    }


def build_stats_message(symbol, seconds, windows, delay=10.5):
    return seconds + delay, {
        "timestamp": iso_timestamp_at(seconds),
        "symbol": symbol,
        "windows": windows,
    }


def build_score_message(symbol, seconds, scores, delay=20.5):
    """Build a z-score message from the ``(window, score)`` pairs in ``scores``."""
    entries = [{"window": window, "zscore_price": score} for window, score in scores]
    return seconds + delay, {
        "timestamp": iso_timestamp_at(seconds),
        "symbol": symbol,
        "zscores": entries,
    }


def collect_sorted_rows(df, *columns):
    """Collect the given columns (all by default) as sorted tuples, with timestamps in UTC and nulls last."""
    rows = [
        tuple(row.values())
        for row in df.select(*columns or df.columns).toArrow().to_pylist()
    ]
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])
