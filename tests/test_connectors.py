"""Test the options and records exchanged with mocked Kafka and MongoDB connectors.

All hosts and credentials are dummy values.
"""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from tests.tables import (
    timestamp_at,
    build_message_rows,
    micros_at,
    collect_sorted_rows,
    build_tick_message,
)
from tickloom.durations import Ladder
from tickloom.sources.messages import decode_ticks
from tickloom.sources.score_store import ParquetScoreStore, open_store
from tickloom.sources.topics import MESSAGE_SCHEMA, FolderTopic, Start, open_topic

TOPIC_URI = (
    "kafka://one.example:9092,two.example:9092/ticks?kafka.security.protocol=SSL"
)
BROKER_OPTIONS = {
    "kafka.bootstrap.servers": "one.example:9092,two.example:9092",
    "kafka.security.protocol": "SSL",
}
RECORD_SCHEMA = (
    "key string, value binary, headers array<struct<key: string, value: binary>>, "
    "partition int, offset bigint, timestamp timestamp"
)


@pytest.fixture
def saved(monkeypatch):
    """Capture the options and rows of every ``DataFrameWriter.save`` call."""
    calls = []
    monkeypatch.setattr(
        DataFrameWriter,
        "save",
        lambda writer, **options: calls.append(
            (options, collect_sorted_rows(writer._df))
        ),
    )
    return calls


def test_selects_connector_from_uri():
    assert open_topic("s3a://bucket/ticks") == FolderTopic("s3a://bucket/ticks")
    assert isinstance(open_store("/data/scores"), ParquetScoreStore)
    assert (
        open_store("/data/scores#price-").collection("1m")
        == "/data/scores/collection=price-1m"
    )
    with pytest.raises(ValueError, match="needs brokers and a topic"):
        open_topic("kafka://one.example:9092")
    with pytest.raises(ValueError, match="needs a database"):
        open_store("mongodb://db.example")


def mock_kafka_stream(spark, monkeypatch, records):
    """Mock Kafka reads with ``(key, value, headers)`` records timestamped at second 1.

    Return a dict that captures the reader options.
    """
    captured_options = {}

    def load(reader, **options):
        captured_options.update(options)
        return spark.createDataFrame(
            [(*record, 2, 7, timestamp_at(1)) for record in records], RECORD_SCHEMA
        )

    monkeypatch.setattr(DataStreamReader, "load", load)
    return captured_options


@pytest.mark.parametrize("start", Start)
def test_converts_kafka_records_to_messages(spark, monkeypatch, start):
    options = mock_kafka_stream(spark, monkeypatch, [("A", b"{}", None)])
    messages_df = open_topic(TOPIC_URI).stream(spark, "unused", start, 500)
    offset_options = {
        "startingOffsets": start.name.lower(),
        "maxOffsetsPerTrigger": 500,
    }
    assert options == {
        "format": "kafka",
        "subscribe": "ticks",
        "includeHeaders": "true",
        **offset_options,
        **BROKER_OPTIONS,
    }
    assert messages_df.dtypes == spark.createDataFrame([], MESSAGE_SCHEMA).dtypes
    assert collect_sorted_rows(messages_df) == [
        (2 * 2**48 + 7, 2, "A", b"{}", timestamp_at(1))
    ]


def test_publishes_messages_as_keyed_kafka_records(spark, saved):
    open_topic(TOPIC_URI).publish(
        spark.createDataFrame([(1, 0, "A", b"{}", timestamp_at(1))], MESSAGE_SCHEMA)
    )
    record = ("A", b"{}", [{"key": "due_at", "value": str(micros_at(1)).encode()}])
    assert saved == [
        (
            {"format": "kafka", "mode": "append", "topic": "ticks", **BROKER_OPTIONS},
            [record],
        )
    ]


def test_kafka_round_trip_preserves_arrival_time_of_old_tick(spark, saved, monkeypatch):
    open_topic(TOPIC_URI).publish(
        spark.createDataFrame(
            build_message_rows([build_tick_message("A", -3600, 5.0)]), MESSAGE_SCHEMA
        )
    )
    mock_kafka_stream(spark, monkeypatch, saved[0][1])
    ticks_df = decode_ticks(
        open_topic(TOPIC_URI).stream(spark, "unused", Start.EARLIEST, None)
    )
    assert collect_sorted_rows(ticks_df, "event_time", "received_at") == [
        (timestamp_at(-3600), timestamp_at(-3599.95))
    ]


def test_streaming_sink_sets_topic_and_broker_options(spark, monkeypatch, tmp_path):
    captured_options = {}
    monkeypatch.setattr(
        DataStreamWriter,
        "format",
        lambda writer, name: captured_options.update(format=name) or writer,
    )
    monkeypatch.setattr(
        DataStreamWriter,
        "options",
        lambda writer, **options: captured_options.update(options) or writer,
    )
    writer = open_topic(TOPIC_URI).sink(
        spark.readStream.schema(MESSAGE_SCHEMA).parquet(str(tmp_path))
    )
    assert captured_options == {"format": "kafka", "topic": "ticks", **BROKER_OPTIONS}
    assert writer._df.columns == ["key", "value", "headers"]


def test_writes_scores_to_per_window_collections_with_deterministic_ids(spark, saved):
    entries_df = spark.createDataFrame(
        [
            (7, 0, timestamp_at(1), "A", "30s", 1.5),
            (7, 1, timestamp_at(1), "A", "1m", None),
        ],
        "message_id long, entry_no int, event_time timestamp, symbol string, window_name string, zscore_price double",
    )
    open_store("mongodb://db.example/market", "loader:p@ss:word").append_batch(
        entries_df, "0", Ladder.parse("30s,1m")
    )
    assert {options["connection.uri"] for options, _ in saved} == {
        "mongodb://loader:p%40ss%3Aword@db.example/market"
    }
    assert {options["collection"]: rows for options, rows in saved} == {
        "zscore-30s": [("7-0", timestamp_at(1), "A", "30s", 1.5)],
        "zscore-1m": [("7-1", timestamp_at(1), "A", "1m", None)],
    }
