"""Topics: ordered logs of keyed messages, backed by Kafka or a directory of Parquet files.

Every topic is read with the ``MESSAGE_SCHEMA`` envelope and accepts messages produced by the
encoders in :mod:`tickloom.sources.messages`.
"""

from __future__ import annotations

import hashlib
from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass
from enum import StrEnum
from typing import ClassVar
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    get,
    lit,
    shiftleft,
    struct,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import DataStreamWriter

from tickloom.sources.storage import (
    exists,
    is_file,
    materialize,
    read_marker,
    table_sink,
    write_note,
    write_table,
)

MESSAGE_SCHEMA = "message_id bigint, partition_no int, message_key string, payload binary, received_at timestamp_ltz"
CLOCK = "clock"

# A Kafka message ID packs the offset into this many low bits and the partition into the high bits.
_OFFSET_BITS = 48
# Kafka header holding the producer-assigned due time, as a decimal string of epoch microseconds.
_DUE_HEADER = "due_at"


class Start(StrEnum):
    """Where a stream begins when it has no checkpoint."""

    EARLIEST = "earliest"
    LATEST = "latest"


class Feed(ABC):
    """A source of records that arrive over time, readable in batch or as a stream."""

    @abstractmethod
    def read(self, spark: SparkSession) -> DataFrame:
        """Read all currently available records."""

    @abstractmethod
    def stream(
        self,
        spark: SparkSession,
        checkpoint: str,
        start: Start,
        batch_limit: int | None,
    ) -> DataFrame:
        """Stream the feed, reading at most ``batch_limit`` files or Kafka messages per micro-batch."""


class Topic(Feed):
    """A writable feed of messages."""

    @abstractmethod
    def publish(self, messages: DataFrame) -> None:
        """Write the full output of a batch job."""

    @abstractmethod
    def publish_batch(self, messages: DataFrame, batch_name: str) -> None:
        """Append a micro-batch from ``foreachBatch``. ``batch_name`` must be unique per batch and stable across retries."""

    @abstractmethod
    def sink(self, messages: DataFrame) -> DataStreamWriter:
        """Return a stream writer that appends ``messages`` to the topic."""

    def stream_with_clock(
        self,
        spark: SparkSession,
        checkpoint: str,
        start: Start,
        batch_limit: int | None,
        is_unbounded: bool,
    ) -> DataFrame:
        """Stream the topic with a ``CLOCK`` column: the arrival time up to which it has been read as of each message.

        ``is_unbounded`` means that the reader continues past the currently available data.
        """
        return self.stream(spark, checkpoint, start, batch_limit).withColumn(
            CLOCK, col("received_at")
        )


def open_topic(address: str) -> Topic:
    """Open a Kafka topic (``kafka://host:port[,host:port]/name[?option=value]``) or a Parquet directory."""
    if not address.startswith("kafka://"):
        return FolderTopic(address)
    parts = urlsplit(address)
    name = parts.path.strip("/")
    if not parts.netloc or not name:
        raise ValueError(
            "a Kafka address needs brokers and a topic: kafka://host:port/name"
        )
    return KafkaTopic(
        name, {"kafka.bootstrap.servers": parts.netloc, **dict(parse_qsl(parts.query))}
    )


@dataclass(frozen=True)
class FolderFeed(Feed):
    """A feed backed by Parquet files that are added in arrival order."""

    path: str

    schema: ClassVar[str]
    arrival_column: ClassVar[str]
    id_column: ClassVar[str]

    def read(self, spark: SparkSession) -> DataFrame:
        return self._spread(self._stored(spark))

    def stream(
        self,
        spark: SparkSession,
        checkpoint: str,
        start: Start,
        batch_limit: int | None,
    ) -> DataFrame:
        reader = spark.readStream.schema(self.schema)
        if batch_limit:
            reader = reader.option("maxFilesPerTrigger", batch_limit)
        records = reader.parquet(self.path, recursiveFileLookup=True)
        return self._spread(records.filter(self._after_start(spark, checkpoint, start)))

    def _stored(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(self.schema).parquet(
            self.path, recursiveFileLookup=True
        )

    def _spread(self, records: DataFrame) -> DataFrame:
        """Repartition a single file, which may be one row group and so one task. Shuffling is far cheaper than parsing."""
        spark = records.sparkSession
        if not is_file(spark, self.path):
            return records
        return records.repartition(
            spark.sparkContext.defaultParallelism, "_metadata.row_index"
        )

    def _after_start(
        self, spark: SparkSession, checkpoint: str, start: Start
    ) -> Column:
        """Build a filter for records after the start position, which is saved on the first run so restarts lose no data."""
        arrival = unix_micros(self.arrival_column)
        record_id = col(self.id_column)
        marker_path = (
            f"{checkpoint}/start-{hashlib.sha256(self.path.encode()).hexdigest()[:16]}"
        )
        position = read_marker(spark, marker_path)
        if not position:
            backlog_end = (
                self.read(spark).agg(F.max(array(arrival, record_id))).first()[0]
                if start is Start.LATEST
                else None
            )
            position = (
                f"{backlog_end[0]} {backlog_end[1]}"
                if backlog_end
                else Start.EARLIEST.value
            )
            write_note(spark, marker_path, position)
        if position == Start.EARLIEST.value:
            return lit(True)
        last_arrival, last_record_id = map(int, position.split())
        return (arrival > last_arrival) | (
            (arrival == last_arrival) & (record_id > last_record_id)
        )


class PollLog(FolderFeed):
    """The log of polling requests to a price service."""

    schema = (
        "poll_id bigint, requested_symbol string, polled_at timestamp_ltz, "
        "status_code int, latency_ms int, response_body string"
    )
    arrival_column = "polled_at"
    id_column = "poll_id"


class FolderTopic(FolderFeed, Topic):
    """A topic backed by a Parquet directory. Streaming writes are exactly-once; batch jobs overwrite it.

    There is no broker timestamp, so ``received_at`` is the due time assigned by the producer.
    Historical data can therefore be replayed through the streaming jobs without counting as late.
    """

    schema = MESSAGE_SCHEMA
    arrival_column = "received_at"
    id_column = "message_id"

    def stream_with_clock(
        self,
        spark: SparkSession,
        checkpoint: str,
        start: Start,
        batch_limit: int | None,
        is_unbounded: bool,
    ) -> DataFrame:
        """Stream the topic with a ``CLOCK`` column that doesn't advance on a partially read commit.

        Each file may span its commit's whole time range. With a batch limit, a file's clock is therefore
        the earliest arrival across all files written at the same time or later. This requires listing the
        files up front, so unbounded readers ignore the limit and read whole commits instead.
        """
        if is_unbounded or not batch_limit:
            return super().stream_with_clock(
                spark, checkpoint, start, None, is_unbounded
            )
        file_name = col("_metadata.file_name")
        written_at = col("_metadata.file_modification_time").alias("written_at")
        files = (
            self._stored(spark)
            .groupBy(file_name.alias("file"), written_at)
            .agg(F.min("received_at").alias(CLOCK))
        )
        files = files.withColumn(
            CLOCK, F.min(CLOCK).over(Window.orderBy(desc("written_at")))
        )
        file_clocks = materialize(files.groupBy("file").agg(F.min(CLOCK).alias(CLOCK)))
        messages = self.stream(spark, checkpoint, start, batch_limit)
        return (
            messages.withColumn("file", file_name)
            .join(file_clocks, "file", "left")
            .drop("file")
        )

    def publish(self, messages: DataFrame) -> None:
        write_table(messages, self.path)

    def publish_batch(self, messages: DataFrame, batch_name: str) -> None:
        batch_dir = f"{self.path}/batch-{batch_name}"
        if not exists(messages.sparkSession, f"{batch_dir}/_SUCCESS"):
            write_table(messages, batch_dir)

    def sink(self, messages: DataFrame) -> DataStreamWriter:
        return table_sink(messages, self.path)


class KafkaTopic(Topic):
    """A Kafka topic. Requires Spark's Kafka connector, which provides at-least-once writes.

    As in :class:`FolderTopic`, ``received_at`` is the producer-assigned due time, so a backlog doesn't
    count as late. It is sent in a record header and falls back to the broker timestamp when absent.
    """

    def __init__(self, name: str, options: Mapping[str, str]) -> None:
        self._reading = {**options, "subscribe": name, "includeHeaders": "true"}
        self._writing = {**options, "topic": name}

    def read(self, spark: SparkSession) -> DataFrame:
        return self._as_messages(spark.read.load(format="kafka", **self._reading))

    def stream(
        self,
        spark: SparkSession,
        checkpoint: str,
        start: Start,
        batch_limit: int | None,
    ) -> DataFrame:
        offset_options = {"startingOffsets": start.value} | (
            {"maxOffsetsPerTrigger": batch_limit} if batch_limit else {}
        )
        return self._as_messages(
            spark.readStream.load(format="kafka", **offset_options | self._reading)
        )

    def publish(self, messages: DataFrame) -> None:
        self._as_records(messages).write.save(
            format="kafka", mode="append", **self._writing
        )

    def publish_batch(self, messages: DataFrame, batch_name: str) -> None:
        self.publish(messages)

    def sink(self, messages: DataFrame) -> DataStreamWriter:
        return (
            self._as_records(messages)
            .writeStream.format("kafka")
            .options(**self._writing)
        )

    @staticmethod
    def _as_messages(records: DataFrame) -> DataFrame:
        due_header = get(
            F.filter("headers", lambda header: header["key"] == _DUE_HEADER), 0
        )
        due_at = timestamp_micros(due_header["value"].cast("string").try_cast("bigint"))
        return records.select(
            (
                shiftleft(col("partition").cast("bigint"), _OFFSET_BITS) + col("offset")
            ).alias("message_id"),
            col("partition").alias("partition_no"),
            col("key").cast("string").alias("message_key"),
            col("value").alias("payload"),
            coalesce(due_at, "timestamp").alias("received_at"),
        )

    @staticmethod
    def _as_records(messages: DataFrame) -> DataFrame:
        due_at = unix_micros("received_at").cast("string").cast("binary")
        headers = array(struct(lit(_DUE_HEADER).alias("key"), due_at.alias("value")))
        return messages.select("message_key", "payload", headers).toDF(
            "key", "value", "headers"
        )
