"""Score stores written by the streaming load job, with one collection of flat records per window length."""

from __future__ import annotations

from abc import ABC, abstractmethod
from urllib.parse import quote, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, concat_ws, lit, unix_micros

from tickloom.durations import Ladder
from tickloom.sources.storage import cached, make_directory, write_table

RECORD_SCHEMA = (
    "timestamp timestamp_ltz, symbol string, window string, zscore_price double"
)


class ScoreStore(ABC):
    @abstractmethod
    def append_batch(
        self, entries: DataFrame, batch_name: str, window_set: Ladder
    ) -> None:
        """Append a micro-batch of flattened score entries. Retries with the same ``batch_name`` are idempotent.

        Entries have either a ``message_id`` and an ``entry_no``, or the ``source_id`` of their tick, which is stored.
        """


def open_store(uri: str, credentials: str | None = None) -> ScoreStore:
    """Open a MongoDB store (``mongodb://host/database``, with optional ``user:password``) or a Parquet directory.

    The URI may end in ``#prefix`` to name the collections ``<prefix><window>``. A Parquet store takes its
    credentials from Spark's file system settings.
    """
    uri, *prefix = uri.split("#", 1)
    if urlsplit(uri).scheme in ("mongodb", "mongodb+srv"):
        return MongoScoreStore(uri, credentials, *prefix)
    return ParquetScoreStore(uri, *prefix)


def _record_columns(entries: DataFrame) -> list[Column]:
    return [
        col("event_time").alias("timestamp"),
        col("symbol"),
        col("window_name").alias("window"),
        col("zscore_price"),
        *([col("source_id")] if "source_id" in entries.columns else []),
    ]


class ParquetScoreStore(ScoreStore):
    """Stores each collection as an independently readable Parquet partition, ``collection=<prefix><window>``."""

    def __init__(self, path: str, prefix: str = "") -> None:
        self._path = path
        self._prefix = prefix

    def collection(self, window: str) -> str:
        return f"{self._path}/collection={self._prefix}{window}"

    def append_batch(
        self, entries: DataFrame, batch_name: str, window_set: Ladder
    ) -> None:
        for window in window_set.names:
            make_directory(entries.sparkSession, self.collection(window))
        collection = concat(lit(self._prefix), "window_name").alias("collection")
        records = entries.select(
            *_record_columns(entries), collection, lit(batch_name).alias("batch")
        )
        # Keep one file open per collection so that tasks don't have to buffer and sort their records.
        write_table(
            records,
            self._path,
            ["collection", "batch"],
            keep_other_partitions=True,
            open_files=len(window_set.names),
        )

    def read(self, spark: SparkSession, *, with_sources: bool = False) -> DataFrame:
        """Read all collections as score rows. ``with_sources`` adds ``source_id``, null where none was stored."""
        schema = f"source_id bigint, {RECORD_SCHEMA}" if with_sources else RECORD_SCHEMA
        records = spark.read.schema(schema).parquet(
            self._path, recursiveFileLookup=True
        )
        return records.withColumnsRenamed(
            {"timestamp": "event_time", "window": "window_name"}
        )


class MongoScoreStore(ScoreStore):
    """Stores scores in MongoDB collections named ``<prefix><window>``. Requires the MongoDB Spark connector.

    Document IDs are derived from the message ID and entry index, or from the batch name and tick,
    so a retried batch upserts the same documents.
    """

    def __init__(
        self, uri: str, credentials: str | None = None, prefix: str = "zscore-"
    ) -> None:
        self._prefix = prefix
        parts = urlsplit(uri)
        if not parts.path.strip("/"):
            raise ValueError(
                "a MongoDB address needs a database: mongodb://host/database"
            )
        if credentials:
            userinfo = ":".join(
                quote(part, safe="") for part in credentials.split(":", 1)
            )
            parts = parts._replace(netloc=f"{userinfo}@{parts.netloc}")
        self._options = {
            "connection.uri": parts.geturl(),
            "database": parts.path.strip("/"),
        }

    def append_batch(
        self, entries: DataFrame, batch_name: str, window_set: Ladder
    ) -> None:
        if "source_id" in entries.columns:
            document_id = concat_ws(
                "-", lit(batch_name), "source_id", unix_micros("event_time")
            )
        else:
            document_id = concat_ws("-", "message_id", "entry_no")
        documents = entries.select(document_id.alias("_id"), *_record_columns(entries))
        with cached(documents):
            for window in window_set.names:
                documents.filter(col("window") == window).write.save(
                    format="mongodb",
                    mode="append",
                    collection=self._prefix + window,
                    **self._options,
                )
