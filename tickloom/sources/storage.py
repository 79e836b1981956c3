"""Parquet tables and scratch space on any file system that Spark can access."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tickloom.session import is_local, settings

# Spark's default timestamp encoding has no column statistics, which prevents data skipping on time filters.
PARQUET_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}
# Without this, a materialized result's shuffle files stay on disk until garbage collection cleans them up.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_ROW_GROUP_BYTES = 128 * 2**20
# Matches what Spark writes to a table directory: marker files, data files and partitions.
_TABLE_ENTRY_PATTERN = re.compile(r"[_.]|part-|\w+=")

_scratch_dirs: ContextVar[list[str]] = ContextVar("short_lived_folders")


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` with its scheme and authority, as required by non-Spark readers."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, source)
    if not file_system.rename(hadoop_path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"{source} could not be moved to {target}")


def make_directory(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` to a marker file, overwriting any existing content."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_marker(spark: SparkSession, path: str) -> str:
    """Read a marker file written by :func:`write_note`, or return an empty string if it doesn't exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return ""
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def scratch_folder(spark: SparkSession) -> str:
    """Create a scratch directory under ``spark.checkpoint.dir`` that is deleted when the application exits."""
    path = f"{_get_checkpoint_dir(spark).rstrip('/')}/tickloom-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    _scratch_dirs.get([]).append(path)
    return path


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch directories created in a ``with`` block on exit, so long-running jobs don't leak them."""
    directories: list[str] = []
    token = _scratch_dirs.set(directories)
    try:
        yield
    finally:
        _scratch_dirs.reset(token)
        for directory in directories:
            file_system, hadoop_path = _resolve_hadoop_path(spark, directory)
            file_system.delete(hadoop_path, True)
            file_system.cancelDeleteOnExit(hadoop_path)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    context = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tickloom-"))
    return context.getCheckpointDir()


def parquet_options(rows: DataFrame) -> dict[str, str]:
    """Return Parquet writer options tuned to the schema of ``rows``.

    Quoted prices repeat, but computed values and messages have high cardinality, and dictionary encoding them
    nearly doubles the write cost. Zstandard compresses payloads to half of Snappy's size at the same speed.
    """
    dtypes = dict(rows.drop("price").dtypes)
    options = {
        f"parquet.enable.dictionary#{name}": "false"
        for name in dtypes
        if dtypes[name] in ("double", "binary")
    }
    if "payload" in dtypes:
        options |= {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}
        options |= {
            f"parquet.enable.dictionary#{name}": "false"
            for name in ("message_id", "received_at")
        }
    return options


def write_table(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    *,
    keep_other_partitions: bool = False,
    open_files: int = 0,
) -> DataFrame:
    """Overwrite the table at ``path``, or only the partitions present in ``rows``, and read it back.

    With ``open_files``, each task writes to that many partitions concurrently instead of sorting its rows
    by partition. The writers share one row group's memory budget. A path containing anything other than a
    Spark-written table is rejected, so that a mistyped output path can't destroy unrelated files.
    """
    spark = rows.sparkSession
    _require_replaceable(spark, path)
    overwrite_mode = "dynamic" if keep_other_partitions else "static"
    writer = rows.write.options(
        partitionOverwriteMode=overwrite_mode, **parquet_options(rows)
    )
    write_settings = dict(PARQUET_SETTINGS)
    if open_files:
        writer = writer.option("parquet.block.size", _ROW_GROUP_BYTES // open_files)
        # Spark falls back to sorting as soon as it has this many files open.
        write_settings["spark.sql.maxConcurrentOutputFileWriters"] = str(open_files + 1)
    with settings(spark, write_settings):
        writer.parquet(path, mode="overwrite", partitionBy=list(partition_by))
    table = spark.read.schema(rows.schema).parquet(path)
    return table.select(rows.columns) if partition_by else table


def table_sink(rows: DataFrame, path: str) -> DataStreamWriter:
    """Return an exactly-once Parquet stream writer. The directory is created up front so that readers can start."""
    make_directory(rows.sparkSession, path)
    return rows.writeStream.format("parquet").options(
        path=path, **parquet_options(rows)
    )


def _require_replaceable(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return
    names = (entry.getPath().getName() for entry in file_system.listStatus(hadoop_path))
    if unexpected_entry := next(
        (name for name in names if not _TABLE_ENTRY_PATTERN.match(name)), None
    ):
        raise FileExistsError(
            f"{path} is not a table that can be replaced: it holds {unexpected_entry}"
        )


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage and read them back, so that the result survives executor loss."""
    with settings(rows.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        return write_table(rows, f"{scratch_folder(rows.sparkSession)}/rows")


def materialize_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate scratch tables."""
    output_dir = scratch_folder(spark)
    with short_lived_scratch(spark):
        return write_table(compute(), f"{output_dir}/rows")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block, e.g. to write them to multiple sinks."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def update_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    change: Callable[[DataFrame], DataFrame],
    partition_by: Sequence[str] = (),
    *,
    keep_other_partitions: bool = True,
) -> DataFrame:
    """Apply ``change`` to a table, creating the table if needed, and read it back.

    ``change`` maps the existing rows to the new ones; for a partitioned table it only needs to return
    the partitions to overwrite. The new rows are staged in a write-ahead journal next to the table,
    and a journal left pending by an interrupted update is replayed first. Concurrent writers are
    not supported.
    """
    journal_dir = f"{path.rstrip('/')}.journal"

    def apply_journal() -> DataFrame:
        is_partial = (
            bool(partition_by)
            and read_marker(spark, f"{journal_dir}/status") == "pending"
        )
        rows = spark.read.schema(schema).parquet(f"{journal_dir}/rows")
        if partition_by:
            rows = rows.hint("rebalance", *partition_by)
        table = write_table(rows, path, partition_by, keep_other_partitions=is_partial)
        write_note(spark, f"{journal_dir}/status", "applied")
        return table

    if read_marker(spark, f"{journal_dir}/status").startswith("pending"):
        apply_journal()
    make_directory(spark, path)
    write_table(change(spark.read.schema(schema).parquet(path)), f"{journal_dir}/rows")
    write_note(
        spark,
        f"{journal_dir}/status",
        "pending" if keep_other_partitions else "pending as a whole",
    )
    return apply_journal()
