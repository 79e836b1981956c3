"""Store a corpus as files of bit-packed token ids that training jobs can read with numpy.

The output folder contains ``shards/*.bin`` and the Parquet table ``index``. A shard has an 8-byte header (``TOKBITS``
and the id bit width), followed by blocks of ids packed by :mod:`tickloom.llm.bit_packing`. The index has one row per
document: ``doc_id``, ``start`` (its global token offset), ``n_tokens``, ``file``, ``block_offset``
(the byte offset of its block) and ``block_start`` (its token offset within that block).

Each task attempt writes to a unique file name, and the index, which Spark commits, is the source of truth for which
files are valid. A lost executor can therefore leave an orphaned file, but cannot corrupt the dataset.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from tickloom.llm.bit_packing import GROUP_SIZE, min_bit_width, pack, unpack
from tickloom.llm.portions import rechunk_batches
from tickloom.llm.ragged import (
    list_array,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    string_array,
)
from tickloom.llm.token_encoder import TokenEncoder
from tickloom.sources.storage import (
    exists,
    get_qualified_uri,
    make_directory,
    materialize,
)

_MAGIC = b"TOKBITS"
_BLOCK_TEXT_BYTES = 2 * 2**20
_INDEX_SCHEMA = "doc_id long, start long, n_tokens long, file string, block_offset long, block_start long"


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_file: str, end_id: int
) -> None:
    """Tokenize each full text, append ``end_id``, and write the token ids in ascending ``doc_id`` order.

    Null texts are treated as empty. Rows with a null id sort first, and rows with duplicate ids are all written,
    ordered by text hash. Other columns are ignored, and empty input produces an empty index. ``folder`` must not
    already contain token files, and must be accessible to both Spark and pyarrow from every executor.
    """
    spark = docs.sparkSession
    if exists(spark, f"{folder}/index"):
        raise FileExistsError(f"{folder} already holds token files")
    make_directory(spark, f"{folder}/shards")
    write_shard = partial(
        _write_shard,
        get_qualified_uri(spark, f"{folder}/shards"),
        TokenEncoder(tokenizer_file),
        end_id,
    )
    keyed_docs = docs.select(
        col("doc_id").cast("long"), xxhash64("text").alias("tie_break"), "text"
    )
    sorted_docs = keyed_docs.repartitionByRange(
        "doc_id", "tie_break"
    ).sortWithinPartitions("doc_id", "tie_break")
    entries = materialize(sorted_docs.mapInArrow(write_shard, _INDEX_SCHEMA))

    # The unpartitioned window and the broadcast only handle one row per shuffle partition.
    shard_sizes = entries.groupBy("file").agg(F.sum("n_tokens").alias("size"))
    shard_offset = F.sum("size").over(Window.orderBy("file")) - col("size")
    with_offsets = entries.join(
        broadcast(shard_sizes.select("file", shard_offset.alias("before"))), "file"
    )
    index = with_offsets.withColumn("start", col("start") + col("before")).select(
        entries.columns
    )
    index.write.parquet(f"{folder}/index")


def read_token_files(
    spark: SparkSession, folder: str, where: Column | None = None, raw: bool = False
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` and ``ids`` (an array, or little-endian uint32 bytes if ``raw``).

    ``where`` filters the index. Only the byte range from the first to the last matching document of a block is read.
    """
    index = spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")
    if where is not None:
        index = index.filter(where)
    # The index is tiny compared to the token data it references, so Spark must not coalesce its partitions by size.
    blocks = index.repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions")), "file", "block_offset"
    )
    read_documents = partial(
        _read_documents, get_qualified_uri(spark, f"{folder}/shards"), raw
    )
    schema = f"doc_id long, start long, ids {'binary' if raw else 'array<int>'}"
    return blocks.sortWithinPartitions("start").mapInArrow(read_documents, schema)


def read_ids(shard_uri: str, block_offset: int, start: int, count: int) -> np.ndarray:
    """Read ``count`` ids from a block, beginning at token offset ``start``. Provides random access without Spark."""
    file_system, path = FileSystem.from_uri(shard_uri)
    skipped_groups, skipped_ids = divmod(start, GROUP_SIZE)
    n_groups = -(-(skipped_ids + count) // GROUP_SIZE)
    with file_system.open_input_file(path) as shard:
        header = shard.read(len(_MAGIC) + 1)
        if header[:-1] != _MAGIC:
            raise ValueError(f"{shard_uri} is no file of packed token ids")
        bit_width = header[-1]
        packed = shard.read_at(
            n_groups * bit_width, block_offset + skipped_groups * bit_width
        )
    if len(packed) < n_groups * bit_width:
        raise EOFError(f"{shard_uri} ends before the ids asked for")
    return unpack(packed, bit_width)[skipped_ids : skipped_ids + count]


def _write_shard(
    shards_uri: str,
    encoder: TokenEncoder,
    end_id: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    blocks = rechunk_batches(batches, _BLOCK_TEXT_BYTES)
    if (first_block := next(blocks, None)) is None:
        return
    bit_width = min_bit_width(max(encoder.vocabulary_size, end_id + 1))
    file_name = f"{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}.bin"
    file_system, path = FileSystem.from_uri(f"{shards_uri}/{file_name}")
    with file_system.open_output_stream(path) as shard:
        shard.write(_MAGIC + bytes([bit_width]))
        tokens_written = 0
        for block in chain([first_block], blocks):
            ids, offsets = encoder.encode(block["text"])
            ids, offsets = np.insert(ids, offsets[1:], end_id), offsets + np.arange(
                len(offsets)
            )
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "start": tokens_written + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "file": pa.repeat(file_name, len(block)),
                    "block_offset": pa.repeat(shard.tell(), len(block)),
                    "block_start": offsets[:-1],
                }
            )
            shard.write(pack(ids, bit_width))
            tokens_written += len(ids)


def _read_documents(
    shards_uri: str, raw: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        block_token_offsets = (
            batch["start"].to_numpy() - batch["block_start"].to_numpy()
        )
        for low, high in pairwise(
            [*np.flatnonzero(run_start_mask(block_token_offsets)), len(batch)]
        ):
            block = batch[low:high]
            starts = block["block_start"].to_numpy()
            counts = block["n_tokens"].to_numpy()
            start = int(starts[0])
            end = int(starts[-1] + counts[-1])
            ids = read_ids(
                f"{shards_uri}/{block['file'][0]}",
                block["block_offset"][0].as_py(),
                start,
                end - start,
            )
            offsets = lengths_to_offsets(counts)
            if offsets[-1] < len(ids):
                ids = ids[concat_ranges(starts - start, counts)]
            if raw:
                column = (
                    string_array(ids.view(np.uint8), 4 * offsets)
                    .view(pa.large_binary())
                    .cast(pa.binary())
                )
            else:
                column = list_array(ids.view(np.int32), offsets)
            yield block.select(["doc_id", "start"]).append_column("ids", column)
