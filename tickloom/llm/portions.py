"""Helpers for running vectorised code over texts in chunks of bounded byte size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from tickloom.llm.ragged import lengths_to_offsets, run_start_mask

# Vectorised code uses about 30 bytes of memory per byte of text, and is fastest when that fits in the CPU cache.
CHUNK_BYTES = 2**20
# By default Spark sends 64 MB batches to Python, and both sides hold several off-heap copies of each batch.
SMALL_BATCH_CONFIG = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}


def compute_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> list[slice]:
    """Return slices that divide ``texts`` into chunks of about ``chunk_bytes`` bytes. A single text is never split."""
    byte_offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[
        :-1
    ]
    chunk_starts = np.flatnonzero(run_start_mask(byte_offsets // chunk_bytes)).tolist()
    return [slice(start, end) for start, end in pairwise([*chunk_starts, len(texts)])]


def rechunk_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split each batch into batches with about ``chunk_bytes`` bytes in the ``text`` column."""
    for batch in batches:
        for chunk_slice in compute_chunk_slices(batch["text"], chunk_bytes):
            yield batch[chunk_slice]


def make_text_udf(
    kernel: Callable[..., pa.Array], schema: str, chunk_bytes: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``kernel`` chunk by chunk. The UDF's first argument must be a text column."""

    def apply(*columns: pa.Array) -> pa.Array:
        chunks = [
            [column[chunk_slice] for column in columns]
            for chunk_slice in compute_chunk_slices(columns[0], chunk_bytes)
        ]
        return pa.concat_arrays([kernel(*chunk) for chunk in chunks])

    # Mark the UDF nondeterministic so Spark doesn't inline it into filters on its result and evaluate it twice.
    return arrow_udf(apply, schema).asNondeterministic()
