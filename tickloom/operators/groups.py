"""Apply vectorized functions to sorted groups, batching many small groups per call."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64
from pyspark.sql.types import StructType

GroupFunction = Callable[[pa.RecordBatch, np.ndarray], Iterable[pa.RecordBatch]]

_KEY_HASH = "_key_hash"


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    function: GroupFunction,
    schema: StructType | str,
    partitions: int | None = None,
) -> DataFrame:
    """Repartition ``rows`` by ``keys`` and call ``function(batch, group_ids)`` on batches of complete groups.

    Within a batch, each group is contiguous and sorted by ``order``, and ``group_ids`` holds each row's
    zero-based group index. Unlike ``applyInArrow``, this makes one call per Arrow batch rather than per
    group, which matters when most groups are tiny. Each group is held in memory, so the caller must
    bound its size.

    Spark sorts only by a hash of the keys, which allows a radix sort with no row comparisons.
    Hash collisions are resolved within the batch.
    """
    keys = list(keys)

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _align_batches_to_groups(batches):
            yield from function(*sort_and_group_batch(batch, keys, order))

    shuffled = (
        rows.repartition(partitions, *keys) if partitions else rows.repartition(*keys)
    )
    hashed = shuffled.withColumn(_KEY_HASH, xxhash64(*keys))
    return hashed.sortWithinPartitions(_KEY_HASH).mapInArrow(map_partition, schema)


def sort_and_group_batch(
    batch: pa.RecordBatch, keys: Sequence[str], order: str
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return the batch sorted by group and then by ``order``, along with each row's group index."""
    codes = np.stack(
        [
            batch[key].dictionary_encode(null_encoding="encode").indices.to_numpy()
            for key in keys
        ]
    )
    sort_indices = np.lexsort((batch[order].to_numpy(), *codes))
    is_group_start = np.diff(codes.take(sort_indices, axis=1)).any(axis=0)
    return batch.take(sort_indices), np.append(0, np.cumsum(is_group_start))


def _align_batches_to_groups(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Move each batch boundary back to the previous group boundary, so that no group spans two batches."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        hashes = batch[_KEY_HASH].to_numpy()
        split_index = np.searchsorted(hashes, hashes[-1])
        if split_index:
            yield pa.concat_batches([*buffered, batch[:split_index]])
            buffered = []
        buffered.append(batch[split_index:])
    if buffered:
        yield pa.concat_batches(buffered)
