"""Detect benchmark contamination in a training corpus using suffix arrays.

Each task splits its documents into shards, builds a word-level suffix array per shard, and searches it for
every suffix of every benchmark item. The corpus is never shuffled, and words are compared exactly.

A word is a run of ASCII letters, digits and non-ASCII characters. Only A-Z are lowercased.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    expr,
    greatest,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tickloom.llm.joins import unique_column_name
from tickloom.llm.portions import make_text_udf
from tickloom.llm.ragged import (
    list_array,
    offsets_to_parent_indices,
    concat_ranges,
    run_start_mask,
    struct_array,
)
from tickloom.llm.suffix_array import SEPARATOR, SuffixArray, insert_separators
from tickloom.llm.words import ASCII_NON_ALPHANUMERIC, Words
from tickloom.sources.storage import materialize

WINDOW_WORDS = 10

_SHARD_BYTES = 4 * 2**20
# A task searches one benchmark block at a time, but keeps the token ids of all blocks in the pass in memory.
_BLOCK_BYTES = 4 * 2**20
_BLOCKS_PER_PASS = 16
_BENCHMARK_BUCKETS = 2**16


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = _BLOCK_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``matches`` and ``n_hit`` columns, replacing any existing columns with those names.

    A match is a maximal word sequence shared by a document and an item of ``benchmark`` (``item_id``, ``text``).
    It must span at least ``window`` words, or the whole item if that is shorter. Each match has a ``start`` in
    the document, a ``length``, an ``item_id`` and an ``item_start``. Lengths and zero-based offsets are measured
    in words. ``n_hit`` is the number of words covered by any match.

    Each row is checked on its own full text regardless of its id, and null text has no words. Duplicate items
    count once, items without an id match with a null ``item_id``, and items without words never match. Empty
    input produces empty output.

    Each pass over the corpus handles 16 benchmark blocks of ``block_bytes`` each (64 MB in total by default).
    Larger benchmarks need multiple passes, and the rows are materialized between them.
    """
    result_col = unique_column_name(docs, "found")
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    matches_type = f"array<struct<start: long, length: long, item_id: {id_type}, item_start: long>>"
    docs = docs.drop("n_words", "matches", "n_hit")
    docs = docs.withColumns({"n_words": lit(0), "matches": array().cast(matches_type)})
    for pass_index, blocks in enumerate(_iter_pass_blocks(benchmark, block_bytes)):
        if pass_index:
            docs = materialize(docs)
        search_shard = partial(_search_shard, blocks, window)
        search_udf = make_text_udf(
            search_shard, f"n_words long, matches {matches_type}", _SHARD_BYTES
        )
        results = {
            "n_words": col(result_col).n_words,
            "matches": sort_array(concat("matches", col(result_col).matches)),
        }
        docs = (
            docs.withColumn(result_col, search_udf("text"))
            .withColumns(results)
            .drop(result_col)
        )

    def accumulate_coverage(acc, match):
        max_end = greatest(acc.reach, match.start + match.length)
        return struct(
            (acc.hit + max_end - greatest(acc.reach, match.start)).alias("hit"),
            max_end.alias("reach"),
        )

    return docs.withColumn(
        "n_hit",
        aggregate(
            "matches", expr("struct(0L AS hit, 0L AS reach)"), accumulate_coverage
        ).hit,
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Drop rows in which :func:`find_contamination` finds a match, preserving the input columns."""
    annotated = find_contamination(
        docs.select("text", struct("*").alias("row")), benchmark, window
    )
    return annotated.filter(size("matches") == 0).select("row.*")


def _iter_pass_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[list[_BenchmarkBlock]]:
    """Yield the benchmark blocks for each pass over the corpus, loading only one pass at a time."""
    blocks = map(_BenchmarkBlock, _blocks(benchmark, block_bytes))
    while batch := list(islice(blocks, _BLOCKS_PER_PASS)):
        yield batch


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Yield the benchmark items in one or more blocks.

    Hash bucket sizes are computed first, and a block exceeds ``block_bytes`` by at most one bucket.
    """
    items = (
        benchmark.select("item_id", "text").filter(col("text").isNotNull()).distinct()
    )
    bucket = pmod(xxhash64("item_id", "text"), lit(_BENCHMARK_BUCKETS))
    first_bucket, total_bytes = 0, 0
    for bucket_id, bucket_bytes in sorted(
        items.groupBy(bucket).agg(F.sum(octet_length("text") + 8)).collect()
    ):
        if total_bytes >= block_bytes:
            yield items.filter(bucket.between(first_bucket, bucket_id - 1)).toArrow()
            first_bucket, total_bytes = bucket_id, 0
        total_bytes += bucket_bytes
    yield items.filter(bucket >= first_bucket).toArrow()


def _words(texts: pa.Array) -> Words:
    return Words(pc.ascii_lower(texts), ASCII_NON_ALPHANUMERIC)


class _BenchmarkBlock:
    """A block of benchmark items stored as a single dictionary-encoded word sequence."""

    def __init__(self, items: pa.Table) -> None:
        words = _words(items["text"].combine_chunks())
        self.item_ids = items["item_id"].combine_chunks()
        self.words = words.strings().dictionary_encode()
        self.offsets = words.offsets

    def numbers_in(self, vocabulary: pa.Array) -> np.ndarray:
        """Map each distinct word to its index in ``vocabulary``, or to ``SEPARATOR`` if it is missing."""
        return (
            pc.index_in(self.words.dictionary, value_set=vocabulary)
            .fill_null(SEPARATOR)
            .to_numpy()
        )


class _BenchmarkSuffixes:
    """A benchmark block re-encoded with a shard's token ids, plus the minimum match length at each position."""

    def __init__(self, block: _BenchmarkBlock, id_map: np.ndarray, window: int) -> None:
        self.window = window
        self.tokens, self.offsets = insert_separators(
            id_map[block.words.indices.to_numpy()], block.offsets
        )
        self.item = offsets_to_parent_indices(self.offsets)
        self.needed = np.minimum(np.diff(block.offsets), window).astype(np.int32)[
            self.item
        ]


def _search_shard(
    blocks: Sequence[_BenchmarkBlock], window: int, texts: pa.Array
) -> pa.Array:
    words = _words(texts)
    encoded = words.strings().dictionary_encode()
    id_maps = [block.numbers_in(encoded.dictionary) for block in blocks]
    tokens = encoded.indices.to_numpy()
    tokens, offsets = insert_separators(
        np.where(np.isin(tokens, np.concatenate(id_maps)), tokens, SEPARATOR),
        words.offsets,
    )
    suffix_array = SuffixArray(tokens)
    positions = []
    matches = []
    for block, id_map in zip(blocks, id_maps):
        queries = _BenchmarkSuffixes(block, id_map, window)
        position, length, origin = _filter_maximal_matches(
            queries, *_find_longest_matches(queries, suffix_array)
        )
        item = queries.item[origin]
        start = position - offsets[np.searchsorted(offsets, position, "right") - 1]
        item_start = origin - queries.offsets[item]
        positions.append(position)
        matches.append(
            struct_array(
                start=start,
                length=length,
                item_id=block.item_ids.take(item),
                item_start=item_start,
            )
        )
    positions = np.concatenate(positions)
    order = np.argsort(positions, kind="stable")
    matches_by_text = list_array(
        pa.concat_arrays(matches).take(order),
        np.searchsorted(positions[order], offsets),
    )
    return struct_array(n_words=words.counts, matches=matches_by_text)


def _find_longest_matches(
    queries: _BenchmarkSuffixes, suffix_array: SuffixArray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the longest match for each item and shard position, skipping those below the minimum length.

    Returns the shard positions, match lengths and start positions of the matching benchmark suffixes.
    """
    stride = len(suffix_array.tokens)

    def deduplicate_ranges(
        mask: np.ndarray, suffixes: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> tuple:
        """Deduplicate suffix array ranges per item, since repeated text in an item matches the same range."""
        keys, first_indices = np.unique(
            (queries.item[suffixes] * stride + low)[mask], return_index=True
        )
        return keys, (high - low)[mask][first_indices], suffixes[mask][first_indices]

    match_keys = [np.empty(0, np.int64)]
    matched_suffixes = [np.empty(0, np.int64)]
    all_suffixes = np.flatnonzero(queries.tokens != SEPARATOR)
    for length, suffixes, low, high in islice(
        suffix_array.narrow(queries.tokens, all_suffixes), queries.window
    ):
        at_min_length = queries.needed[suffixes] == length
        keys, sizes, _ = deduplicate_ranges(at_min_length, suffixes, low, high)
        match_keys.append(concat_ranges(keys, sizes))
        matched_suffixes.append(suffixes[at_min_length])

    match_keys = np.sort(np.concatenate(match_keys))
    lengths = np.zeros_like(match_keys)
    origins = np.zeros_like(match_keys)
    for length, suffixes, low, high in suffix_array.narrow(
        queries.tokens, np.concatenate(matched_suffixes)
    ):
        keys, sizes, suffixes = deduplicate_ranges(
            queries.needed[suffixes] <= length, suffixes, low, high
        )
        match_indices = concat_ranges(np.searchsorted(match_keys, keys), sizes)
        lengths[match_indices], origins[match_indices] = length, np.repeat(
            suffixes, sizes
        )
    return suffix_array.order[match_keys % stride], lengths, origins


def _filter_maximal_matches(
    queries: _BenchmarkSuffixes,
    position: np.ndarray,
    length: np.ndarray,
    origin: np.ndarray,
) -> tuple:
    """Drop matches that are a suffix of a longer match with the same item."""
    item = queries.item[origin]
    order = np.lexsort((position, item))
    maximal_indices = order[run_start_mask(item[order], (position + length)[order])]
    return position[maximal_indices], length[maximal_indices], origin[maximal_indices]
