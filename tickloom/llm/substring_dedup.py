"""Substring deduplication: remove long word sequences that occur in an earlier document, using relative Lempel-Ziv.

Parsing every document against every block of the corpus would be quadratic, so text is routed only to the block
that can contain its long factors. The *anchor* (minimizer) of a window of words is the minimum fingerprint of its
n-grams, and a *passage* is a run of consecutive windows with the same anchor. Identical windows have identical
anchors, so partitioning by anchor misses no duplicates.

Two steps bound the block size regardless of how often a text repeats. First, identical passages are deduplicated:
only the earliest document's is parsed, and each other copy becomes a single factor. Second, an anchor that is still
skewed, such as a boilerplate phrase in many different contexts, is split into individual windows that are
distributed separately, each yielding at most one factor.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, struct

from tickloom.llm.joins import split_by_id, unique_column_name, with_group_aggregates
from tickloom.llm.lempel_ziv import ReferenceBlock
from tickloom.llm.portions import rechunk_batches, make_text_udf
from tickloom.llm.ragged import (
    coverage_mask,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    string_array,
    struct_array,
    segment_sums,
)
from tickloom.llm.words import RollingHash, Words
from tickloom.operators.groups import map_groups
from tickloom.sources.storage import materialize, materialize_with_cleanup

WINDOW_WORDS = 50
MAX_ANCHOR_PASSAGES = 2_000

# The variant is a hash of the text that distinguishes rows with the same id. Starts and lengths are in words.
_SPAN_COLUMNS = ["doc_id", "variant", "start", "length"]
_SPAN_SCHEMA = "doc_id long, variant int, start long, length long"


def remove_duplicate_substrings(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    max_anchor_passages: int = MAX_ANCHOR_PASSAGES,
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization. Windows are matched against the original
    input, not the deduplicated text. Every row is returned with its updated ``text``, which preserves the spacing of
    the remaining words, plus ``n_words``, ``n_removed`` and ``removed`` (the ``start`` and ``length`` in words of
    each removed span). Existing columns with these names are overwritten.

    Null texts stay null. Rows with the same id are not deduplicated against each other, and rows with a null id are
    excluded from matching. Empty input returns an empty DataFrame. ``max_anchor_passages`` bounds per-task memory
    and does not affect the result.
    """
    docs = docs.drop("n_words", "n_removed", "removed")
    variant_col = unique_column_name(docs, "variant")
    spans_col = unique_column_name(docs, "cuts")

    def find_spans_by_document() -> DataFrame:
        texts = docs.select(
            col("doc_id").cast("long"), F.hash("text").alias("variant"), "text"
        ).dropna()
        spans = _find_duplicate_spans(texts, window, max_anchor_passages)
        return spans.groupBy("doc_id", "variant").agg(
            collect_set(struct("start", "length")).alias("cuts")
        )

    spans = materialize_with_cleanup(docs.sparkSession, find_spans_by_document).toDF(
        "doc_id", variant_col, spans_col
    )
    affected, unaffected = split_by_id(docs, spans)
    affected = (
        affected.withColumn(variant_col, F.hash("text"))
        .join(spans, ["doc_id", variant_col], "left")
        .drop(variant_col)
    )
    schema = "text string, n_words long, n_removed long, removed array<struct<start: long, length: long>>"
    all_docs = unaffected.unionByName(affected, allowMissingColumns=True)
    all_docs = all_docs.withColumn(
        spans_col, make_text_udf(_remove_spans, schema)("text", spans_col)
    )
    output_columns = {
        name: col(spans_col)[name]
        for name in ("text", "n_words", "n_removed", "removed")
    }
    return all_docs.withColumns(output_columns).drop(spans_col)


def _find_duplicate_spans(
    texts: DataFrame, window: int, max_anchor_passages: int
) -> DataFrame:
    def filter_to_shared_anchors(
        passages: DataFrame, **aggregates: Column
    ) -> DataFrame:
        aggregates["shared"] = F.min("doc_id") < F.max("doc_id")
        return with_group_aggregates(
            passages, ["anchor"], aggregates, having=col("shared")
        ).drop("shared")

    fingerprints = texts.mapInArrow(
        partial(_fingerprint_passages, window),
        f"{_SPAN_SCHEMA}, anchor long, content long",
    )
    passages = materialize(
        _flag_duplicates(
            materialize(filter_to_shared_anchors(materialize(fingerprints)))
        )
    )
    originals = filter_to_shared_anchors(
        passages.filter("NOT is_copy"), crowded=count("*") > max_anchor_passages
    )
    passages_agg = collect_set(struct("start", "length", "anchor", "crowded")).alias(
        "passages"
    )
    fetch_requests = materialize(
        originals.groupBy("doc_id", "variant").agg(passages_agg)
    )

    source_docs = split_by_id(texts, fetch_requests)[0].join(
        fetch_requests, ["doc_id", "variant"]
    )
    schema = f"{_SPAN_SCHEMA}, anchor long, content long, text string"
    fetched = materialize(
        source_docs.mapInArrow(partial(_fetch_passages, window), schema)
    )
    to_parse = fetched.filter("text IS NOT NULL").drop("content")
    factors = map_groups(
        to_parse, ["anchor"], "doc_id", partial(_parse_block, window), _SPAN_SCHEMA
    )
    skewed_windows = _flag_duplicates(
        fetched.filter("content IS NOT NULL").drop("text")
    )
    return factors.union(
        passages.unionByName(skewed_windows).filter("is_copy").select(_SPAN_COLUMNS)
    )


def _flag_duplicates(passages: DataFrame) -> DataFrame:
    with_first_id = with_group_aggregates(
        passages, ["anchor", "content"], {"first_id": F.min("doc_id")}
    )
    return with_first_id.withColumn("is_copy", col("doc_id") > col("first_id")).drop(
        "first_id", "content"
    )


def _fingerprint_passages(
    window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the span, anchor and content fingerprint of each passage."""
    ngram_size = max(window // 3, 1)
    ngrams_per_window = window - ngram_size + 1
    for batch in rechunk_batches(batches):
        words = Words(batch["text"])
        hasher = RollingHash(words)
        window_starts = concat_ranges(
            words.offsets[:-1], np.maximum(words.counts - window + 1, 0)
        )
        anchors = _sliding_minimum(
            hasher.of(np.arange(len(words) - ngram_size + 1), ngram_size),
            ngrams_per_window,
        )
        anchors = anchors[window_starts]
        window_idx = np.arange(len(window_starts))
        run_start = np.maximum.accumulate(
            window_idx * run_start_mask(anchors, window_starts - window_idx)
        )
        # The anchor never changes in periodic text, so cap runs at the maximum length they reach in other text.
        first_idx = np.flatnonzero((window_idx - run_start) % ngrams_per_window == 0)
        starts = window_starts[first_idx]
        lengths = np.diff(first_idx, append=len(window_starts)) + window - 1
        yield _build_span_batch(
            batch,
            words,
            starts,
            lengths,
            anchor=anchors[first_idx],
            content=hasher.of(starts, lengths),
        )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while step := min(current_width, width - current_width):
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _fetch_passages(
    window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the text of each requested passage, or one fingerprint per window if its anchor is skewed."""
    for batch in rechunk_batches(batches):
        words = Words(batch["text"])
        *passages, is_skewed = _flatten_spans(words, batch["passages"])

        starts, lengths, anchors = (column[~is_skewed] for column in passages)
        sizes = words.ends[starts + lengths - 1] - words.starts[starts]
        texts = string_array(
            words.data[concat_ranges(words.starts[starts], sizes)],
            lengths_to_offsets(sizes),
        ).cast(pa.string())
        fingerprints = pa.nulls(len(texts), pa.int64())
        yield _build_span_batch(
            batch,
            words,
            starts,
            lengths,
            anchor=anchors,
            content=fingerprints,
            text=texts,
        )

        if is_skewed.any():
            starts, lengths, anchors = (column[is_skewed] for column in passages)
            starts = concat_ranges(starts, lengths - window + 1)
            anchors = np.repeat(anchors, lengths - window + 1)
            fingerprints = RollingHash(words).of(starts, window)
            texts = pa.nulls(len(starts), pa.string())
            lengths = np.full_like(starts, window)
            yield _build_span_batch(
                batch,
                words,
                starts,
                lengths,
                anchor=anchors,
                content=fingerprints,
                text=texts,
            )


def _parse_block(
    window: int, passages: pa.RecordBatch, _anchor_no: np.ndarray
) -> Iterator[pa.RecordBatch]:
    words = Words(passages["text"])
    tokens = words.strings().dictionary_encode().indices.to_numpy()
    block = ReferenceBlock(tokens, words.offsets, passages["doc_id"].to_numpy())
    rows, starts, lengths = block.repeated_spans(window)
    parents = passages.select(["doc_id", "variant", "start"]).take(rows)
    yield pa.record_batch(
        [
            parents["doc_id"],
            parents["variant"],
            parents["start"].to_numpy() + starts,
            lengths,
        ],
        _SPAN_COLUMNS,
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove the words covered by ``spans``, along with their trailing whitespace."""
    words = Words(texts)
    starts, lengths = _flatten_spans(words, spans)
    removed_idx = np.flatnonzero(coverage_mask(starts, starts + lengths, len(words)))
    rows = np.searchsorted(words.offsets, removed_idx, "right") - 1
    run_starts = np.flatnonzero(
        run_start_mask(rows, removed_idx - np.arange(len(removed_idx)))
    )
    rows = rows[run_starts]
    starts = removed_idx[run_starts]
    lengths = np.diff(run_starts, append=len(removed_idx))
    span_offsets = np.searchsorted(starts, words.offsets)

    text_ends = words.bounds[1:] - 1
    byte_starts = words.starts[starts]
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[starts + lengths], text_ends[rows]
    )
    keep_mask = np.ones(len(words.data), bool)
    keep_mask[text_ends] = keep_mask[
        concat_ranges(byte_starts, byte_ends - byte_starts)
    ] = False
    sizes = (
        np.diff(words.bounds) - 1 - segment_sums(byte_ends - byte_starts, span_offsets)
    )
    return struct_array(
        text=pc.if_else(
            texts.is_valid(),
            string_array(words.data[keep_mask], lengths_to_offsets(sizes)),
            None,
        ),
        n_words=words.counts,
        n_removed=segment_sums(lengths, span_offsets),
        removed=list_array(
            struct_array(start=starts - words.offsets[rows], length=lengths),
            span_offsets,
        ),
    )


def _flatten_spans(words: Words, span_lists: pa.Array) -> list[np.ndarray]:
    """Flatten per-text span lists into one array per field, converting starts to batch-level word offsets."""
    starts, *other_fields = (
        field.to_numpy(zero_copy_only=False) for field in span_lists.flatten().flatten()
    )
    return [
        starts
        + np.repeat(
            words.offsets[:-1], span_lists.value_lengths().fill_null(0).to_numpy()
        ),
        *other_fields,
    ]


def _build_span_batch(
    batch: pa.RecordBatch,
    words: Words,
    starts: np.ndarray,
    lengths: np.ndarray,
    **extra_columns: np.ndarray | pa.Array,
) -> pa.RecordBatch:
    rows = np.searchsorted(words.offsets, starts, "right") - 1
    key_columns = {name: batch[name].take(rows) for name in ("doc_id", "variant")}
    return pa.record_batch(
        {
            **key_columns,
            "start": starts - words.offsets[rows],
            "length": lengths,
            **extra_columns,
        }
    )
