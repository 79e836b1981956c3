"""Exact deduplication by progressive refinement, using only built-in Spark SQL functions.

Duplicate candidates are narrowed down by text length and then by a hash of the text prefix. Only the remaining
candidates are hashed in full. Null text is treated as an empty string.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    max_by,
    octet_length,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from tickloom.llm.joins import BloomFilter, unique_column_name, with_group_aggregates
from tickloom.sources.storage import materialize

PREFIX_CHARS = 256


def find_exact_duplicates(
    docs: DataFrame, prefix_chars: int = PREFIX_CHARS
) -> DataFrame:
    """Annotate every row with ``keep_id``, ``group_size`` and ``kept``, and drop the ``text`` column.

    Among rows with identical text, the largest ``doc_id`` is kept, with null ids sorting lowest. Rows with the
    same id and text each count towards ``group_size`` and get the same result. Other columns pass through,
    unless they share a name with one of the three output columns. Empty input produces empty output.
    """
    docs = docs.drop("keep_id", "group_size", "kept")
    hash_col = unique_column_name(docs, "content")
    flagged = _build_candidate_filter(docs, prefix_chars).mark(
        docs, hash_col, *_candidate_key(prefix_chars)
    )
    hashed = materialize(
        flagged.withColumn(hash_col, when(col(hash_col), _full_hash())).drop("text")
    )
    aggregates = {"keep_id": F.max("doc_id"), "group_size": count("*")}
    candidates = with_group_aggregates(
        hashed.filter(col(hash_col).isNotNull()), [hash_col], aggregates
    )
    unique_docs = hashed.filter(col(hash_col).isNull()).withColumns(
        {"keep_id": col("doc_id"), "group_size": lit(1)}
    )
    return (
        unique_docs.unionByName(candidates)
        .drop(hash_col)
        .withColumn("kept", col("doc_id").eqNullSafe(col("keep_id")))
    )


def drop_exact_duplicates(
    docs: DataFrame, prefix_chars: int = PREFIX_CHARS
) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest ``doc_id`` and preserving the input columns.

    Null ids sort lowest. If several rows have the same id and text, only one is kept. Only duplicate candidates
    are shuffled, and each task emits at most one row per text.
    """
    candidates, unique_docs = _build_candidate_filter(docs, prefix_chars).split(
        docs, *_candidate_key(prefix_chars)
    )
    hashed = candidates.select(_full_hash().alias("content"), struct("*").alias("row"))
    deduplicated = hashed.groupBy("content").agg(
        max_by("row", struct("row.doc_id")).alias("row")
    )
    return unique_docs.union(deduplicated.select("row.*"))


def _build_candidate_filter(docs: DataFrame, prefix_chars: int) -> BloomFilter:
    """Build a Bloom filter of the (length, prefix hash) keys shared by multiple documents."""
    doc_keys = materialize(docs.select(*_candidate_key(prefix_chars)))
    same_length, _ = BloomFilter(_shared(doc_keys, "length")).split(doc_keys, "length")
    return BloomFilter(materialize(_shared(same_length, "length", "prefix")))


def _shared(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).count().filter(col("count") > 1).select(*keys)


def _candidate_key(prefix_chars: int) -> tuple[Column, Column]:
    return octet_length(_text_or_empty()).alias("length"), xxhash64(
        substring(_text_or_empty(), 1, prefix_chars)
    ).alias("prefix")


def _full_hash() -> Column:
    return unhex(sha2(_text_or_empty(), 256))


def _text_or_empty() -> Column:
    return coalesce("text", lit(""))
