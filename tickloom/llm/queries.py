"""Queries that apply the text operators to a folder of tables. Each takes a Spark session and the folder path."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_sort,
    coalesce,
    col,
    crc32,
    expr,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
)

from tickloom.llm.decontamination import find_contamination
from tickloom.llm.exact_dedup import find_exact_duplicates
from tickloom.llm.html_extraction import extract_main_text
from tickloom.llm.near_dedup import find_near_duplicates
from tickloom.llm.piece_encoding import encode_pieces
from tickloom.llm.piece_model import PieceModel
from tickloom.llm.substring_dedup import remove_duplicate_substrings
from tickloom.llm.token_counts import count_tokens
from tickloom.llm.token_files import read_token_files, write_token_files
from tickloom.llm.toxicity import ClassifierChain, fit_chain, is_toxic, score_toxicity
from tickloom.sources.storage import scratch_folder

# The low-quality classifier comes first in the chain and feeds the second, but is not used to reject texts.
TOXIC_CATEGORIES = ["toxic"]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path to a file in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def load_default_piece_model() -> PieceModel:
    return PieceModel(resolve_tokenizer_path("piece_bpe_32k.model"))


def fit_toxicity_chain(spark: SparkSession, folder: str) -> ClassifierChain:
    """Fit a classifier chain on the labelled documents in ``folder``."""
    labels = read_table(spark, folder, "labels").withColumn(
        "low_quality", 1 - col("quality")
    )
    return fit_chain(
        read_table(spark, folder, "documents"),
        labels,
        ["low_quality", *TOXIC_CATEGORIES],
    )


def exact_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents with identical text, marking the largest id in each group as kept."""
    docs = _read_texts(spark, sf_dir).withColumn("text_sha256", _sha256(col("text")))
    return find_exact_duplicates(docs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise each document's benchmark overlap: matched words, matched items and the longest match."""
    contamination = find_contamination(
        _read_texts(spark, sf_dir), read_table(spark, sf_dir, "benchmark")
    )
    item_ids = array_sort(array_distinct(col("matches.item_id").cast("array<string>")))
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size(item_ids).cast("long").alias("n_items"),
        _sha256(array_join(item_ids, ",")).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        coalesce(array_max("matches.length"), lit(0)).alias("longest_match"),
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 50-word spans that occur in an earlier document, returning word counts and a hash of the remainder."""
    whitespace_pattern = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
    normalised_text = trim(regexp_replace("text", whitespace_pattern, " "))
    deduplicated = remove_duplicate_substrings(_read_texts(spark, sf_dir))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", _sha256(normalised_text).alias("kept_sha256")
    )


def packed_token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus as bit-packed token files, then read back each document's offset, token count and checksum."""
    folder = scratch_folder(spark)
    write_token_files(
        _read_texts(spark, sf_dir),
        folder,
        resolve_tokenizer_path("byte_bpe_50k.json"),
        end_id=0,
    )
    return read_token_files(spark, folder, raw=True).select(
        "doc_id",
        "start",
        expr("octet_length(ids) DIV 4").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def best_segmentations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's four best SentencePiece segmentations and whether the encoding is lossless."""
    return encode_pieces(_read_texts(spark, sf_dir), load_default_piece_model()).drop(
        "text"
    )


def unigram_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and likelihood under the unigram model."""
    return count_tokens(_read_texts(spark, sf_dir), load_default_piece_model()).drop(
        "text"
    )


def main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each web page's main text and the path of the element that contains it."""
    extracted = extract_main_text(
        read_table(spark, sf_dir, "pages").select("page_id", "url", "html")
    )
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted.select(
        "page_id", "url", "text", n_chars, "content_path", "by_consensus"
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity flag, along with its toxicity and low-quality probabilities."""
    scored = score_toxicity(
        _read_texts(spark, sf_dir), fit_toxicity_chain(spark, sf_dir)
    )
    toxic = is_toxic(TOXIC_CATEGORIES).alias("toxic")
    return scored.select(
        "doc_id", toxic, "toxic_probability", "low_quality_probability"
    )


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster documents at a shingle Jaccard threshold of 0.85, marking the smallest id in each component as kept."""
    return find_near_duplicates(_read_texts(spark, sf_dir), threshold=0.85)


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")


def _sha256(text: Column) -> Column:
    return sha2(coalesce(text, lit("")), 256)
