"""CLI jobs that run the text operators on Parquet tables. Jobs fail if the output already exists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from tickloom.cli import build_parser, run_command
from tickloom.llm import (
    decontamination,
    near_dedup,
    substring_dedup,
    token_counts,
    toxicity,
    url_filter,
)
from tickloom.llm.exact_dedup import drop_exact_duplicates
from tickloom.llm.html_extraction import extract_main_text
from tickloom.llm.piece_encoding import N_BEST, decode_pieces, encode_pieces
from tickloom.llm.piece_model import PieceModel
from tickloom.llm.portions import SMALL_BATCH_CONFIG
from tickloom.llm.saved_models import load_chain, load_url_model, save_model
from tickloom.llm.token_files import write_token_files


def fit_url_filter(
    spark: SparkSession,
    labelled: str,
    model: str,
    max_urls: int = url_filter.MAX_TRAINING_URLS,
) -> None:
    """Train and save a boosted tree model from a table with ``url`` and ``blocked`` columns."""
    save_model(
        spark, url_filter.fit_url_model(spark.read.parquet(labelled), max_urls), model
    )


def filter_urls(
    spark: SparkSession,
    pages: str,
    model: str,
    output: str,
    rules: str | None = None,
    threshold: float = 0.5,
) -> None:
    """Filter pages by URL using a rules table, falling back to the saved model."""
    rule_table = spark.read.parquet(rules) if rules else []
    classified = url_filter.classify_urls(
        spark.read.parquet(pages), rule_table, load_url_model(spark, model), threshold
    )
    classified.filter(col("verdict") == "allow").write.parquet(output)


def extract_articles(spark: SparkSession, pages: str, output: str) -> None:
    """Extract the main text of each web page, using the page id as the document id."""
    extract_main_text(spark.read.parquet(pages)).withColumn(
        "doc_id", col("page_id")
    ).write.parquet(output)


def fit_toxicity(
    spark: SparkSession,
    documents: str,
    labels: str,
    categories: Sequence[str],
    model: str,
    max_rows: int = toxicity.MAX_TRAINING_ROWS,
) -> None:
    """Train and save a classifier chain on the given binary label columns, in the order listed."""
    chain = toxicity.fit_chain(
        spark.read.parquet(documents), spark.read.parquet(labels), categories, max_rows
    )
    save_model(spark, chain, model)


def filter_toxic(
    spark: SparkSession,
    documents: str,
    model: str,
    categories: Sequence[str],
    output: str,
    threshold: float = 0.5,
) -> None:
    """Drop documents that the saved classifier chain flags in any of the given categories."""
    chain = load_chain(spark, model)
    toxicity.drop_toxic(
        spark.read.parquet(documents), chain, categories, threshold
    ).write.parquet(output)


def dedup_exact(spark: SparkSession, documents: str, output: str) -> None:
    """Remove exact duplicates, keeping one document per distinct text."""
    drop_exact_duplicates(spark.read.parquet(documents)).write.parquet(output)


def dedup_near(
    spark: SparkSession,
    documents: str,
    output: str,
    threshold: float = near_dedup.THRESHOLD,
) -> None:
    """Remove near duplicates, keeping one document per cluster of similar texts."""
    near_dedup.drop_near_duplicates(
        spark.read.parquet(documents), threshold
    ).write.parquet(output)


def dedup_passages(
    spark: SparkSession,
    documents: str,
    output: str,
    window: int = substring_dedup.WINDOW_WORDS,
) -> None:
    """Remove long passages that already appear in an earlier document."""
    substring_dedup.remove_duplicate_substrings(
        spark.read.parquet(documents), window
    ).write.parquet(output)


def decontaminate(
    spark: SparkSession,
    documents: str,
    benchmark: str,
    output: str,
    window: int = decontamination.WINDOW_WORDS,
) -> None:
    """Drop documents that contain benchmark text."""
    docs = spark.read.parquet(documents)
    items = spark.read.parquet(benchmark)
    decontamination.drop_contaminated(docs, items, window).write.parquet(output)


def encode(
    spark: SparkSession, documents: str, model: str, output: str, n_best: int = N_BEST
) -> None:
    """Replace each text with its n-best SentencePiece segmentations."""
    encode_pieces(spark.read.parquet(documents), PieceModel(model), n_best).drop(
        "text"
    ).write.parquet(output)


def decode(spark: SparkSession, encoded: str, model: str, output: str) -> None:
    """Decode each document's token ids back into text."""
    text = decode_pieces("ids", PieceModel(model)).alias("text")
    spark.read.parquet(encoded).select("doc_id", text).write.parquet(output)


def count_tokens(spark: SparkSession, documents: str, model: str, output: str) -> None:
    """Replace each text with its SentencePiece token count."""
    token_counts.count_tokens(spark.read.parquet(documents), PieceModel(model)).drop(
        "text"
    ).write.parquet(output)


def pack_tokens(
    spark: SparkSession, documents: str, tokenizer: str, end_id: int, output: str
) -> None:
    """Write documents as files of bit-packed token ids, along with an index."""
    write_token_files(spark.read.parquet(documents), output, tokenizer, end_id)


JOBS = [
    fit_url_filter,
    filter_urls,
    extract_articles,
    fit_toxicity,
    filter_toxic,
    dedup_exact,
    dedup_near,
    dedup_passages,
    decontaminate,
    encode,
    decode,
    count_tokens,
    pack_tokens,
]


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser(
        "python -m tickloom.llm", "Prepare text for language models.", JOBS
    )
    run_command(parser.parse_args(argv), SMALL_BATCH_CONFIG)
