"""Training corpus pipeline: toxicity filtering, exact and near deduplication, decontamination, then tokenization.

Each stage takes a SparkSession, the previous stage's output, and the table directory. The four filter stages preserve
the input schema and row values, including any extra columns, and return an empty DataFrame for empty input.
Stages that run Python lower the session's Arrow batch size limit unless the caller has already set one;
:func:`run` restores it on exit.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickloom.llm.decontamination import drop_contaminated
from tickloom.llm.exact_dedup import drop_exact_duplicates
from tickloom.llm.near_dedup import drop_near_duplicates
from tickloom.llm.piece_encoding import encode_pieces
from tickloom.llm.portions import SMALL_BATCH_CONFIG
from tickloom.llm.queries import (
    TOXIC_CATEGORIES,
    fit_toxicity_chain,
    read_table,
    load_default_piece_model,
)
from tickloom.llm.toxicity import drop_toxic
from tickloom.session import apply_default_settings, settings
from tickloom.sources.storage import materialize_with_cleanup


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text is flagged by a classifier chain fitted on ``sf_dir`` labels. Null text counts as empty."""
    apply_default_settings(spark, SMALL_BATCH_CONFIG)
    return drop_toxic(docs, fit_toxicity_chain(spark, sf_dir), TOXIC_CATEGORIES)


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, keeping exactly one row with the largest id per group. Null text counts as empty."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id per cluster (shingle Jaccard similarity >= 0.8), plus all rows with no words or no id."""
    apply_default_settings(spark, SMALL_BATCH_CONFIG)
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows containing a word 10-gram from a benchmark item, or an entire shorter item. Null texts are kept."""
    apply_default_settings(spark, SMALL_BATCH_CONFIG)
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the text with its n-best segmentations, with a round-trip check. Null text yields no token ids."""
    apply_default_settings(spark, SMALL_BATCH_CONFIG)
    return encode_pieces(docs, load_default_piece_model()).drop("text")


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_duplicates),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``sf_dir`` documents. Each is materialized, so executor loss costs at most one stage."""
    docs = read_table(spark, sf_dir, "documents")
    with settings(
        spark,
        {key: spark.conf.get(key, value) for key, value in SMALL_BATCH_CONFIG.items()},
    ):
        for _, stage in STAGES:
            docs = materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
    return docs
