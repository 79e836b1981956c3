"""Test that every operator handles empty input, all-null rows and collisions with its own column names."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tickloom.llm.decontamination import find_contamination
from tickloom.llm.exact_dedup import find_exact_duplicates
from tickloom.llm.html_extraction import extract_main_text
from tickloom.llm.near_dedup import drop_near_duplicates
from tickloom.llm.piece_encoding import encode_pieces
from tickloom.llm.substring_dedup import remove_duplicate_substrings
from tickloom.llm.token_counts import count_tokens
from tickloom.llm.toxicity import ClassifierChain, Link, score_toxicity
from tickloom.llm.url_filter import UrlModel, classify_urls
from tickloom.llm.url_rules import Rule

CHAIN = ClassifierChain(
    np.array([1]), [Link("toxic", -1.0, np.ones(1), np.ones(1), np.ones(0))]
)
URL_MODEL = UrlModel({"domain": {"a.test": (1.0, 0.5)}}, [("length", 3.0, -1.0, 1.0)])
INTERNAL_COLUMN_NAMES = "row salt content length prefix count passes sieve_word found variant cuts counts encoding scores paths"

# Operator name -> (function of a DataFrame and a piece model, columns it adds).
OPERATORS = {
    "urls": (
        lambda df, _: classify_urls(df, [Rule("block", "test")], URL_MODEL),
        "host path rule verdict",
    ),
    "exact": (lambda df, _: find_exact_duplicates(df), "keep_id group_size kept"),
    "leaks": (
        lambda df, _: find_contamination(df, df.withColumn("item_id", lit(1))),
        "n_words matches n_hit",
    ),
    "repeats": (
        lambda df, _: remove_duplicate_substrings(df, window=2),
        "n_words n_removed removed",
    ),
    "pieces": (encode_pieces, "ids score alternatives lossless"),
    "counts": (count_tokens, "n_pre_tokens n_tokens log_probability"),
    "html": (lambda df, _: extract_main_text(df), "content_path by_consensus"),
    "toxicity": (lambda df, _: score_toxicity(df, CHAIN), "toxic_probability"),
    "near": (lambda df, _: drop_near_duplicates(df), ""),
}


def create_input_df(spark, rows):
    return spark.createDataFrame(
        rows, "doc_id int, text string, url string, html string"
    )


@pytest.mark.parametrize("count", [0, 2])
@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_row_count_for_empty_or_all_null_input(
    spark, piece_model, name, count
):
    operator, _ = OPERATORS[name]
    assert (
        len(
            operator(
                create_input_df(spark, [(None,) * 4] * count), piece_model
            ).collect()
        )
        == count
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_overwrites_output_columns_and_passes_through_others(spark, piece_model, name):
    operator, output_columns = OPERATORS[name]
    passthrough_columns = [*INTERNAL_COLUMN_NAMES.split(), "FEATURES", "with.dot"]
    input_df = create_input_df(
        spark,
        [
            (doc_id, "the same words", "http://a.test/", "<p>words")
            for doc_id in range(4)
        ],
    )
    result_df = operator(
        input_df.withColumns(
            dict.fromkeys([*passthrough_columns, *output_columns.split()], lit("mine"))
        ),
        piece_model,
    )
    assert len(set(result_df.columns)) == len(result_df.columns)
    row = result_df.first()
    assert {column for column in result_df.columns if row[column] == "mine"} == set(
        passthrough_columns
    )
