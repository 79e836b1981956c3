"""Test Lempel-Ziv spans and substring deduplication against a brute-force n-gram index."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_DOCS,
    replace_random_words,
    create_docs_df,
    sort_rows,
    assign_doc_ids,
    words,
)
from tickloom.llm.lempel_ziv import ReferenceBlock
from tickloom.llm.ragged import lengths_to_offsets
from tickloom.llm.substring_dedup import remove_duplicate_substrings


def find_repeated_positions(docs, window):
    """For each ``(doc_id, words)`` pair, return positions covered by an n-gram that also occurs under a lower ID."""
    ngrams_by_doc = [
        [tuple(doc[start : start + window]) for start in range(len(doc) - window + 1)]
        for _, doc in docs
    ]
    min_doc_ids = {}
    for (doc_id, _), ngrams in zip(docs, ngrams_by_doc):
        if doc_id is not None:
            min_doc_ids.update(
                {ngram: min(doc_id, min_doc_ids.get(ngram, doc_id)) for ngram in ngrams}
            )
    return [
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if doc_id is not None and min_doc_ids[ngram] < doc_id
            for offset in range(window)
        }
        for (doc_id, _), ngrams in zip(docs, ngrams_by_doc)
    ]


def assert_matches_brute_force(spark, rows, window, **options):
    docs_df = create_docs_df(spark, rows)
    result = remove_duplicate_substrings(
        docs_df.withColumn("original", docs_df.text), window, **options
    ).collect()
    assert sort_rows((row.doc_id, row.original) for row in result) == sort_rows(rows)
    tokenized = [(row.doc_id, (row.original or "").encode().split()) for row in result]
    for row, (_, doc), repeated_positions in zip(
        result, tokenized, find_repeated_positions(tokenized, window)
    ):
        assert (row.n_words, row.n_removed) == (len(doc), len(repeated_positions))
        assert {
            start + offset for start, length in row.removed for offset in range(length)
        } == repeated_positions
        assert (row.text or "").encode().split() == [
            word for i, word in enumerate(doc) if i not in repeated_positions
        ]
        assert repeated_positions or row.text == row.original
    assert any(row.n_removed for row in result)


@given(
    st.lists(
        st.tuples(st.integers(0, 3), st.lists(st.integers(0, 1), min_size=1)),
        min_size=1,
    ),
    st.integers(1, 6),
)
def test_long_factors_and_their_boundaries_cover_all_repeats(passages, window):
    doc_ids, tokens = zip(*passages)
    block = ReferenceBlock(
        np.concatenate(tokens),
        lengths_to_offsets(list(map(len, tokens))),
        np.array(doc_ids),
    )
    actual = [set() for _ in passages]
    for passage_index, start, length in zip(*block.repeated_spans(window)):
        actual[passage_index].update(range(start, start + length))
    assert actual == find_repeated_positions(passages, window)


@pytest.mark.parametrize("max_anchor_passages", [3, 2_000])
def test_handles_duplicates_boilerplate_and_edge_cases(spark, max_anchor_passages):
    rng = random.Random(4)
    source = words(rng, 300)
    boilerplate = words(rng, 70)
    texts = [source] * 20 + [replace_random_words(rng, source, 3) for _ in range(20)]
    texts += [
        words(rng, 60) + boilerplate[: rng.randrange(30, 70)] + words(rng, 60)
        for _ in range(40)
    ]
    texts += [
        boilerplate[:49],
        boilerplate[:50],
        "\n\t".join(boilerplate),
        ["la"] * 400,
        ["la"] * 49,
        ["la", "di"] * 90,
        ["la"] * 55,
    ]
    rows = (
        assign_doc_ids(texts)
        + EDGE_CASE_DOCS
        + [(9005, " ".join(source)), (9005, " ".join(source)), (None, " ".join(source))]
    )
    assert_matches_brute_force(spark, rows, 50, max_anchor_passages=max_anchor_passages)


def test_handles_overlapping_repeats_from_small_vocabulary(spark):
    rng = random.Random(5)
    assert_matches_brute_force(
        spark, assign_doc_ids([words(rng, rng.randrange(80), 2) for _ in range(60)]), 11
    )


def test_removal_in_long_text_preserves_surrounding_whitespace(spark):
    passage = " ".join(f"p{i}" for i in range(50))
    result_df = remove_duplicate_substrings(
        create_docs_df(
            spark, [(1, passage), (2, f"{LONG_TEXT}\n\n{passage}  last\tword\n")]
        )
    )
    assert result_df.filter("doc_id = 2").first().text == f"{LONG_TEXT}\n\nlast\tword\n"
