"""Test suffix arrays and benchmark decontamination against brute-force implementations."""

import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_DOCS,
    create_docs_df,
    sort_rows,
    assign_doc_ids,
    words,
)
from tickloom.llm import decontamination
from tickloom.llm.decontamination import drop_contaminated, find_contamination
from tickloom.llm.suffix_array import SEPARATOR, SuffixArray


def split_words(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_matches(text, items, window):
    doc, matches = split_words(text), []
    for item_id, item in ((item_id, split_words(item)) for item_id, item in set(items)):
        ngrams = {
            tuple(item[start:end])
            for end in range(len(item) + 1)
            for start in range(end)
        }
        spans = [
            (start, end)
            for start in range(len(doc))
            for end in range(
                start + min(window, len(item)), min(start + len(item), len(doc)) + 1
            )
            if tuple(doc[start:end]) in ngrams
        ]
        maximal = [
            span
            for span in spans
            if sum(start <= span[0] and span[1] <= end for start, end in spans) == 1
        ]
        matches += [(start, end - start, item_id) for start, end in maximal]
    return matches


def create_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id string, text string")


@given(st.lists(st.integers(0, 2), max_size=60))
def test_suffixes_are_sorted(tokens):
    order = SuffixArray(np.array([*tokens, SEPARATOR])).order
    assert order.tolist() == sorted(
        range(len(tokens)), key=lambda start: tokens[start:]
    )


@given(
    st.lists(st.integers(SEPARATOR, 2), max_size=40),
    st.lists(st.integers(SEPARATOR, 3), max_size=20),
)
def test_search_finds_all_ngram_occurrences(tokens, query):
    suffix_array = SuffixArray(np.array([*tokens, SEPARATOR]))
    occurrences = [
        (length, start, position)
        for length, *bounds in suffix_array.narrow(
            np.array([*query, SEPARATOR]), np.arange(len(query))
        )
        for start, low, high in zip(*bounds)
        for position in suffix_array.order[low:high]
    ]
    assert sorted(occurrences) == [
        (length, start, position)
        for length in range(1, len(query) + 1)
        for start in range(len(query) - length + 1)
        for position in range(len(tokens))
        if SEPARATOR not in (ngram := query[start : start + length])
        and tokens[position : position + length] == ngram
    ]


@pytest.mark.parametrize(
    "block_bytes, blocks_per_pass", [(100, 2), (100, 16), (2**20, 16)]
)
def test_finds_maximal_matching_spans(spark, monkeypatch, block_bytes, blocks_per_pass):
    monkeypatch.setattr(decontamination, "_BLOCKS_PER_PASS", blocks_per_pass)
    rng = random.Random(3)
    items = [
        (f"item{i}", " ".join(words(rng, rng.randrange(3, 14), 3))) for i in range(12)
    ]
    items += [items[0], ("same", "w0 " * 9), ("short", "Comes, TWICE!")]
    items += [(None, "one id"), ("null", None), ("none", "?")]
    rows = (
        assign_doc_ids(
            [words(rng, rng.randrange(40), 4) for _ in range(40)] + ["w0 " * 30]
        )
        + EDGE_CASE_DOCS
    )

    result = find_contamination(
        create_docs_df(spark, rows), create_benchmark_df(spark, items), 5, block_bytes
    ).collect()

    assert sort_rows(row[:2] for row in result) == sort_rows(rows)
    for row in result:
        doc, expected = split_words(row.text), brute_force_matches(row.text, items, 5)
        assert sort_rows(match[:3] for match in row.matches) == sort_rows(expected)
        assert row.n_words == len(doc)
        assert row.n_hit == len(
            {
                start + offset
                for start, length, _ in expected
                for offset in range(length)
            }
        )
        for start, length, item_id, item_start in row.matches:
            assert (
                doc[start : start + length]
                == split_words(dict(items)[item_id])[item_start : item_start + length]
            )


def test_drops_long_document_ending_in_ten_word_match_but_not_nine(spark):
    item = "one two three four five six seven eight nine ten eleven"
    rows = [
        (1, f"{LONG_TEXT} {item[4:].upper()}"),
        (2, f"{LONG_TEXT} {item[8:]}"),
        (3, item[:23]),
        (4, item[23:]),
    ]
    clean_df = drop_contaminated(
        create_docs_df(spark, rows).coalesce(1),
        create_benchmark_df(spark, [("item", item)]),
    )
    assert sorted(row.doc_id for row in clean_df.select("doc_id").collect()) == [
        2,
        3,
        4,
    ]


def test_searches_multi_block_benchmark_in_one_pass(spark, tmp_path):
    create_docs_df(spark, EDGE_CASE_DOCS).write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    benchmark_df = create_benchmark_df(
        spark, [(f"item{i}", f"comes twice {i}") for i in range(5)]
    )
    result_df = find_contamination(docs, benchmark_df, window=2, block_bytes=1)
    assert sorted(result_df.inputFiles()) == sorted(docs.inputFiles())
    assert result_df.filter("size(matches) = 5").count() == 3


def test_empty_benchmark_keeps_all_rows(spark):
    clean_df = drop_contaminated(
        create_docs_df(spark, EDGE_CASE_DOCS), create_benchmark_df(spark, [])
    )
    assert sort_rows(clean_df.collect()) == sort_rows(EDGE_CASE_DOCS)
