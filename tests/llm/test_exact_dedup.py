"""Test exact deduplication against a pure Python reference."""

import pytest

from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_DOCS,
    create_docs_df,
    sort_rows,
    assign_doc_ids,
)
from tickloom.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates

# Exercise each comparison stage with texts that differ in length, in prefix, or only in the last character.
TEXTS = [
    "abc",
    "abd",
    "abc",
    "ABC",
    "abc ",
    "é",
    "e\u0301",
    LONG_TEXT + "a",
    LONG_TEXT + "b",
    LONG_TEXT + "a",
]
ROWS = (
    assign_doc_ids(TEXTS + ["a third of all rows"] * 200)
    + EDGE_CASE_DOCS
    + [(None, "no id at all")]
)


def get_expected_group(text):
    ids = [doc_id for doc_id, doc_text in ROWS if (doc_text or "") == (text or "")]
    return max((doc_id for doc_id in ids if doc_id is not None), default=None), len(ids)


@pytest.mark.parametrize("prefix_chars", [1, 256])
def test_assigns_duplicate_group_to_every_row(spark, prefix_chars):
    expected = [
        (doc_id, *get_expected_group(text), doc_id == get_expected_group(text)[0])
        for doc_id, text in ROWS
    ]
    assert sort_rows(
        find_exact_duplicates(create_docs_df(spark, ROWS), prefix_chars).collect()
    ) == sort_rows(expected)


def test_keeps_one_row_per_text(spark):
    expected = {
        (doc_id, text) for doc_id, text in ROWS if doc_id == get_expected_group(text)[0]
    }
    assert sort_rows(
        drop_exact_duplicates(create_docs_df(spark, ROWS)).collect()
    ) == sort_rows(expected)
