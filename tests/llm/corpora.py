"""Small synthetic corpora and helpers for the tests."""

import random

# Covers null and empty text, unusual whitespace, non-ASCII characters, a duplicate row, a duplicate id and a null id.
EDGE_CASE_DOCS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\v\f"),
    (9004, "Ünï\u00a0côdé \u2003 İ ß 漢字 😀 \0 end"),
    (9005, "a row that comes twice"),
    (9005, "a row that comes twice"),
    (9006, "one id"),
    (9006, "and another text under it"),
    (None, "a row that comes twice"),
    (-7, "  spaces around  "),
]
LONG_TEXT = " ".join(f"w{i}" for i in range(250_000))


def create_docs_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string")


def words(rng, count, vocab_size=5_000):
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def replace_random_words(rng, original, num_edits):
    """Return a copy of the word list with new words at ``num_edits`` random positions."""
    edited = list(original)
    for position in rng.sample(range(len(edited)), num_edits):
        edited[position] = f"x{rng.randrange(10**9)}"
    return edited


def assign_doc_ids(texts, seed=0):
    """Build ``(doc_id, text)`` rows with shuffled ids from strings or word lists."""
    ids = random.Random(seed).sample(range(len(texts)), len(texts))
    return [
        (doc_id, text if isinstance(text, str) else " ".join(text))
        for doc_id, text in zip(ids, texts)
    ]


def sort_rows(rows):
    return sorted(map(tuple, rows), key=repr)
