"""Test the Chosen Path similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_DOCS,
    replace_random_words,
    create_docs_df,
    sort_rows,
    assign_doc_ids,
    words,
)
from tickloom.llm import near_dedup
from tickloom.llm.chosen_paths import required_tree_count
from tickloom.llm.components import connected_components
from tickloom.llm.near_dedup import drop_near_duplicates, find_near_duplicates


def compute_shingles(text):
    doc = (text or "").encode().lower().split()
    return {tuple(doc[start : start + 5]) for start in range(max(len(doc) - 4, 1))} - {
        ()
    }


def brute_force_components(rows, threshold):
    shingle_sets = [(doc_id, compute_shingles(text)) for doc_id, text in rows]
    labels = {doc_id: doc_id for doc_id, _ in rows}
    for (left_id, left), (right_id, right) in combinations(
        [pair for pair in shingle_sets if pair[0] is not None and pair[1]], 2
    ):
        if labels[left_id] != labels[right_id] and Fraction(
            len(left & right), len(left | right)
        ) >= Fraction(threshold):
            low, high = sorted((labels[left_id], labels[right_id]))
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return [
        (doc_id, len(shingles), labels[doc_id], labels[doc_id] == doc_id)
        for doc_id, shingles in shingle_sets
    ]


def build_mixed_corpus():
    rng = random.Random(10)
    source, template = words(rng, 150), words(rng, 80)
    texts = [replace_random_words(rng, source, rng.randrange(6)) for _ in range(150)]
    texts += [template + words(rng, 25) for _ in range(60)] + [
        words(rng, 50) for _ in range(30)
    ]
    sliding_window_source = words(rng, 400)
    texts += [sliding_window_source[start : start + 104] for start in range(0, 296, 8)]
    for size in (20, 100):
        # The prefixes contain exactly 85% or 80% of the full text's shingles, or one shingle fewer.
        for overlap in (
            size * 85 // 100,
            size * 85 // 100 - 1,
            size * 80 // 100,
            size * 80 // 100 - 1,
        ):
            full_doc = words(rng, size + 4)
            texts += [full_doc, full_doc[: overlap + 4]]
    return (
        assign_doc_ids([*texts, "Few WORDS", "few\nwords", "few words more", "É", "é"])
        + EDGE_CASE_DOCS
    )


@pytest.mark.parametrize(
    "threshold, sizes", [("0.85", {}), ("0.8", {"small_node": 4, "block_seats": 16})]
)
def test_components_match_brute_force(spark, threshold, sizes):
    rows = build_mixed_corpus()
    result_df = find_near_duplicates(
        create_docs_df(spark, rows), float(threshold), **sizes
    )
    assert sort_rows(result_df.collect()) == sort_rows(
        brute_force_components(rows, threshold)
    )


def test_large_cluster_uses_bounded_tiles_and_linear_work(spark, monkeypatch):
    rng = random.Random(11)
    source = words(rng, 200)
    original_compare = near_dedup._compare
    tile_sizes = []

    def compare_spy(tiles, *args):
        tile_sizes.extend(size for _, size in tiles.groupBy("tile").count().collect())
        return original_compare(tiles, *args)

    monkeypatch.setattr(near_dedup, "_compare", compare_spy)
    rows = assign_doc_ids(
        [replace_random_words(rng, source, 1) for _ in range(2_000)] + [source] * 1_000
    )
    assert (
        find_near_duplicates(create_docs_df(spark, rows), block_seats=50)
        .filter("kept")
        .count()
        == 1
    )
    assert max(tile_sizes) < 100
    assert sum(tile_sizes) < 2_200


def test_heavily_duplicated_row_is_compared_once(spark, monkeypatch):
    rng = random.Random(13)
    source = words(rng, 200)
    original_compare = near_dedup._compare
    tile_sizes = []

    def compare_spy(*args):
        clusters_df = original_compare(*args)
        tile_sizes.extend(
            size for _, size in clusters_df.groupBy("tile").count().collect()
        )
        return clusters_df

    monkeypatch.setattr(near_dedup, "_compare", compare_spy)
    rows = [
        (5, " ".join(source)),
        (6, " ".join(replace_random_words(rng, source, 1))),
        (7, " ".join(words(rng, 200))),
    ]
    result_df = find_near_duplicates(
        create_docs_df(spark, rows + rows[:1] * 4_999 + [(6, None)] * 99)
    )
    counts = result_df.groupBy("doc_id", "component_id").count()
    assert sort_rows(counts.collect()) == [(5, 5, 5_000), (6, 5, 100), (7, 7, 1)]
    assert max(tile_sizes) < 10


def test_long_texts_are_compared_without_truncation(spark):
    first_half = LONG_TEXT[: len(LONG_TEXT) // 2]
    rows = [
        (3, LONG_TEXT),
        (4, f"{LONG_TEXT} more"),
        (5, first_half),
        (None, LONG_TEXT),
        (6, None),
    ]
    deduplicated_df = drop_near_duplicates(create_docs_df(spark, rows)).select("doc_id")
    assert {row.doc_id for row in deduplicated_df.collect()} == {3, 5, 6, None}


def test_path_and_star_graphs_each_form_one_component(spark):
    path = random.Random(12).sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *((2_000, leaf) for leaf in range(1_000, 1_500)),
        (5_000, 5_000),
    ]
    components = dict(
        connected_components(
            spark.createDataFrame(edges, "one long, other long")
        ).collect()
    )
    assert components == dict.fromkeys(range(1, 300), 0) | dict.fromkeys(
        [*range(1_001, 1_500), 2_000], 1_000
    )


def test_higher_recall_requires_more_trees():
    assert (
        required_tree_count(1, 0.999)
        == 1
        < required_tree_count(0.85, 0.9)
        < required_tree_count(0.85, 0.999)
        < required_tree_count(0.8, 0.999)
    )
    with pytest.raises(ValueError):
        required_tree_count(0.8, 1)
