"""Test the classifier chain's accuracy on held-out data. The insults and threats here are made-up words."""

import random

import numpy as np
from pyspark.sql.functions import xxhash64

from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_DOCS,
    create_docs_df,
    sort_rows,
    words,
)
from tickloom.llm.queries import read_table
from tickloom.llm.toxicity import drop_toxic, fit_chain, is_toxic, score_toxicity

CATEGORIES = ["insult", "threat", "toxic"]


def generate_labelled_docs(spark, seed):
    rng, rows = random.Random(seed), []
    for doc_id in range(900):
        insult = rng.random() < 0.15
        threat = rng.random() < 0.1
        tokens = (
            words(rng, 30, 300)
            + [f"Grobl{rng.choice('aeiou')}!"] * insult
            + [rng.choice(["zap", "zonk"])] * threat
        )
        rows.append(
            (
                doc_id,
                " ".join(tokens),
                int(insult),
                int(threat) if doc_id % 9 else None,
                int(insult or threat),
            )
        )
    return spark.createDataFrame(
        rows, "doc_id long, text string, insult int, threat int, toxic int"
    )


def test_learns_each_category_and_detects_toxicity_in_long_text(spark):
    train_df = generate_labelled_docs(spark, 1)
    chain = fit_chain(train_df, train_df, CATEGORIES)
    for row in score_toxicity(generate_labelled_docs(spark, 2), chain).collect():
        assert all(
            row[category] in (None, row[f"{category}_probability"] > 0.5)
            for category in CATEGORIES
        )

    clean_rows = [*EDGE_CASE_DOCS, (1, LONG_TEXT)]
    docs_df = create_docs_df(
        spark,
        [
            *clean_rows,
            (2, f"{LONG_TEXT} zonk"),
            (3, "GROBLISH, a new form"),
            (None, "zap"),
        ],
    )
    assert sort_rows(drop_toxic(docs_df, chain, CATEGORIES).collect()) == sort_rows(
        clean_rows
    )


def test_downstream_model_relies_on_upstream_model_only_if_it_generalizes(spark):
    rng, rows = random.Random(3), []
    for doc_id in range(600):
        label = int(rng.random() < 0.5)
        noise = int(rng.random() < 0.5)
        tokens = words(rng, 40, 2_000) + [f"z{rng.randrange(30)}"] * label
        rows.append(
            (
                doc_id,
                " ".join(tokens),
                label,
                label if doc_id < 40 else None,
                noise,
                noise,
            )
        )
    docs_df = spark.createDataFrame(
        rows,
        "doc_id long, text string, real int, scarce int, noise int, same_noise int",
    )

    chain = fit_chain(docs_df, docs_df, ["real", "scarce"])
    assert (
        score_toxicity(docs_df, chain)
        .filter(is_toxic(["scarce"]) == (docs_df.real == 1))
        .count()
        > 570
    )
    # A model can overfit to noise. If the next model were trained on its in-sample predictions, it would overweight them.
    noisy_chain = fit_chain(docs_df, docs_df, ["noise", "same_noise"])
    assert noisy_chain.links[1].by_earlier[0] < 0.25 * chain.links[1].by_earlier[0]


def test_high_recall_and_low_false_positive_rate_on_held_out_sample(spark, data_dir):
    docs_df, labels_df = (
        read_table(spark, str(data_dir / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    labelled_df = docs_df.join(labels_df, "doc_id")
    is_held_out = xxhash64("text") % 4 == 0
    chain = fit_chain(docs_df, labelled_df.filter(~is_held_out), ["quality", "toxic"])
    held_out_df = score_toxicity(labelled_df.filter(is_held_out), chain).select(
        "toxic", is_toxic(["toxic"])
    )
    y_true, y_pred = np.array(held_out_df.collect(), bool).T
    assert y_pred[y_true].mean() > 0.9
    assert y_pred[~y_true].mean() < 0.01


def test_keeps_all_documents_when_trained_without_labels(spark):
    docs_df = create_docs_df(spark, EDGE_CASE_DOCS)
    labels_df = spark.createDataFrame(
        [(9005, None, None)], "doc_id long, rude int, toxic int"
    )
    chain = fit_chain(docs_df, labels_df, ["rude", "toxic"])
    assert drop_toxic(docs_df, chain, ["toxic"]).count() == len(EDGE_CASE_DOCS)
