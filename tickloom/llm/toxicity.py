"""Toxicity scoring with a classifier chain (Read, Pfahringer, Holmes and Frank, 2009).

Each category has a sparse linear model whose features are the presence and density of words and word stems, plus the
predicted probabilities of the preceding categories. Training uses out-of-fold predictions for those probabilities,
so later models weight them according to how reliable they are on unseen text.

Spark counts terms in a bounded sample and selects the most predictive ones. The models are then fitted on that small
feature matrix. Scoring is a single pass over the full texts with no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    col,
    count,
    explode,
    lit,
    pmod,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tickloom.llm.joins import unique_column_name
from tickloom.llm.portions import make_text_udf
from tickloom.llm.ragged import (
    list_array,
    offsets_to_parent_indices,
    run_start_mask,
    struct_array,
)
from tickloom.llm.sparse_logistic import SparseColumn, fit_logistic, sigmoid
from tickloom.llm.words import ASCII_NON_ALPHANUMERIC, Words
from tickloom.sources.storage import materialize, short_lived_scratch

MAX_TRAINING_ROWS = 20_000
TERMS_PER_MODEL = 2_048

_STEM_BYTES = (4, 6)
# Term density saturates at one occurrence per this many words.
_DENSE_EVERY = 100


@dataclass(frozen=True)
class Link:
    """Model for one category, with presence and density weights per chain term and a weight per preceding category."""

    category: str
    intercept: float
    by_presence: np.ndarray
    by_density: np.ndarray
    by_earlier: np.ndarray


@dataclass(frozen=True)
class ClassifierChain:
    terms: np.ndarray
    links: Sequence[Link]


def fit_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_rows: int = MAX_TRAINING_ROWS,
    terms_per_model: int = TERMS_PER_MODEL,
    folds: int = 3,
    penalty: float = 1.0,
) -> ClassifierChain:
    """Fit a classifier chain over ``categories`` in order. ``labels`` has ``doc_id`` and a 0/1 column per category.

    At most ``max_rows`` labelled documents are sampled by id hash, and only their selected terms are collected to
    the driver. Identical texts are deduplicated and count as positive if any copy is. Rows with a null label are
    ignored for that category. If there are no labels, all predicted probabilities are low.
    """
    label_cols = [f"label_{i}" for i in range(len(categories))]
    labels = labels.select(
        "doc_id", *(labels[category].cast("int") for category in categories)
    ).toDF("doc_id", *label_cols)
    sampled_labels = (
        labels.dropna(how="all", subset=label_cols)
        .orderBy(xxhash64("doc_id"), *label_cols)
        .limit(max_rows)
    )
    texts = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    texts = texts.groupBy("text").agg(*(F.max(name).alias(name) for name in label_cols))
    # Each fit gets its own label column so the held-out fold cannot leak into its term selection or weights.
    fold_labels = {
        f"{name}_{fold}": when(pmod("key", lit(folds)) != fold, col(name))
        for name in label_cols[:-1]
        for fold in range(folds)
    }
    with short_lived_scratch(docs.sparkSession):
        sample = materialize(
            texts.withColumn("key", xxhash64("text")).withColumns(fold_labels)
        )
        top_terms = _select_top_terms(
            sample, [*label_cols, *fold_labels], terms_per_model
        )
        terms = pd.unique(np.concatenate(list(top_terms.values())))
        density_arrays = make_text_udf(
            partial(_listed_densities, terms),
            "terms array<int>, densities array<float>",
        )("text")
        features = sample.withColumn("listed", density_arrays).select(
            "key", "listed.*", *top_terms
        )
        table = features.orderBy("key").limit(max_rows).toArrow()
    term_columns = _build_feature_columns(table, len(terms))
    models = []
    oof_columns = []

    def fit_category(category: str, label_col: str) -> tuple[Link, np.ndarray]:
        term_ids = pd.Index(terms).get_indexer(top_terms[label_col])
        targets = table[label_col].to_numpy().astype(float)
        columns = oof_columns + [
            column
            for i in term_ids
            for column in ((term_columns[i][0], 1.0), term_columns[i])
        ]
        intercept, weights, probabilities = fit_logistic(
            columns, targets, ~np.isnan(targets), penalty
        )
        term_weights = np.zeros((len(terms), 2))
        term_weights[term_ids] = weights[len(oof_columns) :].reshape(-1, 2)
        return (
            Link(category, intercept, *term_weights.T, weights[: len(oof_columns)]),
            probabilities,
        )

    for category, label_col in zip(categories, label_cols):
        models.append(fit_category(category, label_col)[0])
        if label_col != label_cols[-1]:
            fold_predictions = [
                fit_category(category, f"{label_col}_{fold}")[1]
                for fold in range(folds)
            ]
            oof_columns.append(
                (
                    np.arange(len(table)),
                    np.choose(table["key"].to_numpy() % folds, fold_predictions),
                )
            )
    return ClassifierChain(terms, models)


def score_toxicity(docs: DataFrame, chain: ClassifierChain) -> DataFrame:
    """Add a ``<category>_probability`` column per category, overwriting existing columns with those names.

    Each row is scored independently on its full text, regardless of id. Null texts are treated as empty, and empty
    input returns an empty DataFrame.
    """
    scores_col = unique_column_name(docs, "scores")
    schema = ", ".join(f"link_{i} double" for i in range(len(chain.links)))
    scored = docs.withColumn(
        scores_col, make_text_udf(partial(_score, chain), schema)("text")
    )
    for i, model in enumerate(chain.links):
        scored = scored.withColumn(
            f"{model.category}_probability", col(scores_col)[f"link_{i}"]
        )
    return scored.drop(scores_col)


def is_toxic(categories: Sequence[str], threshold: float = 0.5) -> Column:
    """Return a predicate that is true when a scored row's probability exceeds ``threshold`` for any of ``categories``."""
    return (
        array_max(array(*(f"{category}_probability" for category in categories)))
        > threshold
    )


def drop_toxic(
    docs: DataFrame,
    chain: ClassifierChain,
    categories: Sequence[str],
    threshold: float = 0.5,
) -> DataFrame:
    """Drop rows that :func:`score_toxicity` scores as toxic in any of ``categories``, leaving columns unchanged."""
    scored = score_toxicity(docs.select("text", struct("*").alias("row")), chain)
    return scored.where(~is_toxic(categories, threshold)).select("row.*")


def _select_top_terms(
    sample: DataFrame, label_cols: Sequence[str], top_k: int
) -> dict[str, np.ndarray]:
    """Return the ``top_k`` terms most positively associated with each label, ranked by the chi-squared statistic."""
    aggregates = [
        agg_fn(label).alias(f"{agg_fn.__name__}_{label}")
        for label in label_cols
        for agg_fn in (count, F.sum)
    ]
    totals = sample.agg(*aggregates).first()
    with_terms = sample.withColumn(
        "terms", make_text_udf(_distinct_terms, "array<long>")("text")
    )
    by_term = with_terms.select(explode("terms").alias("term"), *label_cols).groupBy(
        "term"
    )
    term_counts = materialize(
        by_term.agg(count("*").alias("texts"), *aggregates).where("texts > 1")
    )
    top_terms = {}
    for label in label_cols:
        n_docs = totals[f"count_{label}"]
        doc_freq = col(f"count_{label}")
        positives = col(f"sum_{label}")
        expected = doc_freq * ((totals[f"sum_{label}"] or 0) / max(n_docs, 1))
        score = try_divide(positives - expected, sqrt(doc_freq * (n_docs - doc_freq)))
        ranked = term_counts.where(score > 0).orderBy(score.desc(), "term").limit(top_k)
        top_terms[label] = ranked.toArrow()["term"].to_numpy()
    return top_terms


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index and hash of every lowercased word and stem, plus each text's word count."""
    words = Words(pc.utf8_lower(texts), ASCII_NON_ALPHANUMERIC)
    parent_rows = offsets_to_parent_indices(words.offsets)
    sizes = words.ends - words.starts
    rows = np.concatenate(
        [parent_rows, *(parent_rows[sizes > stem_size] for stem_size in _STEM_BYTES)]
    )
    hashes = np.concatenate(
        [
            words.hashes(),
            *(words.heads(stem_size)[sizes > stem_size] for stem_size in _STEM_BYTES),
        ]
    )
    return rows, hashes.view(np.int64), words.counts


def _count_pairs(
    rows: np.ndarray, term_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (row index, term id) pairs and their counts."""
    pairs = np.sort(rows << 32 | term_ids)
    run_starts = np.flatnonzero(run_start_mask(pairs))
    return (
        pairs[run_starts] >> 32,
        pairs[run_starts] & 2**32 - 1,
        np.diff(run_starts, append=len(pairs)),
    )


def _distinct_terms(texts: pa.Array) -> pa.Array:
    rows, hashes, _ = _extract_terms(texts)
    term_ids, terms = pd.factorize(hashes)
    rows, term_ids, _ = _count_pairs(rows, term_ids)
    return list_array(terms[term_ids], np.searchsorted(rows, np.arange(len(texts) + 1)))


def _compute_term_densities(
    terms: np.ndarray, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, term id and density (0 to 1) for each of ``terms`` found in each text."""
    rows, hashes, word_counts = _extract_terms(texts)
    term_ids = pd.Index(terms).get_indexer(hashes)
    rows, term_ids, occurrences = _count_pairs(
        rows[term_ids >= 0], term_ids[term_ids >= 0]
    )
    return (
        rows,
        term_ids,
        np.sqrt(
            np.minimum(occurrences * _DENSE_EVERY / word_counts[rows], 1),
            dtype=np.float32,
        ),
    )


def _listed_densities(terms: np.ndarray, texts: pa.Array) -> pa.Array:
    rows, term_ids, densities = _compute_term_densities(terms, texts)
    offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
    return struct_array(
        terms=list_array(term_ids, offsets), densities=list_array(densities, offsets)
    )


def _build_feature_columns(sample: pa.Table, n_terms: int) -> list[SparseColumn]:
    """Build a sparse column of row indices and densities for each term."""
    term_ids, densities = (
        pc.list_flatten(sample[name]).to_numpy() for name in ("terms", "densities")
    )
    rows = np.repeat(
        np.arange(len(sample), dtype=np.int32),
        pc.list_value_length(sample["terms"]).to_numpy(),
    )
    order = np.argsort(term_ids, kind="stable")
    split_points = np.cumsum(np.bincount(term_ids, minlength=n_terms))
    return list(
        zip(
            np.split(rows[order], split_points),
            np.split(densities[order], split_points),
        )
    )


def _score(chain: ClassifierChain, texts: pa.Array) -> pa.Array:
    rows, term_ids, densities = _compute_term_densities(chain.terms, texts)
    probabilities = np.zeros((len(chain.links), len(texts)))
    for i, model in enumerate(chain.links):
        term_scores = np.bincount(
            rows,
            model.by_density[term_ids] * densities + model.by_presence[term_ids],
            len(texts),
        )
        probabilities[i] = sigmoid(
            model.intercept + term_scores + model.by_earlier @ probabilities[:i]
        )
    return struct_array(
        **{f"link_{i}": probability for i, probability in enumerate(probabilities)}
    )
