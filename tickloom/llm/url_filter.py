"""Allow or block URLs using explicit rules, falling back to gradient-boosted trees on lexical URL features.

The trees are fitted with MLlib and compiled to ``CASE`` expressions. Classification is therefore a single projection
of SQL functions with no shuffle or join, unless the rules are passed as a DataFrame.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    avg,
    coalesce,
    col,
    count,
    desc,
    exp,
    greatest,
    length,
    lit,
    log2,
    lower,
    map_from_arrays,
    regexp_count,
    regexp_extract,
    replace,
    struct,
    substring_index,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from tickloom.llm.joins import unique_column_name
from tickloom.llm.url_rules import Rule, with_listed_rules, with_rule_table
from tickloom.llm.urls import extract_host, extract_path, extract_query
from tickloom.sources.storage import materialize

MAX_TRAINING_URLS = 20_000

# Keep only the most frequent suffixes, since rare ones would let the trees overfit to individual labels.
_MAX_SUFFIXES = 200
_MIN_SUFFIX_URLS = 20

# Suffix type -> suffix -> (share of labelled URLs, block rate).
SuffixStatistics = Mapping[str, Mapping[str, tuple[float, float]]]
# Either a leaf value or a (feature, threshold, left, right) split, where values <= threshold go left.
Tree = float | tuple[str, float, "Tree", "Tree"]


@dataclass(frozen=True)
class UrlModel:
    """Tree ensemble whose outputs sum to the log-odds that a URL is blocked."""

    suffixes: SuffixStatistics
    trees: Sequence[Tree]


def fit_url_model(
    labelled: DataFrame,
    max_urls: int = MAX_TRAINING_URLS,
    trees: int = 20,
    max_depth: int = 3,
) -> UrlModel:
    """Fit a model on ``url`` and the boolean ``blocked`` label, using at most ``max_urls`` rows sampled by URL hash.

    Rows with a null label are ignored. If no labelled rows remain, the model allows every URL.
    """
    valid_labels = labelled.select("url", col("blocked").cast("int")).filter(
        "blocked IS NOT NULL"
    )
    sample = materialize(
        valid_labels.orderBy(xxhash64("url"), "blocked").limit(max_urls)
    )
    if sample.isEmpty():
        return UrlModel({}, [])
    suffix_stats = {
        kind: _compute_suffix_statistics(sample, suffix)
        for kind, suffix in _suffix_columns().items()
    }
    features = _feature_columns(suffix_stats)
    training_data = materialize(
        sample.select(
            "blocked", *(value.alias(name) for name, value in features.items())
        )
    )
    vectors = VectorAssembler(inputCols=list(features), outputCol="features").transform(
        training_data
    )
    gbt_model = GBTClassifier(
        labelCol="blocked", maxIter=trees, maxDepth=max_depth, stepSize=0.3, seed=0
    ).fit(vectors)
    # MLlib's tree outputs sum to half the log-odds, so double the weights.
    tree_dumps = (iter(tree.toDebugString.splitlines()[1:]) for tree in gbt_model.trees)
    weighted_trees = zip(tree_dumps, gbt_model.treeWeights)
    return UrlModel(
        suffix_stats,
        [
            _parse_tree(lines, list(features), 2 * weight)
            for lines, weight in weighted_trees
        ],
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule] | DataFrame,
    model: UrlModel,
    threshold: float = 0.5,
) -> DataFrame:
    """Classify each row's ``url``, adding ``host``, ``path``, ``rule``, ``block_probability`` and ``verdict``.

    The longest matching rule takes precedence; see :mod:`tickloom.llm.url_rules`. If no rule matches, a URL is
    blocked when its probability exceeds ``threshold``.

    A null URL is treated as empty, with an empty host and path. Rows are classified independently. Existing columns
    with the output names are overwritten, and empty input returns an empty DataFrame.
    """
    features_col = unique_column_name(pages, "features")
    feature_struct = struct(
        *(value.alias(name) for name, value in _feature_columns(model.suffixes).items())
    )
    apply_rules = with_rule_table if isinstance(rules, DataFrame) else with_listed_rules
    with_rules = apply_rules(
        pages.withColumns({"host": extract_host("url"), "path": extract_path("url")}),
        rules,
    )

    margin = sum(
        (_evaluate_tree(tree, col(features_col)) for tree in model.trees), lit(0.0)
    )
    probability = 1 / (1 + exp(-margin)) if model.trees else lit(0.0)
    scored = (
        with_rules.withColumn(features_col, feature_struct)
        .withColumn("block_probability", probability)
        .drop(features_col)
    )
    model_verdict = when(col("block_probability") > threshold, "block").otherwise(
        "allow"
    )
    return scored.withColumn("verdict", coalesce("verdict", model_verdict))


def _feature_columns(suffix_stats: SuffixStatistics) -> dict[str, Column]:
    url = coalesce("url", lit(""))
    host = extract_host("url")
    path = extract_path("url")
    features = {
        "length": length(url),
        "host_length": length(host),
        "host_depth": regexp_count(host, lit(r"[^.]+")),
        "host_hyphens": regexp_count(host, lit("-")),
        "path_depth": regexp_count(path, lit("[^/]+")),
        "parameters": regexp_count(extract_query("url"), lit("[^&]+")),
        "digit_ratio": _digit_ratio(url),
        "host_digit_ratio": _digit_ratio(host),
        "entropy": _entropy(url),
        "host_entropy": _entropy(host),
    }
    for kind, suffix in _suffix_columns().items():
        if stats := suffix_stats.get(kind):
            for name, values in zip(("share", "block_rate"), zip(*stats.values())):
                lookup = map_from_arrays(lit(list(stats)), lit(list(values)))
                features[f"{kind}_{name}"] = coalesce(
                    try_element_at(lookup, suffix), lit(0.0)
                )
    return features


def _suffix_columns() -> dict[str, Column]:
    return {
        "top_domain": substring_index(extract_host("url"), ".", -1),
        "domain": substring_index(extract_host("url"), ".", -2),
        "file_type": lower(regexp_extract(extract_path("url"), r"\.(\w{1,5})$", 1)),
    }


def _compute_suffix_statistics(
    sample: DataFrame, suffix: Column
) -> dict[str, tuple[float, float]]:
    counts = sample.groupBy(suffix.alias("suffix")).agg(
        count("*").alias("urls"), avg("blocked")
    )
    top_suffixes = (
        counts.filter(col("urls") >= _MIN_SUFFIX_URLS)
        .orderBy(desc("urls"), "suffix")
        .limit(_MAX_SUFFIXES)
    )
    total = sample.count()
    return {
        name: (n_urls / total, block_rate)
        for name, n_urls, block_rate in top_suffixes.collect()
    }


def _digit_ratio(text: Column) -> Column:
    return regexp_count(text, lit("[0-9]")) / greatest(length(text), lit(1))


def _entropy(text: Column) -> Column:
    """Compute the Shannon entropy in bits per character.

    The text is wrapped in an array so that its expression is evaluated once rather than per character.
    """

    def compute_entropy(value: Column) -> Column:
        def char_frequency(character: Column) -> Column:
            return 1 - length(replace(value, character)) / length(value)

        frequencies = transform(
            array_remove(array_distinct(F.split(value, "")), ""), char_frequency
        )
        return aggregate(frequencies, lit(0.0), lambda acc, p: acc - p * log2(p))

    return transform(array(text), compute_entropy)[0]


def _parse_tree(
    lines: Iterator[str], feature_names: Sequence[str], weight: float
) -> Tree:
    """Parse an MLlib debug string: ``Predict: v``, or ``If (feature i <= x)``, a subtree, ``Else`` and a subtree."""
    line = next(lines)
    if not (split := re.search(r"If \(feature (\d+) <= (.+)\)", line)):
        return weight * float(line.partition("Predict:")[2])
    left = _parse_tree(lines, feature_names, weight)
    next(lines)
    return (
        feature_names[int(split[1])],
        float(split[2]),
        left,
        _parse_tree(lines, feature_names, weight),
    )


def _evaluate_tree(tree: Tree, features: Column) -> Column:
    if isinstance(tree, float):
        return lit(tree)
    name, threshold, left, right = tree
    return when(features[name] <= threshold, _evaluate_tree(left, features)).otherwise(
        _evaluate_tree(right, features)
    )
