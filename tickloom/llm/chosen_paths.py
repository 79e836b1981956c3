"""Chosen-path trees, based on Christiani, Pagh and Sivertsen, "Scalable and robust set similarity join" (2018).

Each node samples ``1 / threshold`` MinHash positions on average and creates a child for each token at those
positions. Two sets at the similarity threshold that share a node therefore share one of its children on average
and keep colliding for many levels, while less similar sets diverge quickly. Sampling is determined by a hash of
the node's path, so no task needs all members of a node.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tickloom.llm.joins import split_by_id, with_group_aggregates
from tickloom.llm.shingles import MINWISE_TOKENS
from tickloom.sources.storage import materialize

# Node sizes are computed at these depths. The levels in between are expanded without a shuffle.
DEPTHS = (3, 6, 12)


def build_leaf_nodes(
    sketches: DataFrame, threshold: float, recall: float, max_leaf_size: int
) -> DataFrame:
    """Return one row per leaf node member, with ``node``, ``size``, ``doc_id`` and ``n_shingles``.

    A node becomes a leaf when it has at most ``max_leaf_size`` members or reaches the maximum depth, where only
    near duplicates of a single text still form large nodes. Single-member nodes are dropped.
    """
    roots = sequence(lit(1).cast("long"), lit(required_tree_count(threshold, recall)))
    frontier = sketches.withColumn("nodes", roots)
    current_depth = 0
    leaves = None
    for depth in DEPTHS:
        members = frontier.withColumn("node", explode("nodes"))
        for _ in range(depth - current_depth):
            members = _split_nodes(members, threshold)
        members = members.select("node", "doc_id", "n_shingles")
        members = materialize(
            with_group_aggregates(
                members, ["node"], {"size": F.count("*")}, having=col("size") > 1
            )
        )
        should_split = (col("size") > max_leaf_size) & lit(depth < DEPTHS[-1])
        leaves = (
            members.filter(~should_split)
            if leaves is None
            else leaves.union(members.filter(~should_split))
        )
        if (oversized := members.filter(should_split)).isEmpty():
            break
        nodes = oversized.groupBy("doc_id").agg(collect_set("node").alias("nodes"))
        frontier = materialize(
            split_by_id(sketches, oversized)[0].join(nodes, "doc_id")
        )
        current_depth = depth
    return leaves


def required_tree_count(threshold: float, recall: float) -> int:
    """Return the number of trees needed to reach ``recall`` for pairs at the threshold, even at maximum depth."""
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("the threshold must lie in (0, 1] and the recall in (0, 1)")
    # All trees share one sketch, so average the miss probability over the number of matching sketch tokens.
    match_counts = np.arange(MINWISE_TOKENS + 1)
    binomial_coeffs = np.array(
        [math.comb(MINWISE_TOKENS, count) for count in match_counts], float
    )
    match_pmf = (
        binomial_coeffs
        * threshold**match_counts
        * (1 - threshold) ** match_counts[::-1]
    )
    extra_branch_prob, min_branches = math.modf(1 / threshold)
    collision_prob = np.ones(len(match_counts))
    for _ in range(DEPTHS[-1]):
        miss_prob = 1 - collision_prob * match_counts / MINWISE_TOKENS
        collision_prob = 1 - miss_prob**min_branches * (
            1 - extra_branch_prob + extra_branch_prob * miss_prob
        )
    for num_trees in range(1, 1_000):
        if match_pmf @ (1 - collision_prob) ** num_trees <= 1 - recall:
            return num_trees
    raise ValueError(
        f"a recall of {recall} is out of reach at a threshold of {threshold}"
    )


def _split_nodes(members: DataFrame, threshold: float) -> DataFrame:
    uniform_sample = pmod(xxhash64("node"), lit(2**30)) / 2**30
    branches = sequence(lit(1), floor(1 / threshold + uniform_sample).cast("int"))
    branch_hash = xxhash64("node", "branch")
    token = col("tokens")[pmod(branch_hash, lit(MINWISE_TOKENS)).cast("int")]
    return members.withColumn("branch", explode(branches)).withColumn(
        "node", xxhash64(branch_hash, token)
    )
