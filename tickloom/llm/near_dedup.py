"""Near-duplicate detection using a chosen-path set similarity join on word shingles.

Documents with identical shingle sets are deduplicated, and the rest are partitioned by the trees in
:mod:`tickloom.llm.chosen_paths`. Members of each leaf node are then compared pairwise on their full sets. Pairs are
never materialized: a task compares a *tile* of a few hundred documents and returns a cluster id for each one.

The trees produce the same candidates many times, so nodes are pooled by their *pivot*, the member with the largest
total node size across all trees. The first pass compares each document once, in the pool of its top-ranked pivot,
which resolves a duplicate group of any size in linear time. The second pass compares unresolved nodes tile by tile,
skipping only pairs that are already known to be connected.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tickloom.llm.chosen_paths import build_leaf_nodes
from tickloom.llm.components import connected_components
from tickloom.llm.joins import split_by_id, with_group_aggregates
from tickloom.llm.portions import make_text_udf
from tickloom.llm.shingles import (
    SKETCH_SCHEMA,
    cluster_by_jaccard,
    compute_minhash_sketches,
)
from tickloom.sources.storage import materialize, materialize_with_cleanup

SHINGLE_WORDS = 5
THRESHOLD = 0.8

# A document occupies one block slot (the "seats" column) per this many shingles, rounded up.
_SHINGLES_PER_SLOT = 1024


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    recall: float = 0.999,
    small_node: int = 64,
    block_seats: int = 512,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every input row.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least ``threshold``. Each
    connected component is identified by its minimum id, and that document is kept. There are no false positives.
    A pair at the threshold is found with probability at least ``recall``, which increases with similarity. Nodes
    with more than ``small_node`` members are split further, and a task compares at most two blocks of
    ``block_seats`` documents.

    A text that is null or has no words has an empty set and no links. Rows that share an id are treated as one
    document, which can be linked through any of its texts. Its distinct texts are compared in a single task, once
    each regardless of duplicate rows. A row with a null id is kept, with a null component. Other columns are
    ignored, and empty input produces empty output.
    """
    texts = docs.select(col("doc_id").cast("long"), "text")
    sketch_col = make_text_udf(
        lambda batch: compute_minhash_sketches(shingle_words, batch), SKETCH_SCHEMA
    )("text")
    sketches = materialize(
        texts.select("doc_id", sketch_col.alias("sketch")).select("doc_id", "sketch.*")
    )

    def compute_components() -> DataFrame:
        duplicate_ids = materialize(
            sketches.groupBy("doc_id")
            .agg(count("doc_id").alias("rows"))
            .filter("rows > 1")
        )
        valid_sketches = _deduplicate_rows(
            sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL"), duplicate_ids
        )
        unique_texts = _deduplicate_rows(texts, duplicate_ids)
        aggregates = {"class_id": F.min("doc_id"), "copies": count("*")}
        duplicates = with_group_aggregates(
            valid_sketches.select("doc_id", "digest"),
            ["digest"],
            aggregates,
            having=col("copies") > 1,
        )
        duplicates = materialize(duplicates.filter("doc_id > class_id"))
        candidates, unmatched = split_by_id(valid_sketches, duplicates)
        unique_sketches = unmatched.unionByName(
            materialize(candidates.join(duplicates, ["doc_id", "digest"], "left_anti"))
        )
        nodes = materialize(
            _with_pivots(
                build_leaf_nodes(unique_sketches, threshold, recall, small_node)
            )
        )
        first_pass = _compare(
            _build_pivot_tiles(nodes, block_seats),
            unique_texts,
            shingle_words,
            threshold,
        )
        second_pass = _compare(
            _build_unresolved_tiles(nodes, first_pass, block_seats),
            unique_texts,
            shingle_words,
            threshold,
        )
        edges = first_pass.union(second_pass).select("doc_id", "class_id")
        return connected_components(edges.union(duplicates.select(edges.columns)))

    component_id = coalesce("component_id", "doc_id")
    return sketches.join(
        materialize_with_cleanup(docs.sparkSession, compute_components),
        "doc_id",
        "left",
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Return the rows that :func:`find_near_duplicates` marks as kept, with their columns unchanged."""
    dropped_ids = materialize(
        find_near_duplicates(docs, threshold).filter("NOT kept").select("doc_id")
    )
    candidates, unmatched = split_by_id(docs, dropped_ids)
    return unmatched.unionByName(candidates.join(dropped_ids, "doc_id", "left_anti"))


def _deduplicate_rows(df: DataFrame, duplicate_ids: DataFrame) -> DataFrame:
    """Drop duplicate rows, shuffling only those whose id may be in ``duplicate_ids``."""
    if duplicate_ids.isEmpty():
        return df
    candidates, unmatched = split_by_id(df, duplicate_ids)
    return unmatched.unionByName(materialize(candidates.distinct()))


def _with_pivots(nodes: DataFrame) -> DataFrame:
    # A document belongs to at most a few hundred nodes, so window partitions stay small.
    weighted_nodes = nodes.withColumn(
        "company", F.sum("size").over(Window.partitionBy("doc_id"))
    )
    pivots = with_group_aggregates(
        weighted_nodes, ["node"], {"pivot": F.max(struct("company", "doc_id"))}
    )
    return pivots.select(
        "node",
        "doc_id",
        "pivot",
        ceil(col("n_shingles") / _SHINGLES_PER_SLOT).alias("seats"),
    )


def _build_pivot_tiles(nodes: DataFrame, block_seats: int) -> DataFrame:
    """Assign each document to one block in the pool of its top-ranked pivot.

    The pivot is replicated to every block of its pool, with ``is_guest`` set.
    """
    assignments = nodes.groupBy("doc_id").agg(
        F.max("pivot").doc_id.alias("pool"), F.max("seats").alias("seats")
    )
    assignments = with_group_aggregates(
        assignments, ["pool"], {"blocks": _required_block_count(lit(True), block_seats)}
    )
    assignments = assignments.withColumn(
        "tile", xxhash64("pool", _assign_block(col("blocks")))
    )
    pivot_replicas = assignments.select(
        "tile", col("pool").alias("doc_id"), lit(True).alias("is_guest")
    ).distinct()
    return pivot_replicas.union(assignments.select("tile", "doc_id", lit(False)))


def _build_unresolved_tiles(
    nodes: DataFrame, first_pass: DataFrame, block_seats: int
) -> DataFrame:
    """Pair each block of unmatched members (those outside their pivot's cluster) with every other block in the pool.

    A node is unresolved (``is_open``) unless all its members were in the same tile or belong to the same cluster.
    """
    members = nodes.join(first_pass.filter("NOT is_guest"), "doc_id")
    aggregates = {
        "pool": F.min(when(col("doc_id") == col("pivot.doc_id"), col("class_id"))),
        "is_open": (F.min("tile") < F.max("tile"))
        & (F.min("class_id") < F.max("class_id")),
    }
    members = with_group_aggregates(
        members, ["node"], aggregates, having=col("is_open")
    )
    members = members.select("pool", "doc_id", "class_id", "seats").distinct()

    is_unmatched = col("class_id") != col("pool")
    unmatched_blocks = col("strays")
    matched_blocks = col("settled")
    block_counts = {
        "strays": _required_block_count(is_unmatched, block_seats),
        "settled": _required_block_count(~is_unmatched, block_seats),
    }
    block = when(is_unmatched, _assign_block(unmatched_blocks)).otherwise(
        unmatched_blocks + _assign_block(matched_blocks)
    )
    partner_count = when(
        is_unmatched, greatest(unmatched_blocks + matched_blocks, lit(2))
    ).otherwise(unmatched_blocks)
    block_pairs = with_group_aggregates(members, ["pool"], block_counts).select(
        "pool",
        "doc_id",
        block.alias("block"),
        explode(sequence(lit(0), partner_count - 1)).alias("partner"),
    )
    tile = xxhash64("pool", least("block", "partner"), greatest("block", "partner"))
    return block_pairs.filter("block != partner").select(
        tile.alias("tile"), "doc_id", lit(False).alias("is_guest")
    )


def _required_block_count(condition: Column, block_seats: int) -> Column:
    return ceil(F.sum(when(condition, col("seats")).otherwise(0)) / block_seats)


def _assign_block(blocks: Column) -> Column:
    return pmod(xxhash64("doc_id"), blocks)


def _compare(
    tiles: DataFrame, texts: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Cluster each tile and add ``class_id``: the id of the cluster's pivot replica if any, else its minimum id."""

    def cluster_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("is_guest", "descending"), ("doc_id", "ascending")])
        with np.errstate(invalid="ignore"):
            labels = cluster_by_jaccard(
                tile["text"].combine_chunks(), shingle_words, threshold
            )
        return tile.drop_columns("text").append_column(
            "class_id", tile["doc_id"].take(labels)
        )

    tiles = materialize(tiles)
    members = tiles.join(split_by_id(texts, tiles)[0], "doc_id").select(
        "tile", "doc_id", "is_guest", "text"
    )
    schema = "tile long, doc_id long, is_guest boolean, class_id long"
    return materialize(members.groupBy("tile").applyInArrow(cluster_tile, schema))
