"""Segmentation lattice for a batch of pre-tokens, built on their prefix trie."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tickloom.llm.piece_model import PieceModel
from tickloom.llm.ragged import (
    get_string_buffers,
    lengths_to_offsets,
    offsets_to_parent_indices,
)


class PieceLattice:
    """Forward Viterbi scores for distinct, non-empty pre-tokens, computed once per shared prefix.

    Each node is a prefix: node 0 is the empty prefix, and ``terminals`` holds the node of each full pre-token.
    Each edge is a piece that ends a prefix: edge ``e`` goes from ``sources[e]`` to ``targets[e]`` with label
    ``pieces[e]``. The incoming edges of node ``n`` are ``range(first_edge[n], first_edge[n + 1])``. For the best
    path to each node, ``forward`` holds its score, ``counts`` its number of pieces and ``best_edge`` its last edge.
    Ties are broken in favour of the longer last piece.
    """

    def __init__(self, model: PieceModel, pre_tokens: pa.Array) -> None:
        labels, parents, self.terminals = _build_prefix_trie(pre_tokens)
        self.sources, self.targets, self.pieces = _edges(model, labels, parents)
        self.first_edge = lengths_to_offsets(
            np.bincount(self.targets, minlength=len(labels))
        )
        self.scores = model.scores[self.pieces]

        forward = [0.0] + [-math.inf] * (len(labels) - 1)
        counts = [0] * len(labels)
        best_edge = [0] * len(labels)
        for edge, (source, target, score) in enumerate(
            zip(self.sources.data, self.targets.data, self.scores.data)
        ):
            if (path_score := forward[source] + score) >= forward[target]:
                forward[target], counts[target], best_edge[target] = (
                    path_score,
                    counts[source] + 1,
                    edge,
                )
        self.forward = np.array(forward)
        self.counts = np.array(counts)
        self.best_edge = np.array(best_edge)


def _build_prefix_trie(strings: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each node's last byte and parent, and each string's terminal node. Parents precede their children.

    Strings are sorted, and each adds one node per byte after its common prefix with the previous string.
    """
    order = pc.sort_indices(strings).to_numpy()
    data, offsets = get_string_buffers(strings.take(order))
    string_indices = offsets_to_parent_indices(offsets)
    start = offsets[string_indices]
    depth = np.arange(len(data)) - start
    prev_positions = np.append(0, offsets)[string_indices] + depth
    mismatch_counts = lengths_to_offsets(
        (prev_positions >= start) | (data[prev_positions] != data)
    )
    is_new = mismatch_counts[1:] > mismatch_counts[start]

    # Bytes in a common prefix reuse the most recently added node at their depth.
    by_depth = np.argsort(
        depth.astype(np.min_scalar_type(depth.max(initial=0))), kind="stable"
    )
    nodes = np.cumsum(is_new)
    nodes[by_depth] = nodes[
        by_depth[np.maximum.accumulate(np.arange(len(data)) * is_new[by_depth])]
    ]
    parents = np.where(depth > 0, np.roll(nodes, 1), 0)
    terminals = np.empty(len(strings), np.int64)
    terminals[order] = nodes[offsets[1:] - 1]
    return np.append(0, data[is_new]), np.append(0, parents[is_new]), terminals


def _edges(
    model: PieceModel, labels: np.ndarray, parents: np.ndarray
) -> list[np.ndarray]:
    """Return the source, target and piece of every edge, sorted by target and then by piece length.

    Walks from all nodes towards the root in lockstep, until each no longer matches the trie of reversed pieces.
    """
    transitions = pd.Index(model.steps)
    edge_batches = []
    targets = sources = np.arange(1, len(labels))
    states = np.zeros_like(targets)
    needs_fallback = np.arange(len(labels)) > 0
    while len(targets):
        states = transitions.get_indexer(states * 256 + labels[sources]) + 1
        sources = parents[sources]
        pieces = model.piece_at[states]
        is_piece = pieces >= 0
        edge_batches.append((sources[is_piece], targets[is_piece], pieces[is_piece]))
        needs_fallback[targets[is_piece]] = False
        is_active = (states > 0) & (sources > 0)
        sources = sources[is_active]
        targets = targets[is_active]
        states = states[is_active]
    edge_batches.append(
        (
            parents[needs_fallback],
            np.flatnonzero(needs_fallback),
            model.byte_ids[labels[needs_fallback]],
        )
    )
    edges = list(map(np.concatenate, zip(*edge_batches)))
    by_target = np.argsort(edges[1], kind="stable")
    return [column[by_target] for column in edges]
