"""SentencePiece encoding and decoding, with n-best segmentation of each full text.

A forward Viterbi pass scores the best path to every node of the piece lattice. An A* search then runs backwards
from the end of the text, using those scores as its heuristic. The heuristic is exact, so paths are produced in
score order with no wasted expansions. See Nagata, "A stochastic Japanese morphological analyzer using a
forward-DP backward-A* n-best search algorithm" (1994).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, arrow_udf, col, concat, get, reverse, size

from tickloom.llm.joins import unique_column_name
from tickloom.llm.piece_lattice import PieceLattice
from tickloom.llm.piece_model import PieceModel
from tickloom.llm.portions import make_text_udf
from tickloom.llm.ragged import (
    list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    struct_array,
)
from tickloom.llm.token_counts import TRIE_TEXT_BYTES

N_BEST = 4

_EDIT_TYPE = pa.struct(
    {"start": pa.int32(), "length": pa.int32(), "ids": pa.list_(pa.int32())}
)
_ALTERNATIVES_TYPE = pa.list_(
    pa.struct({"score": pa.float64(), "edits": pa.list_(_EDIT_TYPE)})
)
_RESULT_COLUMNS = {
    "ids": "array<int>",
    "score": "double",
    "alternatives": "array<struct<score: double, edits: array<struct<start: int, length: int, ids: array<int>>>>>",
    "lossless": "boolean",
}


def encode_pieces(
    docs: DataFrame, model: PieceModel, n_best: int = N_BEST
) -> DataFrame:
    """Add the ``ids`` and ``score`` of each text's best segmentation, plus ``alternatives`` and ``lossless``.

    ``alternatives`` holds up to ``n_best - 1`` next-best segmentations in descending score order. Each is stored
    as edits to the best one; use :func:`segmentation` to reconstruct its ids. ``lossless`` is true if decoding
    reproduces the text exactly, which fails only when the model's normalisation changes the text.

    Rows are encoded independently, regardless of id, and ties are broken deterministically. A null text is treated
    as empty and has no ids. Existing columns with the same names are overwritten, and empty input produces empty
    output.
    """
    if n_best < 1:
        raise ValueError("n_best must be 1 or more")
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _RESULT_COLUMNS.items()
    )
    temp_col = unique_column_name(docs, "encoding")
    encoded = docs.withColumn(
        temp_col,
        make_text_udf(partial(_encode, model, n_best), schema, TRIE_TEXT_BYTES)("text"),
    )
    return encoded.withColumns(
        {name: col(temp_col)[name] for name in _RESULT_COLUMNS}
    ).drop(temp_col)


def segmentation(rank: int) -> Column:
    """Return the ids of an encoded row's segmentation at ``rank`` (0 is the best), or null if there is none."""

    def apply_edit(ids: Column, edit: Column) -> Column:
        return concat(
            F.slice(ids, 1, edit.start),
            edit.ids,
            F.slice(ids, edit.start + edit.length + 1, size(ids)),
        )

    return (
        aggregate(reverse(get("alternatives", rank - 1).edits), "ids", apply_edit)
        if rank
        else col("ids")
    )


def decode_pieces(ids: Column | str, model: PieceModel) -> Column:
    """Decode an array of piece ids to text. Control pieces are omitted, and a null array decodes to null."""

    def decode(id_lists: pa.Array) -> pa.Array:
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        return pc.if_else(
            id_lists.is_valid(),
            model.decode(id_lists.flatten().fill_null(-1).to_numpy(), offsets),
            None,
        )

    return arrow_udf(decode, "string")(ids)


def _encode(model: PieceModel, n_best: int, texts: pa.Array) -> pa.Array:
    pre_tokens, offsets = model.pre_tokens(texts)
    pre_token_ids = pre_tokens.indices.to_numpy()
    lattice = PieceLattice(model, pre_tokens.dictionary)
    search = _BackwardSearch(lattice)
    paths = search.best_paths.take(pre_token_ids)
    ids = paths.values.to_numpy()
    id_offsets = paths.offsets.to_numpy()
    scores = np.bincount(
        offsets_to_parent_indices(offsets),
        lattice.forward[lattice.terminals][pre_token_ids],
        len(texts),
    ).astype(float)
    alternatives = [
        search.alternatives(
            pre_token_ids[start:end],
            id_offsets[start:end] - id_offsets[start],
            score,
            n_best - 1,
        )
        for (start, end), score in zip(pairwise(offsets.tolist()), scores.tolist())
    ]
    return struct_array(
        ids=list_array(ids, id_offsets[offsets]),
        score=scores,
        alternatives=pa.array(alternatives, _ALTERNATIVES_TYPE),
        lossless=pc.equal(model.decode(ids, id_offsets[offsets]), texts.fill_null("")),
    )


class _BackwardSearch:
    """A* lattice search, prioritised by loss: the score gap between a path's best completion and the best path."""

    def __init__(self, lattice: PieceLattice) -> None:
        losses = lattice.forward[lattice.targets] - (
            lattice.forward[lattice.sources] + lattice.scores
        )
        self._losses = losses.data
        self._first_edge = lattice.first_edge.data
        self._sources = lattice.sources.data
        self._pieces = lattice.pieces.data
        self._terminals = lattice.terminals

        is_alternative = lattice.best_edge[lattice.targets] != np.arange(len(losses))
        min_alternative_loss = np.full(len(lattice.forward), np.inf)
        np.minimum.at(
            min_alternative_loss,
            lattice.targets[is_alternative],
            losses[is_alternative],
        )
        self._offsets = lengths_to_offsets(lattice.counts[lattice.terminals])
        self._best_ids = np.empty(self._offsets[-1], np.int32)
        # Regret is the score gap between a pre-token's best and second-best segmentations.
        self._regrets = np.full(len(lattice.terminals), np.inf)
        pre_token_ids = np.arange(len(lattice.terminals))
        nodes = lattice.terminals
        while len(pre_token_ids):
            edges = lattice.best_edge[nodes]
            self._best_ids[self._offsets[pre_token_ids] + lattice.counts[nodes] - 1] = (
                lattice.pieces[edges]
            )
            self._regrets[pre_token_ids] = np.minimum(
                self._regrets[pre_token_ids], min_alternative_loss[nodes]
            )
            nodes = lattice.sources[edges]
            pre_token_ids = pre_token_ids[nodes > 0]
            nodes = nodes[nodes > 0]
        self.best_paths = list_array(self._best_ids, self._offsets)

    def alternatives(
        self,
        pre_token_ids: np.ndarray,
        id_starts: np.ndarray,
        best_score: float,
        count: int,
    ) -> list[tuple]:
        """Return the score and edits for each of a text's ``count`` next-best segmentations.

        They can differ from the best only in the ``count`` pre-tokens with the lowest regret, so the search skips
        all others.
        """
        positions = np.sort(
            np.argsort(self._regrets[pre_token_ids], kind="stable")[:count]
        )
        pre_token_ids, id_starts = (
            pre_token_ids[positions],
            id_starts[positions].tolist(),
        )
        best_ids = [
            self._best_ids[self._offsets[index] : self._offsets[index + 1]].tolist()
            for index in pre_token_ids.tolist()
        ]
        results = []
        for loss, path in islice(
            self._paths(self._terminals[pre_token_ids].tolist(), count + 1), 1, None
        ):
            path_ids = defaultdict(list)
            while path:
                index, piece, path = path
                path_ids[index].append(piece)
            edits = [
                (id_starts[index], len(best_ids[index]), ids)
                for index, ids in path_ids.items()
                if ids != best_ids[index]
            ]
            results.append((best_score - loss, edits))
        return results

    def _paths(self, terminals: list[int], count: int) -> Iterator[tuple[float, tuple]]:
        """Yield ``(loss, path)`` for the ``count`` best paths through a sequence of pre-tokens.

        Each path is a linked list of ``(pre-token index, piece, rest)`` tuples.
        """
        losses = self._losses
        sources = self._sources
        pieces = self._pieces
        frontier = [(0.0, len(terminals), 0, ())]
        while frontier:
            loss, index, node, path = frontier.pop(0)
            if not node:
                if not index:
                    yield loss, path
                    count -= 1
                    continue
                index -= 1
                node = terminals[index]
            edges = range(
                self._first_edge[node + 1] - 1, self._first_edge[node] - 1, -1
            )
            frontier[:0] = [
                (loss + losses[edge], index, sources[edge], (index, pieces[edge], path))
                for edge in edges
            ]
            # Ties favour the newest entry and longest piece, matching the forward pass. Every entry completes
            # to a path with exactly its loss, so entries beyond the remaining count can safely be pruned.
            frontier.sort(key=itemgetter(0))
            del frontier[count:]
