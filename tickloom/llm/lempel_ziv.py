"""Relative Lempel-Ziv parsing of a block's passages against passages from earlier documents."""

from __future__ import annotations

import numpy as np

from tickloom.llm.ragged import offsets_to_parent_indices, concat_ranges
from tickloom.llm.suffix_array import SEPARATOR, SuffixArray, insert_separators


class ReferenceBlock:
    """Tokenized passages indexed by one suffix array. A passage can reference any with a smaller ``doc_id``."""

    def __init__(
        self, tokens: np.ndarray, offsets: np.ndarray, doc_ids: np.ndarray
    ) -> None:
        self._tokens, self._offsets = insert_separators(tokens, offsets)
        self._order = SuffixArray(self._tokens).order
        self._rank = np.zeros(len(self._tokens), np.int64)
        self._rank[self._order] = np.arange(len(self._order))
        doc_ranks = np.unique(doc_ids, return_inverse=True)[1].astype(
            np.min_scalar_type(len(doc_ids))
        )
        # Sparse table: level k holds the minimum document rank over 2^k consecutive suffix array entries.
        self._earliest = [
            doc_ranks[offsets_to_parent_indices(self._offsets)[self._order]]
        ]
        while (width := 2 ** (len(self._earliest) - 1)) < len(
            prev_level := self._earliest[-1]
        ):
            self._earliest.append(np.minimum(prev_level[:-width], prev_level[width:]))

    def repeated_spans(self, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return passage indices, starts and lengths of spans covering exactly the windows seen in earlier documents.

        Parsing is vectorized across passages. Each factor is the longest match starting where the previous one
        ended, and factors of at least ``window`` words are duplicates. A duplicate can also cross the boundary
        between two factors, but cannot extend past the second, which would otherwise be longer. The only extra
        lookups needed are therefore for windows that fit within two adjacent factors.
        """
        spans = []
        boundary = self._offsets[:-1]
        end = self._offsets[1:] - 1
        prev_boundary = boundary
        while len(boundary):
            length = self._longest_match(boundary)
            first_start = np.maximum(prev_boundary + 1, boundary - window + 1)
            last_start = np.minimum(boundary - 1, boundary + length - window)
            crossing_starts = concat_ranges(
                first_start, np.maximum(last_start - first_start + 1, 0)
            )
            for starts, lengths in (
                (boundary, length),
                (crossing_starts, self._longest_match(crossing_starts)),
            ):
                spans.append(np.stack((starts, lengths))[:, lengths >= window])
            next_boundary = boundary + np.maximum(length, 1)
            is_active = (boundary + window < end) & (next_boundary < end)
            prev_boundary = boundary[is_active]
            boundary = next_boundary[is_active]
            end = end[is_active]
        starts, lengths = np.concatenate(spans, axis=1)
        passages = np.searchsorted(self._offsets, starts, "right") - 1
        return passages, starts - self._offsets[passages], lengths

    def _longest_match(self, positions: np.ndarray) -> np.ndarray:
        """Return the length of the longest match in an earlier document for each position.

        The best match is the nearest suffix from an earlier document on either side in the suffix array.
        """
        size = len(self._order)
        rank = self._rank[positions]
        doc_rank = self._earliest[0][rank]
        left, right = rank.copy(), rank + 1
        for level, min_doc_ranks in reversed(list(enumerate(self._earliest))):
            width = 2**level
            left -= width * (
                (left >= width)
                & (min_doc_ranks.take(left - width, mode="clip") >= doc_rank)
            )
            right += width * (
                (right + width <= size)
                & (min_doc_ranks.take(right, mode="clip") >= doc_rank)
            )
        return np.maximum(
            self._shared(positions, left - 1), self._shared(positions, right)
        )

    def _shared(self, positions: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """Return the longest common prefix (LCP) length, in words, of the suffixes at each position and rank.

        The length is 0 if the rank is out of range.
        """
        references = self._order.take(ranks, mode="clip")
        lengths = np.zeros_like(positions)
        pending = np.flatnonzero((ranks >= 0) & (ranks < len(self._order)))
        depth = 0
        while len(pending):
            token = self._tokens[positions[pending] + depth]
            pending = pending[
                (token == self._tokens[references[pending] + depth])
                & (token != SEPARATOR)
            ]
            depth += 1
            lengths[pending] = depth
        return lengths
