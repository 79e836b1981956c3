"""Word-level suffix array over a bounded shard of text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tickloom.llm.ragged import run_start_mask

# Sentinel for the end of a text or an unmatchable word. It sorts first and never matches, not even itself.
SEPARATOR = -1


def insert_separators(
    tokens: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Insert a separator after each text and return the updated tokens and offsets."""
    return np.insert(tokens, offsets[1:], SEPARATOR), offsets + np.arange(len(offsets))


class SuffixArray:
    """Suffix array whose ``order`` holds all word positions sorted by suffix. ``tokens`` must end in a separator."""

    def __init__(self, tokens: np.ndarray) -> None:
        self.tokens = tokens
        self.order = _sort_suffixes(tokens)
        self._first_words = tokens[self.order]

    def narrow(
        self, query: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Run a vectorized search for the suffixes ``query[start:]``, extending the matches one word at a time.

        Yields ``(length, starts, low, high)`` for the suffixes whose first ``length`` words still match.
        The match positions are ``order[low:high]``. Suffixes with the same first word share its lookup.
        """
        bounds = np.searchsorted(
            self._first_words, np.arange(SEPARATOR, query.max(initial=0) + 2)
        )
        low = bounds[query[starts] + 1]
        high = bounds[query[starts] + 2]
        length, has_match = 1, low < high
        starts = starts[has_match]
        low = low[has_match]
        high = high[has_match]
        while len(starts):
            yield length, starts, low, high
            next_tokens = query[starts + length]
            low = self._first_from(next_tokens, length, low, high - 1)
            has_match = (self.tokens[self.order[low] + length] == next_tokens) & (
                next_tokens != SEPARATOR
            )
            starts, low = starts[has_match], low[has_match]
            high = self._first_from(
                next_tokens[has_match] + 1, length, low + 1, high[has_match]
            )
            length += 1

    def _first_from(
        self, targets: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Binary search each range for the first suffix whose word at ``depth`` is at least its target (lower bound)."""
        low, high = low.copy(), high.copy()
        pending = np.flatnonzero(low < high)
        while len(pending):
            middle = (low[pending] + high[pending]) >> 1
            below_target = self.tokens[self.order[middle] + depth] < targets[pending]
            low[pending[below_target]] = middle[below_target] + 1
            high[pending[~below_target]] = middle[~below_target]
            pending = pending[low[pending] < high[pending]]
        return low


def _sort_suffixes(tokens: np.ndarray) -> np.ndarray:
    """Sort suffixes by Larsson-Sadakane prefix doubling. Each pass sorts only the suffixes that are still tied."""
    size = len(tokens)
    order = np.flatnonzero(tokens != SEPARATOR)
    rank = np.arange(size) - size
    tied = np.arange(len(order))
    keys = tokens[order]
    depth = 1
    while len(tied):
        sort_idx = np.argsort(keys)
        order[tied] = suffixes = order[tied][sort_idx]
        is_group_start = run_start_mask(keys[sort_idx])
        rank[suffixes] = np.maximum.accumulate(np.where(is_group_start, tied, 0))
        still_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        tied = tied[still_tied]
        suffixes = suffixes[still_tied]
        keys = rank[suffixes] * (2 * size) + rank[suffixes + depth]
        depth *= 2
    return order
