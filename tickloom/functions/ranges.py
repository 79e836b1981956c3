"""Vectorized range queries over an array, for use inside a task.

Spark re-aggregates a sliding frame for every row, which takes 36,000 steps per row for an hour of
100 ms slots. These tables take O(n log n) to build and answer a range query of any length in O(1).
Ranges are half-open, ``[start, stop)``. Results for empty ranges are undefined and must be masked
by the caller.
"""

from __future__ import annotations

import numpy as np

# Squaring a number whose binary exponent exceeds this magnitude may overflow or underflow a double.
_MAX_SAFE_EXPONENT = 400


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values)[1].astype(np.int64)


class RangeMoments:
    """Count, mean and sample standard deviation over ranges of pre-aggregated tick rows.

    Uses a disjoint sparse table: level ``k`` splits the rows into blocks of ``2 ** (k + 1)`` and stores
    running moments from each block's midpoint outwards. Every range spans exactly one such midpoint, so
    a query merges two entries that cover exactly its rows. Moments are never subtracted, so outliers
    outside a range can't affect its precision. Means are stored relative to the midpoint row, so
    equal prices give a standard deviation of exactly zero.
    """

    def __init__(
        self, count: np.ndarray, mean: np.ndarray, stddev_pop: np.ndarray
    ) -> None:
        """Build the table from each row's tick count, mean and population standard deviation."""
        self._ticks_before = np.concatenate(([0], np.cumsum(count)))
        needs_longdouble = np.any(np.abs(np.frexp(mean)[1]) > _MAX_SAFE_EXPONENT)
        # Append a padding row so that empty ranges have a valid index.
        row_weights = np.append(count, 1.0)
        self._mean = np.append(mean, 1.0).astype(
            np.longdouble if needs_longdouble else np.float64
        )
        self._m2 = (
            row_weights * np.append(stddev_pop, 0.0).astype(self._mean.dtype) ** 2
        )
        levels = [
            self._run_outwards(row_weights, level)
            for level in range(max(len(count), 1).bit_length())
        ]
        self._offsets, self._squares = (np.concatenate(table) for table in zip(*levels))

    def _run_outwards(
        self, row_weights: np.ndarray, level: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute Welford's running mean and M2 for each half block. Left halves are stored in reverse."""
        size, half_size = len(row_weights), 1 << level
        indices = np.arange(size + -size % half_size).reshape(-1, half_size)
        midpoints = indices[:, :1] | half_size
        indices[::2] ^= half_size - 1
        weights = row_weights.take(indices, mode="clip")
        offsets = self._mean.take(indices, mode="clip") - self._mean.take(
            midpoints, mode="clip"
        )
        running_mean = np.cumsum(weights * offsets, axis=1) / np.cumsum(weights, axis=1)
        m2_increments = self._m2.take(indices, mode="clip").astype(
            offsets.dtype, copy=False
        )
        m2_increments[:, 1:] += (weights * (offsets - running_mean))[:, 1:] * (
            offsets[:, 1:] - running_mean[:, :-1]
        )
        return (
            running_mean.ravel()[:size],
            np.cumsum(m2_increments, axis=1).ravel()[:size],
        )

    def over(
        self, start: np.ndarray, stop: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        last = np.maximum(stop - 1, start)
        level = _bit_length((start ^ last) >> 1)
        midpoint = last >> level << level
        left = level * len(self._mean) + (start ^ ((1 << level) - 1))
        right = level * len(self._mean) + last

        count = self._ticks_before[stop] - self._ticks_before[start]
        left_count = self._ticks_before[midpoint] - self._ticks_before[start]
        left_fraction = left_count / np.maximum(count, 1)
        delta = self._offsets.take(left, mode="clip") - self._offsets[right]
        offset = self._offsets[right] + delta * left_fraction
        m2 = self._squares.take(left, mode="clip") + self._squares[right]
        m2 += delta * delta * left_fraction * (count - left_count)

        is_single_row = start == last
        mean = self._mean[midpoint] + np.where(is_single_row, 0.0, offset)
        variance = np.where(is_single_row, self._m2[start], m2) / np.maximum(
            count - 1, 1
        )
        return (
            count,
            mean.astype(np.float64),
            np.sqrt(np.maximum(variance, 0.0)).astype(np.float64),
        )


class RangeMaximum:
    """Sparse table for maximum queries and threshold searches over ranges of up to ``max_length`` values."""

    def __init__(self, values: np.ndarray, max_length: int) -> None:
        levels = [np.append(values, np.inf)]
        for level in range(int(max_length).bit_length() - 1):
            next_level, step = levels[-1].copy(), 1 << level
            np.maximum(next_level[:-step], levels[-1][step:], out=next_level[:-step])
            levels.append(next_level)
        self._maxima = np.stack(levels)

    def over(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        level = _bit_length((stop - start) >> 1)
        return np.maximum(
            self._maxima[level, start], self._maxima[level, stop - (1 << level)]
        )

    def first_above(self, start: np.ndarray, threshold: np.ndarray) -> np.ndarray:
        """Return the first index from ``start`` whose value exceeds ``threshold``, or else an index past the range."""
        index = start.copy()
        for level in reversed(range(len(self._maxima))):
            index += (self._maxima[level][index] <= threshold).astype(np.int64) << level
        return index
