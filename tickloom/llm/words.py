"""Vectorized word tokenization and n-gram hashing for batches of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickloom.llm.ragged import (
    get_string_buffers,
    lengths_to_offsets,
    concat_ranges,
    string_array,
)

WHITE_SPACE = b" \t\n\v\f\r"
ASCII_NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# 2^64 divided by the golden ratio. It is odd, so it is invertible modulo 2^64.
_HASH_BASE = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


class Words:
    """A batch of texts split into words, indexed across the whole batch. Null texts have no words.

    A word is a maximal run of bytes not in ``separators``, which must include the space. Word ``i`` is
    ``data[starts[i]:ends[i]]``. Text ``t`` covers the words from ``offsets[t]`` up to ``offsets[t + 1]``, and
    the bytes from ``bounds[t]`` up to ``bounds[t + 1]``, including an appended trailing space.
    """

    def __init__(self, texts: pa.Array, separators: bytes = WHITE_SPACE) -> None:
        self.data, self.bounds = get_string_buffers(
            pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), "", " ")
        )
        word_mask = self.data.tobytes().translate(
            bytes(code not in separators for code in range(256))
        )
        self._edges = np.flatnonzero(
            np.diff(np.frombuffer(word_mask, bool), prepend=False)
        )
        self.starts, self.ends = self._edges[0::2], self._edges[1::2]
        self.offsets = np.searchsorted(self._edges, self.bounds) // 2
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def strings(self) -> pa.Array:
        words_and_gaps = string_array(self.data, np.append(self._edges, len(self.data)))
        return words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word: the sum of the position-dependent hashes of its 8-byte chunks."""
        chunk_counts = (self.ends - self.starts + 7) >> 3
        chunk_starts = np.repeat(self.starts, chunk_counts) + 8 * concat_ranges(
            0, chunk_counts
        )
        bytes_left = np.repeat(self.ends, chunk_counts) - chunk_starts
        values = self._load(chunk_starts, np.minimum(bytes_left, 8))
        hashes = mix64(values + bytes_left.view(np.uint64) * np.uint64(_HASH_BASE))
        return np.diff(_prefix_sums(hashes)[lengths_to_offsets(chunk_counts)])

    def heads(self, size: int) -> np.ndarray:
        """Return the first ``size`` bytes (at most 8) of each word, packed into an integer."""
        return self._load(self.starts, np.minimum(self.ends - self.starts, size))

    def _load(self, byte_offsets: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        padded = np.append(self.data, np.zeros(8, np.uint8))
        return (
            np.ndarray(len(self.data), "<u8", padded, strides=1)[byte_offsets]
            & _LOW_BYTE_MASKS[sizes]
        )


class RollingHash:
    """Polynomial rolling hash over word hashes. Computes a 64-bit hash of any word n-gram in constant time."""

    def __init__(self, words: Words) -> None:
        self._sums = _prefix_sums(words.hashes() * _powers(_HASH_BASE, len(words)))
        self._inverse_powers = _powers(pow(_HASH_BASE, -1, 2**64), len(words))

    def of(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        polynomial = (
            self._sums[starts + lengths] - self._sums[starts]
        ) * self._inverse_powers[starts]
        return mix64(polynomial).view(np.int64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which each input bit affects every output bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    return np.concatenate((np.zeros(1, np.uint64), np.cumsum(values)))


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
