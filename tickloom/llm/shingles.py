"""Word shingle sets: MinHash sketching and all-pairs comparison within groups of a few hundred texts."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tickloom.llm.portions import compute_chunk_slices
from tickloom.llm.ragged import (
    list_array,
    offsets_to_parent_indices,
    concat_ranges,
    run_start_mask,
    struct_array,
    segment_sums,
)
from tickloom.llm.words import RollingHash, Words, mix64

MINWISE_TOKENS = 128
SKETCH_SCHEMA = "n_shingles long, digest binary, tokens array<smallint>"

# Multiplying by an odd number permutes the 32-bit hashes.
_PERMUTATIONS = (
    mix64(np.arange(1, MINWISE_TOKENS + 1, dtype=np.uint64)).astype(np.uint32) | 1
)
_SHINGLES_PER_MATMUL = 4096


def compute_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's sorted, distinct 64-bit shingle fingerprints, and the size of each set.

    Words are split on ASCII whitespace, and only A-Z is lowercased. A text with fewer than ``shingle_words`` words
    has one shingle, and a text with no words has none.
    """
    words = Words(pc.ascii_lower(texts))
    widths = np.clip(words.counts, 1, shingle_words)
    counts = words.counts - widths + 1
    starts = concat_ranges(words.offsets[:-1], counts)
    shingles = RollingHash(words).of(starts, np.repeat(widths, counts))
    offsets = np.searchsorted(starts, words.offsets)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    distinct_mask = run_start_mask(shingles, offsets_to_parent_indices(offsets))
    return shingles[distinct_mask], segment_sums(distinct_mask, offsets)


def compute_minhash_sketches(shingle_words: int, texts: pa.Array) -> pa.Array:
    """Return each shingle set's size, content digest and MinHash signature (16 bits per permutation)."""
    shingles, sizes = compute_shingle_sets(texts, shingle_words)
    ends = np.cumsum(sizes)
    is_nonempty = sizes > 0
    hashes = shingles.astype(np.uint32)
    starts = (ends - sizes)[is_nonempty]
    signatures = np.zeros((len(texts), MINWISE_TOKENS), np.int16)
    signatures[is_nonempty] = np.transpose(
        [np.minimum.reduceat(hashes * factor, starts) for factor in _PERMUTATIONS]
    )
    return struct_array(
        n_shingles=sizes,
        digest=pa.array(
            [
                xxhash.xxh3_128_digest(shingle_set.tobytes())
                for shingle_set in np.split(shingles, ends[:-1])
            ]
        ),
        tokens=list_array(
            signatures.ravel(), MINWISE_TOKENS * np.arange(len(texts) + 1)
        ),
    )


def cluster_by_jaccard(
    texts: pa.Array, shingle_words: int, threshold: float
) -> np.ndarray:
    """Label each text with the smallest index in its connected component.

    Two texts are linked if their Jaccard similarity is at least ``threshold``.
    """
    shingles, sizes = map(
        np.concatenate,
        zip(
            *(
                compute_shingle_sets(texts[chunk_slice], shingle_words)
                for chunk_slice in compute_chunk_slices(texts)
            )
        ),
    )
    intersections = _intersection_sizes(shingles, sizes)
    adjacency = intersections / (sizes[:, None] + sizes - intersections) >= threshold
    labels = np.arange(len(texts))
    while True:
        min_neighbour_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if (min_neighbour_labels == labels).all():
            return labels
        labels = min_neighbour_labels[min_neighbour_labels]


def _intersection_sizes(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes as ``incidence @ incidence.T``, ignoring shingles unique to one set."""
    order = np.argsort(shingles)
    is_run_start = run_start_mask(shingles[order])
    is_shared = ~(is_run_start & np.append(is_run_start[1:], True))
    rows = np.repeat(np.arange(len(sizes)), sizes)[order[is_shared]]
    block_ids, columns = np.divmod(
        np.cumsum(is_run_start[is_shared]) - 1, _SHINGLES_PER_MATMUL
    )
    intersections = np.zeros((len(sizes), len(sizes)))
    for start, end in pairwise(
        [*np.flatnonzero(run_start_mask(block_ids)), len(block_ids)]
    ):
        incidence = np.zeros((len(sizes), columns[end - 1] + 1), np.float32)
        incidence[rows[start:end], columns[start:end]] = 1
        intersections += incidence @ incidence.T
    return intersections
