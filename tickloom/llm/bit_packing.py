"""Fixed-width bit packing of unsigned integers, least significant bit first.

A group of eight ``bits``-bit values occupies exactly ``bits`` bytes. The k-th values of all groups therefore
share the same stride and bit offset, so eight vectorized passes cover the whole array.
"""

from __future__ import annotations

import numpy as np

GROUP_SIZE = 8


def min_bit_width(vocabulary_size: int) -> int:
    """Return the minimum bit width that can represent every id below ``vocabulary_size``."""
    return max(vocabulary_size - 1, 1).bit_length()


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Pack ids of up to 32 bits each, zero-padding the last group."""
    if int(ids.max(initial=0)) >> bits:
        raise ValueError(f"id {ids.max()} doesn't fit in {bits} bits")
    groups = np.pad(ids, (0, -len(ids) % GROUP_SIZE)).reshape(-1, GROUP_SIZE)
    packed = np.zeros((len(groups), bits), np.uint8)
    for lane in range(GROUP_SIZE):
        first_byte, shift = divmod(lane * bits, 8)
        shifted = groups[:, lane].astype(np.uint64) << shift
        for byte in range((shift + bits + 7) // 8):
            packed[:, first_byte + byte] |= (shifted >> 8 * byte).astype(np.uint8)
    return packed.tobytes()


def unpack(packed: bytes, bits: int) -> np.ndarray:
    """Unpack ids from a buffer containing a whole number of groups."""
    ids = np.empty((len(packed) // bits, GROUP_SIZE), "<u4")
    padded = packed + bytes(bits + 8)
    for lane in range(GROUP_SIZE):
        first_byte, shift = divmod(lane * bits, 8)
        ids[:, lane] = (
            np.ndarray(len(ids), "<u8", padded, first_byte, strides=bits) >> shift
            & 2**bits - 1
        )
    return ids.ravel()
