"""Exact arithmetic on integer vectors that are stored as bit planes.

For each group of 64 components, plane ``b`` is one unsigned 64-bit word holding bit ``b`` of every
component. Components are in two's complement, so the last plane has a negative weight. An array of
planes has the axes (vector, group of 64 components, plane).
"""

from __future__ import annotations

import numpy as np

WORD_BITS = 64
_POWERS_OF_TWO = 1 << np.arange(WORD_BITS - 1)


def word_count(dimensions: int) -> int:
    return -(-dimensions // WORD_BITS)


def plane_counts(vectors: np.ndarray) -> np.ndarray:
    """Return the number of bit planes each row needs, including the sign plane."""
    magnitudes = np.maximum(vectors, ~vectors).max(axis=1)
    return np.searchsorted(_POWERS_OF_TWO, magnitudes, "right") + 1


def pack_bit_planes(vectors: np.ndarray) -> np.ndarray:
    """Pack the rows of an integer matrix into bit planes, using the largest bit width of any row."""
    num_rows, dimensions = vectors.shape
    padded = np.zeros((num_rows, WORD_BITS * word_count(dimensions)), np.int64)
    padded[:, :dimensions] = vectors
    planes = [
        np.packbits(padded >> bit & 1 == 1, axis=1, bitorder="little").view("<u8")
        for bit in range(plane_counts(vectors).max(initial=1))
    ]
    return np.stack(planes, axis=-1)


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the dot products of two bit-plane arrays, broadcasting their leading axes.

    Each pair of planes contributes the popcount of their bitwise AND times both plane weights.
    Products that could exceed 2**60 use Python integers, so summing a few of them cannot overflow.
    """
    num_words = left.shape[-2]
    total_planes = left.shape[-1] + right.shape[-1]
    dtype = np.int64 if WORD_BITS * num_words << total_planes <= 1 << 62 else object
    popcounts = np.bitwise_count(left[..., :, None] & right[..., None, :]).astype(dtype)
    return (popcounts @ _plane_weights(right, dtype) @ _plane_weights(left, dtype)).sum(
        axis=-1
    )


def component_sums(planes: np.ndarray) -> np.ndarray:
    """Sum the vectors as Python integers, zero-padding the result to a multiple of 64 components."""
    bits = np.unpackbits(planes[..., None].view(np.uint8), axis=-1, bitorder="little")
    return (_plane_weights(planes, object) @ bits.sum(axis=0).astype(object)).ravel()


def _plane_weights(planes: np.ndarray, dtype: type) -> np.ndarray:
    *lower_weights, sign_weight = (1 << bit for bit in range(planes.shape[-1]))
    return np.array([*lower_weights, -sign_weight], dtype)
