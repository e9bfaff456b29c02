"""ProbMinHash signatures and exact similarity for word shingles weighted by their counts.

The probability Jaccard similarity of two weight vectors ``x`` and ``y`` is the sum, over their
shared elements ``i``, of ``1 / sum_j max(x_j / x_i, y_j / y_i)``. With equal weights it reduces to
the plain Jaccard similarity. Two signatures match in each register with exactly that probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from haunts.llm import arrays

# A shingle key stores its row index in the top bits, so one sort orders a whole chunk of texts.
HASH_BITS = 64 - (arrays.CHUNK_ROWS - 1).bit_length()
MAX_ARRIVALS_PER_BATCH = 128


@dataclass(frozen=True)
class Shingles:
    """The distinct shingles of a chunk of ``texts`` rows, as sorted ``keys`` with ``counts``."""

    texts: int
    keys: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> Shingles:
        """Extract ``width``-word shingles from a chunk. A shorter text with words yields one."""
        word_hashes, word_counts = arrays.hash_words(texts)
        offsets = arrays.lengths_to_offsets(word_counts + width)
        padded = np.zeros(offsets[-1] + width, np.uint64)
        padded[arrays.concat_ranges(offsets[:-1], word_counts)] = word_hashes
        hashes = arrays.hash_columns(
            [padded[shift : shift - width] for shift in range(width)], offsets[-1]
        )
        shingles_per_text = np.maximum(word_counts - width + 1, word_counts > 0)
        rows = arrays.segment_ids(shingles_per_text).astype(np.uint64)
        keys = rows << HASH_BITS | hashes[
            arrays.concat_ranges(offsets[:-1], shingles_per_text)
        ] >> (64 - HASH_BITS)
        return cls(len(texts), *np.unique(keys, return_counts=True))

    @property
    def rows(self) -> np.ndarray:
        return (self.keys >> HASH_BITS).view(np.int64)

    @property
    def hashes(self) -> np.ndarray:
        return self.keys & ((1 << HASH_BITS) - 1)

    def totals(self) -> np.ndarray:
        return np.bincount(self.rows, self.counts, self.texts)


def compute_signatures(shingles: Shingles, num_registers: int) -> np.ndarray:
    """Return ``num_registers`` shingle hashes per text, or zeros for a text without shingles.

    Each shingle generates arrivals as a Poisson process whose rate is its count. Each arrival goes
    to a random register, and a register keeps its earliest arrival. The random draws depend only on
    the shingle. A shingle stops once its arrival time exceeds those in all registers of its text,
    so a long text needs little more than one draw per shingle.
    """
    min_times = np.full(shingles.texts * num_registers, np.inf)
    signatures = np.zeros(len(min_times), np.uint64)
    hashes, rows, inverse_rates = shingles.hashes, shingles.rows, 1 / shingles.counts
    last_times, num_draws = np.zeros(len(hashes)), 0
    while len(hashes):
        batch_size = min(num_draws // 2 + 1, MAX_ARRIVALS_PER_BATCH)
        draw_ids = np.arange(
            num_draws + 1, num_draws + batch_size + 1, dtype=np.uint64
        )[:, None]
        random_bits = arrays.mix64(hashes + draw_ids * arrays.GOLDEN_RATIO_64)
        register_ids = ((random_bits >> 32) * np.uint64(num_registers) >> 32).view(
            np.int64
        ) + rows * num_registers
        intervals = -np.log((random_bits.astype(np.uint32) + 0.5) / 2**32)
        times = last_times + (intervals * inverse_rates).cumsum(axis=0)
        np.minimum.at(min_times, register_ids.ravel(), times.ravel())
        min_indices = np.flatnonzero(times == min_times[register_ids])
        signatures[register_ids.ravel()[min_indices]] = hashes[
            min_indices % len(hashes)
        ]

        stop_times = min_times.reshape(-1, num_registers).max(axis=1)
        active = np.flatnonzero(times[-1] < stop_times[rows])
        hashes, rows, inverse_rates, last_times = (
            column[active] for column in (hashes, rows, inverse_rates, times[-1])
        )
        num_draws += batch_size
    return signatures.reshape(-1, num_registers)


def similarities(left: Shingles, right: Shingles) -> np.ndarray:
    """Compute the exact row-wise probability Jaccard similarity of ``left`` and ``right``.

    With the shared shingles sorted by ``x / y``, the maximum in the definition takes ``y`` before
    shingle ``i`` and ``x`` from it on, so prefix sums give all denominators.
    """
    right_indices = np.searchsorted(right.keys, left.keys)
    shared = np.flatnonzero(right_indices < len(right.keys))
    shared = shared[right.keys[right_indices[shared]] == left.keys[shared]]
    rows = left.rows[shared]
    x = left.counts[shared]
    y = right.counts[right_indices[shared]]
    order = np.lexsort((x / y, rows))
    x, y = x[order], y[order]
    row_offsets = np.searchsorted(rows, np.arange(left.texts + 1))
    x_sums = arrays.lengths_to_offsets(x)
    y_sums = arrays.lengths_to_offsets(y)
    x_part = left.totals()[rows] - (x_sums[:-1] - x_sums[row_offsets[rows]])
    y_part = right.totals()[rows] - (y_sums[row_offsets[rows + 1]] - y_sums[:-1])
    return np.bincount(rows, 1 / (x_part / x + y_part / y), left.texts).astype(
        np.float64
    )
