"""Wavelet matrix with vectorized rank and select queries over a symbol sequence."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np

from haunts.llm import arrays


class BitVector:
    """A bit vector packed into 64-bit words, with a cumulative popcount before each word."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.append(packed, np.zeros(8 - len(packed) % 8, np.uint8)).view(
            "<u8"
        )
        self._ones = arrays.lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._ones[-1]

    def rank(self, bit: int, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``bit`` before each position."""
        low_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        ones = self._ones[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & low_mask
        )
        return ones if bit else positions - ones

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the occurrence of ``bit`` with each zero-based rank."""
        word_ranks = self._ones if bit else 64 * np.arange(len(self._ones)) - self._ones
        low = 64 * (np.searchsorted(word_ranks, ranks, "right") - 1)
        return _bisect(
            lambda positions: self.rank(bit, positions), ranks, low, low + 63
        )


class WaveletMatrix:
    """A sequence of symbols less than ``2 ** levels``, stored as one bit vector per level.

    Each level holds one bit of every symbol, most significant bit first. Between levels, the
    symbols are stably partitioned by that bit, with zeros before ones.
    """

    def __init__(self, symbols: np.ndarray, levels: int):
        self._length = len(symbols)
        self._levels: list[tuple[int, BitVector]] = []
        for shift in reversed(range(levels)):
            bits = symbols & (1 << shift) != 0
            self._levels.append((shift, BitVector(bits)))
            if shift:
                symbols = np.concatenate([symbols[~bits], symbols[bits]])

    def rank(self, symbols: Sequence[int], positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of any of ``symbols`` before each position."""
        return sum(
            self._descend(symbol, positions) - self._origin(symbol)
            for symbol in symbols
        )

    def select(self, symbols: Sequence[int], ranks: np.ndarray) -> np.ndarray:
        """Return the position of the occurrence of any of ``symbols`` with each zero-based rank.

        The occurrence must exist. A single symbol is traced bottom-up through the levels; multiple
        symbols use binary search on ``rank``.
        """
        if len(symbols) > 1:
            low = np.zeros_like(ranks)
            high = np.full_like(ranks, self._length - 1)
            return _bisect(
                lambda positions: self.rank(symbols, positions), ranks, low, high
            )
        [symbol] = symbols
        positions = self._origin(symbol) + ranks
        for shift, level in reversed(self._levels):
            bit = symbol >> shift & 1
            positions = level.select(bit, positions - bit * level.zeros)
        return positions

    def _descend(self, symbol: int, positions: np.ndarray) -> np.ndarray:
        for shift, level in self._levels:
            bit = symbol >> shift & 1
            positions = level.rank(bit, positions) + bit * level.zeros
        return positions

    def _origin(self, symbol: int) -> np.ndarray:
        """Return the start offset of the run of ``symbol`` after partitioning by the last level."""
        return self._descend(symbol, np.zeros(1, np.int64))


def _bisect(
    rank_fn: Callable[[np.ndarray], np.ndarray],
    max_rank: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
) -> np.ndarray:
    """Binary search ``[low, high]`` for the last position whose rank is at most ``max_rank``."""
    while (low < high).any():
        middle = (low + high + 1) // 2
        within_limit = rank_fn(middle) <= max_rank
        low = np.where(within_limit, middle, low)
        high = np.where(within_limit, high, middle - 1)
    return low
