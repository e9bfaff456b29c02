"""Wu-Manber multi-pattern search over bytes, vectorized across parallel cursors."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np

from haunts.llm import arrays

# Number of text bytes scanned by each cursor.
LANE_BYTES = 256
# Minimum pattern length of each class. The shortest pattern limits the shift distance, so classes
# are searched separately to keep a few short patterns from slowing down the rest.
LENGTH_CLASSES = (1, 8, 20, 40)
MAX_BLOCK_BYTES = 16
CANDIDATE_BATCH_SIZE = 1 << 14
MAX_TABLE_BITS = 26


def _block_hashes(words: np.ndarray, starts: np.ndarray, block_size: int) -> np.ndarray:
    parts = [
        arrays.mask_low_bytes(words[starts + i], block_size - i)
        for i in range(0, block_size, 8)
    ]
    return arrays.hash_columns(parts, len(starts))


class _WuManberTables:
    """The shift table and hash buckets for the first ``span`` bytes of a group of patterns."""

    def __init__(
        self, words: np.ndarray, starts: np.ndarray, pattern_ids: np.ndarray, span: int
    ):
        self.span = span
        self.block = min(MAX_BLOCK_BYTES, span // 2 + 1)
        max_offset = span - self.block
        self.bits = min(
            MAX_TABLE_BITS, (len(pattern_ids) * (max_offset + 1)).bit_length() + 4
        )
        self.shifts = np.full(1 << self.bits, max_offset + 1, np.uint8)
        batches = np.split(
            starts, range(CANDIDATE_BATCH_SIZE, len(starts), CANDIDATE_BATCH_SIZE)
        )
        for offset, batch in itertools.product(range(max_offset + 1), batches):
            self.shifts[self._slots(words, batch + offset)] = max_offset - offset
        keys = np.concatenate([self._bucket_keys(words, batch) for batch in batches])
        order = np.argsort(keys)
        self.keys = keys[order]
        self.numbers = pattern_ids[order]

    def _slots(self, words: np.ndarray, block_starts: np.ndarray) -> np.ndarray:
        return (
            _block_hashes(words, block_starts, self.block) >> (64 - self.bits)
        ).view(np.int64)

    def _bucket_keys(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Pack the hashes of the span's last block (high 32 bits) and first block (low 32 bits)."""
        suffix_hash = _block_hashes(words, starts + self.span - self.block, self.block)
        return (suffix_hash >> 32 << 32) | (
            _block_hashes(words, starts, self.block) >> 32
        )

    def _stops(self, words: np.ndarray) -> np.ndarray:
        """Return the start offsets that the shift table cannot rule out."""
        limit = len(words) - self.span + 1
        cursors = np.arange(0, limit, LANE_BYTES)
        ends = np.minimum(cursors + LANE_BYTES, limit)
        candidate_starts = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[self._slots(words, cursors + (self.span - self.block))]
            candidate_starts.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            active = cursors < ends
            cursors, ends = cursors[active], ends[active]
        return np.concatenate(candidate_starts)

    def candidates(self, words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of candidate start offsets, paired with the pattern ids in their buckets."""
        starts = self._stops(words)
        keys = self._bucket_keys(words, starts)
        bucket_starts = np.searchsorted(self.keys, keys)
        bucket_sizes = np.searchsorted(self.keys, keys, "right") - bucket_starts
        for batch in arrays.slice_by_weight(bucket_sizes, CANDIDATE_BATCH_SIZE):
            entries = arrays.concat_ranges(bucket_starts[batch], bucket_sizes[batch])
            yield np.repeat(starts[batch], bucket_sizes[batch]), self.numbers[entries]


def substrings_equal(
    text: np.ndarray,
    starts: np.ndarray,
    other: np.ndarray,
    other_starts: np.ndarray,
    lengths: np.ndarray,
) -> np.ndarray:
    """Return whether each substring of ``text`` equals the corresponding substring of ``other``."""
    text_values = text.take(arrays.concat_ranges(starts, lengths), mode="clip")
    equal = text_values == other[arrays.concat_ranges(other_starts, lengths)]
    all_equal = np.logical_and.reduceat(equal, arrays.lengths_to_offsets(lengths)[:-1])
    return all_equal & (starts + lengths <= len(text))


class PatternSet:
    """A search index over non-empty slices of ``data``, which may overlap and are not copied."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        self.data = data
        self.starts = starts
        self.sizes = lengths
        words = arrays.sliding_uint64(self.data)
        length_classes = np.searchsorted(LENGTH_CLASSES, self.sizes, "right")
        self.tables = []
        for length_class in np.unique(length_classes):
            pattern_ids = np.flatnonzero(length_classes == length_class).astype(
                np.int32
            )
            span = min(int(self.sizes[pattern_ids].min()), LANE_BYTES)
            self.tables.append(
                _WuManberTables(words, self.starts[pattern_ids], pattern_ids, span)
            )

    def find(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and pattern id of every match, including overlapping matches."""
        words = arrays.sliding_uint64(text)
        matches = [np.empty((2, 0), np.int64)]
        for tables in self.tables:
            for starts, pattern_ids in tables.candidates(words):
                patterns = self.data, self.starts[pattern_ids], self.sizes[pattern_ids]
                matches.append(
                    np.stack([starts, pattern_ids])[
                        :, substrings_equal(text, starts, *patterns)
                    ]
                )
        starts, pattern_ids = np.concatenate(matches, axis=1)
        return starts, pattern_ids
