"""NumPy helpers for vectorized processing of text batches within a task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 19
CHUNK_ROWS = 1 << 9
SPACE_BYTE = 0x20
# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Translation table that lowercases A-Z and maps non-alphanumeric ASCII bytes to spaces.
_WORD_BYTE_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else SPACE_BYTE for b in range(256)
).lower()
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 values with full avalanche."""
    mixed = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def hash_columns(columns: Sequence[np.ndarray], num_rows: int) -> np.ndarray:
    """Return a 64-bit hash per row of the unsigned integer ``columns``, which may be an empty list."""
    hashes = np.full(num_rows, GOLDEN_RATIO_64)
    for column in columns:
        hashes += column
        hashes *= MIX_MULTIPLIERS[0]
        hashes ^= hashes >> 29
    return hashes * MIX_MULTIPLIERS[1]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the first element in each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort signed integer ``keys``, preserving the order of equal keys.

    Sorting values is several times faster than an argsort, so when the keys have enough spare bits,
    each index is packed into the low bits of its key.
    """
    index_bits = len(keys).bit_length()
    if not index_bits or keys.min() < 0 or int(keys.max()) >> 64 - index_bits:
        return np.argsort(keys, kind="stable")
    packed = np.left_shift(keys, index_bits, dtype=np.int64)
    packed |= np.arange(len(keys))
    packed.view(np.uint64).sort()
    packed &= (1 << index_bits) - 1
    return packed


def lists(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def slice_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices whose total weight is at most ``max_weight``, or of one element."""
    offsets = lengths_to_offsets(weights)
    start = 0
    while start < len(weights):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_weight, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def chunk_slices(*columns: pa.Array) -> Iterator[slice]:
    """Yield row slices that split text columns into chunks small enough to process as arrays."""
    row_bytes = sum(
        pc.binary_length(texts).fill_null(0).to_numpy() for texts in columns
    )
    return slice_by_weight(
        np.maximum(row_bytes, CHUNK_BYTES // CHUNK_ROWS), CHUNK_BYTES
    )


def iter_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield ``texts`` in chunks of at most ``CHUNK_ROWS`` rows and ``CHUNK_BYTES`` bytes.

    A text larger than ``CHUNK_BYTES`` gets its own chunk.
    """
    return (texts[row_slice] for row_slice in chunk_slices(texts))


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets, treating nulls as empty."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = filled.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(filled) + 1, 8 * filled.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte window at each position as a little-endian uint64, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def mask_low_bytes(values: np.ndarray, byte_counts: np.ndarray | int) -> np.ndarray:
    """Keep only the first ``byte_counts`` bytes of each ``sliding_uint64`` value."""
    return values & _LOW_BYTE_MASKS[np.minimum(byte_counts, 8)]


def normalize_word_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like ``flatten_bytes``, but replace non-word bytes with spaces and space-pad each text.

    A word is a run of ASCII letters, digits and non-ASCII characters. A-Z are lowercased.
    """
    filled = texts.cast(pa.binary()).fill_null(b"")
    data, offsets = flatten_bytes(pc.binary_join_element_wise(b"", filled, b"", b" "))
    return np.frombuffer(data.tobytes().translate(_WORD_BYTE_TABLE), np.uint8), offsets


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a case-insensitive 64-bit hash of every word, and the word count of each text."""
    data, offsets = normalize_word_bytes(pc.utf8_lower(texts))
    in_word = data != SPACE_BYTE
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[0::2]
    lengths = boundaries[1::2] - boundaries[0::2]
    windows = sliding_uint64(data)
    hashes = mix64(mask_low_bytes(windows[starts], lengths))

    long_words = np.flatnonzero(lengths > 8)
    extra_block_counts = (lengths[long_words] - 1) // 8
    word_idx = np.repeat(long_words, extra_block_counts)
    block_offsets = 8 * concat_ranges(1, extra_block_counts)
    blocks = mask_low_bytes(
        windows[starts[word_idx] + block_offsets], lengths[word_idx] - block_offsets
    )
    np.add.at(
        hashes,
        word_idx,
        mix64(blocks + block_offsets.astype(np.uint64) * GOLDEN_RATIO_64),
    )
    return hashes, np.diff(np.searchsorted(starts, offsets))
