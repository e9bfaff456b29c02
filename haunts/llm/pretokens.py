"""Find the pre-tokens of a text from overlapping chunks that were split independently.

A split pattern has no lookbehind, so two splits that share one boundary share all later ones. A
chunk may start in the middle of a pre-token, but its boundaries are valid from the first one that
matches a boundary of the preceding text. Boundaries are offsets into the text's UTF-8 bytes.
"""

from __future__ import annotations

import functools
import sys
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import regex
import tiktoken

from haunts.llm import arrays

# The end of a chunk may truncate its last pre-token, and split one like 'll into two.
UNSTABLE_TRAILING_PRETOKENS = 2


@dataclass(frozen=True)
class PreTokenizer:
    """Splits text by ``pattern``, in chunks ``stride`` bytes apart that share ``overlap`` bytes.

    The pattern must match every character and have no capture groups, no lookbehind, and no
    lookahead beyond the next pre-token. The patterns of common byte-level vocabularies all comply.
    """

    pattern: str
    stride: int
    overlap: int

    def __post_init__(self):
        if self.stride < 1 or self.overlap < 0:
            raise ValueError(
                "the stride must be positive, and the overlap not negative"
            )

    @property
    def width(self) -> int:
        return self.stride + self.overlap

    def mark(self, chunk: bytes, is_last_chunk: bool) -> bytes:
        """Return a bitmap of the boundary offsets found by splitting ``chunk`` on its own."""
        is_boundary = np.zeros(len(chunk) + 1, bool)
        is_boundary[self._boundaries(chunk, is_last_chunk)] = True
        return np.packbits(is_boundary).tobytes()

    def stitch(self, text: bytes, bitmaps: Sequence[bytes]) -> np.ndarray:
        """Return the end offset of each pre-token, given the chunks' boundary ``bitmaps`` in order.

        If a chunk does not align with the preceding boundaries, as with a pre-token longer than the
        overlap, or if no chunks remain, ``text`` is re-split from its last known boundary.
        """
        chunk_boundaries = (
            chunk_index * self.stride
            + np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8)))
            for chunk_index, bitmap in enumerate(bitmaps)
        )
        ends, last_boundary = [np.zeros(0, np.int64)], 0
        for candidates in (*chunk_boundaries, np.array([len(text)])):
            while len(candidates) and last_boundary < candidates[-1]:
                remaining = candidates[np.searchsorted(candidates, last_boundary) :]
                ends.append(
                    remaining[1:]
                    if remaining[0] == last_boundary
                    else self._split_on(text, last_boundary)
                )
                last_boundary = ends[-1][-1]
        return np.concatenate(ends)

    def _split_on(self, text: bytes, start: int) -> np.ndarray:
        """Return the next boundaries after ``start``, doubling the chunk width until some exist."""
        width, boundaries = self.width, []
        while len(boundaries) < 2:
            boundaries = self._boundaries(
                text[start : start + width], start + width >= len(text)
            )
            width *= 2
        return start + boundaries[1:]

    def _boundaries(self, chunk: bytes, is_last_chunk: bool) -> np.ndarray:
        # A multi-byte character truncated at either end of the chunk is left to the adjacent chunk.
        decoded = _mask_unsupported_characters(chunk.decode(errors="ignore"))
        byte_offsets = np.flatnonzero(
            np.frombuffer(chunk + b" ", np.uint8) & 0xC0 != 0x80
        )
        pretokens = _compile_cached(self.pattern).findall(decoded)
        char_offsets = arrays.lengths_to_offsets(
            np.fromiter(map(len, pretokens), np.int64, len(pretokens))
        )
        if char_offsets[-1] != len(decoded):
            raise ValueError(
                "the split pattern must match every character and capture no group"
            )
        return byte_offsets[
            (
                char_offsets
                if is_last_chunk
                else char_offsets[:-UNSTABLE_TRAILING_PRETOKENS]
            )
        ]


_compile_cached = functools.cache(regex.compile)


def _mask_unsupported_characters(text: str) -> str:
    """Replace each letter or digit that tiktoken does not recognize with U+FFFD."""
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    is_unsupported = _newer_unicode_mask()[code_points]
    if not is_unsupported.any():
        return text
    return np.where(is_unsupported, 0xFFFD, code_points).tobytes().decode("utf-32-le")


@functools.cache
def _newer_unicode_mask() -> np.ndarray:
    """Return a mask of code points assigned as letters or digits after tiktoken's Unicode version."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    non_alnum_encoding = tiktoken.Encoding(
        "others",
        pat_str=r"[^\p{L}\p{N}]",
        mergeable_ranks=byte_ranks,
        special_tokens={},
    )
    unsupported_bytes = bytes(
        non_alnum_encoding.encode_ordinary(
            "".join(regex.findall(r"[\p{L}\p{N}]+", all_chars))
        )
    )
    mask = np.zeros(sys.maxunicode + 1, bool)
    mask[list(map(ord, unsupported_bytes.decode()))] = True
    return mask
