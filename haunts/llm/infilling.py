"""Apply and reverse the fill-in-the-middle (FIM) transformation for training texts.

The bytes of each batch of texts are indexed by class in a wavelet matrix. Rank queries count each
text's units, select queries find its two split points, and further rank queries convert those from
byte to character offsets. The Python UDF returns only these numbers; sampling, splitting and
restoring run in the JVM. No shuffle is needed.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haunts.llm import arrays
from haunts.llm.frames import to_valid_utf8, with_struct_fields
from haunts.llm.wavelet import WaveletMatrix

# The last byte of a character holds its class; any earlier bytes are classified as INNER.
INNER, OTHER, BLANK, NEWLINE = range(4)
# A unit ends after a byte in one of these classes, or at the end of the text.
UNIT_END_CLASSES = {
    "line": [NEWLINE],
    "word": [BLANK, NEWLINE],
    "character": [OTHER, BLANK, NEWLINE],
}

_BYTE_CLASSES = bytes(
    NEWLINE if byte == ord("\n") else BLANK if bytes([byte]).isspace() else OTHER
    for byte in range(256)
)
_SPLIT_FIELDS = ["n", "prefix_chars", "middle_chars"]


@dataclass(frozen=True)
class FillInMiddle:
    """Splits texts into prefix, middle and suffix at unit boundaries and reorders them for FIM.

    A unit is a line, a word with its trailing whitespace character, or a character. ``rate`` percent
    of the texts are transformed, and ``suffix_first`` percent of those start with the suffix.
    ``marks`` are the sentinel tokens that precede the prefix, the suffix and the middle.
    """

    unit: str = "line"
    rate: int = 100
    suffix_first: int = 50
    seed: int = 0
    marks: tuple[str, str, str] = ("<P>", "<S>", "<M>")

    def __post_init__(self):
        if self.unit not in UNIT_END_CLASSES:
            raise ValueError(f"the unit must be one of {', '.join(UNIT_END_CLASSES)}")
        has_nested_marks = any(
            mark in other for mark, other in itertools.permutations(self.marks, 2)
        )
        mark_suffixes = tuple(
            mark[start:] for mark in self.marks for start in range(1, len(mark))
        )
        if has_nested_marks or any(
            mark.startswith(mark_suffixes) for mark in self.marks
        ):
            raise ValueError("marks that can overlap would make the output ambiguous")

    def transform(self, docs: DataFrame) -> DataFrame:
        """Apply the FIM transformation to ``text``.

        Adds these columns, replacing any with the same name:

        - ``output``, the transformed text
        - ``n``, the number of units
        - ``form``: 'psm' (prefix-suffix-middle), 'spm' (suffix-prefix-middle) or 'plain'
        - ``prefix_chars`` and ``middle_chars``, lengths in code points, null for plain texts

        Four 32-bit pseudorandom values are taken from the SHA-256 of ``<seed>:<doc_id>``. They pick
        two split points from 0 to ``n`` units (possibly equal), whether to transform, and the form.
        Results are therefore deterministic across duplicate rows and reruns. Null IDs and texts are
        treated as empty strings. Empty texts and texts containing a sentinel token stay plain. Texts
        are never truncated, and invalid UTF-8 becomes replacement characters. No rows are dropped.
        """
        end_classes = UNIT_END_CLASSES[self.unit]

        @F.arrow_udf(", ".join(f"{name} bigint" for name in _SPLIT_FIELDS))
        def compute_splits(
            texts: pa.Array, first_draw: pa.Array, second_draw: pa.Array
        ) -> pa.Array:
            draws = np.stack([first_draw.to_numpy(), second_draw.to_numpy()])
            splits = np.zeros((len(_SPLIT_FIELDS), len(texts)), np.int64)
            for rows in arrays.chunk_slices(texts):
                splits[:, rows] = _choose_split_points(
                    texts[rows], draws[:, rows], end_classes
                )
            return pa.StructArray.from_arrays(list(splits), _SPLIT_FIELDS)

        text = F.coalesce(to_valid_utf8(), F.lit(""))
        split_df = with_struct_fields(
            docs, compute_splits(text, self._draw(0), self._draw(1))
        )
        is_plain = (text == "") | (self._draw(2) % 100 >= self.rate)
        for mark in self.marks:
            is_plain |= text.contains(mark)
        fim_form = F.when(self._draw(3) % 100 < self.suffix_first, "spm").otherwise(
            "psm"
        )
        with_form_df = split_df.withColumn(
            "form", F.when(is_plain, "plain").otherwise(fim_form)
        )
        length_columns = {
            name: F.when(F.col("form") != "plain", F.col(name))
            for name in _SPLIT_FIELDS[1:]
        }
        return with_form_df.withColumns(
            {**length_columns, "output": self._arranged(text)}
        )

    def restore(self, df: DataFrame) -> DataFrame:
        """Reverse ``transform``, rebuilding the text from ``output`` and ``form`` as ``restored``."""
        prefix_mark, suffix_mark, middle_mark = self.marks
        prefix_and_suffix = F.substring_index("output", middle_mark, 1)

        def extract_between(start_mark: str, end_mark: str) -> Column:
            return F.substring_index(
                F.substring_index(prefix_and_suffix, start_mark, -1), end_mark, 1
            )

        middle = F.substring_index("output", middle_mark, -1)
        restored = F.concat(
            extract_between(prefix_mark, suffix_mark),
            middle,
            extract_between(suffix_mark, prefix_mark),
        )
        is_plain = F.col("form") == "plain"
        return df.withColumn(
            "restored", F.when(is_plain, F.col("output")).otherwise(restored)
        )

    def _draw(self, index: int) -> Column:
        digest = F.sha2(F.concat_ws("", F.lit(f"{self.seed}:"), "doc_id"), 256)
        return F.conv(F.substring(digest, 8 * index + 1, 8), 16, 10).cast("bigint")

    def _arranged(self, text: Column) -> Column:
        prefix_chars = F.col("prefix_chars")
        middle_chars = F.col("middle_chars")
        spans = (
            (F.lit(1), prefix_chars),
            (prefix_chars + middle_chars + 1, None),
            (prefix_chars + 1, middle_chars),
        )
        prefix, suffix, middle = (
            F.concat(F.lit(mark), F.substr(text, *span))
            for mark, span in zip(self.marks, spans)
        )
        return (
            F.when(F.col("form") == "psm", F.concat(prefix, suffix, middle))
            .when(F.col("form") == "spm", F.concat(suffix, prefix, middle))
            .otherwise(text)
        )


def _choose_split_points(
    texts: pa.Array, draws: np.ndarray, end_classes: list[int]
) -> tuple[np.ndarray, ...]:
    """Return each text's unit count, and its prefix and middle lengths in characters."""
    data, offsets = arrays.flatten_bytes(texts)
    classes = np.frombuffer(bytearray(data).translate(_BYTE_CLASSES), np.uint8)
    classes[:-1][data[1:] & 0xC0 == 0x80] = INNER
    index = WaveletMatrix(classes, levels=2)

    starts, ends = offsets[:-1], offsets[1:]
    start_ranks = index.rank(end_classes, starts)
    unit_counts = (
        index.rank(end_classes, np.maximum(starts, ends - 1))
        - start_ranks
        + (ends > starts)
    )
    split_units = np.sort(draws % (unit_counts + 1), axis=0)
    split_offsets = np.where(split_units == 0, starts, ends)
    is_interior = (split_units > 0) & (split_units < unit_counts)
    split_offsets[is_interior] = (
        index.select(end_classes, (start_ranks + split_units - 1)[is_interior]) + 1
    )
    char_offsets = index.rank(
        UNIT_END_CLASSES["character"], np.vstack([starts, split_offsets])
    )
    return unit_counts, *np.diff(char_offsets, axis=0)
