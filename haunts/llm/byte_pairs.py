"""Encode and decode texts with a byte-level BPE vocabulary.

Pre-tokenization is the expensive step, so a text longer than one chunk is split into overlapping
chunks that Spark distributes across all tasks. Each chunk yields a bitmap with one bit per byte;
the bitmaps are joined back to the text and stitched together (see ``pretokens``). BPE merges then
run once per distinct pre-token in a batch.
"""

from __future__ import annotations

import base64
import functools
import heapq
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haunts.llm import arrays
from haunts.llm.frames import to_valid_utf8
from haunts.llm.pretokens import PreTokenizer
from haunts.llm.token_counts import MAX_TOKENIZER_BYTES, SPLIT_PATTERN
from haunts.sources import files
from haunts.sources.scratch import materialize

# Limits of the per-worker LRU cache of token ids: number of pre-tokens, and bytes per pre-token.
MAX_CACHED_PIECES = 1 << 18
MAX_CACHED_PIECE_BYTES = 32


class BytePairCodec:
    """BPE encoder and decoder backed by a rank file with one Base64 token and its id per line.

    The file can be on any file system that Spark supports. It is broadcast, so its size is limited
    to ``MAX_TOKENIZER_BYTES``. ``stride`` and ``overlap`` control chunking and do not affect results.
    """

    def __init__(
        self,
        spark: SparkSession,
        ranks_path: str,
        pattern: str = SPLIT_PATTERN,
        stride: int = 1 << 14,
        overlap: int = 1 << 8,
    ):
        if files.get_total_bytes(spark, ranks_path) > MAX_TOKENIZER_BYTES:
            raise ValueError(f"{ranks_path} is too large for a vocabulary")
        content = files.read_bytes(spark, ranks_path)
        if any(
            bytes([byte]) not in _load_vocabulary(content).ranks for byte in range(256)
        ):
            raise ValueError(f"{ranks_path} lacks a token for some byte")
        self._content = spark.sparkContext.broadcast(content)
        self._splitter = PreTokenizer(pattern, stride, overlap)

    def encode(self, docs: DataFrame) -> DataFrame:
        """Add or replace the ``token_ids`` column with the encoding of the full ``text``.

        The ids match tiktoken's. No special tokens are added, and special-token strings are treated
        as ordinary text. Null and empty texts have no tokens, and invalid UTF-8 bytes are encoded as
        replacement characters. All rows are preserved regardless of id, including duplicates.
        """
        content, splitter = self._content, self._splitter

        @F.arrow_udf("array<int>")
        def encode_udf(texts: pa.Array, marks: pa.Array) -> pa.Array:
            vocabulary = _load_vocabulary(content.value)
            encoded_parts = []
            for row_slice in arrays.chunk_slices(texts):
                end_offsets = map(
                    splitter.stitch,
                    texts[row_slice].to_pylist(),
                    marks[row_slice].to_pylist(),
                )
                encoded_parts.append(
                    vocabulary.encode(texts[row_slice], list(end_offsets))
                )
            return pa.concat_arrays(encoded_parts)

        rows = docs.select(F.struct("*").alias("row"))
        text = F.coalesce(to_valid_utf8("row.text"), F.lit("")).cast("binary")
        is_single_chunk = F.length(text) <= splitter.width
        short_rows = rows.filter(is_single_chunk).withColumn(
            "marks", F.lit([]).cast("array<binary>")
        )
        with_marks = short_rows.union(
            self._mark_chunks(rows.filter(~is_single_chunk), text)
        )
        encoded_row = F.col("row").withField("token_ids", encode_udf(text, "marks"))
        # The generator expression stops Spark from re-evaluating the UDF for each use of the ids.
        return with_marks.select(F.inline(F.array(encoded_row)))

    def decode(self, df: DataFrame) -> DataFrame:
        """Add or replace the ``decoded`` column with the concatenated bytes of ``token_ids``.

        The bytes may contain partial characters. The result is null if the array is null, or if it
        contains a null or an out-of-vocabulary id.
        """
        content = self._content

        @F.arrow_udf("binary")
        def decode_udf(token_ids: pa.Array) -> pa.Array:
            return _load_vocabulary(content.value).decode(token_ids)

        return df.withColumn("decoded", decode_udf("token_ids"))

    def _mark_chunks(self, df: DataFrame, text: Column) -> DataFrame:
        """Pre-tokenize each ``row``'s chunks across the cluster and add their bitmaps as ``marks``."""
        splitter = self._splitter

        @F.arrow_udf("binary")
        def mark_udf(chunks: pa.Array, is_last: pa.Array) -> pa.Array:
            return pa.array(
                map(splitter.mark, chunks.to_pylist(), is_last.to_pylist()), pa.binary()
            )

        # A surrogate key distinguishes duplicate rows and avoids hot keys. Materializing it keeps
        # it stable across retries.
        keyed = materialize(df.withColumn("number", F.monotonically_increasing_id()))
        starts_sql = (
            f"sequence(0, length(data) - 1 - {splitter.overlap}, {splitter.stride})"
        )
        chunk_sql = f"substring(data, at + 1, {splitter.width}), at + {splitter.width} >= length(data)"
        # Binding the text to a lambda variable avoids copying it for each chunk.
        chunks_sql = f"transform(array(whole), data -> transform({starts_sql}, at -> struct({chunk_sql})))[0]"
        marks = (
            keyed.select("number", text.alias("whole"))
            .selectExpr("number", f"posexplode({chunks_sql}) AS (position, chunk)")
            .repartition("number", "position")
            .select(
                "number", "position", mark_udf("chunk.col1", "chunk.col2").alias("bits")
            )
            .groupBy("number")
            .agg(
                F.expr("sort_array(collect_list(struct(position, bits))).bits AS marks")
            )
        )
        return keyed.join(marks.hint("merge"), "number").drop("number")


class _Vocabulary:
    def __init__(self, content: bytes):
        lines = filter(None, map(bytes.split, content.splitlines()))
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        # The last entry is a null sentinel for unknown ids.
        tokens = [None] * (max(self.ranks.values(), default=0) + 2)
        for token, rank in self.ranks.items():
            tokens[rank] = token
        self._tokens = pa.array(tokens, pa.binary())
        self._remembered = functools.lru_cache(MAX_CACHED_PIECES)(self._merge)

    def encode(self, texts: pa.Array, end_offsets: list[np.ndarray]) -> pa.Array:
        """Return the token ids of each text, given the end offsets of its pre-tokens."""
        data, offsets = arrays.flatten_bytes(texts)
        counts = np.array([len(text_ends) for text_ends in end_offsets])
        piece_offsets = np.append(
            0, np.concatenate(end_offsets) + np.repeat(offsets[:-1], counts)
        )
        pieces = _to_binary_array(data, piece_offsets).dictionary_encode()
        merged = [
            (
                self._remembered(piece)
                if len(piece) <= MAX_CACHED_PIECE_BYTES
                else self._merge(piece)
            )
            for piece in pieces.dictionary.to_numpy(zero_copy_only=False)
        ]
        id_bytes, starts = arrays.flatten_bytes(
            pa.array(merged, pa.large_binary()).take(pieces.indices)
        )
        return arrays.lists(
            id_bytes.view(np.int32),
            np.diff(starts[arrays.lengths_to_offsets(counts)]) // 4,
        )

    def decode(self, token_ids: pa.Array) -> pa.Array:
        unknown_id = len(self._tokens) - 1
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        offsets = arrays.lengths_to_offsets(
            token_ids.value_lengths().fill_null(0).to_numpy()
        )
        token_lists = pa.ListArray.from_arrays(
            offsets, tokens, mask=token_ids.is_null()
        )
        return pc.binary_join(token_lists, b"")

    def _merge(self, piece: bytes) -> bytes:
        """Apply BPE merges to a pre-token and return its ids as packed 32-bit integers.

        The lowest-ranked pair is merged first, with ties going to the leftmost pair.
        """
        ranks, size = self.ranks, len(piece)
        if piece in ranks:
            return array("i", [ranks[piece]]).tobytes()
        # Parts form a doubly linked list indexed by byte offset. A removed part has next offset 0.
        next_offset = list(range(1, size + 2))
        prev_offset = list(range(-1, size))
        heap = []

        def push_pair(start: int, end: int) -> None:
            if (
                start >= 0
                and end <= size
                and (rank := ranks.get(piece[start:end])) is not None
            ):
                heapq.heappush(heap, (rank, start, end))

        for start in range(size - 1):
            push_pair(start, start + 2)
        while heap:
            _, start, end = heapq.heappop(heap)
            middle = next_offset[start]
            if middle and next_offset[middle] == end:
                next_offset[start], next_offset[middle], prev_offset[end] = (
                    end,
                    0,
                    start,
                )
                push_pair(prev_offset[start], end)
                push_pair(start, next_offset[end])
        parts = (
            piece[start:end] for start, end in enumerate(next_offset[:size]) if end
        )
        return array("i", map(ranks.get, parts)).tobytes()


@functools.lru_cache(maxsize=2)
def _load_vocabulary(content: bytes) -> _Vocabulary:
    return _Vocabulary(content)


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
