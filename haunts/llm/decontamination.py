"""Detect benchmark contamination in a corpus by matching word n-grams."""

from __future__ import annotations

import functools
import math

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haunts.llm import arrays
from haunts.llm.frames import with_struct_fields
from haunts.llm.wu_manber import CANDIDATE_BATCH_SIZE, PatternSet, substrings_equal
from haunts.sources.scratch import materialize

HITS_SCHEMA = "n_words bigint, hit_words array<bigint>, item_ids array<string>"


def _normalize_spacing(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Normalize each text to `` word word ``, with a single space around every word.

    Returns the concatenated bytes, the space positions, and each text's offset into those
    positions. Adjacent texts are separated by two spaces, so no window can match across them.
    """
    data, offsets = arrays.normalize_word_bytes(texts)
    in_word = data != arrays.SPACE_BYTE
    keep_mask = in_word.copy()
    keep_mask[1:] |= in_word[:-1]
    keep_mask[offsets[:-1]] = True
    spaces_per_text = np.add.reduceat(
        keep_mask & ~in_word, offsets[:-1], dtype=np.int32
    )
    data = data[keep_mask]
    return (
        data,
        np.flatnonzero(data == arrays.SPACE_BYTE),
        arrays.lengths_to_offsets(spaces_per_text),
    )


def _extract_windows(texts: pa.Array, window: int) -> list[np.ndarray]:
    """Extract the sliding word windows (n-grams) of each text.

    Returns the bytes from ``_normalize_spacing``, followed by each window's start offset, byte
    size, word count, source row and a weak hash.
    """
    chunks = [[np.empty(0, dtype) for dtype in ("u1", "i4", "i4", "i4", "i4", "u8")]]
    byte_offset = 0
    for rows in arrays.chunk_slices(texts):
        data, spaces, text_offsets = _normalize_spacing(texts[rows])
        lengths = np.diff(text_offsets) - 1
        counts = np.maximum(lengths - window, 0) + (lengths > 0)
        first_words = arrays.concat_ranges(text_offsets[:-1], counts)
        word_counts = lengths.clip(0, window).repeat(counts)
        starts = spaces[first_words]
        sizes = spaces[first_words + word_counts] + 1 - spaces[first_words]
        word_prefixes = arrays.mask_low_bytes(
            arrays.sliding_uint64(data)[spaces[:-1] + 1], np.diff(spaces)
        )
        hash_sums = np.append(np.uint64(0), arrays.mix64(word_prefixes).cumsum())
        columns = (
            byte_offset + starts,
            sizes,
            word_counts,
            rows.start + arrays.segment_ids(counts),
        )
        chunks.append(
            [
                data,
                *map(np.int32, columns),
                hash_sums[first_words + word_counts] - hash_sums[first_words],
            ]
        )
        byte_offset += len(data)
    return [np.concatenate(column) for column in zip(*chunks)]


class _WindowIndex:
    """Inverted index from deduplicated word windows to the benchmark items that contain them.

    Windows are stored as offsets into the item text, so the index is about six times the text size.
    """

    def __init__(self, item_ids: pa.Array, texts: pa.Array, window: int):
        data, starts, sizes, word_counts, rows, hashes = _extract_windows(texts, window)
        order = np.argsort(hashes).astype(np.int32)
        is_new = arrays.run_start_mask(hashes[order]) | arrays.run_start_mask(
            sizes[order]
        )
        candidates = np.flatnonzero(~is_new)
        for batch in np.split(
            candidates,
            range(CANDIDATE_BATCH_SIZE, len(candidates), CANDIDATE_BATCH_SIZE),
        ):
            current, previous = order[batch], order[batch - 1]
            is_new[batch] = ~substrings_equal(
                data, starts[current], data, starts[previous], sizes[current]
            )

        encoded_ids = item_ids.dictionary_encode(null_encoding="encode")
        self.item_ids = encoded_ids.dictionary
        self.items = encoded_ids.indices.to_numpy()[rows[order]]
        self.item_starts = np.flatnonzero(np.append(is_new, True)).astype(np.int32)
        starts, sizes, self.words = (
            column[order[is_new]] for column in (starts, sizes, word_counts)
        )
        self.patterns = PatternSet(data, starts, sizes)

    def hits(self, texts: pa.Array) -> pa.StructArray:
        """Match the texts against the index and return one ``HITS_SCHEMA`` struct per text."""
        data, spaces, text_offsets = _normalize_spacing(texts)
        starts, windows = self.patterns.find(data)
        first_words = np.searchsorted(spaces, starts)
        matched_words = np.unique(
            arrays.concat_ranges(first_words, self.words[windows])
        )
        hit_counts = np.diff(np.searchsorted(matched_words, text_offsets))
        hit_words = arrays.lists(
            matched_words - np.repeat(text_offsets[:-1], hit_counts), hit_counts
        )

        rows = np.searchsorted(text_offsets, first_words, "right") - 1
        rows, windows = np.unique([rows, windows], axis=1)
        counts = self.item_starts[windows + 1] - self.item_starts[windows]
        items = self.items[arrays.concat_ranges(self.item_starts[windows], counts)]
        rows, items = np.unique([np.repeat(rows, counts), items], axis=1)
        item_ids = arrays.lists(
            self.item_ids.take(items), np.bincount(rows, minlength=len(texts))
        )
        return pa.StructArray.from_arrays(
            [np.diff(text_offsets) - 1, hit_words, item_ids],
            ["n_words", "hit_words", "item_ids"],
        )


def _broadcast_index(items_df: DataFrame, window: int) -> Broadcast[_WindowIndex]:
    index = _WindowIndex(
        *(column.combine_chunks() for column in items_df.toArrow().columns), window
    )
    return items_df.sparkSession.sparkContext.broadcast(index)


def _match_benchmark(index: Broadcast[_WindowIndex]) -> Column:
    @F.arrow_udf(HITS_SCHEMA)
    def benchmark_hits(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [index.value.hits(chunk) for chunk in arrays.iter_chunks(texts)]
        )

    # Mark the UDF nondeterministic so that filtering on its result does not evaluate it twice.
    return benchmark_hits.asNondeterministic()(F.col("text").cast("binary"))


def _match_benchmark_in_parts(
    docs: DataFrame, items_df: DataFrame, window: int, num_parts: int
) -> DataFrame:
    """Scan the corpus once per hash partition of the items, materializing only the hits."""
    digest = F.coalesce(F.sha2("text", 256), F.lit("")).alias("digest")
    hit_dfs = []
    for part in range(num_parts):
        index = _broadcast_index(
            items_df.filter(f"pmod(hash(item_id, text), {num_parts}) = {part}"), window
        )
        hits_df = docs.select(digest, _match_benchmark(index).alias("hits")).select(
            "digest", "hits.*"
        )
        hit_dfs.append(
            materialize(hits_df.filter("size(hit_words) > 0") if part else hits_df)
        )
        index.destroy()
    grouped_hits = functools.reduce(DataFrame.union, hit_dfs).groupBy("digest")
    merged_df = grouped_hits.agg(
        F.max("n_words").alias("n_words"),
        F.expr(
            "array_sort(array_distinct(flatten(collect_set(hit_words)))) AS hit_words"
        ),
        F.expr("array_distinct(flatten(collect_set(item_ids))) AS item_ids"),
    )
    hit_columns = merged_df.columns[1:]
    wrapped_df = docs.drop(*hit_columns).select(F.struct("*").alias("row"), digest)
    return wrapped_df.join(materialize(merged_df), "digest").select(
        "row.*", *hit_columns
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, part_bytes: int = 32 << 20
) -> DataFrame:
    """Flag the words in each ``text`` of ``docs`` that match ``benchmark`` (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Every
    sequence of ``window`` consecutive words in an item is a search pattern; a shorter item must
    match in full. These columns are added to every row, replacing any with the same name:

    - ``n_words``, the word count
    - ``hit_words``, the zero-based positions of the matched words, and ``n_hit``, their count
    - ``item_ids``, the distinct IDs of the matched items, as sorted strings
    - ``contaminated``, whether any word matched

    Null and empty texts have no words in either input, and long texts are not truncated. Duplicate
    documents get identical results, and rows sharing an ``item_id`` count as one item. An item with
    a null ID matches words but is omitted from ``item_ids``. An empty benchmark matches nothing,
    and empty ``docs`` give an empty result.

    The index is broadcast for about ``part_bytes`` of items at a time. A benchmark within that size
    needs one scan and no shuffle; a larger one needs one scan per part and gives the same result.
    Each task uses about eight times a part's size in memory.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    items_df = benchmark.selectExpr(
        "string(item_id) AS item_id", "binary(text) AS text"
    )
    items_df = items_df.filter("length(text) > 0").distinct()
    total_bytes = items_df.selectExpr(
        "sum(length(text) + zeroifnull(octet_length(item_id)))"
    ).first()[0]
    num_parts = math.ceil((total_bytes or 1) / part_bytes)
    if num_parts == 1:
        result_df = with_struct_fields(
            docs, _match_benchmark(_broadcast_index(items_df, window))
        )
    else:
        result_df = _match_benchmark_in_parts(
            docs, materialize(items_df), window, num_parts
        )
    return result_df.withColumns(
        {
            "item_ids": F.array_sort(F.array_compact("item_ids")),
            "n_hit": F.size("hit_words").cast("bigint"),
            "contaminated": F.size("hit_words") > 0,
        }
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return the rows of ``docs`` that ``find_contamination`` does not flag, unchanged."""
    wrapped_df = docs.select(F.struct("*").alias("row"), "text")
    return (
        find_contamination(wrapped_df, benchmark, window)
        .filter("NOT contaminated")
        .select("row.*")
    )
