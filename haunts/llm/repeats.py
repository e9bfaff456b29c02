"""Exact substring deduplication: remove every byte of a corpus that is in a long repeated string.

A *window* is a substring of the given length. Its *anchor* (minimizer) is the lowest hash among its
substrings of a fixed shorter length, so equal windows have equal anchors. Consecutive windows with
the same anchor form a *piece*, and pieces are sharded by anchor. Equal windows therefore land in
the same shard and are adjacent in its suffix array.

The first shuffle moves only piece fingerprints, which select what to sort but mark no duplicates.
A piece with a unique anchor cannot match another. Identical pieces (one *variant*) reuse the matches
of their first and last occurrence, so suffix array cost does not grow with the number of copies.
Adjacent pieces overlap, so those two occurrences are sorted as whole *passages*. If a piece that
occurs only once shares its anchor, one copy of each distinct piece with that anchor is sorted too.
"""

from __future__ import annotations

import itertools
import logging
import math
import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haunts.llm import arrays
from haunts.llm.disk_queue import Disk
from haunts.llm.frames import materialize_and_clean_up
from haunts.llm.induced_sort import sort_suffixes
from haunts.operators.skew import join_aggregate
from haunts.session import compute_task_count
from haunts.sources import files
from haunts.sources.scratch import new_scratch_path, materialize

logger = logging.getLogger(__name__)

# Composite key of a text: a document's id and hash, or a piece's anchor and digest.
DOC_KEY = ["major", "minor"]
VARIANT_KEY = ["anchor", "digest"]
RUNS_SCHEMA = "major bigint, minor bigint, start int, windows int"
WINDOW_BATCH_SIZE = 1 << 16
# Shards of this size are sorted in memory; those with a hot anchor exceed it and spill to disk.
SHARD_BYTES = 160 << 10
# A passage holds the duplicated pieces that start within one block of this many bytes.
PASSAGE_BYTES = 2 << 10
# A skewed anchor is replaced by longer ones, reducing the candidates per window by this factor.
NARROWING_FACTOR = 12
# Matches leading continuation bytes or a truncated final character in UTF-8 decoded as Latin-1.
PARTIAL_UTF8_PATTERN = r"\A[\x80-\xBF]{1,3}|([\xC2-\xF4]|[\xE0-\xF4][\x80-\xBF]|[\xF0-\xF4][\x80-\xBF]{2})\z"


def _fold(values: np.ndarray, width: int, target_width: int, combine) -> np.ndarray:
    """Extend sliding-window aggregates from ``width`` to ``target_width`` positions by doubling."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _substring_hashes(data: np.ndarray, size: int) -> np.ndarray:
    def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        mixed = left * arrays.MIX_MULTIPLIERS[0]
        return (mixed ^ (mixed >> 29)) + right

    hashes = _fold(
        arrays.mask_low_bytes(arrays.sliding_uint64(data), size), 8, size, combine
    )
    return arrays.mix64(hashes[: len(data) - size + 1])


def _split_into_pieces(
    batch: pa.RecordBatch, length: int, num_candidates: int
) -> Iterator[pa.RecordBatch]:
    """Split texts into pieces, choosing each window's anchor from ``num_candidates`` substrings.

    A piece is ``periodic`` if its anchor may recur in it, so that its own windows could be equal.
    """
    data, offsets = arrays.flatten_bytes(batch["bytes"])
    boundaries = np.sort(np.concatenate([offsets, offsets - length + 1]))
    keys = {name: batch[name].to_numpy() for name in DOC_KEY}
    for chunk_start in range(0, len(data) - length + 1, WINDOW_BATCH_SIZE):
        chunk = data[chunk_start : chunk_start + WINDOW_BATCH_SIZE + length - 1]
        hashes = _substring_hashes(chunk, length - num_candidates + 1)
        anchors = _fold(hashes, 1, num_candidates, np.minimum)
        is_start = arrays.run_start_mask(anchors)
        is_start[
            boundaries[
                slice(
                    *np.searchsorted(
                        boundaries, [chunk_start, chunk_start + len(anchors)]
                    )
                )
            ]
            - chunk_start
        ] = True
        starts = np.flatnonzero(is_start)
        split_counts = (np.diff(starts, append=len(anchors)) - 1) // num_candidates + 1
        starts = np.repeat(
            starts, split_counts
        ) + num_candidates * arrays.concat_ranges(0, split_counts)
        window_counts = np.diff(starts, append=len(anchors))
        row_indices = np.searchsorted(offsets, chunk_start + starts, "right") - 1
        in_bounds = chunk_start + starts + length <= offsets[row_indices + 1]
        starts, window_counts, row_indices = (
            starts[in_bounds],
            window_counts[in_bounds],
            row_indices[in_bounds],
        )

        chunk_bytes = chunk.tobytes()
        ends = starts + window_counts + length - 1
        pieces = map(
            chunk_bytes.__getitem__, map(slice, starts.tolist(), ends.tolist())
        )
        digests = np.fromiter(map(xxhash.xxh3_64_intdigest, pieces), np.uint64)
        recurring_anchors = anchors[1:][anchors[1:] == hashes[: len(anchors) - 1]]
        yield pa.record_batch(
            {
                **{name: values[row_indices] for name, values in keys.items()},
                "start": (chunk_start + starts - offsets[row_indices]).astype(np.int32),
                "windows": window_counts.astype(np.int32),
                "anchor": anchors[starts].view(np.int64),
                "digest": digests.view(np.int64),
                "periodic": np.isin(anchors[starts], recurring_anchors),
            }
        )


def _find_shard_runs(
    batches: Iterable[pa.RecordBatch], length: int, spill_store: Disk
) -> pa.RecordBatch:
    """Return the runs of windows that match an adjacent entry in one shard's suffix array."""
    batch_metadata = []

    def iter_strings() -> Iterator[pa.Array]:
        for batch in batches:
            sizes = pc.binary_length(batch["bytes"]).to_numpy()
            batch_metadata.append(
                np.stack([*(batch[name].to_numpy() for name in DOC_KEY), sizes + 1])
            )
            yield from (
                batch["bytes"][row_slice]
                for row_slice in arrays.slice_by_weight(sizes, SHARD_BYTES // 2)
            )

    is_repeated, prev_position = None, 0
    for positions, lcp in sort_suffixes(iter_strings(), length, spill_store):
        if is_repeated is None:
            major, minor, padded_sizes = np.hstack(batch_metadata)
            is_repeated = np.zeros(padded_sizes.sum(), bool)
        is_repeated[positions[lcp == length]] = True
        is_repeated[np.append(prev_position, positions[:-1])[lcp == length]] = True
        prev_position = positions[-1]

    starts, ends = np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    offsets = arrays.lengths_to_offsets(padded_sizes)
    row_indices = np.searchsorted(offsets, starts, "right") - 1
    return pa.record_batch(
        {
            "major": major[row_indices],
            "minor": minor[row_indices],
            "start": (starts - offsets[row_indices]).astype(np.int32),
            "windows": (ends - starts).astype(np.int32),
        }
    )


def _bind_whole_bytes(expression: str) -> Column:
    """Evaluate ``expression`` with ``bytes`` bound to ``whole``, avoiding a copy for each use."""
    return F.expr(f"transform(array(bytes), whole -> {expression})[0]")


def _group_into_passages(duplicates_df: DataFrame) -> DataFrame:
    """Group ``pieces`` that have the same relative positions in their ``first`` and ``last`` text.

    A passage is keyed like a piece. It has two ``occurrences``, the first of which starts at ``low``.
    """
    site_expr = f"""struct(
        first.major AS major, first.minor AS minor, first.start div {PASSAGE_BYTES} AS block,
        last.major AS last_major, last.minor AS last_minor, last.start - first.start AS shift)"""
    occurrences_expr = """array(
        struct(1 AS copy, site.major AS major, site.minor AS minor, low AS start),
        struct(2 AS copy, site.last_major AS major, site.last_minor AS minor,
            low + site.shift AS start))"""
    grouped_df = duplicates_df.groupBy(F.expr(f"{site_expr} AS site")).agg(
        F.expr("min(first.start) AS low"),
        F.expr("max(first.start + first.windows) - min(first.start) AS windows"),
        F.expr(
            "collect_list(struct(anchor, digest, first.start, first.windows)) AS pieces"
        ),
    )
    key_exprs = ["xxhash64(1, site) AS anchor", "xxhash64(2, site) AS digest"]
    return grouped_df.selectExpr(
        *key_exprs, "low", "windows", "pieces", f"{occurrences_expr} AS occurrences"
    )


def _map_runs_to_pieces(runs_df: DataFrame, passages_df: DataFrame) -> DataFrame:
    """Map each run in a passage to the pieces that it overlaps."""
    joined_df = runs_df.toDF(*VARIANT_KEY, "offset", "extent").join(
        passages_df, VARIANT_KEY
    )
    exploded_df = joined_df.selectExpr("low + offset AS at", "extent", "inline(pieces)")
    bound_exprs = [
        "greatest(at - start, 0) AS low",
        "least(at + extent - start, windows) AS high",
    ]
    overlaps_df = exploded_df.selectExpr(*VARIANT_KEY, *bound_exprs).filter(
        "low < high"
    )
    return overlaps_df.selectExpr(*VARIANT_KEY, "low", "high - low").distinct()


@dataclass(frozen=True)
class _Search:
    """Finds repeated windows in ``(major, minor, bytes)`` texts, as ``RUNS_SCHEMA`` rows."""

    length: int
    anchor_bytes: int
    disk: Disk

    def repeated_runs(self, texts_df: DataFrame, num_candidates: int) -> DataFrame:
        spark = texts_df.sparkSession
        pieces_df = materialize_and_clean_up(
            spark, lambda: self._pieces_with_partners(texts_df, num_candidates)
        )
        variant_runs_df = materialize_and_clean_up(
            spark, lambda: self._runs_of_variants(pieces_df, texts_df, num_candidates)
        )
        joined_df = pieces_df.drop("windows").join(variant_runs_df, VARIANT_KEY)
        return joined_df.selectExpr(*DOC_KEY, "start + offset AS start", "windows")

    def _runs_of_variants(
        self, pieces_df: DataFrame, texts_df: DataFrame, num_candidates: int
    ) -> DataFrame:
        """Return the ``offset`` and ``windows`` of the repeated runs in each distinct piece."""
        location = F.struct(*DOC_KEY, "start", "windows")
        counts_df = pieces_df.groupBy(*VARIANT_KEY).agg(
            F.count("*"), F.min(location), F.max(location)
        )
        variants_df = materialize(
            counts_df.toDF(*VARIANT_KEY, "copies", "first", "last")
        )
        passages_df = materialize(
            _group_into_passages(variants_df.filter("copies > 1"))
        )
        anchor_stats_df = variants_df.groupBy("anchor").agg(
            F.expr(f"sum(first.windows + {self.length}) AS load"),
            F.expr("min(copies) AS fewest"),
        )
        variants_to_sort_df = join_aggregate(
            variants_df, anchor_stats_df.filter("fewest = 1"), "anchor"
        )
        ranges_df = variants_to_sort_df.selectExpr(
            *VARIANT_KEY, "load", "0 AS copy", "first.*"
        ).unionByName(
            passages_df.selectExpr(
                *VARIANT_KEY, "0L AS load", "inline(occurrences)", "windows"
            )
        )
        strings_df = materialize_and_clean_up(
            texts_df.sparkSession, lambda: self._fetch(ranges_df, texts_df)
        )

        # With a single candidate the anchor is the whole window and cannot be made longer.
        is_skewed = (F.col("load") > self.anchor_bytes) & F.lit(num_candidates > 1)
        category_col = (
            F.when(F.col("copy") > 0, "passages")
            .when(is_skewed, "crowded")
            .otherwise("pieces")
        )
        result_df = strings_df.limit(0).selectExpr(*DOC_KEY, "0", "0")
        for category, total_bytes in sorted(
            strings_df.groupBy(category_col).agg(F.sum("size")).collect()
        ):
            category_df = strings_df.filter(category_col == category)
            if category == "crowded":
                runs_df = self.repeated_runs(
                    category_df, max(1, num_candidates // NARROWING_FACTOR)
                )
            else:
                logger.info(
                    "sorting the suffixes of %d bytes of %s", total_bytes, category
                )
                runs_df = self._sort_shards(category_df, total_bytes)
            result_df = result_df.union(
                _map_runs_to_pieces(runs_df, passages_df)
                if category == "passages"
                else runs_df
            )
        return result_df.toDF(*VARIANT_KEY, "offset", "windows")

    def _pieces_with_partners(
        self, texts_df: DataFrame, num_candidates: int
    ) -> DataFrame:
        def split_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _split_into_pieces(batch, self.length, num_candidates)

        schema = f"{RUNS_SCHEMA}, anchor bigint, digest bigint, periodic boolean"
        pieces_df = materialize(
            texts_df.select(*DOC_KEY, "bytes").mapInArrow(split_batches, schema)
        )
        anchor_counts_df = pieces_df.groupBy("anchor").agg(
            F.expr("sum(1 + int(periodic)) AS uses")
        )
        shared_anchors_df = anchor_counts_df.filter("uses > 1").select("anchor")
        return join_aggregate(
            pieces_df.drop("periodic"), shared_anchors_df, "anchor", "left_semi"
        )

    def _fetch(self, ranges_df: DataFrame, texts_df: DataFrame) -> DataFrame:
        """Extract each range from its source text as a new text, keyed by anchor and digest."""
        size_expr = f"windows + {self.length - 1} AS size"
        range_struct = F.expr(f"struct(anchor, digest, copy, load, start, {size_expr})")
        ranges_by_text_df = ranges_df.groupBy(*DOC_KEY).agg(
            F.collect_list(range_struct).alias("wanted")
        )
        extract_expr = """transform(wanted, piece -> struct(
            piece.anchor AS major, piece.digest AS minor, piece.load AS load, piece.size AS size,
            piece.copy AS copy, substring(whole, piece.start + 1, piece.size) AS bytes))"""
        # Duplicate rows emit the same pieces again. Those already count as copies, so keep only one.
        return (
            join_aggregate(texts_df, ranges_by_text_df, DOC_KEY)
            .select(F.inline(_bind_whole_bytes(extract_expr)))
            .distinct()
        )

    def _sort_shards(self, strings_df: DataFrame, total_bytes: int) -> DataFrame:
        spark = strings_df.sparkSession

        def split_by_shard(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                starts = np.flatnonzero(
                    arrays.run_start_mask(batch["shard"].to_numpy())
                )
                yield from (
                    batch[start:end]
                    for start, end in itertools.pairwise([*starts, len(batch)])
                )

        def find_partition_runs(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for _, shard_batches in itertools.groupby(
                split_by_shard(batches), lambda batch: batch["shard"][0]
            ):
                yield _find_shard_runs(shard_batches, self.length, self.disk)

        shard_col = F.pmod(
            F.xxhash64("major"), F.lit(math.ceil(total_bytes / SHARD_BYTES))
        ).alias("shard")
        partitioned_df = strings_df.select(shard_col, *DOC_KEY, "bytes").repartition(
            compute_task_count(spark, total_bytes), "shard"
        )
        return partitioned_df.sortWithinPartitions("shard").mapInArrow(
            find_partition_runs, RUNS_SCHEMA
        )


def _select_with_key(docs_df: DataFrame, column: str) -> DataFrame:
    key_exprs = [
        "zeroifnull(bigint(doc_id)) AS major",
        "xxhash64(doc_id, text) AS minor",
    ]
    return docs_df.selectExpr(*key_exprs, column)


def _merge_spans(runs_df: DataFrame, length: int) -> DataFrame:
    """Merge each text's runs into maximal byte spans, returned as ``starts`` and ``ends``."""
    span = F.expr(f"struct(start, start + windows + {length - 1} AS end)")
    spans_df = runs_df.groupBy(*DOC_KEY).agg(
        F.sort_array(F.collect_set(span)).alias("spans")
    )
    # With starts and ends sorted independently, there is a gap wherever an end precedes the next start.
    gaps_expr = """filter(
        arrays_zip(slice(ends, 1, size(ends) - 1), slice(starts, 2, size(starts))),
        gap -> gap['0'] < gap['1'])"""
    return (
        spans_df.selectExpr(
            *DOC_KEY, "spans.start AS starts", "sort_array(spans.end) AS ends"
        )
        .withColumn("gaps", F.expr(gaps_expr))
        .selectExpr(
            *DOC_KEY,
            "array_prepend(gaps['1'], starts[0]) AS starts",
            "array_append(gaps['0'], element_at(ends, -1)) AS ends",
        )
    )


def find_repeats(
    docs_df: DataFrame,
    length: int = 200,
    anchor_bytes: int = 8 << 20,
    memory_bytes: int = 16 << 20,
) -> DataFrame:
    """Mark every ``length``-byte substring of ``text`` that occurs more than once in the corpus.

    Texts are compared as UTF-8 bytes. Occurrences may be in the same text and may overlap, but never
    cross a text boundary. All occurrences are marked, including the first. ``docs_df`` must have an
    integer ``doc_id``. Two columns are added, replacing any of the same name: ``spans``, the maximal
    marked ranges as zero-based, end-exclusive ``(start, end)`` pairs, and ``kept_parts``, the bytes
    before, between and after them.

    Null and empty texts have no spans and one empty part, and long texts are not truncated. Each row
    is a separate text, so duplicate rows match each other. Ids may be null or duplicated, and empty
    input returns no rows. Pieces with equal 64-bit anchors and digests are assumed to be identical.

    Each suffix sort queue keeps ``memory_bytes`` in memory and spills the rest to the shared folder.
    If the distinct pieces of one anchor exceed ``anchor_bytes``, they are searched recursively with
    longer anchors, which distributes them across all tasks. If PyArrow cannot reach the shared
    folder, the recursion continues until every shard is small enough to be sorted in memory.
    """
    if length < 1:
        raise ValueError("a repeated string needs at least one byte")
    spark = docs_df.sparkSession
    texts_df = _select_with_key(docs_df, "binary(text) AS bytes")

    def find_spans() -> DataFrame:
        # Qualify the path, as PyArrow treats any path without a URI scheme as local.
        fs, spill_path = files.resolve_path(spark, new_scratch_path(spark, "queues"))
        spill_store = Disk(
            fs.makeQualified(spill_path).toUri().toASCIIString(), memory_bytes
        )
        max_anchor_bytes = anchor_bytes
        if not spill_store.is_reachable():
            logger.warning(
                "queues cannot spill to %s, so shards are kept small",
                spill_store.folder,
            )
            spill_store = Disk(spill_store.folder, sys.maxsize)
            max_anchor_bytes = min(anchor_bytes, SHARD_BYTES)
        runs_df = _Search(length, max_anchor_bytes, spill_store).repeated_runs(
            texts_df, length - length // 4
        )
        return _merge_spans(runs_df, length)

    spans_df = materialize_and_clean_up(spark, find_spans)
    keyed_df = _select_with_key(docs_df.drop("spans", "kept_parts"), "struct(*) AS row")
    empty_array = F.array().cast("array<int>")
    spans_expr = (
        "zip_with(starts, ends, (start, end) -> struct(start AS start, end AS end))"
    )
    kept_parts_expr = """zip_with(array_prepend(ends, 0), array_append(starts, length(whole)),
        (low, high) -> substring(whole, low + 1, high - low))"""
    return (
        keyed_df.join(spans_df, DOC_KEY, "left")
        .withColumns(
            {
                "starts": F.coalesce("starts", empty_array),
                "ends": F.coalesce("ends", empty_array),
            }
        )
        .withColumn("bytes", F.expr("binary(coalesce(row.text, ''))"))
        .select(
            "row.*",
            F.expr(spans_expr).alias("spans"),
            _bind_whole_bytes(kept_parts_expr).alias("kept_parts"),
        )
    )


def remove_repeats(docs_df: DataFrame, length: int = 200) -> DataFrame:
    """Return ``docs_df`` with the spans found by ``find_repeats`` removed from ``text``.

    A character is removed entirely if any of its bytes is marked, so valid UTF-8 stays valid. Rows
    whose entire text is removed are dropped; texts that were already null or empty are unchanged.
    """
    marked_df = find_repeats(
        docs_df.select(F.struct("*").alias("row"), "doc_id", "text"), length
    )

    def trim_partial_chars(part: Column) -> Column:
        trimmed = F.encode(
            F.regexp_replace(F.decode(part, "ISO-8859-1"), PARTIAL_UTF8_PATTERN, ""),
            "ISO-8859-1",
        )
        return (
            F.when(F.is_valid_utf8(part.cast("string")), part)
            .otherwise(trimmed)
            .cast("string")
        )

    remaining_text = F.array_join(F.transform("kept_parts", trim_partial_chars), "")
    deduplicated_df = marked_df.select(
        "row", F.when(F.size("spans") > 0, remaining_text).alias("rest")
    )
    updated_row = F.col("row").withField("text", F.coalesce("rest", "row.text"))
    return (
        deduplicated_df.filter("NOT rest <=> ''")
        .select(updated_row.alias("row"))
        .select("row.*")
    )
