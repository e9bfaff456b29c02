"""Interpolated Kneser-Ney language models, counted with Spark and stored in sorted hash arrays.

The highest order uses raw counts, and lower orders use continuation counts (the number of distinct
preceding symbols). A fixed discount is subtracted from every count, and the freed probability mass
goes to the next lower order.

The most frequent entries (the head) are broadcast. The rest (the tail) stay in a table and are
joined to the texts that need them, without shuffling the texts. The head/tail cutoff does not
affect any probability.
"""

from __future__ import annotations

import copy
import functools
import io
import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import Protocol, Self, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from haunts.llm import arrays
from haunts.llm.frames import (
    materialize_bucketed,
    materialize_and_clean_up,
    to_valid_utf8,
    with_struct_fields,
)
from haunts.sources.scratch import materialize

# Encodes texts as a flat array of non-zero unsigned symbols, plus the symbol count of each text.
Encoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
Model = TypeVar("Model")
NGRAM_BATCH_SIZE = 1 << 20
# The driver fetches a serialized model in this many partitions, one at a time.
MODEL_PARTS = 8
CALIBRATION_FOLDS = 5
# Adjacent texts are batched to this many bytes and share one tail lookup per distinct n-gram.
TEXT_BATCH_BYTES = 1 << 23
# The Bloom filter of tail keys has at most 2 ** 21 words (16 MiB). A key's leading bits select the
# word, and the six bits at each of these offsets select one of three bits within that word.
MAX_FILTER_BITS, FILTER_PROBES = 21, (24, 30, 36)

_COUNT_COLUMNS = ["whole", "partial"]
_VALUE_COLUMNS = [*_COUNT_COLUMNS, "whole_kept", "partial_kept"]


def is_calibration_text() -> Column:
    """Flag a fifth of the texts for calibration. Duplicate texts always land in the same split."""
    return F.pmod(F.xxhash64("text"), F.lit(CALIBRATION_FOLDS)) == 0


class SortedHashIndex:
    """Maps 64-bit hashes to numeric values, using a directory of leading bits to start searches."""

    def __init__(self, hashes: np.ndarray, *columns: np.ndarray):
        """Build the index, summing each column's values over duplicate hashes."""
        keys, inverse = np.unique(hashes, return_inverse=True)
        self.keys = np.append(keys, np.uint64(2**64 - 1))
        sums = [np.bincount(inverse, values, len(self.keys)) for values in columns]
        self.values = np.array(sums, np.float64)
        self.shift = 63 - len(keys).bit_length()
        sizes = np.bincount(
            (keys >> self.shift).view(np.int64), minlength=1 << 64 - self.shift
        )
        self.directory = arrays.lengths_to_offsets(sizes).astype(np.int32)

    def get(self, hashes: np.ndarray) -> np.ndarray:
        """Look up ``hashes``, returning one row of values per column, with 0 for missing hashes."""
        positions = self.directory[(hashes >> self.shift).view(np.int64)].astype(
            np.int64
        )
        pending = np.flatnonzero(self.keys[positions] < hashes)
        while len(pending):
            positions[pending] += 1
            pending = pending[self.keys[positions[pending]] < hashes[pending]]
        return self.values.take(
            np.where(self.keys[positions] == hashes, positions, -1), axis=1
        )


class KeyBloomFilter:
    """A size-capped Bloom filter of column ``key``. Extra keys only cause more false positives."""

    def __init__(self, rows: DataFrame, num_keys: int):
        self.shift = 64 - min(MAX_FILTER_BITS, (num_keys // 4 + 1).bit_length())
        mask = " | ".join(
            f"shiftleft(1L, int(shiftright(key, {bit}) & 63))" for bit in FILTER_PROBES
        )
        by_word = rows.groupBy(F.shiftrightunsigned("key", self.shift))
        word_indices, words = by_word.agg(F.expr(f"bit_or({mask})")).toArrow().columns
        self.words = np.zeros(1 << 64 - self.shift, np.uint64)
        self.words[word_indices.to_numpy()] = words.to_numpy().view(np.uint64)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Test each hash for membership, with occasional false positives but no false negatives."""
        words = self.words[(hashes >> self.shift).view(np.int64)]
        return np.all(
            [words >> (hashes >> bit & 63) & 1 for bit in FILTER_PROBES], axis=0
        )


def _sum_columns(columns: list[str]) -> list[Column]:
    return [F.sum(column).alias(column) for column in columns]


def _hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    return arrays.hash_columns(ngrams, ngrams.shape[1])


def _lookup_ngrams(
    indexes: Iterable[SortedHashIndex], ngrams: np.ndarray
) -> np.ndarray:
    """Return the values of each n-gram from whichever index contains it."""
    hashes = _hash_ngrams(ngrams)
    return functools.reduce(np.add, (index.get(hashes) for index in indexes))


def _select_counts(
    counts: pa.Table, column: str, is_context: bool, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hashes, counts and discounted counts of the n-grams or contexts of one length."""
    condition = (pc.field("is_context") == is_context) & (pc.field("length") == length)
    rows = counts.filter(condition & (pc.field(column) > 0))
    hashes = rows["key"].to_numpy().view(np.uint64)
    return hashes, rows[column].to_numpy(), rows[f"{column}_kept"].to_numpy()


def _hash_symbol_lists(symbols: pa.Array) -> pa.Array:
    """Hash each variable-length list of symbols to a signed 64-bit integer."""
    lengths = pc.list_value_length(symbols).to_numpy()
    flat = pc.list_flatten(symbols).to_numpy().view(np.uint64)
    starts = arrays.lengths_to_offsets(lengths)
    hashes = np.empty(len(lengths), np.uint64)
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        hashes[rows] = _hash_ngrams(flat[starts[rows] + np.arange(length)[:, None]])
    return pa.array(hashes.view(np.int64))


def _build_key_set(counts: pa.Table) -> SortedHashIndex:
    return SortedHashIndex(
        counts["key"].to_numpy().view(np.uint64), np.ones(len(counts))
    )


def filter_by_label(counts: pa.Table, label: int) -> pa.Table:
    return counts.filter(pc.field("label") == label)


def build_model_on_executor(
    head: DataFrame, build: Callable[[pa.Table], Model]
) -> Model:
    """Apply ``build`` to the size-bounded ``head`` returned by ``NGramExtractor.count``.

    Building needs several times the model's memory, so it runs in a task instead of on the driver.
    """

    def build_and_serialize(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if counts := list(batches):
            data = pickle.dumps(
                build(pa.Table.from_batches(counts)), pickle.HIGHEST_PROTOCOL
            )
            for offset in range(0, len(data), arrays.CHUNK_BYTES):
                yield pa.record_batch(
                    {
                        "at": [offset],
                        "chunk": [data[offset : offset + arrays.CHUNK_BYTES]],
                    }
                )

    # Materialize so that all chunks come from the same task attempt, even if an executor is lost.
    chunks = materialize(
        head.repartition(1).mapInArrow(build_and_serialize, "at long, chunk binary")
    )
    buffer = io.BytesIO()
    for offset, chunk in chunks.repartition(MODEL_PARTS).toLocalIterator():
        buffer.seek(offset)
        buffer.write(chunk)
    return pickle.loads(buffer.getbuffer()) if buffer.tell() else build(head.toArrow())


@dataclass(frozen=True)
class TailCounts:
    """The count ``rows`` that are not broadcast, plus filters that skip most unnecessary lookups.

    Every tail key passes the Bloom filter ``likely``, is absent from ``in_head``, and has one of
    the given ``lengths``.
    """

    rows: DataFrame
    likely: KeyBloomFilter
    in_head: SortedHashIndex
    lengths: frozenset[int]


class SharedBackoff:
    """A final backoff level for the stems of all labels, treating the label as one more context.

    A stem counts once for each label in which its count exceeds the discount of 1. A pseudocount
    of 0.5 is added so that all other stems have a non-zero probability.
    """

    def __init__(self, head: pa.Table, column: str):
        self.column = column
        self.parts = [self._labels(head)]
        # Each stem is discounted by 1, so the empty context's total discount is the stem count.
        _, totals, discounted = _select_counts(head, column, True, 0)
        self.total = (
            self.parts[0].values[0].sum() + (1 + totals.sum() - discounted.sum()) / 2
        )

    def add_total_of(self, tail: TailCounts) -> None:
        """Add the stems that are not in the head to the normalizing total."""
        label_count, num_stems = tail.rows.selectExpr(
            f"count_if(NOT is_context AND length = 1 AND {self.column}_kept > 0)",
            f"sum(if(length = 0, {self.column} - {self.column}_kept, 0))",
        ).first()
        self.total += label_count + num_stems / 2

    def _labels(self, counts: pa.Table) -> SortedHashIndex:
        """Index each stem's number of contributing labels and of suffixes under those labels."""
        stems, totals, discounted = _select_counts(counts, self.column, False, 1)
        contexts, _, context_discounted = _select_counts(
            counts.filter(pc.field("label") < 0), self.column, True, 1
        )
        label_counts = np.append(discounted > 0, np.zeros(len(contexts)))
        suffix_counts = np.append(totals * (discounted > 0), -context_discounted)
        return SortedHashIndex(np.append(stems, contexts), label_counts, suffix_counts)

    def extended(self, counts: pa.Table) -> Self:
        """Return a copy that also includes the given tail counts."""
        result = copy.copy(self)
        result.parts = [*self.parts, self._labels(counts)]
        return result

    def probabilities(self, stems: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the probability of each stem, and of any one of its suffixes, seen or unseen."""
        label_counts, suffix_counts = _lookup_ngrams(self.parts, stems)
        return (label_counts + 0.5) / self.total, 1 / (suffix_counts + 1)


class LanguageModel:
    """Per-order lookup tables of discounted n-gram counts and context scales and retained mass."""

    def __init__(
        self,
        counts: pa.Table,
        column: str,
        order: int,
        top_order_weight: float = 1,
        prior: float = 0,
    ):
        """Estimate the model from ``column`` of one label's rows from ``NGramExtractor.count``.

        A ``top_order_weight`` below 1 scales down the highest-order n-grams after discounting.
        Their contexts also get ``prior`` pseudocounts, distributed according to the lower orders.
        """
        self.column = column
        self.trust = top_order_weight
        self.prior = prior
        self.levels = []
        for length in range(1, order + 1):
            ngrams, _, discounted = _select_counts(counts, column, False, length)
            contexts, totals, discounted_totals = _select_counts(
                counts, column, True, length - 1
            )
            scales = (
                top_order_weight / (totals + prior) if length == order else 1 / totals
            )
            by_context = SortedHashIndex(contexts, scales, discounted_totals * scales)
            self.levels.append(([SortedHashIndex(ngrams, discounted)], [by_context]))

    def extended(self, counts: pa.Table) -> LanguageModel:
        """Return a copy that also includes the given tail counts."""
        result = LanguageModel(
            counts, self.column, len(self.levels), self.trust, self.prior
        )
        for (by_ngram, by_context), existing_level in zip(result.levels, self.levels):
            by_ngram += existing_level[0]
            by_context += existing_level[1]
        return result

    def probabilities(
        self, ngrams: np.ndarray, base_prob: np.ndarray | float
    ) -> np.ndarray:
        """Return P(last symbol | context) for each column, backing off finally to ``base_prob``."""
        probs = base_prob
        for length in range(1, len(self.levels) + 1):
            probs = self.interpolate(ngrams[-length:], probs)
        return probs

    def interpolate(
        self, ngrams: np.ndarray, lower_probs: np.ndarray | float
    ) -> np.ndarray:
        """Interpolate the estimates at the order of ``ngrams`` with the lower-order ones."""
        by_ngram, by_context = self.levels[len(ngrams) - 1]
        # All unigrams share the empty context, so the first level needs only one context lookup.
        scales, retained_mass = _lookup_ngrams(
            by_context, ngrams[:-1] if len(ngrams) > 1 else ngrams[:0, :1]
        )
        return (
            _lookup_ngrams(by_ngram, ngrams)[0] * scales
            + (1 - retained_mass) * lower_probs
        )


@dataclass(frozen=True)
class NGramExtractor:
    """Extracts one n-gram per symbol, left-padding each text with zeros.

    If ``min_texts`` is set, n-grams are counted by document frequency, and those that occur in
    fewer than ``min_texts`` texts are dropped.

    If ``ending_bits`` is set, that many low bits of a symbol are its suffix and the rest its stem.
    The unigram level is then split in two, stored under the bitwise complement of the label: the
    stems, and each symbol conditioned on its stem.

    Counting makes ``passes`` passes over the texts, partitioning n-grams by their last stem. This
    reduces peak shuffle disk usage without changing any count.
    """

    encode: Encoder
    order: int
    min_texts: int = 0
    ending_bits: int = 0
    passes: int = 1

    def forms(self, ngrams: np.ndarray) -> np.ndarray:
        """Return two rows: the stem of each column's last symbol, and the symbol itself."""
        return np.stack([ngrams[-1] >> self.ending_bits, ngrams[-1]])

    def _distinct(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of distinct n-grams (as columns) and each occurrence's column and text."""
        padding = self.order - 1
        text_ids = arrays.segment_ids(lengths)
        starts = np.arange(len(symbols)) + padding * text_ids
        padded = np.zeros(len(symbols) + padding * len(lengths), symbols.dtype)
        padded[padding:][starts] = symbols
        for offset in range(0, len(symbols), NGRAM_BATCH_SIZE):
            batch_starts = starts[offset : offset + NGRAM_BATCH_SIZE]
            shifted = [
                padded[batch_starts[0] + i : batch_starts[-1] + i + 1]
                for i in range(self.order)
            ]
            hashes = arrays.hash_columns(shifted, len(shifted[0]))[
                batch_starts - batch_starts[0]
            ]
            encoded = pa.array(hashes).dictionary_encode()
            ngram_ids = encoded.indices.to_numpy().astype(np.int64)
            distinct_starts = np.empty(len(encoded.dictionary), np.int64)
            distinct_starts[ngram_ids] = batch_starts
            ngrams = padded[distinct_starts + np.arange(self.order)[:, None]]
            yield ngrams, ngram_ids, text_ids[offset : offset + NGRAM_BATCH_SIZE]

    def averages(
        self,
        texts: pa.Array,
        metrics_fn: Callable[[np.ndarray], Iterable[np.ndarray]],
        num_metrics: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the mean of each n-gram metric (one row per text), and the text lengths."""
        symbols, lengths = self.encode(texts)
        totals = np.zeros((len(texts), num_metrics))
        for ngrams, ngram_ids, text_ids in self._distinct(symbols, lengths):
            run_starts = np.flatnonzero(arrays.run_start_mask(text_ids))
            for column, values in enumerate(metrics_fn(ngrams)):
                totals[text_ids[run_starts], column] += np.add.reduceat(
                    values[ngram_ids], run_starts
                )
        return totals / np.maximum(lengths, 1)[:, None], lengths

    def needed(self, texts: pa.Array, lengths: frozenset[int]) -> np.ndarray:
        """Return the distinct hashes of the texts' n-grams and contexts of the given lengths."""
        hashes = [np.empty(0, np.uint64)]
        for chunk in arrays.iter_chunks(texts):
            for ngrams, _, _ in self._distinct(*self.encode(chunk)):
                parts = [
                    ngrams[start:end]
                    for start in range(self.order)
                    for end in (None, -1)
                ]
                if self.ending_bits:
                    forms = self.forms(ngrams)
                    parts += [forms, forms[:1]]
                hashes += [_hash_ngrams(part) for part in parts if len(part) in lengths]
        return pc.unique(pa.chunked_array(hashes)).to_numpy()

    def count(
        self,
        labelled_df: DataFrame,
        discount: float,
        max_entries: int,
        min_count: int = 1,
    ) -> tuple[DataFrame, TailCounts | None]:
        """Compute Kneser-Ney counts over all rows of ``labelled_df`` (integer ``label``, ``text``).

        Each row ``(label, is_context, whole, partial)`` holds an n-gram count or a context total,
        and ``key`` is the hash of its ``length`` symbols. ``whole`` covers all texts, while
        ``partial`` excludes the calibration texts. ``whole_kept`` and ``partial_kept`` are the
        discounted counts. Highest-order n-grams below ``min_count`` are pruned, and their mass goes
        to the lower orders. Entries discounted to zero behave like unseen ones, so they are
        omitted.

        Returns a materialized head of at most ``max_entries`` rows, and the tail if any rows
        remain. Rows with the same symbols are never split between head and tail, even across
        labels.
        """
        spark = labelled_df.sparkSession
        entries = materialize_and_clean_up(
            spark, lambda: self._all_entries(labelled_df, discount, min_count)
        )
        if (total := entries.count()) <= max_entries:
            return entries, None

        # Bin counts on a log scale, four bins per doubling, so there are at most 252 bins.
        count_bin = F.floor(4 * F.log2(F.max("whole").over(Window.partitionBy("key"))))
        binned_df = materialize_and_clean_up(
            spark, lambda: entries.withColumn("grade", count_bin)
        )
        bins, sizes = np.array(
            sorted(binned_df.groupBy("grade").count().collect(), reverse=True)
        ).T
        is_frequent = F.col("grade") > int(bins[sizes.cumsum() > max_entries][0])
        head = binned_df.filter(is_frequent).drop("grade")
        tail_df = binned_df.filter(~is_frequent).drop("grade")
        head_keys = build_model_on_executor(head.select("key"), _build_key_set)
        lengths = frozenset(
            row.length for row in tail_df.select("length").distinct().collect()
        )
        return head, TailCounts(
            tail_df, KeyBloomFilter(tail_df, total - head.count()), head_keys, lengths
        )

    def _all_entries(
        self, labelled_df: DataFrame, discount: float, min_count: int
    ) -> DataFrame:
        """Build the rows for ``count``, merging the partial context totals from each pass."""
        spark = labelled_df.sparkSession

        def run_pass(pass_index: int) -> DataFrame:
            return materialize_and_clean_up(
                spark,
                lambda: self._entries(labelled_df, discount, min_count, pass_index),
            )

        entries = functools.reduce(DataFrame.union, map(run_pass, range(self.passes)))
        merged_df = entries.groupBy("label", "is_context", "symbols").agg(
            *_sum_columns(_VALUE_COLUMNS)
        )
        key_cols = {
            "key": F.arrow_udf(_hash_symbol_lists, "bigint")("symbols"),
            "length": F.size("symbols"),
        }
        return merged_df.filter("whole_kept > 0").withColumns(key_cols).drop("symbols")

    def _entries(
        self, labelled_df: DataFrame, discount: float, min_count: int, pass_index: int
    ) -> DataFrame:
        symbol_cols = [f"symbol_{i}" for i in range(self.order)]
        sums = _sum_columns(_COUNT_COLUMNS)
        continuation_counts = [
            F.count_if(F.col(column) > 0).alias(column) for column in _COUNT_COLUMNS
        ]

        def to_entries(
            rows: DataFrame, key_cols: list[str], is_context: bool
        ) -> DataFrame:
            symbols = F.array(*key_cols).cast("array<bigint>").alias("symbols")
            return rows.select(
                "label", symbols, F.lit(is_context).alias("is_context"), *_VALUE_COLUMNS
            )

        def apply_discount(column: str, is_eligible: Column) -> Column:
            remaining = F.col(column) - float(discount)
            return (
                F.when(is_eligible & (remaining > 0), remaining)
                .otherwise(0.0)
                .alias(f"{column}_kept")
            )

        def build_level_entries(
            level: DataFrame, key_cols: list[str], is_eligible: Column
        ) -> list[DataFrame]:
            discounted = level.select(
                "*", *(apply_discount(column, is_eligible) for column in _COUNT_COLUMNS)
            )
            contexts = discounted.groupBy("label", *key_cols[:-1]).agg(
                *_sum_columns(_VALUE_COLUMNS)
            )
            ngrams = discounted.filter("whole_kept > 0")
            return [
                to_entries(ngrams, key_cols, False),
                to_entries(contexts, key_cols[:-1], True),
            ]

        level = (
            self._occurrences(labelled_df, symbol_cols, pass_index)
            .groupBy("label", *symbol_cols)
            .agg(*sums)
        )
        level = level.filter(F.col("whole") >= self.min_texts).withColumn(
            "partial", F.expr(f"IF(partial >= {self.min_texts}, partial, 0)")
        )
        entries = build_level_entries(level, symbol_cols, F.col("whole") >= min_count)
        for start in range(1, self.order):
            level = level.groupBy("label", *symbol_cols[start:]).agg(
                *continuation_counts
            )
            if start + 1 < self.order or not self.ending_bits:
                entries += build_level_entries(level, symbol_cols[start:], F.lit(True))
        if self.ending_bits:
            stem = F.shiftrightunsigned(symbol_cols[-1], self.ending_bits)
            level = level.withColumns({"label": F.bitwise_not("label"), "stem": stem})
            entries += build_level_entries(
                level, ["stem", symbol_cols[-1]], F.lit(True)
            )
            entries += build_level_entries(
                level.groupBy("label", "stem").agg(*sums), ["stem"], F.lit(True)
            )
        return functools.reduce(DataFrame.union, entries)

    def _occurrences(
        self, labelled_df: DataFrame, symbol_cols: list[str], pass_index: int
    ) -> DataFrame:
        def count_chunk(
            texts: pa.Array, label: int, is_held_out: bool
        ) -> Iterator[pa.RecordBatch]:
            for ngrams, ngram_ids, text_ids in self._distinct(*self.encode(texts)):
                if self.min_texts:
                    pairs = np.sort(ngram_ids * len(texts) + text_ids)
                    ngram_ids = pairs[arrays.run_start_mask(pairs)] // len(texts)
                in_pass = (ngrams[-1] >> self.ending_bits) % self.passes == pass_index
                ngrams = ngrams[:, in_pass]
                counts = np.bincount(ngram_ids)[in_pass]
                labels = np.full(len(counts), label, np.int32)
                yield pa.record_batch(
                    [
                        labels,
                        *ngrams.astype(np.int64),
                        counts,
                        counts * (not is_held_out),
                    ],
                    ["label", *symbol_cols, "whole", "partial"],
                )

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for group in pc.unique(batch["group"]).to_pylist():
                    for texts in arrays.iter_chunks(
                        batch["text"].filter(pc.equal(batch["group"], group))
                    ):
                        yield from count_chunk(texts, *divmod(group, 2))

        group = (2 * F.col("label") + is_calibration_text().cast("int")).alias("group")
        fields = [
            "label int",
            *(f"{name} bigint" for name in (*symbol_cols, "whole", "partial")),
        ]
        return labelled_df.select(group, "text").mapInArrow(
            count_partition, ", ".join(fields)
        )


class Predictor(Protocol):
    """Interface for models that are built from the head counts and predict one struct per text."""

    ngrams: NGramExtractor

    def extended(self, counts: pa.Table) -> Self: ...

    def predict(self, texts: pa.Array) -> pa.StructArray: ...


def with_predictions(
    docs: DataFrame, predictor: Predictor, tail: TailCounts | None, output_schema: str
) -> DataFrame:
    """Add the ``output_schema`` columns predicted for each ``text`` from the head and tail counts.

    If there is a tail, ``docs`` is first materialized as a bucketed table, so that only the counts
    and predictions are shuffled.
    """
    predictor_bc = docs.sparkSession.sparkContext.broadcast(predictor)
    if tail:
        return _with_joined_predictions(docs, predictor_bc, tail, output_schema)

    @F.arrow_udf(output_schema)
    def predict_udf(texts: pa.Array) -> pa.Array:
        return _predict(predictor_bc.value, texts)

    # Mark the UDF nondeterministic so that filtering on its result does not evaluate it twice.
    return with_struct_fields(docs, predict_udf.asNondeterministic()(to_valid_utf8()))


def _predict(predictor: Predictor, texts: pa.Array) -> pa.Array:
    return pa.concat_arrays(
        [predictor.predict(chunk) for chunk in arrays.iter_chunks(texts)]
    )


def _with_joined_predictions(
    docs: DataFrame,
    predictor_bc: Broadcast[Predictor],
    tail: TailCounts,
    output_schema: str,
) -> DataFrame:
    """Join each batch of texts to the tail rows it needs, score it, and join the results back."""
    filters_bc = docs.sparkSession.sparkContext.broadcast(
        (tail.likely, tail.in_head, tail.lengths)
    )
    temp_prefix = "_" * (1 + max(map(len, docs.columns)))
    row_id_col, batch_id_col, results_col = (
        temp_prefix + name for name in ("number", "portion", "results")
    )

    @F.arrow_udf("bigint")
    def assign_batch_ids(row_ids: pa.Array, sizes: pa.Array) -> pa.Array:
        batch_ids = row_ids.to_numpy().copy()
        weights = np.maximum(sizes.to_numpy(), arrays.CHUNK_BYTES // arrays.CHUNK_ROWS)
        for batch_slice in arrays.slice_by_weight(weights, TEXT_BATCH_BYTES):
            batch_ids[batch_slice] = batch_ids[batch_slice.start]
        return pa.array(batch_ids)

    def emit_lookup_keys(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        bloom_filter, head_keys, lengths = filters_bc.value
        for record_batch in record_batches:
            for batch_id in pc.unique(record_batch[batch_id_col]).to_pylist():
                batch_texts = record_batch["text"].filter(
                    pc.equal(record_batch[batch_id_col], batch_id)
                )
                hashes = predictor_bc.value.ngrams.needed(batch_texts, lengths)
                hashes = hashes[bloom_filter.may_hold(hashes)]
                keys = hashes[head_keys.get(hashes)[0] == 0].view(np.int64)
                yield pa.record_batch(
                    [np.full(len(keys), batch_id), keys], ["asker", "key"]
                )

    def predict_batch(batch: pa.Table, counts: pa.Table) -> pa.Table:
        # Deduplicate: a text batch that spans several Arrow batches can request a key repeatedly.
        indexed = counts.append_column("at", pa.array(np.arange(len(counts))))
        distinct = indexed.group_by(["key", "label", "is_context"]).aggregate(
            [("at", "min")]
        )
        predictor = predictor_bc.value.extended(counts.take(distinct["at_min"]))
        predictions = _predict(predictor, batch["text"].combine_chunks())
        ordered = arrays.lists(
            predictions.take(pc.sort_indices(batch[row_id_col])), [len(batch)]
        )
        return pa.table([batch[batch_id_col][:1], ordered], [batch_id_col, results_col])

    numbered_df = docs.withColumn(row_id_col, F.monotonically_increasing_id())
    size = F.zeroifnull(F.octet_length(F.col("text").cast("string")))
    bucketed_df = materialize_bucketed(
        numbered_df.withColumn(batch_id_col, assign_batch_ids(row_id_col, size)),
        batch_id_col,
    )
    texts = bucketed_df.select(row_id_col, batch_id_col, to_valid_utf8().alias("text"))
    matched_df = texts.mapInArrow(emit_lookup_keys, "asker bigint, key bigint").join(
        tail.rows.hint("merge"), "key"
    )
    schema = (
        StructType()
        .add(batch_id_col, "long")
        .add(results_col, ArrayType(StructType.fromDDL(output_schema)))
    )
    predictions_df = (
        texts.groupBy(batch_id_col)
        .cogroup(matched_df.groupBy("asker"))
        .applyInArrow(predict_batch, schema)
    )
    joined_df = bucketed_df.join(predictions_df.hint("shuffle_hash"), batch_id_col)
    # A batch's ID is the ID of its first row, and row IDs within a batch are consecutive.
    result = F.get(results_col, (F.col(row_id_col) - F.col(batch_id_col)).cast("int"))
    return with_struct_fields(joined_df, result).drop(
        row_id_col, batch_id_col, results_col
    )
