"""Identify the language of texts with one Kneser-Ney character model per language."""

from __future__ import annotations

import functools
import itertools
import math
import sys
import unicodedata
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haunts.llm import arrays
from haunts.llm.frames import materialize_and_clean_up, to_valid_utf8
from haunts.llm.kneser_ney import (
    LanguageModel,
    NGramExtractor,
    TailCounts,
    build_model_on_executor,
    is_calibration_text,
    filter_by_label,
    with_predictions,
)

UNDETERMINED = "und"
DISCOUNT = 0.75
# Base probability of a character unseen in a language: uniform over all Unicode letters.
UNSEEN_PROBABILITY = 1 / 150_000
# At this many characters, sampling noise affects a text's cross-entropy as much as its topic does.
STABLE_TEXT_LENGTH = 200
# Calibration adds one pseudo-observation this many nats from the mean to regularize small samples.
PRIOR_STDDEV = 0.5
# Calibration treats texts above this multiple of the median cross-entropy as mislabelled.
MISLABELLED_THRESHOLD = 3
# At or above this cross-entropy, almost all of a text's characters are unseen by the model.
UNREADABLE_CROSS_ENTROPY = -0.8 * math.log(UNSEEN_PROBABILITY)
# Languages with fewer calibration texts use the rejection threshold pooled over all languages.
MIN_CALIBRATION_TEXTS = 5
PREDICTION_SCHEMA = "lang_pred string, score double, cross_entropy double, n_symbols bigint, rejected boolean"


@functools.cache
def _build_symbol_table() -> np.ndarray:
    """Map letters and combining marks to themselves, and all other code points to a space."""
    code_points = range(sys.maxunicode + 1)
    is_word_char = np.fromiter(
        (unicodedata.category(chr(cp))[0] in "LM" for cp in code_points), bool
    )
    return np.where(
        is_word_char, np.arange(len(is_word_char)), arrays.SPACE_BYTE
    ).astype(np.uint32)


def characters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Encode each text as its lowercased letters, with a single space after each word."""
    terminated = pc.binary_join_element_wise(
        pc.utf8_lower(texts).cast(pa.string()).fill_null(""), "", " "
    )
    joined = str(arrays.flatten_bytes(terminated)[0].data, "utf-8")
    symbols = _build_symbol_table().take(
        np.frombuffer(joined.encode("utf-32-le"), "<u4")
    )
    in_word = symbols != arrays.SPACE_BYTE
    keep_mask = in_word | np.roll(in_word, 1)
    starts = arrays.lengths_to_offsets(pc.utf8_length(terminated).to_numpy())[:-1]
    return symbols[keep_mask], np.add.reduceat(
        keep_mask, starts, dtype=np.int32
    ).astype(np.int64)


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language models, with in-language cross-entropy ``means`` and rejection ``margins``."""

    ngrams: NGramExtractor
    languages: list[str]
    models: list[LanguageModel]
    tail: TailCounts | None
    means: np.ndarray
    margins: np.ndarray

    def identify(self, docs: DataFrame) -> DataFrame:
        """Classify each ``text`` as a whole, adding or overwriting these columns:

        - ``lang_pred``: the language with the lowest cross-entropy, with ties broken by name
        - ``score``: that language's posterior probability under a uniform prior
        - ``cross_entropy``: nats per symbol, over the text's ``n_symbols`` letters and word ends
        - ``rejected``: whether the cross-entropy is too high for the predicted language

        Texts that are null or contain no letters are labelled ``und`` and rejected, with a score
        of 0 and a null cross-entropy. The same applies to all texts if no language was trained.
        Identical texts get identical predictions, and an empty input yields an empty output.
        """
        return with_predictions(
            docs, replace(self, tail=None), self.tail, PREDICTION_SCHEMA
        )

    def drop_rejected(self, docs: DataFrame) -> DataFrame:
        """Return the rows of ``docs`` that ``identify`` does not reject, unchanged."""
        wrapped_df = docs.select(F.struct("*").alias("row"), "text")
        return self.identify(wrapped_df).filter("NOT rejected").select("row.*")

    def extended(self, counts: pa.Table) -> LanguageIdentifier:
        """Return a copy whose models also include the given tail counts."""
        models = [
            model.extended(filter_by_label(counts, i))
            for i, model in enumerate(self.models)
        ]
        return replace(self, models=models)

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Predict the language of each text in a chunk, using the counts loaded in the models."""

        def compute_surprisals(ngrams: np.ndarray):
            return (
                -np.log(model.probabilities(ngrams, UNSEEN_PROBABILITY))
                for model in self.models
            )

        entropies, lengths = self.ngrams.averages(
            texts, compute_surprisals, max(1, len(self.models))
        )
        best_index = entropies.argmin(axis=1)
        min_entropy = entropies.min(axis=1)
        normalizer = np.exp((min_entropy[:, None] - entropies) * lengths[:, None]).sum(
            axis=1
        )
        excess = (min_entropy - self.means[best_index]) * np.sqrt(
            lengths / (lengths + STABLE_TEXT_LENGTH)
        )
        has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        is_scorable = has_letter.to_numpy(zero_copy_only=False) & bool(self.models)
        fields = {
            "lang_pred": pa.array([UNDETERMINED, *self.languages]).take(
                (best_index + 1) * is_scorable
            ),
            "score": is_scorable / normalizer,
            "cross_entropy": pa.array(min_entropy, mask=~is_scorable),
            "n_symbols": lengths,
            "rejected": ~is_scorable | (excess > self.margins[best_index]),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def train_language_identifier(
    labelled_df: DataFrame,
    order: int = 4,
    false_rejection: float = 0.01,
    min_texts: int = 0,
    max_entries: int = 2_000_000,
    max_languages: int = 2000,
) -> LanguageIdentifier:
    """Train on all rows of ``labelled_df`` with a ``lang`` and a ``text`` that contains a letter.

    Rows are not deduplicated. At most ``max_entries`` counts are broadcast and the rest are joined,
    which does not affect the results. To score the training texts themselves, set ``min_texts`` to
    2 or more: an n-gram must then occur in that many texts, so a foreign or garbled text cannot
    score well on its own n-grams. Every text is scored once per language, so more than
    ``max_languages`` distinct ``lang`` values is treated as a mistake and raises ``ValueError``.

    Rejection is calibrated on a held-out fifth of the texts. The margin above a language's mean
    cross-entropy comes from Cantelli's inequality, which bounds the false rejection rate by
    ``false_rejection`` for any distribution. Short texts get a wider margin. Languages with few
    calibration texts use the mean and standard deviation pooled over all languages, so a spurious
    label does not cause foreign texts to be accepted. Margin-based rejection is disabled only if no
    language has any calibration texts.
    """
    if order < 1 or not 0 < false_rejection < 1:
        raise ValueError(
            "the order must be positive and false_rejection between 0 and 1"
        )
    train_df = labelled_df.select(
        F.col("lang").cast("string"), to_valid_utf8().alias("text")
    ).dropna()
    train_df = train_df.filter(F.col("text").rlike(r"\p{L}"))
    languages_df = train_df.select("lang").distinct().limit(max_languages + 1)
    languages = sorted(row.lang for row in languages_df.collect())
    if len(languages) > max_languages:
        raise ValueError(
            f"lang has over {max_languages} values; clean it or raise max_languages"
        )
    label = F.array_position(F.lit(languages).cast("array<string>"), F.col("lang")) - 1
    extractor = NGramExtractor(characters, order, min_texts)
    num_labels = max(1, len(languages))
    head, tail = extractor.count(
        train_df.withColumn("label", label), DISCOUNT, max_entries
    )

    def build_models(column: str) -> list[LanguageModel]:
        def build(counts: pa.Table) -> list[LanguageModel]:
            label_tables = (
                filter_by_label(counts, label_id) for label_id in range(len(languages))
            )
            return [LanguageModel(table, column, order) for table in label_tables]

        return build_model_on_executor(head, build)

    means = np.zeros(num_labels)
    margins = np.full(num_labels, np.inf)
    uncalibrated = LanguageIdentifier(
        extractor, languages, build_models("partial"), tail, means, margins
    )

    def build_histogram() -> DataFrame:
        sums = (
            f"sum(weight * pow(cross_entropy, {power})) AS sum_{power}"
            for power in range(3)
        )
        return (
            uncalibrated.identify(train_df.filter(is_calibration_text()))
            .filter(f"lang_pred = lang AND cross_entropy < {UNREADABLE_CROSS_ENTROPY}")
            .withColumn(
                "weight", F.expr(f"n_symbols / (n_symbols + {STABLE_TEXT_LENGTH})")
            )
            .filter("weight > 0")
            .groupBy(label.alias("label"), F.round("cross_entropy", 1).alias("level"))
            .agg(F.count("*").alias("texts"), *map(F.expr, sums))
        )

    # Per language: text count, total weight, weighted cross-entropy sum, sum of squared deviations.
    moments = np.zeros((num_labels, 4))
    histogram = sorted(
        materialize_and_clean_up(labelled_df.sparkSession, build_histogram).collect()
    )
    for label_id, bins in itertools.groupby(histogram, lambda row: row[0]):
        _, bin_centers, *sums = np.array(list(bins)).T
        median = np.quantile(bin_centers, 0.5, weights=sums[0], method="inverted_cdf")
        num_texts, weight, total, sum_squares = np.array(sums) @ (
            bin_centers <= MISLABELLED_THRESHOLD * median
        )
        moments[label_id] = num_texts, weight, total, sum_squares - total**2 / weight
    if histogram:
        moments[moments[:, 0] < MIN_CALIBRATION_TEXTS] = moments.sum(axis=0)
        num_texts, weights, totals, squared_deviations = moments.T
        variances = (squared_deviations + PRIOR_STDDEV**2) / num_texts
        means = totals / weights
        margins = np.sqrt(variances * (1 / false_rejection - 1))
    return replace(
        uncalibrated, models=build_models("whole"), means=means, margins=margins
    )
