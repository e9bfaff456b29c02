"""Score texts for toxicity by comparing a toxic and an ordinary Kneser-Ney word model.

Each model backs off from bigrams to whole words, and then to stems. Below the stems both use the
same shared counts, so an expression that is rare in either class is about equally likely under
both. Even a toxic text consists mostly of ordinary words, so the raw difference between the two
likelihoods mainly reflects its topic. The models are therefore compared word by word, and only
words that are far more likely under the toxic model count as evidence.
"""

from __future__ import annotations

import functools
import sys
import unicodedata
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haunts.llm import arrays
from haunts.llm.frames import materialize_and_clean_up, to_valid_utf8
from haunts.llm.kneser_ney import (
    LanguageModel,
    NGramExtractor,
    SharedBackoff,
    TailCounts,
    build_model_on_executor,
    is_calibration_text,
    filter_by_label,
    with_predictions,
)

DISCOUNT = 1.0
# Number of bits in a word's 64-bit symbol that hash its suffix; the rest hash its stem.
SUFFIX_BITS = 20
# Pseudocount that smooths each stem's suffix distribution, so a few rare forms are not evidence.
SUFFIX_PRIOR = 3
# Duplicate texts inflate bigram counts but not continuation counts (distinct preceding words).
# So a bigram must occur in this many texts, and gets only part of its context's probability mass.
MIN_PAIR_TEXTS, PAIR_TRUST = 10, 0.1
# Bigrams take more space than their source texts, so half are counted in each pass.
COUNTING_PASSES = 2
# Mixture weight: the expected fraction of a toxic text's words that come from the toxic model.
TOXIC_SHARE = 0.01
# Topic, language and class size alone can make a word this many times more likely in one class.
HARMLESS_RATIO = 8
# Per-word log-likelihood ratios are compared on a scale that is logarithmic above this value.
RATIO_UNIT = 0.001
# Calibration adds two pseudo-observations to regularize small samples: an ordinary text with no
# evidence, and a toxic text with this much.
STRONG_EVIDENCE = 4.0
NEWTON_STEPS = 100
METRIC_COLUMNS = ["ordinary_log_likelihood", "toxic_log_likelihood", "excess_log_ratio"]
SEPARATOR, SPACED, UNSPACED = range(3)
ZERO_WIDTH_SPACE = 0x200B
# Inclusive code point ranges of the scripts that are written without spaces between words.
UNSPACED_BLOCKS = [
    (0x0E00, 0x109F),  # Thai, Lao, Tibetan, Myanmar
    (0x1780, 0x17FF),  # Khmer
    (0x1950, 0x1AAF),  # Tai scripts, Buginese
    (0x1B00, 0x1B7F),  # Balinese
    (0x2E80, 0x312F),  # Han radicals and marks, kana, Bopomofo
    (0x3190, 0xA4CF),  # Han, Yi
    (0xA980, 0xA9FF),  # Javanese, Myanmar
    (0xAA60, 0xAADF),  # Myanmar, Tai Viet
    (0xF900, 0xFAFF),  # Han
    (0xFE00, 0xFE0F),  # variation selectors
    (0xFF66, 0xFF9F),  # half-width kana
    (0x17000, 0x1B2FF),  # Tangut, Khitan, kana, Nushu
    (0x20000, 0x3FFFF),  # Han
    (0xE0100, 0xE01EF),  # variation selectors
]


@functools.cache
def _classify_code_points() -> np.ndarray:
    """Return each code point's character class. Non-ASCII symbols such as emoji are unspaced."""
    code_points = range(sys.maxunicode + 1)
    categories = np.fromiter(
        (unicodedata.category(chr(code_point))[0] for code_point in code_points), "U1"
    )
    char_classes = np.where(categories == "S", UNSPACED, SPACED).astype(np.uint8)
    for first, last in UNSPACED_BLOCKS:
        char_classes[first : last + 1] = UNSPACED
    char_classes[np.isin(categories, ["P", "Z"])] = SEPARATOR
    char_classes[
        [code_point for code_point in range(0xA0) if not chr(code_point).isalnum()]
    ] = SEPARATOR
    char_classes[ZERO_WIDTH_SPACE] = SEPARATOR
    return char_classes


def word_symbols(texts: pa.Array, stem_length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a hashed symbol for every word, and the number of words in each text.

    The first ``stem_length`` characters are a word's stem, and the rest are its suffix. Scripts
    without spaces are tokenized into overlapping character bigrams, one starting at each character.
    """
    terminated_texts = pc.binary_join_element_wise(
        pc.utf8_lower(texts).cast(pa.string()).fill_null(""), "", " "
    )
    joined_text = (
        str(arrays.flatten_bytes(terminated_texts)[0].data, "utf-8") + " " * stem_length
    )
    code_points = np.frombuffer(joined_text.encode("utf-32-le"), "<u4")
    char_classes = _classify_code_points().take(code_points)
    boundaries = np.flatnonzero(
        arrays.run_start_mask(char_classes) | (char_classes == UNSPACED)
    )
    word_segments = np.flatnonzero(char_classes[boundaries] != SEPARATOR)
    starts = boundaries[word_segments]
    is_char_bigram = (char_classes[starts] == UNSPACED) & (
        char_classes[starts + 1] == UNSPACED
    )
    word_lengths = boundaries[word_segments + 1] - starts + is_char_bigram
    stem_columns = [
        code_points[i:].take(starts) * (i < word_lengths) for i in range(stem_length)
    ]
    stem_hashes = arrays.hash_columns(stem_columns, len(starts)) >> SUFFIX_BITS

    suffix_lengths = np.maximum(word_lengths - stem_length, 0)
    suffix_hashes = np.zeros(len(starts), np.uint64)
    word_indices = arrays.segment_ids(suffix_lengths)
    positions = arrays.concat_ranges(stem_length, suffix_lengths)
    packed_chars = positions << 32 | code_points[starts[word_indices] + positions]
    np.add.at(suffix_hashes, word_indices, arrays.mix64(packed_chars.view(np.uint64)))
    symbols = (
        np.maximum(stem_hashes, 1) << SUFFIX_BITS | suffix_hashes >> 64 - SUFFIX_BITS
    )
    offsets = arrays.lengths_to_offsets(pc.utf8_length(terminated_texts).to_numpy())
    return symbols, np.diff(np.searchsorted(starts, offsets))


def _evidence() -> Column:
    return F.log1p(F.col("excess_log_ratio") / RATIO_UNIT)


@dataclass(frozen=True)
class ToxicityScorer:
    """Holds the per-label ``models``, their shared backoff and the Platt scaling parameters."""

    ngrams: NGramExtractor
    models: dict[int, LanguageModel]
    backoff: SharedBackoff
    tail: TailCounts | None
    intercept: float = 0.0
    slope: float = 0.0

    def score(self, docs_df: DataFrame) -> DataFrame:
        """Score each untruncated ``text``, adding or replacing these columns:

        - ``ordinary_log_likelihood`` and ``toxic_log_likelihood``: in nats per word
        - ``excess_log_ratio``: the increase in the ordinary log-likelihood if each word gains a small
          fraction of its toxic probability in excess of ``HARMLESS_RATIO`` times its ordinary one
        - ``score``: the probability that a text with this ratio is toxic

        Null texts and texts without words get log-likelihoods of 0 and the score for zero evidence.
        Identical texts get the same score, and empty input returns no rows.
        """
        metrics_schema = ", ".join(f"{name} double" for name in METRIC_COLUMNS)
        predictions_df = with_predictions(
            docs_df, replace(self, tail=None), self.tail, metrics_schema
        )
        return predictions_df.withColumn(
            "score", 1 / (1 + F.exp(-self.intercept - self.slope * _evidence()))
        )

    def extended(self, counts: pa.Table) -> ToxicityScorer:
        """Return a copy whose models also include the given tail ``counts``."""
        models = {
            label: model.extended(filter_by_label(counts, label))
            for label, model in self.models.items()
        }
        return replace(self, models=models, backoff=self.backoff.extended(counts))

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Compute ``METRIC_COLUMNS`` for a batch of texts from the counts loaded in the models."""
        means, _ = self.ngrams.averages(
            texts, self._log_probabilities, len(METRIC_COLUMNS)
        )
        return pa.StructArray.from_arrays(list(means.T), METRIC_COLUMNS)

    def _log_probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        word_forms = self.ngrams.forms(ngrams)
        stems = word_forms[:1]
        stem_backoff, suffix_backoff = self.backoff.probabilities(stems)

        def compute_probabilities(label: int) -> np.ndarray:
            unigram_model = self.models[~label]
            unigram_probs = unigram_model.interpolate(
                stems, stem_backoff
            ) * unigram_model.interpolate(word_forms, suffix_backoff)
            return self.models[label].interpolate(ngrams, unigram_probs)

        ordinary_probs = compute_probabilities(0)
        toxic_probs = compute_probabilities(1)
        excess_ratio = np.maximum(toxic_probs / ordinary_probs - HARMLESS_RATIO, 0)
        return np.log([ordinary_probs, toxic_probs, 1 + TOXIC_SHARE * excess_ratio])


def _build_models(
    counts: pa.Table, column: str
) -> tuple[dict[int, LanguageModel], SharedBackoff]:
    """Build a bigram model under each ``label`` key and a stem-suffix model under ``~label``."""
    models = {}
    for label in (0, 1):
        models[label] = LanguageModel(
            filter_by_label(counts, label), column, 2, PAIR_TRUST
        )
        models[~label] = LanguageModel(
            filter_by_label(counts, ~label), column, 2, prior=SUFFIX_PRIOR
        )
    return models, SharedBackoff(counts, column)


def _fit_platt_scaling(
    evidence: np.ndarray, is_toxic: np.ndarray, texts: np.ndarray
) -> tuple[float, float]:
    """Fit Platt scaling: logistic regression on smoothed labels, weighted by the counts in ``texts``."""
    num_positives = texts[is_toxic].sum()
    num_negatives = texts[~is_toxic].sum()
    targets = np.where(
        is_toxic, (num_positives + 1) / (num_positives + 2), 1 / (num_negatives + 2)
    )
    features = np.stack([np.ones(len(evidence)), evidence])
    weights = np.zeros(2)
    for _ in range(NEWTON_STEPS):
        predictions = 1 / (1 + np.exp(-weights @ features))
        hessian = features * (texts * predictions * (1 - predictions)) @ features.T
        step = np.linalg.lstsq(hessian, features @ (texts * (targets - predictions)))[0]
        weights += step / max(1, np.linalg.norm(step))
    return float(weights[0]), float(weights[1])


def train_toxicity_scorer(
    labelled_df: DataFrame, stem_length: int = 7, max_entries: int = 2_000_000
) -> ToxicityScorer:
    """Train on all rows of ``labelled_df`` whose ``text`` and ``toxic`` (0 or 1) are not null.

    Tokens are whole words. Rare and unseen words back off to the words that share their first
    ``stem_length`` characters. Scripts without spaces are tokenized into character bigrams.

    At most ``max_entries`` counts are broadcast and the rest are joined, which does not affect scores.
    Scores are calibrated on a held-out fifth of the texts, using models trained without them.
    Duplicate rows are counted each time, and with no training rows every text gets the same score.
    """
    label_col = F.expr("int(boolean(toxic)) AS label")
    training_df = labelled_df.select(label_col, to_valid_utf8().alias("text")).dropna()
    encode = functools.partial(word_symbols, stem_length=stem_length)
    extractor = NGramExtractor(
        encode, order=2, min_texts=1, ending_bits=SUFFIX_BITS, passes=COUNTING_PASSES
    )
    head_counts, tail_counts = extractor.count(
        training_df, DISCOUNT, max_entries, MIN_PAIR_TEXTS
    )

    def build_scorer(column: str) -> ToxicityScorer:
        models, backoff = build_model_on_executor(
            head_counts, functools.partial(_build_models, column=column)
        )
        if tail_counts:
            backoff.add_total_of(tail_counts)
        return ToxicityScorer(extractor, models, backoff, tail_counts)

    def build_evidence_histogram() -> DataFrame:
        # Rounded evidence has at most a thousand distinct values, which bounds the histogram size.
        calibration_df = build_scorer("partial").score(
            training_df.filter(is_calibration_text())
        )
        return calibration_df.groupBy(
            F.round(_evidence(), 2).alias("evidence"), "label"
        ).count()

    histogram = materialize_and_clean_up(
        labelled_df.sparkSession, build_evidence_histogram
    ).collect()
    evidence, labels, text_counts = np.array(
        [(0, 0, 1), (STRONG_EVIDENCE, 1, 1), *sorted(histogram)]
    ).T
    intercept, slope = _fit_platt_scaling(evidence, labels == 1, text_counts)
    return replace(build_scorer("whole"), intercept=intercept, slope=slope)
