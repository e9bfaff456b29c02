"""Test Kneser-Ney models against a reference formula and both classifiers on held-out texts."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from haunts.llm import kneser_ney, toxicity
from haunts.llm.jobs import identify_languages, read_table, score_toxicity
from haunts.llm.kneser_ney import KeyBloomFilter, LanguageModel, NGramExtractor
from haunts.llm.language import (
    UNSEEN_PROBABILITY,
    characters,
    train_language_identifier,
)
from haunts.llm.toxicity import SUFFIX_BITS, train_toxicity_scorer, word_symbols
from haunts.session import overriding
from tests.llm.support import SYLLABLES, random_text, table, words
from tests.support import assert_rows, get_physical_plan, get_sample_dir

# Synthetic placeholders for insults.
INSULTS = ["zorgblat", "quibwex", "frumjaw"]


def reference_probability(counts: Counter, ngram: str, base: float) -> float:
    if not ngram:
        return base
    lower_order = reference_probability(
        Counter(gram[1:] for gram in counts), ngram[1:], base
    )
    context_counts = [
        count for gram, count in counts.items() if gram[:-1] == ngram[:-1]
    ]
    if not context_counts:
        return lower_order
    return (
        max(counts[ngram] - 0.75, 0) + 0.75 * len(context_counts) * lower_order
    ) / sum(context_counts)


def test_full_and_split_models_match_reference_and_sum_to_one(spark):
    rng = random.Random(1)
    texts = [random_text(rng, 12) for _ in range(30)]
    padded = [f"\0\0{text} " for text in texts]
    counts = Counter(text[i : i + 3] for text in padded for i in range(len(text) - 2))
    alphabet = sorted(set("".join(texts)) | {"z"})
    queries = [
        context + char
        for context in ("\0\0", "ka", "a ", "zk", "kz")
        for char in alphabet
    ]
    columns = np.array([list(map(ord, ngram)) for ngram in queries], np.uint32).T
    train_df = table(spark, "label int, text string", [(0, text) for text in texts])

    (full, _), (head, tail) = (
        NGramExtractor(characters, 3).count(train_df, 0.75, limit)
        for limit in (10_000, 60)
    )
    full, head = full.toArrow(), head.toArrow()
    expected = [
        reference_probability(counts, ngram, 1 / len(alphabet)) for ngram in queries
    ]
    merged_model = LanguageModel(head, "whole", 3).extended(tail.rows.toArrow())
    full_probs, split_probs = (
        model.probabilities(columns, 1 / len(alphabet))
        for model in (LanguageModel(full, "whole", 3), merged_model)
    )
    assert full_probs == pytest.approx(expected)
    assert split_probs == pytest.approx(expected)
    assert 30 < len(head) <= 60 < len(full)
    assert split_probs.reshape(5, -1).sum(axis=1) == pytest.approx(1)


def test_identifies_known_languages_and_rejects_unknown_ones(spark):
    rng = random.Random(2)

    def make_rows(count: int) -> list[tuple]:
        return [
            (lang, random_text(rng, rng.randint(3, 150), lang))
            for lang in count * [*SYLLABLES]
        ]

    schema = "lang string, text string"
    train_rows = [
        *make_rows(150),
        (None, "no label"),
        ("void", None),
        ("digits", "123"),
    ]
    identifier = train_language_identifier(table(spark, schema, train_rows))
    assert identifier.languages == sorted(SYLLABLES)

    test_rows = [*make_rows(60), ("east", random_text(rng, 250_000, "east").upper())]
    non_alpha_rows = [("und", text) for text in (None, None, "", " 12 ?! \u0301")]
    foreign_rows = [
        ("foreign", text) for text in ("καλημέρα σε όλους", "xq wvz jjh fyx qqw zzvx")
    ]
    docs = table(
        spark,
        f"{schema}, score int, row int",
        [(*row, 7, 7) for row in test_rows + non_alpha_rows + foreign_rows],
    )
    for row in identifier.identify(docs).collect():
        assert row.rejected == (row.lang not in SYLLABLES)
        assert row.lang in (row.lang_pred, "foreign")
        assert 0 < row.score <= 1 or (row.lang, row.score, row.cross_entropy) == (
            "und",
            0,
            None,
        )
    assert_rows(identifier.drop_rejected(docs), [(*row, 7, 7) for row in test_rows])


def test_predictions_match_reference_and_ties_break_by_language_name(spark):
    rng = random.Random(9)
    texts = {
        lang: [random_text(rng, 10, lang) for _ in range(12)]
        for lang in ("north", "south")
    }
    texts["twin"], counts_by_lang = texts["north"], {}

    def extract_trigrams(text: str) -> list[str]:
        return [f"\0\0{text} "[i : i + 3] for i in range(len(text) + 1)]

    for lang, lang_texts in texts.items():
        counts_by_lang[lang] = Counter(
            itertools.chain(*map(extract_trigrams, lang_texts))
        )
    test_texts = ["ka", "a", "ko de", random_text(rng, 9), random_text(rng, 9, "south")]
    expected = []
    for text in test_texts:
        likelihoods = {
            lang: math.prod(
                reference_probability(counts, ngram, UNSEEN_PROBABILITY)
                for ngram in extract_trigrams(text)
            )
            for lang, counts in counts_by_lang.items()
        }
        best_lang = max(sorted(likelihoods), key=likelihoods.get)
        entropy = -math.log(likelihoods[best_lang]) / (len(text) + 1)
        expected.append(
            (
                text,
                best_lang,
                likelihoods[best_lang] / sum(likelihoods.values()),
                entropy,
            )
        )
    assert expected[3][1:3] == ("north", pytest.approx(0.5))

    rows = [(lang, text) for lang in reversed(texts) for text in texts[lang]]
    train_df = table(spark, "lang string, text string", rows)
    identifier = train_language_identifier(train_df, order=3)
    predictions = identifier.identify(table(spark, "text string", zip(test_texts)))
    assert_rows(
        predictions.select("text", "lang_pred", "score", "cross_entropy"), expected
    )
    with pytest.raises(ValueError, match="max_languages"):
        train_language_identifier(train_df, max_languages=2)


@pytest.mark.parametrize("min_texts", [0, 2])
def test_rejects_foreign_texts_despite_noisy_labels(spark, min_texts):
    rng = random.Random(10)
    train_rows = [(lang, random_text(rng, 60, lang)) for lang in 80 * [*SYLLABLES]]
    train_rows += [(f"stray {i}", f"the quick brown fox {'i' * i}") for i in range(12)]
    train_rows += [
        (f"copied {i}", "ไทย" * (i + 1)) for i in range(12) for _ in range(9)
    ]
    # Synthetic texts that are deliberately garbled or in an unknown language.
    invalid_texts = [
        "καλημέρα σε όλους τους φίλους",
        "xq wvz jjh fyx qqw zzvx",
        "שלום לכל החברים שלי",
    ]
    valid_texts = [random_text(rng, 40, lang) for lang in SYLLABLES]
    train_df = table(spark, "lang string, text string", train_rows)
    identifier = train_language_identifier(train_df, min_texts=min_texts)
    accepted_df = identifier.drop_rejected(
        table(spark, "text string", zip(invalid_texts + valid_texts))
    )
    assert_rows(accepted_df, list(zip(valid_texts)))


@pytest.mark.parametrize("min_texts", [0, 2])
def test_language_predictions_are_independent_of_broadcast_limit(spark, min_texts):
    rng = random.Random(5)
    rows = [(lang, random_text(rng, 40, lang)) for lang in 50 * [*SYLLABLES]]
    train_df = table(spark, "lang string, text string", rows[:120])
    texts = [text for _, text in rows[120:]] + [None, None, "", "καλημέρα σε όλους"]
    docs = table(
        spark, "`a.b` int, text string, score int", [(7, text, 7) for text in texts]
    )
    full_model, split_model = (
        train_language_identifier(train_df, min_texts=min_texts, max_entries=limit)
        for limit in (1_000_000, 90)
    )
    assert split_model.means == pytest.approx(full_model.means)
    assert split_model.margins == pytest.approx(full_model.margins)
    assert_rows(split_model.identify(docs), full_model.identify(docs).collect())
    assert_rows(
        split_model.drop_rejected(docs), full_model.drop_rejected(docs).collect()
    )


def test_identify_shuffles_counts_but_not_texts(spark):
    rng = random.Random(6)
    rows = [(lang, random_text(rng, 40, lang)) for lang in 20 * [*SYLLABLES]]
    docs = table(spark, "lang string, text string", rows)
    predictions = train_language_identifier(docs, max_entries=90).identify(docs)
    assert_rows(predictions.select("lang_pred", "text"), rows)

    # Only the lookup keys, the tail, the matched counts and the results are shuffled. The bucketed
    # texts are scanned three times: to extract lookup keys, to score, and to join the results back.
    plan = get_physical_plan(predictions)
    assert (
        plan.count("Exchange hashpartitioning") == 4
        and plan.count("Bucketed: true") == 3
    )
    assert not spark.catalog.listTables(pattern="haunts_*")


@pytest.mark.parametrize(
    "bits, false_alarms", [(kneser_ney.MAX_FILTER_BITS, 0.02), (8, 0.9)]
)
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, bits, false_alarms
):
    monkeypatch.setattr(kneser_ney, "MAX_FILTER_BITS", bits)
    keys, absent_keys = np.random.default_rng(1).integers(
        0, 2**64, (2, 10_000), np.uint64
    )
    bloom_filter = KeyBloomFilter(
        table(spark, "key bigint", zip(keys.view(np.int64).tolist())), len(keys)
    )
    assert (
        bloom_filter.may_hold(keys).all()
        and bloom_filter.may_hold(absent_keys).mean() < false_alarms
    )
    assert len(bloom_filter.words) <= 2**bits


def test_detects_toxic_words_in_every_language(spark):
    rng = random.Random(3)

    def make_example(toxic: bool, size: int) -> tuple[int, str]:
        # Toxic texts are skewed toward one language, which must not itself be scored as toxic.
        tokens = words(
            rng, size, rng.choices([*SYLLABLES], [1, 3 if toxic else 1, 1])[0]
        )
        for i in range(0, size * toxic, 30):
            tokens[i + 5] = rng.choice(INSULTS) + rng.choice(["", "s", "ish"])
        return int(toxic), " ".join(tokens)

    schema = "toxic int, text string"
    train_rows = [make_example(i % 6 == 0, 90) for i in range(500)] + [
        (None, "no label"),
        (1, None),
    ]
    scorer = train_toxicity_scorer(
        table(spark, schema, train_rows + 3 * train_rows[:1])
    )
    test_rows = [make_example(i % 2 == 0, 60) for i in range(100)] + [
        make_example(True, 240_000)
    ]
    test_rows += [
        (0, None),
        (0, None),
        (0, ""),
        (0, "?!"),
        (0, "wholly unseen wording"),
    ]
    scored = scorer.score(
        table(spark, f"{schema}, score string", [(*row, "old") for row in test_rows])
    )
    assert_rows(scored.selectExpr("int(score BETWEEN 0.3 AND 1)", "text"), test_rows)


@pytest.mark.parametrize("max_entries", [0, 200])
def test_detects_rare_insults_regardless_of_broadcast_limit(spark, max_entries):
    rng = random.Random(4)
    # Synthetic placeholders for variant spellings of an insult.
    rare_insults = [f"zorg{i}" for i in range(30)]

    def make_example(word: str) -> tuple[int, str]:
        return (
            int(word in rare_insults),
            f"{random_text(rng, 20)} {word} {random_text(rng, 10)} ka ki",
        )

    schema = "toxic int, text string"
    train_df = table(
        spark, schema, map(make_example, 10 * rare_insults + 2000 * ["sa"])
    )
    test_rows = [
        *map(make_example, rare_insults + 30 * ["sa"]),
        (0, None),
        (0, None),
        (0, ""),
        (0, "unseen"),
    ]
    docs = table(spark, schema, test_rows).coalesce(2)
    expected = train_toxicity_scorer(train_df).score(docs).collect()
    scorer = train_toxicity_scorer(train_df, max_entries=max_entries)
    with overriding(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        scored = scorer.score(docs)
        assert_rows(scored.selectExpr("int(score >= 0.3)", "text"), test_rows)
        assert_rows(scored, expected)
    assert scorer.score(docs.limit(0)).isEmpty()


def test_stems_are_truncated_by_character_count_and_end_at_any_separator():
    texts = [
        "проверка",
        "ПРОВЕРКИ",
        "прогулка",
        "«проверка»\u00a0прогулка",
        None,
        "今天很好。ok🙂",
    ]
    symbols, lengths = word_symbols(pa.array(texts), 7)
    stems = symbols >> SUFFIX_BITS
    assert lengths.tolist() == [1, 1, 1, 2, 0, 6]
    assert stems[0] == stems[1] == stems[3] != stems[2] == stems[4]
    assert symbols[0] == symbols[3] != symbols[1]


def test_symbol_depends_on_every_character_of_long_word():
    texts = [f"{'a' * i}b{'a' * (300 - i)}" for i in range(301)]
    assert len(set(word_symbols(pa.array(texts), 7)[0])) == len(texts)


def test_distinguishes_words_with_same_stem_and_backs_off_to_stem_for_unseen_forms(
    spark,
):
    rng = random.Random(7)
    # Synthetic placeholders for insults; the first shares its stem with a harmless word.
    insults = [
        "gardenergrub",
        *(f"quibwex{suffix}" for suffix in [*"aeiousy", "ed", "ish"]),
    ]

    def make_example(word: str) -> tuple[int, str]:
        return (
            int(word != "gardeners"),
            f"{random_text(rng, 6)} {word} {random_text(rng, 6)}",
        )

    schema = "toxic int, text string"
    train_df = table(
        spark, schema, map(make_example, 20 * insults + 1500 * ["gardeners"])
    )
    test_rows = [*map(make_example, 20 * ["gardenergrub", "gardeners"])]
    scorer = train_toxicity_scorer(train_df)
    scored = scorer.score(table(spark, schema, test_rows))
    assert_rows(scored.selectExpr("int(score >= 0.3)", "text"), test_rows)
    scored_unseen = scorer.score(
        table(spark, schema, [(1, "quibwexing"), (0, "gardenerish"), (0, "unheard")])
    )
    assert scored_unseen.where("(excess_log_ratio > 0) != (toxic = 1)").isEmpty()


def test_toxicity_metrics_match_reference_model(spark):
    rng = random.Random(8)

    def make_example(toxic: bool) -> tuple[int, str]:
        insults = [rng.choice(INSULTS) + rng.choice(["", "s", "ish"])] * toxic
        return int(toxic), " ".join([*words(rng, 9), *insults, "ka", *words(rng, 2)])

    rare_rows = [(0, "once ka twice"), (1, "twice ka twin")]
    train_rows = [make_example(i % 4 == 0) for i in range(600)] + rare_rows
    bigram_counts = [Counter(), Counter()]
    for label, text in train_rows:
        bigram_counts[label].update(set(itertools.pairwise(["", *text.split()])))
    word_counts = [Counter(word for _, word in counts) for counts in bigram_counts]
    stem_counts = [Counter(word[:4] for _, word in counts) for counts in bigram_counts]
    form_counts = [Counter(word[:4] for word in counts) for counts in word_counts]
    labels_per_stem = Counter(
        stem for counts in stem_counts for stem in counts if counts[stem] > 1
    )
    normalizer = (
        labels_per_stem.total() + (len(stem_counts[0]) + len(stem_counts[1]) + 1) / 2
    )

    def probability(label: int, prev_word: str, word: str) -> float:
        stem = word[:4]
        label_stems = stem_counts[label]
        prior = toxicity.SUFFIX_PRIOR
        backoff_mass = len(label_stems) * (labels_per_stem[stem] + 0.5) / normalizer
        unigram_prob = (
            max(label_stems[stem] - 1, 0) + backoff_mass
        ) / label_stems.total()
        num_suffixes = sum(
            form_counts[i][stem] for i in (0, 1) if stem_counts[i][stem] > 1
        )
        backoff_mass = (form_counts[label][stem] + prior) / (num_suffixes + 1)
        unigram_prob *= (max(word_counts[label][word] - 1, 0) + backoff_mass) / (
            label_stems[stem] + prior
        )
        next_counts = {
            second: count
            for (first, second), count in bigram_counts[label].items()
            if first == prev_word
        }
        bigram_probs = {
            next_word: toxicity.PAIR_TRUST * (count - 1) / sum(next_counts.values())
            for next_word, count in next_counts.items()
            if count >= toxicity.MIN_PAIR_TEXTS
        }
        return (
            bigram_probs.get(word, 0) + (1 - sum(bigram_probs.values())) * unigram_prob
        )

    test_rows = [
        *(make_example(i % 2 == 0) for i in range(20)),
        (0, "unseen zorgy"),
        *rare_rows,
    ]
    expected = []
    for _, text in test_rows:
        bigrams = list(itertools.pairwise(["", *text.split()]))
        clean_probs, toxic_probs = np.array(
            [[probability(label, *bigram) for bigram in bigrams] for label in (0, 1)]
        )
        excess = toxicity.TOXIC_SHARE * np.maximum(
            toxic_probs - toxicity.HARMLESS_RATIO * clean_probs, 0
        )
        expected.append(
            (
                text,
                *np.log([clean_probs, toxic_probs, 1 + excess / clean_probs]).mean(
                    axis=1
                ),
            )
        )
    schema = "toxic int, text string"
    scorer = train_toxicity_scorer(table(spark, schema, train_rows), stem_length=4)
    assert_rows(
        scorer.score(table(spark, schema, test_rows)).select(
            "text", *toxicity.METRIC_COLUMNS
        ),
        expected,
    )


def test_detects_insult_in_text_without_spaces(spark):
    rng = random.Random(6)
    han_chars = [chr(0x4E00 + i) for i in range(40)]

    def make_example(toxic: bool) -> tuple[int, str]:
        # Synthetic text: random characters, with a harmless word as a placeholder for an insult.
        prefix, suffix = ("".join(rng.choices(han_chars, k=20)) for _ in range(2))
        return int(toxic), f"{prefix}{'西瓜' * toxic}{suffix}。"

    schema = "toxic int, text string"
    scorer = train_toxicity_scorer(
        table(spark, schema, [make_example(i % 6 == 0) for i in range(600)])
    )
    test_rows = [make_example(i % 2 == 0) for i in range(40)]
    scored = scorer.score(table(spark, schema, test_rows))
    assert_rows(scored.selectExpr("int(score >= 0.3)", "text"), test_rows)


def test_classifiers_trained_on_empty_input_return_defaults(spark):
    empty_df = table(spark, "lang string, toxic int, text string", [])
    docs = table(spark, "text string", [("some words",), (None,)])
    identifier = train_language_identifier(empty_df)
    scorer = train_toxicity_scorer(empty_df)
    assert_rows(
        identifier.identify(docs).select("lang_pred", "rejected"), 2 * [("und", True)]
    )
    assert_rows(scorer.score(docs).select("score"), 2 * [(1 / 3,)])
    assert identifier.identify(empty_df).isEmpty() and scorer.score(empty_df).isEmpty()


def test_held_out_language_accuracy_on_sample_corpus(spark):
    data_dir = get_sample_dir("sf0.01")
    predictions = identify_languages(spark, data_dir).join(
        read_table(spark, data_dir, "documents"), "doc_id"
    )
    held_out = predictions.where("held_out").toPandas()
    assert (held_out.lang_pred == held_out.lang).mean() > 0.97
    assert held_out.rejected.mean() < 0.02


def test_held_out_toxicity_precision_and_recall_on_sample_corpus(spark):
    data_dir = get_sample_dir("sf0.1")
    predictions = score_toxicity(spark, data_dir).join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    held_out = predictions.where("held_out").toPandas()
    true_positives = (held_out.predicted & held_out.toxic).sum()
    assert true_positives >= 0.9 * max(held_out.predicted.sum(), held_out.toxic.sum())
