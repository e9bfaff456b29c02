"""Test ProbMinHash against exact similarity and near-duplicate groups against brute force."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from haunts.llm.jobs import group_near_duplicates, read_table
from haunts.llm.near_duplicates import NearDuplicateDetector
from haunts.llm.probminhash import Shingles, compute_signatures, similarities
from tests.llm.support import TEXTS_SCHEMA, random_text, table, words
from tests.support import assert_rows, get_sample_dir


def count_shingles(text: str | None, width: int = 5) -> Counter:
    tokens = re.findall(r"[0-9a-z\x80-\U0010ffff]+", (text or "").lower())
    starts = range(max(len(tokens) - width + 1, bool(tokens)))
    return Counter(tuple(tokens[i : i + width]) for i in starts)


def probability_jaccard(left: Counter, right: Counter) -> float:
    if left.keys().isdisjoint(right):
        return 0.0
    x, y = np.array([(left[shingle], right[shingle]) for shingle in left | right]).T
    in_both = x * y > 0
    return float(
        (1 / np.maximum(x / x[in_both, None], y / y[in_both, None]).sum(axis=1)).sum()
    )


def expected_duplicate_groups(texts: dict[int, str]) -> list[tuple]:
    counts = {doc_id: count_shingles(text) for doc_id, text in texts.items()}
    groups = {doc_id: {doc_id} for doc_id in texts}
    for a, b in itertools.combinations(texts, 2):
        if (
            b not in groups[a]
            and probability_jaccard(counts[a], counts[b]) >= 0.8 - 1e-9
        ):
            groups.update(dict.fromkeys(merged := groups[a] | groups[b], merged))
    return [
        (doc_id, min(group), len(group), doc_id == min(group))
        for doc_id, group in groups.items()
    ]


def apply_random_edits(
    rng: random.Random, original: list[str], num_edits: int
) -> list[str]:
    edited = list(original)
    for i in rng.sample(range(len(edited)), num_edits):
        edited[i] = f"x{rng.getrandbits(40)}"
    return edited


def test_signature_agreement_approximates_exact_similarity():
    rng = random.Random(1)
    pairs = [
        [
            " ".join(rng.choices("abcdefg", range(1, 8), k=rng.randint(1, 60)))
            for _ in "lr"
        ]
        for _ in range(40)
    ]
    expected = [
        probability_jaccard(*(count_shingles(text, 2) for text in pair))
        for pair in pairs
    ]
    left, right = (Shingles.of(pa.array(side), 2) for side in zip(*pairs))
    assert similarities(left, right) == pytest.approx(expected)
    agreement = (
        compute_signatures(left, 4096) == compute_signatures(right, 4096)
    ).mean(axis=1)
    assert agreement == pytest.approx(expected, abs=0.03)


def test_signature_is_independent_of_other_texts_in_batch():
    texts = pa.array([random_text(random.Random(size), size) for size in (1, 7, 3000)])
    batch_signatures = compute_signatures(Shingles.of(texts, 5), 64)
    for row in range(3):
        assert (
            compute_signatures(Shingles.of(texts[row : row + 1], 5), 64)
            == batch_signatures[row]
        ).all()


def test_duplicate_groups_match_all_pairs_comparison(spark):
    rng = random.Random(2)
    original = words(rng, 100)
    boilerplate = words(rng, 70)
    edit_chain = itertools.accumulate(
        range(25), lambda text, _: apply_random_edits(rng, text, 2), initial=original
    )
    base_text = words(rng, 100)
    texts = [
        *edit_chain,
        *(apply_random_edits(rng, base_text, rng.randint(1, 3)) for _ in range(50)),
    ]
    texts += [boilerplate + words(rng, rng.randint(5, 30)) for _ in range(50)]
    threshold_text = words(rng, 14, "south")
    texts += [threshold_text, threshold_text[:12], threshold_text[3:]]
    rng.shuffle(texts)
    texts = {doc_id: " ".join(text) for doc_id, text in enumerate(texts)}
    assert_rows(
        NearDuplicateDetector().classes(table(spark, TEXTS_SCHEMA, texts.items())),
        expected_duplicate_groups(texts),
    )


@pytest.fixture
def compared(monkeypatch) -> list[int]:
    """Record the number of distinct candidate pairs passed to each ``_verify`` call."""
    counts = []
    original_verify = NearDuplicateDetector._verify

    def verify_spy(self, pairs, texts):
        counts.append(pairs.select("node", "pivot").distinct().count())
        return original_verify(self, pairs, texts)

    monkeypatch.setattr(NearDuplicateDetector, "_verify", verify_spy)
    return counts


def test_avoids_quadratic_comparisons_for_groups_outliers_and_boilerplate(
    spark, compared
):
    rng = random.Random(3)
    original = words(rng, 150)
    boilerplate = words(rng, 60)
    texts = [apply_random_edits(rng, original, 1) for _ in range(600)]
    texts += [
        original[:20] + words(rng, 16, "east") + original[36:] for _ in range(200)
    ]
    texts += [boilerplate + words(rng, 25) for _ in range(400)]
    groups = NearDuplicateDetector().classes(
        table(spark, TEXTS_SCHEMA, enumerate(map(" ".join, texts)))
    )
    assert_rows(groups.groupBy("class_size").count(), [(600, 600), (1, 600)])
    assert sum(compared) < 10 * len(texts)


def test_large_group_missed_by_pivots_is_linked_iteratively(spark, compared):
    rng = random.Random(5)
    detector = NearDuplicateDetector()
    original = words(rng, 150)
    rows = enumerate(" ".join(apply_random_edits(rng, original, 1)) for _ in range(300))
    texts = table(spark, "node bigint, text string", rows)
    rare_shingles = detector._rare_shingles(texts.withColumn("class", texts.node))
    labels = detector._link_undecided(
        rare_shingles, table(spark, "node bigint, class bigint", []), texts
    )
    assert_rows(labels.groupBy("class").count().select("count"), [(300,)])
    assert sum(compared) < 25 * 300


def test_deduplicate_keeps_exactly_one_row_per_group(spark):
    long_text = random_text(random.Random(4), 200_000)
    unique_rows = [
        (1, "Two words"),
        (3, ""),
        (5, None),
        (6, None),
        (7, "?!"),
        (8, "..."),
        (9, long_text),
    ]
    unique_rows += [(None, "no id"), (1, "an id used twice")]
    duplicate_rows = [
        (2, "two, WORDS!"),
        (4, ""),
        (10, f"{long_text} end"),
        (None, "two words"),
        *unique_rows[:3],
    ]
    rows = [(*row, 1, 2, 3) for row in duplicate_rows + unique_rows]
    docs = table(spark, f"{TEXTS_SCHEMA}, row int, row_key int, kept int", rows)
    assert_rows(
        NearDuplicateDetector().deduplicate(docs),
        [(*row, 1, 2, 3) for row in unique_rows],
    )


def test_duplicate_groups_match_reference_on_sample_corpus(spark):
    data_dir = get_sample_dir("sf0.001")
    texts = dict(
        read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    )
    assert_rows(
        group_near_duplicates(spark, data_dir), expected_duplicate_groups(texts)
    )
