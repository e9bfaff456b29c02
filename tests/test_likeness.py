"""Tests for exact peer similarity counts, computed without enumerating pairs in large groups."""

from __future__ import annotations

import numpy as np
import pytest

from haunts.operators.likeness import peer_similarity_counts, similarity_percentiles
from haunts.operators.similarity import member_tastes
from haunts.sources.scratch import materialize
from tests.support import create_df
from tests.test_scoring import build_profiles

COUNTS_SCHEMA = "similarity double, pairs bigint"


def compute_verified_pair_counts(spark, visits: np.ndarray, memberships: np.ndarray):
    """Return pair counts by similarity after checking them against an all-pairs computation.

    `visits` is a user-by-place count matrix and `memberships` is a user-by-cluster boolean matrix.
    """
    checkins = np.repeat(np.argwhere(visits), visits[visits > 0], axis=0).tolist()
    members_df = create_df(
        spark, "user_id bigint, cluster_id bigint", np.argwhere(memberships).tolist()
    )
    member_profiles_df = materialize(
        member_tastes(build_profiles(spark, checkins), members_df)
    )
    counts_pdf = (
        peer_similarity_counts(member_profiles_df).toPandas().sort_values("similarity")
    )

    unit_vectors = visits / np.maximum(np.linalg.norm(visits, axis=1, keepdims=True), 1)
    expected = np.triu(unit_vectors @ unit_vectors.T * (memberships @ memberships.T), 1)
    actual = np.repeat(counts_pdf.similarity.to_numpy(), counts_pdf.pairs)
    np.testing.assert_allclose(
        actual, np.sort(expected[expected > 0]), rtol=0, atol=1e-11
    )
    return counts_pdf


def test_large_cluster_pairs_are_counted_in_aggregate(spark):
    rng = np.random.default_rng(1)
    shape = (3_000, 600)
    visits = rng.integers(1, 4, shape) * (rng.random(shape) < 0.004)
    visits[:, 7] += 1
    counts_pdf = compute_verified_pair_counts(
        spark, visits, np.ones((len(visits), 1), bool)
    )
    assert counts_pdf.pairs.sum() == 3_000 * 2_999 // 2 > 50 * len(counts_pdf)


@pytest.mark.usefixtures("tiny_tasks")
def test_pairs_in_overlapping_large_and_small_clusters_are_counted_once(spark):
    rng = np.random.default_rng(2)
    popularity = [0.8, 0.5, 0.3, *20 * [0.04]]
    visits = rng.integers(1, 3, (90, 23)) * (rng.random((90, 23)) < popularity)
    counts_pdf = compute_verified_pair_counts(
        spark, visits, rng.random((90, 6)) < [0.7, 0.5, 0.2, 0.1, 0.05, 0.05]
    )
    assert counts_pdf.pairs.max() > 1


def test_percentiles_are_weighted_include_zeros_and_distinguish_close_values(spark):
    weight = 10**15
    rows = [
        (0.5, 2 * weight),
        (0.50000001, weight),
        (0.5, weight),
        (1e-7, weight),
        (1.0, weight),
    ]
    result_df = similarity_percentiles(
        create_df(spark, COUNTS_SCHEMA, rows), [0, 40, 41, 80, 81, 100], 10 * weight
    )
    expected = {0: 0, 40: 0, 41: 1e-7, 80: 0.5, 81: 0.50000001, 100: 1}
    assert sorted(result_df.collect()) == [
        (percentile, 10 * weight, value) for percentile, value in expected.items()
    ]


def test_percentiles_are_zero_without_shared_places_and_empty_without_peers(spark):
    assert similarity_percentiles(
        create_df(spark, COUNTS_SCHEMA, []), [50], 3
    ).collect() == [(50, 3, 0)]
    assert similarity_percentiles(create_df(spark, COUNTS_SCHEMA, []), [50]).isEmpty()
