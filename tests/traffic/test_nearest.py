"""Each task emits only a user's nearest neighbors rather than every pair it compares."""

from __future__ import annotations

import numpy as np
import pytest

from haunts.operators import nearest
from haunts.operators.skew import measure_load
from haunts.session import ROWS_PER_TASK_SETTING, overriding
from haunts.sources.scratch import materialize
from tests.support import assert_rows
from tests.test_crowds import get_top_k_per_user
from tests.test_scoring import build_profiles

NUM_USERS = 300


@pytest.fixture(scope="module")
def town(spark):
    """Return profiles (three popular locations, one user who visited all) and their cosine matrix."""
    rng = np.random.default_rng(3)
    visit_probs = np.array([0.7, 0.5, 0.3, *80 * [0.02]])
    counts = rng.integers(1, 9, (NUM_USERS, 83)) * (
        rng.random((NUM_USERS, 83)) < visit_probs
    )
    counts[0] += 1
    visits = np.repeat(np.argwhere(counts), counts[counts > 0], axis=0).tolist()
    unit_vectors = counts / np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1)
    return build_profiles(spark, visits), unit_vectors @ unit_vectors.T * (
        1 - np.eye(NUM_USERS)
    )


def test_materializes_at_most_k_pairs_per_user(spark, town, given_to):
    profiles, similarities = town
    materialized_dfs = given_to(nearest, "materialize")
    with overriding(spark, {ROWS_PER_TASK_SETTING: 400}):
        result_df = nearest.nearest_users(profiles, k=2)
    assert_rows(
        result_df,
        get_top_k_per_user(
            [(u, v, similarities[u, v]) for u, v in np.argwhere(similarities).tolist()],
            2,
        ),
    )
    assert (
        next(df for df in materialized_dfs if "similarity" in df.columns).count()
        <= 2 * NUM_USERS
    )


def test_slack_keeps_similarities_exact_and_bounds_approximation_error(spark, town):
    profiles, similarities = town
    with overriding(spark, {ROWS_PER_TASK_SETTING: 2_500}):
        result_pdf = nearest.nearest_users(profiles, k=2, slack=0.02).toPandas()
    np.testing.assert_allclose(
        result_pdf.similarity, similarities[result_pdf.user_id, result_pdf.neighbor_id]
    )
    assert (
        len(result_pdf) == np.minimum(np.count_nonzero(similarities, axis=1), 2).sum()
    )
    omitted_similarities = similarities.copy()
    min_similarity = result_pdf.groupby("user_id").similarity.min()
    omitted_similarities[result_pdf.user_id, result_pdf.neighbor_id] = 0
    assert (
        omitted_similarities.max(axis=1)[min_similarity.index] <= min_similarity + 0.02
    ).all()


def test_rows_per_task_stay_bounded_for_large_input(spark):
    packs_df = spark.range(10_000).selectExpr("id % 5000 AS key", "100000 AS entries")
    load = measure_load(
        materialize(packs_df).groupBy("key").sum("entries").toDF("key", "rows")
    )
    assert load.rows / load.tasks <= 2_000_000
