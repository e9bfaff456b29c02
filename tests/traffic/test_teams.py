"""Neighbourhoods that fit in one task are scored and ranked in the partition that receives their profiles."""

from __future__ import annotations

from collections import Counter

import pytest

from haunts.operators import scoring, updates
from haunts.operators.offers import unpack_profiles
from haunts.plans.maintenance import merge_checkins, refresh_recommendations
from haunts.session import DEFAULT_ROWS_PER_TASK, ROWS_PER_TASK_SETTING, overriding
from haunts.sources.tables import OutputFolder
from haunts.streaming.recommendations import stream_top_recommendations
from tests.support import assert_rows, create_df
from tests.test_crowds import MEMBERS_SCHEMA, get_top_k_per_user
from tests.test_scoring import brute_force_scores, build_profiles

VISITS_SCHEMA = "user_id bigint, location_id bigint"
# User 0's profile spans two packed rows, user 3's locations are a subset of user 0's,
# and user 4 shares no locations with any other user.
SKEWED_VISITS = [
    *((0, location_id) for location_id in range(300)),
    *[(1, 1), (1, 1), (1, 400), (2, 400), (2, 2), (2, -5), (3, 1), (3, 2), (4, 500)],
]


@pytest.mark.parametrize(
    "limit", [DEFAULT_ROWS_PER_TASK, 200], ids=["all fit", "some are hot"]
)
def test_only_hot_users_use_separate_similarity_step(spark, given_to, limit):
    edges = [
        (0, 1),
        (0, 3),
        (1, 0),
        (1, 2),
        (1, 2),
        (2, 1),
        (2, 2),
        (2, 4),
        (4, 3),
        (9, 1),
        (3, 9),
    ]
    captured_dfs = given_to(scoring, "neighbor_similarity", at=1)
    neighbors_df = create_df(
        spark, "user_id bigint, neighbor_id bigint", [*edges, (None, 1), (1, None)]
    )
    settings = {
        ROWS_PER_TASK_SETTING: limit,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 2,
    }
    with overriding(spark, settings):
        result_df = scoring.score_candidates(
            build_profiles(spark, SKEWED_VISITS), neighbors_df
        ).top(3)
        assert_rows(
            result_df, get_top_k_per_user(brute_force_scores(SKEWED_VISITS, edges), 3)
        )
    hot_user_ids = {
        row.user_id for pairs_df in captured_dfs for row in pairs_df.collect()
    }
    assert hot_user_ids == ({0, 1} if limit == 200 else set())


@pytest.mark.parametrize(
    "limit", [DEFAULT_ROWS_PER_TASK, 100], ids=["all fit", "one is hot"]
)
def test_merges_new_checkins_into_packed_profiles(spark, tmp_path, limit):
    new_visits = [(0, 1), (0, 999), (1, 1), (7, 7)]
    table = OutputFolder(spark, str(tmp_path)).table("profiles", key=["user_id"])
    with overriding(spark, {ROWS_PER_TASK_SETTING: limit}):
        table.write(
            updates.updated_packs(create_df(spark, VISITS_SCHEMA, SKEWED_VISITS))
        )
        merge_checkins(
            table, create_df(spark, VISITS_SCHEMA, [*new_visits, (2, None)]), 1
        )
    totals = Counter(user_id for user_id, _ in SKEWED_VISITS + new_visits)
    expected = [
        (*visit, count / totals[visit[0]])
        for visit, count in Counter(SKEWED_VISITS + new_visits).items()
    ]
    assert_rows(unpack_profiles(table.read()), expected)


def test_streaming_stores_small_profile_as_single_row(spark, five_users, tmp_path):
    stream_top_recommendations(spark, five_users, str(tmp_path), batches=1)
    assert OutputFolder(spark, str(tmp_path)).table("profiles").read().count() == 5


def test_refresh_stores_small_profile_as_single_row(spark, five_users, tmp_path):
    refresh_recommendations(spark, five_users, str(tmp_path))
    assert OutputFolder(spark, str(tmp_path)).table("profiles").read().count() == 5


def test_only_large_or_overlapping_clusters_use_pairwise_scoring(spark, given_to):
    visits = [*SKEWED_VISITS, (5, 1), (5, 7), (6, 7), (6, 8), (7, 8), (7, 9)]
    clusters = {10: [1, 2, 4, 4, 99], 11: [0, 3], 12: [5, 6], 13: [6, 7]}
    members = [
        (user_id, cluster_id)
        for cluster_id, user_ids in clusters.items()
        for user_id in user_ids
    ]
    user_pairs = [
        (u, v) for user_ids in clusters.values() for u in user_ids for v in user_ids
    ]
    captured_dfs = given_to(scoring, "member_tastes", at=1)
    memberships_df = create_df(spark, MEMBERS_SCHEMA, [*members, (1, None)])
    with overriding(spark, {ROWS_PER_TASK_SETTING: 500}):
        result_df = scoring.cluster_candidates(
            build_profiles(spark, visits), memberships_df
        ).top(3)
    assert_rows(
        result_df, get_top_k_per_user(brute_force_scores(visits, user_pairs), 3)
    )
    assert {row.cluster_id for df in captured_dfs for row in df.collect()} == {
        11,
        12,
        13,
    }
