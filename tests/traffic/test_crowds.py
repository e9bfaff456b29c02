"""Members of large clusters get a full profile comparison only when it can affect the result."""

from __future__ import annotations

import itertools

from haunts.operators import crowds, offers
from haunts.operators.scoring import cluster_candidates
from haunts.session import ROWS_PER_TASK_SETTING, overriding
from tests.support import assert_rows, create_df
from tests.test_crowds import HUB_ID, MEMBERS_SCHEMA, get_top_k_per_user
from tests.test_scoring import brute_force_scores, build_profiles


def test_only_peers_that_may_add_no_new_locations_are_compared_again(spark, given_to):
    # Every user except user 0 has a location that no one else visited.
    user_ids = range(40)
    visits = [
        (user_id, location_id)
        for user_id in user_ids
        for location_id in (HUB_ID, 100 + user_id // 2)
    ]
    visits += [(user_id, 200 + user_id) for user_id in user_ids[1:]]
    compared_pair_dfs = given_to(crowds, "neighbor_similarity", at=1)
    members_df = create_df(
        spark, MEMBERS_SCHEMA, [(user_id, 0) for user_id in user_ids]
    )
    with overriding(spark, {ROWS_PER_TASK_SETTING: 700}):
        result_df = cluster_candidates(
            build_profiles(spark, visits), members_df
        ).scores()
    assert_rows(
        result_df,
        list(brute_force_scores(visits, list(itertools.permutations(user_ids, 2)))),
    )
    assert_rows(compared_pair_dfs[0], [(0, 1), (1, 0)])


def test_scoring_users_in_batches_matches_brute_force_top_k(
    spark, monkeypatch, given_to
):
    monkeypatch.setattr(offers, "TASKS_PER_WAVE", 1)
    user_ids = range(40)
    visits = [
        (user_id, location_id)
        for user_id in user_ids
        for location_id in (HUB_ID, 100 + user_id // 2, 200 + user_id % 3)
    ]
    batch_dfs = given_to(offers, "total_supplies", at=1)
    members_df = create_df(
        spark, MEMBERS_SCHEMA, [(user_id, 0) for user_id in user_ids]
    )
    with overriding(spark, {ROWS_PER_TASK_SETTING: 700}):
        result_df = cluster_candidates(build_profiles(spark, visits), members_df).top(3)
    expected_scores = brute_force_scores(
        visits, list(itertools.permutations(user_ids, 2))
    )
    assert_rows(result_df, get_top_k_per_user(expected_scores, 3))
    assert max(batch_df.count() for batch_df in batch_dfs) < len(user_ids)
