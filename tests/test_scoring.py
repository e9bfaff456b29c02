"""Hand-computed and property-based tests for the scoring formula."""

from __future__ import annotations

import itertools
import math
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from haunts.operators.neighbors import get_friend_neighbors
from haunts.operators.profiles import preference_profiles
from haunts.operators.scoring import (
    cluster_candidates,
    friend_candidates,
    score_candidates,
)
from haunts.operators.similarity import neighbor_similarity
from haunts.plans.recommendations import recommend_from_clusters, recommend_from_friends
from haunts.sources.network import Network
from tests.support import (
    assert_rows,
    count_jobs,
    create_df,
    get_physical_plan,
    get_sample_dir,
)

LINKS_SCHEMA = "user_id bigint, friend_id bigint"
# User 4 has cosine similarity 1/sqrt(10) with user 1 and 1/2 with their other neighbor.
USER_FOUR_SIMILARITY_SUM = 1 / math.sqrt(10) + 1 / 2
SCORE_VIA_CLOSER_NEIGHBOR = 1 / 2 * 1 / 2 / USER_FOUR_SIMILARITY_SUM
SCORE_VIA_USER_ONE = 1 / math.sqrt(10) * 2 / 3 / USER_FOUR_SIMILARITY_SUM


def build_profiles(spark, visits):
    return preference_profiles(
        create_df(spark, "user_id bigint, location_id bigint", visits)
    )


def test_friend_recommendations_match_hand_computed_scores(spark, five_users):
    assert_rows(
        recommend_from_friends(spark, five_users),
        [
            (1, 12, 0.5, 1),
            (2, 11, 0.25, 1),
            (2, 14, 0.25, 2),
            (3, 12, 0.5, 1),
            (4, 13, SCORE_VIA_CLOSER_NEIGHBOR, 1),
            (4, 10, SCORE_VIA_USER_ONE, 2),
            (5, 13, 0.5, 1),
        ],
    )


def test_cluster_recommendations_match_hand_computed_scores(spark, five_users):
    assert_rows(
        recommend_from_clusters(spark, five_users),
        [
            (1, 12, 0.5, 1),
            (1, 14, 0.0, 2),
            (2, 14, 0.5, 1),
            (3, 12, 0.5, 1),
            (4, 14, SCORE_VIA_CLOSER_NEIGHBOR, 1),
            (4, 10, SCORE_VIA_USER_ONE, 2),
            (5, 11, 0.5, 1),
            (5, 10, 0.0, 2),
        ],
    )


@pytest.mark.parametrize(
    ("visits", "expected"),
    [
        pytest.param(
            [(1, 10), (1, 11), (2, 10), (3, 10), (3, 12)],
            [(1, 12, 0.5), (2, 11, 0.5), (3, 11, 0.5)],
            id="a friend with nothing new is not in the divisor",
        ),
        pytest.param(
            [(1, 10), (2, 11)],
            [(1, 11, None), (2, 10, None)],
            id="no similar friend gives null scores",
        ),
        pytest.param(
            [(1, 10), (1, 11), (2, 10), (2, 12)],
            [(1, 12, 0.5), (2, 11, 0.5)],
            id="a friend without check-ins neither gives nor gets",
        ),
    ],
)
def test_friend_contribution_edge_cases(spark, visits, expected):
    friendships_df = create_df(spark, LINKS_SCHEMA, [(1, 2), (1, 3), (3, 1), (2, 2)])
    assert_rows(
        friend_candidates(build_profiles(spark, visits), friendships_df).scores(),
        expected,
    )


def brute_force_scores(visits, neighbors):
    visit_counts = defaultdict(Counter)
    for user, place in visits:
        visit_counts[user][place] += 1

    def cosine(a, b):
        dot = sum(a[place] * b[place] for place in a)
        return dot / math.hypot(*a.values()) / math.hypot(*b.values())

    for user, user_counts in list(visit_counts.items()):
        contributors = [
            visit_counts[v]
            for u, v in set(neighbors)
            if u == user and set(visit_counts[v]) - set(user_counts)
        ]
        similarity_sum = sum(cosine(user_counts, counts) for counts in contributors)
        for place in set().union(*contributors) - set(user_counts):
            weighted_sum = sum(
                cosine(user_counts, counts) * counts[place] / counts.total()
                for counts in contributors
            )
            yield user, place, weighted_sum / similarity_sum if similarity_sum else None


def pairs(max_first: int, max_second: int, min_size: int):
    pair = st.tuples(st.integers(0, max_first), st.integers(0, max_second))
    return st.lists(pair, min_size=min_size, max_size=30)


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(visits=pairs(8, 6, 15), neighbors=pairs(9, 9, 5), memberships=pairs(9, 3, 5))
def test_scores_match_brute_force_with_directed_neighbors_and_overlapping_clusters(
    spark, visits, neighbors, memberships
):
    peers = [
        (u, v)
        for u, u_cluster in memberships
        for v, v_cluster in memberships
        if u_cluster == v_cluster
    ]
    candidates = score_candidates(
        build_profiles(spark, visits),
        create_df(spark, "user_id bigint, neighbor_id bigint", neighbors),
        create_df(spark, "user_id bigint, cluster_id bigint", memberships),
    )
    assert_rows(
        candidates.scores(), list(brute_force_scores(visits, neighbors + peers))
    )


@settings(max_examples=3, deadline=None, derandomize=True, database=None)
@given(visits=pairs(8, 6, 15), members=st.sets(st.integers(0, 9), min_size=3))
def test_scoring_invariants(spark, visits, members):
    edges = list(itertools.combinations(members, 2))
    profiles_df = build_profiles(spark, visits)
    friendships_df = create_df(spark, LINKS_SCHEMA, edges)
    assert profiles_df.toPandas().groupby(
        "user_id"
    ).pref.sum().to_numpy() == pytest.approx(1)
    similarity_rows = neighbor_similarity(
        profiles_df, get_friend_neighbors(friendships_df)
    ).collect()
    similarity_by_pair = {row[:2]: row.similarity for row in similarity_rows}
    assert all(
        0 <= value == similarity_by_pair[b, a] <= 1
        for (a, b), value in similarity_by_pair.items()
    )

    ranked_rows = friend_candidates(profiles_df, friendships_df).ranked().collect()
    assert {row[:2] for row in ranked_rows}.isdisjoint(visits)
    for user in members:
        assert (
            sum(row.score or 0 for row in ranked_rows if row.user_id == user)
            <= 1 + 1e-12
        )

    redundant_edges_df = create_df(
        spark, LINKS_SCHEMA, 2 * [(b, a) for a, b in edges] + [(a, a) for a in members]
    )
    assert_rows(
        friend_candidates(
            build_profiles(spark, 2 * visits), redundant_edges_df
        ).ranked(),
        ranked_rows,
    )
    memberships_df = create_df(
        spark, "user_id bigint, cluster_id bigint", [(user, 1) for user in members]
    )
    assert_rows(cluster_candidates(profiles_df, memberships_df).ranked(), ranked_rows)


def test_cluster_top_k_matches_prefix_of_full_ranking(spark, messy_town):
    network = Network(spark, messy_town)
    sparse_profiles_df = preference_profiles(
        network.checkins.where("hour(ts) < 3 AND location_id != 7")
    )
    candidates = cluster_candidates(sparse_profiles_df, network.memberships)
    expected = candidates.ranked().where("rank <= 4").collect()
    assert {0.0, None} <= {row.score for row in expected}
    assert_rows(candidates.top(4), expected)


def test_scoring_requires_neighbors_or_memberships(spark, five_users):
    with pytest.raises(ValueError, match="neighbour table"):
        score_candidates(Network(spark, five_users).checkins)


def test_scores_are_aggregated_and_ranked_in_jvm_without_shuffle(spark, five_users):
    network = Network(spark, five_users)
    candidates = cluster_candidates(
        preference_profiles(network.checkins), network.memberships
    )
    plan = get_physical_plan(candidates.ranked())
    plan_after_explode, _ = plan.split("Generate posexplode")
    assert "Window" in plan_after_explode and "Exchange" not in plan_after_explode
    for forbidden_node in ("Cartesian", "NestedLoop", "Python", "SinglePartition"):
        assert forbidden_node not in plan


def test_size_metrics_are_observed_on_write_without_extra_spark_jobs(spark):
    assert (
        count_jobs(
            spark, lambda: recommend_from_friends(spark, get_sample_dir("sf0.01"))
        )
        <= 18
    )
