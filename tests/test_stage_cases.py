"""Hand-computed test cases for the intermediate scoring stages and the graph reports."""

from __future__ import annotations

import math

import pytest

from haunts.plans import graph, places, profiles, recommendations, social
from tests.networks import NOON, make_checkins
from tests.support import assert_rows, write_network
from tests.test_worked_cases import HOUR, make_location_km_north

# Unsorted check-ins that produce the profiles below for users 1 to 4. User 5 has no profile.
PREFERENCE_CHECKINS = make_checkins(
    (3, 12),
    (1, 11),
    (1, 10),
    (1, 10),
    (1, 10),
    (2, 10),
    (3, 10),
    (4, 13),
    (5, None),
    (None, 10),
)
EXPECTED_PROFILES = {
    1: [(10, 0.75), (11, 0.25)],
    2: [(10, 1.0)],
    3: [(10, 0.5), (12, 0.5)],
    4: [(13, 1.0)],
}


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: job(spark, write_network(tmp_path, **tables))


def expand_with_profiles(*prefixes: tuple) -> list[tuple]:
    """Expand each prefix, which ends in a user ID, to one row per entry in that user's profile."""
    return [
        (*prefix, *entry)
        for prefix in prefixes
        for entry in EXPECTED_PROFILES[prefix[-1]]
    ]


def test_packed_profiles_are_sorted_by_id_and_empty_without_active_friends(run):
    friendships = [(1, 3), (2, 1), (1, 2), (1, 1), (4, 5), (1, 5)]
    assert_rows(
        run(
            profiles.pack_profiles,
            checkins=PREFERENCE_CHECKINS,
            friendships=friendships,
        ),
        [
            (
                1,
                EXPECTED_PROFILES[1],
                [(2, EXPECTED_PROFILES[2]), (3, EXPECTED_PROFILES[3])],
            ),
            (2, EXPECTED_PROFILES[2], [(1, EXPECTED_PROFILES[1])]),
            (3, EXPECTED_PROFILES[3], [(1, EXPECTED_PROFILES[1])]),
            (4, EXPECTED_PROFILES[4], []),
        ],
    )


def test_candidates_count_distinct_friends_and_skip_inactive_users(run):
    friendships = [(4, 1), (1, 4), (4, 2), (3, 4), (1, 2), (5, 1), (3, 3)]
    assert_rows(
        run(
            profiles.candidate_locations,
            checkins=PREFERENCE_CHECKINS,
            friendships=friendships,
        ),
        [
            (4, 10, 3),
            (4, 11, 1),
            (4, 12, 1),
            (1, 13, 1),
            (2, 11, 1),
            (2, 13, 1),
            (3, 13, 1),
        ],
    )


def test_candidates_match_locations_ranked_by_friend_recommender(spark, messy_town):
    candidates_df, ranked_df = (
        job(spark, messy_town).select("user_id", "location_id")
        for job in (
            profiles.candidate_locations,
            recommendations.recommend_from_friends,
        )
    )
    assert_rows(candidates_df, ranked_df.collect())


def test_similarity_sum_excludes_friends_without_new_locations_and_can_be_zero(run):
    # User 2 is the most similar to user 1 but adds no new locations. User 4 overlaps with no one.
    similarity_1_2 = 3 / math.sqrt(10)
    similarity_1_3 = 3 / math.sqrt(20)
    friendships = [(1, 2), (1, 3), (4, 3), (4, 5)]
    assert_rows(
        run(
            profiles.similarity_mass,
            checkins=PREFERENCE_CHECKINS,
            friendships=friendships,
        ),
        [
            (1, math.sqrt(10) / 4, 1, similarity_1_3),
            (2, 1.0, 1, similarity_1_2),
            (3, math.sqrt(0.5), 2, similarity_1_3),
            (4, 1.0, 1, 0.0),
        ],
    )


def test_peer_profiles_are_deduplicated_across_clusters_and_include_inactive_users(run):
    memberships = [
        (1, 100),
        (2, 100),
        (1, 200),
        (2, 200),
        (5, 200),
        (3, 300),
        (4, None),
    ]
    assert_rows(
        run(
            profiles.cluster_peer_profiles,
            checkins=PREFERENCE_CHECKINS,
            memberships=memberships,
        ),
        expand_with_profiles((1, 2), (2, 1), (5, 1), (5, 2)),
    )


def test_friend_profiles_include_self_loops_and_both_edge_directions(run):
    friendships = [(1, 2), (2, 1), (3, 3), (4, 5), (4, 5), (1, None)]
    forward = [(2, 1), (1, 2), (3, 3), (5, 4)]
    reverse = [(1, 2), (2, 1), (3, 3)]
    prefixes = [("forward", *pair) for pair in forward] + [
        ("reverse", *pair) for pair in reverse
    ]
    result_df = run(
        profiles.friend_profiles, checkins=PREFERENCE_CHECKINS, friendships=friendships
    )
    assert_rows(result_df, expand_with_profiles(*prefixes))


def test_member_profiles_deduplicate_memberships(run):
    memberships = [(1, 100), (1, 100), (1, 200), (2, 100), (5, 100), (None, 100)]
    assert_rows(
        run(
            profiles.cluster_member_profiles,
            checkins=PREFERENCE_CHECKINS,
            memberships=memberships,
        ),
        expand_with_profiles((100, 1), (200, 1), (100, 2)),
    )


def test_preview_keeps_duplicate_edges_and_sorts_null_timestamps_first(run):
    timestamps = [NOON + HOUR, NOON, None, NOON]
    result_df = run(
        graph.preview_graph,
        users=[(2, None, None), (1, None, None)],
        locations=[(9, None, None)],
        checkins=[(2, ts, None, None, 9) for ts in timestamps]
        + make_checkins((1, 8), (0, 9)),
        friendships=[(2, 1), (1, 2)],
    )
    visit_edge = ("location", 9, "user", 2)
    assert_rows(
        result_df,
        [
            ("vertex", 1, "location", 9, None, None, None),
            ("vertex", 2, "user", 1, None, None, None),
            ("vertex", 3, "user", 2, None, None, None),
            ("edge", 1, *visit_edge, None),
            ("edge", 2, *visit_edge, NOON),
            ("edge", 3, *visit_edge, NOON),
            ("edge", 4, *visit_edge, NOON + HOUR),
            ("edge", 5, "user", 1, "user", 2, None),
        ],
    )


def test_integrity_report_counts_each_row_under_first_failed_check(run):
    result_df = run(
        graph.graph_integrity_report,
        users=[(1, None, None), (2, None, None)],
        locations=[(9, None, None)],
        checkins=[(1, None, lat, None, 9) for lat in (1.0, 2.0)]
        + make_checkins((1, 9), (3, 8)),
        friendships=[(1, 2), (2, 1), (1, 1), (1, 1), (3, None), (3, 3)],
    )
    assert_rows(
        result_df,
        [
            ("checkins", 4, 0, 1, 3, 1, 0),
            ("friendships", 6, 1, 1, 4, 1, 2),
            ("memberships", 0, 0, 0, 0, 0, 0),
        ],
    )


def test_pagerank_on_star_graph(run):
    # With hub rank h and spoke rank s: h = 0.15 / 4 + 0.85 * 3 * s, and h + 3 * s = 1.
    hub_rank = (0.15 / 4 + 0.85) / 1.85
    result_df = run(
        social.friend_pagerank, friendships=[(0, 1), (2, 0), (0, 3), (3, 0), (4, 4)]
    )
    assert_rows(
        result_df,
        [(0, 3, hub_rank), *((spoke, 1, (1 - hub_rank) / 3) for spoke in (1, 2, 3))],
    )


BRIDGED_TRIANGLES = [(1, 2), (2, 3), (3, 1), (4, 5), (5, 6), (6, 4), (1, 4), (7, 8)]


def test_bridged_triangles_form_two_communities(run):
    # User 1 first adopts label 4 over the bridge edge, then the majority label of users 2 and 3.
    assert_rows(
        run(social.friend_communities, friendships=BRIDGED_TRIANGLES),
        [
            (1, 3, 3),
            (2, 3, 3),
            (3, 3, 3),
            (4, 6, 3),
            (5, 6, 3),
            (6, 6, 3),
            (7, 8, 2),
            (8, 8, 2),
        ],
    )


def test_bridge_edge_lowers_clustering_coefficient_of_endpoints(run):
    expected = [(user_id, 3, 1, 1 / 3) for user_id in (1, 4)] + [
        (user_id, 1, 0, None) for user_id in (7, 8)
    ]
    expected += [(user_id, 2, 1, 1.0) for user_id in (2, 3, 5, 6)]
    assert_rows(run(social.friend_triangles, friendships=BRIDGED_TRIANGLES), expected)


def test_authority_scores_on_path_graph_are_fibonacci_ratios(run):
    # Location scores start at 2 : 1, then user scores at 3 : 2. Each iteration advances two terms.
    assert_rows(
        run(
            places.place_authority,
            checkins=make_checkins((1, 10), (1, 11), (1, 11), (2, 10)),
        ),
        [
            ("location", 10, 10946 / 17711),
            ("location", 11, 6765 / 17711),
            ("user", 1, 17711 / 28657),
            ("user", 2, 10946 / 28657),
        ],
        tolerance=1e-12,
    )


def test_duplicate_places_are_matched_pairwise_not_transitively(run):
    result_df = run(
        places.duplicate_places,
        locations=[
            make_location_km_north(1, 1),
            make_location_km_north(2, 1),
            make_location_km_north(3, 1.024),
            make_location_km_north(4, 1.048),
            (5, None, 11.0),
        ],
        checkins=make_checkins((7, 1), (7, 1), (7, 3), (None, 1), (None, 2)),
    )
    assert_rows(
        result_df, [(1, 2, 0.0, 0), (1, 3, 24.0, 1), (2, 3, 24.0, 0), (3, 4, 24.0, 0)]
    )


def test_similar_place_score_is_weighted_by_preference_for_visited_place(run):
    # Location 10 has three visitors, including the only visitor of 11 and the only visitor of 12.
    similarity = 1 / math.sqrt(3)
    assert_rows(
        run(
            recommendations.recommend_from_similar_places, checkins=PREFERENCE_CHECKINS
        ),
        [
            (1, 12, 0.75 * similarity, 1),
            (2, 11, similarity, 1),
            (2, 12, similarity, 2),
            (3, 11, 0.5 * similarity, 1),
        ],
    )
