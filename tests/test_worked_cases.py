"""Small hand-computed test cases covering each job's boundary conditions."""

from __future__ import annotations

import math
from datetime import datetime, timedelta

import pytest

from haunts.plans import estimates, evaluation, graph, places, profiles, recommendations
from haunts.sources.tables import OutputFolder
from tests import networks
from tests.networks import NOON, make_checkins
from tests.support import assert_rows, write_network

KM_PER_DEGREE = 6371 * math.pi / 180
HOUR = timedelta(hours=1)
TICK = timedelta(microseconds=1)
CUTOFF = datetime(2024, 4, 1)
# User 1 has three friends: two equally similar ones who visited location 11, and one with no overlap.
SMALL_NETWORK = {
    "checkins": make_checkins(
        (1, 10), (2, 10), (2, 11), (3, 10), (3, 11), (4, 11), (4, 12)
    ),
    "friendships": [(1, 3), (2, 1), (1, 4)],
}


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: job(spark, write_network(tmp_path, **tables))


@pytest.fixture
def output(spark, tmp_path):
    return OutputFolder(spark, str(tmp_path / "output"))


def make_checkin(
    user_id: int, location_id: int, ts: datetime | None, km_north: float = 0.0
) -> tuple:
    return user_id, ts, km_north / KM_PER_DEGREE, 11.0, location_id


def make_location_km_north(location_id: int, km: float) -> tuple:
    return location_id, km / KM_PER_DEGREE, 11.0


def test_coverage_reports_each_status(run):
    result_df = run(
        evaluation.recommendation_coverage,
        users=[(user_id, None, None) for user_id in range(1, 7)],
        checkins=make_checkins(
            (2, 10), (3, 10), (4, 10), (4, 11), (5, 12), (6, 10), (7, 12)
        ),
        friendships=[(1, 3), (2, 2), (4, 6), (5, 6), (5, 7)],
    )
    assert_rows(
        result_df,
        [
            (1, 0, 1, 0, "no_checkins"),
            (2, 1, 0, 0, "no_friends"),
            (3, 1, 1, 0, "inactive_friends"),
            (4, 2, 1, 0, "nothing_new"),
            (5, 1, 2, 1, "no_overlap"),
            (6, 1, 2, 2, "served"),
        ],
    )


def test_backtest_counts_first_visits_at_or_after_cutoff(run):
    train_checkins = [
        make_checkin(user_id, location_id, CUTOFF - TICK)
        for user_id, location_id in [(1, 10), (2, 10), (2, 11)]
    ]
    holdout_checkins = [
        make_checkin(user_id, location_id, CUTOFF)
        for user_id, location_id in [(1, 10), (1, 11), (1, 12), (2, 13), (3, 11)]
    ]
    result_df = run(
        evaluation.evaluate_recommenders,
        checkins=train_checkins + holdout_checkins,
        friendships=[(1, 2), (2, 3)],
    )
    assert_rows(result_df, [("friends", 2, 1, 0.25, 0.5), ("clusters", 2, 0, 0.0, 0.0)])


def test_agreement_between_friend_and_cluster_recommenders(run):
    assert_rows(
        run(evaluation.compare_recommenders, **networks.five_users()),
        [
            (1, 1, 2, 1, 1, True),
            (2, 2, 1, 1, 1, False),
            (3, 1, 1, 1, 1, True),
            (4, 2, 2, 1, 1, False),
            (5, 1, 2, 0, 0, False),
        ],
    )


def test_place_exposure_relative_to_popularity(run):
    expected = [(10, 3, 1, 1, 7 / 9), (11, 3, 1, 1, 7 / 9), (12, 1, 1, 0, 7 / 3)]
    assert_rows(run(evaluation.place_exposure, **SMALL_NETWORK), expected)


def test_tied_friends_split_influence_and_explanation_uses_lowest_id(run):
    assert_rows(
        run(evaluation.friend_influence, **SMALL_NETWORK),
        [(2, 1, 0.5, 0), (3, 1, 0.5, 0)],
    )
    assert_rows(
        run(recommendations.explain_recommendations, **SMALL_NETWORK),
        [(1, 11, 0.5, 1, 3, 2, 0.5)],
    )


def test_cohesion_of_active_mostly_inactive_and_empty_clusters(run):
    memberships = [
        (1, 100),
        (1, 100),
        (2, 100),
        (4, 100),
        (9, 100),
        (4, 200),
        (9, 200),
        (1, 999),
    ]
    result_df = run(
        evaluation.cluster_cohesion,
        **SMALL_NETWORK,
        memberships=memberships,
        clusters=zip([100, 200, 300]),
    )
    mean_similarity = (math.sqrt(0.5) + 0 + 0.5) / 3
    assert_rows(
        result_df,
        [
            (100, 4, 3, 2, mean_similarity, 10),
            (200, 2, 1, 0, None, 11),
            (300, 0, 0, 0, None, None),
        ],
    )


def test_peers_without_overlap_are_kept_with_zero_similarity(run):
    result_df = run(
        profiles.neighbor_similarity,
        **SMALL_NETWORK,
        memberships=[(1, 7), (2, 7), (4, 7), (9, 7)],
    )
    pairs = [(1, 2, math.sqrt(0.5)), (1, 4, 0.0), (2, 4, 0.5)]
    symmetric_pairs = [
        (*user_ids, similarity)
        for a, b, similarity in pairs
        for user_ids in ((a, b), (b, a))
    ]
    expected = [("clusters", *pair, pair[:2] != (2, 1)) for pair in symmetric_pairs]
    assert_rows(result_df.filter("flow = 'clusters'"), expected)


def test_friend_led_visit_requires_strictly_earlier_checkin(run):
    before, after = NOON - TICK, NOON + HOUR
    visit_times = [
        (1, NOON),
        (1, after),
        (2, before),
        (3, NOON - HOUR),
        (3, before),
        (3, after),
        (4, NOON),
    ]
    checkins = [make_checkin(user_id, 10, ts) for user_id, ts in visit_times]
    result_df = run(
        evaluation.friend_led_visits,
        checkins=checkins,
        friendships=SMALL_NETWORK["friendships"],
    )
    assert_rows(
        result_df.filter("user_id IN (1, 4)"),
        [(1, 10, NOON, 2, 2, before), (4, 10, NOON, 0, None, None)],
    )


def test_nearby_recommendations_filter_by_distance_before_ranking(run):
    user_checkins = [
        make_checkin(1, 10, NOON - HOUR, 500),
        make_checkin(1, 10, NOON),
        make_checkin(1, 10, NOON, 100),
    ]
    user_checkins.append((1, NOON + HOUR, 0.0, 0.0, 10))
    result_df = run(
        recommendations.recommend_nearby,
        checkins=user_checkins
        + [make_checkin(2, location_id, None) for location_id in (10, 11, 12, 12, 13)],
        friendships=[(1, 2)],
        locations=[
            make_location_km_north(11, 24.999),
            make_location_km_north(12, 25.001),
            (13, None, 11.0),
        ],
    )
    assert_rows(result_df, [(1, 11, 0.2, 1, 24.999)])


def test_time_decay_has_ninety_day_half_life(run):
    visit_ages = [
        (1, 10, 0),
        (1, 13, 9000),
        (2, 10, 0),
        (2, 11, 90),
        (2, 12, 180),
        (2, 13, 180),
    ]
    checkins = [
        make_checkin(user_id, location_id, NOON - timedelta(days))
        for user_id, location_id, days in visit_ages
    ]
    checkins.append(make_checkin(2, 14, None))
    result_df = run(
        recommendations.recommend_time_decayed, checkins=checkins, friendships=[(1, 2)]
    )
    assert_rows(result_df, [(1, 11, 0.25, 1), (1, 12, 0.125, 2)])


def test_cold_start_uses_active_friends_or_falls_back_to_all_users(run):
    result_df = run(
        recommendations.recommend_cold_start,
        checkins=SMALL_NETWORK["checkins"],
        users=[(user_id, None, None) for user_id in (1, 8, 9)],
        friendships=[(8, 1), (8, 2), (8, 9)],
    )
    friend_based_rows = [(8, 10, 0.75, 1, "friends"), (8, 11, 0.25, 2, "friends")]
    fallback_rows = [(9, 10, 0.5, 1), (9, 11, 0.375, 2), (9, 12, 0.125, 3)]
    assert_rows(
        result_df, friend_based_rows + [(*row, "everyone") for row in fallback_rows]
    )


def test_audience_size_is_computed_before_truncation(run):
    audience_ids = range(1, 102)
    result_df = run(
        recommendations.place_audience,
        checkins=make_checkins(
            (0, 10), (0, 11), (500, 12), *((user_id, 10) for user_id in audience_ids)
        ),
        friendships=[(0, user_id) for user_id in (*audience_ids, 500)],
    )
    assert_rows(
        result_df, [(11, user_id, 0.5, user_id, 101) for user_id in audience_ids[:100]]
    )


def test_impossible_travel_must_exceed_distance_and_speed_thresholds(run):
    trips = {
        1: (1000.1, HOUR),
        2: (999.9, HOUR),
        3: (99.9, 0 * HOUR),
        4: (100.1, 0 * HOUR),
    }
    checkins = [make_checkin(user_id, 10, NOON) for user_id in trips]
    checkins += [
        make_checkin(user_id, 11, NOON + elapsed, km)
        for user_id, (km, elapsed) in trips.items()
    ]
    assert_rows(
        run(places.impossible_travel, checkins=2 * checkins),
        [(1, NOON, 10, NOON + HOUR, 11, 1000.1), (4, NOON, 10, NOON, 11, 100.1)],
    )


def test_transition_window_is_three_hours_inclusive(run):
    next_visits = {
        1: (11, 3 * HOUR),
        2: (11, 3 * HOUR + TICK),
        3: (12, 0 * HOUR),
        4: (12, HOUR),
        5: (10, HOUR),
    }
    checkins = [make_checkin(user_id, 10, NOON) for user_id in next_visits]
    checkins += [
        make_checkin(user_id, location_id, NOON + elapsed)
        for user_id, (location_id, elapsed) in next_visits.items()
    ]
    result_df = run(places.next_place_transitions, checkins=2 * checkins)
    assert_rows(result_df, [(10, 12, 2, 2 / 3, 1), (10, 11, 1, 1 / 3, 2)])


def test_canonical_places_merge_nearby_locations_transitively(run):
    locations = [
        make_location_km_north(3, 0),
        make_location_km_north(1, 0.0249),
        make_location_km_north(2, 0.0498),
        make_location_km_north(4, 0.0749),
        (5, None, None),
    ]
    assert_rows(
        run(places.canonical_places, locations=locations),
        [(1, 1), (2, 1), (3, 1), (4, 4), (5, 5)],
    )


def test_stored_hll_sketches_merge_across_selected_months(spark, tmp_path, output):
    visitors_by_month = {1: (1, 2), 2: (5, 6, 7), 3: (2, 3)}
    checkins = [
        make_checkin(user_id, 10, datetime(2024, month, 1))
        for month in visitors_by_month
        for user_id in visitors_by_month[month]
    ]
    estimates.approx_place_visitors(
        spark, write_network(tmp_path, checkins=checkins), output.path
    )
    sketches_df = output.table("visitor_sketches").read().filter("month(month) != 2")
    assert_rows(
        sketches_df.selectExpr(
            "sum(visits)", "hll_sketch_estimate(hll_union_agg(sketch))"
        ),
        [(4, 3)],
    )


def test_attach_clusters_stores_each_cluster_once(spark, tmp_path, output):
    memberships = [(1, 7), (1, 7), (2, 8), (1, None)]
    input_dir = write_network(
        tmp_path,
        users=[(1, None, None)],
        locations=[make_location_km_north(7, 1)],
        memberships=memberships,
    )
    for _ in range(2):
        graph.attach_clusters(spark, input_dir, output.path)
    vertices_df = output.table("vertices").read().select("kind", "id")
    assert_rows(vertices_df, [("user", 1), ("location", 7), ("cluster", 7)])


def test_exported_vertex_state_is_readable_after_rerun(
    spark, five_users, output, caplog
):
    caplog.set_level("INFO", "haunts")
    for _ in range(2):
        exported_df = graph.export_vertex_state(spark, five_users, output.path)
    export_dir = output.table("vertex_state").current_folder()
    assert caplog.messages[-1].endswith(export_dir)
    assert_rows(
        spark.read.json(export_dir),
        exported_df.select("id", "kind", "state_json").collect(),
    )


def test_triplets_are_empty_without_edges_and_reject_unknown_kinds(spark, five_users):
    assert graph.triplets(
        spark, five_users, src_kind="cluster", dst_kind="user"
    ).isEmpty()
    with pytest.raises(ValueError, match="unknown kind 'venue'"):
        graph.triplets(spark, five_users, dst_kind="venue")
