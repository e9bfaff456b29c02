"""Check each job with an exact result against its DuckDB reference query."""

from __future__ import annotations

import pytest

from haunts.plans import (
    evaluation,
    evaluation_sql,
    graph,
    graph_sql,
    logs,
    logs_sql,
    maintenance,
    maintenance_sql,
    places,
    places_sql,
    profiles,
    profiles_sql,
    recommendations,
    recommendations_sql,
    social,
    social_sql,
)
from haunts.streaming import activity, activity_sql, ingest, ingest_sql
from haunts.streaming import recommendations as live
from haunts.streaming import recommendations_sql as live_sql
from tests.support import assert_matches_sql, get_sample_dir

REFERENCE_SQL_BY_JOB = {
    recommendations.recommend_from_friends: recommendations_sql.FRIEND_RECOMMENDATIONS,
    recommendations.recommend_from_clusters: recommendations_sql.CLUSTER_RECOMMENDATIONS,
    recommendations.recommend_top_from_clusters: recommendations_sql.TOP_CLUSTER_RECOMMENDATIONS,
    recommendations.recommend_from_everyone: recommendations_sql.RECOMMENDATIONS_FROM_EVERYONE,
    recommendations.run_both_recommenders: recommendations_sql.DECLARED_RECOMMENDATIONS,
    recommendations.recommend_from_all_neighbors: recommendations_sql.ALL_NEIGHBOR_RECOMMENDATIONS,
    recommendations.publish_top_recommendations: recommendations_sql.SERVING_LISTS,
    recommendations.explain_recommendations: recommendations_sql.EXPLAINED_RECOMMENDATIONS,
    recommendations.place_audience: recommendations_sql.PLACE_AUDIENCES,
    recommendations.recommend_cold_start: recommendations_sql.COLD_START_RECOMMENDATIONS,
    recommendations.recommend_nearby: recommendations_sql.NEARBY_RECOMMENDATIONS,
    recommendations.recommend_time_decayed: recommendations_sql.TIME_DECAYED_RECOMMENDATIONS,
    recommendations.recommend_from_similar_places: (
        recommendations_sql.SIMILAR_PLACE_RECOMMENDATIONS
    ),
    logs.quarantine_log_lines: logs_sql.REJECTED_LINES,
    graph.unify_vertices: graph_sql.VERTICES,
    graph.derive_vertices: graph_sql.DERIVED_VERTICES,
    graph.build_graph: graph_sql.VISIT_GRAPH_EDGES,
    graph.attach_clusters: graph_sql.EDGES_WITH_MEMBERSHIPS,
    graph.filter_vertices: graph_sql.PLACE_VERTICES,
    graph.filter_edges: graph_sql.EDGES_FROM_FIRST_USER,
    graph.map_vertices: graph_sql.VERTICES_WITH_EMPTY_VISITS,
    graph.join_vertices: graph_sql.VERTICES_WITH_VISITS,
    graph.triplets: graph_sql.VISIT_TRIPLETS,
    graph.out_degree: graph_sql.OUT_DEGREES,
    graph.aggregate_neighbors: graph_sql.EDGE_SUMMARIES,
    graph.preview_graph: graph_sql.GRAPH_PREVIEW,
    graph.export_vertex_state: graph_sql.VERTEX_STATES,
    graph.graph_integrity_report: graph_sql.INTEGRITY_REPORT,
    profiles.build_preference_profiles: profiles_sql.PREFERENCE_PROFILES,
    profiles.friend_neighbors: profiles_sql.FRIEND_NEIGHBORS,
    profiles.friend_profiles: profiles_sql.FRIEND_PROFILES,
    profiles.cluster_member_profiles: profiles_sql.MEMBER_PROFILES,
    profiles.cluster_peer_profiles: profiles_sql.PEER_PROFILES,
    profiles.pack_profiles: profiles_sql.PACKED_PROFILES,
    profiles.candidate_locations: profiles_sql.CANDIDATE_LOCATIONS,
    profiles.neighbor_similarity: profiles_sql.NEIGHBOR_SIMILARITIES,
    profiles.similarity_mass: profiles_sql.SIMILARITY_MASSES,
    evaluation.evaluate_recommenders: evaluation_sql.BACKTEST,
    evaluation.compare_recommenders: evaluation_sql.FLOW_AGREEMENT,
    evaluation.recommendation_coverage: evaluation_sql.COVERAGE,
    evaluation.place_exposure: evaluation_sql.PLACE_EXPOSURES,
    evaluation.friend_influence: evaluation_sql.FRIEND_INFLUENCES,
    evaluation.cluster_cohesion: evaluation_sql.CLUSTER_COHESIONS,
    evaluation.friend_led_visits: evaluation_sql.FRIEND_LED_VISITS,
    places.similar_places: places_sql.SIMILAR_PLACES,
    places.next_place_transitions: places_sql.NEXT_PLACES,
    places.impossible_travel: places_sql.IMPOSSIBLE_MOVES,
    places.duplicate_places: places_sql.DUPLICATE_PLACES,
    places.canonical_places: places_sql.CANONICAL_PLACES,
    places.place_authority: places_sql.AUTHORITY_WEIGHTS,
    places.place_hotspots: places_sql.HOTSPOTS,
    places.mine_place_rules: places_sql.PLACE_RULES,
    places.publish_visit_map: places_sql.VISIT_MAP,
    places.repair_checkin_places: places_sql.CHECKIN_REPAIRS,
    social.suggest_friends: social_sql.FRIEND_SUGGESTIONS,
    social.friend_components: social_sql.FRIEND_COMPONENTS,
    social.friend_communities: social_sql.FRIEND_COMMUNITIES,
    social.friend_pagerank: social_sql.FRIEND_PAGERANKS,
    social.friend_hops: social_sql.FRIEND_HOPS,
    social.friend_triangles: social_sql.FRIEND_TRIANGLES,
    maintenance.merge_feed_into_profiles: maintenance_sql.MERGED_PROFILES,
    maintenance.merge_friendship_changes: maintenance_sql.MERGED_FRIENDSHIPS,
    maintenance.upsert_locations: maintenance_sql.UPSERTED_LOCATIONS,
    maintenance.refresh_recommendations: maintenance_sql.LIST_CHANGES,
    ingest.stream_ingest_checkins: ingest_sql.INGESTED_CHECKINS,
    ingest.stream_preference_profiles: ingest_sql.FEED_PROFILES,
    live.stream_top_recommendations: live_sql.LIVE_RECOMMENDATIONS,
    live.stream_new_candidates: live_sql.NEW_PLACE_ALERTS,
    live.stream_recommendation_hits: live_sql.HITS_BY_RANK,
    activity.stream_trending_places: activity_sql.TRENDING_PLACES,
    activity.stream_outings: activity_sql.OUTINGS,
    activity.stream_friend_meetups: activity_sql.FRIEND_MEETUPS,
}


def job_name(job) -> str:
    return job.__name__


@pytest.mark.usefixtures("tiny_tasks")
@pytest.mark.parametrize("job", REFERENCE_SQL_BY_JOB, ids=job_name)
def test_matches_reference_sql_on_dirty_and_skewed_data(spark, messy_town, job):
    assert_matches_sql(job(spark, messy_town), messy_town, REFERENCE_SQL_BY_JOB[job])


@pytest.mark.parametrize(
    "job",
    [
        recommendations.recommend_from_friends,
        recommendations.recommend_from_clusters,
        recommendations.recommend_from_everyone,
        evaluation.friend_led_visits,
        places.similar_places,
        places.place_hotspots,
        places.publish_visit_map,
        places.repair_checkin_places,
        social.suggest_friends,
        social.friend_communities,
        logs.quarantine_log_lines,
        activity.stream_friend_meetups,
    ],
    ids=job_name,
)
def test_matches_reference_sql_on_sample_data(spark, job):
    sample_dir = get_sample_dir("sf0.01")
    assert_matches_sql(job(spark, sample_dir), sample_dir, REFERENCE_SQL_BY_JOB[job])
