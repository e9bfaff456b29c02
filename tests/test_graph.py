"""Tests for the graph operators with parameters other than the job defaults."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from haunts.operators.graph import aggregate_neighbors, build_graph
from haunts.plans import graph as jobs
from haunts.sources.network import Network
from tests.support import assert_rows, create_df, get_physical_plan


@pytest.fixture
def network(spark, five_users):
    return Network(spark, five_users)


@pytest.fixture
def graph(network):
    return build_graph(network.checkins, network.friendships)


def test_derived_vertices_have_expected_degrees(graph):
    user_degrees = zip(range(1, 6), [1, 2, 1, 0, 0], [3, 2, 2, 4, 4])
    place_degrees = zip(range(10, 15), [2, 2, 3, 2, 2], [0] * 5)
    assert_rows(
        graph.degrees().select("id", "out_degree", "in_degree"),
        [*user_degrees, *place_degrees],
    )


def test_attach_clusters_twice_does_not_duplicate_vertices(graph, network):
    extended_graph = graph.attach_clusters(network.memberships).attach_clusters(
        network.memberships
    )
    assert_rows(
        extended_graph.filter_vertices("cluster").select("id"), [(100,), (200,)]
    )


def test_map_vertices_leaves_other_kinds_unchanged(graph):
    mapped_df = graph.map_vertices("user", {"lat": F.lit(1.0)}).vertices
    assert_rows(
        mapped_df.select("kind", "lat").distinct(), [("user", 1.0), ("location", 48.0)]
    )


def test_join_vertices_overwrites_existing_values_even_with_null(spark, graph):
    rows = [("location", 10, None), ("location", 11, 5.0), ("user", 12, 6.0)]
    joined_graph = graph.join_vertices(
        create_df(spark, "kind string, id bigint, lat double", rows)
    )
    places_df = joined_graph.vertices.filter("id BETWEEN 10 AND 12").select("id", "lat")
    assert_rows(places_df, [(10, None), (11, 5.0), (12, 48.0)])


def test_aggregate_neighbors_sums_source_attributes_by_destination(graph):
    sums_df = aggregate_neighbors(
        graph.triplets(),
        "dst",
        [F.sum("src_lat")],
        where="src_kind = 'location' AND dst_id < 3",
    )
    assert_rows(sums_df, [("user", 1, 144.0), ("user", 2, 96.0)])


def test_aggregate_neighbors_rejects_unknown_endpoint(graph):
    with pytest.raises(ValueError, match="receiving end"):
        aggregate_neighbors(graph.edges, "middle", [F.count("*")])


@pytest.mark.parametrize(
    ("dst_kind", "ids"), [("user", [(4,), (5,)]), ("cluster", [(200,)])]
)
def test_triplets_support_non_default_vertex_kinds(spark, five_users, dst_kind, ids):
    triplets_df = jobs.triplets(spark, five_users, src_kind="user", dst_kind=dst_kind)
    assert_rows(triplets_df.filter("src_username = 'user2'").select("dst_id"), ids)


def test_edge_filter_is_pushed_down_to_scans(spark, five_users):
    plan = get_physical_plan(jobs.filter_edges(spark, five_users))
    assert "EqualTo(user_id,1)" in plan
    assert "location_id" not in plan
