"""Test optimized operators against brute-force reference results."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import numpy as np
import pytest
from haunts.operators import nearest
from haunts.operators.components import connected_components
from haunts.operators.neighbors import (
    symmetrize_pairs,
    get_cluster_pairs,
    count_cluster_pairs,
)
from haunts.operators.paths import compute_hop_distances
from haunts.operators.profiles import preference_profiles
from haunts.plans import places, places_sql
from haunts.plans.common_sql import PROFILES, rank, similarities_sql
from haunts.session import overriding
from haunts.sources.network import Network
from tests.support import assert_matches_sql, assert_rows, create_df, write_network

pytestmark = pytest.mark.usefixtures("tiny_tasks")


def brute_force_similar_items(item_group_pairs, k, normalize, excluded):
    groups_by_item = defaultdict(set)
    for item, group in item_group_pairs:
        groups_by_item[item].add(group)
    for item, item_groups in groups_by_item.items():
        scored = []
        for other_item, other_groups in groups_by_item.items():
            overlap = len(item_groups & other_groups)
            if overlap and other_item != item and (item, other_item) not in excluded:
                norm = (
                    math.sqrt(len(item_groups) * len(other_groups))
                    if normalize
                    else 1.0
                )
                scored.append((item, other_item, overlap, overlap / norm))
        scored.sort(key=lambda row: (-round(row[3], 8), row[1]))
        yield from (
            (*row, position) for position, row in enumerate(scored[:k], start=1)
        )


def test_connected_components_of_long_chain_across_partitions(spark):
    edges = [(i, i + 1) for i in range(400)] + [(-5, -9), (900, 900)]
    edges_df = create_df(spark, "a bigint, b bigint", edges).repartition(8)
    with overriding(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        result = connected_components(edges_df)
    expected = [(vertex, 0, 401) for vertex in range(401)]
    assert_rows(result, [*expected, (-5, -9, 2), (-9, -9, 2), (900, 900, 1)])


def test_hop_distances_through_small_and_oversized_subgraphs(spark):
    long_chain = [(i, i + 1) for i in range(17)]
    diamond = [(0, 50), (50, 51), (51, 52), (52, 54), (52, 53), (53, 55), (54, 55)]
    edges = create_df(spark, "a bigint, b bigint", [*long_chain, *diamond, (70, 71)])
    result = compute_hop_distances(
        symmetrize_pairs(edges), spark.range(1), levels_per_sweep=3
    )
    expected = [(0, 0, None), *((i + 1, i + 1, i) for i in range(17))]
    expected += [
        (50, 1, 0),
        (51, 2, 50),
        (52, 3, 51),
        (53, 4, 52),
        (54, 4, 52),
        (55, 5, 53),
    ]
    assert_rows(result, expected)


def test_hotspots_match_sql_for_dense_cluster_with_sparse_tail(spark, tmp_path):
    rng = random.Random(5)
    dense_cluster = [
        (n, rng.gauss(60, 0.001), (rng.gauss(0, 0.002) % 360) - 180) for n in range(150)
    ]
    sparse_tail = [(200 + n, 60.002 + 0.0006 * n, 180.0) for n in range(30)]
    south_pole = [(300, -90.0, 0.0), (301, -90.0, 77.0)]
    input_dir = write_network(
        tmp_path, locations=[*dense_cluster, *sparse_tail, *south_pole]
    )
    assert_matches_sql(
        places.place_hotspots(spark, input_dir), input_dir, places_sql.HOTSPOTS
    )


def test_pairs_sharing_multiple_clusters_are_counted_once(spark):
    rng = random.Random(1)
    rows = [(rng.randrange(12), rng.randrange(5)) for _ in range(60)]
    memberships = create_df(spark, "user_id bigint, cluster_id bigint", rows)
    assert count_cluster_pairs(memberships) == get_cluster_pairs(memberships).count()


def test_nearest_users_are_exact_with_zero_tolerance(spark, messy_town):
    profiles = preference_profiles(Network(spark, messy_town).checkins)
    overlapping_pairs = f"""(
        SELECT DISTINCT a.user_id, b.user_id AS neighbor_id
        FROM {PROFILES} a JOIN {PROFILES} b USING (location_id) WHERE a.user_id <> b.user_id)"""
    query = f"""
        SELECT user_id, neighbor_id, similarity, {rank(score="similarity", tie="neighbor_id")}
        FROM {similarities_sql(overlapping_pairs)} QUALIFY rank <= 3"""
    assert_matches_sql(nearest.nearest_users(profiles, k=3), messy_town, query)
