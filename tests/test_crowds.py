"""Test that very large clusters are scored exactly without self-joining members on place."""

from __future__ import annotations

import itertools
import logging
import random

import numpy as np
import pytest

from haunts.operators import containment, pools
from haunts.operators.containment import compute_set_containment
from haunts.operators.profiles import normalize_preferences
from haunts.operators.scoring import cluster_candidates, score_candidates
from haunts.sources.scratch import materialize
from tests.support import assert_rows, create_df
from tests.test_scoring import brute_force_scores, build_profiles

MEMBERS_SCHEMA = "user_id bigint, cluster_id bigint"
SETS_SCHEMA = "scope bigint, owner bigint, element bigint"
HUB_ID = 7


def get_top_k_per_user(scores, k: int) -> list[tuple]:
    """Return the top ``k`` ``(user, place, score)`` rows per user, with the rank appended."""
    sorted_scores = sorted(
        scores, key=lambda row: (row[0], -round(row[2] or 0, 8), row[1])
    )
    return [
        (*row, rank)
        for _, rows in itertools.groupby(sorted_scores, lambda row: row[0])
        for rank, row in zip(range(1, k + 1), rows)
    ]


@pytest.fixture
def unsettled(caplog):
    """Return a callable that lists the unresolved user count after each candidate pool pass."""
    caplog.set_level(logging.INFO, pools.__name__)
    return lambda: [
        record.args[0] for record in caplog.records if record.name == pools.__name__
    ]


def test_scores_are_exact_when_a_third_of_users_share_a_cluster_and_place(spark):
    num_members = 4_000
    num_places = 60
    rng = np.random.default_rng(1)
    counts = rng.integers(1, 4, (3 * num_members, num_places)) * (
        rng.random((3 * num_members, num_places)) < 0.03
    )
    counts[:num_members, HUB_ID] += 1
    visits = np.repeat(np.argwhere(counts), counts[counts > 0], axis=0).tolist()
    memberships = [
        (user, max(0, user + 1 - num_members)) for user in range(3 * num_members)
    ]
    candidates = cluster_candidates(
        build_profiles(spark, visits), create_df(spark, MEMBERS_SCHEMA, memberships)
    )
    result = candidates.scores().toPandas().sort_values(["user_id", "location_id"])

    counts = counts[:num_members].astype(float)
    unit_vectors = counts / np.linalg.norm(counts, axis=1, keepdims=True)
    similarities = (unit_vectors @ unit_vectors.T) * ((counts == 0) @ counts.T > 0)
    scores = (
        similarities
        @ (counts / counts.sum(axis=1, keepdims=True))
        / similarities.sum(axis=1, keepdims=True)
    )
    assert np.array_equal(result[["user_id", "location_id"]], np.argwhere(counts == 0))
    np.testing.assert_allclose(result.score, scores[counts == 0], rtol=1e-11)
    assert (
        np.count_nonzero(similarities) > 10_000_000
        and candidates._singles.rows.count() < num_members
    )


@pytest.mark.usefixtures("tiny_tasks")
def test_peers_are_deduplicated_across_overlapping_clusters_and_explicit_neighbors(
    spark,
):
    rng, users = random.Random(4), range(70)
    places = [*8 * [HUB_ID], *4 * [8], *range(40)]
    visits = [
        (u, place) for u in users[3:] for place in rng.choices(places, k=1 + u % 5)
    ]
    cluster_sizes = [40, 30, 25, *12 * [4]]
    memberships = [
        (u, cluster)
        for cluster, size in enumerate(cluster_sizes)
        for u in rng.sample(users, size)
    ]
    neighbors = [tuple(rng.choices(users, k=2)) for _ in range(150)]
    candidates = score_candidates(
        build_profiles(spark, visits),
        create_df(spark, "user_id bigint, neighbor_id bigint", neighbors),
        create_df(spark, MEMBERS_SCHEMA, memberships + memberships[:9]),
    )
    assert candidates._crowds.visits.where("size(crowds) = 3").count() > 0

    peers = [
        (u, v)
        for u, u_cluster in memberships
        for v, v_cluster in memberships
        if u_cluster == v_cluster
    ]
    expected = list(brute_force_scores(visits, neighbors + peers))
    assert_rows(candidates.scores(), expected, tolerance=1e-12)
    assert_rows(candidates.positive_scores(), [row for row in expected if row[2]])
    assert_rows(candidates.top(2), get_top_k_per_user(expected, 2), tolerance=1e-12)


def test_top_k_for_large_cluster_resolves_in_first_candidate_pool_pass(
    spark, unsettled
):
    num_members = 1_500
    num_places = 1_200
    rng = np.random.default_rng(5)
    counts = np.zeros((num_members, num_places))
    counts[:, HUB_ID] = rng.integers(1, 4, num_members)
    popularity = 1 / np.arange(20, num_places + 20)
    sampled_places = rng.choice(
        num_places, (num_members, 3), p=popularity / popularity.sum()
    )
    np.add.at(counts, (np.arange(num_members)[:, None], sampled_places), 1)
    visits = np.repeat(
        np.argwhere(counts), counts[counts > 0].astype(int), axis=0
    ).tolist()
    memberships = create_df(
        spark, MEMBERS_SCHEMA, [(user, 0) for user in range(num_members)]
    )
    result = cluster_candidates(build_profiles(spark, visits), memberships).top(5)

    unit_vectors = counts / np.linalg.norm(counts, axis=1, keepdims=True)
    similarities = (unit_vectors @ unit_vectors.T) * ((counts == 0) @ counts.T > 0)
    scores = (
        similarities
        @ (counts / counts.sum(axis=1, keepdims=True))
        / similarities.sum(axis=1, keepdims=True)
    )
    top_places = np.argsort(np.where(counts > 0, 1, -scores), axis=1)[:, :20].tolist()
    expected = [
        (u, place, float(scores[u, place]))
        for u in range(num_members)
        for place in top_places[u]
    ]
    assert_rows(result, get_top_k_per_user(expected, 5), tolerance=1e-11)
    assert np.count_nonzero(
        counts.any(axis=0)
    ) > 20 * 5 * pools.FIRST_DEPTH and unsettled() == [0]


@pytest.mark.usefixtures("tiny_tasks")
def test_place_below_every_pool_cutoff_ranks_first_by_total_score(
    spark, monkeypatch, unsettled
):
    # User 0 visits three hubs. Each hub's visitors rank two other places, unique to that group,
    # above place 99.
    monkeypatch.setattr(pools, "FIRST_DEPTH", 3)
    visits, user_ids = [(0, hub) for hub in (1, 2, 3)], itertools.count(1)
    for hub in (1, 2, 3):
        for place, user in zip(
            [*4 * [10 * hub], *3 * [10 * hub + 1], 99, 99], user_ids
        ):
            visits += [(user, hub), (user, place)]
    members = sorted({user for user, _ in visits})
    memberships = create_df(spark, MEMBERS_SCHEMA, [(user, 0) for user in members])
    result = cluster_candidates(build_profiles(spark, visits), memberships).top(1)

    expected = get_top_k_per_user(
        brute_force_scores(visits, list(itertools.permutations(members, 2))), 1
    )
    assert expected[0][:2] == (0, 99)
    assert_rows(result, expected, tolerance=1e-12)
    assert unsettled()[0] > 0 and unsettled()[1:] == [0]


@pytest.mark.usefixtures("tiny_tasks")
def test_ties_across_pool_cutoff_are_broken_by_place_id(spark):
    # Each member with visits has one unique place. User 40 has zero similarity to all other users,
    # and user 41 has no visits.
    visits = [(user, place) for user in range(30) for place in (HUB_ID, 500 - user)] + [
        (40, 900)
    ]
    members = [*range(30), 40, 41]
    memberships = create_df(spark, MEMBERS_SCHEMA, [(user, 0) for user in members])
    result = cluster_candidates(build_profiles(spark, visits), memberships).top(2)

    def rank_lowest_ids(user: int) -> list[tuple[int, int]]:
        return list(
            zip((1, 2), (place for place in (471, 472, 473) if place != 500 - user))
        )

    tied_rows = [
        (user, place, 0.5 / 29, rank)
        for user in range(30)
        for rank, place in rank_lowest_ids(user)
    ]
    assert_rows(result, [*tied_rows, (40, HUB_ID, None, 1), (40, 471, None, 2)])


@pytest.mark.usefixtures("tiny_tasks")
def test_score_denominator_avoids_catastrophic_cancellation(spark):
    # Every hub visitor except user 0 visits only places that user 1 has visited. User 0 has
    # near-zero similarity to the others. The denominator must be exactly zero without user 0, and
    # keep its precision next to the large total with user 0.
    hub_visitor_rows = [
        (u, place, 3 + u * place % 7) for u in range(1, 30) for place in (HUB_ID, 8)
    ]
    counts = create_df(
        spark,
        "user_id bigint, location_id bigint, visits bigint",
        [*hub_visitor_rows, (0, HUB_ID, 1), (0, 9, 10**13 - 1), (40, 10, 1)],
    )
    profiles = materialize(normalize_preferences(counts))

    def get_user_one_scores(users):
        memberships = create_df(spark, MEMBERS_SCHEMA, [(user, 0) for user in users])
        return cluster_candidates(profiles, memberships).scores().where("user_id = 1")

    assert_rows(get_user_one_scores(range(1, 41)), [(1, 10, None)])
    assert_rows(
        get_user_one_scores(range(41)),
        [(1, 9, 1 - 1e-13), (1, 10, 0.0)],
        tolerance=1e-11,
    )


@pytest.mark.parametrize("depth", [1, containment.TREE_DEPTH])
def test_set_containment_matches_brute_force(spark, monkeypatch, depth):
    monkeypatch.setattr(containment, "TREE_DEPTH", depth)
    rng = random.Random(2)
    sets = {
        (scope, owner): frozenset(rng.sample(range(9), rng.randint(1, 6)))
        for scope in (0, 1)
        for owner in range(60)
    }
    # These sets saturate their signatures, so only the final comparison distinguishes them.
    sets |= {
        (2, owner): frozenset(range(900 + 100 * owner)) - {owner % 3}
        for owner in range(6)
    }
    rows = [(*key, element) for key, elements in sets.items() for element in elements]
    result = compute_set_containment(create_df(spark, SETS_SCHEMA, rows))

    canonical_ids = {
        (scope, elements): owner for (scope, owner), elements in reversed(sets.items())
    }
    assert_rows(
        result.kinds,
        [(*key, canonical_ids[key[0], elements]) for key, elements in sets.items()],
    )
    assert_rows(
        result.within,
        [
            (scope, subset_id, superset_id)
            for (scope, subset), subset_id in canonical_ids.items()
            for (other_scope, superset), superset_id in canonical_ids.items()
            if scope == other_scope and subset <= superset
        ],
    )
