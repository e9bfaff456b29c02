"""Test that approximate jobs stay within their error bounds of the exact results."""

from __future__ import annotations

import numpy as np
import pytest

from haunts.plans import estimates
from haunts.plans.common_sql import (
    NEIGHBORS_BY_FLOW,
    FRIENDS,
    MEMBERS,
    PEERS,
    PROFILES,
    VISITS,
    ranked,
    scores,
    similarities_sql,
)
from haunts.plans.recommendations import (
    recommend_by_random_walk,
    recommend_from_similar_users,
)
from tests.support import assert_rows, connect_duckdb, create_df, get_sample_dir


@pytest.fixture(params=["messy", "sample"])
def folder(request, messy_town):
    return messy_town if request.param == "messy" else get_sample_dir("sf0.01")


def assert_last_column_is_close(result, input_dir, query, relative=0.05, absolute=2):
    actual = {tuple(row[:-1]): row[-1] for row in result.collect()}
    expected = {
        row[:-1]: row[-1] for row in connect_duckdb(input_dir).sql(query).fetchall()
    }
    assert actual == pytest.approx(expected, rel=relative, abs=absolute)


def test_place_visitors(spark, folder):
    query = f"""
        SELECT location_id, period, count(*), count(DISTINCT user_id)
        FROM (SELECT *, unnest(['all', strftime(ts, '%Y-%m')]) AS period FROM {VISITS})
        WHERE period IS NOT NULL GROUP BY ALL"""
    result = estimates.approx_place_visitors(spark, folder)
    assert_last_column_is_close(result, folder, query, absolute=1)


def test_candidate_counts(spark, folder):
    query = f"""
        SELECT user_id, places, count(location_id)
        FROM (SELECT user_id, count(*) AS places FROM {PROFILES} GROUP BY ALL)
        SEMI JOIN {MEMBERS} USING (user_id) LEFT JOIN {scores(PEERS)} USING (user_id)
        GROUP BY ALL"""
    assert_last_column_is_close(
        estimates.approx_candidate_counts(spark, folder), folder, query
    )


def test_two_hop_reach(spark, folder):
    query = f"""
        SELECT user_id, count(DISTINCT friend), count(DISTINCT reached) - 1 FROM (
            SELECT a.user_id, a.neighbor_id AS friend, unnest([b.user_id, b.neighbor_id]) AS reached
            FROM {FRIENDS} a JOIN {FRIENDS} b ON a.neighbor_id = b.user_id) GROUP BY user_id"""
    assert_last_column_is_close(
        estimates.approx_two_hop_reach(spark, folder), folder, query
    )


def test_similar_users_have_exact_scores_and_rank_within_tolerance(spark, folder):
    overlapping_pairs = f"""(
        SELECT DISTINCT a.user_id, b.user_id AS neighbor_id
        FROM {PROFILES} a JOIN {PROFILES} b USING (location_id) WHERE a.user_id <> b.user_id)"""
    violations = connect_duckdb(
        folder, found=estimates.approx_similar_users(spark, folder)
    ).sql(
        f"""
        SELECT user_id FROM {similarities_sql(overlapping_pairs)} exact
        FULL JOIN found USING (user_id, neighbor_id) GROUP BY user_id
        HAVING count(rank) <> least(count(exact.similarity), 10)
            OR max(abs(found.similarity - coalesce(exact.similarity, -1))) > 1e-9
            OR max(exact.similarity) FILTER (rank IS NULL) > min(found.similarity) + 0.02"""
    )
    assert violations.fetchall() == []


def test_recommendations_match_exact_nearest_neighbor_baseline(spark, folder):
    counts = (
        connect_duckdb(folder)
        .sql(PROFILES)
        .df()
        .pivot(index="user_id", columns="location_id")
    )
    unit_vectors = counts.visits.fillna(0).to_numpy(float)
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    similarities = np.round(unit_vectors @ unit_vectors.T, 8) * (
        1 - np.eye(len(unit_vectors))
    )
    matches = [
        (counts.index[row], counts.index[column])
        for row, values in enumerate(similarities)
        for column in np.argsort(-values, kind="stable")[:10]
        if values[column] > 0
    ]
    connection = connect_duckdb(
        folder, matches=create_df(spark, "user_id bigint, neighbor_id bigint", matches)
    )
    expected = connection.sql(f"FROM {ranked('matches')} WHERE rank <= 10")
    assert_rows(recommend_from_similar_users(spark, folder), expected.fetchall())


def test_similarity_quantiles(spark, folder):
    rows = estimates.approx_similarity_quantiles(spark, folder).collect()
    for flow, neighbors in NEIGHBORS_BY_FLOW.items():
        query = f"SELECT similarity FROM {similarities_sql(neighbors)} WHERE user_id < neighbor_id"
        values = np.array(connect_duckdb(folder).sql(query).fetchall())
        flow_rows = [row for row in rows if row.flow == flow]
        assert sorted(row.percentile for row in flow_rows) == [10, 25, 50, 75, 90, 99]
        for row in flow_rows:
            assert row.pairs == len(values)
            assert 100 * np.mean(values < row.similarity - 1e-9) <= row.percentile + 0.1
            assert (
                100 * np.mean(values <= row.similarity + 1e-9) >= row.percentile - 0.1
            )


def test_random_walk_approximates_closed_form_solution(spark, folder):
    edges = connect_duckdb(folder).sql(FRIENDS).fetchall()
    pref_rows = (
        connect_duckdb(folder)
        .sql(f"SELECT user_id, location_id, pref FROM {PROFILES}")
        .fetchall()
    )
    user_index = {user: i for i, user in enumerate({user for user, _ in edges})}
    place_index = {
        place: i for i, place in enumerate({place for _, place, _ in pref_rows})
    }
    adjacency = np.zeros((len(user_index), len(user_index)))
    prefs = np.zeros((len(user_index), len(place_index)))
    for user, friend in edges:
        adjacency[user_index[user], user_index[friend]] = 1
    for user, place, pref in pref_rows:
        if user in user_index:
            prefs[user_index[user], place_index[place]] = pref
    exact = np.linalg.solve(
        2 * np.eye(len(adjacency)) - adjacency / adjacency.sum(axis=1, keepdims=True),
        prefs,
    )

    actual = np.zeros_like(prefs)
    for row in recommend_by_random_walk(spark, folder).collect():
        actual[user_index[row.user_id], place_index[row.location_id]] = row.score
    is_recommended = actual > 0
    assert is_recommended.sum(axis=1).max() == 10 and not prefs[is_recommended].any()
    assert np.abs(exact - actual)[is_recommended].max() <= 0.01
    cutoff_scores = np.where(
        is_recommended.sum(axis=1) == 10,
        np.where(is_recommended, exact, 1).min(axis=1),
        0,
    )
    max_omitted_scores = np.where(is_recommended | (prefs > 0), 0, exact).max(axis=1)
    assert (max_omitted_scores <= cutoff_scores + 0.01).all()
