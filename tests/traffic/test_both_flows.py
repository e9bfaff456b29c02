"""Running both recommenders together avoids redundant shuffles."""

from __future__ import annotations

from haunts.operators import offers, scoring
from haunts.operators.skew import pairs_within
from haunts.plans.graph import build_declared_graph
from haunts.plans.recommendations import run_both_recommenders
from haunts.sources.network import Network
from haunts.sources.scratch import materialize
from tests.support import assert_rows, get_physical_plan


def test_profiles_are_packed_once_and_joined_to_friends_once(
    spark, five_users, given_to
):
    offers_pack_keys, scoring_pack_keys = (
        given_to(module, "gather_packs", at=1) for module in (offers, scoring)
    )
    similarity_calls = given_to(scoring, "neighbor_similarity")
    assert run_both_recommenders(spark, five_users).count() == 15
    assert (offers_pack_keys + scoring_pack_keys).count(["user_id"]) == 1
    assert not similarity_calls


def test_in_place_checkin_filtering_produces_same_edges(spark, messy_town):
    network = Network(spark, messy_town)
    expected = build_declared_graph(network).edges.collect()
    assert_rows(build_declared_graph(network, in_place=True).edges, expected)


def test_pairs_within_reuses_exchange_for_self_join(spark):
    df = materialize(spark.range(4).selectExpr("id % 2 AS key", "id"))
    pairs_df = pairs_within(df, ["key"], {"id": "other"})
    assert_rows(pairs_df, [(0, 0, 2), (1, 1, 3)])
    assert "ReusedExchange" in get_physical_plan(pairs_df)
