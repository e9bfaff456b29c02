"""Evaluate the accuracy, coverage and bias of the recommenders."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haunts.operators.graph import union_all
from haunts.operators.neighbors import (
    PAIR_KEY,
    find_candidate_locations,
    deduplicate_memberships,
    get_friend_neighbors,
    get_friend_pairs,
)
from haunts.operators.offers import MAX_LOCATIONS_PER_PACK
from haunts.operators.profiles import (
    VISIT_KEYS,
    filter_by_users,
    preference_profiles,
    get_distinct_visits,
    count_visitors,
)
from haunts.operators.scoring import (
    DEFAULT_TOP_K,
    Candidates,
    cluster_candidates,
    contributors,
    friend_candidates,
)
from haunts.operators.sequences import HOLDOUT_START, preceding_friend_visits, split_at
from haunts.operators.similarity import (
    compare_profiles,
    member_tastes,
    join_shared_features,
    sum_similarities,
)
from haunts.operators.skew import join_aggregate, measure_load, shuffle_and_explode
from haunts.session import run_concurrently
from haunts.sources.network import Network
from haunts.sources.scratch import materialize


def _evaluate_both_flows(
    network: Network, profiles: DataFrame, transform: Callable[[Candidates], DataFrame]
) -> dict[str, DataFrame]:
    friendships = network.friendships
    memberships = network.memberships
    friend_result, cluster_result = run_concurrently(
        network.spark,
        lambda: transform(friend_candidates(profiles, friendships)),
        lambda: transform(cluster_candidates(profiles, memberships)),
    )
    return {"friends": friend_result, "clusters": cluster_result}


def evaluate_recommenders(
    spark: SparkSession,
    input_dir: str,
    *,
    cutoff: str = HOLDOUT_START,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Backtest both recommenders, training on check-ins before ``cutoff`` and holding out the rest.

    A target is a location first visited at or after the cutoff by a user with earlier check-ins,
    and a hit is a target in the user's top ``k``. Across users with targets, ``recall`` is the mean
    fraction of targets hit and ``hit_rate`` is the fraction of users with at least one hit.
    """
    network = Network(spark, input_dir)
    history, holdout = split_at(network.checkins, cutoff)
    profiles = preference_profiles(history)
    new_visits = get_distinct_visits(holdout).join(profiles, VISIT_KEYS, "left_anti")
    targets = materialize(filter_by_users(new_visits, profiles))
    top_k_by_flow = _evaluate_both_flows(
        network, profiles, lambda candidates: candidates.top(k)
    )
    return union_all(
        [
            targets.join(top_k, VISIT_KEYS, "left")
            .groupBy("user_id")
            .agg(F.expr("count(*) AS targets"), F.expr("count(rank) AS found"))
            .selectExpr(
                f"'{flow}' AS flow",
                "count(*) AS users",
                "coalesce(sum(found), 0) AS hits",
                "avg(found / targets) AS recall",
                "avg(if(found > 0, 1D, 0D)) AS hit_rate",
            )
            for flow, top_k in top_k_by_flow.items()
        ]
    )


def compare_recommenders(
    spark: SparkSession, input_dir: str, *, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Measure the overlap between friend and cluster recommendations for each user.

    The result counts the candidates in each flow, in both flows and in both top ``k`` lists, and
    flags whether both flows rank the same location first.
    """
    network = Network(spark, input_dir)
    profiles = preference_profiles(network.checkins)

    def pack_candidates(candidates: Candidates) -> DataFrame:
        rank_flags = F.expr("rank = 1 AS leads"), F.expr(f"rank <= {k} AS on_top")
        pack_index = F.expr(f"rank div {MAX_LOCATIONS_PER_PACK} AS part")
        grouped = candidates.ranked().groupBy("user_id", *rank_flags, pack_index)
        return materialize(
            grouped.agg(F.expr("collect_list(location_id) AS location_id"))
        )

    friend_packs, cluster_packs = _evaluate_both_flows(
        network, profiles, pack_candidates
    ).values()
    packs = friend_packs.selectExpr("*", "true AS by_friends").union(
        cluster_packs.selectExpr("*", "false")
    )
    load = measure_load(
        packs.groupBy("user_id").agg(F.expr("sum(size(location_id)) AS rows"))
    )
    recommendations, group_keys = shuffle_and_explode(
        packs.drop("part"), "user_id", ["location_id"], load
    )
    return (
        recommendations.groupBy(*group_keys, "location_id")
        .agg(
            F.expr("bool_or(by_friends) AS of_friends"),
            F.expr("bool_or(NOT by_friends) AS of_clusters"),
            F.expr("count_if(on_top) = 2 AS both_top"),
            F.expr("count_if(on_top AND leads) = 2 AS both_first"),
        )
        .groupBy("user_id")
        .agg(
            F.expr("count_if(of_friends) AS friend_candidates"),
            F.expr("count_if(of_clusters) AS cluster_candidates"),
            F.expr("count_if(of_friends AND of_clusters) AS shared_candidates"),
            F.expr("count_if(both_top) AS shared_top"),
            F.expr("bool_or(both_first) AS same_first"),
        )
    )


def recommendation_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report whether the friend recommender serves each user in ``users``, and if not, why."""
    network = Network(spark, input_dir)
    profiles = preference_profiles(network.checkins)
    friends = materialize(get_friend_neighbors(network.friendships))
    friend_stats = (
        compare_profiles(friends, PAIR_KEY, profiles)
        .groupBy("user_id")
        .agg(
            F.expr("count(*) AS friends"),
            F.expr("bool_or(second_size > 0) AS active_friend"),
            F.expr(
                "bool_or(shared > 0 AND shared < second_size) AS like_minded_contributor"
            ),
        )
    )
    location_counts = profiles.groupBy("user_id").agg(F.expr("count(*) AS places"))
    candidates_by_user = find_candidate_locations(profiles, friends).groupBy("user_id")
    status = """
        CASE WHEN places = 0 THEN 'no_checkins'
             WHEN friends = 0 THEN 'no_friends'
             WHEN NOT active_friend THEN 'inactive_friends'
             WHEN candidates = 0 THEN 'nothing_new'
             WHEN NOT like_minded_contributor THEN 'no_overlap'
             ELSE 'served'
        END AS status"""
    return (
        network.users.join(location_counts, "user_id", "left")
        .join(friend_stats, "user_id", "left")
        .join(
            candidates_by_user.agg(F.expr("count(*) AS candidates")), "user_id", "left"
        )
        .fillna(0, ["places", "friends", "candidates"])
        .selectExpr("user_id", "places", "friends", "candidates", status)
    )


def place_exposure(
    spark: SparkSession, input_dir: str, *, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Audit popularity bias by counting each location's top ``k`` friend recommendations.

    ``lift`` is the location's share of all recommendations divided by its share of all visitors, so
    a value above 1 means that it is over-recommended relative to its popularity.
    """
    network = Network(spark, input_dir)
    profiles = preference_profiles(network.checkins)
    exposure_counts = (
        friend_candidates(profiles, network.friendships)
        .top(k)
        .groupBy("location_id")
        .agg(F.expr("count(*) AS listed"), F.expr("count_if(rank = 1) AS listed_first"))
    )
    location_stats = materialize(
        count_visitors(profiles).join(exposure_counts, "location_id", "left").fillna(0)
    )
    visitors_per_exposure = location_stats.selectExpr(
        "try_divide(sum(visitors), sum(listed))"
    ).scalar()
    return location_stats.withColumn(
        "lift", F.expr("listed / visitors") * visitors_per_exposure
    )


def friend_influence(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure each user's influence on friend recommendations to show who could manipulate them.

    ``influenced`` counts the friends in whose scores the user has a positive weight, ``influence``
    sums those weights, and ``sole_source`` counts the friends for whom no other user has any weight.
    """
    network = Network(spark, input_dir)
    profiles = preference_profiles(network.checkins)
    similar_friends = contributors(
        profiles, get_friend_neighbors(network.friendships)
    ).filter("similarity > 0")
    return (
        join_aggregate(similar_friends, sum_similarities(similar_friends), "user_id")
        .groupBy(F.col("neighbor_id").alias("user_id"))
        .agg(
            F.expr("count(*) AS influenced"),
            F.expr("sum(similarity / mass) AS influence"),
            F.expr("count_if(contributors = 1) AS sole_source"),
        )
    )


def cluster_cohesion(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report size, friendships, mean similarity and top location for each cluster in ``clusters``.

    ``mean_similarity`` is the mean cosine similarity over all pairs of active members. It is
    computed without enumerating the pairs: at each location, the sum of pairwise weight products is
    derived from the sum of the weights and the sum of their squares.
    """
    network = Network(spark, input_dir)
    members = materialize(deduplicate_memberships(network.memberships))
    member_profiles = materialize(
        member_tastes(preference_profiles(network.checkins), members)
    )
    member_counts = members.groupBy("cluster_id").agg(F.expr("count(*) AS members"))
    active_counts = member_profiles.groupBy("cluster_id").agg(
        F.expr("count(DISTINCT user_id) AS active_members")
    )
    friendship_counts = (
        join_shared_features(
            get_friend_pairs(network.friendships),
            members.select("user_id", "cluster_id"),
        )
        .groupBy("cluster_id")
        .agg(F.expr("count(*) AS friend_pairs"))
    )
    similarity_stats = (
        member_profiles.groupBy("cluster_id", "location_id")
        .agg(
            F.expr("count(*) AS visitors"),
            F.expr("sum(weight) * sum(weight) - sum(weight * weight) AS products"),
        )
        .groupBy("cluster_id")
        .agg(
            F.expr("sum(if(visitors > 1, products, 0)) AS products"),
            F.expr(
                "min_by(location_id, struct(-visitors, location_id)) AS top_location_id"
            ),
        )
    )
    return (
        network.clusters.join(member_counts, "cluster_id", "left")
        .join(active_counts, "cluster_id", "left")
        .join(friendship_counts, "cluster_id", "left")
        .join(similarity_stats, "cluster_id", "left")
        .fillna(0, ["members", "active_members", "friend_pairs"])
        .selectExpr(
            "cluster_id",
            "members",
            "active_members",
            "friend_pairs",
            "try_divide(products, active_members * (active_members - 1D)) AS mean_similarity",
            "top_location_id",
        )
    )


def friend_led_visits(spark: SparkSession, input_dir: str) -> DataFrame:
    """Test the assumption that users visit locations their friends have already visited.

    For each user's first visit to a location, count the friends who visited it earlier and identify
    the one who did so most recently.
    """
    network = Network(spark, input_dir)
    return preceding_friend_visits(
        network.checkins, get_friend_pairs(network.friendships)
    )
