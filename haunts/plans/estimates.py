"""Approximate queries whose exact computation would produce far more data than the input."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haunts.operators.likeness import (
    to_similarity_counts,
    peer_similarity_counts,
    similarity_percentiles,
)
from haunts.operators.nearest import nearest_users
from haunts.operators.neighbors import (
    PAIR_KEY,
    join_cluster_member_profiles,
    deduplicate_memberships,
    count_cluster_pairs,
    get_friend_neighbors,
    get_friend_pairs,
)
from haunts.operators.profiles import (
    drop_null_ids,
    preference_profiles,
    get_distinct_visits,
)
from haunts.operators.similarity import member_tastes, neighbor_similarity
from haunts.operators.skew import fanout_join
from haunts.sources.network import Network
from haunts.sources.scratch import materialize
from haunts.sources.tables import OutputFolder

# HyperLogLog sketches have 2^13 registers: at most 4 KB each, and about 1.2% standard error.
HLL_LG_CONFIG_K = 13


def _build_sketch(column: str) -> Column:
    return F.hll_sketch_agg(column, HLL_LG_CONFIG_K).alias("sketch")


def _estimate_union_size(alias: str) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias(alias)


def _join_sketches(recipients: DataFrame, sketches: DataFrame, key: str) -> DataFrame:
    """Join sketches to ``recipients``, weighting each as one row per 32 bytes for skew handling."""
    return fanout_join(
        recipients, materialize(sketches), [key], "ceil(length(sketch) / 32)"
    )


def approx_place_visitors(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count visits and estimate distinct visitors per location, by month and overall ('all').

    The monthly sketches are stored as ``visitor_sketches`` and can be merged across any months with
    ``hll_union_agg``. Check-ins without a timestamp are kept under a null month and count only
    toward 'all'.
    """
    monthly_sketches = (
        drop_null_ids(Network(spark, input_dir).checkins)
        .groupBy("location_id", F.expr("trunc(to_date(ts), 'month') AS month"))
        .agg(F.expr("count(*) AS visits"), _build_sketch("user_id"))
    )
    stored_sketches = (
        OutputFolder(spark, output_dir)
        .table("visitor_sketches")
        .write(monthly_sketches)
    )
    monthly = stored_sketches.filter("month IS NOT NULL").selectExpr(
        "location_id",
        "date_format(month, 'yyyy-MM') AS period",
        "visits",
        "hll_sketch_estimate(sketch) AS visitors",
    )
    overall = stored_sketches.groupBy("location_id", F.lit("all").alias("period")).agg(
        F.expr("sum(visits) AS visits"), _estimate_union_size("visitors")
    )
    return monthly.union(overall).withColumn("visitors", F.least("visitors", "visits"))


def approx_candidate_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate each active member's candidate count to size the cluster recommender's output.

    Each cluster has one sketch of its members' locations. A user's candidates are the union of
    their clusters' sketches minus their own locations, which each of those sketches contains.
    """
    network = Network(spark, input_dir)
    visits = materialize(get_distinct_visits(network.checkins))
    members = deduplicate_memberships(network.memberships)
    visits_by_cluster = join_cluster_member_profiles(visits, members).groupBy(
        "cluster_id"
    )
    union_counts = (
        _join_sketches(
            members, visits_by_cluster.agg(_build_sketch("location_id")), "cluster_id"
        )
        .groupBy("user_id")
        .agg(_estimate_union_size("pooled"))
    )
    visited_counts = visits.groupBy("user_id").agg(F.expr("count(*) AS places"))
    return visited_counts.join(union_counts, "user_id").selectExpr(
        "user_id", "places", "greatest(pooled - places, 0) AS candidates"
    )


def approx_two_hop_reach(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate how many other users each user reaches through friends and friends of friends.

    Each friend contributes one fixed-size sketch of their neighbourhood, so the cost scales with
    the number of friendships rather than the number of two-hop paths.
    """
    friends = materialize(get_friend_neighbors(Network(spark, input_dir).friendships))
    neighborhood_sketches = (
        friends.selectExpr("user_id", "stack(2, user_id, neighbor_id) AS member")
        .groupBy(F.col("user_id").alias("neighbor_id"))
        .agg(_build_sketch("member"))
    )
    return (
        _join_sketches(friends, neighborhood_sketches, "neighbor_id")
        .groupBy("user_id")
        .agg(F.expr("count(*) AS friends"), _estimate_union_size("with_self"))
        .selectExpr("user_id", "friends", "greatest(with_self - 1, friends) AS reach")
    )


def approx_similar_users(
    spark: SparkSession, input_dir: str, *, k: int = 10, slack: float = 0.02
) -> DataFrame:
    """Find each user's ``k`` approximate nearest neighbours by preference, friends or not.

    Similarities are exact, and no omitted user's similarity exceeds that of the last match by more
    than ``slack``. The result is a neighbour table for ``score_candidates``.
    """
    return nearest_users(
        preference_profiles(Network(spark, input_dir).checkins), k, slack
    )


def approx_similarity_quantiles(
    spark: SparkSession,
    input_dir: str,
    *,
    percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99),
) -> DataFrame:
    """Compute approximate similarity percentiles for active friends and for cluster peers.

    Peer pairs with no shared location are counted rather than enumerated, and treated as zeros
    below all other values. Pairs in a very large cluster that share only popular locations are
    likewise only counted, per similarity value.
    """
    network = Network(spark, input_dir)
    profiles = preference_profiles(network.checkins)
    friend_similarities = neighbor_similarity(
        profiles, get_friend_pairs(network.friendships).toDF(*PAIR_KEY)
    )
    member_profiles = materialize(member_tastes(profiles, network.memberships))
    friend_percentiles = similarity_percentiles(
        to_similarity_counts(friend_similarities), percentiles
    )
    peer_percentiles = similarity_percentiles(
        peer_similarity_counts(member_profiles),
        percentiles,
        count_cluster_pairs(member_profiles),
    )
    return friend_percentiles.selectExpr("'friends' AS flow", "*").union(
        peer_percentiles.selectExpr("'clusters' AS flow", "*")
    )
