"""Friendship graph analytics. Edges are undirected and deduplicated; self-loops are ignored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haunts.operators.components import connected_components
from haunts.operators.cooccurrence import top_partners
from haunts.operators.encounters import find_repeated_encounters
from haunts.operators.neighbors import (
    count_friends,
    get_friend_neighbors,
    get_friend_pairs,
)
from haunts.operators.partitioning import assign_balanced_groups
from haunts.operators.paths import compute_hop_distances, count_triangles
from haunts.operators.profiles import preference_profiles
from haunts.operators.propagation import pagerank, propagate_labels
from haunts.operators.similarity import compare_profiles
from haunts.sources.network import Network
from haunts.sources.scratch import materialize
from haunts.sources.tables import OutputFolder


def _friends(network: Network) -> DataFrame:
    return materialize(get_friend_neighbors(network.friendships))


def write_clustering(output: OutputFolder, memberships: DataFrame) -> DataFrame:
    """Write ``memberships`` and ``clusters``, and return the memberships with cluster sizes."""
    memberships = output.table("memberships").write(
        memberships.select("user_id", "cluster_id")
    )
    clusters = output.table("clusters").write(
        memberships.groupBy("cluster_id").agg(F.expr("count(*) AS members"))
    )
    return memberships.join(clusters, "cluster_id").select(
        "user_id", "cluster_id", "members"
    )


def suggest_friends(spark: SparkSession, input_dir: str, *, k: int = 5) -> DataFrame:
    """Suggest to each user the ``k`` non-friends with whom they have the most mutual friends.

    ``similarity`` is the similarity of the two profiles, or null if either user has no check-ins.
    """
    network = Network(spark, input_dir)
    friends = _friends(network)
    suggestions = top_partners(
        friends, k, normalize=False, excluded=friends
    ).selectExpr(
        "item AS user_id", "partner AS other_id", "shared AS mutual_friends", "rank"
    )
    pair_keys = ["user_id", "other_id"]
    with_similarity = compare_profiles(
        materialize(suggestions), pair_keys, preference_profiles(network.checkins)
    )
    return with_similarity.select(*pair_keys, "mutual_friends", "similarity", "rank")


def friend_components(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the connected components of the friendship graph.

    Friend recommendations never cross components. A component's id is its smallest user id. A user
    in the ``users`` table who has no friends forms a singleton component.
    """
    network = Network(spark, input_dir)
    components = connected_components(get_friend_pairs(network.friendships))
    return components.join(
        network.users.selectExpr("user_id AS id"), "id", "full"
    ).selectExpr(
        "id AS user_id",
        "coalesce(component, id) AS component_id",
        "coalesce(members, 1) AS members",
    )


def friend_communities(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    steps: int = 10,
) -> DataFrame:
    """Detect communities in the friendship graph with ``steps`` iterations of label propagation.

    The result is written as ``clusters`` and ``memberships`` for the cluster recommender.
    """
    labels = propagate_labels(_friends(Network(spark, input_dir)), steps)
    return write_clustering(
        OutputFolder(spark, output_dir), labels.toDF("user_id", "cluster_id")
    )


def friend_pagerank(
    spark: SparkSession,
    input_dir: str,
    *,
    damping: float = 0.85,
    tolerance: float = 1e-7,
) -> DataFrame:
    """Compute the PageRank of each user with friends, to a guaranteed relative ``tolerance``."""
    ranks = pagerank(_friends(Network(spark, input_dir)), damping, tolerance)
    return ranks.withColumnRenamed("id", "user_id")


def friend_hops(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the hop distance from the highest-degree user to each user who has friends.

    ``via_id`` is the smallest id among the friends one hop closer to the source. Both ``hops`` and
    ``via_id`` are null for unreachable users.
    """
    friends = _friends(Network(spark, input_dir))
    degrees = count_friends(friends)
    source = degrees.orderBy(F.desc("friends"), "user_id").limit(1).select("user_id")
    distances = compute_hop_distances(friends, source).toDF("user_id", "hops", "via_id")
    return degrees.select("user_id").join(distances, "user_id", "left")


def friend_triangles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each user's triangle count and local clustering coefficient.

    ``triangles`` counts the edges among the user's friends. ``clustering`` divides that by the
    number of possible edges, and is null for users with only one friend.
    """
    friends = _friends(Network(spark, input_dir))
    return (
        count_friends(friends)
        .join(count_triangles(friends), "user_id", "left")
        .fillna(0)
        .withColumn(
            "clustering", F.expr("try_divide(triangles, friends * (friends - 1D) / 2)")
        )
    )


def find_companions(
    spark: SparkSession, input_dir: str, *, within_minutes: int = 60
) -> DataFrame:
    """Find potentially missing friendships: user pairs with encounters at two or more ``places``.

    An encounter is two check-ins at the same place at most ``within_minutes`` apart, and takes the
    date of the earlier one. ``days`` counts the distinct dates across all of a pair's encounters,
    and ``linked`` is true if the users are already friends.
    """
    network = Network(spark, input_dir)
    friend_pairs = get_friend_pairs(network.friendships).selectExpr("*", "true")
    pair_keys = ["user_id", "other_id"]
    encounters = find_repeated_encounters(network.checkins, 60 * within_minutes)
    return encounters.join(
        friend_pairs.toDF(*pair_keys, "linked"), pair_keys, "left"
    ).fillna(False, ["linked"])


def assign_experiment_groups(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    groups: int = 10,
    trades: int = 4,
) -> DataFrame:
    """Write the ``experiment_groups`` table: equal-sized user groups that keep friends together.

    This reduces spillover into other groups when a recommender is tested on one of them. Every user
    who is in the ``users`` table or has a friend gets a ``group_id``; ``friends_inside`` counts how
    many of their ``friends`` are in the same group. ``trades`` is the number of refinement rounds,
    in which users swap groups to join more of their friends.
    """
    network = Network(spark, input_dir)
    assignments = assign_balanced_groups(
        network.users, _friends(network), groups, trades
    )
    return OutputFolder(spark, output_dir).table("experiment_groups").write(assignments)
