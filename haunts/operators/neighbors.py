"""Build neighbour tables and join them to user profiles.

A neighbour table has one row ``(user_id, neighbor_id)`` for each neighbour of each user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haunts.operators.profiles import VISIT_KEYS, filter_by_users
from haunts.operators.skew import (
    fanout_join,
    compute_group_sizes,
    join_aggregate,
    pairs_within,
)
from haunts.sources.scratch import materialize

PAIR_KEY = ["user_id", "neighbor_id"]


def get_friend_pairs(friendships: DataFrame) -> DataFrame:
    """Return distinct friendships as ``user_id < friend_id``, dropping self-loops and null ids."""
    return (
        friendships.filter("user_id != friend_id")
        .selectExpr(
            "least(user_id, friend_id) AS user_id",
            "greatest(user_id, friend_id) AS friend_id",
        )
        .distinct()
    )


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """The neighbour table for a two-column table that lists each mutual link once."""
    left_col, right_col = pairs.columns
    return pairs.selectExpr(
        f"stack(2, {left_col}, {right_col}, {right_col}, {left_col}) AS (user_id, neighbor_id)"
    )


def get_friend_neighbors(friendships: DataFrame) -> DataFrame:
    """The neighbour table of friends. A link holds both ways however it is stored."""
    return symmetrize_pairs(get_friend_pairs(friendships))


def count_friends(neighbors: DataFrame) -> DataFrame:
    """The number of ``friends`` of each user in a neighbour table."""
    return neighbors.groupBy("user_id").agg(F.expr("count(*) AS friends"))


def orient_by_degree(neighbors: DataFrame) -> DataFrame:
    """Orient each undirected edge from its lower-degree endpoint to its higher-degree endpoint.

    This bounds every user's out-degree by the square root of twice the number of edges.
    """
    degrees = count_friends(neighbors)
    with_degrees = join_aggregate(
        join_aggregate(neighbors, degrees, "user_id"),
        degrees.toDF("neighbor_id", "theirs"),
        "neighbor_id",
    )
    has_lower_degree = (
        "friends < theirs OR (friends = theirs AND user_id < neighbor_id)"
    )
    return with_degrees.filter(has_lower_degree).select(*PAIR_KEY)


def deduplicate_memberships(memberships: DataFrame) -> DataFrame:
    """Return distinct memberships, dropping rows with null ids."""
    non_null = memberships.filter("user_id IS NOT NULL AND cluster_id IS NOT NULL")
    return non_null.select("cluster_id", "user_id").distinct()


def get_cluster_pairs(memberships: DataFrame) -> DataFrame:
    """Fellow members as ``user_id < neighbor_id``, with the clusters that they have in common.

    ``shared_clusters`` is their number, and ``smallest_cluster`` the size of the smallest one.
    The result is quadratic in the size of a cluster. It is meant for jobs whose output is these
    pairs; scoring works from the memberships instead.
    """
    members = deduplicate_memberships(memberships)
    with_sizes = materialize(
        join_aggregate(
            members, compute_group_sizes(members, ["cluster_id"]), "cluster_id"
        )
    )
    return (
        pairs_within(
            with_sizes, ["cluster_id"], {"user_id": "neighbor_id", "rows": "same_rows"}
        )
        .groupBy(
            F.least(*PAIR_KEY).alias("user_id"),
            F.greatest(*PAIR_KEY).alias("neighbor_id"),
        )
        .agg(
            F.expr("count(*) AS shared_clusters"),
            F.expr("min(rows) AS smallest_cluster"),
        )
    )


def count_cluster_pairs(memberships: DataFrame) -> int:
    """Return the row count of ``get_cluster_pairs`` without generating all pairs.

    Counting from cluster sizes includes a pair once per shared cluster. Only the few pairs that
    share at least two clusters are generated, so that their duplicates can be subtracted.
    """
    members = materialize(deduplicate_memberships(memberships))
    overlaps = fanout_join(members, members.toDF("later_id", "user_id"), ["user_id"])
    overlaps = materialize(overlaps.filter("cluster_id < later_id"))
    overlap_pairs = pairs_within(
        overlaps, ["cluster_id", "later_id"], {"user_id": "neighbor_id"}
    )
    duplicate_count = overlap_pairs.select(*PAIR_KEY, "later_id").distinct().count()
    sizes = compute_group_sizes(members, ["cluster_id"])
    return (
        sizes.selectExpr("coalesce(sum(rows * (rows - 1) div 2), 0)").first()[0]
        - duplicate_count
    )


def get_cluster_neighbors(memberships: DataFrame) -> DataFrame:
    """The neighbour table of fellow members, each once however many clusters they share."""
    return symmetrize_pairs(get_cluster_pairs(memberships).select(*PAIR_KEY))


def join_neighbor_profiles(profiles: DataFrame, neighbors: DataFrame) -> DataFrame:
    """Join each row of ``neighbors`` to every ``(location_id, pref)`` of the neighbour."""
    neighbor_profiles = profiles.selectExpr(
        "user_id AS neighbor_id", "location_id", "pref"
    )
    joined = fanout_join(neighbors, neighbor_profiles, ["neighbor_id"])
    return joined.select(*neighbors.columns, "location_id", "pref")


def join_friend_profiles(profiles: DataFrame, friendships: DataFrame) -> DataFrame:
    """Join profiles to each stored friendship in both directions, including self-loops.

    For a stored edge from a to b, ``direction`` 'forward' pairs b with the profile of a and
    'reverse' pairs a with the profile of b.
    """
    edges = friendships.select("user_id", "friend_id").dropna().distinct()
    directed_edges = edges.selectExpr(
        "stack(2, 'forward', friend_id, user_id, 'reverse', user_id, friend_id)"
        " AS (direction, user_id, neighbor_id)"
    )
    return join_neighbor_profiles(profiles, materialize(directed_edges))


def join_cluster_member_profiles(
    profiles: DataFrame, memberships: DataFrame
) -> DataFrame:
    """Join each row of ``profiles`` to every ``cluster_id`` that its user belongs to."""
    joined = fanout_join(profiles, deduplicate_memberships(memberships), ["user_id"])
    return joined.select("cluster_id", *profiles.columns)


def join_cluster_peer_profiles(
    profiles: DataFrame, memberships: DataFrame
) -> DataFrame:
    """Join each user to the profile of every other member of their clusters."""
    return join_neighbor_profiles(
        profiles, materialize(get_cluster_neighbors(memberships))
    )


def find_candidate_locations(profiles: DataFrame, neighbors: DataFrame) -> DataFrame:
    """For each user with a profile, count the ``friends`` who visited each unvisited location."""
    return (
        join_neighbor_profiles(
            profiles, materialize(filter_by_users(neighbors, profiles))
        )
        .groupBy(*VISIT_KEYS)
        .agg(F.expr("count(*) AS friends"))
        .join(profiles, VISIT_KEYS, "left_anti")
    )
