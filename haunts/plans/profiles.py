"""Jobs that expose the intermediate stages between check-ins and scores for storage or inspection.

Rows with a null id are ignored throughout. Ids do not have to exist in the dimension tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from haunts.operators import neighbors, profiles, similarity
from haunts.operators.graph import union_all
from haunts.session import run_concurrently
from haunts.sources.network import Network
from haunts.sources.scratch import materialize
from haunts.sources.tables import OutputFolder


def _load_profiles_and_friends(
    spark: SparkSession, input_dir: str
) -> tuple[DataFrame, DataFrame]:
    network = Network(spark, input_dir)
    return (
        profiles.preference_profiles(network.checkins),
        neighbors.get_friend_neighbors(network.friendships),
    )


def build_preference_profiles(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ``profiles`` table: each user's visit count and share of visits per place."""
    visit_counts = profiles.count_visits(Network(spark, input_dir).checkins)
    table = OutputFolder(spark, output_dir).table("profiles")
    return table.write(profiles.normalize_preferences(visit_counts))


def friend_neighbors(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each user's distinct friends, treating friendships as undirected edges."""
    return neighbors.get_friend_neighbors(Network(spark, input_dir).friendships)


def friend_profiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join users to their friends' profiles in both edge directions ('forward' and 'reverse')."""
    network = Network(spark, input_dir)
    user_profiles = profiles.preference_profiles(network.checkins)
    return neighbors.join_friend_profiles(user_profiles, network.friendships)


def cluster_member_profiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join each cluster membership to the member's full profile, without averaging."""
    network = Network(spark, input_dir)
    user_profiles = profiles.preference_profiles(network.checkins).drop("visits")
    return neighbors.join_cluster_member_profiles(user_profiles, network.memberships)


def cluster_peer_profiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join each user to the profile of every other member of their clusters, once per peer."""
    network = Network(spark, input_dir)
    user_profiles = profiles.preference_profiles(network.checkins)
    return neighbors.join_cluster_peer_profiles(user_profiles, network.memberships)


def pack_profiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Nest each active user's profile and the profiles of their friends in one record."""
    return profiles.pack_profiles(*_load_profiles_and_friends(spark, input_dir))


def candidate_locations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each active user's unvisited places, with the number of friends who visited each."""
    return neighbors.find_candidate_locations(
        *_load_profiles_and_friends(spark, input_dir)
    )


def neighbor_similarity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute profile similarity between friends and between cluster peers.

    ``similarity`` is the cosine similarity of the two profiles. ``contributes`` is true if the
    neighbor has visited a place that the user has not.
    """
    network = Network(spark, input_dir)
    user_profiles = profiles.preference_profiles(network.checkins)
    friends = neighbors.get_friend_neighbors(network.friendships)
    friend_similarities, peer_similarities = run_concurrently(
        spark,
        lambda: materialize(similarity.neighbor_similarity(user_profiles, friends)),
        lambda: similarity.compute_peer_similarity(user_profiles, network.memberships),
    )
    pairs_by_flow = {"friends": friend_similarities, "clusters": peer_similarities}
    labeled_pairs = [
        pairs.selectExpr(f"'{flow}' AS flow", "*")
        for flow, pairs in pairs_by_flow.items()
    ]
    return union_all(labeled_pairs).drop("neighbor_places")


def similarity_mass(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each active user's profile norm and the denominator of their friend-based scores.

    The denominator, ``mass``, is the total similarity of the friends who have visited a place that
    the user has not.
    """
    user_profiles, friends = _load_profiles_and_friends(spark, input_dir)
    similarity_sums = similarity.sum_similarities(
        similarity.neighbor_similarity(user_profiles, friends)
    )
    norms = profiles.compute_profile_norms(user_profiles).drop("places")
    return norms.join(similarity_sums, "user_id", "left").fillna(
        0, ["contributors", "mass"]
    )
