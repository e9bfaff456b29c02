"""Link prediction: predict which members of a cluster will become friends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from haunts.learning.logistic import LogisticModel, labelled
from haunts.operators.neighbors import (
    PAIR_KEY,
    get_cluster_pairs,
    get_friend_neighbors,
    get_friend_pairs,
)
from haunts.operators.profiles import preference_profiles
from haunts.operators.similarity import compare_pairs, compare_profiles
from haunts.sources.network import Network
from haunts.sources.scratch import materialize
from haunts.sources.tables import OutputFolder

LINK_FEATURES = [
    "clusters",
    "intimacy",
    "taste",
    "mutual",
    "fewer_friends",
    "more_friends",
]


def build_peer_features(network: Network) -> DataFrame:
    """Compute ``LINK_FEATURES`` and the ``linked`` label for each user pair that shares a cluster.

    A pair's own friendship is excluded from its friend counts to avoid label leakage.
    """
    friends = materialize(get_friend_neighbors(network.friendships))
    peers = get_cluster_pairs(network.memberships)
    base_features = compare_profiles(
        peers, PAIR_KEY, preference_profiles(network.checkins)
    ).selectExpr(
        *PAIR_KEY,
        "ln(shared_clusters) AS clusters",
        "-ln(smallest_cluster) AS intimacy",
        "sqrt(zeroifnull(similarity)) AS taste",
    )
    friend_overlap = compare_pairs(
        base_features, PAIR_KEY, friends.selectExpr("*", "1D AS weight")
    )
    return labelled(friend_overlap, friends, "linked").selectExpr(
        *base_features.columns,
        "log1p(shared) AS mutual",
        "log1p(least(first_size, second_size) - int(linked)) AS fewer_friends",
        "log1p(greatest(first_size, second_size) - int(linked)) AS more_friends",
        "linked",
    )


def predict_new_friendships(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score non-friend pairs that share a cluster with a model trained on existing friendships.

    The model weights are written to ``friendship_model``. ``added`` indicates whether the pair is
    later linked in the friendship changes, which are held out from training.
    """
    network = Network(spark, input_dir)
    features = materialize(build_peer_features(network))
    model = LogisticModel.fit(features, LINK_FEATURES, "linked")
    OutputFolder(spark, output_dir).table("friendship_model").write(
        model.to_table(spark)
    )

    predictions = features.filter("NOT linked").select(
        *PAIR_KEY, model.probability().alias("probability")
    )
    added_pairs = get_friend_pairs(
        network.friendship_changes.filter("change_type = 'add'")
    ).toDF(*PAIR_KEY)
    return labelled(predictions, added_pairs, "added").withColumnRenamed(
        "neighbor_id", "other_id"
    )
