"""Learn small clusters of users with similar preferences and generate recommendations from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haunts.functions.ordering import score_desc_order
from haunts.operators.ordered import rank_within_groups, top_k
from haunts.operators.profiles import (
    preference_profiles,
    l2_normalize_profiles,
    count_visitors,
)
from haunts.operators.scoring import (
    DEFAULT_TOP_K,
    collect_recommendation_lists,
    cluster_candidates,
)
from haunts.operators.skew import compute_group_sizes, join_aggregate
from haunts.plans.social import write_clustering
from haunts.sources.network import Network
from haunts.sources.scratch import materialize
from haunts.sources.tables import OutputFolder

MAX_MEMBERS = 50
REFINEMENT_ITERATIONS = 2
# Clusters smaller than this are penalized, so they tend to be absorbed by other clusters.
MIN_VIABLE_MEMBERS = 12
# Added to each centroid's norm to down-weight centroids supported by little data.
SHRINKAGE = 4


def cluster_users(
    unit_profiles: DataFrame, max_members: int, iterations: int = REFINEMENT_ITERATIONS
) -> DataFrame:
    """Assign a ``cluster_id`` to every user in the materialized, L2-normalized ``unit_profiles``.

    This is spherical k-means in which each place, like each user, belongs to one cluster, so an
    iteration is linear in the number of visits regardless of the number of clusters. Each user's
    initial label is a popular place from their profile. Finally, clusters larger than
    ``max_members`` are split into equal parts in order of decreasing similarity to the centroid.
    A cluster's id is its smallest ``user_id``.
    """
    initial_scores = join_aggregate(
        unit_profiles, count_visitors(unit_profiles), "location_id"
    ).selectExpr(
        "user_id",
        "location_id AS label",
        f"weight * visitors / (visitors + {max_members}) AS fit",
    )
    labels = materialize(_select_best_label(initial_scores, "user_id"))
    for _ in range(iterations):
        labels = materialize(_refine_labels(unit_profiles, labels))

    ranked = rank_within_groups(labels, ["label"], score_desc_order("fit", "user_id"))
    subclusters = materialize(
        join_aggregate(
            ranked, compute_group_sizes(labels, ["label"]), "label"
        ).selectExpr(
            "user_id",
            "label",
            f"(rank - 1) * ceil(rows / {max_members}) div rows AS part",
        )
    )
    cluster_ids = subclusters.groupBy("label", "part").agg(
        F.expr("min(user_id) AS cluster_id")
    )
    return subclusters.join(cluster_ids, ["label", "part"]).select(
        "user_id", "cluster_id"
    )


def _select_best_label(options: DataFrame, key_col: str) -> DataFrame:
    return top_k(options, [key_col], score_desc_order("fit", "label"), 1).drop("rank")


def _refine_labels(unit_profiles: DataFrame, labels: DataFrame) -> DataFrame:
    """Assign each place to its highest-weight cluster, then each user to the nearest cluster."""
    centroids = (
        unit_profiles.join(labels.select("user_id", "label"), "user_id")
        .groupBy("location_id", "label")
        .agg(F.expr("sum(weight) AS fit"))
    )
    place_labels = materialize(_select_best_label(centroids, "location_id"))
    norms = place_labels.groupBy("label").agg(F.expr("sqrt(sum(fit * fit)) AS length"))
    cluster_stats = norms.join(compute_group_sizes(labels, ["label"]), "label")
    scaled_centroids = join_aggregate(place_labels, cluster_stats, "label").selectExpr(
        "location_id",
        "label",
        f"fit / (length + {SHRINKAGE}) * least(rows / {MIN_VIABLE_MEMBERS}, 1) AS pull",
    )
    candidates = (
        unit_profiles.join(scaled_centroids, "location_id")
        .groupBy("user_id", "label")
        .agg(F.expr("sum(weight * pull) AS fit"))
    )
    return _select_best_label(candidates, "user_id")


def learn_user_clusters(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    max_members: int = MAX_MEMBERS,
) -> DataFrame:
    """Cluster all active users by preference and write ``clusters`` and ``memberships``.

    ``cohesion`` is a user's mean similarity to the other members, computed from the cluster's
    summed profile rather than pairwise.
    """
    unit_profiles = materialize(
        l2_normalize_profiles(preference_profiles(Network(spark, input_dir).checkins))
    )
    members = write_clustering(
        OutputFolder(spark, output_dir), cluster_users(unit_profiles, max_members)
    )
    cluster_weight_sql = "sum(weight) OVER (PARTITION BY cluster_id, location_id)"
    return (
        unit_profiles.join(members, "user_id")
        .withColumn("overlap", F.expr(f"weight * ({cluster_weight_sql} - weight)"))
        .groupBy(*members.columns)
        .agg(F.expr("sum(overlap) / greatest(members - 1, 1) AS cohesion"))
    )


def recommend_from_learned_clusters(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    max_members: int = MAX_MEMBERS,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Learn clusters from check-ins alone, then run the cluster recommender on them.

    Writes ``clusters``, ``memberships`` and ``lists``, which holds the top ``k`` recommendations
    for every active user.
    """
    output = OutputFolder(spark, output_dir)
    profiles = preference_profiles(Network(spark, input_dir).checkins)
    assignments = cluster_users(
        materialize(l2_normalize_profiles(profiles)), max_members
    )
    memberships = write_clustering(output, assignments).drop("members")
    recommendations = collect_recommendation_lists(
        cluster_candidates(profiles, memberships).top(k)
    )
    return output.table("lists").write(
        memberships.join(recommendations, "user_id", "left").selectExpr(
            "user_id", "cluster_id", "coalesce(location_ids, array()) AS location_ids"
        )
    )
