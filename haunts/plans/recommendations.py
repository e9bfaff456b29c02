"""Jobs that recommend places to users. Scores are defined in ``haunts.operators.scoring``.

Rows with a null id are ignored. Ids do not have to be declared (present in the dimension tables)
unless a job says otherwise.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haunts.functions.geo import distance_km, valid_position
from haunts.functions.ordering import score_desc_order
from haunts.operators.graph import CLUSTER, LOCATION, USER, preview
from haunts.operators.matching import allocate
from haunts.operators.nearest import nearest_users
from haunts.operators.neighbors import (
    count_friends,
    get_friend_neighbors,
    join_neighbor_profiles,
)
from haunts.operators.offers import materialize_packs
from haunts.operators.ordered import top_k
from haunts.operators.places import score_similar_places
from haunts.operators.profiles import (
    VISIT_KEYS,
    build_decayed_profiles,
    build_profiles_with_stats,
    normalize_preferences,
    preference_profiles,
    count_visits,
)
from haunts.operators.propagation import diffuse_preferences
from haunts.operators.scoring import (
    DEFAULT_TOP_K,
    Candidates,
    collect_recommendation_lists,
    cluster_candidates,
    friend_candidates,
    rank_recommendations,
    score_candidates,
    get_top_recommendations,
)
from haunts.operators.sequences import last_positions
from haunts.operators.skew import join_aggregate
from haunts.plans.graph import build_declared_graph, get_graph_tables
from haunts.session import run_concurrently
from haunts.sources.network import Network
from haunts.sources.scratch import materialize
from haunts.sources.tables import OutputFolder, Table

logger = logging.getLogger(__name__)


def _score_friend_candidates(network: Network) -> Candidates:
    profiles, profile_stats = build_profiles_with_stats(network.checkins)
    return friend_candidates(profiles, network.friendships, profile_stats)


def recommend_from_friends(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank every place that a user's friends have visited and the user has not.

    Friends are weighted by profile similarity. Overwrites the ``friend_recommendations`` table.
    """
    ranked = _score_friend_candidates(Network(spark, input_dir)).ranked()
    return OutputFolder(spark, output_dir).table("friend_recommendations").write(ranked)


def recommend_from_clusters(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank every place that a user's cluster peers have visited and the user has not.

    Peers are weighted by profile similarity. Clusters can be of any size: when thousands of members
    share a place, they are aggregated instead of joined pairwise, which yields the same scores.
    Overwrites the ``cluster_recommendations`` table.
    """
    network = Network(spark, input_dir)
    profiles, profile_stats = build_profiles_with_stats(network.checkins)
    ranked = cluster_candidates(profiles, network.memberships, profile_stats).ranked()
    return (
        OutputFolder(spark, output_dir).table("cluster_recommendations").write(ranked)
    )


def recommend_top_from_clusters(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Compute only the top ``k`` results of ``recommend_from_clusters`` for each user.

    The full ranking has a row for every member and place of a cluster, which is too expensive for
    very large clusters. This job gets the same top results by pruning candidates that cannot reach
    the top ``k``. Overwrites the ``top_cluster_recommendations`` table.
    """
    network = Network(spark, input_dir)
    profiles, profile_stats = build_profiles_with_stats(network.checkins)
    top_recommendations = cluster_candidates(
        profiles, network.memberships, profile_stats
    ).top(k)
    return (
        OutputFolder(spark, output_dir)
        .table("top_cluster_recommendations")
        .write(top_recommendations)
    )


def recommend_from_everyone(
    spark: SparkSession, input_dir: str, *, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Recommend ``k`` places using all other users as neighbors, weighted by profile similarity.

    The scores are exactly those of a single cluster containing every user. They require only
    check-ins, and serve as the baseline for evaluating the friend and cluster recommenders.
    """
    profiles, profile_stats = build_profiles_with_stats(
        Network(spark, input_dir).checkins
    )
    global_memberships = profiles.selectExpr("user_id", "0L AS cluster_id")
    return cluster_candidates(profiles, global_memberships, profile_stats).top(k)


def recommend_from_all_neighbors(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank unvisited places using the deduplicated union of friends and cluster peers."""
    network = Network(spark, input_dir)
    profiles, profile_stats = build_profiles_with_stats(network.checkins)
    friends = get_friend_neighbors(network.friendships)
    return score_candidates(
        profiles, friends, network.memberships, profile_stats
    ).ranked()


def run_both_recommenders(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    watched_user: int = 1,
) -> DataFrame:
    """Build the declared graph and the profiles, then run the friend and cluster recommenders.

    Each stage is written to a table that the next stage reads. Once all stages finish, a row with
    the number of outgoing friendship edges of ``watched_user`` is appended to the ``runs`` table.
    A restart before that point reuses the completed stages; a later one starts a new run.
    """
    graph = build_declared_graph(Network(spark, input_dir), in_place=True)
    output = OutputFolder(spark, output_dir)
    runs_table = output.table("runs")
    run_id = runs_table.last_batch() + 1

    def read_or_compute(table: Table, compute: Callable[[], DataFrame]) -> DataFrame:
        return table.read() if table.has(run_id) else table.write(compute(), run_id)

    vertex_table, edge_table = get_graph_tables(output)
    read_or_compute(vertex_table, lambda: graph.vertices)
    edges = read_or_compute(edge_table, lambda: graph.edges)

    def select_edges(src_kind: str, dst_kind: str, *column_names: str) -> DataFrame:
        matching_edges = edges.filter(
            f"src_kind = '{src_kind}' AND dst_kind = '{dst_kind}'"
        )
        return matching_edges.select("src_id", "dst_id").toDF(*column_names)

    checkins = select_edges(LOCATION, USER, "location_id", "user_id")
    friendships = select_edges(USER, USER, "user_id", "friend_id")
    memberships = select_edges(USER, CLUSTER, "user_id", "cluster_id")
    profiles = read_or_compute(
        output.table("profiles"), lambda: normalize_preferences(count_visits(checkins))
    )
    packed_profiles = materialize_packs(profiles, ["user_id"])

    def run_recommender(
        table_name: str, find_candidates: Callable[..., Candidates], relation: DataFrame
    ) -> DataFrame:
        return read_or_compute(
            output.table(table_name),
            lambda: find_candidates(packed_profiles, relation).ranked(),
        )

    friend_recommendations, cluster_recommendations = run_concurrently(
        spark,
        lambda: run_recommender(
            "friend_recommendations", friend_candidates, friendships
        ),
        lambda: run_recommender(
            "cluster_recommendations", cluster_candidates, memberships
        ),
    )

    out_degree = friendships.filter(F.col("user_id") == watched_user).count()
    logger.info("%d stored friendships start at user %d", out_degree, watched_user)
    run_summary = {
        "run": run_id,
        "watched_user": watched_user,
        "friendships": out_degree,
    }
    runs_table.append(
        spark.createDataFrame(pa.Table.from_pylist([run_summary])), run_id
    )
    return friend_recommendations.selectExpr("'friends' AS flow", "*").union(
        cluster_recommendations.selectExpr("'clusters' AS flow", "*")
    )


def publish_top_recommendations(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Publish each user's top ``k`` friend recommendations to the ``serving`` table.

    Only declared users and places are included, but ``candidates`` counts all of the user's
    candidates, declared or not. Readers see the previous version until the new one is complete.
    """
    network = Network(spark, input_dir)
    scores = materialize(_score_friend_candidates(network).scores())
    servable_scores = scores.join(network.locations, "location_id", "left_semi")
    candidate_counts = scores.groupBy("user_id").agg(F.expr("count(*) AS candidates"))
    serving = (
        network.users.join(
            collect_recommendation_lists(get_top_recommendations(servable_scores, k)),
            "user_id",
            "left",
        )
        .join(candidate_counts, "user_id", "left")
        .selectExpr(
            "user_id",
            "username",
            "coalesce(location_ids, array()) AS location_ids",
            "coalesce(candidates, 0) AS candidates",
        )
    )
    return OutputFolder(spark, output_dir).table("serving").write(serving)


def explain_recommendations(
    spark: SparkSession, input_dir: str, *, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Explain each of a user's top ``k`` friend recommendations that has a positive score.

    ``supporters`` counts the friends who visited the place. ``top_friend_id`` is the friend who
    contributed most to the score, and ``top_share`` is the fraction they contributed.
    """
    candidates = _score_friend_candidates(Network(spark, input_dir))
    explanations = candidates.explain(candidates.top(k).filter("score > 0"))
    return explanations.withColumnRenamed("top_neighbor_id", "top_friend_id")


def place_audience(spark: SparkSession, input_dir: str, *, k: int = 100) -> DataFrame:
    """Return the ``k`` users with the highest friend-based score for each place.

    ``audience`` counts all users with a positive score for the place.
    """
    scores = materialize(
        _score_friend_candidates(Network(spark, input_dir)).positive_scores()
    )
    audience_sizes = scores.groupBy("location_id").agg(F.expr("count(*) AS audience"))
    top_users = top_k(scores, ["location_id"], score_desc_order("score", "user_id"), k)
    return top_users.join(audience_sizes, "location_id")


def allocate_invitations(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    per_place: int = 3,
) -> DataFrame:
    """Write the ``invitations`` table, with at most one per user and ``per_place`` per place.

    Friend recommendations with a positive score are allocated greedily by descending score, with
    ties broken by user and place. ``rank`` is the place's rank among the user's recommendations.
    """
    ranked = _score_friend_candidates(Network(spark, input_dir)).ranked(
        only_positive=True
    )
    return (
        OutputFolder(spark, output_dir)
        .table("invitations")
        .write(allocate(ranked, per_place))
    )


def recommend_cold_start(
    spark: SparkSession, input_dir: str, *, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Recommend ``k`` places to declared users who have no check-ins, and therefore no profile.

    A place's score is the mean preference of the user's active friends (``source`` 'friends').
    Users with no active friends fall back to the mean over all active users ('everyone').
    """
    network = Network(spark, input_dir)
    profiles = preference_profiles(network.checkins)
    active_users = profiles.select("user_id").distinct()
    cold_start_users = network.users.select("user_id").join(
        active_users, "user_id", "left_anti"
    )
    friends = join_aggregate(
        get_friend_neighbors(network.friendships),
        cold_start_users,
        "user_id",
        "left_semi",
    )
    active_friends = materialize(
        join_aggregate(
            friends, active_users.toDF("neighbor_id"), "neighbor_id", "left_semi"
        )
    )

    friend_scores = (
        join_neighbor_profiles(
            profiles,
            join_aggregate(active_friends, count_friends(active_friends), "user_id"),
        )
        .groupBy(*VISIT_KEYS)
        .agg(F.expr("sum(pref) / max(friends) AS score"))
    )
    global_scores = profiles.groupBy("location_id").agg(
        F.expr(f"sum(pref) / {active_users.count()} AS score")
    )
    top_places = preview(
        global_scores, score_desc_order("score", "location_id"), k
    ).selectExpr("collect_list(struct(location_id, score, position AS rank))")
    fallback_recommendations = (
        cold_start_users.join(
            active_friends.select("user_id").distinct(), "user_id", "left_anti"
        )
        .withColumn("favourites", top_places.scalar())
        .selectExpr("user_id", "inline(favourites)", "'everyone' AS source")
    )
    friend_recommendations = get_top_recommendations(friend_scores, k).withColumn(
        "source", F.lit("friends")
    )
    return friend_recommendations.unionByName(fallback_recommendations)


def recommend_nearby(
    spark: SparkSession, input_dir: str, *, radius_km: float = 25.0
) -> DataFrame:
    """Rank the friend recommendations within ``radius_km`` of the user's last valid check-in.

    The distance filter does not change the scores. Users without a known position are excluded.
    """
    network = Network(spark, input_dir)
    valid_locations = network.locations.filter(valid_position())
    scores_with_coords = (
        _score_friend_candidates(network).scores().join(valid_locations, "location_id")
    )
    distance = distance_km("user_lat", "user_lon", "lat", "lon")
    nearby_scores = (
        join_aggregate(scores_with_coords, last_positions(network.checkins), "user_id")
        .select(*VISIT_KEYS, "score", distance.alias("distance_km"))
        .filter(F.col("distance_km") <= radius_km)
    )
    return rank_recommendations(nearby_scores).select(
        *VISIT_KEYS, "score", "rank", "distance_km"
    )


def recommend_time_decayed(
    spark: SparkSession,
    input_dir: str,
    *,
    half_life_days: float = 90.0,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Recommend ``k`` places from friends, halving a visit's weight every ``half_life_days``.

    Places the user has visited are always excluded, regardless of the age of the visit.
    """
    network = Network(spark, input_dir)
    profiles = build_decayed_profiles(network.checkins, half_life_days)
    return friend_candidates(profiles, network.friendships).top(k)


def recommend_from_similar_places(
    spark: SparkSession, input_dir: str, *, similar: int = 10, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Recommend ``k`` places using item-based collaborative filtering on shared visitors.

    Each visited place contributes its ``similar`` most similar places as candidates. Friendships
    and clusters are not required.
    """
    profiles = preference_profiles(Network(spark, input_dir).checkins)
    score_totals = score_similar_places(profiles, similar)
    return score_totals.combine(lambda scores: get_top_recommendations(scores, k))


def recommend_from_similar_users(
    spark: SparkSession, input_dir: str, *, similar: int = 10, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Recommend ``k`` places from each user's ``similar`` nearest neighbors by profile similarity.

    The search is exact and covers all users, with ties broken by smallest id. This works for users
    who have neither friends nor clusters.
    """
    profiles = preference_profiles(Network(spark, input_dir).checkins)
    return score_candidates(profiles, nearest_users(profiles, similar)).top(k)


def recommend_by_random_walk(
    spark: SparkSession,
    input_dir: str,
    *,
    max_error: float = 0.01,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Recommend up to ``k`` places from multi-hop friends, halving their weight at each hop.

    The score is the probability that a random walk over the friendship graph ends at the place,
    estimated to within ``max_error``. At each user, the walk stops with probability 0.5 and picks
    one of that user's check-ins.
    """
    network = Network(spark, input_dir)
    profiles = preference_profiles(network.checkins)
    friends = materialize(get_friend_neighbors(network.friendships))
    scores = (
        diffuse_preferences(profiles, friends, max_error)
        .filter("NOT visited")
        .drop("visited")
    )
    return top_k(scores, ["user_id"], [F.desc("score"), "location_id"], k)
