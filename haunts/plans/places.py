"""Location analytics jobs based on check-ins and coordinates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haunts.functions.geo import distance_km, valid_position
from haunts.functions.times import SECONDS_PER_HOUR
from haunts.operators.box_tree import nearest_places
from haunts.operators.cores import core_numbers
from haunts.operators.graph import union_all
from haunts.operators.itemsets import mine_association_rules
from haunts.operators.medoids import find_medoids
from haunts.operators.neighbors import get_friend_neighbors
from haunts.operators.ordered import top_k
from haunts.operators.places import place_similarities
from haunts.operators.profiles import VISIT_KEYS, count_visits, get_distinct_visits
from haunts.operators.propagation import mutual_authority
from haunts.operators.quadtree import visit_map
from haunts.operators.sequences import consecutive_checkins
from haunts.operators.similarity import count_shared
from haunts.operators.spatial import find_pairs_within_radius, run_dbscan
from haunts.sources.network import Network
from haunts.sources.scratch import materialize
from haunts.sources.tables import OutputFolder

# Distances that differ by at most this tolerance are treated as ties.
TIE_TOLERANCE_M = 0.001


class AnonymityThresholdError(RuntimeError):
    """Raised when a visit map cell has too few distinct visitors to be published."""


def similar_places(spark: SparkSession, input_dir: str, *, k: int = 10) -> DataFrame:
    """Return the top ``k`` similar locations for each location, by cosine similarity of visitors.

    ``similarity`` is the shared visitor count divided by the geometric mean of the visitor counts.
    """
    return place_similarities(
        materialize(get_distinct_visits(Network(spark, input_dir).checkins)), k
    )


def next_place_transitions(
    spark: SparkSession, input_dir: str, *, max_gap_hours: float = 3.0, k: int = 5
) -> DataFrame:
    """Return the ``k`` most frequent next locations for each location.

    A transition is two consecutive check-ins by a user at different locations within
    ``max_gap_hours``. ``share`` is the fraction of all transitions from the location, including
    those outside the top ``k``.
    """
    checkin_pairs = consecutive_checkins(
        Network(spark, input_dir).checkins, ["location_id"]
    )
    transitions = materialize(
        checkin_pairs.filter(F.col("seconds") <= max_gap_hours * SECONDS_PER_HOUR)
        .selectExpr("previous.location_id AS location_id", "location_id AS next_id")
        .filter("location_id != next_id")
        .groupBy("location_id", "next_id")
        .agg(F.expr("count(*) AS moves"))
    )
    departures = transitions.groupBy("location_id").agg(
        F.expr("sum(moves) AS departures")
    )
    return (
        top_k(transitions, ["location_id"], [F.desc("moves"), "next_id"], k)
        .join(departures, "location_id")
        .selectExpr(
            "location_id", "next_id", "moves", "moves / departures AS share", "rank"
        )
    )


def impossible_travel(
    spark: SparkSession,
    input_dir: str,
    *,
    min_km: float = 100.0,
    max_kmh: float = 1000.0,
) -> DataFrame:
    """Detect fake or mislocated check-ins, which would distort profiles.

    Returns consecutive check-ins by a user that are more than ``min_km`` apart and imply a speed
    above ``max_kmh``. Only check-ins with a timestamp and valid coordinates are considered.
    """
    valid_checkins = Network(spark, input_dir).checkins.filter(valid_position())
    distance = F.col("distance_km")
    return (
        consecutive_checkins(valid_checkins, ["location_id", "lat", "lon"])
        .withColumn(
            "distance_km", distance_km("previous.lat", "previous.lon", "lat", "lon")
        )
        .filter(
            (distance > min_km)
            & (distance * SECONDS_PER_HOUR > max_kmh * F.col("seconds"))
        )
        .selectExpr(
            "user_id",
            "previous.ts AS from_ts",
            "previous.location_id AS from_location_id",
            "ts AS to_ts",
            "location_id AS to_location_id",
            "distance_km",
        )
    )


def duplicate_places(
    spark: SparkSession, input_dir: str, *, radius_m: float = 25.0
) -> DataFrame:
    """Find candidate duplicates: pairs of declared locations within ``radius_m`` of each other.

    ``shared_visitors`` counts the users who checked in at both.
    """
    network = Network(spark, input_dir)
    pairs = find_pairs_within_radius(network.locations, radius_m / 1000).selectExpr(
        "location_id", "other_id", "distance_km * 1000 AS distance_m"
    )
    visitors = materialize(get_distinct_visits(network.checkins)).select(
        "location_id", "user_id"
    )
    return count_shared(pairs, ["location_id", "other_id"], visitors, "shared_visitors")


def canonical_places(
    spark: SparkSession, input_dir: str, *, radius_m: float = 25.0
) -> DataFrame:
    """Map each declared location to a canonical ``venue_id``, to combine visits across duplicates.

    A venue is a connected component of locations linked by distances of at most ``radius_m``,
    identified by its minimum location id. Unlike ``duplicate_places``, the result has one row per
    location.
    """
    locations = Network(spark, input_dir).locations
    venues = run_dbscan(locations, radius_m / 1000, min_places=1)
    return locations.join(venues, "location_id", "left").selectExpr(
        "location_id", "coalesce(cluster_id, location_id) AS venue_id"
    )


def place_authority(
    spark: SparkSession, input_dir: str, *, steps: int = 10
) -> DataFrame:
    """Compute authority scores for locations and hub scores for users.

    Runs HITS (hubs and authorities) on distinct visits for exactly ``steps`` iterations.
    """
    return mutual_authority(
        materialize(get_distinct_visits(Network(spark, input_dir).checkins)), steps
    )


def place_hotspots(
    spark: SparkSession, input_dir: str, *, radius_m: float = 200.0, min_places: int = 5
) -> DataFrame:
    """Cluster locations into hotspots using DBSCAN with great-circle distance.

    A location with at least ``min_places`` within ``radius_m`` is 'core', one near a core location
    is 'border' and the rest are 'noise'. A hotspot is identified by its minimum core location id.
    """
    hotspots = run_dbscan(
        Network(spark, input_dir).locations, radius_m / 1000, min_places
    )
    return hotspots.withColumnRenamed("cluster_id", "hotspot_id")


def infer_homes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Infer each user's home location and their activity radius around it.

    A user's ``points`` are their check-ins at declared locations with valid coordinates. Users with
    none fall back to their friends' check-in-based homes; ``source`` records which was used. The
    home is the medoid (the point with the minimum mean distance to all points), and ``radius_km``
    is the root mean square distance of the points from it.
    """
    network = Network(spark, input_dir)
    visits = count_visits(network.checkins).withColumnRenamed("visits", "points")
    checkin_homes = materialize(
        find_medoids(
            visits.join(network.locations.filter(valid_position()), "location_id")
        )
    )
    unresolved_user_edges = get_friend_neighbors(network.friendships).join(
        checkin_homes, "user_id", "left_anti"
    )
    friend_homes = unresolved_user_edges.join(
        checkin_homes.withColumnRenamed("user_id", "neighbor_id"), "neighbor_id"
    )
    fallback_homes = find_medoids(
        friend_homes.groupBy(*VISIT_KEYS, "lat", "lon").agg(
            F.expr("count(*) AS points")
        )
    )
    homes = checkin_homes.withColumn("source", F.lit("checkins")).union(
        fallback_homes.selectExpr("*", "'friends'")
    )
    return homes.select(*VISIT_KEYS, "source", "points", "radius_km")


def visit_cores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the k-core decomposition of the bipartite user-location graph.

    A user and a location are linked if the user has checked in there. ``core`` is the largest k for
    which the vertex is in a subgraph where every vertex has at least k ``links``. Filter on it to
    select users and locations with enough history to be compared.
    """
    return core_numbers(
        materialize(get_distinct_visits(Network(spark, input_dir).checkins))
    )


def mine_place_rules(
    spark: SparkSession,
    input_dir: str,
    *,
    min_visitors: int = 5,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Mine association rules: users who visit all of ``given_ids`` also visit ``location_id``.

    A rule needs a support of at least ``min_visitors`` users and a confidence of at least
    ``min_confidence``. Antecedents can be any size, and redundant rules are not pruned. ``lift`` is
    the confidence divided by the fraction of all users who visited ``location_id``.
    """
    distinct_visits = materialize(
        get_distinct_visits(Network(spark, input_dir).checkins)
    )
    return mine_association_rules(distinct_visits, min_visitors, min_confidence)


def publish_visit_map(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    min_visitors: int = 5,
    finest_level: int = 18,
) -> DataFrame:
    """Write the ``visit_map`` table: check-ins aggregated by quadtree cell, without user ids.

    Cells are fine in dense areas and coarse elsewhere, so that each has at least ``min_visitors``
    distinct users (k-anonymity); nothing is written if any cell falls short. Each check-in counts
    in only one cell, based on its own valid coordinates. Check-ins that cannot meet the threshold
    even in the root cell, which covers the whole world, are suppressed.
    """
    cells = visit_map(Network(spark, input_dir).checkins, min_visitors, finest_level)
    if not cells.filter(F.col("visitors") < min_visitors).isEmpty():
        raise AnonymityThresholdError(
            f"a cell of the map has fewer than {min_visitors} visitors"
        )
    return OutputFolder(spark, output_dir).table("visit_map").write(cells)


def repair_checkin_places(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    radius_m: float = 25.0,
) -> DataFrame:
    """Reassign orphan check-ins, which have a user but no declared location, to the nearest one.

    Returns the ``repairs`` table, with one row per orphan and the declared location nearest to its
    coordinates. ``status`` is 'repaired' within ``radius_m``, 'too_far' beyond it, or 'unlocated'
    if the check-in or every location lacks valid coordinates. The ``checkins`` table holds all
    check-ins, with ``location_id`` updated only for the repaired ones.
    """
    network = Network(spark, input_dir)
    output = OutputFolder(spark, output_dir)
    declared_locations = network.locations.selectExpr("location_id", "true AS declared")
    checkins = network.checkins.join(declared_locations, "location_id", "left")
    is_orphan = F.expr("user_id IS NOT NULL AND declared IS NULL")
    orphans = materialize(checkins.filter(is_orphan))
    nearest_locations = materialize(
        nearest_places(orphans, network.locations, TIE_TOLERANCE_M / 1000)
    )
    classified_orphans = orphans.join(
        nearest_locations, ["lat", "lon"], "left"
    ).selectExpr(
        "*",
        "distance_km * 1000 AS distance_m",
        f"CASE WHEN distance_m <= {radius_m}D THEN 'repaired'"
        " WHEN nearest_id IS NULL THEN 'unlocated' ELSE 'too_far' END AS status",
    )
    resolved_location_id = F.expr("if(status = 'repaired', nearest_id, location_id)")
    checkin_dfs = checkins.filter(~is_orphan), classified_orphans.withColumn(
        "location_id", resolved_location_id
    )
    output.table("checkins").write(
        union_all(checkin_dfs).select(*network.checkins.columns)
    )
    repairs = classified_orphans.select(
        "user_id", "ts", "location_id", "nearest_id", "distance_m", "status"
    )
    return output.table("repairs").write(repairs)
