"""Incrementally update stored tables from batches of new events.

Applying a batch is idempotent, so an interrupted job can be rerun against the same output
directory.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haunts.operators import updates
from haunts.operators.graph import unify_edges
from haunts.operators.neighbors import get_friend_neighbors, get_friend_pairs
from haunts.operators.ordered import add_preceding_sums
from haunts.operators.profiles import VISIT_KEYS, drop_null_ids, count_visits
from haunts.operators.scoring import DEFAULT_TOP_K, score_candidates
from haunts.operators.skew import join_aggregate
from haunts.sources.feeds import DEFAULT_BATCHES, EventLog, arrival_batches
from haunts.sources.network import Network
from haunts.sources.scratch import materialize
from haunts.sources.tables import OutputFolder, Table


def merge_checkins(profiles: Table, checkins: DataFrame, batch: int) -> None:
    """Merge a batch of new check-ins into a profile table keyed by ``user_id``, once per batch id.

    A table initialized with ``updates.updated_packs`` keeps its packed (array) schema.
    """
    if not profiles.has(batch):
        read_profiles = profiles.read if profiles.exists() else None
        is_packed = read_profiles is not None and "location_ids" in profiles.columns()
        compute_updates = (
            updates.updated_packs if is_packed else updates.updated_profiles
        )
        profiles.merge(compute_updates(checkins, read_profiles), batch)


def merge_link_changes(links_table: Table, changes: DataFrame) -> None:
    """Merge friendship changes, which may arrive out of order, into a table keyed by user pair."""
    links_table.merge(updates.compute_link_updates(changes, links_table.read))


def merge_list_changes(
    lists_table: Table, changes: DataFrame, batch: int | None = None
) -> None:
    """Apply recommendation inserts, updates and deletes to a table keyed by user and location."""
    upserts = changes.filter("new_rank IS NOT NULL").selectExpr(
        *VISIT_KEYS, "new_rank AS rank"
    )
    lists_table.merge(upserts, batch, clear=changes.filter("new_rank IS NULL"))


def merge_feed_into_profiles(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Merge the check-in feed into the ``profiles`` table, counting each event exactly once.

    ``status`` compares each row with the initial load: 'inserted', 'updated' (more visits),
    'rescaled' (the user has new visits at other locations) or 'unchanged'.
    """
    network = Network(spark, input_dir)
    output = OutputFolder(spark, output_dir)
    profiles_table = output.table("profiles", key=["user_id"])
    event_log = EventLog(output, "merged_events")
    if not profiles_table.exists():
        profiles_table.write(updates.updated_profiles(network.checkins))

    feed = drop_null_ids(network.checkin_feed).drop("lat", "lon")
    for events in arrival_batches(feed, batches):
        event_log.feed(
            events, profiles_table, functools.partial(merge_checkins, profiles_table)
        )

    added_visits = count_visits(event_log.table.read()).withColumnRenamed(
        "visits", "added"
    )
    updated_users = added_visits.selectExpr("user_id", "true AS grown").distinct()
    status_expr = """
        CASE WHEN added = visits THEN 'inserted' WHEN added > 0 THEN 'updated'
             WHEN grown THEN 'rescaled' ELSE 'unchanged'
        END AS status"""
    joined = join_aggregate(
        profiles_table.read().join(added_visits, VISIT_KEYS, "left"),
        updated_users,
        "user_id",
        "left",
    )
    return joined.selectExpr(*VISIT_KEYS, "visits", "pref", status_expr)


def merge_friendship_changes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Merge friendship additions and removals into the ``links`` table; return active friendships.

    The latest change per pair, ordered by timestamp and then change id, takes precedence.
    ``changed_at`` is null for pairs that never changed.
    """
    network = Network(spark, input_dir)
    links_table = OutputFolder(spark, output_dir).table("links", key=updates.LINK_KEYS)
    if not links_table.exists():
        links_table.write(
            updates.build_initial_links(get_friend_pairs(network.friendships))
        )
    for changes in arrival_batches(network.friendship_changes, batches):
        merge_link_changes(links_table, changes)
    return links_table.read().filter("present").select(*updates.LINK_KEYS, "changed_at")


def upsert_locations(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert the feed's new locations into the ``locations`` table and repair invalid coordinates.

    ``status`` is 'inserted', 'repaired' or 'kept'. Valid stored coordinates are never overwritten.
    """
    network = Network(spark, input_dir)
    locations_table = OutputFolder(spark, output_dir).table(
        "locations", key=["location_id"]
    )
    if not locations_table.exists():
        locations_table.write(network.locations.withColumn("status", F.lit("kept")))
    locations_table.merge(
        updates.compute_location_upserts(network.checkin_feed, locations_table.read)
    )
    return locations_table.read()


def refresh_recommendations(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Refresh the top ``k`` recommendations in ``lists`` from the feed and return the changes.

    The first run initializes the lists from the check-ins alone. After that, each run ingests the
    events not yet processed for this output directory and rescores only their users and those
    users' friends. The diff is written to ``list_changes`` before it is merged, so the lists never
    revert to an earlier state. A run without new events leaves the lists unchanged and returns the
    previous diff.
    """
    network = Network(spark, input_dir)
    output = OutputFolder(spark, output_dir)
    profiles_table, friends_table = (
        output.table(name, key=["user_id"]) for name in ("profiles", "friends")
    )
    lists_table = output.table("lists", key=VISIT_KEYS)
    changes_table = output.table("list_changes")
    if not lists_table.exists():
        candidates = score_candidates(
            profiles_table.write(updates.updated_packs(network.checkins)),
            friends_table.write(get_friend_neighbors(network.friendships)),
        )
        lists_table.write(candidates.top(k).drop("score"))

    def process_batch(events: DataFrame, batch_id: int) -> None:
        if changes_table.exists() and events.isEmpty():
            merge_list_changes(lists_table, changes_table.read().limit(0), batch_id)
            return
        if not changes_table.has(batch_id):
            merge_checkins(profiles_table, events, batch_id)
            affected_users = materialize(
                updates.affected_users(events, friends_table.read)
            )
            new_lists = updates.recompute_recommendations(
                affected_users, profiles_table.read, friends_table.read, k
            )
            changes_table.write(
                updates.list_changes(lists_table.read(affected_users), new_lists),
                batch_id,
            )
        merge_list_changes(lists_table, changes_table.read(), batch_id)

    feed = drop_null_ids(network.checkin_feed).drop("lat", "lon")
    EventLog(output, "merged_events").feed(feed, lists_table, process_batch)
    return changes_table.read()


def export_numbered_graph(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export users, locations and clusters with contiguous ids, for graph tools that require them.

    ``vertex_numbers`` assigns every edge endpoint a surrogate id starting at 0, ordered by kind and
    id. New vertices from the feed continue the sequence, so existing ids are stable. Returns
    ``numbered_edges``, which counts the ``edges`` per ``src`` and ``dst``, each event exactly once.
    """
    network = Network(spark, input_dir)
    output = OutputFolder(spark, output_dir)
    vertex_ids_table = output.table("vertex_numbers", key=["id", "kind"])
    edges_table = output.table("numbered_edges", key=["dst", "src"])
    endpoint_cols = ["src_kind", "src_id", "dst_kind", "dst_id"]

    def merge_edges(edges: DataFrame, batch_id: int) -> None:
        edge_counts = materialize(
            edges.groupBy(*endpoint_cols).agg(F.expr("count(*) AS edges"))
        )
        vertices = new_vertices = edge_counts.selectExpr(
            f"stack(2, {', '.join(endpoint_cols)}) AS (kind, id)"
        ).distinct()
        id_offset = 0
        if vertex_ids_table.exists():
            new_vertices = vertices.join(
                vertex_ids_table.read(vertices), vertices.columns, "left_anti"
            )
            id_offset = vertex_ids_table.read().count()
        single_group = materialize(new_vertices.selectExpr("0 AS all", "*"))
        indexed_vertices = add_preceding_sums(
            single_group, ["all"], new_vertices.columns, {"earlier": F.lit(1)}
        )
        vertex_ids_table.merge(
            indexed_vertices.selectExpr(
                "kind", "id", f"{id_offset}L + earlier AS number"
            ),
            batch_id,
        )

        id_mapping = materialize(vertex_ids_table.read(vertices))
        for endpoint in ("src", "dst"):
            join_keys = [f"{endpoint}_kind", f"{endpoint}_id"]
            edge_counts = edge_counts.join(
                id_mapping.toDF(*join_keys, endpoint), join_keys
            )
        if edges_table.exists():
            edge_counts = edge_counts.unionByName(
                edges_table.read(edge_counts.select(*edges_table.key))
            )
        totals = edge_counts.groupBy("src", "dst", *endpoint_cols).agg(
            F.expr("sum(edges) AS edges")
        )
        edges_table.merge(totals, batch_id)

    if not edges_table.exists():
        merge_edges(
            unify_edges(network.checkins, network.friendships, network.memberships), 0
        )
    EventLog(output, "merged_events").feed(
        drop_null_ids(network.checkin_feed).drop("lat", "lon"),
        edges_table,
        lambda events, batch_id: merge_edges(unify_edges(checkins=events), batch_id),
    )
    return edges_table.read()
