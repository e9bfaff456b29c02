"""Compute incremental updates to stored tables from a batch of new events.

Each function fetches only the stored rows that the batch affects and returns only the rows to
merge, so its cost scales with the batch size.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haunts.functions.geo import valid_position
from haunts.operators.offers import MAX_LOCATIONS_PER_PACK
from haunts.operators.profiles import (
    VISIT_KEYS,
    drop_null_ids,
    normalize_preferences,
    count_visits,
)
from haunts.operators.scoring import score_candidates
from haunts.operators.skew import (
    materialize_with_stats,
    measure_load,
    shuffle_and_explode,
)
from haunts.sources.scratch import materialize

LINK_KEYS = ["user_id", "friend_id"]

# Looks up the stored rows that match a DataFrame of keys, like ``Table.read``.
FetchFn = Callable[[DataFrame], DataFrame]


def updated_profiles(checkins: DataFrame, stored: FetchFn | None = None) -> DataFrame:
    """Return full profiles, with ``visits`` and ``last_ts``, for the users in the new ``checkins``.

    ``stored`` fetches the profiles from before those check-ins, with the same schema.
    """
    visits = drop_null_ids(checkins).selectExpr(
        *VISIT_KEYS, "1L AS visits", "ts AS last_ts"
    )
    if stored is not None:
        visits = visits.union(stored(visits.select("user_id")).select(*visits.columns))
    counts = visits.groupBy(*VISIT_KEYS).agg(
        F.expr("sum(visits) AS visits"), F.expr("max(last_ts) AS last_ts")
    )
    return normalize_preferences(materialize(counts)).select(
        *VISIT_KEYS, "visits", "pref", "last_ts"
    )


def updated_packs(checkins: DataFrame, stored: FetchFn | None = None) -> DataFrame:
    """Return ``updated_profiles`` as packs with an extra ``visits`` array, ready for scoring.

    A typical profile remains a single row whenever it is stored, fetched or shuffled.
    """
    partial_packs = count_visits(checkins).selectExpr(
        "user_id",
        "array(location_id) AS location_id",
        "array(visits) AS visits",
        "1 AS entries",
    )
    if stored is not None:
        existing = stored(drop_null_ids(checkins).select("user_id"))
        partial_packs = partial_packs.union(
            existing.select("user_id", "location_ids", "visits", "entries")
        )
    partial_packs, size_stats = materialize_with_stats(
        partial_packs, ["user_id"], "entries"
    )
    load = measure_load(
        partial_packs.groupBy("user_id").agg(F.expr("sum(entries) AS rows")), size_stats
    )
    visits, group_keys = shuffle_and_explode(
        partial_packs.drop("entries"), "user_id", ["location_id", "visits"], load
    )
    profiles = (
        visits.groupBy(*group_keys, "location_id")
        .agg(F.expr("sum(visits) AS visits"))
        .groupBy(*group_keys)
        .agg(
            F.expr("sum(visits) AS total"),
            F.expr("sort_array(collect_list(struct(visits, location_id))) AS places"),
        )
    )
    if load.hot is not None:
        total_visits = F.expr(
            "sum(aggregate(visits, 0L, (sum, more) -> sum + more)) AS whole"
        )
        hot_user_totals = (
            partial_packs.join(load.hot, "user_id", "left_semi")
            .groupBy("user_id")
            .agg(total_visits)
        )
        # Safe to broadcast: there is one row per hot user, and the number of hot users is bounded.
        profiles = profiles.join(F.broadcast(hot_user_totals), "user_id", "left")
        profiles = profiles.withColumn("total", F.coalesce("whole", "total"))
    starts_expr = f"sequence(1, size(places), {MAX_LOCATIONS_PER_PACK})"
    slices_expr = (
        f"transform({starts_expr}, at -> slice(places, at, {MAX_LOCATIONS_PER_PACK}))"
    )
    return profiles.selectExpr(
        "user_id", "total", f"explode({slices_expr}) AS places"
    ).selectExpr(
        "user_id",
        "places[0].location_id AS part",
        "places.location_id AS location_ids",
        "transform(places.visits, visits -> visits / total) AS prefs",
        "size(places) AS entries",
        "places.visits AS visits",
    )


def build_initial_links(friend_pairs: DataFrame) -> DataFrame:
    """Return the initial state of each friend pair: ``present``, with a null ``changed_at``."""
    return friend_pairs.selectExpr(
        *LINK_KEYS,
        "CAST(NULL AS timestamp_ntz) AS changed_at",
        "CAST(NULL AS bigint) AS change_id",
        "true AS present",
    )


def compute_link_updates(changes: DataFrame, stored: FetchFn) -> DataFrame:
    """Return the new state of each pair whose latest change is newer than its ``stored`` state.

    A removed friendship is kept as a tombstone row with ``present`` set to false. Its timestamp
    prevents an older, late-arriving 'add' from restoring the friendship.
    """
    latest = (
        changes.filter("user_id != friend_id AND change_type IN ('add', 'remove')")
        .groupBy(
            F.expr("least(user_id, friend_id) AS user_id"),
            F.expr("greatest(user_id, friend_id) AS friend_id"),
        )
        .agg(
            F.expr(
                "max(struct(changed_at, change_id, change_type = 'add' AS present)) AS new"
            )
        )
    )
    latest = materialize(latest)
    existing = stored(latest.select(*LINK_KEYS)).selectExpr(
        *LINK_KEYS, "struct(changed_at, change_id, present) AS old"
    )
    updates = latest.join(existing, LINK_KEYS, "left").filter(
        "old IS NULL OR new > old"
    )
    return updates.select(*LINK_KEYS, "new.*")


def compute_location_upserts(feed: DataFrame, stored: FetchFn) -> DataFrame:
    """Return the locations in ``feed`` to upsert into the ``stored`` table.

    New locations are marked 'inserted', and existing ones whose invalid position can be replaced
    are marked 'repaired'. Both use the smallest valid position reported for the location.
    """
    min_position = F.min(F.when(valid_position(), F.struct("lat", "lon")))
    reported = materialize(
        drop_null_ids(feed).groupBy("location_id").agg(min_position.alias("report"))
    )
    existing = stored(reported.select("location_id")).select(
        "location_id", valid_position().alias("usable")
    )
    return (
        reported.join(existing, "location_id", "left")
        .filter("usable IS NULL OR (NOT usable AND report IS NOT NULL)")
        .selectExpr(
            "location_id",
            "report.*",
            "if(usable IS NULL, 'inserted', 'repaired') AS status",
        )
    )


def affected_users(changed_users: DataFrame, neighbors: FetchFn) -> DataFrame:
    """Return the users whose recommendations depend on the profiles of ``changed_users``."""
    neighbor_ids = neighbors(changed_users.select("user_id")).select("neighbor_id")
    return changed_users.select("user_id").union(neighbor_ids).distinct()


def recompute_recommendations(
    users: DataFrame, fetch_profiles: FetchFn, neighbors: FetchFn, k: int
) -> DataFrame:
    """Recompute the top ``k`` for ``users``, reading only their and their neighbours' profiles."""
    edges = materialize(neighbors(users))
    required_users = edges.selectExpr("stack(2, user_id, neighbor_id) AS user_id")
    return score_candidates(
        materialize(fetch_profiles(required_users).drop("visits")), edges
    ).top(k)


def list_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff two sets of recommendations, labelling each change 'insert', 'update' or 'delete'."""
    change_type = """
        CASE WHEN old_rank IS NULL THEN 'insert' WHEN new_rank IS NULL THEN 'delete' ELSE 'update'
        END AS change_type"""
    return (
        old.selectExpr(*VISIT_KEYS, "rank AS old_rank")
        .join(new.selectExpr(*VISIT_KEYS, "rank AS new_rank"), VISIT_KEYS, "full")
        .filter("old_rank IS DISTINCT FROM new_rank")
        .selectExpr(*VISIT_KEYS, change_type, "old_rank", "new_rank")
    )
