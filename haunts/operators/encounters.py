"""Find pairs of users who check in at the same time at multiple locations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haunts.functions.times import time_bucket
from haunts.operators.profiles import VISIT_KEYS, drop_null_ids_and_timestamps
from haunts.operators.skew import (
    fanout_join,
    compute_group_sizes,
    find_hot_keys,
    join_aggregate,
    measure_load,
    pairs_within,
    restrict,
)
from haunts.sources.scratch import materialize

_PLACE_SLOT_KEY = ["location_id", "slot"]
_PAIR_KEY = ["user_id", "other_id"]
_BOTH_DIRECTIONS_SQL = (
    "stack(2, user_id, other_id, other_id, user_id) AS (user_id, other_id)"
)


def find_repeated_encounters(checkins: DataFrame, max_gap_seconds: int) -> DataFrame:
    """Return pairs ``user_id < other_id`` who met at two or more ``places``, with time statistics.

    An encounter is two check-ins at one location at most ``max_gap_seconds`` apart. It takes the
    timestamp of the earlier check-in.

    A pair that meets at two locations must meet at one that is neither user's busiest. Each user's
    busiest location is therefore excluded from the self-join and only checked for candidate pairs
    found elsewhere. Hot slots (time slots with too many visitors at any other location) are also
    excluded. Their visitors become candidates only if they also share a slot at a busier location,
    which covers every pair that has no encounter at a less busy one.
    """
    visits = drop_null_ids_and_timestamps(checkins).select(
        *VISIT_KEYS, "ts", time_bucket("ts", max_gap_seconds)
    )
    visits = materialize(_drop_isolated_visits(visits).distinct())
    traffic = compute_group_sizes(visits, ["location_id"]).toDF(
        "location_id", "traffic"
    )
    visits = join_aggregate(visits, traffic, "location_id")
    busiest_locations = visits.groupBy("user_id").agg(
        F.expr("max_by(location_id, struct(traffic, location_id)) AS busiest")
    )
    visits = materialize(join_aggregate(visits, busiest_locations, "user_id"))
    within_gap = (
        f"latest >= ts OR soonest_after <= ts + INTERVAL {max_gap_seconds} SECONDS"
    )
    presence = materialize(_summarize_presence(visits.filter("location_id != busiest")))
    join_size = F.expr("double(sum(checkins)) * count(*) AS rows")
    load = measure_load(presence.groupBy(*_PLACE_SLOT_KEY).agg(join_size))
    hot_slots = None
    if load.hot is not None:
        all_presence = presence.union(
            materialize(_summarize_presence(visits.filter("location_id = busiest")))
        )
        hot_slots = _find_hot_slots(presence, all_presence)
    flagged = visits.withColumn("spared", F.expr("location_id = busiest"))
    if hot_slots is not None:
        flagged = flagged.join(hot_slots, _PLACE_SLOT_KEY, "left")
        flagged = flagged.withColumn(
            "spared", F.expr("spared OR rows IS NOT NULL")
        ).drop("rows")

    encounters = fanout_join(
        flagged.filter("NOT spared"),
        presence.drop("traffic"),
        _PLACE_SLOT_KEY,
        "1",
        load,
    )
    encounters = encounters.filter("user_id != other_id")
    encounters = materialize(
        encounters.filter(within_gap).select(*_PAIR_KEY, "location_id", "ts")
    )
    pairs = encounters.select(*_PAIR_KEY)
    if hot_slots is not None:
        pairs = pairs.union(_find_hot_slot_pairs(all_presence, hot_slots))

    pairs = materialize(pairs.selectExpr(_BOTH_DIRECTIONS_SQL).distinct())
    deferred = flagged.filter("spared").select(*VISIT_KEYS).distinct()
    candidates = fanout_join(pairs, deferred, ["user_id"]).selectExpr(
        _BOTH_DIRECTIONS_SQL, "location_id"
    )
    candidates = materialize(candidates.distinct())
    candidate_visits = materialize(
        restrict(visits.drop("busiest"), candidates.select(*VISIT_KEYS))
    )
    probes = fanout_join(candidates, candidate_visits.drop("traffic"), VISIT_KEYS)
    confirmed = probes.join(
        _summarize_presence(candidate_visits), ["other_id", *_PLACE_SLOT_KEY]
    ).filter(within_gap)
    return (
        encounters.union(confirmed.select(*encounters.columns))
        .groupBy(
            F.least(*_PAIR_KEY).alias("user_id"),
            F.greatest(*_PAIR_KEY).alias("other_id"),
        )
        .agg(
            F.expr("count(DISTINCT location_id) AS places"),
            F.expr("count(DISTINCT to_date(ts)) AS days"),
            F.expr("min(ts) AS first_ts"),
            F.expr("max(ts) AS last_ts"),
        )
        .filter("places >= 2")
    )


def _drop_isolated_visits(visits: DataFrame) -> DataFrame:
    """Drop visits with no other visit at the same location in the same or an adjacent slot.

    This removes most rows. Hot locations, which are too large for one task, are left unfiltered.
    """
    hot_keys = find_hot_keys(compute_group_sizes(visits, ["location_id"]))
    non_hot = (
        visits
        if hot_keys is None
        else visits.join(hot_keys, "location_id", "left_anti")
    )
    window_sql = "OVER (PARTITION BY location_id ORDER BY slot)"
    gap = F.expr(
        f"least(slot - lag(slot) {window_sql}, lead(slot) {window_sql} - slot)"
    )
    filtered = non_hot.withColumn("gap", gap).filter("gap <= 1").select(*visits.columns)
    return (
        filtered
        if hot_keys is None
        else filtered.unionByName(visits.join(hot_keys, "location_id", "left_semi"))
    )


def _summarize_presence(visits: DataFrame) -> DataFrame:
    """Aggregate check-in times per user, location and slot.

    ``latest`` is the user's last check-in in the slot and ``soonest_after`` is their first in the
    next slot. Together they determine whether the user checked in within the maximum gap after any
    timestamp in the slot.
    """
    stack_sql = "stack(2, slot, ts, NULL, slot - 1, NULL, ts) AS (slot, during, after)"
    location_columns = ["location_id", "traffic"]
    return (
        visits.selectExpr("user_id AS other_id", *location_columns, stack_sql)
        .groupBy("other_id", *location_columns, "slot")
        .agg(
            F.expr("max(during) AS latest"),
            F.expr("min(after) AS soonest_after"),
            F.expr("count(during) AS checkins"),
        )
    )


def _find_hot_slots(
    non_busiest_presence: DataFrame, all_presence: DataFrame
) -> DataFrame | None:
    """Return hot (location, slot) keys whose pair count exceeds their visitors' total slot count."""
    pair_count = F.expr("count(*) / 2 * count(*) AS rows")
    hot_keys = find_hot_keys(
        non_busiest_presence.groupBy(*_PLACE_SLOT_KEY).agg(pair_count)
    )
    if hot_keys is None:
        return None
    slot_counts = compute_group_sizes(all_presence, ["other_id"]).toDF(
        "other_id", "slots"
    )
    visitors = join_aggregate(
        non_busiest_presence.join(hot_keys, _PLACE_SLOT_KEY, "left_semi"),
        slot_counts,
        "other_id",
    )
    costs = visitors.groupBy(*_PLACE_SLOT_KEY).agg(
        pair_count, F.expr("sum(slots) AS slots")
    )
    return find_hot_keys(costs.filter("rows > slots").drop("slots"))


def _find_hot_slot_pairs(presence: DataFrame, hot_slots: DataFrame) -> DataFrame:
    """Return user pairs that share both one of the ``hot_slots`` and a slot at a busier location."""
    user_slots = presence.selectExpr("other_id AS user_id", "traffic", *_PLACE_SLOT_KEY)
    hot_user_slots = materialize(
        user_slots.join(hot_slots, _PLACE_SLOT_KEY, "left_semi")
    )
    sort_key = "array(traffic, location_id)"
    least_busy = hot_user_slots.groupBy("user_id").agg(
        F.expr(f"min({sort_key}) AS quietest")
    )
    busier_slots = (
        join_aggregate(user_slots, least_busy, "user_id")
        .filter(f"{sort_key} > quietest")
        .drop("quietest")
    )
    second_slots = busier_slots.toDF(
        "user_id", "second_traffic", "second_place", "second_slot"
    )
    join_keys = [*_PLACE_SLOT_KEY, "second_place", "second_slot"]
    slot_pairs = materialize(
        fanout_join(hot_user_slots, second_slots, ["user_id"])
        .filter(f"array(second_traffic, second_place) > {sort_key}")
        .select("user_id", *join_keys)
    )
    return pairs_within(slot_pairs, join_keys, {"user_id": "other_id"}).select(
        *_PAIR_KEY
    )
