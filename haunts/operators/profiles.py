"""Preference profiles: the distribution of each user's visits over locations.

A profile table has one row ``(user_id, location_id, pref)`` for each location a user visited.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haunts.functions.times import SECONDS_PER_DAY, epoch_seconds
from haunts.operators.skew import (
    SizeStats,
    fanout_join,
    join_aggregate,
    materialize_with_stats,
    restrict,
)
from haunts.sources.scratch import materialize

VISIT_KEYS = ["user_id", "location_id"]


def drop_null_ids(checkins: DataFrame) -> DataFrame:
    """Drop check-ins with a null user or location id."""
    return checkins.filter("user_id IS NOT NULL AND location_id IS NOT NULL")


def drop_null_ids_and_timestamps(checkins: DataFrame) -> DataFrame:
    """Drop check-ins with a null user id, location id or timestamp."""
    return drop_null_ids(checkins).filter("ts IS NOT NULL")


def filter_by_users(df: DataFrame, users: DataFrame) -> DataFrame:
    """Keep the rows whose ``user_id`` occurs in ``users``, which can be any table with that column."""
    return restrict(df, users.select("user_id"))


def get_distinct_visits(checkins: DataFrame) -> DataFrame:
    """Return the distinct ``(user_id, location_id)`` pairs."""
    return drop_null_ids(checkins).select(*VISIT_KEYS).distinct()


def count_visits(checkins: DataFrame) -> DataFrame:
    """Count ``visits`` per user and location. Duplicate check-ins count as separate visits."""
    return (
        drop_null_ids(checkins).groupBy(*VISIT_KEYS).agg(F.expr("count(*) AS visits"))
    )


def normalize_preferences(counts: DataFrame, weight_col: str = "visits") -> DataFrame:
    """Add ``pref``, the row's fraction of its user's total ``weight_col``."""
    totals = counts.groupBy("user_id").agg(F.sum(weight_col).alias("_total"))
    with_totals = join_aggregate(counts, totals, "user_id")
    return with_totals.selectExpr(*counts.columns, f"{weight_col} / _total AS pref")


def preference_profiles(checkins: DataFrame) -> DataFrame:
    """Build profiles with their ``visits``, materialized to avoid rescanning the check-ins."""
    return materialize(normalize_preferences(count_visits(checkins)))


def build_profiles_with_stats(checkins: DataFrame) -> tuple[DataFrame, SizeStats]:
    """Return ``preference_profiles`` and rows-per-user statistics, so scoring can skip a count."""
    return materialize_with_stats(
        normalize_preferences(count_visits(checkins)), ["user_id"]
    )


def build_decayed_profiles(checkins: DataFrame, half_life_days: float) -> DataFrame:
    """Build materialized profiles in which a visit's weight halves every ``half_life_days``.

    Normalized preferences do not depend on the reference time for the decay. Visits are therefore
    pre-aggregated into periods of one half-life, and only those sums are joined to the user's
    latest period.
    """
    half_lives = epoch_seconds("ts").cast("double") / (half_life_days * SECONDS_PER_DAY)
    period_weights = materialize(
        drop_null_ids_and_timestamps(checkins)
        .select(*VISIT_KEYS, half_lives.alias("half_lives"))
        .groupBy(*VISIT_KEYS, F.floor("half_lives").alias("period"))
        .agg(F.expr("sum(pow(2, half_lives - floor(half_lives))) AS weight"))
    )
    latest_periods = period_weights.groupBy("user_id").agg(
        F.expr("max(period) AS latest")
    )
    weights = (
        join_aggregate(period_weights, latest_periods, "user_id")
        .groupBy(*VISIT_KEYS)
        .agg(F.expr("sum(weight * pow(2, period - latest)) AS weight"))
    )
    return materialize(normalize_preferences(weights, "weight").drop("weight"))


def compute_profile_norms(profiles: DataFrame) -> DataFrame:
    """Compute each user's location count (``places``) and the L2 ``norm`` of their full profile."""
    return profiles.groupBy("user_id").agg(
        F.expr("count(*) AS places"), F.expr("sqrt(sum(pref * pref)) AS norm")
    )


def l2_normalize_profiles(profiles: DataFrame) -> DataFrame:
    """Scale profiles to unit length as ``weight``, so that dot products are cosine similarities."""
    return join_aggregate(
        profiles, compute_profile_norms(profiles), "user_id"
    ).selectExpr(*VISIT_KEYS, "pref / norm AS weight", "places")


def count_visitors(profiles: DataFrame) -> DataFrame:
    """Count the ``visitors`` of each location."""
    return profiles.groupBy("location_id").agg(F.expr("count(*) AS visitors"))


def pack_profiles(profiles: DataFrame, neighbors: DataFrame) -> DataFrame:
    """Build one nested record per user with their own profile and any neighbour profiles.

    This is an export format. Record size grows with the user's neighbourhood, so no other operator
    uses it as input.
    """
    packed = materialize(
        profiles.groupBy("user_id").agg(
            F.expr("sort_array(collect_list(struct(location_id, pref))) AS preferences")
        )
    )
    neighbor_profiles = packed.withColumnRenamed("user_id", "neighbor_id")
    packed_neighbors = (
        fanout_join(
            neighbors,
            neighbor_profiles,
            ["neighbor_id"],
            right_weight="size(preferences)",
        )
        .groupBy("user_id")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(neighbor_id, preferences))) AS around"
            )
        )
    )
    return packed.join(packed_neighbors, "user_id", "left").selectExpr(
        "user_id", "preferences", "coalesce(around, array()) AS neighbor_preferences"
    )
