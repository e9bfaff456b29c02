"""Match users to capacity-limited locations in descending score order.

Uses deferred acceptance: users apply to their best available location, and each location
tentatively accepts its best applicants. A claim (a candidate user-location match) is closed once
the location is full with better ones, and the order of applications does not affect the result.
Competing users are therefore grouped by a ``team`` key, and each task resolves its groups locally
before the locations compare applicants across tasks.

Most users get one of their top choices, so early iterations read only the top of each preference
list. Every iteration reads only the groups that still contain an unmatched user.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haunts.functions.ordering import score_desc_order, quantize_score
from haunts.operators.graph import union_all
from haunts.operators.ordered import add_preceding_sums, top_k
from haunts.operators.profiles import filter_by_users
from haunts.operators.skew import join_aggregate, materialize_with_stats, restrict
from haunts.session import get_rows_per_task, compute_task_count
from haunts.sources.scratch import materialize

# Maximum rank read in the first iterations; later ones read all ranks. Affects performance only.
FIRST_DEPTHS = (2, 8)
_MAX_DEPTH = 2**31 - 1


def allocate(recommendations: DataFrame, room: int) -> DataFrame:
    """Select at most one of the ranked ``recommendations`` per user and ``room`` per location.

    Equivalent to a greedy scan ordered by descending score, user and location that accepts each row
    whose user is still unmatched and whose location has fewer than ``room`` matches.
    """
    if room < 1:
        raise ValueError("a place must have room for at least one user")
    claims = materialize(recommendations)
    matches, unmatched = claims.limit(0), None
    for iteration in itertools.count():
        depth = FIRST_DEPTHS[iteration] if iteration < len(FIRST_DEPTHS) else _MAX_DEPTH
        members = materialize(_find_unsettled_groups(claims, unmatched, iteration))
        active_claims = claims.filter(f"rank <= {depth}").join(
            members.drop("listed"), "user_id"
        )
        still_open = materialize(_open_claims(active_claims, matches, room))
        applying, stats = materialize_with_stats(
            _summarize_applicants(still_open), ["team"], "claims"
        )
        eligible_user_dfs = [members.filter(f"listed > {depth}"), applying, matches]
        if stats.rows:
            applications = _apply(still_open.drop("team"), applying, room, stats.rows)
            candidates = matches.union(
                applications.filter("NOT is_held").select(*claims.columns)
            )
            candidates = candidates.withColumnRenamed("rank", "choice")
            accepted = top_k(
                candidates, ["location_id"], score_desc_order("score", "user_id"), room
            )
            matches = materialize(
                accepted.withColumn("rank", F.col("choice")).select(*claims.columns)
            )
        unmatched, stats = materialize_with_stats(
            _find_unmatched_users(eligible_user_dfs, matches), ["user_id"]
        )
        if not stats.rows:
            return matches


def _find_unmatched_users(dfs: list[DataFrame], matches: DataFrame) -> DataFrame:
    """Return the users that appear in any of ``dfs`` but not in ``matches``."""
    flagged = [df.selectExpr("user_id", "false AS seated") for df in dfs]
    by_user = union_all(
        [*flagged, matches.selectExpr("user_id", "true AS seated")]
    ).groupBy("user_id")
    return (
        by_user.agg(F.expr("bool_or(seated) AS seated"))
        .filter("NOT seated")
        .drop("seated")
    )


def _open_claims(claims: DataFrame, matches: DataFrame, room: int) -> DataFrame:
    """Return the claims that can still be accepted, with the matched users ranked ``ahead``."""
    sort_key = F.struct(-quantize_score("score"), "user_id")
    location_matches = matches.groupBy("location_id").agg(
        F.collect_list(sort_key).alias("holders")
    )
    # Force a sort-merge join; a broadcast would send all matches through the driver every iteration.
    return (
        join_aggregate(
            claims.withColumn("claim", sort_key),
            location_matches.hint("merge"),
            "location_id",
            "left",
        )
        .selectExpr(
            *claims.columns,
            "coalesce(filter(holders, other -> other < claim).user_id, array()) AS ahead",
            "array_contains(holders, claim) IS TRUE AS is_held",
        )
        .filter(f"size(ahead) < {room}")
    )


def _find_unsettled_groups(
    claims: DataFrame, unmatched: DataFrame | None, iteration: int
) -> DataFrame:
    """Return the members of groups with an ``unmatched`` user, or all users if that is None.

    The group key ``team`` is the MinHash of a user's candidate locations, so users with similar
    lists usually share a group. The seed changes every iteration, so competing users are not kept
    apart for long. Users who lack only the location with the minimum hash can join the group
    through a ``second`` MinHash.
    """
    users = claims.groupBy("user_id").agg(
        F.expr(f"min(xxhash64({iteration}, location_id)) AS team"),
        F.expr(f"min(xxhash64({-1 - iteration}, location_id)) AS second"),
        F.expr("max(rank) AS listed"),
    )
    if unmatched is None:
        return users.drop("second")
    users = materialize(users)
    unmatched_hashes = materialize(
        filter_by_users(users, unmatched).select("team", "second")
    )
    target_groups = unmatched_hashes.groupBy("second").agg(F.expr("min(team) AS host"))
    regrouped = join_aggregate(users, target_groups, "second", "left").selectExpr(
        "user_id", "coalesce(host, team) AS team", "listed"
    )
    return restrict(regrouped, unmatched_hashes.select("team"))


def _summarize_applicants(still_open: DataFrame) -> DataFrame:
    """Return each user's ``first_choice`` rank, ``best`` score and capped count of ``claims``."""
    return still_open.groupBy("user_id", "team").agg(
        F.expr("min(rank) AS first_choice"),
        F.max(quantize_score("score")).alias("best"),
        F.expr(
            f"least(count(*), {get_rows_per_task(still_open.sparkSession)}) AS claims"
        ),
    )


def _apply(
    still_open: DataFrame, applying: DataFrame, room: int, claims: float
) -> DataFrame:
    """Greedily match the ``applying`` users within each partition, given the existing matches.

    Groups too large for one task are split, highest-scoring users first. Preference lists that are
    too long are truncated, and the remainder is deferred to a later iteration.
    """
    spark = still_open.sparkSession
    rows_per_task = get_rows_per_task(spark)

    def match_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matched_users = set()
        users_by_location = defaultdict(set)
        for batch in batches:
            columns = (
                batch[name].to_pylist() for name in ("user_id", "location_id", "ahead")
            )
            accepted_indices = []
            for index, (user_id, location_id, users_ahead) in enumerate(zip(*columns)):
                if (
                    user_id not in matched_users
                    and len(users_by_location[location_id].union(users_ahead)) < room
                ):
                    matched_users.add(user_id)
                    users_by_location[location_id].add(user_id)
                    accepted_indices.append(index)
            yield batch.take(pa.array(accepted_indices, pa.int64()))

    order_by = [F.desc("best"), "user_id"]
    with_offsets = add_preceding_sums(
        applying, ["team"], order_by, {"before": F.col("claims")}
    )
    partition_keys = with_offsets.selectExpr(
        "user_id", "first_choice", "team", f"before div {rows_per_task} AS part"
    )
    partitioned = (
        join_aggregate(still_open, partition_keys, "user_id")
        .filter(f"rank - first_choice < {rows_per_task}")
        .repartition(compute_task_count(spark, claims), "team", "part")
        .sortWithinPartitions(F.desc(quantize_score("score")), "user_id", "location_id")
        .select(*still_open.columns)
    )
    return partitioned.mapInArrow(match_partition, partitioned.schema)
