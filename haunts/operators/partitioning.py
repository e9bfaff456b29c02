"""Balanced graph partitioning: split users into equal-sized groups that keep friends together.

Users are ordered by community and split into equal ranges. Users with more friends in another group
are then swapped one for one, which preserves the group sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haunts.operators.ordered import add_preceding_sums
from haunts.operators.propagation import Edges, propagate_labels
from haunts.operators.skew import (
    compute_group_sizes,
    join_aggregate,
    materialize_with_stats,
)
from haunts.sources.scratch import materialize

# More label propagation steps would let a high-degree user's community exceed the group size.
COMMUNITY_STEPS = 4

_MOVE_KEYS = ["group_id", "target"]


def assign_balanced_groups(
    users: DataFrame, neighbors: DataFrame, num_groups: int, swap_rounds: int
) -> DataFrame:
    """Return ``(user_id, group_id, friends, friends_inside)`` after ``swap_rounds`` rounds of swaps.

    Assigns everyone in ``users`` or in the materialized, symmetric ``neighbors`` table to one of
    ``num_groups`` groups. Group sizes differ by at most one.
    """
    if num_groups < 1:
        raise ValueError("there must be at least one group")
    edges = Edges(neighbors.toDF("dst", "src"))
    labels = propagate_labels(neighbors, COMMUNITY_STEPS)
    all_users = labels.join(users.selectExpr("user_id AS id"), "id", "full")
    # Ids reflect account age, so hash them to keep age from biasing the group assignment.
    all_users, stats = materialize_with_stats(
        all_users.selectExpr("0 AS all", "id", "xxhash64(coalesce(label, id)) AS lot"),
        ["id"],
    )
    with_positions = add_preceding_sums(
        all_users, ["all"], ["lot", "id"], {"position": F.lit(1)}
    )
    group_id_expr = f"int(position * {num_groups} div {int(stats.rows)}) AS group_id"
    assignments = materialize(with_positions.selectExpr("id", group_id_expr))
    for round_index in range(swap_rounds):
        assignments = materialize(
            _swap_users(
                assignments, _count_friends_by_group(edges, assignments), round_index
            )
        )

    counts = (
        _count_friends_by_group(edges, assignments)
        .groupBy("id")
        .agg(F.expr("sum(count) AS friends"), F.expr("sum(inside) AS friends_inside"))
    )
    return (
        assignments.join(counts, "id", "left")
        .fillna(0)
        .withColumnRenamed("id", "user_id")
    )


def _count_friends_by_group(edges: Edges, assignments: DataFrame) -> DataFrame:
    """Count each user's friends per ``target`` group.

    ``inside`` equals ``count`` for the user's own group and is 0 otherwise.
    """
    counts = (
        edges.send(assignments.toDF("id", "target")).groupBy("id", "target").count()
    )
    return counts.join(assignments, "id").selectExpr(
        "*", "if(target = group_id, count, 0) AS inside"
    )


def _swap_users(
    assignments: DataFrame, friend_counts: DataFrame, round_index: int
) -> DataFrame:
    """Move the users with the highest gain, matching each move with one in the opposite direction.

    Only half of the users are eligible per round, so two friends rarely swap with each other.
    """
    candidate_moves = materialize(
        friend_counts.filter(f"xxhash64({round_index}, id) < 0")
        .groupBy("id", "group_id")
        .agg(
            F.expr("max(struct(count, target)).target AS target"),
            F.expr("max(count) - max(inside) AS gain"),
        )
        .filter("gain > 0")
    )
    ranked_moves = add_preceding_sums(
        candidate_moves, _MOVE_KEYS, [F.desc("gain"), "id"], {"ahead": F.lit(1)}
    )
    reverse_counts = compute_group_sizes(candidate_moves, _MOVE_KEYS).toDF(
        "target", "group_id", "oncoming"
    )
    accepted_moves = (
        join_aggregate(ranked_moves, reverse_counts, _MOVE_KEYS)
        .filter("ahead < oncoming")
        .select("id", "target")
    )
    with_targets = assignments.join(accepted_moves, "id", "left")
    return with_targets.selectExpr("id", "coalesce(target, group_id) AS group_id")
