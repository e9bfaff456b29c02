"""Compute similarities, scores and ranks in the task that receives the neighbours' profiles.

A scoring group (the ``team`` column) is a set of users whose packed profiles are co-located in one
task. Each recipient (a member with ``takes`` set) is scored with all other members as neighbours,
as defined in ``haunts.operators.scoring``. A profile is therefore shuffled once for both similarity
and candidate scoring, and user pairs are never materialized. Neighbourhoods that are too large for
one task are not grouped and are returned to the caller.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haunts.functions.ordering import SCORE_DECIMALS
from haunts.operators.neighbors import deduplicate_memberships
from haunts.operators.offers import PackSource, measure_recipient_load
from haunts.operators.skew import SizeStats, join_aggregate
from haunts.session import get_rows_per_task, compute_task_count
from haunts.sources.scratch import materialize

# Groups are scored in chunks of about this many (recipient, profile entry) pairs.
LOCATIONS_PER_CHUNK = 100_000

_PROFILE_COLUMNS = ["location_ids", "prefs"]


@dataclass(frozen=True)
class ScoringGroups:
    """Packs ``(team, user_id, takes, location_ids, prefs)`` to score in ``tasks`` partitions.

    ``rest`` holds the neighbour or membership rows that no group covers, or None if there are none.
    """

    packs: DataFrame
    tasks: int
    rest: DataFrame | None

    def ranked(self, k: int | None) -> DataFrame:
        """Return ``(user_id, location_id, score, rank)`` for each recipient's top ``k`` locations.

        All candidate locations are returned if ``k`` is None.
        """

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for packs in _rebatch_by_group(batches):
                yield from (
                    _score_groups(chunk, k) for chunk in _split_into_chunks(packs)
                )

        partitioned = self.packs.repartition(self.tasks, "team").sortWithinPartitions(
            "team", "user_id"
        )
        return partitioned.mapInArrow(
            score_partition, "user_id long, location_id long, score double, rank int"
        )


def build_neighbor_scoring_groups(
    packs: DataFrame, size_stats: SizeStats, neighbors: DataFrame
) -> ScoringGroups:
    """Build one scoring group per user, containing the user and their ``neighbors``.

    ``size_stats`` describes the location counts in ``packs``.
    """
    edges = neighbors.filter("user_id != neighbor_id")
    recipients = edges.selectExpr("user_id", "neighbor_id AS giver_id").distinct()
    source = PackSource.of(packs.withColumnRenamed("user_id", "giver_id"), recipients)
    load = measure_recipient_load([source], packs, size_stats)
    own_packs = packs.selectExpr(
        "user_id AS team", "user_id", "true AS takes", *_PROFILE_COLUMNS
    )
    group_packs = own_packs.union(
        source.deliveries().select(
            "user_id", "giver_id", F.lit(False), *_PROFILE_COLUMNS
        )
    )
    if load.hot is None:
        return ScoringGroups(group_packs, load.tasks, None)
    hot_user_edges = source.takers.rows.join(load.hot, "user_id", "left_semi")
    return ScoringGroups(
        group_packs.join(
            load.hot.withColumnRenamed("user_id", "team"), "team", "left_anti"
        ),
        load.tasks,
        hot_user_edges.selectExpr("user_id", "giver_id AS neighbor_id"),
    )


def build_cluster_scoring_groups(
    packs: DataFrame, memberships: DataFrame
) -> ScoringGroups | None:
    """Build one scoring group per cluster that fits in a task and overlaps no other cluster.

    Every member is a recipient, so each profile is shuffled once instead of once per peer.
    Returns None if no cluster qualifies.
    """
    spark = packs.sparkSession
    profile_sizes = packs.groupBy("user_id").agg(F.expr("sum(entries) AS places"))
    members = materialize(
        join_aggregate(deduplicate_memberships(memberships), profile_sizes, "user_id")
    )
    cluster_counts = members.groupBy("user_id").agg(F.expr("count(*) AS clusters"))
    fits_expr = f"max(clusters) = 1 AND double(count(*)) * sum(places) <= {get_rows_per_task(spark)} AS fits"
    clusters = (
        join_aggregate(members, cluster_counts, "user_id")
        .groupBy("cluster_id")
        .agg(F.expr(fits_expr))
    )
    members = materialize(join_aggregate(members, clusters, "cluster_id"))
    entry_count, excluded_count = members.selectExpr(
        "sum(if(fits, places, 0))", "count_if(NOT fits)"
    ).first()
    if not entry_count:
        return None
    group_packs = packs.join(members.filter("fits"), "user_id")
    return ScoringGroups(
        group_packs.selectExpr(
            "cluster_id AS team", "user_id", "true AS takes", *_PROFILE_COLUMNS
        ),
        compute_task_count(spark, entry_count),
        (
            members.filter("NOT fits").select("user_id", "cluster_id")
            if excluded_count
            else None
        ),
    )


def _rebatch_by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch input that is sorted by group so that no group spans two output tables."""
    buffered = []
    for batch in batches:
        group_ids = batch["team"].to_numpy()
        if last_group_start := len(group_ids) and int(
            np.searchsorted(group_ids, group_ids[-1])
        ):
            yield pa.Table.from_batches([*buffered, batch.slice(0, last_group_start)])
            buffered = []
        buffered.append(batch.slice(last_group_start))
    if buffered:
        yield pa.Table.from_batches(buffered)


def _split_into_chunks(packs: pa.Table) -> Iterator[pa.Table]:
    group_idx = _assign_run_ids(packs["team"].to_numpy())
    entry_counts = np.bincount(
        group_idx, pc.list_value_length(packs["prefs"]).to_numpy()
    )
    pair_counts = entry_counts * np.bincount(group_idx, packs["takes"].to_numpy())
    chunk_sizes = np.bincount(
        _assign_run_ids(_start_offsets(pair_counts) // LOCATIONS_PER_CHUNK)[group_idx]
    )
    return (
        packs.slice(start, size)
        for start, size in zip(_start_offsets(chunk_sizes), chunk_sizes)
    )


def _assign_run_ids(*keys: np.ndarray) -> np.ndarray:
    """Assign a zero-based id to each run of consecutive equal ``keys``."""
    key_changed = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.concatenate([[0], np.cumsum(key_changed)])


def _start_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.cumsum(sizes) - sizes


def _cross_join_within_groups(
    recipient_groups: np.ndarray, item_groups: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pair each recipient with every item in its group. Both group index arrays must be sorted.

    Returns the recipient index and item index of each pair, and a per-recipient offset that
    converts an item index to the corresponding pair index.
    """
    item_counts = np.bincount(item_groups)
    offsets = (
        _start_offsets(item_counts[recipient_groups])
        - _start_offsets(item_counts)[recipient_groups]
    )
    recipient_idx = np.repeat(
        np.arange(len(recipient_groups)), item_counts[recipient_groups]
    )
    return (
        recipient_idx,
        np.arange(len(recipient_idx)) - offsets[recipient_idx],
        offsets,
    )


def _score_groups(packs: pa.Table, k: int | None) -> pa.RecordBatch:
    """Score and rank candidate locations for a table of complete groups.

    Within a group, an *edge* is a (recipient, member) pair and a *slot* is a (recipient, location)
    pair.
    """
    group_ids, user_ids, is_recipient = (
        packs[name].to_numpy() for name in ("team", "user_id", "takes")
    )
    location_ids, prefs = (
        pc.list_flatten(packs[name]).to_numpy() for name in _PROFILE_COLUMNS
    )
    pack_member = _assign_run_ids(group_ids, user_ids)
    first_pack = _start_offsets(np.bincount(pack_member))
    member_group = _assign_run_ids(group_ids[first_pack])
    recipients = np.flatnonzero(is_recipient[first_pack])
    entry_member = np.repeat(
        pack_member, pc.list_value_length(packs["prefs"]).to_numpy()
    )
    norms = np.sqrt(np.bincount(entry_member, prefs * prefs))
    locations, entry_location = np.unique(location_ids, return_inverse=True)
    group_location_keys, entry_key_idx = np.unique(
        member_group[entry_member] * len(locations) + entry_location,
        return_inverse=True,
    )

    edge_recipient, edge_member, edge_offsets = _cross_join_within_groups(
        member_group[recipients], member_group
    )
    slot_recipient, slot_key_idx, slot_offsets = _cross_join_within_groups(
        member_group[recipients], group_location_keys // len(locations)
    )
    recipient_idx, entry_idx, _ = _cross_join_within_groups(
        member_group[recipients], member_group[entry_member]
    )
    edge_idx = entry_member[entry_idx] + edge_offsets[recipient_idx]
    slot_idx = entry_key_idx[entry_idx] + slot_offsets[recipient_idx]
    member_prefs = prefs[entry_idx]
    is_own = entry_member[entry_idx] == recipients[recipient_idx]
    own_prefs = np.zeros(len(slot_key_idx))
    unvisited = np.ones(len(slot_key_idx), bool)
    own_prefs[slot_idx[is_own]], unvisited[slot_idx[is_own]] = (
        member_prefs[is_own],
        False,
    )

    cosines = np.bincount(edge_idx, own_prefs[slot_idx] * member_prefs) / (
        norms[recipients][edge_recipient] * norms[edge_member]
    )
    weights = np.where(
        np.bincount(edge_idx, unvisited[slot_idx]) > 0, np.minimum(cosines, 1), 0
    )
    weight_sums = np.bincount(edge_recipient, weights)
    normalized_weights = (
        weights / np.where(weight_sums > 0, weight_sums, 1)[edge_recipient]
    )
    scores = np.bincount(slot_idx, normalized_weights[edge_idx] * member_prefs)[
        unvisited
    ]

    # Slots are ordered by location id, so the stable sort breaks score ties by location id.
    candidate_recipient = slot_recipient[unvisited]
    quantized_scores = np.floor(scores * 10.0**SCORE_DECIMALS + 0.5).astype(np.int64)
    order = np.argsort(
        candidate_recipient * (quantized_scores.max(initial=0) + 1) - quantized_scores,
        kind="stable",
    )
    ranks = (
        np.arange(len(order))
        - _start_offsets(np.bincount(candidate_recipient))[candidate_recipient]
        + 1
    )
    if k is not None:
        order = order[ranks <= k]
        ranks = ranks[ranks <= k]
    return pa.record_batch(
        {
            "user_id": user_ids[first_pack][recipients][candidate_recipient[order]],
            "location_id": locations[
                group_location_keys[slot_key_idx[unvisited][order]] % len(locations)
            ],
            "score": pa.array(
                scores[order],
                pa.float64(),
                mask=weight_sums[candidate_recipient[order]] == 0,
            ),
            "rank": ranks.astype(np.int32),
        }
    )
