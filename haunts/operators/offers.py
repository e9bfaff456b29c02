"""Distribute candidate locations to users and aggregate their scores.

This is the largest step of every recommender, so locations are shuffled only once, in *packs*: rows
with the parallel arrays ``location_ids`` and ``prefs``. All packs for a user go to one task, which
explodes, sums and ranks them without another shuffle. The few hot users with too many candidates
for one task are aggregated by location across the cluster instead.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haunts.operators.profiles import VISIT_KEYS, filter_by_users
from haunts.operators.skew import (
    SizeStats,
    StageLoad,
    fanout_join,
    compute_group_sizes,
    find_hot_keys,
    join_aggregate,
    materialize_with_stats,
    measure_load,
    hash_salt,
)
from haunts.session import get_rows_per_task
from haunts.sources.scratch import materialize

MAX_LOCATIONS_PER_PACK = 256
# Each batch of users is sized so that its candidate locations fill about this many tasks.
TASKS_PER_WAVE = 1_000
PACK_COLUMNS = ["location_ids", "prefs", "entries"]


def materialize_packs(
    rows: DataFrame, keys: Sequence[str], gauge: SizeStats | None = None
) -> DataFrame:
    """Materialize the result of ``gather_packs``."""
    return materialize(gather_packs(rows, keys, gauge))


def gather_packs(
    rows: DataFrame,
    keys: Sequence[str],
    gauge: SizeStats | None = None,
    location_details: DataFrame | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Collect each key's distinct ``(location_id, pref)`` into packs with an ``entries`` count.

    A key with many locations is split into several packs to bound the row size. Hot keys are salted
    before aggregation; passing size statistics for the rows as ``gauge`` may skip hot key detection.
    ``location_details`` has one row per ``location_id``; its other columns become extra arrays.
    If the packs will next be joined by key, pass that join's ``num_partitions`` to avoid a shuffle.
    """
    hot_keys, detail_cols = find_hot_keys(compute_group_sizes(rows, keys), gauge), []
    if location_details is not None:
        rows, detail_cols = (
            join_aggregate(rows, location_details, "location_id"),
            location_details.drop("location_id").columns,
        )
    if hot_keys is None:
        grouped = (
            rows if num_partitions is None else rows.repartition(num_partitions, *keys)
        ).groupBy(*keys)
    else:
        salt_counts = hot_keys.selectExpr(
            *keys, f"ceil(2 * rows / {MAX_LOCATIONS_PER_PACK}) AS _ways"
        )
        grouped = rows.join(salt_counts, list(keys), "left").groupBy(
            *keys, hash_salt(["location_id"], "_ways")
        )
    # Sort by preference because runs of equal values compress well.
    locations = F.sort_array(
        F.collect_set(F.struct("pref", "location_id", *detail_cols))
    )
    offsets_expr = f"sequence(1, size(places), {MAX_LOCATIONS_PER_PACK})"
    chunks_expr = (
        f"transform({offsets_expr}, at -> slice(places, at, {MAX_LOCATIONS_PER_PACK}))"
    )
    return (
        grouped.agg(locations.alias("places"))
        .selectExpr(*keys, f"explode({chunks_expr}) AS places")
        .selectExpr(
            *keys,
            "places[0].location_id AS part",
            "places.location_id AS location_ids",
            "places.pref AS prefs",
            "size(places) AS entries",
            *(f"places.{name} AS {name}" for name in detail_cols),
        )
    )


def unpack_profiles(packs: DataFrame) -> DataFrame:
    """Explode packed profiles into ``(user_id, location_id, pref)`` rows."""
    explode_expr = "inline(arrays_zip(location_ids, prefs)) AS (location_id, pref)"
    return packs.selectExpr("user_id", explode_expr)


@dataclass(frozen=True)
class PackRecipients:
    """A materialized mapping of users to the packs they receive, with location count statistics.

    ``user_id`` receives all packs of ``giver_id``, which contain ``offered`` locations. Their
    preferences are multiplied by ``weight``, and ``mass`` is added to the user's score denominator.
    """

    rows: DataFrame
    per_giver: SizeStats
    per_user: SizeStats

    @classmethod
    def store(cls, rows: DataFrame) -> PackRecipients:
        return cls(*materialize_with_stats(rows, ["giver_id", "user_id"], "offered"))


@dataclass(frozen=True)
class PackSource:
    """Materialized ``packs`` and their recipients (``takers``), joined on their common columns."""

    packs: DataFrame
    takers: PackRecipients

    @classmethod
    def of(cls, packs: DataFrame, recipients: DataFrame) -> PackSource:
        """Build a source from ``recipients`` that do not have an ``offered`` count yet."""
        join_keys = _common_columns(packs, recipients)
        sizes = packs.groupBy(*join_keys).agg(F.expr("sum(entries) AS offered"))
        return cls(
            packs, PackRecipients.store(join_aggregate(recipients, sizes, join_keys))
        )

    def for_users(self, users: DataFrame) -> PackSource:
        """Return a source with the same packs and its recipients filtered to ``users``."""
        return PackSource(
            self.packs, PackRecipients.store(filter_by_users(self.takers.rows, users))
        )

    def deliveries(self) -> DataFrame:
        """Join each pack to each of its recipients."""
        recipients = self.takers.rows
        join_keys = _common_columns(self.packs, recipients)
        sizes = recipients.groupBy(*join_keys).agg(F.expr("sum(offered) AS rows"))
        load = measure_load(sizes, self.takers.per_giver)
        return fanout_join(recipients, self.packs, join_keys, "entries", load)

    def offers(self) -> DataFrame:
        """Return one row per pack and recipient, with ``mass`` prorated by pack size."""
        return self.deliveries().selectExpr(
            "user_id", *PACK_COLUMNS, "weight", "mass * (entries / offered) AS mass"
        )


def _common_columns(left: DataFrame, right: DataFrame) -> list[str]:
    return [name for name in left.columns if name in right.columns]


@dataclass(frozen=True)
class PartitionedScores:
    """A ``score`` or features per user and location, split into two disjoint sets of users.

    ``ordinary`` is partitioned by user, so a window by user needs no shuffle. ``hot`` holds the
    users with too many rows for one task, if there are any.
    """

    ordinary: DataFrame
    hot: DataFrame | None

    def combine(
        self,
        finish: Callable[[DataFrame], DataFrame] = lambda scores: scores,
        finish_hot: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Apply per-user ``finish`` (or ``finish_hot`` for hot users, if given) and union the parts."""
        if self.hot is None:
            return finish(self.ordinary)
        return finish(self.ordinary).unionByName((finish_hot or finish)(self.hot))


def measure_recipient_load(
    sources: Sequence[PackSource], visited_packs: DataFrame, visited_stats: SizeStats
) -> StageLoad:
    """Measure the load of shuffling the packs in ``sources`` and ``visited_packs`` by user."""
    entry_counts = functools.reduce(
        DataFrame.union,
        (source.takers.rows.select("user_id", "offered") for source in sources),
        visited_packs.select("user_id", "entries"),
    )
    return measure_load(
        entry_counts.groupBy("user_id").agg(F.expr("sum(entries) AS rows")),
        sum((source.takers.per_user for source in sources), visited_stats),
    )


def total_supplies(
    sources: Sequence[PackSource], visited_packs: DataFrame, visited_stats: SizeStats
) -> PartitionedScores:
    """Run ``aggregate_candidate_scores`` over all ``sources``.

    ``visited_stats`` describes the number of locations per user in ``visited_packs``.
    """
    load = measure_recipient_load(sources, visited_packs, visited_stats)
    return aggregate_candidate_scores(
        functools.reduce(DataFrame.union, map(PackSource.offers, sources)),
        visited_packs,
        load,
    )


def aggregate_in_batches(
    sources: Sequence[PackSource],
    visited_packs: DataFrame,
    visited_stats: SizeStats,
    finish: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Run ``total_supplies``, apply ``finish`` and materialize, one batch of users at a time.

    Inside ``releasing_shuffles``, only the packs of one batch are on disk at a time.
    """
    num_candidates = sum(source.takers.per_user.rows for source in sources)
    num_batches = max(
        1,
        math.ceil(
            num_candidates
            / (TASKS_PER_WAVE * get_rows_per_task(visited_packs.sparkSession))
        ),
    )

    def scale_stats(gauge: SizeStats) -> SizeStats:
        return SizeStats(gauge.rows / num_batches, gauge.most)

    def process_batch(batch_index: int) -> DataFrame:
        in_batch = f"pmod(xxhash64(user_id), {num_batches}) = {batch_index}"

        def filter_recipients(recipients: PackRecipients) -> PackRecipients:
            return PackRecipients(
                recipients.rows.filter(in_batch),
                scale_stats(recipients.per_giver),
                scale_stats(recipients.per_user),
            )

        batch_sources = [
            PackSource(source.packs, filter_recipients(source.takers))
            for source in sources
        ]
        return materialize(
            total_supplies(
                batch_sources,
                visited_packs.filter(in_batch),
                scale_stats(visited_stats),
            ).combine(finish)
        )

    return functools.reduce(DataFrame.union, map(process_batch, range(num_batches)))


def aggregate_candidate_scores(
    candidate_packs: DataFrame, visited_packs: DataFrame, load: StageLoad
) -> PartitionedScores:
    """Sum ``weight * pref`` over ``candidate_packs`` for each user and unvisited location.

    If the candidates have a ``mass`` column, each user's sums are divided by their total mass, and
    are null where that is 0. ``visited_packs`` holds the locations that each user visited. ``load``
    is measured from the total number of locations across all of a user's packs.
    """
    packs = candidate_packs.withColumn("visited", F.lit(False)).unionByName(
        visited_packs.selectExpr("user_id", "location_ids", "true AS visited"),
        allowMissingColumns=True,
    )
    if load.hot is None:
        return PartitionedScores(_sum_in_one_task(packs, load.tasks), None)
    return PartitionedScores(
        _sum_in_one_task(packs.join(load.hot, "user_id", "left_anti"), load.tasks),
        _sum_across_tasks(packs.join(load.hot, "user_id", "left_semi")),
    )


def _sum_in_one_task(packs: DataFrame, num_partitions: int) -> DataFrame:
    packs = packs.repartition(num_partitions, "user_id").sortWithinPartitions("user_id")
    if "mass" in packs.columns:
        normalized_weight = F.expr(
            "try_divide(weight, sum(mass) OVER (PARTITION BY user_id))"
        )
        packs = packs.withColumn("weight", normalized_weight)
    return _sum_unvisited(packs)


def _sum_across_tasks(packs: DataFrame) -> DataFrame:
    if "mass" in packs.columns:
        totals = packs.groupBy("user_id").agg(F.expr("sum(mass) AS total"))
        # Safe to broadcast: there is one row per hot user, and the number of hot users is bounded.
        packs = packs.join(F.broadcast(totals), "user_id")
        packs = packs.withColumn("weight", F.try_divide("weight", "total"))
    return _sum_unvisited(packs)


def _sum_unvisited(packs: DataFrame) -> DataFrame:
    return (
        packs.selectExpr("*", "posexplode(location_ids) AS (at, location_id)")
        .groupBy(*VISIT_KEYS)
        .agg(
            F.expr("sum(weight * prefs[at]) AS score"),
            F.expr("bool_or(visited) AS visited"),
        )
        .filter("NOT visited")
        .drop("visited")
    )
