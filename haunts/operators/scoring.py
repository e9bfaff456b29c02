"""User-based collaborative filtering over any kind of neighbourhood.

A *candidate* for user u is a location l that a neighbour visited and u did not. A *contributor* is
a neighbour v who provides at least one candidate. Over all of u's contributors,

    score(u, l) = sum(similarity(u, v) * pref(v, l)) / sum(similarity(u, v))

The denominator is the same for all of a user's candidates. It excludes neighbours with no new
locations, regardless of similarity. Candidates that score 0 are kept, and a denominator of 0 gives
null scores. Users without a profile get no candidates.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haunts.functions.ordering import score_desc_order, quantize_score
from haunts.operators.crowds import DenseGroups, find_dense_groups
from haunts.operators.neighbors import PAIR_KEY, symmetrize_pairs
from haunts.operators.offers import (
    PACK_COLUMNS,
    PackSource,
    PackRecipients,
    PartitionedScores,
    gather_packs,
    materialize_packs,
    total_supplies,
    unpack_profiles,
)
from haunts.operators.ordered import rank_small_groups, rank_within_groups, top_k
from haunts.operators.pools import PooledProfiles
from haunts.operators.profiles import filter_by_users
from haunts.operators.similarity import (
    CLUSTER_LOCATION_KEYS,
    member_tastes,
    neighbor_similarity,
    compute_overlapping_peer_similarity,
)
from haunts.operators.skew import (
    SizeStats,
    join_aggregate,
    materialize_with_stats,
    measure_self_join_load,
)
from haunts.operators.teams import (
    ScoringGroups,
    build_cluster_scoring_groups,
    build_neighbor_scoring_groups,
)
from haunts.session import run_concurrently, releasing_shuffles
from haunts.sources.scratch import materialize

DEFAULT_TOP_K = 10


def _recommendation_order() -> list[Column]:
    return score_desc_order("score", "location_id")


def rank_recommendations(scores: DataFrame) -> DataFrame:
    """Add a per-user ``rank``, ordered by score descending (nulls last), then by location id."""
    return rank_within_groups(materialize(scores), ["user_id"], _recommendation_order())


def get_top_recommendations(scores: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return each user's top ``k`` candidates, ordered as in ``rank_recommendations``."""
    return top_k(scores, ["user_id"], _recommendation_order(), k)


def collect_recommendation_lists(recommendations: DataFrame) -> DataFrame:
    """Collect each user's recommendations into a ``location_ids`` array ordered by rank."""
    return recommendations.groupBy("user_id").agg(
        F.expr(
            "sort_array(collect_list(struct(rank, location_id))).location_id AS location_ids"
        )
    )


class _ClusterInputs:
    """Materialized ``member_tastes`` output, its self-join load, and any dense groups in it."""

    def __init__(self, profiles: DataFrame, memberships: DataFrame):
        member_profiles = member_tastes(profiles, memberships)
        self.tastes, self.gauge = materialize_with_stats(
            member_profiles, ["cluster_id"]
        )
        self.load = measure_self_join_load(self.tastes, CLUSTER_LOCATION_KEYS)
        self.crowds = (
            None
            if self.load.hot is None
            else find_dense_groups(self.tastes, self.load.hot)
        )

    def peers(self, dense_groups: DenseGroups | None, profiles: DataFrame) -> DataFrame:
        """Compute the similarity of members who share a location outside ``dense_groups``."""
        if dense_groups is None:
            return compute_overlapping_peer_similarity(self.tastes, self.load)
        return dense_groups.peers(self.tastes, profiles)

    def places(self, k: int | None) -> PackSource:
        """Build a source that sends each cluster's locations to its members with similarity 0.

        This supplies the zero-score candidates, which rank by id. A top ``k`` therefore needs only
        the cluster's first ``k`` locations plus as many as the member has visited. That limit,
        ``depth``, is rounded up to a power of two so that members can share packs.
        """
        member_profiles = self.tastes.withColumnRenamed("cluster_id", "giver_id")
        source_keys = ["giver_id"]
        locations = member_profiles.selectExpr("giver_id", "location_id", "0D AS pref")
        if k is not None:
            source_keys.append("depth")
            member_profiles = member_profiles.withColumn(
                "depth", F.expr(f"bigint(pow(2, ceil(log2({k} + places))))")
            )
            ranked_by_id = rank_within_groups(
                materialize(locations.distinct()), ["giver_id"], ["location_id"]
            )
            depths = member_profiles.select(*source_keys).distinct()
            locations = join_aggregate(ranked_by_id, depths, "giver_id").filter(
                "rank <= depth"
            )
        members = member_profiles.selectExpr(
            "user_id", *source_keys, "0D AS weight", "0D AS mass"
        ).distinct()
        return PackSource.of(
            materialize_packs(locations, source_keys, self.gauge), members
        )


class Candidates:
    """Recommendation candidates for all users, created by ``score_candidates``.

    Candidates come from up to three sources: individual contributors' profiles, the pooled profiles
    from ``haunts.operators.crowds``, and per-cluster location lists, which represent the cluster
    peers with similarity 0. Shared intermediate results are computed on first use and cached.

    Neighbourhoods that fit in one task are ranked in a single step by ``haunts.operators.teams``.
    """

    def __init__(
        self,
        profiles: DataFrame,
        neighbors: DataFrame | None,
        memberships: DataFrame | None,
        gauge: SizeStats | None,
    ):
        self._packed = profiles if "location_ids" in profiles.columns else None
        self._profiles = profiles if self._packed is None else unpack_profiles(profiles)
        self._gauge = gauge
        self._neighbors = neighbors
        self._memberships = memberships

    def scores(self) -> DataFrame:
        """Return ``(user_id, location_id, score)`` for every candidate."""
        return self._totals().combine()

    def positive_scores(self) -> DataFrame:
        """Return the scores above 0 without computing the others."""
        return self._positive_totals().combine()

    def ranked(self, only_positive: bool = False) -> DataFrame:
        """Return candidates with their ``rank``, optionally ranking only those scoring above 0."""
        if only_positive or self._memberships is not None:
            return self._ranked_supplies(only_positive)
        ranked = self._teams.ranked(None)
        return (
            ranked
            if self._rest is None
            else ranked.unionByName(self._rest._ranked_supplies())
        )

    def _ranked_supplies(self, only_positive: bool = False) -> DataFrame:
        totals = self._positive_totals() if only_positive else self._totals()
        return totals.combine(
            lambda scores: rank_small_groups(
                scores, ["user_id"], _recommendation_order()
            ),
            finish_hot=rank_recommendations,
        )

    def top(self, k: int = DEFAULT_TOP_K) -> DataFrame:
        """Return each user's top ``k`` candidates with their ``rank``.

        In very large clusters, a member receives only the locations that could reach their top k.
        """
        if self._teams is None:
            return self._top_of_supplies(k)
        top_ranked = self._teams.ranked(k)
        return (
            top_ranked
            if self._rest is None
            else top_ranked.unionByName(self._rest._top_of_supplies(k))
        )

    def _top_of_supplies(self, k: int) -> DataFrame:
        if self._crowds is None:
            return self._totals(k).combine(
                lambda scores: get_top_recommendations(scores, k)
            )
        with releasing_shuffles(self._profiles.sparkSession):
            pools, other_sources = run_concurrently(
                self._profiles.sparkSession,
                lambda: self._pools,
                lambda: self._supplies(lambda: self._clusters.places(k)),
            )
            return pools.best_places(k, other_sources, *self._packs)

    def explain(self, recommendations: DataFrame) -> DataFrame:
        """Attribute ``recommendations`` (a few per user, scoring above 0) to their contributors.

        ``supporters`` counts the contributors who visited the location. ``top_neighbor_id``
        accounts for the largest fraction of the score, ``top_share``; ties go to the smallest id.
        Identifying individual peers requires pairwise comparison even within dense groups.
        """
        recipients = (
            self._singles.rows
            if self._crowds is None
            else materialize(self._compare(None))
        )
        similarity_sums = recipients.groupBy("user_id").agg(F.expr("sum(mass) AS mass"))
        contributor_prefs = self._profiles.selectExpr(
            "user_id AS giver_id", "location_id", "pref"
        )
        top_contributor = F.min(F.struct(-quantize_score("share"), "giver_id", "share"))
        return (
            materialize(recommendations.join(similarity_sums, "user_id"))
            .join(recipients.select("user_id", "giver_id", "weight"), "user_id")
            .join(contributor_prefs, ["giver_id", "location_id"])
            .withColumn("share", F.expr("least(weight / mass * pref / score, 1)"))
            .groupBy(*recommendations.columns)
            .agg(F.expr("count(*) AS supporters"), top_contributor.alias("leader"))
            .selectExpr(
                *recommendations.columns,
                "supporters",
                "leader.giver_id AS top_neighbor_id",
                "leader.share AS top_share",
            )
        )

    def _totals(self, k: int | None = None) -> PartitionedScores:
        """Score all candidates or, if ``k`` is given, at least each user's top ``k``."""
        source_factories = (
            [] if self._clusters is None else [lambda: self._clusters.places(k)]
        )
        return total_supplies(
            self._supplies(*source_factories, *self._whole_pools()), *self._packs
        )

    def _positive_totals(self) -> PartitionedScores:
        positive_sources = [
            PackSource(
                source.packs,
                replace(source.takers, rows=source.takers.rows.filter("mass > 0")),
            )
            for source in self._supplies(*self._whole_pools())
        ]
        totals = total_supplies(positive_sources, *self._packs)
        hot_scores = None if totals.hot is None else totals.hot.filter("score > 0")
        return PartitionedScores(totals.ordinary.filter("score > 0"), hot_scores)

    def _whole_pools(self) -> list[Callable[[], PackSource]]:
        return [] if self._crowds is None else [lambda: self._pools.supply]

    def _supplies(
        self, *source_factories: Callable[[], PackSource]
    ) -> list[PackSource]:
        """Concurrently build the individual contributors' source and any additional sources."""
        (packs, _), recipients, *other_sources = run_concurrently(
            self._profiles.sparkSession,
            lambda: self._packs,
            lambda: self._singles,
            *source_factories,
        )
        return [
            PackSource(packs.withColumnRenamed("user_id", "giver_id"), recipients),
            *other_sources,
        ]

    @cached_property
    def _clusters(self) -> _ClusterInputs | None:
        return (
            None
            if self._memberships is None
            else _ClusterInputs(self._profiles, self._memberships)
        )

    @property
    def _crowds(self) -> DenseGroups | None:
        return None if self._clusters is None else self._clusters.crowds

    @cached_property
    def _teams(self) -> ScoringGroups | None:
        if self._memberships is None:
            return build_neighbor_scoring_groups(*self._packs, self._neighbors)
        return (
            build_cluster_scoring_groups(self._packs[0], self._memberships)
            if self._neighbors is None
            else None
        )

    @cached_property
    def _rest(self) -> Candidates | None:
        """Candidates for the users not covered by a scoring group, or None if there are none."""
        remaining = self._teams.rest
        if remaining is None:
            return None
        if self._memberships is not None:
            return Candidates(
                materialize(filter_by_users(self._packs[0], remaining)),
                None,
                remaining,
                None,
            )
        symmetric_pairs = symmetrize_pairs(remaining)
        return Candidates(
            materialize(filter_by_users(self._packs[0], symmetric_pairs)),
            remaining,
            None,
            None,
        )

    @cached_property
    def _packs(self) -> tuple[DataFrame, SizeStats]:
        if self._packed is not None:
            sizes = self._packed.groupBy("user_id").agg(F.expr("sum(entries) AS rows"))
            stats_row = sizes.selectExpr(
                "zeroifnull(sum(rows))", "zeroifnull(max(rows))"
            ).first()
            return self._packed.select("user_id", "part", *PACK_COLUMNS), SizeStats(
                *stats_row
            )
        packs = gather_packs(self._profiles, ["user_id"], self._gauge)
        return materialize_with_stats(packs, ["user_id"], "entries")

    @cached_property
    def _singles(self) -> PackRecipients:
        return PackRecipients.store(self._compare(self._crowds))

    @cached_property
    def _pools(self) -> PooledProfiles:
        return self._crowds.pools()

    def _compare(self, dense_groups: DenseGroups | None) -> DataFrame:
        """Build ``PackRecipients`` rows for contributors, excluding what ``dense_groups`` cover."""
        profiles = self._profiles
        neighbors = self._neighbors

        def compare_explicit_neighbors() -> DataFrame:
            if dense_groups is None:
                return neighbor_similarity(profiles, neighbors, gauge=self._gauge)
            return dense_groups.unpooled(neighbors, profiles)

        if self._clusters is None:
            similarities = compare_explicit_neighbors()
        else:
            similarities = self._clusters.peers(dense_groups, profiles)
            if neighbors is not None:
                similarities = similarities.join(
                    neighbors, PAIR_KEY, "left_anti"
                ).unionByName(compare_explicit_neighbors())
        return similarities.filter("contributes").selectExpr(
            "user_id",
            "neighbor_id AS giver_id",
            "similarity AS weight",
            "similarity AS mass",
            "neighbor_places AS offered",
        )


def contributors(profiles: DataFrame, neighbors: DataFrame) -> DataFrame:
    """Materialize the ``neighbors`` who provide at least one candidate, with their similarity."""
    return materialize(neighbor_similarity(profiles, neighbors).filter("contributes"))


def score_candidates(
    profiles: DataFrame,
    neighbors: DataFrame | None = None,
    memberships: DataFrame | None = None,
    gauge: SizeStats | None = None,
) -> Candidates:
    """Compare users with their neighbours and return the resulting candidates.

    Neighbours are listed in a ``neighbors`` table, implied by shared clusters in ``memberships``,
    or both; duplicates count once. ``profiles`` is read several times, so it should be
    materialized. If it comes from ``build_profiles_with_stats``, pass its size statistics as
    ``gauge``. It may also be already packed by user, which avoids repacking.
    """
    if neighbors is None and memberships is None:
        raise ValueError("scoring needs a neighbour table, memberships or both")
    return Candidates(profiles, neighbors, memberships, gauge)


def friend_candidates(
    profiles: DataFrame, friendships: DataFrame, gauge: SizeStats | None = None
) -> Candidates:
    """Run ``score_candidates`` with friends as the neighbours."""
    friend_pairs = symmetrize_pairs(friendships.select("user_id", "friend_id"))
    return score_candidates(profiles, friend_pairs, gauge=gauge)


def cluster_candidates(
    profiles: DataFrame, memberships: DataFrame, gauge: SizeStats | None = None
) -> Candidates:
    """Run ``score_candidates`` with members of the same cluster as the neighbours."""
    return score_candidates(profiles, memberships=memberships, gauge=gauge)
