"""Score members of very large clusters by pre-aggregating per location instead of self-joining.

A *dense group* is the set of members of one cluster who visited one location, when there are too
many to compare pairwise. With unit-normalized profiles w, similarity is a sum over shared
locations, so the score contribution of a dense group at location k can be pre-aggregated:

    sum over v of w(u, k) * w(v, k) * pref(v, l)  =  w(u, k) * sum over v of w(v, k) * pref(v, l)

The last sum is a *pool*: one aggregated profile that each member uses like a neighbour's profile.
Two rules need special handling.

- A peer counts once, however many clusters are shared. A member's dense groups at a location are
  therefore ordered largest first, and each pool excludes the members of the earlier groups.
- A peer with no new location is excluded from the denominator. Such a peer's locations are a subset
  of the user's, which a set containment join finds once for all members with the same locations.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haunts.operators.containment import Containment, compute_set_containment
from haunts.operators.neighbors import PAIR_KEY, symmetrize_pairs
from haunts.operators.pools import PooledProfiles
from haunts.operators.profiles import VISIT_KEYS
from haunts.operators.similarity import (
    CLUSTER_LOCATION_KEYS,
    compare_members,
    to_directed_pairs,
    neighbor_similarity,
)
from haunts.operators.skew import (
    fanout_join,
    compute_group_sizes,
    join_aggregate,
    restrict,
)
from haunts.session import run_concurrently
from haunts.sources.scratch import materialize

_POOL_KEY = [*CLUSTER_LOCATION_KEYS, "earlier"]
# Weights are later subtracted from their total, so sum them as decimals to avoid rounding error.
# This keeps a tiny denominator precise, and makes it exactly 0 when there are no contributors.
_DECIMAL_WEIGHT_SQL = "CAST(weight AS decimal(27, 26))"


@dataclass(frozen=True)
class DenseGroups:
    """The dense groups in a set of cluster member profiles, built by ``find_dense_groups``.

    ``cells`` identifies the groups by cluster and location, and ``giants`` has all member profile
    rows of their clusters. ``visits`` has one row per user and location in any dense group, with
    the ids of those clusters in ``crowds``.
    """

    cells: DataFrame
    giants: DataFrame
    visits: DataFrame

    def peers(self, member_profiles: DataFrame, profiles: DataFrame) -> DataFrame:
        """Return ``unpooled`` similarities for members who share a location outside dense groups.

        Pairing on those locations misses the ones inside dense groups, bounded by ``hidden``. These
        matter only if they could account for all of either user's remaining locations, or if the
        users may share multiple clusters. Only such pairs are recomputed from their full profiles.
        """
        is_multi_cluster = F.expr("min(cluster_id) != max(cluster_id) AS several")
        members = member_profiles.groupBy("user_id").agg(
            is_multi_cluster, F.expr("max(places) AS places")
        )
        hidden_counts = members.join(
            compute_group_sizes(self.visits, ["user_id"]), "user_id"
        ).selectExpr("user_id", "if(several, places, rows) AS hidden")
        sparse_rows = join_aggregate(
            member_profiles.join(self.cells, CLUSTER_LOCATION_KEYS, "left_anti"),
            hidden_counts,
            "user_id",
            "left",
        )
        sparse_rows = materialize(sparse_rows.drop("norm").fillna(0, ["hidden"]))
        max_missed = "least(hidden, their_hidden)"
        is_conclusive = F.expr(
            f"{max_missed} = 0 OR shared + {max_missed} < least(first_size, second_size)"
        )
        pairs = compare_members(
            sparse_rows, CLUSTER_LOCATION_KEYS, carried=["hidden"]
        ).withColumn("sure", is_conclusive)
        pairs = materialize(pairs.drop("hidden", "their_hidden"))
        ambiguous_pairs = symmetrize_pairs(pairs.filter("NOT sure").select(*PAIR_KEY))
        return to_directed_pairs(pairs.filter("sure")).unionByName(
            self.unpooled(ambiguous_pairs, profiles)
        )

    def unpooled(self, neighbors: DataFrame, profiles: DataFrame) -> DataFrame:
        """Compute ``neighbor_similarity`` without double-counting pooled contributions.

        A location where both users are in the same dense group counts as shared, but does not add
        to ``similarity``.
        """
        tagged_profiles = profiles.join(
            self.visits.select(*VISIT_KEYS, "crowds"), VISIT_KEYS, "left"
        )
        tagged_profiles = materialize(
            tagged_profiles.select(*VISIT_KEYS, "pref", "crowds")
        )
        return neighbor_similarity(tagged_profiles, neighbors, pooled_in="crowds")

    def pools(self) -> PooledProfiles:
        """Build the pooled profiles and, for each pool, the members with a contributor in it."""
        memberships = self.visits.selectExpr(
            "*", "posexplode(crowds) AS (at, cluster_id)"
        )
        memberships = memberships.withColumn("earlier", F.expr("slice(crowds, 1, at)"))
        pools = materialize(
            memberships.select(*_POOL_KEY)
            .distinct()
            .withColumn("giver_id", F.monotonically_increasing_id())
        )
        contributors = materialize(
            fanout_join(memberships.drop("earlier"), pools, CLUSTER_LOCATION_KEYS)
            .filter("NOT arrays_overlap(crowds, earlier)")
            .select("giver_id", "cluster_id", "user_id", "weight")
        )
        pool_members = memberships.join(pools, _POOL_KEY).select(*contributors.columns)
        member_locations = self.giants.select("cluster_id", *VISIT_KEYS)
        pooled_profiles, recipients = run_concurrently(
            pools.sparkSession,
            lambda: materialize(self._pooled_places(contributors)),
            lambda: materialize(
                _with_similarity_mass(
                    pool_members,
                    contributors,
                    compute_set_containment(member_locations),
                )
            ),
        )
        return PooledProfiles(pooled_profiles, recipients)

    def _pooled_places(self, contributors: DataFrame) -> DataFrame:
        profiles = self.giants.selectExpr(
            "cluster_id", *VISIT_KEYS, "weight * norm AS pref"
        )
        contributions = fanout_join(contributors, profiles, ["cluster_id", "user_id"])
        return contributions.groupBy("giver_id", "location_id").agg(
            F.expr("sum(weight * pref) AS pref")
        )


def find_dense_groups(member_profiles: DataFrame, hot_cells: DataFrame) -> DenseGroups:
    """Find the dense groups in the clusters that appear in ``hot_cells``.

    Hot cells have too many pairs for one task and are always dense. Any other location in those
    clusters is dense if its members would produce more pairs than their profiles have rows in total.
    """
    hot_cluster_profiles = materialize(
        restrict(member_profiles, hot_cells.select("cluster_id"))
    )
    cell_sizes = hot_cluster_profiles.groupBy(*CLUSTER_LOCATION_KEYS).agg(
        F.expr("count(*) AS members"), F.expr("avg(places) AS mean")
    )
    dense_cells = cell_sizes.join(hot_cells, CLUSTER_LOCATION_KEYS, "left").filter(
        "rows IS NOT NULL OR members > mean"
    )
    cells = materialize(dense_cells.select(*CLUSTER_LOCATION_KEYS, "members"))
    clusters_by_size_sql = (
        "sort_array(collect_list(struct(-members, cluster_id))).cluster_id AS crowds"
    )
    visits = hot_cluster_profiles.join(cells, CLUSTER_LOCATION_KEYS).groupBy(
        *VISIT_KEYS
    )
    return DenseGroups(
        cells,
        hot_cluster_profiles,
        materialize(
            visits.agg(F.expr("max(weight) AS weight"), F.expr(clusters_by_size_sql))
        ),
    )


def _with_similarity_mass(
    recipients: DataFrame, contributors: DataFrame, containment: Containment
) -> DataFrame:
    """Add ``mass``: each recipient's total similarity to the pool's contributors at its location."""
    member_keys = ["cluster_id", "user_id"]
    weights_by_kind = materialize(
        contributors.join(containment.kinds.toDF(*member_keys, "inner"), member_keys)
        .groupBy("giver_id", "cluster_id", "inner")
        .agg(F.expr(f"sum({_DECIMAL_WEIGHT_SQL}) AS part"))
    )
    totals = weights_by_kind.groupBy("giver_id").agg(F.expr("sum(part) AS total"))
    subset_pairs = containment.within.withColumnRenamed("scope", "cluster_id")
    subset_weights = (
        fanout_join(subset_pairs, weights_by_kind, ["cluster_id", "inner"])
        .groupBy("giver_id", "outer")
        .agg(F.expr("sum(part) AS idle"))
    )
    with_totals = join_aggregate(
        recipients.join(containment.kinds.toDF(*member_keys, "outer"), member_keys),
        totals,
        "giver_id",
    )
    return (
        join_aggregate(with_totals, subset_weights, ["giver_id", "outer"], "left")
        .withColumn("mass", F.expr("weight * double(coalesce(total - idle, total))"))
        .filter("mass > 0")
        .select("user_id", "giver_id", "weight", "mass")
    )
