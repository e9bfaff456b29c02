"""Find each user's top-k locations in very large pools without joining whole pools to their members.

The pool of a popular location contains nearly all locations of its cluster and is received by a
large share of the members, so summing whole pools is quadratic. Each pool is therefore truncated at
a *floor*, the first value after its top entries, and only the excess over that floor is shuffled:

    score = summed excess + summed residual,    where 0 <= summed residual <= summed floors

The locations with the highest excess form a user's shortlist, and their residuals are looked up
individually. The shortlist's lowest excess plus the floors is an upper bound on the score of any
other location. If all of a user's top k exceed that bound, their result is exact. The remaining
users are retried with lower floors and longer shortlists, and in the worst case with whole pools.
"""

from __future__ import annotations

import functools
import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haunts.functions.ordering import SCORE_DECIMALS, score_desc_order, quantize_score
from haunts.operators.offers import PackSource, materialize_packs, aggregate_in_batches
from haunts.operators.ordered import rank_within_groups, top_k
from haunts.operators.profiles import VISIT_KEYS, filter_by_users
from haunts.operators.skew import SizeStats, join_aggregate
from haunts.session import run_concurrently
from haunts.sources.scratch import materialize

logger = logging.getLogger(__name__)

# Initial shortlist length and pool depth (locations read per pool), as multiples of k.
SHORTLIST_SIZE_FACTOR = 3
FIRST_DEPTH = 8
# Each additional pass multiplies the pool depth and the shortlist length by this factor.
SHORTLIST_GROWTH_FACTOR = 4
MAX_SHORTLIST_LENGTH = 1_000


@dataclass(frozen=True)
class PooledProfiles:
    """Materialized pools of ``(giver_id, location_id, pref)`` rows and their recipients.

    ``takers`` holds the recipients as ``(user_id, giver_id, weight, mass)`` with a positive mass,
    and is also materialized.
    """

    places: DataFrame
    takers: DataFrame

    @functools.cached_property
    def supply(self) -> PackSource:
        """The untruncated pools as a ``PackSource``."""
        return PackSource.of(materialize_packs(self.places, ["giver_id"]), self.takers)

    def best_places(
        self,
        k: int,
        other_sources: Sequence[PackSource],
        visited_packs: DataFrame,
        visited_stats: SizeStats,
    ) -> DataFrame:
        """Rank each user's top ``k`` by ``total_supplies`` of these pools and ``other_sources``."""
        ranked, recipients = run_concurrently(
            visited_packs.sparkSession,
            lambda: materialize(
                rank_within_groups(self.places, ["giver_id"], [F.desc("pref")])
            ),
            lambda: materialize(self._takers_with_shares(other_sources)),
        )
        results = []
        depth = FIRST_DEPTH * k
        length = SHORTLIST_SIZE_FACTOR * k
        while True:
            floors = ranked.filter(f"rank = {depth + 1}").selectExpr(
                "giver_id", "pref AS floor"
            )
            top_entries = join_aggregate(
                ranked.filter(f"rank <= {depth}"), floors, "giver_id", "left"
            )
            excess = top_entries.withColumn("pref", F.expr("pref - zeroifnull(floor)"))
            excess_source = PackSource.of(
                materialize_packs(excess, ["giver_id"]), recipients.drop("share")
            )
            shortlists = aggregate_in_batches(
                [*other_sources, excess_source],
                visited_packs,
                visited_stats,
                functools.partial(_select_top_k, k=length),
            )
            recipient_floors = recipients.join(floors, "giver_id")
            with_residuals = self._completed(shortlists, recipient_floors)
            results.append(
                materialize(_select_guaranteed_top_k(with_residuals, k, length))
            )

            pending_users = (
                recipient_floors.select("user_id")
                .distinct()
                .join(results[-1], "user_id", "left_anti")
            )
            pending_users = materialize(pending_users)
            pending_count = pending_users.count()
            logger.info(
                "%d users need more than %d places of a pool", pending_count, depth
            )
            if not pending_count:
                return functools.reduce(DataFrame.union, results)
            depth *= SHORTLIST_GROWTH_FACTOR
            length = max(
                length, min(SHORTLIST_GROWTH_FACTOR * length, MAX_SHORTLIST_LENGTH)
            )
            recipients, visited_packs = (
                materialize(filter_by_users(df, pending_users))
                for df in (recipients, visited_packs)
            )
            other_sources = [
                source.for_users(pending_users) for source in other_sources
            ]

    def _takers_with_shares(self, other_sources: Sequence[PackSource]) -> DataFrame:
        """Add each recipient's ``share``: the weight divided by their total mass over all sources."""
        recipient_dfs = (self.takers, *(source.takers.rows for source in other_sources))
        masses = functools.reduce(
            DataFrame.union, (df.select("user_id", "mass") for df in recipient_dfs)
        )
        divisors = masses.groupBy("user_id").agg(F.expr("sum(mass) AS divisor"))
        with_divisors = join_aggregate(self.takers, divisors, "user_id")
        return with_divisors.selectExpr(
            *self.takers.columns, "weight / divisor AS share"
        )

    def _completed(
        self, shortlists: DataFrame, recipient_floors: DataFrame
    ) -> DataFrame:
        """Add the residual score ``rest`` from truncated pools and its upper bound ``floors``."""
        residuals = (
            shortlists.join(recipient_floors, "user_id")
            .join(self.places, ["giver_id", "location_id"], "left")
            .groupBy(*VISIT_KEYS)
            .agg(
                F.expr("sum(share * least(zeroifnull(pref), floor)) AS rest"),
                F.expr("sum(share * floor) AS floors"),
            )
        )
        return shortlists.join(residuals, VISIT_KEYS, "left")


def _select_top_k(scores: DataFrame, k: int) -> DataFrame:
    return top_k(scores, ["user_id"], score_desc_order("score", "location_id"), k)


def _select_guaranteed_top_k(shortlists: DataFrame, k: int, length: int) -> DataFrame:
    """Return the top ``k`` locations of each user whose shortlist is guaranteed to contain them."""
    user_window = Window.partitionBy("user_id")
    # Scores that quantize to the same value are tied, so a location outside the shortlist may
    # exceed its last score by up to one quantization step.
    cutoff_score = (
        F.max(F.expr(f"if(rank = {length}, score, 0)")).over(user_window)
        + 10.0**-SCORE_DECIMALS
    )
    exact_scores = shortlists.withColumns(
        {
            "ceiling": cutoff_score + F.col("floors"),
            "score": F.expr("score + zeroifnull(rest)"),
        }
    )
    num_above_bound = F.count_if(
        quantize_score("score") > quantize_score("ceiling")
    ).over(user_window)
    flagged = exact_scores.withColumn(
        "settled", F.isnull("floors") | (num_above_bound >= k)
    )
    return _select_top_k(flagged.filter("settled").select(*VISIT_KEYS, "score"), k)
