"""Find each user's k nearest neighbors by cosine similarity, exactly or within a given tolerance.

Locations are split into a popular head and a long tail. Each tail location sends its visitors one
packed row listing all of them with their head vectors (their weights at popular locations). A
user's task can then compute the full similarity to each co-visitor and emit only the top k. The
k-th similarity becomes the threshold that other candidates must reach.

Popular locations have too many visitors to self-join. Locations are ordered by descending visitor
count, and a user's prefix norm (``length``) at a location is the norm of their weights up to and
including it. The similarity of two users is at most the product of their prefix norms at the last
location they share. Candidates are therefore scanned by descending prefix norm, and only while this
upper bound reaches the user's rising threshold.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haunts.functions.ordering import SCORE_DECIMALS, score_desc_order
from haunts.operators.neighbors import PAIR_KEY
from haunts.operators.ordered import rank_within_groups, add_preceding_sums, top_k
from haunts.operators.profiles import VISIT_KEYS, l2_normalize_profiles, count_visitors
from haunts.operators.skew import (
    fanout_join,
    join_aggregate,
    measure_load,
    shuffle_and_explode,
)
from haunts.session import releasing_shuffles, get_rows_per_task
from haunts.sources.scratch import materialize

# Number of visitor bands scanned between threshold updates. Affects performance only.
BANDS_PER_PASS = 5

_HEAD_DOT_PRODUCT_SQL = """aggregate(
    zip_with(places, weights,
        (place, mine) -> mine * get(their_weights, int(array_position(their_places, place)) - 1)),
    0D, (total, product) -> total + coalesce(product, 0D))"""


def nearest_users(profiles: DataFrame, k: int, slack: float = 0.0) -> DataFrame:
    """Up to ``k`` other users per user as ``(user_id, neighbor_id, similarity, rank)``.

    Similarities are true cosines above 0, and a list is short only if there is nobody else. Without
    ``slack`` the lists are exact, ties going to the smallest id. With it, nobody who is left out is
    more than ``slack`` above the last one listed.
    """
    spark = profiles.sparkSession
    is_popular = F.col("visitors") > math.isqrt(get_rows_per_task(spark))
    with releasing_shuffles(spark):
        unit_vectors = l2_normalize_profiles(profiles).drop("places")
        weights = materialize(
            join_aggregate(unit_vectors, count_visitors(profiles), "location_id")
        )
        head_vectors = _build_head_vectors(weights.filter(is_popular))
        found = materialize(
            _top_k_neighbors(
                _score_tail_pairs(weights.filter(~is_popular), head_vectors), k
            )
        )
        found = _merge_head_only_neighbors(
            found, _entries(weights.filter(is_popular), head_vectors), k, slack
        )
    return found.select(*PAIR_KEY, "similarity", "rank")


def _top_k_neighbors(scored_pairs: DataFrame, k: int, *extra_keys: str) -> DataFrame:
    return top_k(
        scored_pairs,
        ["user_id", *extra_keys],
        score_desc_order("similarity", "neighbor_id"),
        k,
    )


def _build_head_vectors(head_weights: DataFrame) -> DataFrame:
    """Materialize each user's popular ``places`` and their ``weights`` as parallel arrays."""
    head_expr = F.expr("sort_array(collect_list(struct(location_id, weight))) AS head")
    head_vectors = head_weights.groupBy("user_id").agg(head_expr)
    return materialize(
        head_vectors.selectExpr(
            "user_id", "head.location_id AS places", "head.weight AS weights"
        )
    )


def _score_tail_pairs(tail_weights: DataFrame, head_vectors: DataFrame) -> DataFrame:
    """Compute the ``similarity`` of users who share a tail location, in the first user's task."""
    load = measure_load(
        tail_weights.groupBy("user_id").agg(F.expr("sum(visitors) AS rows"))
    )
    visitors = tail_weights.filter("visitors > 1").join(head_vectors, "user_id", "left")
    visitors = visitors.selectExpr(
        *VISIT_KEYS,
        "concat(array(location_id), coalesce(places, array())) AS places",
        "concat(array(weight), coalesce(weights, array())) AS weights",
    )
    visitor_sql = (
        "struct(user_id, places, weights, array_repeat(user_id, size(places)) AS ids)"
    )
    packed = (
        visitors.repartition(load.tasks, "location_id")
        .groupBy("location_id")
        .agg(F.expr(f"collect_list({visitor_sql}) AS everyone"))
        .selectExpr(
            "inline(everyone)",
            "flatten(everyone.ids) AS neighbor_id",
            "flatten(everyone.places) AS place",
            "flatten(everyone.weights) AS theirs",
        )
    )
    exploded, group_keys = shuffle_and_explode(
        packed.drop("ids"), "user_id", ["neighbor_id", "place", "theirs"], load
    )
    product_sql = (
        "theirs * get(weights, int(array_position(places, place)) - 1) AS product"
    )
    # The head dot product is repeated once per shared tail location, so divide by that count.
    head_dot_sql = "zeroifnull(sum(product) FILTER (WHERE NOT quiet)) / count_if(quiet)"
    return (
        exploded.filter("user_id != neighbor_id")
        .selectExpr(
            *group_keys, "neighbor_id", product_sql, "place = places[0] AS quiet"
        )
        .groupBy(*group_keys, "neighbor_id")
        .agg(
            F.expr(
                f"least(sum(product) FILTER (WHERE quiet) + {head_dot_sql}, 1) AS similarity"
            )
        )
        .select(*PAIR_KEY, "similarity")
    )


def _entries(head_weights: DataFrame, head_vectors: DataFrame) -> DataFrame:
    """Build inverted index entries with each user's ``weight`` at each popular location.

    ``length`` is the prefix norm including the location, and ``rest`` is the norm excluding it.
    Users with the same ``prefix`` hash have the same weights up to and including the location.
    """
    entry_hash = F.expr(
        "CAST(xxhash64(location_id, floor(weight * 1e12 + 0.5)) AS decimal(20))"
    )
    sum_exprs = {"squares": F.expr("weight * weight"), "marks": entry_hash}
    entries = add_preceding_sums(
        head_weights, ["user_id"], [F.desc("visitors"), "location_id"], sum_exprs
    ).select(
        *VISIT_KEYS,
        "weight",
        F.sqrt("squares").alias("rest"),
        F.expr("sqrt(squares + weight * weight) AS length"),
        F.xxhash64("marks", entry_hash).alias("prefix"),
    )
    return materialize(entries.join(head_vectors, "user_id"))


def _band_by_norm(entries: DataFrame, k: int) -> DataFrame:
    """Materialize each location's visitors in bands of doubling size, by descending prefix norm.

    Among visitors with the same prefix, only the ``k + 1`` smallest ids are kept, since no others
    can become neighbors through that location.
    """
    pruned = materialize(
        top_k(entries, ["location_id", "prefix"], ["user_id"], k + 1).drop("rank")
    )
    norm_desc_order = [F.desc("length"), F.desc("weight"), "user_id"]
    neighbor_columns = ("weight", "rest", "length", "places", "weights")
    return materialize(
        rank_within_groups(pruned, ["location_id"], norm_desc_order).selectExpr(
            "location_id",
            f"int(ceil(log2(ceil(rank / {3 * (k + 1)})))) AS band",
            "user_id AS neighbor_id",
            *(f"{name} AS their_{name}" for name in neighbor_columns),
        )
    )


def _merge_head_only_neighbors(
    found: DataFrame, entries: DataFrame, k: int, slack: float
) -> DataFrame:
    """Merge neighbors who share only popular locations into the top-k lists in ``found``.

    The head dot product underestimates the similarity of pairs that also share a tail location.
    This is safe because their full similarity is either already in ``found`` or was too low.
    """
    banded = _band_by_norm(entries, k)
    band_max_norms = banded.groupBy("location_id", "band").agg(
        F.expr("max(their_length) AS longest")
    )
    threshold = F.col("similarity") + (slack or -(10.0**-SCORE_DECIMALS))
    for last_band in itertools.count(0, BANDS_PER_PASS):
        thresholds = found.filter(f"rank = {k}").select(
            "user_id", threshold.alias("bar")
        )
        queries = (
            entries.drop("prefix")
            .join(thresholds, "user_id", "left")
            .fillna(0, ["bar"])
        )
        current_bands = band_max_norms.filter(
            f"band > {last_band - BANDS_PER_PASS} AND band <= {last_band}"
        )
        probes = materialize(
            join_aggregate(queries, current_bands, "location_id").filter(
                "length * longest >= bar"
            )
        )
        if probes.isEmpty():
            return found
        scored_pairs = (
            fanout_join(probes, banded, ["location_id", "band"])
            .filter(
                "weight * their_weight + rest * their_rest >= bar AND user_id != neighbor_id"
            )
            .selectExpr(
                "location_id",
                *PAIR_KEY,
                f"least({_HEAD_DOT_PRODUCT_SQL}, 1) AS similarity",
            )
        )
        candidates = found.union(
            _top_k_neighbors(scored_pairs, k, "location_id").select(*found.columns)
        )
        by_pair = candidates.repartition("user_id").groupBy(*PAIR_KEY)
        found = materialize(
            _top_k_neighbors(by_pair.agg(F.expr("max(similarity) AS similarity")), k)
        )
