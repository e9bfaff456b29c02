"""Compute the similarity distribution of cluster peers without enumerating pairs at hot keys.

If two members share only hot locations, their similarity depends only on their weights there.
Members with identical weights at the same hot keys form an equivalence class (the ``kind`` column),
and each pair of classes is compared once for all its members. Weights are ratios of visit counts,
so the number of classes grows far slower than the number of members, unless members appear in many
hot keys at once. Pairs that also share a non-hot location are compared individually and subtracted
from the count for their classes. Every pair is counted exactly once.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haunts.operators.neighbors import PAIR_KEY
from haunts.operators.profiles import VISIT_KEYS
from haunts.operators.similarity import (
    CLUSTER_LOCATION_KEYS,
    compare_pairs,
    compute_overlapping_peer_similarity,
)
from haunts.operators.skew import join_aggregate, measure_self_join_load, pairs_within
from haunts.sources.scratch import materialize

# Round weights so that floating-point error does not split equal visit ratios into separate classes.
WEIGHT_DIGITS = 13
# Bits of precision added by each of the two histogram passes that locate a percentile.
HISTOGRAM_BITS = 16
_KIND_PAIR_EXPRS = ["least(kind, other) AS low", "greatest(kind, other) AS high"]


def to_similarity_counts(similarities: DataFrame) -> DataFrame:
    """Convert one row per pair to the ``peer_similarity_counts`` schema."""
    return similarities.selectExpr("similarity", "1L AS pairs")


def peer_similarity_counts(member_profiles: DataFrame) -> DataFrame:
    """Return ``(similarity, pairs)`` counts for cluster peers who share a location.

    ``member_profiles`` must be materialized and hold each cluster member's location weights. A pair
    counts once, however many clusters it shares. A similarity may appear in several rows.
    """
    load = measure_self_join_load(member_profiles, CLUSTER_LOCATION_KEYS)
    if load.hot is None:
        return to_similarity_counts(
            compute_overlapping_peer_similarity(member_profiles, load).filter(
                "user_id < neighbor_id"
            )
        )

    non_hot = materialize(
        member_profiles.join(load.hot, CLUSTER_LOCATION_KEYS, "left_anti")
    )
    non_hot_pairs = (
        compute_overlapping_peer_similarity(non_hot)
        .filter("user_id < neighbor_id")
        .select(*PAIR_KEY)
    )
    vectors = materialize(
        member_profiles.groupBy(*VISIT_KEYS).agg(F.max("weight").alias("weight"))
    )
    scored_pairs = materialize(
        compare_pairs(non_hot_pairs, PAIR_KEY, vectors).select(*PAIR_KEY, "similarity")
    )

    entry = F.struct(
        *CLUSTER_LOCATION_KEYS, F.round("weight", WEIGHT_DIGITS).alias("weight")
    )
    hot_by_user = member_profiles.join(
        load.hot, CLUSTER_LOCATION_KEYS, "left_semi"
    ).groupBy("user_id")
    signatures = materialize(
        hot_by_user.agg(F.sort_array(F.collect_list(entry)).alias("seats"))
    )
    class_aggs = F.expr("min(user_id) AS kind"), F.expr("count(*) AS members")
    classes = materialize(signatures.groupBy("seats").agg(*class_aggs))
    user_classes = materialize(
        signatures.join(classes, "seats").select("user_id", "kind")
    )
    scored_counts = (
        scored_pairs.join(user_classes, "user_id")
        .join(user_classes.toDF("neighbor_id", "other"), "neighbor_id")
        .groupBy(*map(F.expr, _KIND_PAIR_EXPRS))
        .agg(F.expr("count(*) AS listed"))
    )
    return (
        join_aggregate(
            _compute_kind_similarities(classes), scored_counts, ["low", "high"], "left"
        )
        .selectExpr("similarity", "pairs - zeroifnull(listed) AS pairs")
        .filter("pairs > 0")
        .union(to_similarity_counts(scored_pairs))
    )


def _compute_kind_similarities(classes: DataFrame) -> DataFrame:
    """Compute ``pairs`` and ``similarity`` within each class and between classes sharing a hot key."""
    entries = classes.selectExpr("kind", "members", "inline(seats)")
    right_aliases = {"kind": "other", "members": "others", "weight": "match"}
    inter_class = pairs_within(
        entries, CLUSTER_LOCATION_KEYS, right_aliases
    ).selectExpr(
        *_KIND_PAIR_EXPRS,
        "members * others AS pairs",
        "cluster_id",
        "weight * match AS part",
    )
    intra_class = entries.selectExpr(
        "kind", "kind", "members * (members - 1) div 2", "cluster_id", "weight * weight"
    )
    return (
        inter_class.union(intra_class)
        .groupBy("low", "high", "pairs", "cluster_id")
        .agg(F.expr("least(sum(part), 1) AS similarity"))
        .groupBy("low", "high", "pairs")
        .agg(F.expr("max(similarity) AS similarity"))
    )


def similarity_percentiles(
    counts: DataFrame, percentiles: Sequence[int], total_pairs: int | None = None
) -> DataFrame:
    """Return ``(percentile, pairs, similarity)`` for ``counts``, zero-padded to ``total_pairs``.

    A coarse histogram finds the bin of each percentile, and a second one subdivides only those
    bins. Both have a bounded size, and the result is within 2 ** -32 of the value at the exact
    rank. The result is empty if there are no pairs.
    """
    zero_row = counts.sparkSession.range(1, numPartitions=1).selectExpr("0D", "0L")
    counts = materialize(counts).union(zero_row)
    fine_bin = F.floor(F.col("similarity") * 4**HISTOGRAM_BITS)
    coarse_bin = F.shiftright(fine_bin, HISTOGRAM_BITS)
    histogram = (
        counts.groupBy(coarse_bin.alias("bin")).sum("pairs").toArrow().sort_by("bin")
    )
    bins, sizes = (column.to_numpy() for column in histogram.columns)
    counted_pairs = int(sizes.sum())
    total_pairs = counted_pairs if total_pairs is None else total_pairs
    ranks = [max(-(-percentile * total_pairs // 100), 1) for percentile in percentiles]
    target_bins = bins.take(
        np.searchsorted(total_pairs - counted_pairs + sizes.cumsum(), ranks),
        mode="clip",
    )

    target_ranks = (
        F.struct(
            F.lit(percentile).alias("percentile"),
            F.lit(rank).cast("bigint").alias("rank"),
        )
        for percentile, rank in zip(percentiles, ranks)
    )
    return (
        counts.groupBy(
            coarse_bin, F.when(coarse_bin.isin(target_bins.tolist()), fine_bin)
        )
        .agg(F.expr("min(similarity) AS similarity"), F.expr("sum(pairs) AS size"))
        .withColumn(
            "reached",
            total_pairs
            - counted_pairs
            + F.sum("size").over(Window.orderBy("similarity")),
        )
        .select("similarity", "reached", F.inline(F.array(*target_ranks)))
        .filter("reached >= rank")
        .groupBy("percentile")
        .agg(
            F.expr(f"{total_pairs}L AS pairs"), F.expr("min(similarity) AS similarity")
        )
    )
