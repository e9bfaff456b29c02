"""Cosine similarity between selected pairs of sparse vectors.

Location is never the only join key for profiles: a popular location would produce a cross product
of all its visitors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haunts.operators.neighbors import PAIR_KEY, deduplicate_memberships
from haunts.operators.profiles import VISIT_KEYS, compute_profile_norms
from haunts.operators.skew import (
    SizeStats,
    StageLoad,
    compute_group_sizes,
    join_aggregate,
    measure_self_join_load,
    pairs_within,
)
from haunts.session import get_rows_per_task
from haunts.sources.scratch import materialize

CLUSTER_LOCATION_KEYS = ["cluster_id", "location_id"]
# Vectors with up to this many features are packed into a single row.
MAX_PACKED_VECTOR_LENGTH = 2_048


def compare_pairs(
    pairs: DataFrame,
    id_columns: Sequence[str],
    vectors: DataFrame,
    gauge: SizeStats | None = None,
) -> DataFrame:
    """Compare the two vectors identified by ``id_columns`` for each of the distinct ``pairs``.

    ``vectors`` has three columns: id, feature and weight. Every pair is kept and gains
    ``first_size`` and ``second_size`` (feature count of each side), ``shared`` (common feature
    count) and ``similarity`` (cosine: 0 if nothing is shared, null if either side has no vector).

    Vectors are normally packed into arrays so that each pair stays one row. If one is too long to
    pack, only the shorter vector of the pair is exploded and joined to the other, so a huge vector
    is not replicated for each of its pairs. Passing size statistics of the features per id as
    ``gauge`` can skip the scan for oversized vectors.

    An optional fourth column of ``vectors`` lists the pools that already account for a weight. A
    feature that both sides have in the same pool counts as shared but adds nothing to the cosine.
    """
    id_column = vectors.columns[0]
    max_length = min(MAX_PACKED_VECTOR_LENGTH, get_rows_per_task(vectors.sparkSession))
    oversized = compute_group_sizes(vectors, [id_column]).filter(f"rows > {max_length}")
    if (gauge is not None and gauge.most <= max_length) or oversized.isEmpty():
        return _compare_packed(pairs, id_columns, vectors)
    oversized, flagged_pairs = materialize(oversized), pairs
    for i, column in enumerate(id_columns):
        flagged_pairs = flagged_pairs.join(
            oversized.toDF(column, f"_long_{i}"), column, "left"
        )
    flagged_pairs = materialize(flagged_pairs)
    packable_pairs, oversized_pairs = (
        flagged_pairs.filter(f"coalesce(_long_0, _long_1) {null_check}").select(
            *pairs.columns
        )
        for null_check in ("IS NULL", "IS NOT NULL")
    )
    packed_results = _compare_packed(
        packable_pairs, id_columns, vectors.join(oversized, id_column, "left_anti")
    )
    return packed_results.unionByName(
        _compare_exploded(oversized_pairs, id_columns, vectors)
    )


def _compare_packed(
    pairs: DataFrame, id_columns: Sequence[str], vectors: DataFrame
) -> DataFrame:
    array_columns = ["_features", "_weights", "_pools"][: len(vectors.columns) - 1]
    packed_vectors = (
        vectors.toDF("_owner", *array_columns)
        .groupBy("_owner")
        .agg(
            F.expr("sqrt(sum(_weights * _weights)) AS _norm"),
            F.collect_list(F.struct(*array_columns)).alias("_pack"),
        )
        .select("_owner", "_norm", *(f"_pack.{name}" for name in array_columns))
    )
    joined = pairs
    for i, id_column in enumerate(id_columns, start=1):
        side = packed_vectors.toDF(
            id_column, *(f"{name}_{i}" for name in ["_norm", *array_columns])
        )
        joined = join_aggregate(joined, side, id_column, "left")

    def build_lookup_exprs(name: str) -> list[str]:
        return [
            f"{name}_{i}[int(array_position(_features_{i}, _common)) - 1]"
            for i in (1, 2)
        ]

    product = " * ".join(build_lookup_exprs("_weights"))
    if "_pools" in array_columns:
        product = f"if(arrays_overlap({', '.join(build_lookup_exprs('_pools'))}), 0, {product})"
    dot_product = f"aggregate(_shared, 0D, (_total, _common) -> _total + {product})"
    return (
        joined.withColumn("_shared", F.array_intersect("_features_1", "_features_2"))
        .selectExpr(
            *pairs.columns,
            "bigint(zeroifnull(array_size(_features_1))) AS first_size",
            "bigint(zeroifnull(array_size(_features_2))) AS second_size",
            "bigint(zeroifnull(array_size(_shared))) AS shared",
            f"{dot_product} / (_norm_1 * _norm_2) AS similarity",
        )
        .withColumn("similarity", F.expr("if(similarity > 1, 1, similarity)"))
    )


def _compare_exploded(
    pairs: DataFrame, id_columns: Sequence[str], vectors: DataFrame
) -> DataFrame:
    first_id, second_id = id_columns
    num_columns = len(vectors.columns)
    product = "_weight * _match"
    if num_columns == 4:
        product = f"if(arrays_overlap(_pools, _their_pools), 0, {product})"
    lookup_vectors = vectors.toDF(
        *["_partner", "_feature", "_match", "_their_pools"][:num_columns]
    )
    vectors = vectors.toDF(*["_owner", "_feature", "_weight", "_pools"][:num_columns])
    vector_stats = vectors.groupBy("_owner").agg(
        F.expr("count(*)"), F.expr("sqrt(sum(_weight * _weight))")
    )
    pair_stats = join_aggregate(
        pairs, vector_stats.toDF(first_id, "_size_1", "_norm_1"), first_id, "left"
    )
    pair_stats = join_aggregate(
        pair_stats,
        vector_stats.toDF(second_id, "_size_2", "_norm_2"),
        second_id,
        "left",
    )
    pair_stats = pair_stats.selectExpr(
        *pairs.columns,
        "zeroifnull(_size_1) AS first_size",
        "zeroifnull(_size_2) AS second_size",
        "_norm_1 * _norm_2 AS _norms",
    )
    # Pairs with a missing vector join to a sentinel row. An outer join would keep them too, but
    # Spark could then not split the rows of a huge vector across tasks.
    sentinel_exprs = ["0L", *(num_columns - 1) * ["NULL"], "true"]
    sentinel_row = vectors.sparkSession.range(1, numPartitions=1).selectExpr(
        *sentinel_exprs
    )
    padded_vectors = vectors.withColumn("_blank", F.lit(False)).union(sentinel_row)
    shorter_id = f"if(first_size <= second_size, {first_id}, {second_id})"
    return (
        pair_stats.selectExpr(
            "*",
            "_norms IS NULL AS _blank",
            f"if(_norms IS NULL, 0, {shorter_id}) AS _owner",
            f"if(first_size <= second_size, {second_id}, {first_id}) AS _partner",
        )
        .join(padded_vectors, ["_owner", "_blank"])
        .join(lookup_vectors, ["_partner", "_feature"], "left")
        .groupBy(*pair_stats.columns)
        .agg(
            F.expr("count(_match) AS shared"),
            F.expr(f"zeroifnull(sum({product})) / _norms AS similarity"),
        )
        .withColumn("similarity", F.expr("if(similarity > 1, 1, similarity)"))
        .drop("_norms")
    )


def compare_profiles(
    pairs: DataFrame, id_columns: Sequence[str], profiles: DataFrame
) -> DataFrame:
    """Run ``compare_pairs`` on pairs of users, using their preference profiles as vectors."""
    return compare_pairs(
        pairs, id_columns, profiles.select("user_id", "location_id", "pref")
    )


def count_shared(
    pairs: DataFrame, id_columns: Sequence[str], sets: DataFrame, output_column: str
) -> DataFrame:
    """Add ``output_column`` with the size of the intersection of each pair's sets.

    ``sets`` has two columns, id and element, and no duplicate rows.
    """
    compared = compare_pairs(pairs, id_columns, sets.withColumn("_weight", F.lit(1.0)))
    return compared.select(*pairs.columns, F.col("shared").alias(output_column))


def join_shared_features(pairs: DataFrame, features: DataFrame) -> DataFrame:
    """Return one row for each pair of ids and each feature they have in common.

    ``pairs`` has two columns. ``features`` has an id, a feature and any extra columns. The result
    names the two ids ``a`` and ``b``, where ``a`` has fewer features and is the exploded side, and
    includes the extra columns of each with the prefix ``a_`` or ``b_``.
    """
    id_column, feature_column, *extra_columns = features.columns
    sizes = compute_group_sizes(features, [id_column])
    sized_pairs = join_aggregate(
        pairs.toDF("one", "other"), sizes.toDF("one", "size"), "one"
    )
    sized_pairs = join_aggregate(
        sized_pairs, sizes.toDF("other", "other_size"), "other"
    )

    def alias_features(alias: str) -> DataFrame:
        return features.toDF(
            alias, feature_column, *(f"{alias}_{column}" for column in extra_columns)
        )

    ordered_pairs = sized_pairs.selectExpr(
        "if(size <= other_size, one, other) AS a",
        "if(size <= other_size, other, one) AS b",
    )
    return ordered_pairs.join(alias_features("a"), "a").join(
        alias_features("b"), ["b", feature_column]
    )


def neighbor_similarity(
    profiles: DataFrame,
    neighbors: DataFrame,
    pooled_in: str | None = None,
    gauge: SizeStats | None = None,
) -> DataFrame:
    """Compute the cosine ``similarity`` of each user and neighbour who both have a profile.

    The neighbour ``contributes`` if the user has not visited all of their ``neighbor_places``.
    Pairs are deduplicated, and a pair listed in both directions is compared only once.
    ``pooled_in`` names a column of pools; see ``compare_pairs`` for pools and ``gauge``.
    """
    undirected_pairs = (
        neighbors.filter("user_id != neighbor_id")
        .selectExpr(
            "least(user_id, neighbor_id) AS user_id",
            "greatest(user_id, neighbor_id) AS neighbor_id",
            "user_id < neighbor_id AS ascending",
        )
        .groupBy(*PAIR_KEY)
        .agg(
            F.expr("max(ascending) AS forward"),
            F.expr("max(NOT ascending) AS backward"),
        )
    )
    vectors = profiles.select(*VISIT_KEYS, "pref", *filter(None, [pooled_in]))
    compared = compare_pairs(undirected_pairs, PAIR_KEY, vectors, gauge)
    return to_directed_pairs(
        compared.filter("first_size > 0 AND second_size > 0"), "forward", "backward"
    )


def member_tastes(profiles: DataFrame, memberships: DataFrame) -> DataFrame:
    """Return member profiles per ``cluster_id``, with L2-normalized preferences as ``weight``."""
    members = join_aggregate(
        deduplicate_memberships(memberships), compute_profile_norms(profiles), "user_id"
    )
    return join_aggregate(profiles, members, "user_id").selectExpr(
        "cluster_id", *VISIT_KEYS, "pref / norm AS weight", "norm", "places"
    )


def compute_overlapping_peer_similarity(
    member_profiles: DataFrame, load: StageLoad | None = None
) -> DataFrame:
    """Compute ``neighbor_similarity`` for cluster peers who share a location.

    ``member_profiles`` is the materialized output of ``member_tastes``. It is self-joined on both
    cluster and location, so the many pairs with similarity 0 are never generated. ``load`` is the
    result of ``measure_self_join_load`` for those keys, if already known.
    """
    return to_directed_pairs(
        compare_members(member_profiles, CLUSTER_LOCATION_KEYS, load)
    )


def compute_peer_similarity(profiles: DataFrame, memberships: DataFrame) -> DataFrame:
    """Compute ``neighbor_similarity`` for all cluster peers without exploding a profile per pair.

    Members are joined on their shared locations, plus a sentinel location with a null weight so
    that pairs with no overlap are included.
    """
    member_profiles = materialize(member_tastes(profiles, memberships).drop("norm"))
    sentinel_rows = member_profiles.withColumns(
        {"location_id": F.lit(0), "weight": F.lit(None)}
    ).distinct()
    padded_profiles = member_profiles.union(sentinel_rows).withColumn(
        "blank", F.isnull("weight")
    )
    return to_directed_pairs(
        compare_members(padded_profiles, [*CLUSTER_LOCATION_KEYS, "blank"])
    )


def compare_members(
    member_profiles: DataFrame,
    keys: list[str],
    load: StageLoad | None = None,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Compare members as ``compare_pairs`` does, by self-joining their profiles on ``keys``.

    ``member_profiles`` is the materialized output of ``member_tastes``. ``carried`` lists per-user
    columns to pass through; the neighbour's values are added with the prefix ``their_``.
    """
    user_rows = member_profiles.selectExpr(
        *keys, "user_id", "weight", "places AS first_size", *carried
    )
    carried_aliases = {name: f"their_{name}" for name in carried}
    neighbor_aliases = {
        "user_id": "neighbor_id",
        "weight": "match",
        "first_size": "second_size",
        **carried_aliases,
    }
    pair_columns = [
        *PAIR_KEY,
        "first_size",
        "second_size",
        *carried_aliases,
        *carried_aliases.values(),
    ]
    load = load or measure_self_join_load(user_rows, keys)
    return (
        pairs_within(user_rows, keys, neighbor_aliases, load)
        .selectExpr(*pair_columns, "cluster_id", "weight * match AS product")
        .repartition(load.tasks, *PAIR_KEY)
        .groupBy(*pair_columns, "cluster_id")
        .agg(
            F.expr("count(product) AS shared"),
            F.expr("least(zeroifnull(sum(product)), 1) AS similarity"),
        )
        .groupBy(*pair_columns)
        .agg(F.expr("max(shared) AS shared"), F.expr("max(similarity) AS similarity"))
    )


def to_directed_pairs(
    compared: DataFrame,
    forward_condition: str = "true",
    backward_condition: str = "true",
) -> DataFrame:
    """Expand compared pairs into one row for each direction whose SQL condition holds."""
    return (
        compared.selectExpr(
            "similarity",
            "shared",
            f"stack(2, {forward_condition}, user_id, neighbor_id, second_size,"
            f" {backward_condition}, neighbor_id, user_id, first_size)"
            " AS (wanted, user_id, neighbor_id, neighbor_places)",
        )
        .filter("wanted")
        .withColumn("contributes", F.expr("shared < neighbor_places"))
        .select(*PAIR_KEY, "similarity", "contributes", "neighbor_places")
    )


def sum_similarities(similarities: DataFrame) -> DataFrame:
    """Return each user's number of ``contributors`` and their total similarity as ``mass``."""
    return (
        similarities.filter("contributes")
        .groupBy("user_id")
        .agg(F.expr("count(*) AS contributors"), F.expr("sum(similarity) AS mass"))
    )
