"""Mine frequent itemsets of visited locations and derive association rules from them.

Itemsets grow by one location per level. Locations are ordered by ascending popularity, and an
itemset is stored as a ``prefix`` and its ``last`` location. Two itemsets with the same prefix are
joined only if one user supports both, so the cost depends on the visitors of rare locations, and
popular locations do not generate candidates of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haunts.operators.graph import union_all
from haunts.operators.ordered import top_k
from haunts.operators.skew import (
    fanout_join,
    compute_group_sizes,
    join_aggregate,
    measure_self_join_load,
)
from haunts.sources.scratch import materialize

_ITEMSET_KEY = ["prefix", "last"]
_USER_PREFIX_KEY = ["user_id", "prefix"]


def find_frequent_itemsets(user_locations: DataFrame, min_visitors: int) -> DataFrame:
    """Return every sorted set of ``places`` with at least ``min_visitors`` common ``visitors``.

    ``user_locations`` must be materialized and have one row per user and location.
    """
    if min_visitors < 1:
        raise ValueError("a set of places needs at least one visitor")
    user_itemsets = user_locations.selectExpr(
        "user_id", "CAST(array() AS array<bigint>)", "location_id"
    )
    user_itemsets = _filter_by_support(
        user_itemsets.toDF("user_id", *_ITEMSET_KEY), min_visitors
    )
    levels = [materialize(user_itemsets.withColumn("popularity", F.col("visitors")))]
    while not levels[-1].isEmpty():
        levels.append(
            materialize(
                _filter_by_support(
                    _extend_itemsets(levels[-1], min_visitors), min_visitors
                )
            )
        )
    itemsets = union_all(levels).selectExpr(
        "sort_array(prefix || array(last)) AS places", "visitors"
    )
    return materialize(itemsets.distinct())


def mine_association_rules(
    user_locations: DataFrame, min_visitors: int, min_confidence: float
) -> DataFrame:
    """Derive ``(given_ids, location_id, visitors, confidence, lift)`` rules from frequent itemsets.

    ``confidence`` is the fraction of users who visited ``location_id`` among those who visited all
    of ``given_ids``. ``lift`` is the confidence divided by the same fraction among all users.
    """
    itemsets = find_frequent_itemsets(user_locations, min_visitors)
    user_count = user_locations.select("user_id").distinct().count()
    singletons = itemsets.filter("size(places) = 1").selectExpr("places[0]", "visitors")
    return (
        itemsets.filter("size(places) > 1")
        .withColumn("location_id", F.explode("places"))
        .withColumn("given_ids", F.expr("array_remove(places, location_id)"))
        .join(itemsets.toDF("given_ids", "of_given"), "given_ids")
        .withColumn("confidence", F.expr("visitors / of_given"))
        .filter(F.col("confidence") >= min_confidence)
        .join(singletons.toDF("location_id", "of_place"), "location_id")
        .withColumn("lift", F.expr(f"confidence * {user_count} / of_place"))
        .select("given_ids", "location_id", "visitors", "confidence", "lift")
    )


def _filter_by_support(user_itemsets: DataFrame, min_visitors: int) -> DataFrame:
    support = user_itemsets.groupBy(*_ITEMSET_KEY).agg(F.expr("count(*) AS visitors"))
    return join_aggregate(
        user_itemsets, support.filter(f"visitors >= {min_visitors}"), _ITEMSET_KEY
    )


def _extend_itemsets(user_itemsets: DataFrame, min_visitors: int) -> DataFrame:
    """Return the next level's candidate itemsets, with one row per supporting user.

    A user with very many locations would make the self-join quadratic. A frequent itemset has at
    least ``min_visitors`` supporting users, so up to ``min_visitors - 1`` of the heaviest can be
    excluded from candidate generation without missing it.
    """
    extensions = user_itemsets.selectExpr(
        *_USER_PREFIX_KEY, "last AS added", "popularity AS added_popularity"
    )
    included = user_itemsets
    excluded = user_itemsets.limit(0)
    load = measure_self_join_load(user_itemsets, _USER_PREFIX_KEY)
    if load.hot is not None:
        hot_rows = user_itemsets.join(load.hot, _USER_PREFIX_KEY)
        excluded = materialize(
            top_k(hot_rows, _ITEMSET_KEY, [F.desc("rows"), "user_id"], min_visitors - 1)
        )
        included = materialize(
            user_itemsets.join(excluded, ["user_id", *_ITEMSET_KEY], "left_anti")
        )
    partial_support = (
        fanout_join(included, extensions, _USER_PREFIX_KEY, load=load)
        .filter("array(popularity, last) < array(added_popularity, added)")
        .groupBy(*_ITEMSET_KEY, "added")
        .count()
    )
    candidates = join_aggregate(
        partial_support,
        compute_group_sizes(excluded, _ITEMSET_KEY),
        _ITEMSET_KEY,
        "left",
    )
    candidates = materialize(
        candidates.filter(f"count + zeroifnull(rows) >= {min_visitors}")
    )
    return (
        fanout_join(user_itemsets, candidates, _ITEMSET_KEY)
        .join(extensions, [*_USER_PREFIX_KEY, "added"])
        .selectExpr("user_id", "prefix || array(last)", "added", "added_popularity")
        .toDF("user_id", *_ITEMSET_KEY, "popularity")
    )
