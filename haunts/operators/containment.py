"""Set containment join that avoids comparing every pair of sets with a common element.

Identical sets are deduplicated into one canonical set, identified by ``kind``. Each canonical set
is indexed in a prefix tree by its few rarest elements, then probes the branches whose elements it
contains. Candidates found at the leaves are filtered by size and by a 64-bit signature, then
verified element by element. The number of candidate pairs can still be quadratic when many sets
contain only frequent elements.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haunts.operators.ordered import top_k
from haunts.operators.skew import fanout_join, compute_group_sizes, join_aggregate
from haunts.sources.scratch import materialize

TREE_DEPTH = 3

_SIGNATURE_BIT_SQL = "shiftleft(1L, int(xxhash64(element) & 63))"
_ENTRY_COLUMNS = ["scope", "kind", "element"]
_KIND_COLUMNS = ["scope", "kind", "size", "signature"]


@dataclass(frozen=True)
class Containment:
    """Materialized results of a set containment join within each scope.

    ``kinds`` has ``(scope, owner, kind)``, where ``kind`` is the smallest owner id with that same
    set. ``within`` has ``(scope, inner, outer)`` for each pair of kinds where ``inner`` is a subset
    of or equal to ``outer``.
    """

    kinds: DataFrame
    within: DataFrame


def compute_set_containment(rows: DataFrame) -> Containment:
    """Find subset relations in materialized, distinct ``(scope, owner, element)`` id rows."""
    rows = rows.toDF("scope", "owner", "element")
    sets = rows.groupBy("scope", "owner").agg(
        F.expr("count(*) AS size"),
        F.expr(f"bit_or({_SIGNATURE_BIT_SQL}) AS signature"),
        *(
            F.expr(f"bit_xor(xxhash64({seed}, element)) AS digest_{seed}")
            for seed in (1, 2)
        ),
    )
    dedup_keys = [name for name in sets.columns if name != "owner"]
    canonical_sets = sets.groupBy(*dedup_keys).agg(F.expr("min(owner) AS kind"))
    kinds = materialize(
        join_aggregate(sets, canonical_sets, dedup_keys).select("owner", *_KIND_COLUMNS)
    )
    entries = materialize(
        rows.join(kinds.filter("owner = kind"), ["scope", "owner"]).select(
            *_KIND_COLUMNS, "element"
        )
    )

    inner_entries = entries.select(*_ENTRY_COLUMNS).withColumnRenamed("kind", "inner")
    verified_pairs = (
        _find_candidate_pairs(entries)
        .join(inner_entries, ["scope", "inner"])
        .join(entries, _ENTRY_COLUMNS, "left_semi")
        .groupBy("scope", "inner", "kind", "inner_size")
        .count()
        .filter("count = inner_size")
        .selectExpr("scope", "inner", "kind AS outer")
    )
    self_pairs = kinds.filter("owner = kind").select("scope", "kind", "kind")
    return Containment(
        kinds.select("scope", "owner", "kind"),
        materialize(verified_pairs.union(self_pairs)),
    )


def _find_candidate_pairs(entries: DataFrame) -> DataFrame:
    """Pair each ``kind`` with the smaller ``inner`` sets whose rarest elements it contains."""
    with_counts = join_aggregate(
        entries,
        compute_group_sizes(entries, ["scope", "element"]),
        ["scope", "element"],
    )
    rarest = top_k(with_counts, _KIND_COLUMNS, ["rows", "element"], TREE_DEPTH).groupBy(
        *_KIND_COLUMNS
    )
    paths = materialize(
        rarest.agg(
            F.expr("sort_array(collect_list(struct(rank, element))).element AS path")
        )
    )

    def node_id_sql(depth: int) -> str:
        return f"xxhash64(slice(path, 1, {depth}))"

    frontier = entries.selectExpr(*_KIND_COLUMNS, "xxhash64(array(element)) AS node")
    for depth in range(1, TREE_DEPTH):
        # A path shorter than the tree depth repeats its last element and stays at the same node.
        branches = paths.selectExpr(
            "scope",
            f"{node_id_sql(depth)} AS node",
            f"path[least({depth}, size(path) - 1)] AS element",
            f"{node_id_sql(depth + 1)} AS child",
        )
        probes = fanout_join(frontier, branches.distinct(), ["scope", "node"])
        matched = probes.filter(f"signature & {_SIGNATURE_BIT_SQL} != 0").join(
            entries, _ENTRY_COLUMNS, "left_semi"
        )
        frontier = materialize(matched.selectExpr(*_KIND_COLUMNS, "child AS node"))

    leaves = paths.selectExpr(*_KIND_COLUMNS, node_id_sql(TREE_DEPTH))
    leaves = leaves.toDF("scope", "inner", "inner_size", "inner_signature", "node")
    return (
        fanout_join(frontier, leaves, ["scope", "node"])
        .filter("inner_size < size AND inner_signature & ~signature = 0")
        .select("scope", "kind", "inner", "inner_size")
    )
