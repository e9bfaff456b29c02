"""K-core decomposition of the bipartite graph of users and the locations they visited.

Each vertex's core estimate starts at its degree. An iteration lowers it to the h-index of its
neighbours: the largest k such that k neighbours have an estimate of at least k. Iterations
alternate between users and locations, and the estimates converge to the core numbers.

While many estimates are decreasing, each iteration sends all of them along all edges. The long tail
that follows is incremental: each vertex tracks its ``support``, the number of neighbours whose
estimate is at least its own. Only vertices whose estimate decreased notify their neighbours, and
only vertices with insufficient support are recomputed.

Broadcasts go through the driver and there are many iterations, so every join has an explicit
strategy hint and only a bounded number of changed rows is ever broadcast.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from haunts.operators.graph import LOCATION, USER, union_all
from haunts.operators.propagation import STEPS_PER_SAVE, Edges
from haunts.operators.skew import (
    compute_group_sizes,
    join_aggregate,
    materialize_with_stats,
)
from haunts.session import get_rows_per_task
from haunts.sources.scratch import materialize

# Switch to incremental updates once the sum of the estimates decreases by less than this fraction
# between two checkpoints.
FEW_FALLS = 0.02
BROADCAST_ROWS = 100_000

_OPPOSITE_KIND = {USER: LOCATION, LOCATION: USER}


@dataclass(frozen=True)
class _Vertices:
    """Materialized vertex ``rows``, with their ``count`` and total degree (``links``)."""

    rows: DataFrame
    count: int
    links: int

    def select(self, *columns: str) -> DataFrame:
        """Select ``columns`` and add a join hint based on the vertex count."""
        return _with_join_hint(self.rows.selectExpr(*columns), self.count)

    def send(self, edges: Edges, *columns: str) -> DataFrame:
        """Send ``columns`` along the vertices' ``edges`` and add a join hint to the messages."""
        join_edges = edges.unsalted() if self.count <= BROADCAST_ROWS else edges
        return _with_join_hint(join_edges.send(self.select("id", *columns)), self.links)


def core_numbers(visits: DataFrame) -> DataFrame:
    """Return ``(kind, id, links, core)`` for each user and location in ``visits``.

    ``visits`` must be a materialized DataFrame of distinct user-location pairs.
    """
    out_edges = {
        USER: Edges(visits.toDF("src", "dst")),
        LOCATION: Edges(visits.toDF("dst", "src")),
    }

    def propagate(kind: str, estimates: DataFrame) -> DataFrame:
        return _compute_core_support(out_edges[kind].send(estimates.hint("merge")))

    users = compute_group_sizes(visits, ["user_id"]).toDF("id", "core")
    total = visits.count()
    decrease = None
    # If all edges fit in one task, full iterations are cheaper than incremental updates.
    threshold = FEW_FALLS if total > get_rows_per_task(visits.sparkSession) else 0
    while decrease is None or decrease > threshold * total:
        for _ in range(STEPS_PER_SAVE // 2):
            users = propagate(LOCATION, propagate(USER, users))
        users, stats = materialize_with_stats(users, ["id"], "core")
        decrease, total = total - stats.rows, stats.rows

    estimates = {USER: users, LOCATION: propagate(USER, users)}
    if decrease:
        locations = materialize(estimates[LOCATION])
        estimates = {
            USER: materialize(propagate(LOCATION, locations)),
            LOCATION: locations,
        }
        before = users.selectExpr("id", "core AS was").hint("merge")
        _propagate_decreases(
            out_edges, estimates, _find_decreased(before, estimates[USER])
        )
    results = [
        cores.selectExpr(f"'{kind}'", "id", "links", "int(core)")
        for kind, cores in estimates.items()
    ]
    return union_all([df.toDF("kind", "id", "links", "core") for df in results])


def _propagate_decreases(
    out_edges: dict[str, Edges], estimates: dict[str, DataFrame], decreased: _Vertices
) -> None:
    """Propagate from the ``decreased`` users until convergence, updating ``estimates`` in place."""
    for kind in itertools.cycle([LOCATION, USER]):
        if not decreased.count:
            return
        vertices = estimates[kind]
        neighbors = estimates[_OPPOSITE_KIND[kind]]
        messages = decreased.send(out_edges[_OPPOSITE_KIND[kind]], "was", "core AS now")
        affected, unsupported = _materialize_vertices(
            join_aggregate(messages, vertices, "id")
            .filter("now < core AND core <= was")
            .groupBy("id", "links", "core")
            .agg(F.expr("max(support) - count(*) AS support")),
            "support < core",
        )
        neighbor_cores = join_aggregate(
            unsupported.send(out_edges[kind]), neighbors, "id"
        ).selectExpr("src AS id", "core")
        decreased = _find_decreased(
            unsupported.select("id", "core AS was"),
            _compute_core_support(neighbor_cores),
        )
        unaffected = vertices.join(affected.select("id"), "id", "left_anti")
        estimates[kind] = materialize(
            union_all(
                [
                    unaffected,
                    affected.rows.filter("support >= core"),
                    decreased.rows.drop("was"),
                ]
            )
        )


def _with_join_hint(rows: DataFrame, count: int) -> DataFrame:
    return rows.hint("broadcast" if count <= BROADCAST_ROWS else "merge")


def _materialize_vertices(rows: DataFrame, *conditions: str) -> list[_Vertices]:
    """Materialize ``rows`` and return the full set, followed by one subset per condition."""
    conditions, observation = ["true", *conditions], Observation()
    metrics = (
        F.expr(
            f"array(count_if({condition}), zeroifnull(sum(if({condition}, links, 0)))) AS part_{i}"
        )
        for i, condition in enumerate(conditions)
    )
    materialized = materialize(rows.observe(observation, *metrics))
    return [
        _Vertices(materialized.filter(condition), *observation.get[f"part_{i}"])
        for i, condition in enumerate(conditions)
    ]


def _find_decreased(before: DataFrame, after: DataFrame) -> _Vertices:
    """Return the vertices in ``after`` whose ``core`` is below their ``was`` value in ``before``."""
    return _materialize_vertices(after.join(before, "id").filter("core < was"))[0]


def _compute_core_support(neighbor_cores: DataFrame) -> DataFrame:
    """Compute ``(id, links, core, support)`` from one ``(id, core)`` row per neighbour."""
    # Aggregating by distinct value first keeps window partitions small, even for a hot location.
    support_sql = "sum(count) OVER (PARTITION BY id ORDER BY core DESC) AS support"
    return (
        neighbor_cores.groupBy("id", "core")
        .count()
        .selectExpr("id", "core", support_sql)
        .groupBy("id")
        .agg(
            F.expr("max(support) AS links"),
            F.expr("max(struct(least(core, support) AS core, support)) AS best"),
        )
        .select("id", "links", "best.*")
    )
