"""Connected components by iterative graph contraction."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haunts.operators.skew import join_aggregate
from haunts.sources.scratch import materialize

# Arrow batches that a task holds in memory at once: a million edges at Spark's default batch size.
BATCHES_PER_CHUNK = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(id, component, members)`` for each vertex of a two-column undirected edge list.

    ``component`` is the smallest id in the component and ``members`` is its size.

    In each iteration, every task runs union-find on its local edges, and each vertex is merged into
    the lowest-hash root that any task assigned to it. The hash is reseeded every iteration, so the
    graph shrinks by a constant factor each time and even a long chain converges quickly.
    """
    leader_mappings = []
    for seed in itertools.count():
        stars = materialize(_contract_to_local_stars(edges.toDF("a", "b"), seed))
        leaders = stars.groupBy("id").agg(F.expr("min_by(root, priority) AS leader"))
        leader_mappings.append(leaders)
        contracted = join_aggregate(
            join_aggregate(stars, leaders, "id"), leaders.toDF("root", "other"), "root"
        )
        edges = materialize(
            contracted.where("leader != other").select("leader", "other").distinct()
        )
        if edges.isEmpty():
            break

    labels = leader_mappings.pop()
    for leaders in reversed(leader_mappings):
        labels = join_aggregate(
            leaders, labels.toDF("leader", "last"), "leader", "left"
        ).selectExpr("id", "coalesce(last, leader) AS leader")
    labels = materialize(labels)
    component_stats = labels.groupBy("leader").agg(
        F.expr("min(id) AS component"), F.expr("count(*) AS members")
    )
    return join_aggregate(labels, component_stats, "leader").select(
        "id", "component", "members"
    )


def _contract_to_local_stars(edges: DataFrame, seed: int) -> DataFrame:
    """Replace each chunk of edges with ``(id, root)`` star graphs that preserve connectivity."""

    def find_local_roots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        while chunk := list(itertools.islice(batches, BATCHES_PER_CHUNK)):
            endpoints = pd.concat(chunk).to_numpy().ravel()
            hashes, first_indices, vertex_indices = np.unique(
                pd.util.hash_array(endpoints + seed).view(np.int64),
                return_index=True,
                return_inverse=True,
            )
            src = vertex_indices[0::2]
            dst = vertex_indices[1::2]
            root = np.arange(len(hashes))
            while (root[src] != root[dst]).any():
                np.minimum.at(
                    root,
                    np.maximum(root[src], root[dst]),
                    np.minimum(root[src], root[dst]),
                )
                while (root != root[root]).any():
                    root = root[root]
            ids = endpoints[first_indices]
            yield pd.DataFrame({"id": ids, "root": ids[root], "priority": hashes[root]})

    return edges.mapInPandas(
        find_local_roots, "id bigint, root bigint, priority bigint"
    )
