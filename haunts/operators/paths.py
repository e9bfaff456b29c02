"""Shortest paths and triangles in a symmetric neighbour table."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haunts.operators.components import connected_components
from haunts.operators.graph import union_all
from haunts.operators.neighbors import orient_by_degree
from haunts.operators.propagation import Edges
from haunts.operators.skew import fanout_join, join_aggregate
from haunts.session import get_rows_per_task
from haunts.sources.scratch import materialize

LEVELS_PER_SWEEP = 12


def compute_hop_distances(
    neighbors: DataFrame, sources: DataFrame, levels_per_sweep: int = LEVELS_PER_SWEEP
) -> DataFrame:
    """Return ``(id, hops, via)`` for every user reachable from the one-column table ``sources``.

    ``via`` is the smallest id among the neighbours that are one hop closer.

    Each sweep runs a distributed breadth-first search (BFS), which quickly covers most of a social
    graph. The unvisited remainder splits into connected components, such as long chains that would
    cost one job per hop. Components that fit in one task are finished with a local BFS, and only
    larger ones go into the next sweep.
    """
    edge_df = neighbors.toDF("src", "dst")
    frontier = materialize(
        sources.toDF("id").selectExpr("id", "0 AS hops", "bigint(NULL) AS via")
    )
    results = [frontier]
    while True:
        edges, prev_frontier = Edges(edge_df), frontier
        for _ in range(levels_per_sweep):
            next_frontier = (
                edges.send(frontier.select("id", "hops"))
                .groupBy("id")
                .agg(F.expr("min(hops) + 1 AS hops"), F.expr("min(src) AS via"))
            )
            # In an undirected graph, an edge cannot lead back by more than one level.
            next_frontier = materialize(
                next_frontier.join(frontier.union(prev_frontier), "id", "left_anti")
            )
            if next_frontier.isEmpty():
                return union_all(results)
            prev_frontier, frontier = frontier, next_frontier
            results.append(frontier)

        visited = materialize(union_all(results))
        component_edges = _find_reachable_components(edge_df, visited)
        results = [visited, _run_component_bfs(component_edges.where("fits"))]
        edge_df = component_edges.where("NOT fits").select("src", "dst")


def _find_reachable_components(edge_df: DataFrame, visited: DataFrame) -> DataFrame:
    """Return the edges into and within each reachable component (``pocket``) of unvisited users."""
    edges_to_unvisited = materialize(
        edge_df.join(visited.selectExpr("id AS dst"), "dst", "left_anti").join(
            visited.selectExpr("id AS src", "hops"), "src", "left"
        )
    )
    internal_edges = edges_to_unvisited.selectExpr("if(hops IS NULL, src, dst)", "dst")
    labels = connected_components(internal_edges).selectExpr(
        "id AS dst", "component AS pocket"
    )
    labelled_edges = materialize(edges_to_unvisited.join(labels, "dst"))
    reachable_components = (
        labelled_edges.groupBy("pocket")
        .agg(
            F.expr("count(hops) AS entrances"),
            F.expr(f"count(*) <= {get_rows_per_task(edge_df.sparkSession)} AS fits"),
        )
        .where("entrances > 0")
    )
    return join_aggregate(labelled_edges, reachable_components, "pocket")


def _run_component_bfs(component_edges: DataFrame) -> DataFrame:
    """Run a vectorized BFS per component from its entry vertices, which share one hop distance."""

    def run_bfs(edge_pdf: pd.DataFrame) -> pd.DataFrame:
        edge_pdf = edge_pdf.sort_values("src")
        ids, endpoints = np.unique(
            edge_pdf[["src", "dst"]].to_numpy().T, return_inverse=True
        )
        src, dst = endpoints.reshape(2, -1)
        offsets = np.searchsorted(src, np.arange(len(ids) + 1))
        hops = np.zeros(len(ids), np.int32)
        via = np.zeros(len(ids), np.int64)
        frontier = np.unique(src[edge_pdf.hops.notna()])
        level = int(edge_pdf.hops.max())
        while len(frontier):
            degrees = offsets[frontier + 1] - offsets[frontier]
            out_edges = np.arange(degrees.sum()) + np.repeat(
                offsets[frontier + 1] - degrees.cumsum(), degrees
            )
            out_edges = out_edges[hops[dst[out_edges]] == 0]
            # Edges are sorted by source, so the first edge to a vertex has the smallest source id.
            frontier, first_indices = np.unique(dst[out_edges], return_index=True)
            level += 1
            hops[frontier], via[frontier] = level, src[out_edges[first_indices]]
        return pd.DataFrame({"id": ids, "hops": hops, "via": ids[via]})[hops > 0]

    return component_edges.groupBy("pocket").applyInPandas(
        run_bfs, "id bigint, hops int, via bigint"
    )


def count_triangles(neighbors: DataFrame) -> DataFrame:
    """Count the ``triangles`` of each ``user_id`` that belongs to at least one.

    Edges are oriented toward the higher-degree endpoint, so each triangle is found once and two-hop
    paths never fan out through a high-degree user.
    """
    oriented_edges = materialize(orient_by_degree(neighbors))
    paths = fanout_join(
        oriented_edges.toDF("low", "middle"),
        oriented_edges.toDF("middle", "high"),
        ["middle"],
    )
    return (
        paths.join(oriented_edges.toDF("low", "high"), ["low", "high"], "left_semi")
        .selectExpr("stack(3, low, middle, high) AS user_id")
        .groupBy("user_id")
        .agg(F.expr("count(*) AS triangles"))
    )
