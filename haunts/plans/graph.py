"""Build, query, audit and export the graph of users, locations and clusters."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haunts.functions.geo import degrees_e7
from haunts.operators import graph as graphs
from haunts.operators.graph import CLUSTER, LOCATION, USER, VERTEX_KEY, Graph, union_all
from haunts.operators.neighbors import deduplicate_memberships, get_friend_neighbors
from haunts.operators.profiles import count_visits
from haunts.sources.network import Network
from haunts.sources.tables import OutputFolder, Table

logger = logging.getLogger(__name__)

POSITIONED_VERTEX = [*VERTEX_KEY, "lat", "lon"]


def _build_vertices(network: Network) -> DataFrame:
    return graphs.unify_vertices(network.users, network.locations, network.clusters)


def _build_visit_graph(network: Network, in_place: bool = False) -> Graph:
    """Build the graph of declared users and locations, with friendship and check-in edges."""
    return graphs.build_graph(
        network.checkins,
        network.friendships,
        network.users,
        network.locations,
        in_place,
    )


def build_declared_graph(network: Network, in_place: bool = False) -> Graph:
    """Build the graph of all declared vertices and the edges of all three kinds between them."""
    return _build_visit_graph(network, in_place).attach_clusters(
        network.memberships, network.clusters
    )


def get_graph_tables(output: OutputFolder) -> tuple[Table, Table]:
    """Return the ``vertices`` and ``edges`` tables, partitioned by kind for partition pruning."""
    return (
        output.table("vertices", partition_by=["kind"]),
        output.table("edges", partition_by=["src_kind", "dst_kind"]),
    )


def _empty_visits_column() -> dict[str, Column]:
    return {
        "visits": F.array().cast("array<struct<location_id: bigint, visits: bigint>>")
    }


def unify_vertices(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return all declared users, locations and clusters as vertices, with location coordinates."""
    return _build_vertices(Network(spark, input_dir)).select(*POSITIONED_VERTEX)


def derive_vertices(spark: SparkSession, input_dir: str) -> DataFrame:
    """Derive vertices from the ids in the edge tables, for networks without vertex tables.

    Each location gets the minimum (lat, lon) among its check-ins with both coordinates set.
    """
    network = Network(spark, input_dir)
    return graphs.unify_vertices(
        graphs.derive_users(network.friendships, network.checkins, network.memberships),
        graphs.derive_locations(network.checkins),
        graphs.derive_clusters(network.memberships),
    )


def build_graph(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return friendships and check-ins as edges, dropping those with an undeclared endpoint."""
    return _build_visit_graph(Network(spark, input_dir)).edges


def attach_clusters(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the graph of users and locations, extend it with clusters, and return its edges.

    Clusters do not have to be declared: any cluster with a declared member becomes a vertex. The
    cluster rows are appended to ``vertices`` and ``edges`` without rewriting those tables.
    """
    network = Network(spark, input_dir)
    vertices_table, edges_table = get_graph_tables(OutputFolder(spark, output_dir))
    graph = _build_visit_graph(network)
    stored_graph = Graph(
        vertices_table.write(graph.vertices), edges_table.write(graph.edges)
    )
    cluster_layer = stored_graph.cluster_layer(network.memberships)
    vertices_table.append(cluster_layer.vertices)
    edges_table.append(cluster_layer.edges)
    return edges_table.read()


def filter_vertices(
    spark: SparkSession, input_dir: str, *, kind: str = LOCATION
) -> DataFrame:
    """Return the vertices of one ``kind``: 'user', 'location' or 'cluster'."""
    graph = Graph.without_edges(_build_vertices(Network(spark, input_dir)))
    return graph.filter_vertices(kind).select(*POSITIONED_VERTEX)


def filter_edges(
    spark: SparkSession,
    input_dir: str,
    *,
    condition: str = "src_kind = 'user' AND src_id = 1",
) -> DataFrame:
    """Return the edges matching a SQL ``condition``; by default, the outgoing edges of user 1."""
    return (
        build_declared_graph(Network(spark, input_dir))
        .filter_edges(condition)
        .drop("ts")
    )


def map_vertices(
    spark: SparkSession,
    input_dir: str,
    *,
    kind: str = USER,
    attributes: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Set ``attributes`` on the vertices of one kind; by default, empty ``visits`` on users."""
    graph = Graph.without_edges(unify_vertices(spark, input_dir))
    return graph.map_vertices(
        kind, _empty_visits_column() if attributes is None else attributes
    ).vertices


def join_vertices(
    spark: SparkSession, input_dir: str, *, results: DataFrame | None = None
) -> DataFrame:
    """Join per-vertex ``results`` to users and locations; by default, each user's visit counts.

    Users without a matching result default to an empty ``visits`` array.
    """
    network = Network(spark, input_dir)
    vertices = graphs.unify_vertices(network.users.select("user_id"), network.locations)
    if results is None:
        results = (
            count_visits(network.checkins)
            .join(network.locations, "location_id", "left_semi")
            .groupBy(F.lit(USER).alias("kind"), F.col("user_id").alias("id"))
            .agg(
                F.expr(
                    "sort_array(collect_list(struct(location_id, visits))) AS visits"
                )
            )
        )
    graph = Graph.without_edges(vertices).map_vertices(USER, _empty_visits_column())
    return graph.join_vertices(results).vertices


def triplets(
    spark: SparkSession,
    input_dir: str,
    *,
    src_kind: str = LOCATION,
    dst_kind: str = USER,
) -> DataFrame:
    """Return the edges between two vertex kinds, with the attributes of both endpoints.

    Edges are directed user -> user, user -> cluster or location -> user; other pairs have no edges.
    """
    for kind in (src_kind, dst_kind):
        if kind not in (USER, LOCATION, CLUSTER):
            raise ValueError(
                f"unknown kind {kind!r}; use {USER!r}, {LOCATION!r} or {CLUSTER!r}"
            )
    network = Network(spark, input_dir)
    vertices_by_kind = {USER: network.users, LOCATION: network.locations}
    if CLUSTER in (src_kind, dst_kind):
        vertices_by_kind[CLUSTER] = network.clusters
        edges = graphs.unify_edges(memberships=network.memberships)
    elif src_kind == USER:
        edges = graphs.unify_edges(friendships=network.friendships)
    else:
        edges = graphs.unify_edges(checkins=network.checkins)
    columns = [
        f"{endpoint}_{name.removeprefix(f'{kind}_')}"
        for endpoint, kind in (("src", src_kind), ("dst", dst_kind))
        for name in vertices_by_kind[kind].columns
    ]
    graph = Graph(graphs.unify_vertices(*vertices_by_kind.values()), edges)
    return graph.triplets(src_kind, dst_kind).select(*columns, "ts")


def out_degree(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the outgoing edges of each user (stored friendships) and location (check-ins)."""
    return _build_visit_graph(Network(spark, input_dir)).out_degree()


def aggregate_neighbors(
    spark: SparkSession,
    input_dir: str,
    *,
    to: str = "both",
    condition: str = "true",
    aggregates: Sequence[str] = (
        "count(*) AS edges",
        "count(DISTINCT other_id) AS neighbors",
        "min(ts) AS first_ts",
        "max(ts) AS last_ts",
    ),
) -> DataFrame:
    """Aggregate each vertex's edges, grouped by edge direction and neighbor kind.

    The default aggregates give location popularity, user activity, friendship counts and cluster
    sizes. Ids do not have to be declared.
    """
    network = Network(spark, input_dir)
    edges = graphs.unify_edges(
        network.checkins, network.friendships, network.memberships
    )
    return graphs.aggregate_neighbors(
        edges,
        to,
        [F.expr(agg_sql) for agg_sql in aggregates],
        condition,
        by=["side", "other_kind"],
    )


def preview_graph(spark: SparkSession, input_dir: str, *, n: int = 5) -> DataFrame:
    """Return the first ``n`` vertices and the first ``n`` edges, in a deterministic order."""
    graph = _build_visit_graph(Network(spark, input_dir))
    vertices = graph.vertices.selectExpr("kind AS src_kind", "id AS src_id")
    return union_all(
        [
            graphs.preview(df, df.columns, n).selectExpr(f"'{element}' AS element", "*")
            for element, df in (("vertex", vertices), ("edge", graph.edges))
        ]
    )


def export_vertex_state(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export one record per declared vertex to ``vertex_state``, in JSON Lines format.

    User records hold visit counts and friends, location records hold coordinates in units of 1e-7
    degrees, and cluster records hold members. Only edges between declared vertices are included.
    Each run writes to a new directory that any JSON reader can open. Its path is logged and is also
    available from ``Table.current_folder``.
    """
    network = Network(spark, input_dir)
    vertices = _build_vertices(network)

    def collect_sorted(
        df: DataFrame, group_key: str, value_expr: str, alias: str
    ) -> DataFrame:
        grouped = graphs.filter_declared_edges(df, vertices).groupBy(group_key)
        return grouped.agg(F.expr(f"sort_array(collect_list({value_expr})) AS {alias}"))

    def serialize_state(kind: str, df: DataFrame, *fields: Column) -> DataFrame:
        state_json = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
        return df.select(F.lit(kind), f"{kind}_id", state_json).toDF(
            *VERTEX_KEY, "state_json"
        )

    def null_to_empty(column: str) -> Column:
        return F.expr(f"coalesce({column}, array()) AS {column}")

    friends = get_friend_neighbors(network.friendships).toDF("user_id", "friend_id")
    visits = count_visits(network.checkins)
    users = network.users.join(
        collect_sorted(visits, "user_id", "array(location_id, visits)", "visits"),
        "user_id",
        "left",
    ).join(
        collect_sorted(friends, "user_id", "friend_id", "friends"), "user_id", "left"
    )
    members = collect_sorted(
        deduplicate_memberships(network.memberships), "cluster_id", "user_id", "members"
    )
    coordinate_cols = degrees_e7("lat", 90).alias("lat_e7"), degrees_e7(
        "lon", 180
    ).alias("lon_e7")
    state_dfs = [
        serialize_state(USER, users, null_to_empty("visits"), null_to_empty("friends")),
        serialize_state(LOCATION, network.locations, *coordinate_cols),
        serialize_state(
            CLUSTER,
            network.clusters.join(members, "cluster_id", "left"),
            null_to_empty("members"),
        ),
    ]
    table = OutputFolder(spark, output_dir).table("vertex_state", file_format="json")
    exported = table.write(union_all(state_dfs))
    logger.info("exported the vertex state to %s", table.current_folder())
    return exported


def graph_integrity_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the rows of the three edge tables by outcome: null id, undeclared endpoint, or kept.

    Duplicates and self-loop friendships among the kept rows are also counted.
    """
    network = Network(spark, input_dir)
    vertices = _build_vertices(network)
    return union_all(
        [
            _compute_integrity_metrics(
                "checkins", network.checkins.drop("lat", "lon"), vertices
            ),
            _compute_integrity_metrics(
                "friendships", network.friendships, vertices, "user_id = friend_id"
            ),
            _compute_integrity_metrics("memberships", network.memberships, vertices),
        ]
    )


def _compute_integrity_metrics(
    table_name: str,
    df: DataFrame,
    vertices: DataFrame,
    self_loop_condition: str = "false",
) -> DataFrame:
    id_cols = graphs.id_columns(df)
    row_counts = df.groupBy(*df.columns).agg(F.expr("count(*) AS copies"))
    for column in id_cols:
        declared_ids = graphs.declared_ids(vertices, column).selectExpr(
            "*", f"true AS known_{column}"
        )
        row_counts = row_counts.join(declared_ids, column, "left")
    flagged_rows = row_counts.selectExpr(
        "*",
        " OR ".join(f"{column} IS NULL" for column in id_cols) + " AS incomplete",
        " AND ".join(f"known_{column} IS TRUE" for column in id_cols) + " AS kept",
    )
    metric_exprs = {
        "total_rows": "copies",
        "null_id_rows": "if(incomplete, copies, 0)",
        "undeclared_rows": "if(incomplete OR kept, 0, copies)",
        "kept_rows": "if(kept, copies, 0)",
        "repeated_rows": "if(kept, copies - 1, 0)",
        "self_links": f"if(kept AND {self_loop_condition}, copies, 0)",
    }
    return flagged_rows.selectExpr(
        f"'{table_name}' AS table_name",
        *(
            f"coalesce(sum({expr}), 0) AS {metric}"
            for metric, expr in metric_exprs.items()
        ),
    )
