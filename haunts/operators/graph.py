"""Model the network as a directed multigraph of users, locations and clusters.

A vertex is identified by ``(kind, id)``. Edges run from user to friend, from location to visitor
and from member to cluster; duplicate rows are parallel edges. The vertex and edge views are unions
of typed tables with literal kinds, so filtering on a kind lets Spark prune the other table scans.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haunts.operators.profiles import drop_null_ids
from haunts.sources.scratch import materialize

USER = "user"
LOCATION = "location"
CLUSTER = "cluster"
VERTEX_KEY = ["kind", "id"]
OPPOSITE_END = {"src": "dst", "dst": "src"}

# The kind of vertex that each id column of an edge table refers to.
KIND_OF_COLUMN = {
    "user_id": USER,
    "friend_id": USER,
    "location_id": LOCATION,
    "cluster_id": CLUSTER,
}


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def id_columns(edge_table: DataFrame) -> list[str]:
    return [column for column in edge_table.columns if column in KIND_OF_COLUMN]


def unify_vertices(
    users: DataFrame | None = None,
    locations: DataFrame | None = None,
    clusters: DataFrame | None = None,
) -> DataFrame:
    """Union the given vertex tables into one ``(kind, id, attributes...)`` view."""
    tables = {USER: users, LOCATION: locations, CLUSTER: clusters}
    return union_all(
        [
            table.selectExpr(
                f"'{kind}' AS kind", f"{kind}_id AS id", f"* EXCEPT ({kind}_id)"
            )
            for kind, table in tables.items()
            if table is not None
        ]
    )


def unify_edges(
    checkins: DataFrame | None = None,
    friendships: DataFrame | None = None,
    memberships: DataFrame | None = None,
) -> DataFrame:
    """Union edge tables as ``(src_kind, src_id, dst_kind, dst_id, ts)``, dropping null ids."""
    edge_specs = [
        (checkins, "location_id", "user_id", "ts"),
        (friendships, "user_id", "friend_id", "NULL"),
        (memberships, "user_id", "cluster_id", "NULL"),
    ]
    return union_all(
        [
            table.filter(f"{src} IS NOT NULL AND {dst} IS NOT NULL").selectExpr(
                f"'{KIND_OF_COLUMN[src]}' AS src_kind",
                f"{src} AS src_id",
                f"'{KIND_OF_COLUMN[dst]}' AS dst_kind",
                f"{dst} AS dst_id",
                f"CAST({ts} AS timestamp_ntz) AS ts",
            )
            for table, src, dst, ts in edge_specs
            if table is not None
        ]
    )


def declared_ids(vertices: DataFrame, column: str) -> DataFrame:
    """Return the vertex ids of the kind that ``column`` refers to, aliased as ``column``."""
    return vertices.filter(f"kind = '{KIND_OF_COLUMN[column]}'").selectExpr(
        f"id AS {column}"
    )


def filter_declared_edges(edge_table: DataFrame, vertices: DataFrame) -> DataFrame:
    """Keep the edge rows whose ids all reference a vertex of the matching kind."""
    for column in id_columns(edge_table):
        edge_table = edge_table.join(
            declared_ids(vertices, column), column, "left_semi"
        )
    return edge_table


def derive_users(*edge_tables: DataFrame) -> DataFrame:
    """Return the distinct users in the edge tables, ignoring rows with a null id."""
    user_dfs = []
    for table in edge_tables:
        id_cols = id_columns(table)
        user_cols = [column for column in id_cols if KIND_OF_COLUMN[column] == USER]
        user_dfs.append(
            table.dropna(subset=id_cols).select(
                F.explode(F.array(*user_cols)).alias("user_id")
            )
        )
    return union_all(user_dfs).distinct()


def derive_locations(checkins: DataFrame) -> DataFrame:
    """Return the distinct check-in locations, each with its minimum non-null ``(lat, lon)``."""
    position_sql = (
        "min(struct(lat, lon)) FILTER (WHERE lat IS NOT NULL AND lon IS NOT NULL)"
    )
    return (
        drop_null_ids(checkins)
        .groupBy("location_id")
        .agg(F.expr(position_sql).alias("position"))
        .select("location_id", "position.*")
    )


def derive_clusters(memberships: DataFrame) -> DataFrame:
    """Return the distinct clusters that have at least one member."""
    return (
        memberships.dropna(subset=id_columns(memberships))
        .select("cluster_id")
        .distinct()
    )


def preview(df: DataFrame, order_by: Sequence[Column | str], n: int = 5) -> DataFrame:
    """Return the first ``n`` rows with their ``position``, limiting before the global window."""
    position = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(position.alias("position"), "*")


@dataclass(frozen=True)
class Graph:
    """A graph over the ``unify_vertices`` and ``unify_edges`` views, with one-hop operations."""

    vertices: DataFrame
    edges: DataFrame

    @classmethod
    def without_edges(cls, vertices: DataFrame) -> Graph:
        empty_edges = vertices.selectExpr("id AS user_id", "id AS friend_id").filter(
            "false"
        )
        return cls(vertices, unify_edges(friendships=empty_edges))

    def filter_vertices(self, kind: str) -> DataFrame:
        return self.vertices.filter(F.col("kind") == kind)

    def filter_edges(self, condition: Column | str) -> DataFrame:
        return self.edges.filter(condition)

    def map_vertices(self, kind: str, attributes: Mapping[str, Column]) -> Graph:
        """Set ``attributes`` on the vertices of one kind. Others keep their value, or get null."""
        existing_columns = set(self.vertices.columns)
        updates = {
            name: F.when(F.col("kind") == kind, value).otherwise(
                F.col(name) if name in existing_columns else None
            )
            for name, value in attributes.items()
        }
        return replace(self, vertices=self.vertices.withColumns(updates))

    def join_vertices(self, results: DataFrame) -> Graph:
        """Left-join ``results``, at most one row per ``(kind, id)``, as vertex attributes.

        Unmatched vertices keep their existing values, and unmatched result rows are dropped.
        """
        existing_columns = set(self.vertices.columns)
        attribute_names = [name for name in results.columns if name not in VERTEX_KEY]
        packed = results.select(
            *VERTEX_KEY, F.struct(*attribute_names).alias("_result")
        )
        result = F.col("_result")
        updates = {
            name: F.when(result.isNotNull(), result[name]).otherwise(
                F.col(name) if name in existing_columns else None
            )
            for name in attribute_names
        }
        joined = self.vertices.join(packed, VERTEX_KEY, "left")
        return replace(self, vertices=joined.withColumns(updates).drop("_result"))

    def attach_clusters(
        self, memberships: DataFrame, clusters: DataFrame | None = None
    ) -> Graph:
        """Return the union of this graph and its ``cluster_layer``."""
        layer = self.cluster_layer(memberships, clusters)
        return Graph(
            union_all([self.vertices, layer.vertices]),
            self.edges.unionByName(layer.edges),
        )

    def cluster_layer(
        self, memberships: DataFrame, clusters: DataFrame | None = None
    ) -> Graph:
        """Return the membership edges of this graph's users and any new cluster vertices.

        If ``clusters`` is omitted, it is derived from those edges.
        """
        valid_memberships = memberships.join(
            declared_ids(self.vertices, "user_id"), "user_id", "left_semi"
        )
        if clusters is None:
            clusters = derive_clusters(valid_memberships)
        else:
            valid_memberships = valid_memberships.join(
                clusters, "cluster_id", "left_semi"
            )
        new_vertices = unify_vertices(clusters=clusters).join(
            self.vertices, VERTEX_KEY, "left_anti"
        )
        return Graph(new_vertices, unify_edges(memberships=valid_memberships))

    def triplets(
        self, src_kind: str | None = None, dst_kind: str | None = None
    ) -> DataFrame:
        """Return edges between the given kinds, with vertex attributes as ``src_*`` and ``dst_*``."""
        df = self.edges
        for endpoint, kind in (("src", src_kind), ("dst", dst_kind)):
            vertices = self.vertices
            if kind is not None:
                df = df.filter(F.col(f"{endpoint}_kind") == kind)
                vertices = self.filter_vertices(kind)
            prefixed = vertices.toDF(
                *(f"{endpoint}_{name}" for name in vertices.columns)
            )
            df = df.join(prefixed, [f"{endpoint}_kind", f"{endpoint}_id"])
        return df

    def degrees(self) -> DataFrame:
        """Return the vertices with ``out_degree`` and ``in_degree``, counting parallel edges."""
        degree_exprs = [
            F.expr("count_if(side = 'src') AS out_degree"),
            F.expr("count_if(side = 'dst') AS in_degree"),
        ]
        with_degrees = self.join_vertices(
            aggregate_neighbors(self.edges, "both", degree_exprs)
        )
        return with_degrees.vertices.fillna(0, ["out_degree", "in_degree"])

    def out_degree(self) -> DataFrame:
        """Return the number of outgoing edges of each vertex."""
        counts = aggregate_neighbors(
            self.edges, "src", [F.expr("count(*) AS out_degree")]
        )
        return (
            self.vertices.select(*VERTEX_KEY).join(counts, VERTEX_KEY, "left").fillna(0)
        )


def _find_undeclared_ids(df: DataFrame, declared: DataFrame, column: str) -> DataFrame:
    """Return the ids in ``column`` missing from ``declared``, deduplicating before the shuffle."""
    ids = df.selectExpr(column, "false AS known").union(
        declared.selectExpr(column, "true")
    )
    return (
        ids.groupBy(column)
        .agg(F.expr("max(known) AS known"))
        .filter("NOT known")
        .select(column)
    )


def build_graph(
    checkins: DataFrame,
    friendships: DataFrame,
    users: DataFrame | None = None,
    locations: DataFrame | None = None,
    avoid_shuffle: bool = False,
) -> Graph:
    """Build a graph from check-ins and friendships, dropping edges with an undeclared endpoint.

    An omitted vertex table is derived from the edges, so it filters nothing out.

    Use ``avoid_shuffle`` when all edges will be stored. The undeclared ids are then materialized
    eagerly and, unless there are many of them, the check-ins are filtered without a shuffle.
    """
    all_checkins = checkins

    def filter_declared(df: DataFrame, declared: DataFrame, column: str) -> DataFrame:
        if not avoid_shuffle:
            return df.join(declared, column, "left_semi")
        undeclared_ids = materialize(
            _find_undeclared_ids(all_checkins, declared, column)
        )
        return df.dropna(subset=[column]).join(undeclared_ids, column, "left_anti")

    if users is None:
        users = derive_users(friendships, checkins)
    else:
        checkins = filter_declared(checkins, users, "user_id")
        friendships = filter_declared_edges(friendships, unify_vertices(users))
    if locations is None:
        locations = derive_locations(checkins)
    else:
        checkins = filter_declared(checkins, locations, "location_id")
    return Graph(unify_vertices(users, locations), unify_edges(checkins, friendships))


def aggregate_neighbors(
    edges: DataFrame,
    send_to: str,
    aggregates: Sequence[Column],
    where: Column | str = "true",
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate the edges or triplets matching ``where`` at their 'src', 'dst' or 'both' endpoints.

    The result has one row per receiving ``(kind, id)`` and value of ``by``. Besides the edge's own
    columns, ``aggregates`` and ``by`` can use ``side`` (the receiving endpoint) and ``other_kind``
    and ``other_id`` (the opposite endpoint).
    """
    if send_to not in (*OPPOSITE_END, "both"):
        raise ValueError(
            f"the receiving end must be 'src', 'dst' or 'both', not {send_to!r}"
        )
    stack_rows = [
        f"'{endpoint}', {endpoint}_kind, {endpoint}_id, {opposite}_kind, {opposite}_id"
        for endpoint, opposite in OPPOSITE_END.items()
        if send_to in (endpoint, "both")
    ]
    messages = edges.filter(where).selectExpr(
        "*",
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (side, kind, id, other_kind, other_id)",
    )
    return messages.groupBy(*VERTEX_KEY, *by).agg(*aggregates)
