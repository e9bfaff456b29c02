"""K-means clustering of integer vectors, with exact distances computed from bit-plane popcounts.

The vectors are packed into bit planes once and materialized. Each iteration scans that table, and
each task emits only partial sums per centroid, so vectors are never shuffled and skewed cluster
sizes add no cost. All arithmetic uses integers, so the result is independent of the partitioning.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haunts.llm import arrays, bit_planes
from haunts.llm.frames import with_struct_fields
from haunts.sources.scratch import materialize

# Number of plane pairs compared per block.
BLOCK_WORDS = 1 << 19
MAX_BIGINT = 2**63 - 1
_SUMS_SCHEMA = "cluster int, component int, total decimal(38, 0), members long"
_CLUSTERS_SCHEMA = (
    "cluster int, centroid array<long>, size long, cluster_inertia long, inertia long"
)


@dataclass(frozen=True)
class Clustering:
    """Result of ``cluster_vectors``: final ``centroids`` (one per row) and materialized ``members``."""

    centroids: np.ndarray
    members: DataFrame

    def assign(self, vectors: DataFrame) -> DataFrame:
        """Assign new ``vectors`` to the fixed centroids. The result has the schema of ``members``."""
        if not len(self.centroids):
            raise ValueError("there is no centroid to assign vectors to")
        return _assign_clusters(
            _packed(vectors, self.centroids.shape[1]), self.centroids
        )

    def clusters(self) -> DataFrame:
        """Return each ``cluster`` with its ``centroid`` and ``size``, including empty clusters.

        ``cluster_inertia`` is the sum of distances within the cluster, and ``inertia`` is the sum
        over all vectors. A sum is null if it overflows ``bigint``.
        """
        distance_sql = f"coalesce(CAST(distance AS decimal(28, 0)), {MAX_BIGINT + 1})"
        aggregated = self.members.groupBy("cluster").agg(
            F.count("*"), F.expr(f"sum({distance_sql})")
        )
        cluster_stats = {
            cluster: (size, int(total)) for cluster, size, total in aggregated.collect()
        }
        inertia = _bigint_or_none(sum(total for _, total in cluster_stats.values()))
        rows = []
        for cluster, centroid in enumerate(self.centroids.tolist()):
            size, total = cluster_stats.get(cluster, (0, 0))
            rows.append((cluster, centroid, size, _bigint_or_none(total), inertia))
        return self.members.sparkSession.createDataFrame(rows, _CLUSTERS_SCHEMA)


def cluster_vectors(
    vectors: DataFrame,
    k: int = 8,
    rounds: int = 10,
    dimensions: int = 64,
    seed: int = 0,
) -> Clustering:
    """Run k-means on ``(vec_id, vector)`` rows with integer components.

    The initial centroids are the ``k`` vectors with the smallest SHA-256 of ``<seed>:<vec_id>``, in
    that order. Each iteration assigns every vector to its nearest centroid, breaking ties by lowest
    index, and updates each centroid to the floor of its vectors' mean; the centroid of an empty
    cluster is unchanged. The result's ``members`` holds ``(vec_id, cluster, distance)`` for the
    final centroids. Distances are squared, and null if they overflow ``bigint``.

    Vectors that are null, contain a null or do not have ``dimensions`` components are skipped.
    Duplicate rows all count, a null id is hashed as an empty string, and extra columns are ignored.
    With fewer than ``k`` vectors there are as many clusters as vectors, so empty input yields none.
    """
    if k < 1 or dimensions < 1 or rounds < 0:
        raise ValueError("k and dimensions must be positive, and rounds not negative")
    packed = materialize(_packed(vectors, dimensions))
    sample_key = F.sha2(F.concat_ws("", F.lit(f"{seed}:"), "vec_id"), 256)
    initial_rows = packed.orderBy(sample_key, "planes").limit(k).collect()
    centroids = np.zeros((len(initial_rows), dimensions), np.int64)
    for centroid, row in zip(centroids, initial_rows):
        planes = np.frombuffer(row.planes, "<u8").reshape(
            1, bit_planes.word_count(dimensions), -1
        )
        centroid[:] = bit_planes.component_sums(planes)[:dimensions]

    for _ in range(rounds):
        new_centroids = _update_centroids(packed, centroids)
        if np.array_equal(new_centroids, centroids):
            break
        centroids = new_centroids
    return Clustering(centroids, materialize(_assign_clusters(packed, centroids)))


def _packed(vectors: DataFrame, dimensions: int) -> DataFrame:
    """Return ``(vec_id, planes)`` for the valid vectors, each packed into as few planes as possible."""

    @F.arrow_udf("binary")
    def pack_udf(column: pa.Array) -> pa.Array:
        matrix = column.flatten().to_numpy().reshape(-1, dimensions)
        packed = np.empty(len(matrix), object)
        for _, rows in _group_indices_by_value(bit_planes.plane_counts(matrix)):
            packed[rows] = [
                vector.tobytes() for vector in bit_planes.pack_bit_planes(matrix[rows])
            ]
        return pa.array(packed, pa.binary())

    is_valid = (
        f"size(vector) = {dimensions} AND size(array_compact(vector)) = {dimensions}"
    )
    bigint_vector = F.col("vector").cast("array<bigint>")
    return vectors.filter(is_valid).select(
        "vec_id", pack_udf(bigint_vector).alias("planes")
    )


def _update_centroids(packed: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Return the centroids after one iteration. The driver collects one row per centroid component."""
    dimensions = centroids.shape[1]

    def compute_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(centroids.shape, object)
        counts = np.zeros(centroids.shape, np.int64)
        for batch in batches:
            for _, planes, nearest, _ in _iter_nearest_centroids(
                batch["planes"], centroids
            ):
                for cluster, rows in _group_indices_by_value(nearest):
                    totals[cluster] += bit_planes.component_sums(planes[rows])[
                        :dimensions
                    ]
                    counts[cluster] += len(rows)
        nonzero_idx = np.nonzero(counts)
        yield pa.record_batch(
            {
                "cluster": nonzero_idx[0].astype(np.int32),
                "component": nonzero_idx[1].astype(np.int32),
                "total": pa.array(totals[nonzero_idx].tolist(), pa.decimal128(38)),
                "members": counts[nonzero_idx],
            }
        )

    partial_sums = packed.select("planes").mapInArrow(
        compute_partial_sums, _SUMS_SCHEMA
    )
    aggregated = partial_sums.groupBy("cluster", "component").agg(
        F.sum("total"), F.sum("members")
    )
    new_centroids = centroids.copy()
    for cluster, component, total, count in aggregated.collect():
        new_centroids[cluster, component] = int(total) // count
    return new_centroids


def _assign_clusters(packed: DataFrame, centroids: np.ndarray) -> DataFrame:
    @F.arrow_udf("cluster int, distance bigint")
    def assign_udf(column: pa.Array) -> pa.Array:
        clusters = np.zeros(len(column), np.int32)
        distances = np.zeros(len(column), object)
        for rows, planes, nearest, partial_distances in _iter_nearest_centroids(
            column, centroids
        ):
            clusters[rows] = nearest
            distances[rows] = (
                bit_planes.inner_products(planes, planes) + partial_distances
            )
        fields = [
            pa.array(clusters),
            pa.array(map(_bigint_or_none, distances), pa.int64()),
        ]
        return pa.StructArray.from_arrays(fields, ["cluster", "distance"])

    return with_struct_fields(packed, assign_udf("planes")).drop("planes")


def _iter_nearest_centroids(
    column: pa.Array, centroids: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Find the nearest centroids of packed vectors, in blocks of vectors with the same bit width.

    For each block, yields the row indices, the planes, each vector's nearest centroid, and the
    squared distance to that centroid minus the vector's squared norm.
    """
    centroid_planes = bit_planes.pack_bit_planes(centroids)
    squared_norms = bit_planes.inner_products(centroid_planes, centroid_planes)
    data, offsets = arrays.flatten_bytes(column)
    words = data.view("<u8")
    num_groups = centroid_planes.shape[1]
    for num_words, indices in _group_indices_by_value(np.diff(offsets) // 8):
        block_size = max(
            1, BLOCK_WORDS * num_groups // (num_words * centroid_planes.size)
        )
        for rows in np.split(indices, range(block_size, len(indices), block_size)):
            planes = words[offsets[rows, None] // 8 + np.arange(num_words)]
            planes = planes.reshape(len(rows), num_groups, -1)
            partial_distances = squared_norms - 2 * bit_planes.inner_products(
                planes[:, None], centroid_planes
            )
            yield rows, planes, partial_distances.argmin(axis=1), partial_distances.min(
                axis=1
            )


def _group_indices_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    return (
        (value, np.flatnonzero(values == value)) for value in np.unique(values).tolist()
    )


def _bigint_or_none(value: int) -> int | None:
    return value if value <= MAX_BIGINT else None
