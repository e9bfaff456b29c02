"""Test bit-plane arithmetic and k-means clustering against a pure-Python integer reference."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from haunts.llm import bit_planes
from haunts.llm.centroids import cluster_vectors
from haunts.llm.jobs import cluster_embeddings
from tests.llm.support import table
from tests.support import assert_rows, get_sample_dir

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def sha256_hex(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def reference_kmeans(rows, k, iterations, seed):
    """Return the centroids and a ``(vec_id, cluster, distance)`` tuple for each row."""
    shuffled = sorted(
        rows, key=lambda row: sha256_hex(f"{seed}:{'' if row[0] is None else row[0]}")
    )
    centroids = [vector for _, vector in shuffled[:k]]

    def find_nearest_centroid(vector):
        distances = [
            sum((x - c) ** 2 for x, c in zip(vector, centroid))
            for centroid in centroids
        ]
        return distances.index(min(distances)), min(distances)

    for _ in range(iterations):
        labels = [find_nearest_centroid(vector)[0] for _, vector in rows]
        for cluster_id in set(labels):
            members = [
                vector
                for (_, vector), label in zip(rows, labels)
                if label == cluster_id
            ]
            centroids[cluster_id] = [
                sum(column) // len(members) for column in zip(*members)
            ]
    return centroids, [
        (vec_id, *find_nearest_centroid(vector)) for vec_id, vector in rows
    ]


@settings(max_examples=60, deadline=None, derandomize=True, database=None)
@given(
    st.integers(1, 64),
    st.integers(1, 64),
    st.sampled_from([1, 63, 64, 130]),
    st.integers(0),
)
def test_popcount_products_and_sums_are_exact(left_bits, right_bits, dimensions, seed):
    rng = random.Random(seed)

    def make_vectors(bits):
        low, high = -(1 << bits - 1), (1 << bits - 1) - 1
        random_vector = [rng.randint(low, high) for _ in range(dimensions)]
        return [random_vector, dimensions * [low], dimensions * [high]]

    left = make_vectors(left_bits)
    right = make_vectors(right_bits)
    left_planes, right_planes = (
        bit_planes.pack_bit_planes(np.array(side)) for side in (left, right)
    )
    assert left_planes.shape == (3, math.ceil(dimensions / 64), left_bits)
    products = [[sum(x * y for x, y in zip(a, b)) for b in right] for a in left]
    assert (
        bit_planes.inner_products(left_planes[:, None], right_planes).tolist()
        == products
    )
    assert bit_planes.component_sums(left_planes)[:dimensions].tolist() == list(
        map(sum, zip(*left))
    )


@pytest.mark.parametrize(
    ("dimensions", "spread"), [(2, 2), (70, 900)], ids=["ties", "two words"]
)
def test_clusters_match_reference_regardless_of_partitioning(spark, dimensions, spread):
    rng = random.Random(dimensions)
    rows = [
        (vec_id, [rng.randint(-spread, spread) for _ in range(dimensions)])
        for vec_id in [None, *range(-5, 120)]
    ]
    rows += 60 * rows[7:8]
    invalid_rows = [
        (200, None),
        (201, []),
        (202, [1] * (dimensions + 1)),
        (203, [None] * dimensions),
    ]
    vectors = table(spark, VECTORS_SCHEMA, rows + invalid_rows).repartition(3)
    with_name_conflicts = vectors.selectExpr(
        "*", "'x' AS planes", "'x' AS cluster", "'x' AS distance"
    )
    model = cluster_vectors(
        with_name_conflicts, k=5, rounds=4, dimensions=dimensions, seed=1
    )
    centroids, members = reference_kmeans(rows, 5, 4, 1)
    assert model.centroids.tolist() == centroids
    assert_rows(model.members, members)
    assert_rows(model.assign(vectors.coalesce(1)), members)


def test_means_round_down_and_empty_clusters_are_retained(spark):
    model = cluster_vectors(
        table(spark, VECTORS_SCHEMA, [(1, [0, 0]), (2, [1, -1])]), 1, dimensions=2
    )
    assert_rows(model.clusters(), [(0, [0, -1], 2, 2, 2)])
    duplicates_model = cluster_vectors(
        table(spark, VECTORS_SCHEMA, [(1, [4]), (2, [4])]), k=8, dimensions=1
    )
    assert_rows(duplicates_model.clusters(), [(0, [4], 2, 0, 0), (1, [4], 0, 0, 0)])


def test_extreme_components_are_exact_and_only_overflowing_sums_are_null(spark):
    rows = [(1, [2**63 - 1]), (2, [2**63 - 3]), (3, [-(2**63)])]
    vectors = table(spark, VECTORS_SCHEMA, rows)
    _, expected_members = reference_kmeans(rows, 2, 10, 0)
    assert_rows(cluster_vectors(vectors, 2, dimensions=1).members, expected_members)
    single_cluster = cluster_vectors(vectors, 1, dimensions=1)
    assert_rows(single_cluster.members, [(1, 0, None), (2, 0, None), (3, 0, None)])
    assert_rows(single_cluster.clusters(), [(0, [(2**63 - 4) // 3], 3, None, None)])


def test_empty_input_has_no_clusters(spark):
    model = cluster_vectors(table(spark, VECTORS_SCHEMA, []))
    assert model.members.collect() == model.clusters().collect() == []
    with pytest.raises(ValueError, match="no centroid"):
        model.assign(table(spark, VECTORS_SCHEMA, [(1, 64 * [0])]))
    with pytest.raises(ValueError, match="positive"):
        cluster_vectors(model.members, k=0)


def test_job_matches_reference_and_skips_invalid_embeddings(spark, tmp_path):
    records = pq.read_table(
        f"{get_sample_dir('sf0.001')}/embeddings.parquet"
    ).to_pylist()
    valid_rows = [(row["vec_id"], row["embedding"]) for row in records]
    invalid_rows = [
        (-i, [value] + 63 * [0.0])
        for i, value in enumerate([math.nan, -math.inf, None], 1)
    ]
    embeddings = table(
        spark, "vec_id bigint, embedding array<float>", valid_rows + invalid_rows
    )
    embeddings.write.parquet(f"{tmp_path}/embeddings.parquet")

    rows = [
        (vec_id, [math.floor(1024 * x) for x in vector])
        for vec_id, vector in valid_rows
    ]
    centroids, members = reference_kmeans(rows, 8, 10, 3)
    inertias = [
        sum(distance for _, label, distance in members if label == cluster_id)
        for cluster_id in range(8)
    ]
    digests = [sha256_hex(",".join(map(str, centroid))) for centroid in centroids]
    expected = [
        (*row, inertias[row[1]], sum(inertias), digests[row[1]]) for row in members
    ]
    assert_rows(cluster_embeddings(spark, str(tmp_path)), expected)
