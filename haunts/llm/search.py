"""Exact maximum inner product search using tiled matrix multiplication."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from haunts.llm import arrays

# Queries and candidates per tile. Top-k selection runs on a tile's two million scores at once.
TILE_QUERIES, TILE_CANDIDATES = 256, 8192
# Number of top-k lists merged per query at each level of the tree aggregation.
FAN_IN = 16
MAX_EXACT_DOUBLE_INT = 2**53
MAX_SCORE = 2**63 - 1


def top_inner_products(
    queries_df: DataFrame,
    candidates_df: DataFrame,
    k: int,
    skip_own_id: bool = False,
    block_values: int = 1 << 20,
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for the top ``k`` candidates of each query.

    Both inputs have an integer ``vec_id`` and an array ``vector``; other columns are ignored. The
    score is the inner product, ranks start at 1, and ties go to the smaller ``vec_id``. With
    ``skip_own_id``, candidates with the same id as the query are excluded.

    If both sides hold integers, scores are exact and clamped to the 64-bit range; otherwise they
    are doubles. Rows with a null id, a null vector, or a null or non-finite component are ignored.
    Shorter vectors are zero-padded. Duplicate queries are deduplicated, duplicate candidates are
    ranked separately, and the result is empty if either input is empty.

    Each side is hash-partitioned into blocks of about ``block_values`` components. A task multiplies
    one block of queries by one shard of candidates, so nothing is broadcast, and the per-shard
    results are merged by tree aggregation.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    element_types = [
        df.schema["vector"].dataType.elementType for df in (queries_df, candidates_df)
    ]
    numeric_type = (
        "bigint"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    queries_df = _filter_valid_vectors(queries_df, numeric_type).distinct()
    # Cap duplicates at k copies, since no more than that can appear in a result.
    candidates_df = (
        _filter_valid_vectors(candidates_df, numeric_type)
        .groupBy("vec_id", "vector")
        .count()
    )
    exploded_ids = F.expr(
        f"explode(array_repeat(vec_id, int(least(count, {k})))) AS vec_id"
    )
    candidates_df = candidates_df.select(exploded_ids, "vector")

    num_blocks, num_shards = (
        _block_count(df, block_values) for df in (queries_df, candidates_df)
    )
    num_partitions = min(
        num_blocks * num_shards,
        int(queries_df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    query_blocks_df = _partition_and_replicate(
        queries_df, "block", num_blocks, "shard", num_shards, num_partitions
    )
    candidate_shards_df = _partition_and_replicate(
        candidates_df, "shard", num_shards, "block", num_blocks, num_partitions
    )

    def search_cogroup(query_block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(query_block, shard, k, skip_own_id)

    top_k_field = f"best array<struct<loss: {numeric_type}, vec_id: bigint>>"
    top_k_df = (
        query_blocks_df.groupBy("block", "shard")
        .cogroup(candidate_shards_df.groupBy("block", "shard"))
        .applyInArrow(
            search_cogroup,
            f"query_id bigint, row_hash bigint, shard bigint, {top_k_field}",
        )
    )
    while num_shards > 1:
        num_shards = math.ceil(num_shards / FAN_IN)
        top_k_df = top_k_df.groupBy(
            "query_id", "row_hash", F.expr(f"shard DIV {FAN_IN} AS shard")
        ).agg(F.expr(f"slice(sort_array(flatten(collect_list(best))), 1, {k}) AS best"))
    return top_k_df.select("query_id", F.posexplode("best")).selectExpr(
        "query_id", "pos + 1 AS rank", "col.vec_id", "0 - col.loss AS score"
    )


def _filter_valid_vectors(rows: DataFrame, numeric_type: str) -> DataFrame:
    typed_df = rows.selectExpr(
        "bigint(vec_id) AS vec_id", f"CAST(vector AS array<{numeric_type}>) AS vector"
    )
    return typed_df.filter(
        "vec_id IS NOT NULL AND forall(vector, x -> abs(double(x)) < double('inf'))"
    )


def _block_count(rows: DataFrame, block_values: int) -> int:
    total_values = rows.selectExpr("sum(size(vector) + 1)").first()[0]
    return math.ceil((total_values or 1) / block_values)


def _partition_and_replicate(
    rows: DataFrame,
    block_col: str,
    num_blocks: int,
    replica_col: str,
    num_replicas: int,
    num_partitions: int,
) -> DataFrame:
    """Hash ``rows`` into ``num_blocks`` blocks and replicate each to every block of the other side."""
    return rows.selectExpr(
        "*",
        "xxhash64(vec_id, vector) AS row_hash",
        f"pmod(xxhash64(vec_id, vector), {num_blocks}) AS {block_col}",
        f"explode(sequence(0L, {num_replicas - 1}L)) AS {replica_col}",
    ).repartition(num_partitions, "block", "shard")


def _to_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Return a matrix with one row per vector, truncated or zero-padded to ``width``."""
    truncated = pc.list_slice(vectors, 0, width)
    values = truncated.flatten().to_numpy()
    matrix = np.zeros((len(truncated), width), values.dtype)
    matrix[np.arange(width) < truncated.value_lengths().to_numpy()[:, None]] = values
    return matrix


def _inner_product_matrix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise inner products of rows. Integers are multiplied as doubles when lossless."""
    left_float = left.astype(np.float64)
    right_float = right.astype(np.float64)
    if left.dtype.kind == "f":
        return np.nan_to_num(left_float @ right_float.T, copy=False)
    if (
        np.abs(left_float).sum(axis=1).max() * np.abs(right_float).max()
        < MAX_EXACT_DOUBLE_INT
    ):
        return (left_float @ right_float.T).astype(np.int64)
    exact_scores = left.astype(object) @ right.astype(object).T
    return exact_scores.clip(-MAX_SCORE, MAX_SCORE).astype(np.int64)


def _select_top_k(
    scores: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's top ``k`` scores and ids in input order. Ties go to the earlier entry."""
    if scores.shape[1] <= k:
        return scores, ids
    threshold = np.partition(scores, -k, axis=1)[:, [-k]]
    is_selected = scores >= threshold
    overflow_rows = np.flatnonzero(is_selected.sum(axis=1) > k)
    is_above = scores[overflow_rows] > threshold[overflow_rows]
    is_tied = scores[overflow_rows] == threshold[overflow_rows]
    remaining_slots = k - is_above.sum(axis=1, keepdims=True)
    is_selected[overflow_rows] = is_above | (
        is_tied & (is_tied.cumsum(axis=1) <= remaining_slots)
    )
    return scores[is_selected].reshape(-1, k), ids[is_selected].reshape(-1, k)


def _search_shard(
    query_block: pa.Table, shard: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    """Return each query's top ``k`` in one shard, as a sorted list of negated scores and ids."""
    shard = shard.sort_by("vec_id")
    vector_columns = [
        table["vector"].combine_chunks() for table in (query_block, shard)
    ]
    width = min(
        pc.max(vectors.value_lengths()).as_py() or 1 for vectors in vector_columns
    )
    query_matrix, candidate_matrix = (
        _to_matrix(vectors, width) for vectors in vector_columns
    )
    query_ids = query_block["vec_id"].to_numpy()
    candidate_ids = shard["vec_id"].to_numpy()
    sentinel = -np.inf if query_matrix.dtype.kind == "f" else -MAX_SCORE - 1

    scores = np.full(
        (len(query_matrix), min(k, len(candidate_matrix))), sentinel, query_matrix.dtype
    )
    ids = np.zeros(scores.shape, np.int64)
    for row_start in range(0, len(query_matrix), TILE_QUERIES):
        rows = slice(row_start, row_start + TILE_QUERIES)
        for column_start in range(0, len(candidate_matrix), TILE_CANDIDATES):
            columns = slice(column_start, column_start + TILE_CANDIDATES)
            tile_scores = _inner_product_matrix(
                query_matrix[rows], candidate_matrix[columns]
            )
            tile_ids = np.broadcast_to(candidate_ids[columns], tile_scores.shape)
            if skip_own_id:
                tile_scores[tile_ids == query_ids[rows, None]] = sentinel
            tile_scores, tile_ids = _select_top_k(tile_scores, tile_ids, k)
            scores[rows], ids[rows] = _select_top_k(
                np.hstack([scores[rows], tile_scores]),
                np.hstack([ids[rows], tile_ids]),
                scores.shape[1],
            )

    is_valid = scores != sentinel
    counts = is_valid.sum(axis=1)
    negated_scores = -scores[is_valid]
    ids = ids[is_valid]
    order = np.lexsort((ids, negated_scores, arrays.segment_ids(counts)))
    top_k = pa.StructArray.from_arrays(
        [negated_scores[order], ids[order]], ["loss", "vec_id"]
    )
    keys = {
        "query_id": query_block["vec_id"],
        "row_hash": query_block["row_hash"],
        "shard": query_block["shard"],
    }
    return pa.table({**keys, "best": arrays.lists(top_k, counts)})
