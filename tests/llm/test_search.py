"""Test exact top-k inner product search against a brute-force sort of all scores."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from haunts.llm import search
from haunts.llm.jobs import search_embeddings
from haunts.llm.jobs_sql import TOP_INNER_PRODUCTS
from haunts.llm.search import MAX_SCORE, top_inner_products
from tests.llm.support import run_sql, table
from tests.support import assert_rows, get_sample_dir

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def expected_top_k(
    queries: list[tuple], candidates: list[tuple], k: int
) -> list[tuple]:
    rows = []
    for query_id, query in queries:
        losses = sorted(
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        )
        rows += [
            (query_id, rank, match_id, -loss)
            for rank, (loss, match_id) in enumerate(losses[:k], 1)
        ]
    return rows


def make_tied_vectors(count: int) -> list[tuple]:
    rng = random.Random(count)
    ids = rng.sample(range(-500, 500), count)
    return [
        (vec_id, rng.choices([-1, 0, 1], k=rng.choice([0, 2, 4, 4]))) for vec_id in ids
    ]


@pytest.mark.parametrize(("k", "block_values"), [(7, 20), (500, 1 << 20)])
def test_top_k_handles_ties_and_duplicate_rows(spark, k, block_values):
    queries = make_tied_vectors(150)[:12]
    candidates = make_tied_vectors(150) + [(900, [5, 5, 5, 5])] * 60
    invalid_rows = [(901, None), (902, [9, None, 9, 9]), (None, [9, 9, 9, 9])]
    queries_df, candidates_df = (
        table(spark, VECTORS_SCHEMA, rows + invalid_rows)
        for rows in (2 * queries, candidates)
    )
    result = top_inner_products(
        queries_df, candidates_df, k, skip_own_id=True, block_values=block_values
    )
    assert_rows(result, expected_top_k(queries, candidates, k))


def test_small_tile_sizes_do_not_change_results(monkeypatch):
    monkeypatch.setattr(search, "TILE_QUERIES", 4)
    monkeypatch.setattr(search, "TILE_CANDIDATES", 7)
    rows = make_tied_vectors(60)
    shard = pa.Table.from_pylist(
        [
            {"vec_id": vec_id, "vector": vector, "row_hash": 0, "shard": 0}
            for vec_id, vector in rows
        ]
    )
    assert expected_top_k(rows, rows, 5) == [
        (query["query_id"], rank, entry["vec_id"], -entry["loss"])
        for query in search._search_shard(shard, shard, 5, True).to_pylist()
        for rank, entry in enumerate(query["best"], 1)
    ]


def test_large_integer_scores_are_exact_and_clamped_to_max_score(spark):
    query_df = table(spark, VECTORS_SCHEMA, [(0, [2**31 + 1])])
    result = top_inner_products(
        query_df, table(spark, VECTORS_SCHEMA, [(1, [2**30 + 1]), (2, [2**40])]), 2
    )
    assert_rows(result, [(0, 1, 2, MAX_SCORE), (0, 2, 1, (2**31 + 1) * (2**30 + 1))])


def test_handles_double_vectors_extra_columns_and_empty_inputs(spark):
    rows = [
        (1, [0.5, 1.0], 7),
        (2, [float("nan"), 1.0], 7),
        (3, [float("-inf"), 1.0], 7),
    ]
    vectors = table(spark, "vec_id bigint, vector array<double>, shard int", rows)
    assert_rows(top_inner_products(vectors, vectors, 3), [(1, 1, 1, 1.25)])
    assert top_inner_products(vectors, vectors.limit(0), 3).isEmpty()
    assert top_inner_products(vectors.limit(0), vectors, 3).isEmpty()


def test_search_embeddings_matches_sql_on_sample_corpus(spark):
    input_dir = get_sample_dir("sf0.01")
    assert_rows(
        search_embeddings(spark, input_dir), run_sql(input_dir, TOP_INNER_PRODUCTS)
    )
