"""Iterative k-core decomposition never broadcasts a full table through the driver."""

from __future__ import annotations

import itertools

import pytest

from haunts.operators import cores
from haunts.sources.scratch import materialize
from tests.support import assert_rows, create_df, get_physical_plan
from tests.test_open_ended_jobs import compute_expected_cores


@pytest.mark.usefixtures("tiny_tasks")
def test_tables_above_row_threshold_are_not_broadcast(spark, monkeypatch, given_to):
    monkeypatch.setattr(cores, "BROADCAST_ROWS", -1, raising=False)
    monkeypatch.setattr(cores, "FEW_FALLS", 100)
    path_edges = [
        (user_id, user_id + offset) for user_id in range(6, 12) for offset in (-1, 0)
    ]
    visits = [*itertools.product(range(6), range(6)), *path_edges]
    visits_df = materialize(
        create_df(spark, "user_id bigint, location_id bigint", visits)
    )
    materialized_dfs = given_to(cores, "materialize")
    result_df = cores.core_numbers(visits_df)
    assert_rows(result_df, compute_expected_cores(visits))
    assert len(materialized_dfs) > 5
    assert not any(
        "BroadcastExchange" in get_physical_plan(df)
        for df in [*materialized_dfs, result_df]
    )
