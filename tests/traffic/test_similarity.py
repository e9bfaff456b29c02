"""Vector pairs within the size limit are compared in a single row."""

from __future__ import annotations

import pytest

from haunts.operators.similarity import compare_pairs
from haunts.session import DEFAULT_ROWS_PER_TASK, ROWS_PER_TASK_SETTING, overriding
from tests.support import assert_rows, create_df, get_physical_plan

VECTORS_SCHEMA = "owner bigint, feature bigint, weight double"
VECTOR_ENTRIES = [
    (1, 1, 3.0),
    (1, 2, 4.0),
    (2, 2, 2.0),
    (3, 9, 1.0),
    *((4, i, 1.0) for i in range(4)),
]
# Owners 5 and 6 have no vector.
EXPECTED_COMPARISONS = [
    (1, 2, 2, 1, 1, 0.8),
    (1, 3, 2, 1, 0, 0.0),
    (1, 4, 2, 4, 2, 0.7),
    (4, 2, 4, 1, 1, 0.5),
    (4, 5, 4, 0, 0, None),
    (5, 1, 0, 2, 0, None),
    (5, 6, 0, 0, 0, None),
]


def compare_sample_pairs(spark):
    pairs_df = create_df(
        spark, "a bigint, b bigint", [row[:2] for row in EXPECTED_COMPARISONS]
    )
    return compare_pairs(
        pairs_df, ["a", "b"], create_df(spark, VECTORS_SCHEMA, VECTOR_ENTRIES)
    )


@pytest.mark.parametrize(
    "limit", [DEFAULT_ROWS_PER_TASK, 3], ids=["all packed", "one too long"]
)
def test_packed_and_exploded_vectors_give_same_results(spark, limit):
    with overriding(spark, {ROWS_PER_TASK_SETTING: limit}):
        assert_rows(compare_sample_pairs(spark), EXPECTED_COMPARISONS)


def test_packed_vectors_need_no_aggregation_by_pair(spark):
    assert "keys=[a#" not in get_physical_plan(compare_sample_pairs(spark))
