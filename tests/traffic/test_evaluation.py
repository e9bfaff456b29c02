"""The two recommenders are compared using candidates packed into arrays."""

from __future__ import annotations

from haunts.plans import evaluation
from tests.networks import make_checkins
from tests.support import assert_rows, write_network


def test_candidates_are_materialized_and_shuffled_as_packed_arrays(
    spark, tmp_path, given_to
):
    # User 1 has a friend who visited locations 1 to 600 and a cluster peer who visited 6 to 900.
    visits = [
        (1, 0),
        (3, 0),
        *((2, i) for i in range(601)),
        *((3, i) for i in range(6, 901)),
    ]
    input_dir = write_network(
        tmp_path,
        checkins=make_checkins(*visits),
        friendships=[(1, 2)],
        memberships=[(1, 9), (3, 9)],
    )
    materialized_dfs = given_to(evaluation, "materialize")
    assert_rows(
        evaluation.compare_recommenders(spark, input_dir),
        [(1, 600, 895, 595, 5, False)],
    )
    assert sum(df.count() for df in materialized_dfs) < 20
