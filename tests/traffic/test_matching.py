"""Invitations are allocated without scanning all candidates in every iteration."""

from __future__ import annotations

from haunts.operators import matching
from tests.support import assert_rows


def test_low_ranked_candidates_are_read_only_for_users_who_need_them(spark, given_to):
    # Users 0 to 3 share the same ranked list. Every other user has 100 uncontested locations.
    ranked_df = spark.range(5_000).selectExpr(
        "id div 100 AS user_id",
        "if(id < 400, id % 100, id) AS location_id",
        "1 / (1 + id % 100) AS score",
        "int(1 + id % 100) AS rank",
    )
    scanned_dfs = given_to(matching, "_open_claims")
    contested_matches = [
        (user_id, user_id, 1 / (1 + user_id), 1 + user_id) for user_id in range(4)
    ]
    uncontested_matches = [(user_id, 100 * user_id, 1.0, 1) for user_id in range(4, 50)]
    assert_rows(
        matching.allocate(ranked_df, room=1), contested_matches + uncontested_matches
    )
    assert sum(df.count() for df in scanned_dfs) < 500
