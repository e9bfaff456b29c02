"""Check-ins that cannot be part of an encounter are filtered out before the join."""

from __future__ import annotations

from haunts.operators import encounters
from tests.support import assert_rows, create_df
from tests.test_encounters import CHECKINS_SCHEMA, ts_at_minute


def test_isolated_checkins_are_filtered_before_join(spark, given_to):
    isolated_checkins = [
        (i % 50, i % 7, ts_at_minute(1_000 + 200 * i)) for i in range(500)
    ]
    matching_checkins = [
        (1, 1, ts_at_minute(59)),
        (2, 1, ts_at_minute(119)),
        (1, 2, ts_at_minute(300)),
        (2, 2, ts_at_minute(300)),
    ]
    join_input_dfs = given_to(encounters, "fanout_join")
    result_df = encounters.find_repeated_encounters(
        create_df(spark, CHECKINS_SCHEMA, isolated_checkins + matching_checkins), 3_600
    )
    assert_rows(result_df, [(1, 2, 2, 1, ts_at_minute(59), ts_at_minute(300))])
    assert max(df.count() for df in join_input_dfs) <= len(matching_checkins)
