"""Each alert batch joins the stored visits only once."""

from __future__ import annotations

from haunts.sources import tables
from haunts.streaming import recommendations, recommendations_sql
from tests.support import assert_matches_sql


def test_stored_rows_are_not_filtered_by_key_before_join(spark, messy_town, given_to):
    key_filter_dfs = given_to(tables, "restrict", at=1)
    result_df = recommendations.stream_new_candidates(spark, messy_town, batches=1)
    assert_matches_sql(result_df, messy_town, recommendations_sql.NEW_PLACE_ALERTS)
    assert [keys_df.columns for keys_df in key_filter_dfs] == [["user_id"]]
