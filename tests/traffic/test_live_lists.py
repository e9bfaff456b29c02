"""A batch that affects much of the network triggers a full refresh instead of per-user updates."""

from __future__ import annotations

from haunts.operators import updates
from haunts.session import overriding
from haunts.sources.tables import ROWS_PER_BUCKET_SETTING
from haunts.streaming.recommendations import stream_top_recommendations
from haunts.streaming.recommendations_sql import LIVE_RECOMMENDATIONS
from tests.support import assert_matches_sql


def test_large_batches_use_full_refresh_and_match_reference_sql(
    spark, messy_town, given_to
):
    affected_users_calls = given_to(updates, "affected_users")
    with overriding(spark, {ROWS_PER_BUCKET_SETTING: 100}):
        recommendations_df = stream_top_recommendations(spark, messy_town, batches=2)
    assert_matches_sql(recommendations_df, messy_town, LIVE_RECOMMENDATIONS)
    assert not affected_users_calls
