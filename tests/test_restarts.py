"""Tests for failure recovery and idempotency: restarted or rerun jobs produce the same tables."""

from __future__ import annotations

import itertools

import pytest

from haunts.plans import maintenance, recommendations
from haunts.plans.common_sql import FRIENDS, VISITS_AND_EVENTS, profiles, ranked
from haunts.session import overriding
from haunts.sources import files
from haunts.sources.feeds import arrival_batches
from haunts.sources.network import Network
from haunts.sources.tables import OutputFolder
from haunts.streaming import activity, ingest
from haunts.streaming import recommendations as live
from tests import networks
from tests.support import assert_matches_sql, assert_rows, write_network
from tests.test_exact_jobs import REFERENCE_SQL_BY_JOB, job_name


@pytest.fixture(autouse=True)
def few_partitions(spark):
    with overriding(spark, {"spark.sql.shuffle.partitions": 2}):
        yield


@pytest.fixture
def output(spark, tmp_path):
    return OutputFolder(spark, str(tmp_path / "output"))


@pytest.fixture
def stop_at(monkeypatch):
    """Fail the n-th write to a table just before it commits, and the next write just after."""
    original_create_text = files.create_text

    def inject_failures(table: str, n: int) -> None:
        attempts = itertools.count(1)

        def flaky_create_text(spark, path, text):
            attempt = next(attempts) if f"/output/{table}/" in path else None
            if attempt != n:
                original_create_text(spark, path, text)
            if attempt in (n, n + 1):
                raise OSError("stopped by the test")

        monkeypatch.setattr(files, "create_text", flaky_create_text)

    return inject_failures


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (maintenance.merge_feed_into_profiles, "profiles"),
        (maintenance.merge_friendship_changes, "links"),
        (ingest.stream_ingest_checkins, "checkins"),
        (ingest.stream_preference_profiles, "profiles"),
        (live.stream_top_recommendations, "lists"),
        (live.stream_new_candidates, "alerts"),
        (live.stream_recommendation_hits, "hits"),
        (activity.stream_trending_places, "trending"),
        (activity.stream_trending_places, "inbox"),
        (activity.stream_outings, "outings"),
        (activity.stream_friend_meetups, "meetups"),
    ],
    ids=lambda value: value if isinstance(value, str) else job_name(value),
)
def test_restart_does_not_lose_or_duplicate_rows(
    spark, messy_town, output, stop_at, job, table
):
    stop_at(table, 2)
    for _ in range(2):
        with pytest.raises(Exception, match="stopped by the test"):
            job(spark, messy_town, output.path, batches=2)
    assert_matches_sql(
        job(spark, messy_town, output.path, batches=2),
        messy_town,
        REFERENCE_SQL_BY_JOB[job],
    )


def test_failed_run_resumes_and_next_run_starts_from_scratch(
    spark, five_users, tmp_path, output, stop_at
):
    job = recommendations.run_both_recommenders
    stop_at("friend_recommendations", 1)
    for _ in range(2):
        with pytest.raises(OSError, match="stopped by the test"):
            job(spark, five_users, output.path)
    completed_stage_files = output.table("profiles").read().inputFiles()
    assert_matches_sql(
        job(spark, five_users, output.path), five_users, REFERENCE_SQL_BY_JOB[job]
    )
    assert output.table("profiles").read().inputFiles() == completed_stage_files

    updated_dir = write_network(
        tmp_path, **{**networks.five_users(), "friendships": [(1, 2), (1, 4)]}
    )
    assert_matches_sql(
        job(spark, updated_dir, output.path), updated_dir, REFERENCE_SQL_BY_JOB[job]
    )
    assert_rows(output.table("runs").read(), [(0, 1, 1), (1, 1, 2)])


def test_rerun_ingests_events_appended_to_feed(spark, messy_town, tmp_path, output):
    job = ingest.stream_ingest_checkins
    partial_feed_dir = write_network(
        tmp_path, checkin_feed=networks.messy_town()["checkin_feed"][:150]
    )
    job(spark, partial_feed_dir, output.path, batches=1)
    assert_matches_sql(
        job(spark, messy_town, output.path, batches=1),
        messy_town,
        REFERENCE_SQL_BY_JOB[job],
    )
    assert_matches_sql(
        output.table("quarantine").read().select("event_id"),
        messy_town,
        "SELECT DISTINCT event_id FROM checkin_feed WHERE user_id IS NULL OR location_id IS NULL",
    )


def test_replaying_old_friendship_changes_is_a_noop(spark, messy_town, output):
    before_df = maintenance.merge_friendship_changes(
        spark, messy_town, output.path, batches=1
    )
    links_table = output.table("links", key=["user_id", "friend_id"])
    oldest_batch = arrival_batches(Network(spark, messy_town).friendship_changes, 2)[0]
    maintenance.merge_link_changes(links_table, oldest_batch)
    assert_rows(
        links_table.read().filter("present").select(*before_df.columns),
        before_df.collect(),
    )


def test_upsert_locations_is_idempotent(spark, messy_town, output):
    first_run_df = maintenance.upsert_locations(spark, messy_town, output.path)
    assert_rows(
        maintenance.upsert_locations(spark, messy_town, output.path),
        first_run_df.collect(),
    )


def test_incremental_refresh_matches_full_recompute_even_if_merged_twice(
    spark, messy_town, output
):
    changes_df = maintenance.refresh_recommendations(spark, messy_town, output.path)
    lists_table = output.table("lists", key=["user_id", "location_id"])
    recompute_sql = (
        f"SELECT * EXCLUDE (score) FROM {ranked(FRIENDS, profiles(VISITS_AND_EVENTS))}"
    )
    for _ in range(2):
        assert_matches_sql(
            lists_table.read(), messy_town, f"{recompute_sql} WHERE rank <= 10"
        )
        maintenance.merge_list_changes(lists_table, changes_df)


def test_subsequent_refresh_starts_from_stored_lists(
    spark, tmp_path, output, stop_at, monkeypatch
):
    def run_refresh(*visits):
        feed = [
            (event_id, *row, networks.NOON)
            for event_id, row in enumerate(networks.make_checkins(*visits))
        ]
        data_dir = write_network(
            tmp_path / str(len(feed)), **networks.five_users(), checkin_feed=feed
        )
        return maintenance.refresh_recommendations(spark, data_dir, output.path)

    # Users 3 and 5 are friends. The second feed replays the first event.
    assert_rows(run_refresh((3, 20)), [(5, 20, "insert", None, 2)])
    refreshed_rows = output.table("lists").read().collect()
    monkeypatch.delattr(maintenance, "score_candidates")
    stop_at("lists", 1)
    with pytest.raises(OSError, match="stopped by the test"):
        run_refresh((3, 20), (3, 12))
    assert_rows(output.table("lists").read(), refreshed_rows)
    with pytest.raises(OSError, match="stopped by the test"):
        run_refresh((3, 20), (3, 12))
    assert_rows(run_refresh((3, 20), (3, 12)), [(3, 12, "delete", 1, None)])
    assert_rows(
        output.table("lists").read(),
        [row for row in refreshed_rows if row.user_id != 3],
    )
