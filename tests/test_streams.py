"""Streaming results are independent of delivery order, and each batch reads little stored data."""

from __future__ import annotations

from datetime import timedelta

import pytest
from pyspark.sql import DataFrameReader

from haunts.plans import maintenance
from haunts.session import overriding
from haunts.sources import tables as stored_tables
from haunts.sources.feeds import arrival_batches
from haunts.sources.tables import BUCKET_COLUMN, ROWS_PER_BUCKET_SETTING
from haunts.streaming import activity, ingest, replay
from haunts.streaming import recommendations as live
from tests.networks import FEED_START, make_checkins
from tests.support import assert_matches_sql, assert_rows, write_network
from tests.test_exact_jobs import REFERENCE_SQL_BY_JOB, job_name

STREAMING_JOBS = [
    job for job in REFERENCE_SQL_BY_JOB if job_name(job).startswith("stream_")
]
ONE_MICROSECOND = timedelta(microseconds=1)


@pytest.fixture(autouse=True)
def small_buckets(spark):
    with overriding(
        spark, {"spark.sql.shuffle.partitions": 2, ROWS_PER_BUCKET_SETTING: 100}
    ):
        yield


def ts_at_hour(hours: float):
    return FEED_START + timedelta(hours=hours)


def make_event(
    event_id: int, user_id: int, location_id: int, ts, received_at=None
) -> tuple:
    return event_id, user_id, ts, 48.0, 11.0, location_id, received_at or ts


@pytest.mark.parametrize("job", STREAMING_JOBS, ids=job_name)
def test_results_are_independent_of_delivery_order(spark, messy_town, monkeypatch, job):
    def make_out_of_order_batches(feed_df, _num_batches):
        """Return the newest days first, then older events split by hash, with some duplicates."""
        older_df, newer_df = arrival_batches(feed_df, 2)
        return [
            newer_df,
            older_df.filter("xxhash64(*) < 0"),
            feed_df.filter("xxhash64(*) >= 0"),
        ]

    monkeypatch.setattr(replay, "arrival_batches", make_out_of_order_batches)
    assert_matches_sql(
        job(spark, messy_town, batches=3), messy_town, REFERENCE_SQL_BY_JOB[job]
    )


def test_second_feed_of_same_size_is_fully_ingested(spark, tmp_path):
    for first_event_id in (0, 10, 0):
        feed = [make_event(first_event_id + i, 1, 7, ts_at_hour(i)) for i in range(3)]
        input_dir = write_network(
            tmp_path / f"from {first_event_id}", checkin_feed=feed
        )
        ingested_df = ingest.stream_ingest_checkins(
            spark, input_dir, f"{tmp_path}/output", batches=2
        )
    assert_rows(ingested_df.select("event_id"), list(zip([0, 1, 2, 10, 11, 12])))


def test_outing_ends_only_when_session_gap_exceeds_three_hours(spark, tmp_path):
    feed = [
        make_event(1, 1, 10, ts_at_hour(0)),
        make_event(3, 1, 12, ts_at_hour(6)),
        make_event(2, 1, 10, ts_at_hour(6)),
        make_event(4, 1, 13, ts_at_hour(9) + ONE_MICROSECOND),
        make_event(5, 1, 11, ts_at_hour(3), received_at=ts_at_hour(27)),
        make_event(
            6, 1, 14, ts_at_hour(8), received_at=ts_at_hour(32) + ONE_MICROSECOND
        ),
    ]
    assert_rows(
        activity.stream_outings(
            spark, write_network(tmp_path, checkin_feed=feed), batches=2
        ),
        [
            (1, ts_at_hour(0), ts_at_hour(6), [10, 11, 10, 12], 3),
            (
                1,
                ts_at_hour(9) + ONE_MICROSECOND,
                ts_at_hour(9) + ONE_MICROSECOND,
                [13],
                1,
            ),
        ],
    )


def test_friend_meetup_window_is_one_hour_inclusive(spark, tmp_path):
    feed = [
        make_event(1, 2, 7, ts_at_hour(1)),
        make_event(2, 1, 7, ts_at_hour(0)),
        make_event(3, 1, 7, ts_at_hour(2)),
    ]
    feed += [
        make_event(4, 1, 7, ts_at_hour(2) + ONE_MICROSECOND),
        make_event(5, 1, 8, ts_at_hour(1)),
        make_event(6, 3, 7, ts_at_hour(1)),
    ]
    input_dir = write_network(tmp_path, checkin_feed=feed, friendships=[(2, 1), (3, 4)])
    assert_rows(
        activity.stream_friend_meetups(spark, input_dir, batches=2),
        [
            (2, 1, 1, 2, 7, ts_at_hour(0), ts_at_hour(1)),
            (3, 1, 1, 2, 7, ts_at_hour(2), ts_at_hour(1)),
        ],
    )


@pytest.mark.parametrize(
    "job",
    [
        maintenance.refresh_recommendations,
        live.stream_top_recommendations,
        live.stream_new_candidates,
        live.stream_recommendation_hits,
        activity.stream_friend_meetups,
    ],
    ids=job_name,
)
def test_single_user_batch_prunes_most_buckets(spark, tmp_path, monkeypatch, job):
    user_ids = range(2000)
    tables = {
        "checkins": make_checkins(
            *((user_id, user_id + offset) for user_id in user_ids for offset in (0, 1))
        ),
        "friendships": [(user_id, user_id + 1) for user_id in user_ids],
    }
    output_dir = tmp_path / "output"
    options = {"batches": 1} if job in STREAMING_JOBS else {}
    job(spark, write_network(tmp_path / "start", **tables), str(output_dir), **options)
    all_buckets = {str(path) for path in output_dir.rglob(f"{BUCKET_COLUMN}=*")}
    buckets_per_read = []
    original_load = DataFrameReader.load

    def spy_load(reader, paths, *args, **kwargs):
        buckets_per_read.append(all_buckets.intersection(paths))
        return original_load(reader, paths, *args, **kwargs)

    monkeypatch.setattr(DataFrameReader, "load", spy_load)
    incremental_dir = write_network(
        tmp_path / "later",
        **tables,
        checkin_feed=[make_event(1, 50, 53, ts_at_hour(0))],
    )
    job(spark, incremental_dir, str(output_dir), **options)
    # Exclude the last read, which is a full scan of the result table.
    scanned_buckets = set().union(*buckets_per_read[:-1])
    assert 0 < len(scanned_buckets) <= len(all_buckets) / 8


@pytest.mark.parametrize(
    "job",
    [
        activity.stream_friend_meetups,
        activity.stream_trending_places,
        activity.stream_outings,
    ],
    ids=job_name,
)
def test_batch_one_year_later_scans_no_old_rows(spark, tmp_path, monkeypatch, job):
    def process_feed(name: str, feed: list[tuple]) -> None:
        input_dir = write_network(
            tmp_path / name, checkin_feed=feed, friendships=[(1, 2)]
        )
        job(spark, input_dir, f"{tmp_path}/output", batches=1)

    process_feed("old", [make_event(i, i, i, ts_at_hour(i / 100)) for i in range(20)])
    scanned_row_counts = []
    original_restrict = stored_tables.restrict

    def spy_restrict(df, keys_df):
        df.collect()
        scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
        scanned_row_counts.append(scan.metrics().apply("numOutputRows").value())
        return original_restrict(df, keys_df)

    monkeypatch.setattr(stored_tables, "restrict", spy_restrict)
    process_feed("new", [make_event(100, 1, 1, ts_at_hour(365 * 24))])
    # Every old file has at least 20 rows. The new event falls into four sliding windows.
    assert scanned_row_counts and max(scanned_row_counts) <= 4
