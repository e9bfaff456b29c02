"""Tests for input schema validation, output tables, the event log and scratch directories."""

from __future__ import annotations

import os
from datetime import timedelta
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, PySparkException

from haunts.session import run_concurrently, overriding
from haunts.sources import tables
from haunts.sources.feeds import EventLog, arrival_batches
from haunts.sources.network import Network, SchemaError
from haunts.sources.scratch import materialize, scratch_scope, get_shared_dir
from haunts.sources.tables import OutputFolder, Table
from tests.networks import NOON
from tests.support import assert_rows, create_df


@pytest.fixture
def output(spark, tmp_path):
    return OutputFolder(spark, str(tmp_path))


@pytest.fixture
def lists(spark):
    return lambda *rows: create_df(spark, "user_id bigint, place bigint", rows)


@pytest.mark.parametrize(
    ("columns", "message"),
    [
        ({"user_id": [1]}, "no column friend_id"),
        ({"user_id": [1], "friend_id": ["2"]}, "is string, expected bigint"),
    ],
)
def test_invalid_input_schema_raises_schema_error(spark, tmp_path, columns, message):
    pq.write_table(pa.table(columns), tmp_path / "friendships.parquet")
    with pytest.raises(SchemaError, match=message):
        Network(spark, str(tmp_path)).friendships.count()


def test_write_overwrites_table_and_preserves_open_snapshot(output, lists):
    snapshot_df = output.table("t").write(lists((1, 10)))
    output.table("t").write(lists((2, 20)))
    assert_rows(output.table("t").read(), [(2, 20)])
    assert_rows(snapshot_df, [(1, 10)])


def test_failed_write_preserves_previous_version(output, lists):
    table = output.table("t")
    stored_df = table.write(lists((1, 10)))
    with pytest.raises(PySparkException):
        table.write(
            stored_df.selectExpr(
                "user_id", "if(place = 10, raise_error('stop'), 0) AS place"
            )
        )
    assert_rows(table.read(), [(1, 10)])
    assert_rows(table.write(lists((3, 30))), [(3, 30)])


def test_direct_parquet_read_returns_current_version_or_raises(spark, output, lists):
    table = output.table("t")
    table.write(lists((1, 10)))
    stored_df = table.write(lists((2, 20)))
    with pytest.raises(PySparkException):
        table.write(
            stored_df.selectExpr(
                "user_id", "if(place = 20, raise_error('stop'), 0) AS place"
            )
        )
    assert_rows(spark.read.parquet(table.current_folder()), [(2, 20)])
    for recursive in (False, True):
        with pytest.raises(AnalysisException):
            spark.read.parquet(table.path, recursiveFileLookup=recursive)
    table.append(lists((3, 30)))
    with pytest.raises(ValueError, match="kept in parts"):
        table.current_folder()


def test_key_lookup_reads_one_bucket_per_version(spark, output, lists):
    table = output.table("t", key=["user_id"])
    with overriding(spark, {tables.ROWS_PER_BUCKET_SETTING: 20}):
        table.write(lists(*((user_id, 0) for user_id in range(600))))
        table.merge(lists(*((user_id, 1) for user_id in range(0, 600, 10))))
    assert len(table.read().inputFiles()) == 32 + 4
    for user_id, location_id in [(50, 1), (51, 0)]:
        result_df = table.read(
            create_df(spark, "user_id bigint", [(user_id,)]).selectExpr("int(user_id)")
        )
        assert len(result_df.inputFiles()) == 2
        assert_rows(result_df, [(user_id, location_id)])


def test_reading_missing_table_raises(output):
    with pytest.raises(FileNotFoundError):
        output.table("t").read()


def test_append_is_idempotent_per_batch(output, lists):
    table = output.table("t", partition_by=["user_id"])
    for batch_id, rows in [(0, []), (1, [(1, 10)]), (1, [(1, 10)]), (2, [(1, 10)])]:
        table.append(lists(*rows), batch_id)
    assert_rows(table.read(), [(1, 10), (1, 10)])


@pytest.mark.parametrize(
    ("merges", "share"),
    [(16, 0.1), (2, 0.1), (2, 100)],
    ids=["apart", "rewritten", "folded"],
)
def test_merge_upserts_and_deletes_all_rows_per_key(
    spark, output, lists, monkeypatch, merges, share
):
    monkeypatch.setattr(tables, "MERGES_BEFORE_FOLDING", merges)
    monkeypatch.setattr(tables, "REWRITE_SHARE", share)
    table = output.table("t", key=["user_id"])
    table.write(lists((1, 10), (1, 11), (2, 20), (3, 30), (5, 50)))
    table.merge(lists((1, 12), (4, 40)), batch=1, clear=lists((2, 0), (3, 0)))
    table.merge(lists((2, 21)), batch=2, clear=lists((4, 0), (2, 0)))
    table.merge(lists((1, 99)), batch=2)
    assert_rows(Table(spark, table.path).read(), [(1, 12), (2, 21), (5, 50)])
    assert_rows(table.read(spark.range(2, 6).toDF("user_id")), [(2, 21), (5, 50)])


def test_event_log_accepts_late_events_and_drops_late_duplicates(spark, output):
    def make_events(*event_ids):
        rows = [
            (event_id, NOON + timedelta(days=100 * event_id)) for event_id in event_ids
        ]
        return create_df(spark, "event_id bigint, received_at timestamp_ntz", rows)

    event_log = EventLog(output, "events")
    for event_ids in [(2, 2), (), (3,), (1, 2, 3)]:
        event_log.admit(make_events(*event_ids))
    pending_batches = event_log.unapplied(output.table("target"))
    assert [
        [row.event_id for row in batch_df.collect()] for _, batch_df in pending_batches
    ] == [[2], [], [3], [1]]


def test_arrival_batches_contain_every_row_once_in_order(spark, messy_town):
    feed_df = Network(spark, messy_town).checkin_feed.select("received_at")
    batches = [sorted(batch.collect()) for batch in arrival_batches(feed_df, 4)]
    assert all(batches)
    assert [row for batch in batches for row in batch] == sorted(feed_df.collect())


def test_scratch_scope_cleans_up_only_its_own_tables_across_threads(spark):
    def exists(url):
        return os.path.exists(urlparse(url).path)

    outer_file = materialize(spark.range(1)).inputFiles()[0]
    with scratch_scope(spark):
        [inner_file] = run_concurrently(
            spark, lambda: materialize(spark.range(1)).inputFiles()[0]
        )
        assert exists(inner_file)
    assert exists(outer_file) and not exists(inner_file)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=context
    )
    assert get_shared_dir(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
