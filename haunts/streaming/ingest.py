"""Ingest the check-in feed and maintain profiles from it. These jobs never drop late events."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from haunts.operators.profiles import VISIT_KEYS, drop_null_ids
from haunts.plans.maintenance import merge_checkins
from haunts.sources.feeds import DEFAULT_BATCHES, EventLog
from haunts.sources.network import Network
from haunts.sources.tables import OutputFolder
from haunts.streaming.replay import for_each_batch, replay


def ingest_checkins(events: DataFrame, output: OutputFolder) -> DataStreamWriter:
    """Append each event once to ``checkins``, or to ``quarantine`` if a user or place id is null."""
    checkins = EventLog(output, "checkins")
    quarantine = EventLog(output, "quarantine")
    is_late = F.expr("coalesce(received_at > ts + INTERVAL 1 HOUR, false)")

    def write_batch(batch_df: DataFrame, _batch: int) -> None:
        checkins.admit(drop_null_ids(batch_df).withColumn("late", is_late))
        quarantine.admit(batch_df.filter("user_id IS NULL OR location_id IS NULL"))

    return for_each_batch(events, output, write_batch)


def stream_ingest_checkins(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Ingest the check-in feed exactly once into a table partitioned by arrival date.

    Invalid events are quarantined. An event is ``late`` if it arrived more than an hour after its
    event time.
    """
    output = OutputFolder(spark, output_dir)
    feed = Network(spark, input_dir).checkin_feed
    replay([feed], output, lambda events: ingest_checkins(events, output), batches)
    checkins = output.table("checkins").read()
    return checkins.select(
        "event_id", *VISIT_KEYS, "ts", "lat", "lon", "received_day", "late"
    )


def maintain_profiles(events: DataFrame, output: OutputFolder) -> DataStreamWriter:
    """Incrementally update the ``profiles`` table, upserting only the users in each batch."""
    event_log = EventLog(output, "merged_events")
    profiles = output.table("profiles", key=["user_id"])

    def upsert_profiles(batch_df: DataFrame, _batch: int) -> None:
        event_log.feed(batch_df, profiles, functools.partial(merge_checkins, profiles))

    return for_each_batch(
        drop_null_ids(events).drop("lat", "lon"), output, upsert_profiles
    )


def stream_preference_profiles(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Build preference profiles from the check-in feed alone, with each place's latest visit."""
    output = OutputFolder(spark, output_dir)
    feed = Network(spark, input_dir).checkin_feed
    replay([feed], output, lambda events: maintain_profiles(events, output), batches)
    return output.table("profiles").read()
