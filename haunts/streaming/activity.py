"""Event-time streaming jobs for trending places, outings (user sessions) and friend meetups.

These jobs drop events whose timestamp is null or more than a day from their arrival time. They
keep state in stored tables and use no watermark, so all remaining events are counted regardless of
delivery order. The state tables' keys include a time bucket, ``slot``, and a batch reads only the
slots that it touches, so its cost does not grow with the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from haunts.functions.times import SECONDS_PER_HOUR, time_bucket
from haunts.operators.neighbors import get_friend_neighbors, orient_by_degree
from haunts.operators.ordered import top_k
from haunts.operators.profiles import VISIT_KEYS, drop_null_ids_and_timestamps
from haunts.operators.skew import fanout_join, join_aggregate
from haunts.sources.feeds import DEFAULT_BATCHES, EventLog, deduplicate_across_batches
from haunts.sources.network import Network
from haunts.sources.scratch import materialize
from haunts.sources.tables import OutputFolder, Table
from haunts.streaming.replay import for_each_batch, replay

MAX_CLOCK_SKEW_HOURS = 24


def _filter_by_clock_skew(events: DataFrame) -> DataFrame:
    within_skew = f"abs(ts - received_at) <= INTERVAL {MAX_CLOCK_SKEW_HOURS} HOURS"
    return (
        drop_null_ids_and_timestamps(events)
        .filter(within_skew)
        .select("event_id", *VISIT_KEYS, "ts", "received_at")
    )


def _slot_range_predicate(rows: DataFrame) -> str:
    """Build a predicate covering the ``slot`` range of ``rows``, for Parquet file skipping."""
    min_slot, max_slot = rows.selectExpr(
        "zeroifnull(min(slot))", "zeroifnull(max(slot))"
    ).first()
    return f"slot BETWEEN {min_slot} AND {max_slot}"


def track_trends(
    events: DataFrame, output: OutputFolder, length: str, slide: str, k: int
) -> DataStreamWriter:
    """Maintain the top ``k`` places by distinct visitors per sliding window in ``trending``.

    Each batch increments ``window_counts`` for its places by its visits and by the visitors not
    yet recorded in ``window_visitors`` for that window and place.
    """
    count_key = ["slot", "window_start", "location_id"]
    event_log = EventLog(output, "counted_events")
    visitors = output.table("window_visitors", key=[*count_key, "user_id"])
    counts = output.table("window_counts", key=count_key)
    trending = output.table("trending", key=["slot", "window_start"])

    def update_trends(new_events: DataFrame, batch: int) -> None:
        visits = new_events.select(
            *VISIT_KEYS, F.window("ts", length, slide).start.alias("window_start")
        )
        visits = visits.select("*", time_bucket("window_start", SECONDS_PER_HOUR))
        predicate = _slot_range_predicate(visits)
        if not counts.has(batch):
            new_visitors = deduplicate_across_batches(
                visitors, visits, batch, predicate
            )
            partials = new_visitors.selectExpr(
                *count_key, "1L AS visitors", "0L AS visits"
            ).union(visits.selectExpr(*count_key, "0L", "1L"))
            if counts.exists():
                partials = partials.union(
                    counts.read(visits.select(*count_key), predicate)
                )
            sums = [F.sum(name).alias(name) for name in ("visitors", "visits")]
            counts.merge(partials.groupBy(*count_key).agg(*sums), batch)

        updated = candidates = materialize(
            counts.read(visits.select(*count_key), predicate)
        )
        # Counts only increase, so only places in the current top k or this batch can rank.
        if trending.exists():
            current_top = trending.read(updated.select(*trending.key), predicate).drop(
                "rank"
            )
            candidates = current_top.join(updated, count_key, "left_anti").unionByName(
                updated
            )
        order_by = [F.desc("visitors"), "location_id"]
        trending.merge(top_k(candidates, trending.key, order_by, k), batch)

    return for_each_batch(
        _filter_by_clock_skew(events),
        output,
        lambda rows, _: event_log.feed(rows, trending, update_trends),
    )


def stream_trending_places(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    length: str = "24 hours",
    slide: str = "6 hours",
    k: int = 10,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Track the top ``k`` places by distinct visitors per sliding window, open windows included."""
    output = OutputFolder(spark, output_dir)
    feed = Network(spark, input_dir).checkin_feed
    replay(
        [feed],
        output,
        lambda events: track_trends(events, output, length, slide, k),
        batches,
    )
    return output.table("trending").read().drop("slot")


def _merge_session_intervals(intervals: DataFrame, gap: str) -> DataFrame:
    """Merge each user's intervals that are at most ``gap`` apart into sessions.

    The window sorts only the interval bounds, not the ``stops`` arrays.
    """
    user_window = Window.partitionBy("user_id").orderBy("start_ts")
    previous_end = F.max("end_ts").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    session_start = F.expr(f"IF(start_ts <= ended + {gap}, NULL, start_ts)")
    session_starts = (
        intervals.groupBy("user_id", "start_ts")
        .agg(F.max("end_ts").alias("end_ts"))
        .withColumn("ended", previous_end)
        .select(
            "user_id",
            "start_ts",
            F.max(session_start).over(user_window).alias("opened"),
        )
    )
    return (
        intervals.join(session_starts, ["user_id", "start_ts"])
        .groupBy("user_id", F.col("opened").alias("start_ts"))
        .agg(
            F.expr("max(end_ts) AS end_ts"),
            F.expr("sort_array(flatten(collect_list(stops))) AS stops"),
        )
        .withColumn(
            "stops",
            F.expr("filter(stops, (stop, at) -> at = 0 OR stop != stops[at - 1])"),
        )
    )


def track_outings(
    events: DataFrame, output: OutputFolder, max_gap_hours: int
) -> DataStreamWriter:
    """Sessionize events into ``outings``, one row per open or closed session with sorted ``stops``.

    A user's events in one gap-sized time bucket always share a session, so they are pre-aggregated
    into intervals, leaving only a few per day even for the most active user. These are merged with
    nearby stored sessions, which may extend a session or combine two. A session's ``slot`` is the
    time bucket in which it ends.
    """
    outings = output.table("outings", key=["user_id", "slot", "start_ts"])
    gap = f"INTERVAL {max_gap_hours} HOURS"
    slot_seconds = max_gap_hours * SECONDS_PER_HOUR

    def upsert_sessions(rows: DataFrame, batch: int) -> None:
        slot_intervals = rows.groupBy("user_id", time_bucket("ts", slot_seconds)).agg(
            F.expr("min(ts) AS start_ts"),
            F.expr("max(ts) AS end_ts"),
            F.expr("collect_list(struct(ts, event_id, location_id)) AS stops"),
        )
        intervals = materialize(slot_intervals.drop("slot"))
        overlapping = None
        if outings.exists():
            user_bounds = intervals.groupBy("user_id").agg(
                F.expr(f"min(start_ts) - {gap} AS earliest"),
                F.expr(f"max(end_ts) + {gap} AS latest"),
            )
            min_slot = intervals.select(
                F.zeroifnull(F.min(time_bucket("start_ts", slot_seconds)))
            ).first()[0]
            recent = outings.read(
                intervals.select("user_id"), f"slot >= {min_slot - 1}"
            )
            candidates = join_aggregate(recent, user_bounds, "user_id")
            overlapping = materialize(
                candidates.filter("end_ts >= earliest AND start_ts <= latest")
            )
            intervals = intervals.union(overlapping.select(*intervals.columns))
        sessions = _merge_session_intervals(intervals, gap).select(
            "*", time_bucket("end_ts", slot_seconds)
        )
        outings.merge(sessions, batch, clear=overlapping)

    return for_each_batch(_filter_by_clock_skew(events), output, upsert_sessions)


def stream_outings(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    max_gap_hours: int = 3,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Sessionize each user's check-ins into outings, splitting at gaps over ``max_gap_hours``."""
    output = OutputFolder(spark, output_dir)
    feed = Network(spark, input_dir).checkin_feed
    replay(
        [feed],
        output,
        lambda events: track_outings(events, output, max_gap_hours),
        batches,
    )
    outings = output.table("outings").read()
    return outings.selectExpr(
        "user_id",
        "start_ts",
        "end_ts",
        "stops.location_id AS location_ids",
        "bigint(size(array_distinct(stops.location_id))) AS places",
    )


def detect_meetups(
    events: DataFrame, edges: Table, output: OutputFolder, within_minutes: int
) -> DataStreamWriter:
    """Append pairs of friends' check-ins at one place within ``within_minutes`` to ``meetups``.

    ``edges`` is keyed by user and stores each friendship once, at its lower-degree endpoint. Each
    event is replicated in ``presence`` under a ``host_id`` for its own user and each of that user's
    friends in ``edges``. A host's own events are joined only with those replicated from friends,
    which avoids a quadratic join among a busy place's visitors or a high-degree user's friends.
    """
    join_key = ["slot", "host_id", "location_id"]
    event_log = EventLog(output, "matched_events")
    presence = output.table("presence", key=[*join_key, "event_id"])
    meetups = output.table("meetups")

    def append_meetups(new_events: DataFrame, batch: int) -> None:
        visits = new_events.select(
            "event_id", *VISIT_KEYS, "ts", time_bucket("ts", 60 * within_minutes)
        )
        hosts = materialize(edges.read(visits.select("user_id"))).toDF(
            "user_id", "host_id"
        )
        own_visits = visits.withColumn("host_id", F.col("user_id"))
        replicated = materialize(
            own_visits.unionByName(fanout_join(visits, hosts, ["user_id"]))
        )
        presence.merge(replicated, batch)

        expanded = replicated.withColumn(
            "slot", F.expr("explode(sequence(slot - 1, slot + 1))")
        )
        candidates = presence.read(
            expanded.select(*join_key), _slot_range_predicate(expanded)
        ).selectExpr(
            *join_key,
            "user_id = host_id AS by_host",
            "event_id AS other_id",
            "struct(user_id, event_id, ts) AS b",
        )
        probes = expanded.selectExpr(
            "*", "user_id != host_id AS by_host", "struct(user_id, event_id, ts) AS a"
        )
        new_meetups = (
            fanout_join(probes, materialize(candidates), [*join_key, "by_host"])
            .filter(f"abs(a.ts - b.ts) <= INTERVAL {within_minutes} MINUTES")
            .selectExpr(
                "least(a, b) AS first", "greatest(a, b) AS second", "location_id"
            )
            .selectExpr(
                "first.event_id",
                "second.event_id AS friend_event_id",
                "first.user_id",
                "second.user_id AS friend_id",
                "location_id",
                "first.ts",
                "second.ts AS friend_ts",
            )
        )
        meetups.append(new_meetups.distinct(), batch)

    return for_each_batch(
        _filter_by_clock_skew(events),
        output,
        lambda rows, _: event_log.feed(rows, meetups, append_meetups),
    )


def stream_friend_meetups(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    within_minutes: int = 60,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Detect friends who check in at the same place at most ``within_minutes`` apart."""
    network = Network(spark, input_dir)
    output = OutputFolder(spark, output_dir)
    edges = output.table("links", key=["user_id"])
    if not edges.exists():
        edges.write(orient_by_degree(get_friend_neighbors(network.friendships)))
    replay(
        [network.checkin_feed],
        output,
        lambda events: detect_meetups(events, edges, output, within_minutes),
        batches,
    )
    return output.table("meetups").read()
