"""Streaming jobs that update recommendations, emit alerts and track recommendation hit rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from haunts.operators import updates
from haunts.operators.neighbors import PAIR_KEY, count_friends, get_friend_neighbors
from haunts.operators.profiles import (
    VISIT_KEYS,
    drop_null_ids,
    filter_by_users,
    preference_profiles,
    get_distinct_visits,
    count_visitors,
)
from haunts.operators.scoring import DEFAULT_TOP_K, friend_candidates, score_candidates
from haunts.operators.skew import fanout_join, join_aggregate
from haunts.plans.maintenance import merge_checkins
from haunts.session import run_concurrently
from haunts.sources.feeds import DEFAULT_BATCHES, EventLog, deduplicate_across_batches
from haunts.sources.network import Network
from haunts.sources.scratch import materialize
from haunts.sources.tables import OutputFolder, Table
from haunts.streaming.replay import for_each_batch, replay

# A batch touching this fraction of all users affects so many of their friends' recommendations that
# a full recompute is cheaper than an incremental update.
LARGE_BATCH_FRACTION = 0.1


def _union_feeds(checkin_feed: DataFrame, friendship_changes: DataFrame) -> DataFrame:
    """Union both feeds into one stream of events keyed by ``feed`` and ``event_id``."""
    checkins = drop_null_ids(checkin_feed).selectExpr(
        "'checkins' AS feed", "event_id", "received_at", *VISIT_KEYS, "ts"
    )
    changes = friendship_changes.selectExpr(
        "'friendships' AS feed",
        "change_id AS event_id",
        "changed_at AS received_at",
        "*",
    )
    return checkins.unionByName(changes, allowMissingColumns=True)


class LiveRecommendations:
    """Maintain each user's top ``k`` friend recommendations and the underlying profiles and links.

    Links are stored in both directions, so a batch only needs to read the friends of its own users.
    Profiles are stored in the packed format used for scoring.
    """

    def __init__(self, output: OutputFolder, k: int = DEFAULT_TOP_K):
        self.output = output
        self.k = k
        self.journal = EventLog(output, "merged_events", identity=["feed", "event_id"])
        self.profiles = output.table("profiles", key=["user_id"])
        self.links = output.table("links", key=updates.LINK_KEYS)
        self.lists = output.table("lists", key=["user_id"])

    def start_from(self, checkins: DataFrame, friendships: DataFrame) -> None:
        """Initialize the tables, unless a previous run already did."""
        if not self.lists.exists():
            links = get_friend_neighbors(friendships).toDF(*updates.LINK_KEYS)
            profiles, _ = run_concurrently(
                self.output.spark,
                lambda: self.profiles.write(updates.updated_packs(checkins)),
                lambda: self.links.write(updates.build_initial_links(links)),
            )
            self.lists.write(score_candidates(profiles, self._friends()).top(self.k))

    def follow(
        self, checkin_feed: DataFrame, friendship_changes: DataFrame
    ) -> DataStreamWriter:
        """Return a stream writer that updates the tables from both streams."""

        def process_batch(rows: DataFrame, _batch: int) -> None:
            self.journal.feed(rows, self.lists, self._apply)

        return for_each_batch(
            _union_feeds(checkin_feed, friendship_changes), self.output, process_batch
        )

    def _friends(self, users: DataFrame | None = None) -> DataFrame:
        return (
            self.links.read(users)
            .filter("present")
            .select(*updates.LINK_KEYS)
            .toDF(*PAIR_KEY)
        )

    def _apply(self, events: DataFrame, entry_id: int) -> None:
        """Rescore the affected users, or all users for a large batch. ``lists`` is written last."""
        checkins = events.filter("feed = 'checkins'")
        changes = events.filter("feed = 'friendships'")
        run_concurrently(
            self.output.spark,
            lambda: merge_checkins(self.profiles, checkins, entry_id),
            lambda: self._relink(changes),
        )
        num_active_users = events.select("user_id").distinct().count()
        if num_active_users >= LARGE_BATCH_FRACTION * self.profiles.capacity():
            profiles = materialize(self.profiles.read().drop("visits"))
            self.lists.write(
                score_candidates(profiles, self._friends()).top(self.k), entry_id
            )
            return
        affected_by_links = get_friend_neighbors(changes).select("user_id")
        affected_by_checkins = updates.affected_users(checkins, self._friends)
        users = materialize(affected_by_checkins.union(affected_by_links).distinct())
        recommendations = updates.recompute_recommendations(
            users, self.profiles.read, self._friends, self.k
        )
        self.lists.merge(recommendations, entry_id, clear=users)

    def _relink(self, changes: DataFrame) -> None:
        links = materialize(updates.compute_link_updates(changes, self.links.read))
        reverse_links = links.withColumns(
            {"user_id": links.friend_id, "friend_id": links.user_id}
        )
        self.links.merge(links.union(reverse_links))


def stream_top_recommendations(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    k: int = DEFAULT_TOP_K,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Update each user's top ``k`` friend recommendations as check-ins and friendships change."""
    network = Network(spark, input_dir)
    recommender = LiveRecommendations(OutputFolder(spark, output_dir), k)
    recommender.start_from(network.checkins, network.friendships)
    replay(
        [network.checkin_feed, network.friendship_changes],
        recommender.output,
        recommender.follow,
        batches,
    )
    return recommender.lists.read()


class NewPlaceAlerts:
    """Maintain the ``alerts`` table: one row per user and new location, for the earliest event.

    Historical visits are indexed by both user and location. The check for whether a friend circle
    has visited a location starts from the smaller side: the circle's members or the location's visitors.
    """

    def __init__(self, output: OutputFolder):
        self.output = output
        self.circles = output.table("circles", key=PAIR_KEY)
        self.visited = output.table("visited", key=VISIT_KEYS)
        self.visitors = output.table("visitors", key=["location_id"])
        self.crowds = output.table("crowds", key=["location_id"])
        self.alerts = output.table("alerts", key=VISIT_KEYS)

    def start_from(self, checkins: DataFrame, friendships: DataFrame) -> None:
        """Initialize the tables, unless a previous run already did.

        A circle is a user plus their friends. For active members, ``friends`` is their friend count.
        """
        if not self.circles.exists():
            visited = self.visited.write(get_distinct_visits(checkins))
            self.visitors.write(visited)
            self.crowds.write(count_visitors(visited))
            friends = materialize(get_friend_neighbors(friendships))
            active_users = filter_by_users(count_friends(friends), visited).toDF(
                "neighbor_id", "friends"
            )
            circles = friends.union(active_users.select("neighbor_id", "neighbor_id"))
            self.circles.write(
                join_aggregate(circles, active_users, "neighbor_id", "left")
            )

    def follow(self, events: DataFrame) -> DataStreamWriter:
        """Return a stream writer that generates alerts from a stream of check-ins."""
        return for_each_batch(drop_null_ids(events), self.output, self._alert)

    def _alert(self, rows: DataFrame, batch: int) -> None:
        first_checkins = materialize(
            rows.groupBy(*VISIT_KEYS).agg(
                F.expr(
                    "min(struct(received_at, event_id, user_id AS friend_id)) AS first"
                )
            )
        )
        circles = self.circles.read(first_checkins.select("user_id"))
        recipients = materialize(
            circles.filter("friends > 0 AND user_id != neighbor_id")
        )
        candidates = (
            fanout_join(recipients, first_checkins, ["user_id"])
            .groupBy(F.col("neighbor_id").alias("user_id"), "location_id", "friends")
            .agg(F.expr("min(first) AS first"))
        )
        visitor_counts = self.crowds.read_for_join(first_checkins.select("location_id"))
        candidates = materialize(
            join_aggregate(candidates, visitor_counts, "location_id", "left")
        )
        new_alerts = candidates.join(
            self._familiar(candidates), VISIT_KEYS, "left_anti"
        )
        if self.alerts.exists():
            existing_alerts = self.alerts.read(
                candidates.select(*VISIT_KEYS)
            ).selectExpr(
                *VISIT_KEYS, "struct(received_at, event_id, friend_id) AS raised"
            )
            new_alerts = new_alerts.join(existing_alerts, VISIT_KEYS, "left").filter(
                "raised IS NULL OR first < raised"
            )
        self.alerts.merge(
            new_alerts.select(
                *VISIT_KEYS, "first.event_id", "first.friend_id", "first.received_at"
            ),
            batch,
        )

    def _familiar(self, candidates: DataFrame) -> DataFrame:
        """Return the candidates whose location was already visited by a member of the user's circle."""
        few_friends = candidates.filter("friends < visitors").select(*VISIT_KEYS)
        members = self.circles.read_for_join(few_friends.select("user_id"))
        lookup_keys = materialize(
            few_friends.join(members.select(*PAIR_KEY), "user_id")
        )
        member_visits = self.visited.read_for_join(
            lookup_keys.selectExpr("neighbor_id AS user_id")
        )
        circle_matches = lookup_keys.join(
            member_visits.toDF("neighbor_id", "location_id"),
            ["neighbor_id", "location_id"],
        )

        few_visitors = candidates.filter("friends >= visitors").select(*VISIT_KEYS)
        visitors = self.visitors.read_for_join(few_visitors.select("location_id"))
        lookup_keys = materialize(
            few_visitors.toDF("neighbor_id", "location_id").join(
                visitors, "location_id"
            )
        )
        location_matches = lookup_keys.join(
            self.circles.read_for_join(lookup_keys.select(*PAIR_KEY)), PAIR_KEY
        )
        return circle_matches.select(*VISIT_KEYS).union(
            location_matches.select("neighbor_id", "location_id")
        )


def stream_new_candidates(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Alert an active user once when a friend checks in at a location that is new to their circle.

    A location is new if neither the user nor any of their friends has a historical check-in there.
    """
    network = Network(spark, input_dir)
    alerter = NewPlaceAlerts(OutputFolder(spark, output_dir))
    alerter.start_from(network.checkins, network.friendships)
    replay([network.checkin_feed], alerter.output, alerter.follow, batches)
    return alerter.alerts.read()


def count_hits(
    events: DataFrame, recommendations: Table, output: OutputFolder
) -> DataStreamWriter:
    """Return a stream writer that counts visited recommendations per rank in the ``hits`` table.

    ``recommendations`` is keyed by user and location. The ``taken`` table tracks those already counted.
    """
    counted = output.table("taken", key=VISIT_KEYS)
    hits = output.table("hits")
    if not hits.exists():
        offered_counts = (
            recommendations.read().groupBy("rank").agg(F.expr("count(*) AS offered"))
        )
        hits.write(offered_counts.selectExpr("*", "0L AS taken", "0D AS rate"))

    def update_hit_counts(rows: DataFrame, batch: int) -> None:
        batch_hits = materialize(
            recommendations.read(rows.select(*VISIT_KEYS)).select(*VISIT_KEYS, "rank")
        )
        new_counts = (
            deduplicate_across_batches(counted, batch_hits, batch)
            .groupBy("rank")
            .count()
        )
        counts = hits.read().join(new_counts, "rank", "left")
        counts = counts.selectExpr(
            "rank", "offered", "taken + zeroifnull(count) AS taken"
        )
        hits.write(counts.withColumn("rate", F.expr("taken / offered")), batch)

    return for_each_batch(drop_null_ids(events), output, update_hit_counts)


def stream_recommendation_hits(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    k: int = DEFAULT_TOP_K,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Track the hit rate of friend recommendations for each rank up to ``k`` as check-ins arrive."""
    network = Network(spark, input_dir)
    output = OutputFolder(spark, output_dir)
    recommendations = output.table("lists", key=VISIT_KEYS)
    if not recommendations.exists():
        profiles = preference_profiles(network.checkins)
        recommendations.write(friend_candidates(profiles, network.friendships).top(k))
    feed = network.checkin_feed
    replay(
        [feed],
        output,
        lambda events: count_hits(events, recommendations, output),
        batches,
    )
    return output.table("hits").read()
