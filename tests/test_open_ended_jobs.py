"""Check jobs with no single-query SQL equivalent against Python reference implementations."""

from __future__ import annotations

import itertools
import math
import random
import re
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from haunts.operators import cores, matching
from haunts.plans import erasure, maintenance, places, recommendations, social
from haunts.session import DEFAULT_ROWS_PER_TASK, ROWS_PER_TASK_SETTING, overriding
from haunts.sources.network import SCHEMAS
from haunts.sources.tables import OutputFolder
from tests import networks
from tests.support import assert_rows, write_network
from tests.test_scoring import brute_force_scores

pytestmark = pytest.mark.usefixtures("tiny_tasks")

MESSY_NETWORK = networks.messy_town()
CHECKINS = [
    (user, place, ts)
    for user, ts, _, _, place in MESSY_NETWORK["checkins"]
    if None not in (user, place)
]
VISITS = [checkin[:2] for checkin in CHECKINS]
FRIEND_PAIRS = {
    pair
    for edge in MESSY_NETWORK["friendships"]
    for pair in itertools.permutations(set(edge) - {None}, 2)
}


@pytest.fixture
def output(spark, tmp_path):
    return OutputFolder(spark, str(tmp_path / "output"))


def compute_expected_invitations(visits, friend_pairs) -> list[tuple]:
    scores = [row for row in brute_force_scores(visits, friend_pairs) if row[2]]
    invitations = {}
    ranks = Counter()
    guest_counts = Counter()
    for user, place, score in sorted(
        scores, key=lambda row: (-round(row[2], 8), *row[:2])
    ):
        ranks[user] += 1
        if user not in invitations and guest_counts[place] < 3:
            invitations[user] = (user, place, score, ranks[user])
            guest_counts[place] += 1
    return list(invitations.values())


def test_invitations_match_sequential_greedy_allocation(spark, messy_town, output):
    expected = compute_expected_invitations(VISITS, FRIEND_PAIRS)
    assert max(row[3] for row in expected) > 1
    recommendations.allocate_invitations(spark, messy_town, output.path)
    assert_rows(output.table("invitations").read(), expected)


@pytest.mark.parametrize(
    "limit", [DEFAULT_ROWS_PER_TASK, 100_000], ids=["one part", "three parts"]
)
def test_allocation_converges_in_few_rounds_with_high_degree_user(
    spark, tmp_path, monkeypatch, limit
):
    rng, followers = random.Random(1), range(1, 901)
    visits = [(0, place) for place in range(301) for _ in range(1 + place % 7)]
    visits += [
        (follower, place)
        for follower in followers
        for place in (300, *rng.sample(range(300), 2))
    ]
    friend_pairs = [(follower, 0) for follower in followers]
    data_dir = write_network(
        tmp_path, checkins=networks.make_checkins(*visits), friendships=friend_pairs
    )
    apply_calls, original_apply = [], matching._apply
    monkeypatch.setattr(
        matching, "_apply", lambda *args: apply_calls.append(1) or original_apply(*args)
    )
    with overriding(
        spark, {ROWS_PER_TASK_SETTING: limit, "spark.sql.shuffle.partitions": 8}
    ):
        invitations_df = recommendations.allocate_invitations(spark, data_dir)
    assert_rows(invitations_df, compute_expected_invitations(visits, friend_pairs))
    assert invitations_df.count() > 890 and len(apply_calls) < 10


def test_inferred_homes_match_brute_force_medoids(spark, messy_town):
    coords_by_place = {
        place: (math.radians(lat), math.radians(lon))
        for place, lat, lon in MESSY_NETWORK["locations"]
        if None not in (lat, lon)
        and abs(lat) <= 90
        and abs(lon) <= 180
        and (lat or lon)
    }

    def haversine_km(place_a: int, place_b: int) -> float:
        (lat_a, lon_a), (lat_b, lon_b) = (
            coords_by_place[place_a],
            coords_by_place[place_b],
        )
        haversine = (
            math.sin((lat_a - lat_b) / 2) ** 2
            + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_a - lon_b) / 2) ** 2
        )
        return 2 * 6371 * math.asin(math.sqrt(haversine))

    def compute_homes(user_places, source: str) -> dict[int, tuple]:
        homes = {}
        for user, user_rows in itertools.groupby(
            sorted(user_places), lambda pair: pair[0]
        ):
            points = [place for _, place in user_rows]
            mean_distances = {
                candidate: sum(haversine_km(candidate, p) for p in points) / len(points)
                for candidate in points
            }
            home = min(
                candidate
                for candidate in mean_distances
                if mean_distances[candidate] <= min(mean_distances.values()) + 1e-6
            )
            radius = math.sqrt(
                sum(haversine_km(home, p) ** 2 for p in points) / len(points)
            )
            homes[user] = (user, home, source, len(points), radius)
        return homes

    checkin_homes = compute_homes(
        [visit for visit in VISITS if visit[1] in coords_by_place], "checkins"
    )
    fallback_homes = compute_homes(
        [
            (u, checkin_homes[v][1])
            for u, v in FRIEND_PAIRS
            if v in checkin_homes and u not in checkin_homes
        ],
        "friends",
    )
    assert_rows(
        places.infer_homes(spark, messy_town),
        [*checkin_homes.values(), *fallback_homes.values()],
    )


def test_companions_match_all_pairs_checkin_comparison(spark, messy_town):
    meetings_by_pair = defaultdict(list)
    timestamped_checkins = sorted(checkin for checkin in CHECKINS if checkin[2])
    for (user_a, place_a, ts_a), (user_b, place_b, ts_b) in itertools.combinations(
        timestamped_checkins, 2
    ):
        if (
            user_a != user_b
            and place_a == place_b
            and abs(ts_a - ts_b) <= timedelta(hours=1)
        ):
            meetings_by_pair[user_a, user_b].append((place_a, min(ts_a, ts_b)))
    expected = []
    for pair, meetings in meetings_by_pair.items():
        place_ids, timestamps = map(set, zip(*meetings))
        if len(place_ids) > 1:
            day_count = len({ts.date() for ts in timestamps})
            expected.append(
                (
                    *pair,
                    len(place_ids),
                    day_count,
                    min(timestamps),
                    max(timestamps),
                    pair in FRIEND_PAIRS,
                )
            )
    assert expected
    assert_rows(social.find_companions(spark, messy_town), expected)


def compute_expected_cores(visits) -> list[tuple]:
    adjacency = defaultdict(set)
    for user, place in visits:
        adjacency["user", user].add(("location", place))
        adjacency["location", place].add(("user", user))
    expected = []
    core_number = 0
    remaining = set(adjacency)
    while remaining:
        degree, vertex = min(
            (len(adjacency[vertex] & remaining), vertex) for vertex in remaining
        )
        core_number = max(core_number, degree)
        expected.append((*vertex, len(adjacency[vertex]), core_number))
        remaining.remove(vertex)
    return expected


@pytest.mark.parametrize("few_falls", [0, 100], ids=["all edges", "changed edges"])
def test_core_numbers_match_sequential_peeling(
    spark, messy_town, monkeypatch, few_falls
):
    monkeypatch.setattr(cores, "FEW_FALLS", few_falls)
    monkeypatch.setattr(cores, "STEPS_PER_SAVE", 2)
    assert_rows(places.visit_cores(spark, messy_town), compute_expected_cores(VISITS))


def test_feed_extends_vertex_numbering_idempotently(spark, messy_town, output):
    def build_edges(pairs, src_kind: str, dst_kind: str) -> list[tuple]:
        return [
            ((src_kind, src), (dst_kind, dst))
            for src, dst in pairs
            if None not in (src, dst)
        ]

    events = {event[0]: (event[5], event[1]) for event in MESSY_NETWORK["checkin_feed"]}
    base_edges = build_edges(
        MESSY_NETWORK["friendships"], "user", "user"
    ) + build_edges(MESSY_NETWORK["memberships"], "user", "cluster")
    base_edges += build_edges(map(reversed, VISITS), "location", "user")
    feed_edges = build_edges(events.values(), "location", "user")
    vertex_numbers = {}
    for vertex in sorted(itertools.chain(*base_edges)) + sorted(
        itertools.chain(*feed_edges)
    ):
        vertex_numbers.setdefault(vertex, len(vertex_numbers))
    expected = [
        (vertex_numbers[src], vertex_numbers[dst], *src, *dst, n)
        for (src, dst), n in Counter(base_edges + feed_edges).items()
    ]
    for _ in range(2):
        assert_rows(
            maintenance.export_numbered_graph(spark, messy_town, output.path), expected
        )
    assert_rows(
        output.table("vertex_numbers").read(),
        [(*key, n) for key, n in vertex_numbers.items()],
    )


def test_erasure_deletes_and_reports_all_rows_of_closed_accounts(
    spark, messy_town, output
):
    active_ids = {user for user, *_ in MESSY_NETWORK["users"]}
    erased_counts = Counter()
    audit_df = erasure.erase_closed_accounts(spark, messy_town, output.path)
    for table_name in erasure.USER_ID_FIELDS:
        columns = [field.split()[0] for field in SCHEMAS[table_name].split(",")]
        retained_rows = []
        for row in MESSY_NETWORK[table_name]:
            fields = dict(zip(columns, row))
            id_tokens = fields.get("raw_line", "").split("\t")[
                : 1 + table_name.startswith("friendship")
            ]
            parsed_ids = {
                int(token) for token in id_tokens if re.fullmatch("[+-]?[0-9]+", token)
            } - {2**63}
            closed_ids = (
                (parsed_ids | {fields.get("user_id"), fields.get("friend_id")})
                - active_ids
                - {None}
            )
            erased_counts.update((user, table_name) for user in closed_ids)
            retained_rows += [] if closed_ids else [row]
        assert_rows(output.table(table_name).read(), retained_rows)
    assert_rows(audit_df, [(*key, count) for key, count in erased_counts.items()])


def test_erasure_fails_if_older_table_version_references_closed_account(
    spark, tmp_path, output
):
    lines = [(1, "a.tsv", "+07\tbroken"), (2, "a.tsv", " 7\t1")]
    before_dir = write_network(
        tmp_path / "a", users=[(1, "", ""), (7, "", "")], friendship_lines=lines
    )
    after_dir = write_network(
        tmp_path / "b", users=[(1, "", "")], friendship_lines=lines
    )
    assert erasure.erase_closed_accounts(spark, before_dir, output.path).isEmpty()
    with pytest.raises(
        erasure.IncompleteErasureError, match="friendship_lines/_versions/version=1"
    ):
        erasure.erase_closed_accounts(spark, after_dir, output.path)
    assert_rows(output.table("friendship_lines").read(), lines[1:])
