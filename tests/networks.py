"""Small synthetic test networks, as rows in schema order. They contain no real people or places."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

NOON = datetime(2024, 1, 1, 12)
FEED_START = datetime(2024, 7, 1)
BIGGEST_ID, SMALLEST_ID = 2**63 - 1, -(2**63)


def make_checkins(*visits: tuple[int | None, int | None]) -> list[tuple]:
    """Build check-in rows for ``(user, place)`` pairs with a fixed timestamp and coordinates."""
    return [(user, NOON, 48.0, 11.0, place) for user, place in visits]


def five_users() -> dict[str, list[tuple]]:
    """Build a network small enough to compute the expected scores by hand."""
    places_by_user = {
        1: [10, 10, 11],
        2: [12, 13],
        3: [13, 14],
        4: [11, 12],
        5: [12, 14],
    }
    visits = [
        (user, place) for user, places in places_by_user.items() for place in places
    ]
    return {
        "users": [(user, f"user{user}", None) for user in places_by_user],
        "locations": [(place, 48.0, 11.0) for place in range(10, 15)],
        "clusters": [(100,), (200,)],
        "friendships": [(1, 4), (2, 4), (2, 5), (3, 5)],
        "memberships": [(1, 100), (4, 100), (5, 100), (2, 200), (3, 200)],
        "checkins": make_checkins(*visits),
    }


def messy_town(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate a network with edge-case rows and skew on one user, one place and one cluster.

    It includes null, orphaned and extreme IDs, IDs shared across entity types, duplicate rows,
    tied timestamps, timestamps in the daylight saving time gap, and places at a pole and on the
    antimeridian.
    """
    rng = random.Random(seed)
    users = [*range(48), BIGGEST_ID, SMALLEST_ID]
    places = [*range(58), BIGGEST_ID, SMALLEST_ID]
    coords_by_place = {place: _random_coordinates(rng) for place in places}

    def sample_id(ids: list[int], hot_key: int | None = None) -> int | None:
        draw = rng.random()
        if draw < 0.03:
            return None
        return hot_key if hot_key is not None and draw < 0.33 else rng.choice(ids)

    def random_checkin(
        user_ids: list[int], place_ids: list[int], ts: datetime
    ) -> tuple:
        place = sample_id(place_ids, hot_key=7)
        place_coords = coords_by_place.get(place) if rng.random() < 0.85 else None
        lat, lon = place_coords or _random_coordinates(rng)
        return (
            sample_id(user_ids, hot_key=1),
            None if rng.random() < 0.04 else ts,
            lat,
            lon,
            place,
        )

    def with_duplicates(rows: list[tuple]) -> list[tuple]:
        rows = rows + rng.choices(rows, k=len(rows) // 8)
        return rng.sample(rows, len(rows))

    def random_timestamp(start: datetime, num_half_hours: int) -> datetime:
        return start + timedelta(minutes=30 * rng.randrange(num_half_hours))

    days = [
        datetime(*day)
        for day in [(2023, 2, 1), (2023, 11, 5), (2024, 3, 10), (2024, 4, 1)]
    ]
    checkins = [
        random_checkin(users[8:], places, random_timestamp(rng.choice(days), 24))
        for _ in range(420)
    ]
    feed = []
    for event_id in rng.sample(range(10_000), 260):
        received_at = random_timestamp(FEED_START, 8 * 48)
        delay = timedelta(hours=rng.choice([0, 0, 0, 0.5, 1, 1.5, 24, -24, 24.5, 100]))
        event = random_checkin([*users, 70], [*places, 80, 81], received_at - delay)
        feed.append((event_id, *event, received_at))
    chain = [(100 + i, 101 + i) for i in range(14)]
    friendships = [
        (sample_id(users[3:], hot_key=1), sample_id(users[3:])) for _ in range(110)
    ]
    friendships += [(20, 100), *chain, (200, 201), (9, 9), (300, 300)]
    changes = [
        (
            change_id,
            *rng.sample(
                rng.choice([*friendships[:25], (2, 30), (31, 32), (70, 12)]), 2
            ),
            rng.choice(["add", "remove", "add", "remove", "ADD"]),
            random_timestamp(FEED_START + timedelta(days=rng.randrange(8)), 2),
        )
        for change_id in rng.sample(range(10_000), 70)
    ]
    return {
        "users": [
            (user, rng.choice([None, "", ' "é🧭" ']), f"Name {user}")
            for user in users[:-4]
        ],
        "locations": [(place, *coords_by_place[place]) for place in places[4:]],
        "clusters": [(cluster,) for cluster in range(1, 12)],
        "friendships": with_duplicates(friendships),
        "memberships": with_duplicates(
            [(sample_id(users), sample_id([*range(9)], hot_key=3)) for _ in range(80)]
        ),
        "checkins": with_duplicates(checkins),
        "checkin_feed": with_duplicates(feed),
        "friendship_changes": with_duplicates(changes),
        "checkin_lines": _to_raw_line_rows(CHECKIN_LINES),
        "friendship_lines": _to_raw_line_rows(FRIENDSHIP_LINES),
    }


def _random_coordinates(rng: random.Random) -> tuple[float | None, float | None]:
    def jitter(degrees: float, spread: float = 0.002) -> float:
        return round(degrees + rng.uniform(-spread, spread), 7)

    invalid_coords = [
        (None, 5.0),
        (5.0, None),
        (0.0, 0.0),
        (91.0, 5.0),
        (float("nan"), 5.0),
    ]
    return rng.choice(
        [
            (jitter(48.0), jitter(11.0)),
            (jitter(48.003), jitter(11.003)),
            (48.0, 11.0),
            (jitter(-16.0, 0.0002), rng.choice([-1, 1]) * jitter(179.9999, 0.0001)),
            (jitter(89.9998, 0.0002), jitter(0.0, 180.0)),
            rng.choice(invalid_coords),
        ]
    )


def _to_raw_line_rows(lines: list[str]) -> list[tuple]:
    return [
        (line_number, f"part-{line_number % 2}.tsv", line)
        for line_number, line in enumerate(lines)
    ]


# Synthetic log lines, deliberately corrupted for the tests.
CHECKIN_LINES = [
    "1\t2022-03-09T17:04:55Z\t48.5\t-11\t7",
    "+02\t2022-03-13T02:30:00Z\t+1.5\t200.0\t-7\textra",
    "3\t2022-02-30T10:00:00Z\tNaN\t1e5\t8",
    "3\t2022-03-09T24:00:00Z\t.5\t5.\t8",
    "3\t2022-03-09 17:04:55\t\t4,5\t8",
    "",
    "user\ttime\tlat\tlon\tplace",
    "1 2022-03-09T17:04:55Z 48.5 11 7",
    "1\t\t\t\t",
    "1\t\t\t\t7.0",
    "9223372036854775808\t\t\t\t7",
]
FRIENDSHIP_LINES = [
    "1\t2",
    "1\t2",
    "007\t+7\t",
    "",
    "1",
    " 1\t2",
    '"1"\t2',
    "1\t2\u0085",
    "1\t٢",
]
