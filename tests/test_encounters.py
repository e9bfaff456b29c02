"""Companions are found exactly, without pairing up the visitors of any crowded place."""

from __future__ import annotations

import itertools
import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from haunts.operators import encounters
from haunts.operators.encounters import find_repeated_encounters
from tests.support import assert_rows, create_df

CHECKINS_SCHEMA = "user_id bigint, location_id bigint, ts timestamp_ntz"
STATION, STADIUM = 7, 8


def ts_at_minute(number: int) -> datetime:
    return datetime(2024, 3, 1) + timedelta(minutes=number)


@pytest.fixture
def formed(monkeypatch) -> dict[str, list[int]]:
    """The number of rows that each many-to-many join and each pairing gave."""
    counts = defaultdict(list)

    def counting(operator):
        def counted(*arguments):
            rows = operator(*arguments)
            counts[operator.__name__].append(rows.count())
            return rows

        return counted

    for operator in (encounters.fanout_join, encounters.pairs_within):
        monkeypatch.setattr(encounters, operator.__name__, counting(operator))
    return counts


def test_a_full_stadium_is_not_paired_up_though_a_station_is_busier(spark, formed):
    # All fans pass the station twice. Only fans 0 and 1 do so within the same hour.
    fans = range(3_000)
    checkins = [(fan, STADIUM, ts_at_minute(0)) for fan in fans] + [
        (1, STATION, ts_at_minute(60))
    ]
    checkins += [
        (fan, STATION, ts_at_minute(300 * fan - back))
        for fan in fans
        for back in (0, 1)
    ]
    found = find_repeated_encounters(create_df(spark, CHECKINS_SCHEMA, checkins), 3_600)
    assert_rows(found, [(0, 1, 2, 1, ts_at_minute(0), ts_at_minute(0))])
    assert max(itertools.chain(*formed.values())) < 10 * len(fans)


@pytest.mark.usefixtures("tiny_tasks")
def test_throngs_at_several_places_give_the_meetings_of_all_pairs(spark, formed):
    chance, users = random.Random(6), range(90)
    checkins = [
        (user, place, ts_at_minute(1_300 + 10 * chance.randrange(span)))
        for place, visits, span in [
            (STATION, 200, 90),
            (STADIUM, 90, 20),
            (9, 90, 25),
            (10, 50, 9),
        ]
        + [(quiet, 5, 30) for quiet in range(20, 40)]
        for user in chance.choices(users, k=visits)
    ]
    meetings = defaultdict(list)
    for (a, here, then), (b, there, when) in itertools.combinations(
        sorted(checkins), 2
    ):
        if a != b and here == there and abs(then - when) <= timedelta(hours=1):
            meetings[a, b].append((here, min(then, when)))
    expected = []
    for pair, met in meetings.items():
        places, times = map(set, zip(*met))
        if len(places) > 1:
            days = len({time.date() for time in times})
            expected.append((*pair, len(places), days, min(times), max(times)))
    assert_rows(
        find_repeated_encounters(create_df(spark, CHECKINS_SCHEMA, checkins), 3_600),
        expected,
    )
    assert formed["pairs_within"][0] > 0
