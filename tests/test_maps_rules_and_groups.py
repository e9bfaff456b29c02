"""Check the visit map, check-in repairs, association rules and experiment groups.

Expected results come from pure-Python reference implementations.
"""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from haunts.operators import box_tree, itemsets
from haunts.plans import places, social
from haunts.sources.tables import OutputFolder
from tests import networks
from tests.networks import NOON, make_checkins
from tests.support import assert_rows, get_sample_dir, write_network
from tests.test_worked_cases import make_location_km_north, make_checkin

MESSY_NETWORK = networks.messy_town()


@pytest.fixture
def output(spark, tmp_path):
    return OutputFolder(spark, str(tmp_path / "output"))


def read_table_rows(data_dir: str, name: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    ]


def is_valid_coordinate(lat: float | None, lon: float | None) -> bool:
    return (
        None not in (lat, lon)
        and abs(lat) <= 90
        and abs(lon) <= 180
        and bool(lat or lon)
    )


def compute_expected_map(checkins: list[tuple]) -> list[tuple]:
    remaining = [
        row for row in checkins if row[0] is not None and is_valid_coordinate(*row[2:4])
    ]
    published = []
    for level in range(18, -1, -1):
        rows_by_cell = defaultdict(list)
        for row in remaining:
            normalized_coords = (row[3] + 180) / 360, (row[2] + 90) / 180
            rows_by_cell[
                tuple(
                    min(int(coord * 2**level), 2**level - 1)
                    for coord in normalized_coords
                )
            ].append(row)
        remaining = []
        for cell, rows in rows_by_cell.items():
            visitor_count = len({row[0] for row in rows})
            if visitor_count >= 5:
                published.append((level, *cell, len(rows), visitor_count))
            else:
                remaining += rows
    return published


def test_visit_map_matches_level_by_level_rollup(spark, messy_town):
    for data_dir in (messy_town, get_sample_dir("sf0.01")):
        assert_rows(
            places.publish_visit_map(spark, data_dir),
            compute_expected_map(read_table_rows(data_dir, "checkins")),
        )


def test_visit_map_includes_corner_cell_and_suppresses_cells_below_threshold(
    spark, tmp_path, output
):
    corner_rows = [(user, None, 90.0, 180.0, None) for user in (1, 2, 3, 4, 5, 5)]
    suppressed_rows = [(user, NOON, -50.0, -50.0, 7) for user in (1, 2, 3, 4, 4, None)]
    places.publish_visit_map(
        spark,
        write_network(tmp_path, checkins=corner_rows + suppressed_rows),
        output.path,
    )
    stored_df = spark.read.parquet(output.table("visit_map").current_folder())
    assert stored_df.columns == ["level", "x", "y", "visits", "visitors"]
    assert_rows(stored_df, [(18, 2**18 - 1, 2**18 - 1, 6, 5)])


def test_visit_map_violating_anonymity_threshold_is_not_written(
    spark, messy_town, output, monkeypatch
):
    original_visit_map = places.visit_map
    monkeypatch.setattr(
        places,
        "visit_map",
        lambda checkins, *_: original_visit_map(checkins.limit(4), 1, 0),
    )
    with pytest.raises(places.AnonymityThresholdError):
        places.publish_visit_map(spark, messy_town, output.path)
    assert not output.table("visit_map").exists()


def haversine_metres(point_a: tuple, point_b: tuple) -> float:
    (lat_a, lon_a), (lat_b, lon_b) = (
        map(math.radians, position) for position in (point_a, point_b)
    )
    haversine = (
        math.sin((lat_a - lat_b) / 2) ** 2
        + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_a - lon_b) / 2) ** 2
    )
    return 2 * 6_371_000 * math.asin(math.sqrt(haversine))


def compute_expected_repairs(
    checkins: list[tuple], locations: list[tuple]
) -> tuple[list, list]:
    """Return the expected repair audit rows and the check-ins after repair."""
    known_place_ids = {row[0] for row in locations}
    audit_rows = []
    repaired_checkins = []
    coords_by_place = {
        place: position
        for place, *position in locations
        if is_valid_coordinate(*position)
    }
    for user, ts, *position, place in checkins:
        outcome = None, None, "unlocated"
        if user is not None and place not in known_place_ids:
            if coords_by_place and is_valid_coordinate(*position):
                distances = {
                    candidate: haversine_metres(position, coords)
                    for candidate, coords in coords_by_place.items()
                }
                tie_threshold = min(distances.values()) + 0.001
                nearest = min(
                    candidate
                    for candidate in distances
                    if distances[candidate] <= tie_threshold
                )
                outcome = (
                    nearest,
                    distances[nearest],
                    "repaired" if distances[nearest] <= 25 else "too_far",
                )
            audit_rows.append((user, ts, place, *outcome))
        repaired_checkins.append(
            (user, ts, *position, outcome[0] if outcome[2] == "repaired" else place)
        )
    return audit_rows, repaired_checkins


@pytest.mark.usefixtures("tiny_tasks")
def test_repairs_match_brute_force_nearest_neighbor_search(
    spark, tmp_path, output, monkeypatch
):
    monkeypatch.setattr(box_tree, "FANOUT", 3)
    rng = random.Random(3)
    random_coords = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(300)]
    locations = MESSY_NETWORK["locations"][15:] + [
        (1000 + i, *random_coords.pop()) for i in range(100)
    ]
    checkins = MESSY_NETWORK["checkins"] + [
        (1, NOON, *position, None) for position in random_coords
    ]
    audit_rows, repaired_checkins = compute_expected_repairs(checkins, locations)
    assert {row[-1] for row in audit_rows} == {"repaired", "too_far", "unlocated"}
    data_dir = write_network(tmp_path, checkins=checkins, locations=locations)
    assert_rows(places.repair_checkin_places(spark, data_dir, output.path), audit_rows)
    assert_rows(output.table("checkins").read(), repaired_checkins)


def test_repair_uses_1_mm_tie_tolerance_and_25_m_radius(spark, tmp_path):
    data_dir = write_network(
        tmp_path / "placed",
        locations=[
            make_location_km_north(3, 1.01),
            make_location_km_north(2, 0.9899991),
            make_location_km_north(1, 1.0100011),
            make_location_km_north(9, 5),
        ],
        checkins=[
            make_checkin(1, None, NOON, km) for km in (1, 5, 5, 5.02499, 5.02501)
        ],
    )
    outcomes = [(2, 10.0009, "repaired"), *2 * [(9, 0.0, "repaired")]]
    outcomes += [(9, 24.99, "repaired"), (9, 25.01, "too_far")]
    assert_rows(
        places.repair_checkin_places(spark, data_dir),
        [(1, NOON, None, *outcome) for outcome in outcomes],
    )
    invalid_coords_dir = write_network(
        tmp_path, locations=[(1, 0.0, 0.0)], checkins=make_checkins((1, 2))
    )
    unlocated_rows = [(1, NOON, 2, None, None, "unlocated")]
    assert_rows(places.repair_checkin_places(spark, invalid_coords_dir), unlocated_rows)


def compute_expected_rules(checkins: list[tuple], least: int = 5) -> list[tuple]:
    visitors = defaultdict(set)
    for user, *_, place in checkins:
        if None not in (user, place):
            visitors[place].add(user)
    all_users = set().union(*visitors.values())
    support = {}

    def extend_itemset(itemset: tuple, users: set, candidates: list) -> None:
        support[itemset] = len(users)
        candidates = [
            place for place in candidates if len(users & visitors[place]) >= least
        ]
        for i, place in enumerate(candidates):
            extend_itemset(
                (*itemset, place), users & visitors[place], candidates[i + 1 :]
            )

    extend_itemset((), all_users, sorted(visitors))
    rules = []
    for itemset, count in support.items():
        for i, place in enumerate(itemset):
            antecedent = itemset[:i] + itemset[i + 1 :]
            confidence = count / support[antecedent]
            if antecedent and confidence >= 0.5:
                rules.append(
                    (
                        antecedent,
                        place,
                        count,
                        confidence,
                        confidence * len(all_users) / support[place,],
                    )
                )
    return rules


def assert_rules(rules_df, expected: list[tuple]) -> None:
    formatted_df = rules_df.selectExpr(
        "array_join(given_ids, ' ')", *rules_df.columns[1:]
    )
    assert_rows(
        formatted_df,
        [(" ".join(map(str, antecedent)), *rest) for antecedent, *rest in expected],
    )


def test_rules_match_depth_first_search_on_sample_data(spark):
    sample_dir = get_sample_dir("sf0.01")
    expected = compute_expected_rules(read_table_rows(sample_dir, "checkins"))
    assert max(len(rule[0]) for rule in expected) > 2
    assert_rules(places.mine_place_rules(spark, sample_dir), expected)


@pytest.mark.usefixtures("tiny_tasks")
def test_rule_support_counts_heavy_users_excluded_from_candidate_generation(
    spark, messy_town
):
    rules_df = places.mine_place_rules(spark, messy_town, min_visitors=4)
    assert_rules(rules_df, compute_expected_rules(MESSY_NETWORK["checkins"], least=4))


@pytest.mark.usefixtures("tiny_tasks")
def test_user_visiting_every_place_does_not_cause_join_explosion(
    spark, tmp_path, monkeypatch
):
    regular_visits = [
        (1 + place // 2 * 4 + i, place) for place in range(400) for i in range(4)
    ]
    checkins = make_checkins(*regular_visits, *((0, place) for place in range(400)))
    join_row_counts = []
    original_join = itemsets.fanout_join

    def join_and_record_count(*args, **kwargs):
        joined_df = original_join(*args, **kwargs)
        join_row_counts.append(joined_df.count())
        return joined_df

    monkeypatch.setattr(itemsets, "fanout_join", join_and_record_count)
    rules_df = places.mine_place_rules(
        spark, write_network(tmp_path, checkins=checkins)
    )
    assert_rules(
        rules_df, [((place,), place ^ 1, 5, 1.0, 801 / 5) for place in range(400)]
    )
    assert max(join_row_counts) <= 2 * len(checkins)


def verify_groups_and_get_internal_share(
    spark, data_dir: str, output: OutputFolder, **options
) -> float:
    """Verify stored group sizes and friend counts; return the share of intra-group friendships."""
    social.assign_experiment_groups(spark, data_dir, output.path, **options)
    groups_df = output.table("experiment_groups").read()
    group_by_user = {row.user_id: row.group_id for row in groups_df.collect()}
    friends_by_user = {user: set() for user, *_ in read_table_rows(data_dir, "users")}
    for edge in read_table_rows(data_dir, "friendships"):
        for user, friend in itertools.permutations(set(edge) - {None}, 2):
            friends_by_user.setdefault(user, set()).add(friend)
    expected = [
        (
            user,
            group_by_user[user],
            len(friends),
            sum(group_by_user[friend] == group_by_user[user] for friend in friends),
        )
        for user, friends in friends_by_user.items()
    ]
    assert_rows(groups_df, expected)
    group_sizes = Counter(group_by_user.values())
    assert set(group_sizes) <= set(range(10))
    assert all(
        abs(group_sizes[group_id] - len(friends_by_user) / 10) < 1
        for group_id in range(10)
    )
    return sum(row[3] for row in expected) / sum(row[2] for row in expected)


def test_groups_keep_most_friendships_internal_on_sample_data(spark, output):
    sample_dir = get_sample_dir("sf0.01")
    share_without_swaps = verify_groups_and_get_internal_share(
        spark, sample_dir, output, trades=0
    )
    assert verify_groups_and_get_internal_share(spark, sample_dir, output) > max(
        0.58, share_without_swaps
    )


@pytest.mark.usefixtures("tiny_tasks")
def test_groups_are_balanced_with_dirty_data_and_with_fewer_users_than_groups(
    spark, messy_town, five_users, output
):
    for data_dir in (messy_town, five_users):
        verify_groups_and_get_internal_share(spark, data_dir, output, trades=1)


@pytest.mark.parametrize(
    ("job", "types"),
    [
        (places.publish_visit_map, "int bigint bigint bigint bigint"),
        (
            places.repair_checkin_places,
            "bigint timestamp_ntz bigint bigint double string",
        ),
        (places.mine_place_rules, "array<bigint> bigint bigint double double"),
        (social.assign_experiment_groups, "bigint int bigint bigint"),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_empty_input_returns_empty_result_with_expected_types(
    spark, tmp_path, job, types
):
    result_df = job(spark, write_network(tmp_path))
    assert (
        result_df.isEmpty()
        and [dtype for _, dtype in result_df.dtypes] == types.split()
    )
