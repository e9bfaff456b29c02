"""DuckDB reference queries for the expected output of the jobs in ``places``."""

from haunts.plans.common_sql import (
    PROFILES,
    VISITS,
    connected_components_sql,
    haversine_km_sql,
    rank,
    valid_position_sql,
)

SIMILAR_PLACES = f"""
WITH visited AS (SELECT *, count(*) OVER (PARTITION BY location_id) AS visitors FROM {PROFILES}),
pairs AS (
    SELECT a.location_id, b.location_id AS other_id, count(*) AS shared,
           count(*) / sqrt(max(a.visitors * b.visitors)) AS similarity
    FROM visited a JOIN visited b ON a.user_id = b.user_id AND a.location_id <> b.location_id
    GROUP BY 1, 2)
SELECT *, {rank("location_id", "similarity", "other_id")} FROM pairs QUALIFY rank <= 10"""

NEXT_PLACES = f"""
WITH steps AS (
    SELECT location_id, lead(location_id) OVER path AS next_id, lead(ts) OVER path - ts AS gap
    FROM {VISITS} WHERE ts IS NOT NULL
    WINDOW path AS (PARTITION BY user_id ORDER BY ts, location_id)),
counted AS (
    SELECT location_id, next_id, count(*) AS moves FROM steps
    WHERE location_id <> next_id AND gap <= INTERVAL 3 HOUR GROUP BY ALL)
SELECT *, moves / sum(moves) OVER (PARTITION BY location_id) AS share,
       {rank("location_id", "moves", "next_id")}
FROM counted QUALIFY rank <= 5"""

IMPOSSIBLE_MOVES = f"""
WITH path AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts, location_id, lat, lon) AS step
    FROM {VISITS} WHERE ts IS NOT NULL AND {valid_position_sql()})
SELECT a.user_id, a.ts AS from_ts, a.location_id AS from_location_id, b.ts AS to_ts,
       b.location_id AS to_location_id, {haversine_km_sql("a", "b")} AS distance_km
FROM path a JOIN path b ON a.user_id = b.user_id AND b.step = a.step + 1
WHERE distance_km > 100 AND distance_km > 1000 * epoch(b.ts - a.ts) / 3600"""

# The latitude prefilter is safe: 0.01 degrees is over 1 km, more than any radius used here.
_NEIGHBORING_PLACES = f"""(
    WITH placed AS MATERIALIZED (FROM locations WHERE {valid_position_sql()})
    SELECT a.location_id, b.location_id AS other_id, 1000 * {haversine_km_sql("a", "b")} AS distance_m
    FROM placed a JOIN placed b ON b.lat BETWEEN a.lat - 0.01 AND a.lat + 0.01)"""

DUPLICATE_PLACES = f"""
SELECT *, (
    SELECT count(*) FROM {PROFILES} a JOIN {PROFILES} b USING (user_id)
    WHERE a.location_id = pairs.location_id AND b.location_id = pairs.other_id) AS shared_visitors
FROM (FROM {_NEIGHBORING_PLACES} WHERE distance_m <= 25 AND location_id < other_id) pairs"""


def _authority_step_sql(iteration: int) -> str:
    return f"""
places_{iteration} AS MATERIALIZED (
    SELECT location_id, sum(weight) / sum(sum(weight)) OVER () AS weight
    FROM visited JOIN users_{iteration - 1} USING (user_id) GROUP BY location_id),
users_{iteration} AS MATERIALIZED (
    SELECT user_id, sum(weight) / sum(sum(weight)) OVER () AS weight
    FROM visited JOIN places_{iteration} USING (location_id) GROUP BY user_id)"""


AUTHORITY_WEIGHTS = f"""
WITH visited AS MATERIALIZED {PROFILES},
users_0 AS (SELECT DISTINCT user_id, 1::DOUBLE AS weight FROM visited),
{",".join(_authority_step_sql(iteration) for iteration in range(1, 11))}
SELECT 'user' AS kind, user_id AS id, weight FROM users_10
UNION ALL SELECT 'location', * FROM places_10"""

_CORE_LINKS = """(
    SELECT location_id AS a, other_id AS b FROM near
    WHERE location_id IN (FROM cores) AND other_id IN (FROM cores))"""

HOTSPOTS = f"""
WITH near AS MATERIALIZED (FROM {_NEIGHBORING_PLACES} WHERE distance_m <= 200),
cores AS MATERIALIZED (SELECT location_id FROM near GROUP BY ALL HAVING count(*) >= 5)
SELECT location_id, count(*) AS nearby,
       CASE WHEN count(*) >= 5 THEN 'core'
            WHEN count(id) > 0 THEN 'border' ELSE 'noise' END AS role,
       min(component) AS hotspot_id
FROM near LEFT JOIN {connected_components_sql(_CORE_LINKS)} ON id = other_id GROUP BY location_id"""

_VENUE_LINKS = f"""(
    SELECT location_id AS a, other_id AS b FROM {_NEIGHBORING_PLACES} WHERE distance_m <= 25)"""

CANONICAL_PLACES = f"""
SELECT location_id, coalesce(component, location_id) AS venue_id
FROM locations LEFT JOIN {connected_components_sql(_VENUE_LINKS)} ON id = location_id"""

PLACE_RULES = f"""
WITH RECURSIVE visited AS MATERIALIZED (SELECT DISTINCT user_id, location_id FROM {VISITS}),
sets(places, users) AS (
    SELECT [location_id], list(user_id) FROM visited GROUP BY location_id HAVING count(*) >= 5
    UNION ALL SELECT list_append(places, location_id), list(user_id)
    FROM (SELECT places, unnest(users) AS user_id FROM sets) JOIN visited USING (user_id)
    WHERE location_id > places[-1] GROUP BY places, location_id HAVING count(*) >= 5),
supports AS MATERIALIZED (SELECT places, len(users) AS visitors FROM sets),
rules AS (
    SELECT [place FOR place IN places IF place <> location_id] AS given_ids, location_id, visitors
    FROM (SELECT *, unnest(places) AS location_id FROM supports))
SELECT given_ids, location_id, rules.visitors, rules.visitors / given.visitors AS confidence,
       confidence * (SELECT count(DISTINCT user_id) FROM visited) / alone.visitors AS lift
FROM rules JOIN supports given ON given.places = given_ids
JOIN supports alone ON alone.places = [location_id] WHERE confidence >= 0.5"""


def _map_level_sql(level: int) -> str:
    """Build the CTE that rolls up check-ins from sparse finer cells and recounts ``visitors``."""
    grid_size = 2**level
    return f"""level_{level} AS MATERIALIZED (
    SELECT *, count(DISTINCT user_id) OVER (PARTITION BY x, y) AS visitors FROM (
        SELECT user_id, lat, lon, {level} AS level,
               least(floor((lon + 180) / 360 * {grid_size}), {grid_size - 1})::BIGINT AS x,
               least(floor((lat + 90) / 180 * {grid_size}), {grid_size - 1})::BIGINT AS y
        FROM level_{level + 1} WHERE visitors < 5))"""


_MAP_LEVELS = range(18, -1, -1)

VISIT_MAP = f"""
WITH level_19 AS (SELECT *, 0 AS visitors FROM checkins WHERE user_id IS NOT NULL AND {valid_position_sql()}),
{", ".join(map(_map_level_sql, _MAP_LEVELS))}
SELECT level, x, y, count(*) AS visits, visitors
FROM ({" UNION ALL ".join(f"FROM level_{level}" for level in _MAP_LEVELS)})
WHERE visitors >= 5 GROUP BY ALL"""

CHECKIN_REPAIRS = f"""
WITH orphans AS MATERIALIZED (
    FROM checkins ANTI JOIN locations USING (location_id) WHERE user_id IS NOT NULL),
asked AS MATERIALIZED (SELECT DISTINCT lat, lon FROM orphans WHERE {valid_position_sql()}),
placed AS MATERIALIZED (FROM locations WHERE {valid_position_sql()}),
closest AS (
    SELECT asked.*, location_id AS nearest_id, 1000 * {haversine_km_sql("asked", "placed")} AS distance_m
    FROM asked, placed
    QUALIFY distance_m <= min(distance_m) OVER (PARTITION BY asked.lat, asked.lon) + 0.001),
nearest AS (SELECT DISTINCT ON (lat, lon) * FROM closest ORDER BY nearest_id)
SELECT user_id, ts, location_id, nearest_id, distance_m,
       CASE WHEN distance_m <= 25 THEN 'repaired' WHEN distance_m > 25 THEN 'too_far'
            ELSE 'unlocated' END AS status
FROM orphans LEFT JOIN nearest USING (lat, lon)"""
