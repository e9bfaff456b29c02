"""Shared parts of the DuckDB statements that specify the jobs.

The ``*_sql`` modules restate each job's result in the plainest SQL, without regard to scale. The
tests compare the jobs with them.
"""

from __future__ import annotations

VISITS = (
    "(SELECT * FROM checkins WHERE user_id IS NOT NULL AND location_id IS NOT NULL)"
)
EVENTS = "(SELECT DISTINCT * FROM checkin_feed WHERE user_id IS NOT NULL AND location_id IS NOT NULL)"
VISITS_AND_EVENTS = f"""(
    SELECT user_id, location_id FROM {VISITS}
    UNION ALL SELECT user_id, location_id FROM {EVENTS})"""

MEMBERS = """(
    SELECT DISTINCT user_id, cluster_id FROM memberships
    WHERE user_id IS NOT NULL AND cluster_id IS NOT NULL)"""
FRIENDS = """(
    SELECT user_id, friend_id AS neighbor_id FROM friendships WHERE user_id <> friend_id
    UNION SELECT friend_id, user_id FROM friendships WHERE user_id <> friend_id)"""
PEERS = f"""(
    SELECT DISTINCT a.user_id, b.user_id AS neighbor_id
    FROM {MEMBERS} a JOIN {MEMBERS} b USING (cluster_id) WHERE a.user_id <> b.user_id)"""
NEIGHBORS_BY_FLOW = {"friends": FRIENDS, "clusters": PEERS}


def profiles(visits: str = VISITS, weight: str = "1") -> str:
    return f"""(
    SELECT user_id, location_id, count(*) AS visits,
           sum({weight}) / sum(sum({weight})) OVER (PARTITION BY user_id) AS pref
    FROM {visits} GROUP BY user_id, location_id)"""


PROFILES = profiles()


def similarities_sql(neighbors: str = FRIENDS, tastes: str = PROFILES) -> str:
    return f"""(
    WITH taste AS {tastes},
    norms AS (SELECT user_id, sqrt(sum(pref * pref)) AS norm FROM taste GROUP BY user_id)
    SELECT n.user_id, n.neighbor_id,
           sum(theirs.pref * coalesce(own.pref, 0)) / (a.norm * b.norm) AS similarity,
           bool_or(own.pref IS NULL) AS contributes
    FROM {neighbors} n
    JOIN norms a ON a.user_id = n.user_id
    JOIN norms b ON b.user_id = n.neighbor_id
    JOIN taste theirs ON theirs.user_id = n.neighbor_id
    LEFT JOIN taste own ON own.user_id = n.user_id AND own.location_id = theirs.location_id
    GROUP BY n.user_id, n.neighbor_id, a.norm, b.norm)"""


def offers(neighbors: str = FRIENDS, tastes: str = PROFILES) -> str:
    return f"""(
    WITH given AS {tastes},
    contributors AS (
        SELECT *, sum(similarity) OVER (PARTITION BY user_id) AS mass
        FROM {similarities_sql(neighbors, "(FROM given)")} WHERE contributes)
    SELECT c.user_id, c.neighbor_id, p.location_id, similarity * pref AS part, mass
    FROM contributors c JOIN given p ON p.user_id = c.neighbor_id
    WHERE NOT EXISTS (
        FROM given own WHERE own.user_id = c.user_id AND own.location_id = p.location_id))"""


def scores(neighbors: str = FRIENDS, tastes: str = PROFILES) -> str:
    return f"""(
    SELECT user_id, location_id, sum(part) / nullif(max(mass), 0) AS score
    FROM {offers(neighbors, tastes)} GROUP BY user_id, location_id)"""


def rank(group: str = "user_id", score: str = "score", tie: str = "location_id") -> str:
    order = f"round({score}, 8) DESC NULLS LAST, {tie}"
    return (
        f"(row_number() OVER (PARTITION BY {group} ORDER BY {order}))::INTEGER AS rank"
    )


def ranked(neighbors: str = FRIENDS, tastes: str = PROFILES) -> str:
    return f"(SELECT *, {rank()} FROM {scores(neighbors, tastes)})"


def valid_position_sql(lat: str = "lat", lon: str = "lon") -> str:
    in_range = f"abs({lat}) <= 90 AND abs({lon}) <= 180"
    return f"coalesce({in_range} AND NOT ({lat} = 0 AND {lon} = 0), false)"


def haversine_km_sql(a: str, b: str) -> str:
    return f"""2 * 6371 * asin(least(1, sqrt(
        pow(sin(radians({b}.lat - {a}.lat) / 2), 2) + cos(radians({a}.lat)) * cos(radians({b}.lat))
        * pow(sin(radians({b}.lon - {a}.lon) / 2), 2))))"""


def connected_components_sql(edges: str) -> str:
    """The smallest id reachable from each ``a`` over the symmetric ``edges(a, b)``."""
    return f"""(
    WITH RECURSIVE links AS MATERIALIZED {edges},
    reached(id, origin) AS (
        SELECT a, a FROM links GROUP BY a HAVING a <= min(b)
        UNION SELECT b, origin FROM reached JOIN links ON a = id WHERE origin < b)
    SELECT id, min(origin) AS component FROM reached GROUP BY id)"""
