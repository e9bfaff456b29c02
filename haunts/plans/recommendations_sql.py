"""DuckDB reference queries for the expected output of the jobs in ``recommendations``."""

from haunts.plans.common_sql import (
    FRIENDS,
    PEERS,
    PROFILES,
    VISITS,
    haversine_km_sql,
    offers,
    profiles,
    rank,
    ranked,
    scores,
    valid_position_sql,
)
from haunts.plans.graph_sql import DECLARED_FRIENDS, DECLARED_MEMBERS, DECLARED_VISITS
from haunts.plans.places_sql import SIMILAR_PLACES

FRIEND_RECOMMENDATIONS = f"SELECT * FROM {ranked(FRIENDS)}"

CLUSTER_RECOMMENDATIONS = f"SELECT * FROM {ranked(PEERS)}"

TOP_CLUSTER_RECOMMENDATIONS = f"{CLUSTER_RECOMMENDATIONS} WHERE rank <= 10"

_ALL_USER_PAIRS = f"""(
    WITH active AS (SELECT DISTINCT user_id FROM {VISITS})
    SELECT a.user_id, b.user_id AS neighbor_id FROM active a, active b
    WHERE a.user_id <> b.user_id)"""

RECOMMENDATIONS_FROM_EVERYONE = (
    f"SELECT * FROM {ranked(_ALL_USER_PAIRS)} WHERE rank <= 10"
)

ALL_NEIGHBOR_RECOMMENDATIONS = f"SELECT * FROM {ranked(f'({FRIENDS} UNION {PEERS})')}"

_DECLARED_PEERS = f"""(
    SELECT DISTINCT a.user_id, b.user_id AS neighbor_id
    FROM {DECLARED_MEMBERS} a JOIN {DECLARED_MEMBERS} b USING (cluster_id)
    WHERE a.user_id <> b.user_id)"""

DECLARED_RECOMMENDATIONS = f"""
SELECT 'friends' AS flow, * FROM {ranked(DECLARED_FRIENDS, profiles(DECLARED_VISITS))}
UNION ALL SELECT 'clusters', * FROM {ranked(_DECLARED_PEERS, profiles(DECLARED_VISITS))}"""

SERVING_LISTS = f"""
SELECT user_id, username,
       coalesce((list(l.location_id ORDER BY rank) FILTER (l.location_id IS NOT NULL))[:10], [])
           AS location_ids,
       count(r.location_id) AS candidates
FROM users LEFT JOIN {ranked()} r USING (user_id)
LEFT JOIN locations l ON l.location_id = r.location_id GROUP BY user_id, username"""

EXPLAINED_RECOMMENDATIONS = f"""
WITH shares AS (
    SELECT *, count(*) OVER candidate AS supporters, part / sum(part) OVER candidate AS share
    FROM {ranked()} JOIN {offers()} USING (user_id, location_id) WHERE rank <= 10 AND score > 0
    WINDOW candidate AS (PARTITION BY user_id, location_id))
SELECT DISTINCT ON (user_id, location_id) user_id, location_id, score, rank, supporters,
       neighbor_id AS top_friend_id, share AS top_share
FROM shares ORDER BY round(share, 8) DESC, neighbor_id"""

PLACE_AUDIENCES = f"""
SELECT location_id, user_id, score, {rank("location_id", tie="user_id")},
       count(*) OVER (PARTITION BY location_id) AS audience
FROM {scores()} WHERE score > 0 QUALIFY rank <= 100"""

COLD_START_RECOMMENDATIONS = f"""
WITH tastes AS {PROFILES},
newcomers AS (SELECT user_id FROM users EXCEPT SELECT user_id FROM tastes),
guides AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS guide_count
    FROM newcomers JOIN {FRIENDS} USING (user_id)
    WHERE neighbor_id IN (SELECT user_id FROM tastes)),
overall AS (
    SELECT location_id, sum(pref) / max(everyone) AS score
    FROM tastes, (SELECT count(DISTINCT user_id) AS everyone FROM tastes)
    GROUP BY location_id ORDER BY round(score, 8) DESC, location_id LIMIT 10),
means AS (
    SELECT g.user_id, location_id, sum(pref) / max(guide_count) AS score, 'friends' AS source
    FROM guides g JOIN tastes ON tastes.user_id = neighbor_id GROUP BY 1, 2
    UNION ALL SELECT *, 'everyone' FROM newcomers, overall
    WHERE user_id NOT IN (SELECT user_id FROM guides))
SELECT user_id, location_id, score, {rank()}, source FROM means QUALIFY rank <= 10"""

NEARBY_RECOMMENDATIONS = f"""
WITH homes AS MATERIALIZED (
    SELECT DISTINCT ON (user_id) user_id, lat, lon FROM {VISITS}
    WHERE ts IS NOT NULL AND {valid_position_sql()} ORDER BY ts DESC, lat, lon),
placed AS MATERIALIZED (FROM locations WHERE {valid_position_sql()})
SELECT user_id, location_id, score, {rank()}, {haversine_km_sql("homes", "placed")} AS distance_km
FROM {scores()} JOIN homes USING (user_id) JOIN placed USING (location_id)
WHERE distance_km <= 25"""

_AGED_VISITS = f"""(
    SELECT *, epoch(max(ts) OVER (PARTITION BY user_id) - ts) / 86400 AS days
    FROM {VISITS} WHERE ts IS NOT NULL)"""

TIME_DECAYED_RECOMMENDATIONS = f"""
SELECT * FROM {ranked(FRIENDS, profiles(_AGED_VISITS, "pow(0.5, days / 90)"))} WHERE rank <= 10"""

SIMILAR_PLACE_RECOMMENDATIONS = f"""
SELECT *, {rank()} FROM (
    SELECT user_id, other_id AS location_id, sum(pref * similarity) AS score
    FROM {PROFILES} JOIN ({SIMILAR_PLACES}) USING (location_id) GROUP BY 1, 2)
ANTI JOIN {PROFILES} USING (user_id, location_id) QUALIFY rank <= 10"""
