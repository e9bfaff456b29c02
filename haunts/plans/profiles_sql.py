"""DuckDB reference queries for the expected output of the jobs in ``profiles``."""

from haunts.plans.common_sql import (
    NEIGHBORS_BY_FLOW,
    FRIENDS,
    MEMBERS,
    PEERS,
    PROFILES,
    offers,
    similarities_sql,
)

PREFERENCE_PROFILES = f"SELECT * FROM {PROFILES}"

FRIEND_NEIGHBORS = f"SELECT * FROM {FRIENDS}"

FRIEND_PROFILES = f"""
SELECT direction, n.user_id, neighbor_id, location_id, pref
FROM (
    SELECT 'forward' AS direction, friend_id AS user_id, user_id AS neighbor_id FROM friendships
    UNION SELECT 'reverse', user_id, friend_id FROM friendships) n
JOIN {PROFILES} p ON p.user_id = neighbor_id WHERE n.user_id IS NOT NULL"""

MEMBER_PROFILES = f"""
SELECT cluster_id, user_id, location_id, pref FROM {MEMBERS} JOIN {PROFILES} USING (user_id)"""

PEER_PROFILES = f"""
SELECT n.*, location_id, pref FROM {PEERS} n JOIN {PROFILES} p ON p.user_id = neighbor_id"""

PACKED_PROFILES = f"""
WITH packed AS (
    SELECT user_id,
           list({{location_id: location_id, pref: pref}} ORDER BY location_id) AS preferences
    FROM {PROFILES} GROUP BY user_id),
circles AS (
    SELECT n.user_id,
           list({{neighbor_id: neighbor_id, preferences: preferences}} ORDER BY neighbor_id)
               AS around
    FROM {FRIENDS} n JOIN packed ON packed.user_id = neighbor_id GROUP BY n.user_id)
SELECT user_id, preferences, coalesce(around, []) AS neighbor_preferences
FROM packed LEFT JOIN circles USING (user_id)"""

CANDIDATE_LOCATIONS = f"""
SELECT user_id, location_id, count(*) AS friends FROM {offers()} GROUP BY ALL"""

NEIGHBOR_SIMILARITIES = " UNION ALL ".join(
    f"SELECT '{flow}' AS flow, * FROM {similarities_sql(neighbors)}"
    for flow, neighbors in NEIGHBORS_BY_FLOW.items()
)

SIMILARITY_MASSES = f"""
SELECT user_id, norm, count(similarity) AS contributors, coalesce(sum(similarity), 0) AS mass
FROM (SELECT user_id, sqrt(sum(pref * pref)) AS norm FROM {PROFILES} GROUP BY user_id)
LEFT JOIN (FROM {similarities_sql()} WHERE contributes) USING (user_id) GROUP BY user_id, norm"""
