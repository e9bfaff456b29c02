"""DuckDB reference queries for the jobs in ``evaluation``."""

from haunts.plans.common_sql import (
    NEIGHBORS_BY_FLOW,
    FRIENDS,
    MEMBERS,
    PEERS,
    PROFILES,
    VISITS,
    profiles,
    ranked,
    scores,
    similarities_sql,
)

_HISTORY = f"(FROM {VISITS} WHERE ts < '2024-04-01')"
_TARGETS = f"""(
    SELECT user_id, location_id FROM {VISITS} WHERE user_id IN (SELECT user_id FROM {_HISTORY})
    GROUP BY ALL HAVING min(ts) >= '2024-04-01')"""

BACKTEST = " UNION ALL ".join(f"""
SELECT '{flow}' AS flow, count(*) AS users, coalesce(sum(found), 0)::BIGINT AS hits,
       avg(found / targets) AS recall, avg((found > 0)::INTEGER) AS hit_rate
FROM (
    SELECT count(*) AS targets, count(*) FILTER (rank <= 10) AS found
    FROM {_TARGETS} LEFT JOIN {ranked(neighbors, profiles(_HISTORY))} USING (user_id, location_id)
    GROUP BY user_id)""" for flow, neighbors in NEIGHBORS_BY_FLOW.items())

FLOW_AGREEMENT = f"""
SELECT user_id, count(f.rank) AS friend_candidates, count(c.rank) AS cluster_candidates,
       count(f.rank + c.rank) AS shared_candidates,
       count(*) FILTER (f.rank <= 10 AND c.rank <= 10) AS shared_top,
       count(*) FILTER (f.rank = 1 AND c.rank = 1) > 0 AS same_first
FROM {ranked(FRIENDS)} f FULL JOIN {ranked(PEERS)} c USING (user_id, location_id) GROUP BY 1"""

COVERAGE = f"""
WITH visited AS (SELECT user_id, count(*) AS n FROM {PROFILES} GROUP BY ALL),
circles AS (
    SELECT user_id, count(*) AS n, bool_or(neighbor_id IN (SELECT user_id FROM visited)) AS active
    FROM {FRIENDS} GROUP BY user_id),
offered AS (SELECT user_id, count(*) AS n, max(score) AS best FROM {scores()} GROUP BY ALL)
SELECT user_id, coalesce(visited.n, 0) AS places, coalesce(circles.n, 0) AS friends,
       coalesce(offered.n, 0) AS candidates,
       CASE WHEN places = 0 THEN 'no_checkins' WHEN friends = 0 THEN 'no_friends'
            WHEN NOT active THEN 'inactive_friends' WHEN candidates = 0 THEN 'nothing_new'
            WHEN best IS NULL THEN 'no_overlap' ELSE 'served' END AS status
FROM users LEFT JOIN visited USING (user_id) LEFT JOIN circles USING (user_id)
LEFT JOIN offered USING (user_id)"""

PLACE_EXPOSURES = f"""
SELECT *, (listed / nullif(sum(listed) OVER (), 0)) / (visitors / sum(visitors) OVER ()) AS lift
FROM (
    SELECT location_id, visitors, count(*) FILTER (rank <= 10) AS listed,
           count(*) FILTER (rank = 1) AS listed_first
    FROM (SELECT location_id, count(*) AS visitors FROM {PROFILES} GROUP BY ALL)
    LEFT JOIN {ranked()} USING (location_id) GROUP BY ALL)"""

FRIEND_INFLUENCES = f"""
SELECT neighbor_id AS user_id, count(*) AS influenced, sum(weight) AS influence,
       count(*) FILTER (sources = 1) AS sole_source
FROM (
    SELECT neighbor_id, similarity / sum(similarity) OVER circle AS weight,
           count(*) OVER circle AS sources
    FROM {similarities_sql()} WHERE contributes AND similarity > 0
    WINDOW circle AS (PARTITION BY user_id))
GROUP BY neighbor_id"""

CLUSTER_COHESIONS = f"""
WITH sizes AS (
    SELECT cluster_id, count(*) AS n,
           count(*) FILTER (user_id IN (SELECT user_id FROM {VISITS})) AS active
    FROM {MEMBERS} GROUP BY cluster_id),
pairs AS (
    SELECT cluster_id, count(linked) AS links, avg(similarity) AS mean_similarity
    FROM (
        SELECT cluster_id, a.user_id, b.user_id AS neighbor_id
        FROM {MEMBERS} a JOIN {MEMBERS} b USING (cluster_id) WHERE a.user_id < b.user_id)
    LEFT JOIN (SELECT *, true AS linked FROM {FRIENDS}) USING (user_id, neighbor_id)
    LEFT JOIN {similarities_sql(PEERS)} USING (user_id, neighbor_id) GROUP BY cluster_id),
favourites AS (
    SELECT DISTINCT ON (cluster_id) cluster_id, location_id AS top_location_id
    FROM {MEMBERS} JOIN {PROFILES} USING (user_id)
    GROUP BY cluster_id, location_id ORDER BY count(*) DESC, location_id)
SELECT cluster_id, coalesce(n, 0) AS members, coalesce(active, 0) AS active_members,
       coalesce(links, 0) AS friend_pairs, mean_similarity, top_location_id
FROM clusters LEFT JOIN sizes USING (cluster_id) LEFT JOIN pairs USING (cluster_id)
LEFT JOIN favourites USING (cluster_id)"""

FRIEND_LED_VISITS = f"""
WITH firsts AS (
    SELECT user_id, location_id, min(ts) AS first_ts FROM {VISITS}
    WHERE ts IS NOT NULL GROUP BY ALL),
earlier AS (
    SELECT f.user_id, f.location_id, neighbor_id, v.ts
    FROM firsts f JOIN {FRIENDS} USING (user_id)
    JOIN {VISITS} v
        ON v.user_id = neighbor_id AND v.location_id = f.location_id AND v.ts < first_ts)
SELECT user_id, location_id, first_ts, count(DISTINCT neighbor_id) AS earlier_friends,
       first(neighbor_id ORDER BY ts DESC, neighbor_id) AS friend_id, max(ts) AS friend_ts
FROM firsts LEFT JOIN earlier USING (user_id, location_id) GROUP BY ALL"""
