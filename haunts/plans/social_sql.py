"""DuckDB reference queries for the expected output of the jobs in ``social``."""

from haunts.plans.common_sql import (
    FRIENDS,
    connected_components_sql,
    rank,
    similarities_sql,
)

_DEGREES = f"(SELECT user_id, count(*) AS friends FROM {FRIENDS} GROUP BY user_id)"

FRIEND_SUGGESTIONS = f"""
WITH links AS {FRIENDS},
suggested AS MATERIALIZED (
    SELECT *, {rank(score="mutual_friends", tie="neighbor_id")} FROM (
        SELECT a.user_id, b.neighbor_id, count(*) AS mutual_friends
        FROM links a JOIN links b ON a.neighbor_id = b.user_id AND a.user_id <> b.neighbor_id
        GROUP BY 1, 2)
    ANTI JOIN links USING (user_id, neighbor_id) QUALIFY rank <= 5)
SELECT user_id, neighbor_id AS other_id, mutual_friends, similarity, rank
FROM suggested LEFT JOIN {similarities_sql("suggested")} USING (user_id, neighbor_id)"""

FRIEND_COMPONENTS = f"""
SELECT *, count(*) OVER (PARTITION BY component_id) AS members FROM (
    SELECT coalesce(id, user_id) AS user_id, coalesce(component, user_id) AS component_id
    FROM {connected_components_sql(f"(FROM {FRIENDS} friends(a, b))")} FULL JOIN users ON id = user_id)"""

FRIEND_COMMUNITIES = f"""
WITH RECURSIVE voters AS MATERIALIZED ({FRIENDS} UNION SELECT user_id, user_id FROM {FRIENDS}),
labels(step, user_id, label) AS (
    SELECT DISTINCT 0, user_id, user_id FROM voters
    UNION ALL
    SELECT step + 1, user_id, max([votes, label])[2] FROM (
        SELECT step, voters.user_id, label, count(*) AS votes
        FROM labels JOIN voters ON neighbor_id = labels.user_id WHERE step < 10 GROUP BY ALL)
    GROUP BY step, user_id)
SELECT user_id, label AS cluster_id, count(*) OVER (PARTITION BY label) AS members
FROM labels WHERE step = 10"""

FRIEND_PAGERANKS = f"""
WITH RECURSIVE links AS MATERIALIZED {FRIENDS},
ranks(step, user_id, friends, scaled) AS (
    SELECT 0, *, 1::DOUBLE FROM {_DEGREES}
    UNION ALL
    SELECT step + 1, neighbor_id, count(*), 0.15 + 0.85 * sum(scaled / friends)
    FROM ranks JOIN links USING (user_id) WHERE step < 160 GROUP BY step, neighbor_id)
SELECT user_id, friends, scaled / count(*) OVER () AS pagerank FROM ranks WHERE step = 160"""

FRIEND_HOPS = f"""
WITH RECURSIVE links AS MATERIALIZED {FRIENDS},
routes(user_id, hops, via_id) USING KEY (user_id) AS (
    (SELECT user_id, 0, NULL::BIGINT FROM {_DEGREES} ORDER BY friends DESC, user_id LIMIT 1)
    UNION ALL
    SELECT neighbor_id, min(hops) + 1, min(user_id) FROM routes JOIN links USING (user_id)
    WHERE neighbor_id NOT IN (SELECT user_id FROM recurring.routes) GROUP BY neighbor_id)
SELECT user_id, hops, via_id FROM {_DEGREES} LEFT JOIN routes USING (user_id)"""

FRIEND_TRIANGLES = f"""
WITH links AS {FRIENDS},
closed AS (
    SELECT a.user_id, true AS found FROM links a
    JOIN links b ON a.user_id = b.user_id AND a.neighbor_id < b.neighbor_id
    JOIN links c ON c.user_id = a.neighbor_id AND c.neighbor_id = b.neighbor_id)
SELECT user_id, friends, count(found) AS triangles,
       count(found) / nullif(friends * (friends - 1) / 2, 0) AS clustering
FROM {_DEGREES} LEFT JOIN closed USING (user_id) GROUP BY user_id, friends"""
