"""DuckDB reference queries for the final output of the streaming jobs in ``recommendations``."""

from haunts.plans.common_sql import (
    EVENTS,
    FRIENDS,
    VISITS,
    VISITS_AND_EVENTS,
    profiles,
    ranked,
)
from haunts.plans.maintenance_sql import MERGED_FRIENDSHIPS

_FINAL_FRIENDS = f"""(
    SELECT unnest([user_id, friend_id]) AS user_id, unnest([friend_id, user_id]) AS neighbor_id
    FROM ({MERGED_FRIENDSHIPS}))"""

LIVE_RECOMMENDATIONS = f"""
SELECT * FROM {ranked(_FINAL_FRIENDS, profiles(VISITS_AND_EVENTS))} WHERE rank <= 10"""

NEW_PLACE_ALERTS = f"""
WITH known AS (
    SELECT user_id, location_id FROM {VISITS}
    UNION
    SELECT n.user_id, location_id FROM {FRIENDS} n JOIN {VISITS} v ON v.user_id = neighbor_id),
sightings AS (
    SELECT n.user_id, location_id, event_id, neighbor_id AS friend_id, received_at
    FROM {FRIENDS} n JOIN {EVENTS} e ON e.user_id = neighbor_id
    WHERE n.user_id IN (SELECT user_id FROM {VISITS}))
SELECT DISTINCT ON (user_id, location_id) *
FROM sightings ANTI JOIN known USING (user_id, location_id)
ORDER BY received_at, event_id"""

HITS_BY_RANK = f"""
SELECT rank, count(*) AS offered, count(went) AS taken, count(went) / count(*) AS rate
FROM {ranked()}
LEFT JOIN (SELECT DISTINCT user_id, location_id, true AS went FROM {EVENTS})
    USING (user_id, location_id)
WHERE rank <= 10 GROUP BY rank"""
