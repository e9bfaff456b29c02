"""DuckDB reference queries for the expected output of the jobs in ``maintenance``."""

from haunts.plans.common_sql import (
    EVENTS,
    FRIENDS,
    PROFILES,
    VISITS_AND_EVENTS,
    profiles,
    ranked,
    valid_position_sql,
)

MERGED_PROFILES = f"""
SELECT merged.*,
       CASE WHEN initial.visits IS NULL THEN 'inserted'
            WHEN merged.visits > initial.visits THEN 'updated'
            WHEN merged.pref < initial.pref THEN 'rescaled' ELSE 'unchanged' END AS status
FROM {profiles(VISITS_AND_EVENTS)} merged
LEFT JOIN {PROFILES} initial USING (user_id, location_id)"""

MERGED_FRIENDSHIPS = """
WITH history AS (
    SELECT least(user_id, friend_id) AS low, greatest(user_id, friend_id) AS high, * FROM (
        SELECT *, 'add' AS change_type FROM friendships UNION ALL BY NAME FROM friendship_changes)
    WHERE user_id <> friend_id AND change_type IN ('add', 'remove')),
latest AS (
    SELECT DISTINCT ON (low, high) * FROM history
    ORDER BY changed_at DESC NULLS LAST, change_id DESC)
SELECT low AS user_id, high AS friend_id, changed_at FROM latest WHERE change_type = 'add'"""

UPSERTED_LOCATIONS = f"""
WITH reports AS (
    SELECT DISTINCT ON (location_id) location_id, lat, lon FROM {EVENTS}
    WHERE {valid_position_sql()} ORDER BY lat, lon),
judged AS (
    SELECT location_id, known, reports,
           CASE WHEN known.location_id IS NULL THEN 'inserted'
                WHEN reports.lat IS NULL OR {valid_position_sql("known.lat", "known.lon")} THEN 'kept'
                ELSE 'repaired' END AS status
    FROM (SELECT location_id FROM locations UNION SELECT location_id FROM {EVENTS})
    LEFT JOIN locations known USING (location_id) LEFT JOIN reports USING (location_id))
SELECT location_id, if(status = 'kept', known.lat, reports.lat) AS lat,
       if(status = 'kept', known.lon, reports.lon) AS lon, status
FROM judged"""

LIST_CHANGES = f"""
SELECT user_id, location_id,
       CASE WHEN a.rank IS NULL THEN 'insert' WHEN b.rank IS NULL THEN 'delete' ELSE 'update' END
           AS change_type,
       a.rank AS old_rank, b.rank AS new_rank
FROM (FROM {ranked()} WHERE rank <= 10) a
FULL JOIN (FROM {ranked(FRIENDS, profiles(VISITS_AND_EVENTS))} WHERE rank <= 10) b
    USING (user_id, location_id)
WHERE a.rank IS DISTINCT FROM b.rank"""
