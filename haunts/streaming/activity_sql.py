"""DuckDB reference queries for the final output of the streaming jobs in ``activity``."""

from haunts.plans.common_sql import EVENTS, FRIENDS, rank

_EVENTS_WITHIN_CLOCK_SKEW = f"""(
    FROM {EVENTS}
    WHERE ts BETWEEN received_at - INTERVAL 24 HOUR AND received_at + INTERVAL 24 HOUR)"""

TRENDING_PLACES = f"""
SELECT *, {rank("window_start", "visitors")} FROM (
    SELECT time_bucket(INTERVAL 6 HOUR, ts) - back * INTERVAL 6 HOUR AS window_start, location_id,
           count(DISTINCT user_id) AS visitors, count(*) AS visits
    FROM {_EVENTS_WITHIN_CLOCK_SKEW}, range(4) slides(back) GROUP BY ALL)
QUALIFY rank <= 10"""

OUTINGS = f"""
WITH marked AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts, event_id) AS gap FROM {_EVENTS_WITHIN_CLOCK_SKEW}),
numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 3 HOUR)
                  OVER (PARTITION BY user_id ORDER BY ts, event_id) AS outing
    FROM marked)
SELECT user_id, min(ts) AS start_ts, max(ts) AS end_ts,
       list(location_id ORDER BY ts, event_id) AS location_ids,
       count(DISTINCT location_id) AS places
FROM numbered GROUP BY user_id, outing"""

FRIEND_MEETUPS = f"""
SELECT a.event_id, b.event_id AS friend_event_id, a.user_id, b.user_id AS friend_id,
       a.location_id, a.ts, b.ts AS friend_ts
FROM {_EVENTS_WITHIN_CLOCK_SKEW} a JOIN {FRIENDS} USING (user_id)
JOIN {_EVENTS_WITHIN_CLOCK_SKEW} b ON b.user_id = neighbor_id AND b.location_id = a.location_id
WHERE a.user_id < b.user_id AND b.ts BETWEEN a.ts - INTERVAL 1 HOUR AND a.ts + INTERVAL 1 HOUR"""
