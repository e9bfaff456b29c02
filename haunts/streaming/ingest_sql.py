"""DuckDB reference queries for the final output of the streaming jobs in ``ingest``."""

from haunts.plans.common_sql import EVENTS

INGESTED_CHECKINS = f"""
SELECT event_id, user_id, location_id, ts, lat, lon, received_at::DATE AS received_day,
       coalesce(received_at - ts > INTERVAL 1 HOUR, false) AS late
FROM {EVENTS}"""

FEED_PROFILES = f"""
SELECT user_id, location_id, count(*) AS visits,
       count(*) / sum(count(*)) OVER (PARTITION BY user_id) AS pref, max(ts) AS last_ts
FROM {EVENTS} GROUP BY user_id, location_id"""
