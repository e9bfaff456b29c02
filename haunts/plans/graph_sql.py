"""DuckDB reference queries for the expected output of the jobs in ``graph``."""

VERTICES = """
SELECT 'user' AS kind, user_id AS id, NULL::DOUBLE AS lat, NULL::DOUBLE AS lon FROM users
UNION ALL SELECT 'location', location_id, lat, lon FROM locations
UNION ALL SELECT 'cluster', cluster_id, NULL, NULL FROM clusters"""

_STORED_EDGES = """(
    SELECT 'user' AS src_kind, user_id AS src_id, 'user' AS dst_kind, friend_id AS dst_id,
           NULL::TIMESTAMP AS ts FROM friendships
    UNION ALL SELECT 'location', location_id, 'user', user_id, ts FROM checkins
    UNION ALL SELECT 'user', user_id, 'cluster', cluster_id, NULL FROM memberships)"""
_COMPLETE_EDGES = (
    f"(FROM {_STORED_EDGES} WHERE src_id IS NOT NULL AND dst_id IS NOT NULL)"
)
_IS_DECLARED = f"""
    EXISTS (FROM ({VERTICES}) WHERE kind = src_kind AND id = src_id)
    AND EXISTS (FROM ({VERTICES}) WHERE kind = dst_kind AND id = dst_id)"""
DECLARED_EDGES = f"(FROM {_STORED_EDGES} WHERE {_IS_DECLARED})"

DECLARED_VISITS = f"""(
    SELECT dst_id AS user_id, src_id AS location_id FROM {DECLARED_EDGES}
    WHERE src_kind = 'location')"""
DECLARED_MEMBERS = f"""(
    SELECT DISTINCT src_id AS user_id, dst_id AS cluster_id FROM {DECLARED_EDGES}
    WHERE dst_kind = 'cluster')"""
DECLARED_FRIENDS = f"""(
    SELECT DISTINCT unnest([src_id, dst_id]) AS user_id, unnest([dst_id, src_id]) AS neighbor_id
    FROM {DECLARED_EDGES} WHERE src_kind = dst_kind AND src_id <> dst_id)"""

DERIVED_VERTICES = f"""
WITH named AS (
    SELECT src_kind AS kind, src_id AS id FROM {_COMPLETE_EDGES}
    UNION SELECT dst_kind, dst_id FROM {_COMPLETE_EDGES}),
positions AS (
    SELECT DISTINCT ON (location_id) 'location' AS kind, location_id AS id, lat, lon FROM checkins
    WHERE user_id IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL ORDER BY lat, lon)
SELECT * FROM named LEFT JOIN positions USING (kind, id)"""

VISIT_GRAPH_EDGES = f"SELECT * FROM {DECLARED_EDGES} WHERE dst_kind <> 'cluster'"

EDGES_WITH_MEMBERSHIPS = f"""
{VISIT_GRAPH_EDGES}
UNION ALL SELECT * FROM {_COMPLETE_EDGES}
WHERE dst_kind = 'cluster' AND src_id IN (SELECT user_id FROM users)"""

PLACE_VERTICES = f"SELECT * FROM ({VERTICES}) WHERE kind = 'location'"

EDGES_FROM_FIRST_USER = f"""
SELECT * EXCLUDE (ts) FROM {DECLARED_EDGES} WHERE src_kind = 'user' AND src_id = 1"""

VERTICES_WITH_EMPTY_VISITS = f"""
SELECT *, CASE WHEN kind = 'user' THEN []::STRUCT(location_id BIGINT, visits BIGINT)[] END AS visits
FROM ({VERTICES})"""

VERTICES_WITH_VISITS = f"""
WITH results AS (
    SELECT 'user' AS kind, user_id AS id,
           list({{location_id: location_id, visits: n}} ORDER BY location_id) AS result
    FROM (SELECT *, count(*) AS n FROM {DECLARED_VISITS} GROUP BY ALL) GROUP BY user_id)
SELECT kind, id, lat, lon, coalesce(result, visits) AS visits
FROM ({VERTICES_WITH_EMPTY_VISITS}) LEFT JOIN results USING (kind, id) WHERE kind <> 'cluster'"""

VISIT_TRIPLETS = """
SELECT location_id AS src_id, l.lat AS src_lat, l.lon AS src_lon,
       user_id AS dst_id, username AS dst_username, full_name AS dst_full_name, ts
FROM checkins JOIN locations l USING (location_id) JOIN users USING (user_id)"""

OUT_DEGREES = f"""
SELECT kind, id, count(src_id) AS out_degree
FROM ({VERTICES}) LEFT JOIN ({VISIT_GRAPH_EDGES}) ON kind = src_kind AND id = src_id
WHERE kind <> 'cluster' GROUP BY kind, id"""

EDGE_SUMMARIES = f"""
SELECT kind, id, side, other_kind, count(*) AS edges, count(DISTINCT other_id) AS neighbors,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM (
    SELECT src_kind, src_id, 'src', dst_kind, dst_id, ts FROM {_COMPLETE_EDGES}
    UNION ALL SELECT dst_kind, dst_id, 'dst', src_kind, src_id, ts FROM {_COMPLETE_EDGES}
) ends(kind, id, side, other_kind, other_id, ts)
GROUP BY ALL"""

GRAPH_PREVIEW = f"""
SELECT 'vertex' AS element, (row_number() OVER (ORDER BY kind, id))::INTEGER AS position,
       kind AS src_kind, id AS src_id, NULL AS dst_kind, NULL AS dst_id, NULL AS ts
FROM ({VERTICES}) WHERE kind <> 'cluster' QUALIFY position <= 5
UNION ALL
SELECT 'edge', (row_number() OVER (
           ORDER BY src_kind, src_id, dst_kind, dst_id, ts NULLS FIRST))::INTEGER AS position, *
FROM ({VISIT_GRAPH_EDGES}) QUALIFY position <= 5"""

VERTEX_STATES = f"""
WITH visit_lists AS (
    SELECT user_id, string_agg('[' || location_id || ',' || n || ']', ',' ORDER BY location_id) AS v
    FROM (SELECT *, count(*) AS n FROM {DECLARED_VISITS} GROUP BY ALL) GROUP BY user_id),
friend_lists AS (
    SELECT user_id, string_agg(neighbor_id, ',' ORDER BY neighbor_id) AS f
    FROM {DECLARED_FRIENDS} GROUP BY user_id),
member_lists AS (
    SELECT cluster_id, string_agg(user_id, ',' ORDER BY user_id) AS m
    FROM {DECLARED_MEMBERS} GROUP BY cluster_id)
SELECT 'user' AS kind, user_id AS id,
       concat('{{"visits":[', v, '],"friends":[', f, ']}}') AS state_json
FROM users LEFT JOIN visit_lists USING (user_id) LEFT JOIN friend_lists USING (user_id)
UNION ALL
SELECT 'location', location_id, concat(
    '{{"lat_e7":', if(abs(lat) <= 90, round(lat * 1e7)::BIGINT::VARCHAR, 'null'),
    ',"lon_e7":', if(abs(lon) <= 180, round(lon * 1e7)::BIGINT::VARCHAR, 'null'), '}}')
FROM locations
UNION ALL
SELECT 'cluster', cluster_id, concat('{{"members":[', m, ']}}')
FROM clusters LEFT JOIN member_lists USING (cluster_id)"""

INTEGRITY_REPORT = f"""
WITH judged AS (
    SELECT *, src_id IS NULL OR dst_id IS NULL AS incomplete, {_IS_DECLARED} AS kept,
           CASE WHEN src_kind = 'location' THEN 'checkins'
                WHEN dst_kind = 'cluster' THEN 'memberships' ELSE 'friendships' END AS table_name
    FROM {_STORED_EDGES})
SELECT table_name, count(src_kind) AS total_rows,
       count(*) FILTER (incomplete) AS null_id_rows,
       count(*) FILTER (NOT incomplete AND NOT kept) AS undeclared_rows,
       count(*) FILTER (kept) AS kept_rows,
       kept_rows - count(DISTINCT (src_id, dst_id, ts)) FILTER (kept) AS repeated_rows,
       count(*) FILTER (kept AND src_kind = dst_kind AND src_id = dst_id) AS self_links
FROM (VALUES ('checkins'), ('friendships'), ('memberships')) tables(table_name)
LEFT JOIN judged USING (table_name) GROUP BY table_name"""
