"""DuckDB reference queries for parsing and validating log lines."""


def _parse_field_sql(field_index: int, pattern: str, data_type: str) -> str:
    match_condition = f"regexp_full_match(fields[{field_index}], '{pattern}')"
    return (
        f"if({match_condition}, TRY_CAST(fields[{field_index}] AS {data_type}), NULL)"
    )


_ID_PATTERN = "[+-]?[0-9]+"
_NUMBER_PATTERN = "[+-]?[0-9]+([.][0-9]+)?"
_TIMESTAMP_PATTERN = (
    "[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]Z"
)

PARSED_CHECKIN_LINES = f"""(
    SELECT *, {_parse_field_sql(1, _ID_PATTERN, "BIGINT")} AS user_id, {_parse_field_sql(2, _TIMESTAMP_PATTERN, "TIMESTAMP")} AS ts,
           {_parse_field_sql(3, _NUMBER_PATTERN, "DOUBLE")} AS lat, {_parse_field_sql(4, _NUMBER_PATTERN, "DOUBLE")} AS lon,
           {_parse_field_sql(5, _ID_PATTERN, "BIGINT")} AS other_id
    FROM (SELECT *, string_split(raw_line, chr(9)) AS fields FROM checkin_lines))"""

PARSED_FRIENDSHIP_LINES = f"""(
    SELECT *, {_parse_field_sql(1, _ID_PATTERN, "BIGINT")} AS user_id, {_parse_field_sql(2, _ID_PATTERN, "BIGINT")} AS other_id
    FROM (SELECT *, string_split(raw_line, chr(9)) AS fields FROM friendship_lines))"""

REJECTED_LINES = f"""
SELECT source, line_id, file_name,
       CASE WHEN raw_line = '' THEN 'empty' WHEN len(fields) < needed THEN 'too_few_fields'
            WHEN user_id IS NULL THEN 'bad_user_id' ELSE 'bad_other_id' END AS reason,
       raw_line
FROM (
    SELECT 'checkins' AS source, 5 AS needed, * FROM {PARSED_CHECKIN_LINES}
    UNION ALL BY NAME SELECT 'friendships' AS source, 2 AS needed, * FROM {PARSED_FRIENDSHIP_LINES})
WHERE user_id IS NULL OR other_id IS NULL"""
