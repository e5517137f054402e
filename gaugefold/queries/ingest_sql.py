"""DuckDB reference SQL for the queries in `gaugefold.queries.ingest`."""

from gaugefold.queries.common_sql import (
    ARRAY_MESSAGES,
    MASTER_NAMES,
    MESSAGES,
    truncate_time,
    minute_rollup_sql,
    explode_readings_sql,
    rollup_sql,
    utc,
    with_ctes,
)

_NUMBER = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
_CSV_TIME = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{1,6})?[+-]\d\d(:\d\d)?"
_ISO_TIME = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)"


def _parse_timestamp(text: str, pattern: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN {utc(f'TRY_CAST({text} AS TIMESTAMPTZ)')} END"


VALIDATED_LINES = with_ctes(
    f"""
    SELECT * EXCLUDE (fields), CASE
        WHEN len(fields) <> 64 THEN 'field_count'
        WHEN list_contains(fields[1:4], '') THEN 'missing_key'
        WHEN sensor_id IS NULL THEN 'bad_id'
        WHEN length(sensor_name) > 16 THEN 'long_name'
        WHEN sensed_time IS NULL OR ingest_time IS NULL THEN 'bad_time'
        WHEN len([f FOR f IN fields[5:] IF f <> '' AND NOT regexp_full_match(f, '{_NUMBER}')]) > 0 THEN 'bad_number'
        WHEN list_count(readings) < len([f FOR f IN fields[5:] IF f <> '']) THEN 'overflow'
    END AS reason FROM typed
    """,
    split="""
    SELECT file_name, line_no, raw_line, list_transform(
        regexp_extract_all(',' || raw_line, ',((?:"(?:[^"]|"")*"?)?[^,]*)', 1),
        lambda f: CASE WHEN regexp_full_match(f, '"([^"]|"")*"') THEN replace(f[2:-2], '""', '"') ELSE f END
    ) AS fields FROM (SELECT DISTINCT file_name, line_no, raw_line FROM landing_lines)
    """,
    typed=f"""
    SELECT *, CASE WHEN regexp_full_match(fields[1], '[+-]?[0-9]+') THEN TRY_CAST(fields[1] AS BIGINT) END AS sensor_id,
        fields[2] AS sensor_name,
        {_parse_timestamp("fields[3]", _CSV_TIME)} AS sensed_time,
        {_parse_timestamp("fields[4]", _CSV_TIME)} AS ingest_time,
        [TRY_CAST(f AS DECIMAL(10,4)) FOR f IN fields[5:]] AS readings
    FROM split
    """,
)

LOADED_LINES = (
    f"SELECT * EXCLUDE (raw_line, reason) FROM ({VALIDATED_LINES}) WHERE reason IS NULL"
)

QUARANTINED_LINES = f"SELECT file_name, line_no, reason, raw_line FROM ({VALIDATED_LINES}) WHERE reason IS NOT NULL"

HOURS_FROM_FILES = (
    f"SELECT * FROM {rollup_sql(minute_rollup_sql(f'({LOADED_LINES})'), 'hour')}"
)

LATEST_CHANGES = with_ctes(
    """
    SELECT sensor_id, sensor_name, sensed_time, change_id, write_region, written_at, readings FROM typed
    WHERE json_type(body, '$.sensor_name') = 'VARCHAR' AND length(sensor_name) BETWEEN 1 AND 16
        AND sensed_time IS NOT NULL AND len(kinds) = 60
        AND list_has_all(['NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'], kinds)
        AND list_count(readings) = len([kind FOR kind IN kinds IF kind <> 'NULL'])
    QUALIFY row_number() OVER (
        PARTITION BY sensor_id, sensor_name, sensed_time ORDER BY written_at DESC, change_id DESC
    ) = 1
    """,
    documents=f"""
    SELECT * REPLACE ({utc("written_at")} AS written_at, CASE WHEN json_valid(body) THEN body END AS body)
    FROM change_feed
    """,
    typed=f"""
    SELECT *, json_extract_string(body, '$.sensor_name') AS sensor_name,
        {_parse_timestamp("json_extract_string(body, '$.sensed_time')", _ISO_TIME)} AS sensed_time,
        json_type(body, '$.readings[*]') AS kinds,
        [TRY_CAST(text AS DECIMAL(10,4)) FOR text IN json_extract_string(body, '$.readings[*]')] AS readings
    FROM documents
    """,
)

MERGED_MESSAGES = with_ctes(
    f"""
    SELECT * FROM {MESSAGES} ANTI JOIN newest USING (sensor_id, sensor_name, sensed_time)
    UNION ALL SELECT sensor_id, sensor_name, sensed_time, written_at, readings FROM newest
    """,
    newest=LATEST_CHANGES,
)

HOURS_AFTER_CHANGES = (
    f"SELECT * FROM {rollup_sql(minute_rollup_sql(f'({MERGED_MESSAGES})'), 'hour')}"
)

DAILY_CONTROL_TOTALS = f"""
SELECT CAST(sensed_time AS DATE) AS sensed_date, count(*) // 60 AS messages, count(DISTINCT sensor_id) AS sensor_ids,
    min(sensed_time) AS first_sensed, max(sensed_time) AS last_sensed,
    count(reading) AS reading_count, sum(reading) AS reading_sum
FROM {explode_readings_sql()} GROUP BY 1
"""

EXPORTED_LINES = f"""
SELECT CAST(sensed_time AS DATE) AS sensed_date, concat_ws(',',
    sensor_id,
    CASE WHEN regexp_matches(sensor_name, '^$|[,"\\r\\n]') THEN '"' || replace(sensor_name, '"', '""') || '"'
        ELSE sensor_name END,
    strftime(sensed_time, '%Y-%m-%d %H:%M:%S.%f+00'),
    strftime(ingest_time, '%Y-%m-%d %H:%M:%S.%f+00'),
    array_to_string([coalesce(CAST(reading AS VARCHAR), '') FOR reading IN readings], ',')
) AS csv_line FROM {MESSAGES}
"""

MASTER_CHANGES = with_ctes(
    """
    SELECT sensor_id, coalesce(sent_name, old_name) AS sensor_name, old_name, CASE
        WHEN listed.sensor_id IS NULL THEN 'inserted'
        WHEN coalesce(sent_name, old_name) IS DISTINCT FROM old_name THEN 'updated'
        ELSE 'kept'
    END AS action FROM listed FULL JOIN sent USING (sensor_id)
    """,
    listed="SELECT sensor_id, min(sensor_name) AS old_name FROM sensor_master WHERE sensor_id IS NOT NULL GROUP BY 1",
    sent="""
    SELECT sensor_id, first(sensor_name ORDER BY sensed_time DESC, ingest_time DESC, sensor_name) AS sent_name
    FROM sensors GROUP BY 1
    """,
)

MESSAGES_AS_ARRAYS = f"SELECT * EXCLUDE (sensor_name) FROM {MESSAGES}"

ARRAYS_AS_MESSAGES = f"""
SELECT sensor_id, sensor_name, sensed_time, ingest_time, [readings[k] FOR k IN range(1, 61)] AS readings
FROM {ARRAY_MESSAGES} JOIN {MASTER_NAMES} USING (sensor_id)
WHERE length(sensor_name) <= 16 AND coalesce(len(readings), 0) <= 60
"""

SECONDS_AS_ROWS = f"""
SELECT sensor_id, sensor_name, {truncate_time("minute")} + to_seconds(second) AS reading_time, ingest_time, reading
FROM {explode_readings_sql()}
"""

LATEST_VERSIONS = f"""
SELECT *, count(*) OVER (PARTITION BY sensor_id, sensor_name, sensed_time) AS versions FROM {MESSAGES}
QUALIFY row_number() OVER (
    PARTITION BY sensor_id, sensor_name, sensed_time
    ORDER BY ingest_time DESC, [coalesce(reading, -10000000) FOR reading IN readings] DESC
) = 1
"""
