"""DuckDB SQL equivalents of the queries in `gaugefold.queries.streams`."""

from gaugefold.queries.charts_sql import hourly_points_sql
from gaugefold.queries.common_sql import (
    ARRAY_MESSAGES,
    MASTER_NAMES,
    MESSAGES,
    truncate_time,
    minute_rollup_sql,
    rollup_sql,
    with_ctes,
)
from gaugefold.queries.ingest_sql import VALIDATED_LINES
from gaugefold.queries.rollups_sql import union_grains

_ON_TIME = f"(FROM {MESSAGES} WHERE ingest_time BETWEEN sensed_time AND sensed_time + INTERVAL 10 MINUTE)"
_WATERMARK = f"(SELECT max(sensed_time) - INTERVAL 10 MINUTE FROM {_ON_TIME})"

FILE_LOADS = f"""
SELECT file_name, count(*) - count(reason) AS loaded_lines, count(reason) AS rejected_lines,
    CAST(coalesce(sum(list_count(readings)) FILTER (reason IS NULL), 0) AS BIGINT) AS reading_count,
    sum(list_sum(readings)) FILTER (reason IS NULL) AS reading_sum
FROM ({VALIDATED_LINES}) GROUP BY 1
"""

DEDUPLICATED_MESSAGES = f"""
SELECT sensor_id, sensor_name, sensed_time, min(ingest_time) AS ingest_time, readings FROM {MESSAGES} GROUP BY ALL
"""

FAMILY_LOAD = f"""
SELECT CASE WHEN sensor_name IS NULL THEN '?' ELSE split_part(sensor_name, '-', 1) END AS family,
    date_trunc('hour', sensed_time) AS hour_start, count(*) AS messages,
    CAST(coalesce(sum(list_count(readings)), 0) AS BIGINT) AS reading_count,
    min(list_min(readings)) AS min_value, max(list_max(readings)) AS max_value
FROM {ARRAY_MESSAGES} LEFT JOIN {MASTER_NAMES} USING (sensor_id) GROUP BY 1, 2
"""

CLOSED_MINUTES = f"SELECT * FROM {minute_rollup_sql(_ON_TIME)} WHERE sensed_time + INTERVAL 1 MINUTE <= {_WATERMARK}"

CLOSED_BUCKETS = union_grains(
    hours=f"FROM {rollup_sql(minute_rollup_sql(_ON_TIME), 'hour')} WHERE sensed_time + INTERVAL 1 HOUR <= {_WATERMARK}",
    days=f"FROM {rollup_sql('hours', 'day')} WHERE sensed_time + INTERVAL 1 DAY <= {_WATERMARK}",
    weeks=f"FROM {rollup_sql('days', 'week')} WHERE sensed_time + INTERVAL 7 DAY <= {_WATERMARK}",
)

CLOSED_HOURLY_POINTS = f"""
SELECT * FROM ({hourly_points_sql(_ON_TIME)}) WHERE hour_start + INTERVAL 1 HOUR <= {_WATERMARK}
"""

# Minute and chart windows are closed up to the last one emitted. Day windows are closed up to the last
# midnight before the watermark that has an on-time message in the preceding week.
_CLOSED_UNTIL = f"""
SELECT any_value(watermark) AS watermark,
    max(minute) FILTER (minute + INTERVAL 1 MINUTE <= watermark) AS last_minute,
    max(hour) FILTER (hour + INTERVAL 1 HOUR <= watermark AND has_readings) AS last_chart,
    coalesce(
        max(least({truncate_time("day", "watermark")}, day + INTERVAL 7 DAY)) FILTER (day + INTERVAL 1 DAY <= watermark),
        '-infinity'
    ) AS midnight
FROM (
    SELECT {truncate_time("minute")} AS minute, {truncate_time("hour")} AS hour, {truncate_time("day")} AS day,
        list_count(readings) > 0 AS has_readings, max(sensed_time) OVER () - INTERVAL 10 MINUTE AS watermark
    FROM {_ON_TIME}
)
"""

_REPAIRED_GRAINS = with_ctes(
    " UNION ALL ".join(
        f"SELECT '{grain}' AS grain, * FROM {grain}s"
        for grain in ("minute", "hour", "day", "week")
    ),
    closed=_CLOSED_UNTIL,
    messages=f"FROM {MESSAGES}, closed",
    counted=f"""
    FROM messages WHERE sensed_time < midnight OR (
        ingest_time BETWEEN sensed_time AND sensed_time + INTERVAL 10 MINUTE
        AND {truncate_time("hour")} + INTERVAL 1 HOUR <= watermark
    )
    """,
    minutes=minute_rollup_sql(
        f"(FROM messages WHERE {truncate_time('minute')} <= last_minute)"
    ),
    hours=rollup_sql(minute_rollup_sql("counted"), "hour"),
    days=f"FROM {rollup_sql('hours', 'day')} WHERE sensed_time < (SELECT midnight FROM closed)",
    weeks=f"FROM {rollup_sql('days', 'week')} WHERE sensed_time + INTERVAL 7 DAY <= (SELECT midnight FROM closed)",
)

REPAIRED_STREAMS = f"""
FROM ({_REPAIRED_GRAINS}) UNION ALL
SELECT 'point', sensor_id, sensor_name, reading_time, reading, reading, reading
FROM ({hourly_points_sql(MESSAGES)}) WHERE hour_start <= (SELECT last_chart FROM ({_CLOSED_UNTIL}))
"""

SILENCES = with_ctes(
    """
    SELECT *, lead(last_heard) OVER (PARTITION BY sensor_id, sensor_name ORDER BY last_heard) AS resumed_at
    FROM arrivals QUALIFY coalesce(resumed_at, max(last_heard) OVER ()) > last_heard + INTERVAL 10 MINUTE
    """,
    arrivals=f"SELECT DISTINCT sensor_id, sensor_name, ingest_time AS last_heard FROM {MESSAGES}",
)

RANGE_ALERTS = with_ctes(
    """
    SELECT * EXCLUDE (outside), CAST(len(outside) AS INTEGER) AS outside_count,
        CAST(outside[1] AS INTEGER) AS first_second
    FROM checked WHERE len(outside) > 0
    """,
    limits="""
    SELECT sensor_id, sensor_name,
        list(min_value ORDER BY min_value NULLS LAST)[(count(min_value) + 99) // 100] AS low_limit,
        list(max_value ORDER BY max_value DESC NULLS LAST)[(count(max_value) + 99) // 100] AS high_limit
    FROM hour_history GROUP BY 1, 2 HAVING count(min_value) > 0 AND count(max_value) > 0
    """,
    checked=f"""
    SELECT * EXCLUDE (readings),
        [k FOR k IN range(60) IF readings[k + 1] < low_limit OR readings[k + 1] > high_limit] AS outside
    FROM {MESSAGES} JOIN limits USING (sensor_id, sensor_name)
    """,
)
