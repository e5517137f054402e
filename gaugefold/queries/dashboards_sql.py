"""DuckDB reference SQL for the queries in `gaugefold.queries.dashboards`."""

from gaugefold.queries.common_sql import (
    HOURLY_AVERAGES,
    MESSAGES,
    READING_AGGREGATES,
    ROLLUP_AGGREGATES,
    truncate_time,
    history_sql,
    points_sql,
    explode_readings_sql,
    rounded_quotient,
    to_ticks,
    utc,
    with_ctes,
)

REQUESTS = f"""(
    SELECT * REPLACE ({utc("range_start")} AS range_start, {utc("range_end")} AS range_end),
        sensor_name IS NOT NULL AND coalesce(bounds IN ('[)', '(]', '[]', '()'), false)
            AND coalesce(range_start <= range_end, true) AS is_valid
    FROM dashboard_requests
)"""

IN_RANGE = """
    (range_start IS NULL OR sensed_time > range_start OR (sensed_time = range_start AND bounds[1] = '['))
    AND (range_end IS NULL OR sensed_time < range_end OR (sensed_time = range_end AND bounds[2] = ']'))
"""

RESOLVED_NAMES = f"""
SELECT sensor_name, sensor_id, count(*) AS messages, min(sensed_time) AS first_sensed, max(sensed_time) AS last_sensed
FROM {MESSAGES} WHERE sensor_name IN (SELECT sensor_name FROM dashboard_requests) GROUP BY 1, 2
"""

RANGE_SUMMARIES = with_ctes(
    f"""
    SELECT request_id, is_valid, count(second) // 60 AS messages, {READING_AGGREGATES}
    FROM {REQUESTS} LEFT JOIN {explode_readings_sql("matches")} USING (request_id) GROUP BY 1, 2
    """,
    matches=f"""
    SELECT request_id, readings FROM {REQUESTS} JOIN {MESSAGES} USING (sensor_name) WHERE is_valid AND {IN_RANGE}
    """,
)

GRAIN_SERIES = with_ctes(
    f"""
    SELECT request_id, sensor_id, CAST(date_trunc(grain, sensed_time) AS TIMESTAMP) AS bucket_start, grain, {ROLLUP_AGGREGATES}
    FROM charts JOIN {history_sql("minute")} USING (sensor_name) WHERE {IN_RANGE} GROUP BY 1, 2, 3, 4
    """,
    charts=f"""
    SELECT *, CASE
        WHEN range_end - range_start <= to_minutes(chart_points) THEN 'minute'
        WHEN range_end - range_start <= to_hours(chart_points) THEN 'hour'
        ELSE 'day'
    END AS grain
    FROM {REQUESTS} WHERE is_valid AND range_start IS NOT NULL AND range_end IS NOT NULL AND chart_points >= 1
    """,
)

LATEST_READINGS = f"""
SELECT *, date_diff('second', reading_time, TIMESTAMP '2025-01-06 02:00:00') AS age_seconds
FROM {points_sql(f"(FROM {MESSAGES} WHERE ingest_time < '2025-01-06 02:00:00')")}
QUALIFY reading_time = max(reading_time) OVER (PARTITION BY sensor_id, sensor_name)
"""

TOP_DAILY_RANGES = with_ctes(
    """
    SELECT family, week_start, CAST(row_number() OVER (
        PARTITION BY family, week_start ORDER BY swing DESC, sensed_date, sensor_id, sensor_name
    ) AS INTEGER) AS place, sensor_id, sensor_name, sensed_date, swing
    FROM days WHERE swing IS NOT NULL QUALIFY place <= 10
    """,
    days=f"""
    SELECT split_part(sensor_name, '-', 1) AS family, CAST({truncate_time("week")} AS DATE) AS week_start,
        sensor_id, sensor_name, CAST(sensed_time AS DATE) AS sensed_date, max(max_value) - min(min_value) AS swing
    FROM {history_sql("hour")} GROUP BY ALL
    """,
)

TRAILING_WINDOWS = f"""
SELECT DISTINCT sensor_id, sensor_name, {truncate_time("minute")} AS sensed_time,
    {rounded_quotient(f"sum({to_ticks('avg_value')}) OVER recent", "count(avg_value) OVER recent")} AS avg_value,
    min(min_value) OVER recent AS min_value, max(max_value) OVER recent AS max_value,
    count(*) OVER recent AS window_rows
FROM {history_sql("minute")}
WINDOW recent AS (
    PARTITION BY sensor_id, sensor_name ORDER BY {truncate_time("minute")}
    RANGE BETWEEN INTERVAL 14 MINUTE PRECEDING AND CURRENT ROW
)
"""

INTERPOLATED_HOURS = with_ctes(
    f"""
    SELECT *, false AS filled FROM {HOURLY_AVERAGES}
    UNION ALL
    SELECT sensor_id, sensor_name, sensed_time + to_hours(step),
        {rounded_quotient("(before * distance + (after - before) * step)", "distance")}, true
    FROM (SELECT *, unnest(range(1, distance)) AS step FROM neighbours WHERE distance <= 7)
    """,
    neighbours=f"""
    SELECT *, {to_ticks("avg_value")} AS before, {to_ticks("lead(avg_value) OVER in_order")} AS after,
        date_diff('hour', sensed_time, lead(sensed_time) OVER in_order) AS distance
    FROM {HOURLY_AVERAGES} WINDOW in_order AS (PARTITION BY sensor_id, sensor_name ORDER BY sensed_time)
    """,
)

WEEKLY_PROFILES = f"""
SELECT sensor_id, sensor_name, CAST(dayofweek(sensed_time) AS INTEGER) AS day_of_week,
    CAST(hour(sensed_time) AS INTEGER) AS hour_of_day, count(DISTINCT CAST(sensed_time AS DATE)) AS days_seen, {ROLLUP_AGGREGATES}
FROM {history_sql("hour")} GROUP BY 1, 2, 3, 4
"""

OUTLIER_HOURS = with_ctes(
    """
    SELECT sensor_id, sensor_name, sensed_time, avg_value, usual_value, usual_deviation
    FROM distances JOIN deviations USING (sensor_id, sensor_name, slot)
    WHERE n >= 14 AND usual_deviation > 0 AND distance > 6 * usual_deviation
    """,
    slots=f"SELECT *, hour(sensed_time) AS slot FROM {HOURLY_AVERAGES}",
    medians="""
    SELECT sensor_id, sensor_name, slot, list_sort(list(avg_value))[(count(*) + 1) // 2] AS usual_value
    FROM slots GROUP BY 1, 2, 3
    """,
    distances="""
    SELECT *, abs(avg_value - usual_value) AS distance FROM slots JOIN medians USING (sensor_id, sensor_name, slot)
    """,
    deviations="""
    SELECT sensor_id, sensor_name, slot, count(*) AS n, list_sort(list(distance))[(n + 1) // 2] AS usual_deviation
    FROM distances GROUP BY 1, 2, 3
    """,
)

DAILY_PERCENTILES = f"""
SELECT * EXCLUDE (ranked), ranked[(5 * reading_count + 99) // 100] AS p05,
    ranked[(50 * reading_count + 99) // 100] AS p50, ranked[(95 * reading_count + 99) // 100] AS p95
FROM (
    SELECT sensor_id, sensor_name, CAST(sensed_time AS DATE) AS sensed_date, count(*) AS reading_count,
        list_sort(list(reading)) AS ranked
    FROM {explode_readings_sql()} WHERE reading IS NOT NULL GROUP BY 1, 2, 3
)
"""
