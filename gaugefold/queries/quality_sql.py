"""DuckDB reference SQL for the queries in `gaugefold.queries.quality`."""

from gaugefold.queries.common_sql import (
    MESSAGES,
    truncate_time,
    history_sql,
    points_sql,
    explode_readings_sql,
    with_ctes,
)

RAW_QUALITY = f"""
SELECT CAST(sensed_time AS DATE) AS sensed_date, count(*) AS messages,
    CAST(sum(60 - list_count(readings)) AS BIGINT) AS null_readings,
    count(*) FILTER (list_count(readings) = 0) AS empty_messages,
    count(*) FILTER (sensed_time <> {truncate_time("minute")}) AS off_minute,
    count(*) FILTER (ingest_time < sensed_time) AS early_arrivals,
    count(*) FILTER (length(sensor_name) NOT BETWEEN 1 AND 16 OR sensor_name <> trim(sensor_name, ' ')) AS bad_names,
    count(*) - count(DISTINCT (sensor_id, sensor_name, sensed_time, ingest_time, readings)) AS exact_copies
FROM {MESSAGES} GROUP BY 1
"""

ROLLUP_VIOLATIONS = with_ctes(
    """
    SELECT grain, sensor_id, sensor_name, bucket, rule, count(*) AS bad_rows
    FROM (SELECT *, unnest(rules) AS rule FROM checked) WHERE rule IS NOT NULL GROUP BY ALL
    """,
    stored=" UNION ALL ".join(
        f"SELECT '{grain}' AS grain, {truncate_time(grain)} AS bucket, * FROM {history_sql(grain)}"
        for grain in ("minute", "hour", "day")
    ),
    checked="""
    SELECT *, [
        CASE WHEN sensed_time <> bucket THEN 'unaligned' END,
        CASE WHEN count(*) OVER (PARTITION BY grain, sensor_id, sensor_name, bucket) > 1 THEN 'repeated' END,
        CASE WHEN min_value > avg_value OR avg_value > max_value OR min_value > max_value THEN 'disordered' END,
        CASE WHEN list_count([avg_value, min_value, max_value]) IN (1, 2) THEN 'half_null' END
    ] AS rules FROM stored
    """,
)

KEY_CONFLICTS = """
SELECT * FROM (
    SELECT *,
        (SELECT count(DISTINCT sensor_name) FROM sensor_master WHERE sensor_id = entry.sensor_id) AS names_for_id,
        (SELECT count(DISTINCT sensor_id) FROM sensor_master WHERE sensor_name = entry.sensor_name) AS ids_for_name
    FROM (SELECT sensor_id, sensor_name, count(*) AS copies FROM sensor_master GROUP BY ALL) AS entry
) WHERE sensor_id IS NULL OR sensor_name IS NULL OR greatest(copies, names_for_id, ids_for_name) > 1
"""

RECONCILED_SENSORS = with_ctes(
    """
    SELECT sensor_id, sensor_name, CASE
        WHEN EXISTS (FROM entries WHERE sensor_id = senders.sensor_id AND sensor_name = senders.sensor_name)
            THEN 'matched'
        WHEN EXISTS (FROM sensor_master WHERE sensor_id = senders.sensor_id) THEN 'other_name'
        ELSE 'unknown_id'
    END AS status, messages, last_sensed FROM senders
    UNION ALL
    SELECT *, 'silent', 0, NULL FROM entries ANTI JOIN senders USING (sensor_id, sensor_name)
    """,
    senders=f"""
    SELECT sensor_id, sensor_name, count(*) AS messages, max(sensed_time) AS last_sensed FROM {MESSAGES} GROUP BY ALL
    """,
    entries="SELECT DISTINCT * FROM sensor_master WHERE sensor_id IS NOT NULL AND sensor_name IS NOT NULL",
)

REPORTING_GAPS = f"""
SELECT *, date_diff('minute', gap_start, gap_end) AS missing_minutes FROM (
    SELECT sensor_id, sensor_name, minute + INTERVAL 1 MINUTE AS gap_start,
        lead(minute) OVER (PARTITION BY sensor_id, sensor_name ORDER BY minute) AS gap_end
    FROM (SELECT DISTINCT sensor_id, sensor_name, {truncate_time("minute")} AS minute FROM {MESSAGES})
) WHERE gap_end > gap_start
"""

HOURLY_COVERAGE = with_ctes(
    f"""
    SELECT sensor_id, hour_start, CAST(count(DISTINCT minute(sensed_time)) AS INTEGER) AS minutes_present,
        CAST(count(DISTINCT minute(sensed_time) * 60 + second) FILTER (reading IS NOT NULL) AS INTEGER)
            AS seconds_present
    FROM expected LEFT JOIN (SELECT *, {truncate_time("hour")} AS hour_start FROM {explode_readings_sql()}) USING (sensor_id, hour_start)
    GROUP BY 1, 2
    """,
    expected="""
    SELECT sensor_id, TIMESTAMP '2024-12-26' + to_hours(unnest(range(270))) AS hour_start
    FROM (SELECT DISTINCT sensor_id FROM sensor_master WHERE sensor_id IS NOT NULL)
    """,
)

FLATLINES = f"""
SELECT sensor_id, sensor_name, min(reading_time) AS run_start, max(reading_time) AS run_end,
    count(*) AS run_seconds, reading
FROM (
    SELECT *, epoch_us(reading_time) // 1000000
        - row_number() OVER (PARTITION BY sensor_id, sensor_name, reading ORDER BY reading_time) AS run
    FROM {points_sql()}
) GROUP BY sensor_id, sensor_name, reading, run HAVING count(*) >= 120
"""

INGEST_METRICS = f"""
SELECT {truncate_time("hour", "ingest_time")} AS ingest_hour, count(*) AS messages, count(DISTINCT sensor_id) AS sensor_ids,
    max(in_minute) AS peak_minute_messages,
    list_sort(list(delay))[(count(*) + 1) // 2] AS delay_p50_ms,
    list_sort(list(delay))[(99 * count(*) + 99) // 100] AS delay_p99_ms,
    max(delay) AS delay_max_ms
FROM (
    SELECT *, count(*) OVER (PARTITION BY {truncate_time("minute", "ingest_time")}) AS in_minute,
        CAST(floor((epoch_us(ingest_time) - epoch_us(sensed_time)) / 1e3) AS BIGINT) AS delay
    FROM {MESSAGES}
) GROUP BY 1
"""

HEAVY_HITTERS = f"""
SELECT ingest_date, sensor_id, CAST(sum(sent) OVER (PARTITION BY ingest_date) AS BIGINT) AS day_messages,
    sent AS approx_messages
FROM (SELECT CAST(ingest_time AS DATE) AS ingest_date, sensor_id, count(*) AS sent FROM {MESSAGES} GROUP BY ALL)
QUALIFY 50 * sent > day_messages
"""

# Exact distinct counts that the sketches approximate.
EXACT_ACTIVE_SENSORS = " UNION ALL ".join(f"""
    SELECT '{grain}' AS grain, {truncate_time(grain)} AS bucket_start, count(*) AS active_rows,
        count(DISTINCT (sensor_id, sensor_name)) AS active_sensors
    FROM {history_sql("hour")} WHERE avg_value IS NOT NULL GROUP BY 2
    """ for grain in ("hour", "day", "week"))
