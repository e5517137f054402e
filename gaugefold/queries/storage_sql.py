"""DuckDB reference SQL for the queries in `gaugefold.queries.storage`.

The ``..._CONTENTS`` statements omit measured storage sizes and shard assignments, which cannot be derived in SQL.
"""

from gaugefold.queries.common_sql import (
    MESSAGES,
    truncate_time,
    history_sql,
    explode_readings_sql,
    rollup_sql,
    with_ctes,
)

DAY_CALENDAR = with_ctes(
    """
    SELECT CAST(day AS DATE) AS partition_date, day AS range_start, day + INTERVAL 1 DAY AS range_end,
        coalesce(messages, 0) AS row_count, CASE
            WHEN calendar.day IS NULL THEN 'outside'
            WHEN messages > 0 THEN 'filled'
            WHEN day < '2025-01-06' THEN 'gap'
            ELSE 'ahead'
        END AS state
    FROM calendar FULL JOIN counts USING (day)
    """,
    calendar="SELECT unnest(generate_series(TIMESTAMP '2024-12-26', TIMESTAMP '2025-01-12', INTERVAL 1 DAY)) AS day",
    counts=f"SELECT {truncate_time('day')} AS day, count(*) AS messages FROM {MESSAGES} GROUP BY 1",
)

COMPRESSED_CONTENTS = with_ctes(
    """
    SELECT table_name, CAST(sensed_time AS DATE) AS partition_date, partition_date < '2025-01-01' AS compressed,
        count(*) AS row_count, sum(list_sum(readings)) AS value_sum
    FROM stored GROUP BY 1, 2
    """,
    stored=f"""
    SELECT 'sensors' AS table_name, sensed_time, readings FROM {MESSAGES}
    UNION ALL SELECT 'minute_history', sensed_time, [avg_value, min_value, max_value] FROM {history_sql("minute")}
    """,
)

WEEK_CALENDAR = with_ctes(
    """
    SELECT CAST(sensed_time AS DATE) AS week_start, count(sensor_id) AS row_count,
        min(min_value) AS min_value, max(max_value) AS max_value,
        CASE WHEN row_count = 0 THEN 'empty' WHEN week_start + 7 <= '2024-09-22' THEN 'compressed' ELSE 'recent' END
            AS state
    FROM calendar FULL JOIN weeks USING (sensed_time) GROUP BY 1
    """,
    calendar="""
    SELECT unnest(generate_series(TIMESTAMP '2023-11-26', TIMESTAMP '2024-11-03', INTERVAL 7 DAY)) AS sensed_time
    """,
    weeks=rollup_sql(history_sql("day"), "week"),
)

RETAINED_DAYS = f"""
SELECT CAST(sensed_time AS DATE) AS partition_date,
    CASE WHEN partition_date + 1 <= TIMESTAMP '2024-12-30 02:00:00' THEN 'dropped' ELSE 'kept' END AS action,
    count(*) AS rows_before, CASE WHEN action = 'kept' THEN count(*) ELSE 0 END AS rows_after
FROM {MESSAGES} GROUP BY 1
"""

SIZING_CONTENTS = "SELECT 'raw' AS table_name, count(*) AS row_count FROM sensors" + "".join(
    f" UNION ALL SELECT '{grain}', count(DISTINCT (sensor_id, sensor_name, {truncate_time(grain)})) FROM {MESSAGES}"
    for grain in ("minute", "hour", "day", "week")
)

LAYOUT_CONTENTS = f"""
SELECT unnest(['wide', 'wide', 'array', 'array']) AS layout, unnest([false, true, false, true]) AS compressed, *
FROM (
    SELECT count(*) // 60 AS row_count, count(reading) AS reading_count, sum(reading) AS reading_sum
    FROM {explode_readings_sql()}
)
"""

SENSOR_INVENTORY = with_ctes(
    """
    SELECT sensor_id, count(*) FILTER (source = 'raw') AS raw_rows, count(*) FILTER (source = 'minute') AS minute_rows,
        count(*) FILTER (source = 'hour') AS hour_rows, count(*) FILTER (source = 'day') AS day_rows,
        min(sensed_time) AS first_sensed, max(sensed_time) AS last_sensed
    FROM stored GROUP BY 1
    """,
    stored=f"SELECT 'raw' AS source, sensor_id, sensed_time FROM {MESSAGES}"
    + "".join(
        f" UNION ALL SELECT '{grain}', sensor_id, sensed_time FROM {history_sql(grain)}"
        for grain in ("minute", "hour", "day")
    ),
)

SCALED_OUT_CONTENTS = f"""
SELECT sensor_id, sensor_name, CAST(sensed_time AS DATE) AS partition_date, count(*) AS raw_rows,
    count(DISTINCT ({truncate_time("minute")}, ingest_time < '2025-01-01')) AS minute_rows,
    min(list_min(readings)) AS min_value, max(list_max(readings)) AS max_value
FROM {MESSAGES} GROUP BY 1, 2, 3
"""

RECLAIMED_CONTENTS = with_ctes(
    """
    SELECT table_name, partition_date, action, count(*) AS rows_before,
        count(*) FILTER (action != 'dropped') AS rows_after,
        sum(list_sum(readings)) FILTER (action != 'dropped') AS value_sum
    FROM judged GROUP BY ALL
    """,
    stored=f"SELECT 'sensors' AS table_name, sensed_time, readings FROM {MESSAGES}"
    + "".join(
        f" UNION ALL SELECT '{grain}_history', sensed_time, [avg_value, min_value, max_value] FROM {history_sql(grain)}"
        for grain in ("minute", "hour", "day")
    ),
    judged="""
    SELECT *, CAST(sensed_time AS DATE) AS partition_date, CASE
        WHEN table_name = 'sensors' AND sensed_time < '2024-12-30' THEN 'dropped'
        WHEN sensed_time < '2025-01-01' THEN 'compressed'
        WHEN sensed_time < '2025-01-06' THEN 'merged'
        ELSE 'untouched'
    END AS action FROM stored
    """,
)
