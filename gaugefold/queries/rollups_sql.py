"""DuckDB reference SQL for the queries in `gaugefold.queries.rollups`."""

from gaugefold.queries.common_sql import (
    ARRAY_MESSAGES,
    MASTER_NAMES,
    MESSAGES,
    READING_AGGREGATES,
    ROLLUP_AGGREGATES,
    truncate_time,
    history_sql,
    mean,
    minute_rollup_sql,
    explode_readings_sql,
    rollup_sql,
    utc,
    with_ctes,
)
from gaugefold.queries.ingest_sql import LOADED_LINES


def _watermark_sql(grain: str, default: str = "-infinity") -> str:
    return f"(SELECT coalesce(max({utc('rolled_at')}), '{default}') FROM rollup_progress WHERE grain = '{grain}')"


def _closed_buckets_sql(source_grain: str, grain: str, open_bucket: str) -> str:
    subquery = rollup_sql(history_sql(source_grain), grain)
    return f"SELECT * FROM {subquery} WHERE sensed_time >= {_watermark_sql(grain)} AND sensed_time < '{open_bucket}'"


def _legacy_rollup_sql(
    source: str, aggregates: str, label_expr: str, condition: str
) -> str:
    return f"""
    SELECT sensor_id, sensor_name, {label_expr} AS sensed_time, {aggregates} FROM {source} AS source
    WHERE {condition} GROUP BY sensor_id, sensor_name, source.sensed_time
    """


def _legacy_range_predicate(bucket: str, grain: str, open_bucket: str) -> str:
    return f"{bucket} > {_watermark_sql(grain)} AND {bucket} <= '{open_bucket}'"


def _legacy_week_label(run_date: str) -> str:
    return f"TIMESTAMP '{run_date}' - to_days(CAST(dayofweek(sensed_time) AS INTEGER))"


def union_grains(**ctes: str) -> str:
    """Build a UNION ALL of CTEs named ``<grain>s``, labelling each row with its grain."""
    return with_ctes(
        " UNION ALL ".join(
            f"SELECT '{name[:-1]}' AS grain, * FROM {name}" for name in ctes
        ),
        **ctes,
    )


NEW_MINUTES = "SELECT * FROM " + minute_rollup_sql(
    f"(FROM {MESSAGES} WHERE ingest_time >= {_watermark_sql('minute')} AND ingest_time < '2025-01-06 02:00:00')"
)
NEW_HOURS = _closed_buckets_sql("minute", "hour", "2024-12-25 23:00:00")
NEW_DAYS = _closed_buckets_sql("hour", "day", "2024-12-18")
NEW_WEEKS = _closed_buckets_sql("day", "week", "2024-10-20")


def _cascade_sql(messages: str) -> str:
    return union_grains(
        minutes=minute_rollup_sql(
            f"(FROM {messages} WHERE ingest_time < '2025-01-06 02:00:00')"
        ),
        hours=f"FROM {rollup_sql('minutes', 'hour')} WHERE sensed_time + INTERVAL 1 HOUR <= '2025-01-06 02:00:00'",
        days=f"FROM {rollup_sql('hours', 'day')} WHERE sensed_time + INTERVAL 1 DAY <= '2025-01-06 02:00:00'",
        weeks=f"FROM {rollup_sql('days', 'week')} WHERE sensed_time + INTERVAL 7 DAY <= '2025-01-06 02:00:00'",
    )


CASCADE = _cascade_sql(MESSAGES)

LEGACY_MINUTES = _legacy_rollup_sql(
    explode_readings_sql(),
    READING_AGGREGATES,
    truncate_time("minute"),
    _legacy_range_predicate(
        truncate_time("minute", "ingest_time"), "minute", "2025-01-06 02:00:00"
    ),
)
LEGACY_HOURS = _legacy_rollup_sql(
    history_sql("minute"),
    ROLLUP_AGGREGATES,
    truncate_time("hour"),
    _legacy_range_predicate(truncate_time("hour"), "hour", "2024-12-25 23:00:00"),
)
LEGACY_DAYS = _legacy_rollup_sql(
    history_sql("hour"),
    ROLLUP_AGGREGATES,
    truncate_time("day"),
    _legacy_range_predicate(truncate_time("day"), "day", "2024-12-18"),
)
LEGACY_WEEKS = _legacy_rollup_sql(
    history_sql("day"),
    ROLLUP_AGGREGATES,
    _legacy_week_label("2024-10-21"),
    _legacy_range_predicate(truncate_time("day"), "week", "2024-10-21"),
)

LEGACY_CASCADE = union_grains(
    minutes=_legacy_rollup_sql(
        explode_readings_sql(),
        READING_AGGREGATES,
        truncate_time("minute"),
        "ingest_time < '2025-01-06 02:01:00'",
    ),
    hours=_legacy_rollup_sql(
        "minutes",
        ROLLUP_AGGREGATES,
        truncate_time("hour"),
        "sensed_time < '2025-01-06 03:00:00'",
    ),
    days=_legacy_rollup_sql(
        "hours", ROLLUP_AGGREGATES, truncate_time("day"), "sensed_time < '2025-01-07'"
    ),
    weeks=_legacy_rollup_sql(
        "days", ROLLUP_AGGREGATES, _legacy_week_label("2025-01-06"), "true"
    ),
)

MINUTES_AFTER_RESTART = f"""
SELECT CAST(CASE
        WHEN ingest_time < '2024-12-29' THEN '2024-12-29'
        WHEN ingest_time < '2025-01-04' THEN '2025-01-04'
        ELSE '2025-01-07'
    END AS TIMESTAMP) AS rolled_at,
    sensor_id, sensor_name, {truncate_time("minute")} AS sensed_time, {READING_AGGREGATES}
FROM {explode_readings_sql()} WHERE ingest_time >= '1901-10-10' AND ingest_time < '2025-01-07' GROUP BY 1, 2, 3, 4
"""


def _backlog_sql(grain: str, source: str, time_col: str) -> str:
    last_watermark = _watermark_sql(grain, "1901-10-10")
    next_watermark = truncate_time(grain, "TIMESTAMP '2025-01-06 02:00:00'")
    return f"""
    SELECT '{grain}' AS grain, (SELECT count(*) FROM rollup_progress WHERE grain = '{grain}') AS marks,
        {last_watermark} AS last_mark, {next_watermark} AS next_mark,
        count(*) AS pending_rows, count(DISTINCT bucket) AS pending_buckets, min(bucket) AS oldest_bucket
    FROM (SELECT {truncate_time(grain, time_col)} AS bucket FROM {source}) WHERE bucket >= {last_watermark} AND bucket < {next_watermark}
    """


BACKLOG = " UNION ALL ".join(
    [
        _backlog_sql("minute", MESSAGES, "ingest_time"),
        _backlog_sql("hour", history_sql("minute"), "sensed_time"),
        _backlog_sql("day", history_sql("hour"), "sensed_time"),
        _backlog_sql("week", history_sql("day"), "sensed_time"),
    ]
)

SCHEDULED_HOURS = f"""
SELECT sensor_id, sensor_name, {truncate_time("hour")} AS sensed_time, {ROLLUP_AGGREGATES}, count(*) AS minute_rows FROM (
    SELECT sensor_id, sensor_name, {truncate_time("minute")} AS sensed_time, {truncate_time("minute", "ingest_time")}, {READING_AGGREGATES}
    FROM {explode_readings_sql()} WHERE ingest_time < {truncate_time("hour")} + INTERVAL 61 MINUTE GROUP BY 1, 2, 3, 4
) GROUP BY 1, 2, 3
"""

LATE_MESSAGES = f"""
SELECT sensor_id, sensor_name, CAST(sensed_time AS DATE) AS sensed_date, count(*) AS messages,
    count(*) FILTER (ingest_time >= {truncate_time("hour")} + INTERVAL 61 MINUTE) AS missed_hour,
    count(*) FILTER (ingest_time >= {truncate_time("day")} + INTERVAL '1 day 10 minutes') AS missed_day,
    count(*) FILTER (ingest_time >= {truncate_time("week")} + INTERVAL '8 days 2 hours') AS missed_week,
    CAST(floor(max(epoch_us(ingest_time) - epoch_us(sensed_time)) / 1e6) AS BIGINT) AS max_delay_seconds
FROM {MESSAGES} GROUP BY 1, 2, 3
"""

# Time of the legacy run responsible for a row, per grain: the later of the initial run and the run as its bucket opens.
_LEGACY_RUNS = {
    "minute": f"greatest({truncate_time('minute', 'ingest_time')}, TIMESTAMP '2024-12-28')",
    "hour": f"greatest({truncate_time('hour')}, TIMESTAMP '2024-12-28') + INTERVAL 1 MINUTE",
    "day": f"greatest({truncate_time('day')}, TIMESTAMP '2024-12-28') + INTERVAL 10 MINUTE",
    "week": "greatest(date_trunc('week', sensed_time + INTERVAL 6 DAY), TIMESTAMP '2024-12-30') + INTERVAL 2 HOUR",
}


def _legacy_scheduled_rollup_sql(
    grain: str, source: str, aggregates: str, label_expr: str
) -> str:
    return f"""
    SELECT sensor_id, sensor_name, {label_expr} AS sensed_time, {aggregates}, run AS written
    FROM (SELECT *, {_LEGACY_RUNS[grain]} AS run FROM {source}) AS source
    WHERE source.written <= run GROUP BY sensor_id, sensor_name, source.sensed_time, run
    """


_LEGACY_TABLES = union_grains(
    minutes=_legacy_scheduled_rollup_sql(
        "minute",
        f"(SELECT *, ingest_time AS written FROM {explode_readings_sql()})",
        READING_AGGREGATES,
        truncate_time("minute"),
    ),
    hours=_legacy_scheduled_rollup_sql(
        "hour", "minutes", ROLLUP_AGGREGATES, truncate_time("hour")
    ),
    days=_legacy_scheduled_rollup_sql(
        "day", "hours", ROLLUP_AGGREGATES, truncate_time("day")
    ),
    weeks=_legacy_scheduled_rollup_sql(
        "week",
        "days",
        ROLLUP_AGGREGATES,
        f"{truncate_time('day', 'run')} - to_days(CAST(dayofweek(sensed_time) AS INTEGER))",
    ),
)
LEGACY_SCHEDULED_ROLLUPS = f"SELECT * EXCLUDE (written) FROM ({_LEGACY_TABLES})"

SCHEDULE_COVERAGE = f"""
SELECT CAST(sensed_time AS DATE) AS sensed_date, count(*) AS messages,
    count(*) FILTER (ingest_time < {truncate_time("hour")} + INTERVAL 61 MINUTE) AS in_hour_day_and_week,
    {", ".join(f"count(*) FILTER (to_{grain}) AS in_legacy_{grain}" for grain in _LEGACY_RUNS)}
FROM (
    SELECT *, ingest_time <= {_LEGACY_RUNS["minute"]} AS to_minute,
        to_minute AND {_LEGACY_RUNS["minute"]} <= {_LEGACY_RUNS["hour"]} AS to_hour,
        to_hour AND {_LEGACY_RUNS["hour"]} <= {_LEGACY_RUNS["day"]} AS to_day,
        to_day AND {_LEGACY_RUNS["day"]} <= {_LEGACY_RUNS["week"]} AS to_week
    FROM {MESSAGES}
) GROUP BY 1
"""

MINUTES_BY_DELIVERY = with_ctes(
    f"""
    SELECT run_no, sensor_id, sensor_name, {truncate_time("minute")} AS sensed_time, {READING_AGGREGATES}, count(*) // 60 AS messages
    FROM {explode_readings_sql("delivered")} GROUP BY 1, 2, 3, 4
    """,
    runs=f"""
    SELECT file_name, line_no, CASE
        WHEN min({utc("file_time")}) < '2024-12-29' THEN 1
        WHEN min({utc("file_time")}) < '2025-01-01' THEN 2
        WHEN min({utc("file_time")}) < '2025-01-06 02:00:00' THEN 3
        ELSE 4
    END AS run_no FROM landing_lines GROUP BY 1, 2
    """,
    delivered=f"FROM ({LOADED_LINES}) JOIN runs USING (file_name, line_no)",
)

_ARRIVED = f"""(
    SELECT *, ingest_time BETWEEN sensed_time AND sensed_time + INTERVAL 10 MINUTE AS on_time
    FROM {MESSAGES} WHERE ingest_time < '2025-01-06 02:00:00'
)"""

REPAIRED_CASCADE = with_ctes(
    f"""
    SELECT *, CASE grain
        WHEN 'week' THEN sensed_time IN (SELECT {truncate_time("week", "day")} FROM late_days)
        ELSE {truncate_time("day")} IN (FROM late_days)
    END AS rebuilt FROM ({_cascade_sql("counted")})
    """,
    late_days=f"SELECT DISTINCT {truncate_time('day')} AS day FROM {_ARRIVED} WHERE NOT on_time AND sensed_time >= '2024-12-30'",
    counted=f"FROM {_ARRIVED} WHERE on_time OR {truncate_time('day')} IN (FROM late_days)",
)

BACKFILLED_HOURS = f"""
SELECT *, {truncate_time("day")} IN (SELECT {truncate_time("day")} FROM {MESSAGES} WHERE ingest_time >= '2025-01-04') AS rebuilt
FROM {rollup_sql(minute_rollup_sql(), "hour")}
"""

WEIGHTED_HOURS = f"""
SELECT sensor_id, sensor_name, {truncate_time("hour")} AS sensed_time, {READING_AGGREGATES},
    count(reading) AS reading_count, sum(reading) AS reading_sum,
    CAST(count(DISTINCT (ingest_time < '2024-12-30', ingest_time < '2025-01-03')) AS INTEGER) AS batches
FROM {explode_readings_sql()} GROUP BY 1, 2, 3
"""

ARRAY_MINUTES = f"""
SELECT sensor_id, sensor_name, {truncate_time("minute")} AS sensed_time, {READING_AGGREGATES}
FROM {explode_readings_sql(ARRAY_MESSAGES)} LEFT JOIN {MASTER_NAMES} USING (sensor_id) GROUP BY 1, 2, 3
"""

AVERAGE_DRIFT = f"""
SELECT sensor_id, sensor_name, CAST(sensed_time AS DATE) AS sensed_date, reading_count, true_avg,
    avg_value AS cascade_avg, avg_value - true_avg AS drift
FROM {rollup_sql(rollup_sql(minute_rollup_sql(), "hour"), "day")} JOIN (
    SELECT sensor_id, sensor_name, {truncate_time("day")} AS sensed_time, count(*) AS reading_count, {mean("reading")} AS true_avg
    FROM {explode_readings_sql()} WHERE reading IS NOT NULL GROUP BY 1, 2, 3
) USING (sensor_id, sensor_name, sensed_time)
"""

LOCAL_DAYS = f"""
SELECT sensor_id, sensor_name, CAST(timezone('America/Chicago', sensed_time) AS DATE) AS local_date,
    {utc("timezone('America/Chicago', CAST(local_date AS TIMESTAMP))")} AS day_start,
    CAST(count(DISTINCT {truncate_time("hour", utc("sensed_time"))}) AS INTEGER) AS hours_present, {ROLLUP_AGGREGATES}
FROM hour_history GROUP BY 1, 2, 3
"""

FAMILY_DAYS = f"""
SELECT split_part(master.sensor_name, '-', 1) AS family, CAST(sensed_time AS DATE) AS sensed_date,
    count(DISTINCT sensor_id) AS sensor_ids, count(*) AS hour_rows, {ROLLUP_AGGREGATES}
FROM {history_sql("hour")} JOIN {MASTER_NAMES} AS master USING (sensor_id) GROUP BY 1, 2
"""

WEEKS_FROM_ALL_GRAINS = with_ctes(
    f"""
    SELECT sensor_id, sensor_name, {truncate_time("week")} AS sensed_time, {ROLLUP_AGGREGATES}, count(*) AS day_rows
    FROM days GROUP BY 1, 2, 3
    """,
    minutes=f"FROM {history_sql('minute')} UNION ALL FROM {minute_rollup_sql()}",
    hours=f"FROM {history_sql('hour')} UNION ALL FROM {rollup_sql('minutes', 'hour')}",
    days=f"FROM {history_sql('day')} UNION ALL FROM {rollup_sql('hours', 'day')}",
)
