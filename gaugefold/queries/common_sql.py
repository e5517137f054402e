"""Shared DuckDB SQL fragments. Timestamps are naive UTC, regardless of DuckDB's session time zone."""

from gaugefold.schemas import SECOND_COLUMNS


def utc(column: str) -> str:
    return f"make_timestamp(epoch_us({column}))"


def truncate_time(grain: str, column: str = "sensed_time") -> str:
    """Build SQL that truncates a timestamp to the minute, hour, day or week. Weeks start on Sunday."""
    if grain == "week":
        return f"CAST(CAST({column} AS DATE) - CAST(dayofweek({column}) AS INTEGER) AS TIMESTAMP)"
    return f"CAST(date_trunc('{grain}', {column}) AS TIMESTAMP)"


def to_ticks(value: str) -> str:
    return f"CAST(CAST({value} AS DECIMAL(18,4)) * 10000 AS HUGEINT)"


def rounded_quotient(total_ticks: str, count: str) -> str:
    """Build SQL for ``total_ticks / count`` as a decimal reading, or null if ``count`` is 0.

    Rounds half away from zero using integer arithmetic.
    """
    quotient = f"sign({total_ticks}) * ((2 * abs({total_ticks}) + {count}) // (2 * nullif({count}, 0)))"
    return f"CAST(CAST({quotient} AS DECIMAL(14,0)) * 0.0001 AS DECIMAL(10,4))"


def mean(value: str) -> str:
    return rounded_quotient(f"sum({to_ticks(value)})", f"count({value})")


def with_ctes(final_query: str, **steps: str) -> str:
    """Prefix a query with one materialized CTE per step. Each CTE may reference earlier ones."""
    definitions = ",\n".join(
        f"{name} AS MATERIALIZED ({query})" for name, query in steps.items()
    )
    return f"WITH RECURSIVE {definitions}\n{final_query}"


def history_sql(grain: str) -> str:
    return (
        f"(SELECT * REPLACE ({utc('sensed_time')} AS sensed_time) FROM {grain}_history)"
    )


_TIMES = f"{utc('sensed_time')} AS sensed_time, {utc('ingest_time')} AS ingest_time"

MESSAGES = f"(SELECT sensor_id, sensor_name, {_TIMES}, [{', '.join(SECOND_COLUMNS)}] AS readings FROM sensors)"
ARRAY_MESSAGES = f"(SELECT sensor_id, {_TIMES}, readings FROM sensor_arrays)"

MASTER_NAMES = """(
    SELECT sensor_id, min(sensor_name) AS sensor_name FROM sensor_master
    WHERE sensor_id IS NOT NULL AND sensor_name IS NOT NULL GROUP BY sensor_id
)"""

READING_AGGREGATES = f"{mean('reading')} AS avg_value, min(reading) AS min_value, max(reading) AS max_value"
ROLLUP_AGGREGATES = f"{mean('avg_value')} AS avg_value, min(min_value) AS min_value, max(max_value) AS max_value"


def explode_readings_sql(messages: str = MESSAGES) -> str:
    """Build SQL that explodes ``readings`` into one row per element, with ``second`` and ``reading`` columns."""
    return f"""(
        SELECT * EXCLUDE (readings), generate_subscripts(readings, 1) - 1 AS second, unnest(readings) AS reading
        FROM {messages}
    )"""


def minute_rollup_sql(messages: str = MESSAGES) -> str:
    return f"""(
        SELECT sensor_id, sensor_name, {truncate_time("minute")} AS sensed_time, {READING_AGGREGATES}
        FROM {explode_readings_sql(messages)} GROUP BY 1, 2, 3
    )"""


def rollup_sql(source: str, grain: str) -> str:
    return f"(SELECT sensor_id, sensor_name, {truncate_time(grain)} AS sensed_time, {ROLLUP_AGGREGATES} FROM {source} GROUP BY 1, 2, 3)"


def points_sql(messages: str = MESSAGES) -> str:
    """Build SQL that keeps the most recently ingested non-null ``reading`` per sensor and ``reading_time``."""
    return f"""(
        SELECT sensor_id, sensor_name, {truncate_time("minute")} + to_seconds(second) AS reading_time, reading
        FROM {explode_readings_sql(messages)} WHERE reading IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY sensor_id, sensor_name, reading_time ORDER BY ingest_time DESC, reading DESC
        ) = 1
    )"""


HOURLY_AVERAGES = f"""(
    SELECT sensor_id, sensor_name, {truncate_time("hour")} AS sensed_time, {mean("avg_value")} AS avg_value
    FROM {history_sql("hour")} WHERE avg_value IS NOT NULL GROUP BY 1, 2, 3
)"""
