"""DuckDB reference SQL for the queries in `gaugefold.queries.models` that have deterministic results."""

from gaugefold.queries.common_sql import (
    history_sql,
    explode_readings_sql,
    to_ticks,
    with_ctes,
)

CLIPPED_BASELINES = with_ctes(
    """
    SELECT sensor_id, sensor_name, CAST(min(pass) FILTER (n = last_n) AS INTEGER) AS rounds,
        CAST(min(n) AS BIGINT) AS kept_values, CAST(max(n) - min(n) AS BIGINT) AS dropped_values,
        arg_max(total / n / 1e4, pass) AS baseline,
        arg_max(sqrt(n * squares - total * total) / n / 1e4, pass) AS spread
    FROM (SELECT *, min(n) OVER (PARTITION BY sensor_id, sensor_name) AS last_n FROM moments) GROUP BY 1, 2
    """,
    kept=f"""
    SELECT 0 AS pass, sensor_id, sensor_name, {to_ticks("reading")} AS x, count(*) AS copies
    FROM {explode_readings_sql()} WHERE reading IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT pass + 1, sensor_id, sensor_name, x, copies FROM (
        SELECT *, sum(copies) OVER sensor AS n, sum(copies * x) OVER sensor AS total,
            sum(copies * x * x) OVER sensor AS squares
        FROM kept WHERE pass < 10 WINDOW sensor AS (PARTITION BY sensor_id, sensor_name)
    ) WHERE (n * x - total) * (n * x - total) <= 9 * (n * squares - total * total)
    """,
    moments="""
    SELECT pass, sensor_id, sensor_name, sum(copies) AS n, sum(copies * x) AS total, sum(copies * x * x) AS squares
    FROM kept GROUP BY 1, 2, 3
    """,
)

LINEAR_TRENDS = f"""
SELECT sensor_id, sensor_name, count(*) AS point_count,
    regr_slope(avg_value, x) AS slope_per_day, regr_intercept(avg_value, x) AS intercept
FROM (SELECT *, CAST(sensed_time AS DATE) - DATE '2024-01-01' AS x FROM {history_sql("day")} WHERE avg_value IS NOT NULL)
GROUP BY 1, 2 HAVING count(DISTINCT x) >= 2
"""
