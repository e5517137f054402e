"""DuckDB reference SQL for the queries in `gaugefold.queries.charts`."""

from gaugefold.queries.common_sql import (
    MESSAGES,
    truncate_time,
    history_sql,
    points_sql,
    rounded_quotient,
    to_ticks,
    with_ctes,
)
from gaugefold.queries.dashboards_sql import IN_RANGE, REQUESTS

_EXACT_EDGE = "least(({0}) * (n - 2) // greatest(t - 2, 1) + 1, n)"
_LEGACY_EDGE = (
    "least(CAST(floor(({0}) * (CAST(n - 2 AS DOUBLE) / (t - 2))) AS BIGINT), n - 1)"
)

# Twice the triangle area. The exact form is scaled by the next bucket's size so it uses integers instead of doubles.
_FLOAT_AREA = (
    "abs((a.x - sum_x / size) * (ys[k] - a.y) - (a.x - xs[k]) * (sum_y / size - a.y))"
)
_EXACT_AREA = (
    "abs((size * a.x - sum_x) * (ys[k] - a.y) - (a.x - xs[k]) * (sum_y - size * a.y))"
)


def _lttb_sql(series: str, area_expr: str, edge_template: str = _EXACT_EDGE) -> str:
    """Build LTTB SQL selecting ``point_no``, ``source_index``, ``x`` and ``y`` from ``xs`` and ``ys`` per ``key``."""
    return with_ctes(
        "SELECT * FROM picks",
        series=f"FROM {series}",
        points="SELECT key, generate_subscripts(xs, 1) - 1 AS i, unnest(xs) AS x, unnest(ys) AS y FROM series",
        sizes="SELECT key, len(xs) AS n, least(threshold, n) AS t FROM series",
        edges=f"""
        SELECT *, CASE point_no WHEN 0 THEN 0 WHEN t - 1 THEN n - 1 ELSE {edge_template.format("point_no - 1")} END AS first,
            CASE point_no WHEN 0 THEN 1 WHEN t - 1 THEN n ELSE {edge_template.format("point_no")} END AS stop,
            {edge_template.format("point_no + 1")} AS next_stop
        FROM (SELECT *, unnest(range(t)) AS point_no FROM sizes)
        """,
        members="""
        SELECT key, point_no, first, list(x ORDER BY i) AS xs, list(y ORDER BY i) AS ys
        FROM (SELECT *, unnest(range(first, stop)) AS i FROM edges) JOIN points USING (key, i) GROUP BY ALL
        """,
        aims="""
        SELECT key, point_no, count(*) AS size,
            list_reduce(list(x ORDER BY i), lambda total, each: total + each) AS sum_x,
            list_reduce(list(y ORDER BY i), lambda total, each: total + each) AS sum_y
        FROM (SELECT *, unnest(range(stop, next_stop)) AS i FROM edges) JOIN points USING (key, i) GROUP BY 1, 2
        """,
        buckets="FROM members LEFT JOIN aims USING (key, point_no)",
        picks=f"""
        SELECT key, point_no, first AS source_index, xs[1] AS x, ys[1] AS y FROM buckets WHERE point_no = 0
        UNION ALL
        SELECT key, point_no, first + best - 1, xs[best], ys[best] FROM (
            SELECT *, list_position(areas, list_max(areas)) AS best FROM (
                SELECT buckets.*, [{area_expr} FOR k IN range(1, len(xs) + 1)] AS areas
                FROM picks AS a JOIN buckets ON buckets.key = a.key AND buckets.point_no = a.point_no + 1
            )
        )
        """,
    )


_VALIDATED_SERIES = """(
    SELECT series_id, threshold, [p.x FOR p IN points] AS xs, [p.y FOR p IN points] AS ys,
        CAST(coalesce(len(points), 0) AS INTEGER) AS point_count,
        len([p FOR p IN points IF isfinite(p.x) AND isfinite(p.y)]) = point_count AS all_finite,
        CASE
            WHEN point_count = 0 THEN 'no_points'
            WHEN threshold IS NULL THEN 'no_threshold'
            WHEN threshold <= 2 THEN 'threshold_too_small'
            WHEN threshold >= point_count THEN 'threshold_too_large'
            WHEN NOT all_finite THEN 'bad_point'
        END AS reason
    FROM chart_series
)"""
_VALID_SERIES = f"(SELECT series_id AS key, threshold, xs, ys FROM {_VALIDATED_SERIES} WHERE reason IS NULL)"
_SERIES_COLUMNS = "key AS series_id, CAST(point_no AS INT) AS point_no, CAST(source_index AS INT) AS source_index, x, y"

DOWNSAMPLED_SERIES = (
    f"SELECT {_SERIES_COLUMNS} FROM ({_lttb_sql(_VALID_SERIES, _FLOAT_AREA)})"
)
LEGACY_DOWNSAMPLED_SERIES = f"SELECT {_SERIES_COLUMNS} FROM ({_lttb_sql(_VALID_SERIES, _FLOAT_AREA, _LEGACY_EDGE)})"

REJECTED_SERIES = f"SELECT series_id, point_count, threshold, reason FROM {_VALIDATED_SERIES} WHERE reason IS NOT NULL"

BUCKET_BANDS = with_ctes(
    """
    SELECT key AS series_id, CAST(bucket AS INTEGER) AS bucket_no, CAST(min(i) AS INTEGER) AS first_index,
        CAST(count(*) AS INTEGER) AS point_count, avg(x) AS mean_x, avg(y) AS mean_y, min(y) AS min_y, max(y) AS max_y
    FROM members JOIN points USING (key, i) GROUP BY 1, 2
    """,
    points=f"SELECT key, generate_subscripts(xs, 1) - 1 AS i, unnest(xs) AS x, unnest(ys) AS y FROM {_VALID_SERIES}",
    buckets=f"SELECT key, len(xs) AS n, threshold AS t, unnest(range(threshold - 2)) AS bucket FROM {_VALID_SERIES}",
    members=f"""
    SELECT *, unnest(range({_EXACT_EDGE.format("bucket")}, {_EXACT_EDGE.format("bucket + 1")})) AS i FROM buckets
    """,
)


def _downsampling_errors_sql(series: str) -> str:
    """Build SQL for the maximum and RMS error between each ``key``'s original points and its downsampled line."""
    return with_ctes(
        """
        SELECT key, CAST(count(*) AS INTEGER) AS point_count, max(y) - min(y) AS height,
            max(abs(y - drawn)) AS max_error, sqrt(avg((y - drawn) * (y - drawn))) AS rms_error
        FROM line JOIN originals USING (key, i) GROUP BY key
        """,
        stretches=f"""
        SELECT key, source_index AS first, y,
            lead(source_index, 1, source_index + 1) OVER in_order AS stop, lead(y, 1, y) OVER in_order AS next_y
        FROM ({_lttb_sql(series, _FLOAT_AREA)}) WINDOW in_order AS (PARTITION BY key ORDER BY point_no)
        """,
        line="""
        SELECT key, i, y + (next_y - y) * (i - first) / (stop - first) AS drawn
        FROM (SELECT *, unnest(range(first, stop)) AS i FROM stretches)
        """,
        originals=f"SELECT key, generate_subscripts(ys, 1) - 1 AS i, unnest(ys) AS y FROM {series}",
    )


DOWNSAMPLING_ERRORS = f"SELECT key AS series_id, point_count, max_error, rms_error FROM ({_downsampling_errors_sql(_VALID_SERIES)})"

_DRAWABLE_SERIES = f"(FROM {_VALIDATED_SERIES} WHERE point_count > 0 AND all_finite)"
_DOUBLED_THRESHOLDS = f"""(
    SELECT {{'series_id': series_id, 'power': power}} AS key, 1 << power AS threshold, xs, ys
    FROM (SELECT *, unnest(range(3, 31)) AS power FROM {_DRAWABLE_SERIES}) WHERE 1 << power < point_count
)"""

FITTED_THRESHOLDS = f"""
SELECT series_id, CAST(coalesce(1 << first_good, point_count) AS INTEGER) AS fitted_points,
    CAST(coalesce(first_good - 2, all_tries, 0) AS INTEGER) AS tries
FROM {_DRAWABLE_SERIES} LEFT JOIN (
    SELECT key.series_id, min(key.power) FILTER (rms_error <= 0.1 * height) AS first_good, count(*) AS all_tries
    FROM ({_downsampling_errors_sql(_DOUBLED_THRESHOLDS)}) GROUP BY 1
) USING (series_id)
"""


def _downsample_readings_sql(points: str, keys: list[str], threshold: str) -> str:
    """Build SQL that downsamples points grouped by ``keys``, returning ``point_no``, ``reading_time``, ``reading``."""
    series = f"""(
        SELECT struct_pack({", ".join(keys)}) AS key, min({threshold}) AS threshold,
            list(CAST(epoch_us(reading_time) AS HUGEINT) ORDER BY reading_time) AS xs,
            list({to_ticks("reading")} ORDER BY reading_time) AS ys
        FROM {points} GROUP BY 1
    )"""
    return f"""(
        SELECT key.*, CAST(point_no AS INTEGER) AS point_no, make_timestamp(CAST(x AS BIGINT)) AS reading_time,
            {rounded_quotient("y", "1")} AS reading
        FROM ({_lttb_sql(series, _EXACT_AREA)})
    )"""


def hourly_points_sql(messages: str) -> str:
    points = f"(SELECT *, {truncate_time('hour', 'reading_time')} AS hour_start FROM {points_sql(messages)})"
    downsampled = _downsample_readings_sql(
        points, ["sensor_id", "sensor_name", "hour_start"], "120"
    )
    return f"SELECT * EXCLUDE (point_no) FROM {downsampled}"


HOURLY_POINTS = hourly_points_sql(MESSAGES)

RECOMPUTED_POINTS = f"""
SELECT points.*, late.hour_start IS NOT NULL AS redrawn FROM ({HOURLY_POINTS}) AS points LEFT JOIN (
    SELECT DISTINCT sensor_id, sensor_name, {truncate_time("hour")} AS hour_start FROM {MESSAGES}
    WHERE ingest_time NOT BETWEEN sensed_time AND sensed_time + INTERVAL 10 MINUTE
) AS late USING (sensor_id, sensor_name, hour_start)
"""

OVERVIEW_POINTS = f"SELECT * FROM {_downsample_readings_sql(points_sql(), ['sensor_id', 'sensor_name'], '1000')}"

_REQUESTED_POINTS = f"""(
    SELECT request_id, sensor_id, chart_points, sensed_time AS reading_time, max(avg_value) AS reading
    FROM {REQUESTS} JOIN {history_sql("minute")} USING (sensor_name)
    WHERE is_valid AND chart_points >= 3 AND avg_value IS NOT NULL AND {IN_RANGE} GROUP BY ALL
)"""

REQUESTED_CHARTS = f"""
SELECT request_id, sensor_id, reading_time AS sensed_time, reading AS avg_value
FROM {_downsample_readings_sql(_REQUESTED_POINTS, ["request_id", "sensor_id"], "chart_points")}
"""
