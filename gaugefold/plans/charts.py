"""Downsampling jobs that write hourly chart points and quarantine invalid point lists."""

from datetime import datetime

from pyspark.sql import DataFrame

from gaugefold.functions.times import MIN_TIMESTAMP, HOUR, to_micros
from gaugefold.operators.downsample import compute_hourly_chart_points
from gaugefold.operators.point_lists import refused_series, downsample_point_lists
from gaugefold.plans.warehouse import Warehouse
from gaugefold.sources.partitioned import filter_time_range

CHARTED_UNTIL = "charted_until"
POINTS_PER_HOUR = "points_per_hour"


def downsample_closed_hours(
    warehouse: Warehouse,
    as_of: datetime,
    messages: DataFrame | None = None,
    threshold: int = 120,
) -> None:
    """Downsample each hour closed since the last run to ``threshold`` points per sensor, exactly once.

    Read from ``messages`` if given, otherwise from the raw table.
    """
    chart_table = warehouse.chart_points
    watermark = HOUR.floor(as_of)
    base_version = chart_table.version()
    last_watermark = base_version.time_mark(CHARTED_UNTIL) or MIN_TIMESTAMP
    if last_watermark < watermark:
        closed_df = filter_time_range(
            warehouse.raw if messages is None else messages,
            "sensed_time",
            last_watermark,
            watermark,
        )
        staged_write = chart_table.stage(
            compute_hourly_chart_points(closed_df, threshold)
        )
        chart_table.commit(
            base_version,
            staged_write,
            marks={CHARTED_UNTIL: to_micros(watermark), POINTS_PER_HOUR: threshold},
        )


def downsample_or_quarantine(
    warehouse: Warehouse, series_df: DataFrame, legacy: bool = False
) -> DataFrame:
    """Return the downsampled points of each valid list, and quarantine invalid lists with their rejection reason."""
    warehouse.refused_series.replace(refused_series(series_df))
    return downsample_point_lists(series_df, legacy)
