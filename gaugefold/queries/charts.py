"""Shape-preserving chart downsampling with Largest-Triangle-Three-Buckets (LTTB)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugefold.functions.times import MAX_TIMESTAMP
from gaugefold.operators import dashboard, downsample, point_lists
from gaugefold.operators.combine import join_lookup
from gaugefold.operators.points import SENSOR_HOUR
from gaugefold.operators.schedule import is_on_time
from gaugefold.plans.backfill import redraw_charts, get_sensor_hours
from gaugefold.plans.charts import downsample_closed_hours, downsample_or_quarantine
from gaugefold.plans.ingest import load_messages
from gaugefold.plans.warehouse import HOURLY_CHARTS, Warehouse
from gaugefold.queries.common import FIRST_LOAD
from gaugefold.session import run_concurrently
from gaugefold.sources.tables import read_table


def lttb_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each series to its threshold, writing invalid series to a quarantine table."""
    return downsample_or_quarantine(
        Warehouse.fresh(spark), read_table(spark, data_dir, "chart_series")
    )


def lttb_series_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each series with the legacy buckets, shifted one point left, to match existing charts."""
    return downsample_or_quarantine(
        Warehouse.fresh(spark), read_table(spark, data_dir, "chart_series"), legacy=True
    )


def lttb_invalid_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the series that cannot be downsampled to their threshold, with the rejection reason."""
    return point_lists.refused_series(read_table(spark, data_dir, "chart_series"))


def lttb_bucket_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bucket's mean point and value range, for plotting a band behind the downsampled line."""
    return point_lists.compute_bucket_bands(read_table(spark, data_dir, "chart_series"))


def lttb_shape_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum and RMS error of downsampling each series to its threshold."""
    return point_lists.compute_downsampling_errors(
        read_table(spark, data_dir, "chart_series")
    )


def lttb_fit_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find how many points each series needs to stay within the downsampling error tolerance."""
    return point_lists.fit_thresholds(read_table(spark, data_dir, "chart_series"))


def lttb_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample per-second readings to 120 chart points per sensor and hour, and store them."""
    warehouse = Warehouse.fresh(spark)
    downsample_closed_hours(
        warehouse, MAX_TIMESTAMP, read_table(spark, data_dir, "sensors")
    )
    return warehouse.chart_points.read()


def lttb_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample on-time messages, store the rest separately, then backfill only the affected sensor-hours."""
    warehouse = Warehouse.fresh(spark)
    messages = read_table(spark, data_dir, "sensors")
    excluded_table = warehouse.set_aside(HOURLY_CHARTS)
    run_concurrently(
        spark,
        lambda: load_messages(warehouse, messages, FIRST_LOAD),
        lambda: downsample_closed_hours(
            warehouse, MAX_TIMESTAMP, messages.filter(is_on_time())
        ),
        lambda: excluded_table.append(messages.filter(~is_on_time()), FIRST_LOAD),
    )
    redraw_charts(warehouse, excluded_table.read())
    points = warehouse.chart_points.read()
    backfilled_hours = get_sensor_hours(excluded_table.read()).withColumn(
        "redrawn", F.lit(True)
    )
    flagged_points = join_lookup(points, backfilled_hours, SENSOR_HOUR, "left")
    return flagged_points.select(
        *points.columns, F.col("redrawn").isNotNull().alias("redrawn")
    )


def lttb_full_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each sensor's full per-second history to 1,000 points for an overview chart."""
    return downsample.overview_chart_points(read_table(spark, data_dir, "sensors"))


def lttb_dashboard_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample the series for each request's sensor name and time range to the chart width."""
    requests, minute_rollups = (
        read_table(spark, data_dir, name)
        for name in ("dashboard_requests", "minute_history")
    )
    return dashboard.thinned_charts(requests, minute_rollups)
