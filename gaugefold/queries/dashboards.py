"""Dashboard queries: lookups, summaries, smoothed and gap-filled series, profiles and outliers."""

from pyspark.sql import DataFrame, SparkSession

from gaugefold.functions.times import utc
from gaugefold.operators import dashboard, inventory, points, trends
from gaugefold.sources.by_name import NameOrderedCopy, estimate_bucket_count
from gaugefold.sources.files import Folder, work_folder
from gaugefold.sources.tables import read_table, table_path


def lookup_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the messages for selective reads by sensor name, and resolve each requested name to its sensor IDs."""
    bucket_count = estimate_bucket_count(
        Folder(spark, table_path(data_dir, "sensors")).size()
    )
    ordered_copy = NameOrderedCopy.write(
        read_table(spark, data_dir, "sensors"),
        work_folder(spark, "by-name"),
        bucket_count,
    )
    return ordered_copy.resolve(read_table(spark, data_dir, "dashboard_requests"))


def dashboard_range_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average, minimum and maximum reading for each request's sensor name and time range."""
    requests, messages = (
        read_table(spark, data_dir, name) for name in ("dashboard_requests", "sensors")
    )
    return dashboard.range_summaries(requests, messages)


def dashboard_grain_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's series at the finest grain (minute, hour or day) that fits the chart width."""
    requests, minute_rollups = (
        read_table(spark, data_dir, name)
        for name in ("dashboard_requests", "minute_history")
    )
    return dashboard.grain_series(requests, minute_rollups)


def latest_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's latest reading and its age, for the current-value dashboard."""
    return points.get_latest_readings(
        read_table(spark, data_dir, "sensors"), utc("2025-01-06 02:00")
    )


def preview_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview ten arbitrary rows from the raw table and each stored grain, to check that data is arriving."""
    table_names = ("sensors", "minute_history", "hour_history", "day_history")
    return inventory.preview_keys(
        {name: read_table(spark, data_dir, name) for name in table_names}
    )


def top_daily_swings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten sensor-days with the widest value range per sensor family and week."""
    return trends.rank_daily_ranges(read_table(spark, data_dir, "hour_history"))


def minute_moving_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth the minute series with a trailing 15-minute average, minimum and maximum."""
    return trends.compute_trailing_rollup(read_table(spark, data_dir, "minute_history"))


def hour_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill gaps of up to six hours in the hourly series by linear interpolation."""
    return trends.interpolate_gaps(read_table(spark, data_dir, "hour_history"))


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's weekly profile: average, minimum and maximum by day of week and hour."""
    return trends.compute_weekly_profile(read_table(spark, data_dir, "hour_history"))


def hourly_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hourly averages that are outliers relative to the sensor's median for that hour of day."""
    return trends.find_outlier_hours(read_table(spark, data_dir, "hour_history"))


def approx_daily_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the nearest-rank 5th, 50th and 95th percentiles of each sensor's readings per day."""
    return trends.daily_percentiles(read_table(spark, data_dir, "sensors"))
