"""Queries for sensor baselines, drift, clustering, forecasting and anomaly detection."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gaugefold.functions.times import utc
from gaugefold.models import baselines, day_shapes, faults, forecast
from gaugefold.operators import trends
from gaugefold.sources.tables import read_table


def baseline_sigma_clipped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's mean and standard deviation, sigma-clipped to exclude spikes and fault codes."""
    return baselines.compute_clipped_baselines(read_table(spark, data_dir, "sensors"))


def sensor_drift_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each sensor's daily averages to detect slow drift."""
    return trends.fit_linear_trends(
        read_table(spark, data_dir, "day_history"), date(2024, 1, 1)
    )


def cluster_day_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the sensors into up to four clusters by the shape of their daily profile."""
    return day_shapes.cluster_shapes(read_table(spark, data_dir, "hour_history"))


def forecast_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-week forecast of each sensor's hourly average alongside the actual values."""
    return forecast.forecast_with_actuals(
        read_table(spark, data_dir, "hour_history"), utc("2024-12-12")
    )


def fault_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every message for level shifts, spikes, noise, frozen values and dropouts."""
    return faults.fit_and_score_messages(read_table(spark, data_dir, "sensors"))
