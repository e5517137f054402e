"""Forecasts of each sensor's hourly average based on daily and weekly seasonality.

The model is the median for each hour of the day, split by weekday and weekend. Medians are robust
to outliers and fault codes, and using two day types leaves enough samples for each median: on
held-out weeks this outperforms a median per day of the week, and adding a trend does not help.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugefold.functions.times import HOUR, between, day_of_week, hour_of_day, instant
from gaugefold.operators.trends import compute_hourly_averages
from gaugefold.schemas import MESSAGE_KEY, SENSOR

_HOURS_PER_WEEK = 168
_WEEKEND_DAYS = (0, 6)


def _seasonal_slot(time_column: str) -> Column:
    """Encode the hour and day type as ``2 * hour_of_day + is_weekend``."""
    return hour_of_day(time_column) * 2 + day_of_week(time_column).isin(
        *_WEEKEND_DAYS
    ).cast("int")


def fit_seasonal_patterns(
    hourly_rollups: DataFrame, until: datetime, min_values: int = _HOURS_PER_WEEK
) -> DataFrame:
    """Fit the ``pattern`` and overall ``level`` of each sensor with enough hourly values before ``until``.

    Each slot's median receives at most one value per day, regardless of the sensor's message volume.
    """
    averages = compute_hourly_averages(
        hourly_rollups.filter(between("sensed_time", None, HOUR.floor(until)))
    )
    slot_medians = averages.groupBy(
        *SENSOR, _seasonal_slot("sensed_time").alias("slot")
    ).agg(
        F.median(F.col("avg_value").cast("double")).alias("usual"),
        F.count("*").alias("values"),
    )
    patterns = slot_medians.groupBy(*SENSOR).agg(
        F.map_from_entries(F.collect_list(F.struct("slot", "usual"))).alias("pattern"),
        F.median("usual").alias("level"),
        F.sum("values").alias("values"),
    )
    return patterns.filter(F.col("values") >= min_values).drop("values")


def predict(
    patterns: DataFrame, start: datetime, horizon: int = _HOURS_PER_WEEK
) -> DataFrame:
    """Return each sensor's ``predicted`` value for ``horizon`` hours from ``start``.

    An hour with no history for its day type falls back to the other day type, then to the overall level.
    """
    first_hour = HOUR.number(instant(start))
    slot = _seasonal_slot("sensed_time")
    estimates = (F.try_element_at("pattern", key) for key in (slot, slot.bitwiseXOR(1)))
    return (
        patterns.withColumn(
            "hour", F.explode(F.sequence(first_hour, first_hour + horizon - 1))
        )
        .withColumn("sensed_time", HOUR.start_of_number(F.col("hour")))
        .select(*MESSAGE_KEY, F.coalesce(*estimates, "level").alias("predicted"))
    )


def forecast_with_actuals(
    hourly_rollups: DataFrame, start: datetime, horizon: int = _HOURS_PER_WEEK
) -> DataFrame:
    """Forecast using only the hours before ``start`` and join the ``actual`` values."""
    start = HOUR.floor(start)
    actuals = compute_hourly_averages(
        hourly_rollups.filter(
            between("sensed_time", start, start + horizon * HOUR.length)
        )
    )
    forecast = predict(fit_seasonal_patterns(hourly_rollups, start), start, horizon)
    return forecast.join(
        actuals.withColumnRenamed("avg_value", "actual"), list(MESSAGE_KEY), "left"
    )
