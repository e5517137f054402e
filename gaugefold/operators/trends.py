"""Time series analytics: rolling aggregates, interpolation, weekly profiles, outliers, ranges and trends.

Rows are first aggregated to one per sensor and minute, hour or day. This bounds the size of each
window partition by the number of time buckets, regardless of a sensor's message volume.
"""

from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugefold.functions.readings import (
    TICKS_PER_UNIT,
    from_ticks,
    pack_readings,
    to_ticks,
)
from gaugefold.functions.text import sensor_family
from gaugefold.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    WEEK,
    day_of_week,
    floor_div,
    hour_of_day,
)
from gaugefold.functions.totals import (
    exact_mean,
    mean_of_totals,
    merge_totals,
    rollup_totals,
    rollup_values,
)
from gaugefold.operators.ranks import exact_quantiles
from gaugefold.schemas import MESSAGE_KEY, SENSOR

_MINUTES_PER_DAY = DAY.length // MINUTE.length


def compute_hourly_averages(hourly_df: DataFrame) -> DataFrame:
    """Return the mean ``avg_value`` per sensor and hour, omitting hours with no non-null values."""
    non_null_df = hourly_df.filter(F.col("avg_value").isNotNull())
    totals_df = non_null_df.groupBy(
        *SENSOR, HOUR.start("sensed_time").alias("sensed_time")
    ).agg(*rollup_totals())
    return totals_df.select(*MESSAGE_KEY, mean_of_totals().alias("avg_value"))


def compute_trailing_rollup(
    minute_df: DataFrame, window_minutes: int = 15
) -> DataFrame:
    """Compute a rollup over the trailing ``window_minutes`` clock minutes for each sensor and minute with data.

    The window is partitioned by sensor and day, with the previous day's last minutes replicated into each
    partition. Sums are differences of running totals, because Spark recomputes a sliding frame for every row.
    """
    minute = F.col("minute")
    totals_df = minute_df.groupBy(
        *SENSOR, MINUTE.number("sensed_time").alias("minute")
    ).agg(*rollup_totals())
    row_day = floor_div(minute, _MINUTES_PER_DAY)
    overlapping_days = F.sequence(
        row_day, floor_div(minute + window_minutes - 1, _MINUTES_PER_DAY)
    )
    window = Window.partitionBy(*SENSOR, "day").orderBy("minute")
    trailing_frame = window.rangeBetween(1 - window_minutes, 0)
    preceding_frame = window.rangeBetween(Window.unboundedPreceding, -window_minutes)
    sum_cols = [
        (
            F.sum(name).over(window) - F.zeroifnull(F.sum(name).over(preceding_frame))
        ).alias(name)
        for name in ("value_sum", "value_count", "source_rows")
    ]
    min_max_cols = [
        agg_fn(name).over(trailing_frame).alias(name)
        for name, agg_fn in (("min_value", F.min), ("max_value", F.max))
    ]
    return (
        totals_df.withColumn("day", F.explode(overlapping_days))
        .select(*SENSOR, "minute", "day", *sum_cols, *min_max_cols)
        .filter(F.col("day") == row_day)
        .select(
            *SENSOR,
            MINUTE.start_of_number(minute).alias("sensed_time"),
            *rollup_values(),
            F.col("source_rows").alias("window_rows"),
        )
    )


def interpolate_gaps(hourly_df: DataFrame, max_gap_hours: int = 6) -> DataFrame:
    """Return hourly averages with gaps of up to ``max_gap_hours`` filled by linear interpolation."""
    window = Window.partitionBy(*SENSOR).orderBy("hour")
    value = F.col("avg_value")
    step = F.col("step")
    distance = F.col("distance")
    with_next_df = (
        compute_hourly_averages(hourly_df)
        .withColumn("hour", HOUR.number("sensed_time"))
        .withColumn("distance", F.lead("hour").over(window) - F.col("hour"))
        .withColumn("next_value", F.lead(value).over(window))
    )
    last_step = F.when(distance - 1 <= max_gap_hours, distance - 1).otherwise(0)
    interpolated_value = exact_mean(
        value * (distance - step) + F.col("next_value") * step, distance
    )
    return with_next_df.withColumn(
        "step", F.explode(F.sequence(F.lit(0), last_step))
    ).select(
        *SENSOR,
        HOUR.start_of_number(F.col("hour") + step).alias("sensed_time"),
        F.when(step > 0, interpolated_value).otherwise(value).alias("avg_value"),
        (step > 0).alias("filled"),
    )


def compute_weekly_profile(hourly_df: DataFrame) -> DataFrame:
    """Aggregate by sensor, day of week and hour of day, including the number of contributing dates."""
    totals_df = hourly_df.groupBy(*SENSOR, HOUR.start("sensed_time").alias("hour")).agg(
        *rollup_totals()
    )
    return (
        totals_df.groupBy(
            *SENSOR,
            day_of_week("hour").alias("day_of_week"),
            hour_of_day("hour").alias("hour_of_day"),
        )
        .agg(F.count("*").alias("days_seen"), *merge_totals())
        .select(*SENSOR, "day_of_week", "hour_of_day", "days_seen", *rollup_values())
    )


def _lower_median(values: Column) -> Column:
    return F.get(F.sort_array(values), F.shiftright(F.size(values) - 1, 1))


def find_outlier_hours(
    hourly_df: DataFrame, mad_threshold: int = 6, min_days: int = 14
) -> DataFrame:
    """Return hours more than ``mad_threshold`` median absolute deviations (MAD) from the median.

    Medians are computed per sensor and hour of day. Each group has one value per day of history,
    so it is small enough to sort as an array.
    """
    values = F.col("days.avg_value")
    stats_df = (
        compute_hourly_averages(hourly_df)
        .groupBy(*SENSOR, hour_of_day("sensed_time"))
        .agg(F.collect_list(F.struct("sensed_time", "avg_value")).alias("days"))
        .filter(F.size("days") >= min_days)
        .withColumn("usual_value", _lower_median(values))
        .withColumn(
            "distances",
            F.transform(values, lambda value: F.abs(value - F.col("usual_value"))),
        )
        .withColumn("usual_deviation", _lower_median(F.col("distances")))
    )
    median = F.col("usual_value")
    mad = F.col("usual_deviation")
    is_outlier = F.when(
        mad > 0, F.abs(F.col("avg_value") - median) > mad * mad_threshold
    )
    return stats_df.select(*SENSOR, F.inline("days"), median, mad).filter(is_outlier)


def rank_daily_ranges(hourly_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` sensor-days by value range (max - min) for each sensor family and week.

    Spark limits each task to its ``top_n`` rows per group before the shuffle, so large families do not cause skew.
    """
    daily_df = hourly_df.groupBy(*SENSOR, DAY.start("sensed_time").alias("day")).agg(
        (F.max("max_value") - F.min("min_value")).alias("swing")
    )
    rank_window = Window.partitionBy("family", "week_start").orderBy(
        F.desc("swing"), "day", *SENSOR
    )
    return (
        daily_df.filter(F.col("swing").isNotNull())
        .withColumns(
            {"family": sensor_family("sensor_name"), "week_start": WEEK.date("day")}
        )
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select(
            "family",
            "week_start",
            "place",
            *SENSOR,
            DAY.date("day").alias("sensed_date"),
            "swing",
        )
    )


def fit_linear_trends(daily_df: DataFrame, origin: date) -> DataFrame:
    """Fit a least-squares line to each sensor's daily averages, with x in days since ``origin``.

    The sums use integer arithmetic, so the fit is independent of row order and a constant series has slope 0.
    """
    sum_type = "decimal(38,0)"
    points_df = daily_df.filter(F.col("avg_value").isNotNull()).select(
        *SENSOR,
        F.datediff(DAY.date("sensed_time"), F.lit(origin)).cast("long").alias("x"),
        to_ticks("avg_value").alias("y"),
    )
    x, y = F.col("x"), F.col("y")
    terms = {"sum_x": x, "sum_y": y, "sum_xx": x * x, "sum_xy": x * y}
    sums_df = points_df.groupBy(*SENSOR).agg(
        F.count("*").alias("point_count"),
        *(F.sum(term.cast(sum_type)).alias(name) for name, term in terms.items()),
    )
    count, (sum_x, sum_y, sum_xx, sum_xy) = F.col("point_count"), map(F.col, terms)
    denominator = count * sum_xx - sum_x * sum_x
    slope = (count * sum_xy - sum_x * sum_y).cast("double") / denominator.cast("double")
    return sums_df.filter(denominator > 0).select(
        *SENSOR,
        count,
        (slope / TICKS_PER_UNIT).alias("slope_per_day"),
        ((sum_y - slope * sum_x) / count / TICKS_PER_UNIT).alias("intercept"),
    )


def daily_percentiles(messages: DataFrame) -> DataFrame:
    """Compute the exact 5th, 50th and 95th percentiles of the readings per sensor and day.

    Limited sensor resolution produces many repeated values. Counting occurrences is therefore faster
    than passing every reading to ``percentile_approx``, and has no approximation error.
    """
    quantiles = {
        "p05": Fraction(5, 100),
        "p50": Fraction(50, 100),
        "p95": Fraction(95, 100),
    }
    group_keys = [*SENSOR, "sensed_date"]
    packed_df = pack_readings(messages).withColumn(
        "sensed_date", DAY.date("sensed_time")
    )
    readings_df = packed_df.select(*group_keys, F.explode("readings").alias("reading"))
    return exact_quantiles(
        readings_df, group_keys, to_ticks("reading"), quantiles
    ).select(
        *group_keys,
        F.col("value_count").alias("reading_count"),
        *(from_ticks(name).alias(name) for name in quantiles),
    )
