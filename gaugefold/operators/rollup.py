"""Average, minimum and maximum per sensor and time bucket.

A minute's average is the mean of its readings. A coarser bucket's average is the unweighted mean
of the averages at the next finer grain, because rollup tables do not store counts. Nulls are
ignored, and an all-null bucket still produces a row.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugefold.functions.bits import bit_mask
from gaugefold.functions.text import sensor_family
from gaugefold.functions.times import DAY, HOUR, MINUTE, WEEK, Grain
from gaugefold.functions.totals import (
    count_and_sum_columns,
    exact_mean,
    list_totals,
    mean_of_totals,
    merge_totals,
    reading_totals,
    rollup_totals,
    rollup_values,
)
from gaugefold.operators.combine import join_lookup
from gaugefold.operators.master import get_master_names
from gaugefold.schemas import MESSAGE_KEY, ROLLUP, SENSOR


def roll_up_messages(messages: DataFrame, bucket: Column, *also_by: str) -> DataFrame:
    """Aggregate the readings of wide messages by sensor and ``bucket``; ``source_rows`` counts the messages."""
    totals = messages.groupBy(*SENSOR, bucket.alias("sensed_time"), *also_by).agg(
        *reading_totals()
    )
    return totals.select(*MESSAGE_KEY, *rollup_values(), "source_rows", *also_by)


def roll_up_rows(rows: DataFrame, bucket: Column, *also_by: str) -> DataFrame:
    """Aggregate finer-grained rollups by sensor and ``bucket``; ``source_rows`` counts the input rows."""
    totals = rows.groupBy(*SENSOR, bucket.alias("sensed_time"), *also_by).agg(
        *rollup_totals()
    )
    return totals.select(*MESSAGE_KEY, *rollup_values(), "source_rows", *also_by)


def minute_rollup(messages: DataFrame) -> DataFrame:
    """Build minute rollups from wide messages."""
    return roll_up_messages(messages, MINUTE.start("sensed_time")).select(*ROLLUP.names)


def roll_up_to_grain(rows: DataFrame, grain: Grain) -> DataFrame:
    """Build hourly, daily or weekly rollups from rows at a finer grain."""
    return roll_up_rows(rows, grain.start("sensed_time")).select(*ROLLUP.names)


def hour_rollup(messages: DataFrame) -> DataFrame:
    """Build hourly rollups directly from messages, matching those built from a stored minute table."""
    return roll_up_to_grain(minute_rollup(messages), HOUR)


def require_aligned(rows: DataFrame, grain: Grain) -> DataFrame:
    """Fail whatever job consumes ``rows`` if a ``sensed_time`` is not the start of a bucket."""
    sensed_time = F.col("sensed_time")
    alignment_error = F.raise_error(
        F.concat_ws(" ", F.lit(f"not the start of a {grain.name}:"), sensed_time)
    )
    return rows.withColumn(
        "sensed_time",
        F.when(grain.start(sensed_time) == sensed_time, sensed_time).otherwise(
            alignment_error
        ),
    )


def array_minute_rollup(array_messages: DataFrame, master: DataFrame) -> DataFrame:
    """Build minute rollups from array-layout messages of any length, with sensor names from the master where available."""
    minute = MINUTE.start("sensed_time").alias("sensed_time")
    totals = (
        array_messages.filter(F.size("readings") > 0)
        .groupBy("sensor_id", minute)
        .agg(*list_totals())
    )
    enriched = join_lookup(totals, get_master_names(master), ["sensor_id"], "left")
    return enriched.select(*MESSAGE_KEY, *rollup_values())


def _weighted_rollup_columns(batch_count: Column) -> list[Column | str]:
    return [
        *MESSAGE_KEY,
        *rollup_values(),
        *count_and_sum_columns(),
        batch_count.cast("int").alias("batches"),
    ]


def hour_totals(messages: DataFrame) -> DataFrame:
    """Build hourly rollups weighted by reading count, keeping the count and sum so later batches can be merged."""
    hour = HOUR.start("sensed_time").alias("sensed_time")
    return (
        messages.groupBy(*SENSOR, hour)
        .agg(*reading_totals())
        .select(*_weighted_rollup_columns(F.lit(1)))
    )


def add_hour_totals(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge two `hour_totals` results into one row per sensor and hour."""
    column_mapping = {
        "reading_sum": "value_sum",
        "reading_count": "value_count",
        "batches": "source_rows",
    }
    combined = stored.unionByName(batch).withColumnsRenamed(column_mapping)
    return (
        combined.groupBy(*MESSAGE_KEY)
        .agg(*merge_totals())
        .select(*_weighted_rollup_columns(F.col("source_rows")))
    )


def compute_average_drift(messages: DataFrame) -> DataFrame:
    """Compare the true mean of the readings with the cascaded average of averages, per sensor and day."""
    minute = MINUTE.start("sensed_time").alias("sensed_time")
    totals = messages.groupBy(*SENSOR, minute).agg(*reading_totals())
    totals = totals.withColumn("cascade_avg", mean_of_totals())
    for grain in (HOUR, DAY):
        cascade_avg = exact_mean(F.sum("cascade_avg"), F.count("cascade_avg")).alias(
            "cascade_avg"
        )
        bucket = grain.start("sensed_time").alias("sensed_time")
        totals = totals.groupBy(*SENSOR, bucket).agg(*merge_totals(), cascade_avg)
    return totals.filter(F.col("value_count") > 0).select(
        *SENSOR,
        DAY.date("sensed_time").alias("sensed_date"),
        F.col("value_count").alias("reading_count"),
        mean_of_totals().alias("true_avg"),
        "cascade_avg",
        (F.col("cascade_avg") - mean_of_totals()).alias("drift"),
    )


def local_day_rollup(hourly_rollups: DataFrame, time_zone: str) -> DataFrame:
    """Aggregate hourly rollups by calendar day in ``time_zone``, where a day may have 23 or 25 hours."""
    local_midnight = DAY.start(F.from_utc_timestamp("sensed_time", time_zone)).alias(
        "midnight"
    )
    # A day spans fewer than 64 hours, so a bitmask can count distinct hours in the same pass.
    hour_bit = bit_mask(F.pmod(HOUR.number("sensed_time"), 64))
    hours_present = F.bit_count(F.bit_or(hour_bit)).alias("hours_present")
    daily_totals = hourly_rollups.groupBy(*SENSOR, local_midnight).agg(
        *rollup_totals(), hours_present
    )
    return daily_totals.select(
        *SENSOR,
        DAY.date("midnight").alias("local_date"),
        F.to_utc_timestamp("midnight", time_zone).alias("day_start"),
        "hours_present",
        *rollup_values(),
    )


def family_day_rollup(hourly_rollups: DataFrame, master: DataFrame) -> DataFrame:
    """Aggregate hourly rollups by day and sensor family from the master, dropping IDs not in the master.

    Rows are pre-aggregated by ID and day before the join, which also gives the distinct ID count.
    """
    day = DAY.date("sensed_time").alias("sensed_date")
    daily_totals = hourly_rollups.groupBy("sensor_id", day).agg(*rollup_totals())
    families = get_master_names(master).select(
        "sensor_id", sensor_family("sensor_name").alias("family")
    )
    return (
        daily_totals.join(families, "sensor_id")
        .groupBy("family", "sensed_date")
        .agg(*merge_totals(), F.count("*").alias("sensor_ids"))
        .select(
            "family",
            "sensed_date",
            "sensor_ids",
            F.col("source_rows").alias("hour_rows"),
            *rollup_values(),
        )
    )


def roll_up_weeks_from_all_grains(
    messages: DataFrame, history: Mapping[Grain, DataFrame]
) -> DataFrame:
    """Build weekly rollups over the full history, including periods retained only at minute, hour or day grain."""
    minutes = minute_rollup(messages).unionByName(history[MINUTE])
    hours = roll_up_to_grain(minutes, HOUR).unionByName(history[HOUR])
    days = roll_up_to_grain(hours, DAY).unionByName(history[DAY])
    return roll_up_rows(days, WEEK.start("sensed_time")).withColumnRenamed(
        "source_rows", "day_rows"
    )
