"""Data quality checks for raw and rollup data. Parquet enforces no constraints, so these report violations."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugefold.functions.bits import bit_mask, highest_set_bit
from gaugefold.functions.columns import with_columns_evaluated_once
from gaugefold.functions.readings import pack_readings, reading_count, seconds_mask
from gaugefold.functions.text import is_storable_name
from gaugefold.functions.times import DAY, HOUR, MINUTE, Grain, between, instant
from gaugefold.operators.master import get_master_ids
from gaugefold.schemas import (
    MESSAGE_HEADER,
    READINGS_PER_MESSAGE,
    ROLLUP_VALUES,
    SENSOR,
)

_MINUTES_PER_HOUR = HOUR.length // MINUTE.length


def require_keys(messages: DataFrame) -> DataFrame:
    """Add a lazy check that fails the consuming job if an ID, name or timestamp is null."""
    checks = {
        name: F.coalesce(name, F.raise_error(f"{name} must not be null"))
        for name in MESSAGE_HEADER
    }
    return messages.withColumns(checks)


def compute_raw_quality_metrics(messages: DataFrame) -> DataFrame:
    """Count missing readings, timestamp anomalies, invalid names and exact duplicates per day."""
    name = F.col("sensor_name")
    occurrences = F.col("count")
    checks = {
        "empty_messages": F.col("present") == 0,
        "off_minute": MINUTE.start("sensed_time") != F.col("sensed_time"),
        "early_arrivals": F.col("ingest_time") < F.col("sensed_time"),
        "bad_names": ~is_storable_name(name)
        | name.startswith(" ")
        | name.endswith(" "),
    }
    grouped = pack_readings(messages.withColumn("present", reading_count())).groupBy(
        *MESSAGE_HEADER, "present", "readings"
    )
    return (
        grouped.count()
        .groupBy(DAY.date("sensed_time").alias("sensed_date"))
        .agg(
            F.sum(occurrences).alias("messages"),
            F.sum(occurrences * (READINGS_PER_MESSAGE - F.col("present"))).alias(
                "null_readings"
            ),
            *(
                F.sum(occurrences * condition.cast("int")).alias(metric)
                for metric, condition in checks.items()
            ),
            F.sum(occurrences - 1).alias("exact_copies"),
        )
    )


def find_rollup_violations(rollups: DataFrame, grain: Grain) -> DataFrame:
    """Validate a rollup table and return one row per sensor, bucket and violated rule."""
    avg_value, min_value, max_value = map(F.col, ROLLUP_VALUES)
    null_count = sum(
        value.isNull().cast("int") for value in (avg_value, min_value, max_value)
    )
    bucket = grain.start("sensed_time")
    violation_counts = {
        "unaligned": F.count_if(F.col("sensed_time") != bucket),
        "repeated": F.when(F.count("*") > 1, F.count("*")).otherwise(0),
        "disordered": F.count_if(
            (min_value > avg_value) | (avg_value > max_value) | (min_value > max_value)
        ),
        "half_null": F.count_if(null_count.between(1, 2)),
    }
    return (
        rollups.groupBy(*SENSOR, bucket.alias("bucket"))
        .agg(*(count.alias(rule) for rule, count in violation_counts.items()))
        .unpivot([*SENSOR, "bucket"], list(violation_counts), "rule", "bad_rows")
        .filter(F.col("bad_rows") > 0)
    )


def find_reporting_gaps(messages: DataFrame) -> DataFrame:
    """Find runs of missing minutes between each sensor's messages.

    Each hour's minutes are packed into a bitmask before the shuffle, so even the busiest sensor
    contributes only one row per hour to the window function that links its hours.
    """
    minute = MINUTE.number("sensed_time")
    minute_of_hour = F.pmod(minute, _MINUTES_PER_HOUR)
    hourly_masks = messages.groupBy(
        *SENSOR, (minute - minute_of_hour).alias("base")
    ).agg(F.bit_or(bit_mask(minute_of_hour)).alias("mask"))

    base, mask = F.col("base"), F.col("mask")
    last_minute_before_hour = F.lag(base + highest_set_bit(mask)).over(
        Window.partitionBy(*SENSOR).orderBy("base")
    )
    run_start_mask = mask.bitwiseAND(F.bitwise_not(F.shiftleft(mask, 1)))
    slots = F.sequence(F.lit(0), F.lit(_MINUTES_PER_HOUR - 1))
    run_start_slots = F.explode(
        F.filter(slots, lambda slot: F.getbit(run_start_mask, slot) == 1)
    )

    prev_minute_in_hour = base + F.nullif(
        highest_set_bit(mask.bitwiseAND(bit_mask(F.col("slot")) - 1)), F.lit(-1)
    )
    gap_start = F.coalesce(prev_minute_in_hour, F.col("earlier_hour")) + 1
    gap_end = base + F.col("slot")
    return (
        hourly_masks.withColumn("earlier_hour", last_minute_before_hour)
        .withColumn("slot", run_start_slots)
        .filter(gap_end > gap_start)
        .select(
            *SENSOR,
            MINUTE.start_of_number(gap_start).alias("gap_start"),
            MINUTE.start_of_number(gap_end).alias("gap_end"),
            (gap_end - gap_start).alias("missing_minutes"),
        )
    )


def compute_hourly_coverage(
    master: DataFrame, messages: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Count the minutes and seconds reported per master sensor ID and hour, from ``start`` up to ``end``."""
    start, end = HOUR.floor(start), HOUR.ceil(end)
    if start >= end:
        raise ValueError("the period must end after it starts")
    observed = (
        with_columns_evaluated_once(
            messages.filter(between("sensed_time", start, end)), seconds=seconds_mask()
        )
        .groupBy("sensor_id", MINUTE.start("sensed_time").alias("minute"))
        .agg(F.bit_or("seconds").alias("seconds"))
        .groupBy("sensor_id", HOUR.number("minute").alias("hour"))
        .agg(
            F.count("*").alias("minutes_present"),
            F.sum(F.bit_count("seconds")).alias("seconds_present"),
        )
    )
    hours = F.sequence(HOUR.number(instant(start)), HOUR.number(instant(end)) - 1)
    expected = get_master_ids(master).withColumn("hour", F.explode(hours))
    return expected.join(observed, ["sensor_id", "hour"], "left").select(
        "sensor_id",
        HOUR.start_of_number(F.col("hour")).alias("hour_start"),
        *(
            F.zeroifnull(name).cast("int").alias(name)
            for name in ("minutes_present", "seconds_present")
        ),
    )
