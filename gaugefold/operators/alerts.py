"""Alert conditions: out-of-range readings and sensor outages."""

from datetime import timedelta
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugefold.functions.readings import (
    from_ticks,
    max_reading,
    min_reading,
    pack_readings,
    to_ticks,
)
from gaugefold.functions.times import Grain, shift_timestamp
from gaugefold.operators.combine import join_lookup
from gaugefold.operators.ranks import exact_quantiles
from gaugefold.schemas import MESSAGE_HEADER, SENSOR


def compute_normal_ranges(
    hourly_rollups: DataFrame, tail: Fraction = Fraction(1, 100)
) -> DataFrame:
    """Compute each sensor's ``low_limit`` and ``high_limit`` from its hourly extremes, trimming the outer ``tail``."""
    extremes = F.array(to_ticks("min_value"), -to_ticks("max_value"))
    exploded = hourly_rollups.select(
        *SENSOR, F.posexplode(extremes).alias("side", "ticks")
    )
    limits = exact_quantiles(
        exploded, [*SENSOR, "side"], F.col("ticks"), {"limit": tail}
    )
    low, high = (
        F.max(F.when(F.col("side") == side, F.col("limit"))) for side in (0, 1)
    )
    ranges = limits.groupBy(*SENSOR).agg(
        from_ticks(low).alias("low_limit"), from_ticks(-high).alias("high_limit")
    )
    return ranges.dropna(subset=["low_limit", "high_limit"])


def find_out_of_range_messages(messages: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return messages with out-of-range readings, with their count and the second at which the first occurs."""
    low = F.col("low_limit")
    high = F.col("high_limit")
    outlier_seconds = F.transform(
        "readings",
        lambda reading, second: F.when((reading < low) | (reading > high), second),
    )
    out_of_range = join_lookup(messages, ranges, SENSOR).filter(
        (min_reading() < low) | (max_reading() > high)
    )
    return (
        pack_readings(out_of_range)
        .withColumn("seconds", F.array_compact(outlier_seconds))
        .select(
            *MESSAGE_HEADER,
            low,
            high,
            F.size("seconds").alias("outside_count"),
            F.array_min("seconds").alias("first_second"),
        )
    )


def compute_activity_spans(messages: DataFrame, timeout: timedelta) -> DataFrame:
    """Return each sensor's ``first_heard`` and ``last_heard`` per time bucket of length ``timeout``.

    An outage cannot fit inside a bucket, so a high-volume sensor reduces to one row per bucket without hiding any.
    """
    buckets = messages.groupBy(
        *SENSOR, Grain("slot", timeout).number("ingest_time").alias("slot")
    )
    return buckets.agg(
        F.min("ingest_time").alias("first_heard"),
        F.max("ingest_time").alias("last_heard"),
    ).drop("slot")


def last_heard(previous_state: DataFrame, spans: DataFrame) -> DataFrame:
    """Return each sensor's latest ingest time across ``previous_state`` and new `compute_activity_spans` output."""
    combined = previous_state.unionByName(spans.drop("first_heard"))
    return combined.groupBy(*SENSOR).agg(F.max("last_heard").alias("last_heard"))


def detect_outage_changes(
    previous_state: DataFrame, spans: DataFrame, timeout: timedelta
) -> DataFrame:
    """Return the outages longer than ``timeout`` that new `compute_activity_spans` output opens or closes.

    ``previous_state`` holds each sensor's `last_heard` before these spans. The current time is the latest
    ingest time of any sensor. An outage that stays open produces no row, so offline sensors add no output.
    """
    last_seen = F.col("last_heard")
    resumed_at = F.col("resumed_at")
    previous_spans = previous_state.withColumns(
        {"first_heard": last_seen, "known_until": last_seen}
    )
    timeline = previous_spans.unionByName(spans, allowMissingColumns=True)
    previous_time, now = (
        df.agg(F.max("last_heard")).scalar() for df in (previous_state, timeline)
    )

    sensor_window = Window.partitionBy(*SENSOR)
    deadline = shift_timestamp(last_seen, timeout)
    was_open = F.col("known_until").isNotNull() & (previous_time > deadline)
    return (
        timeline.withColumn(
            "is_stale", last_seen < F.max("known_until").over(sensor_window)
        )
        .filter(~F.col("is_stale").eqNullSafe(True))
        .withColumn(
            "resumed_at",
            F.lead("first_heard").over(sensor_window.orderBy(last_seen, "known_until")),
        )
        .filter(
            F.when(resumed_at.isNull(), (now > deadline) & ~was_open).otherwise(
                (resumed_at > deadline) | was_open
            )
        )
        .select(*SENSOR, last_seen, resumed_at)
    )
