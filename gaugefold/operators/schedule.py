"""Backlog and late-arriving data analysis for the rollup schedule."""

from collections.abc import Mapping
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugefold.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    ROLLUP_GRAINS,
    SECOND,
    WEEK,
    Grain,
    between,
    elapsed,
    from_micros,
    instant,
    shift_timestamp,
    utc,
)
from gaugefold.functions.totals import reading_totals, rollup_values
from gaugefold.operators.combine import labelled_union
from gaugefold.operators.rollup import roll_up_rows
from gaugefold.operators.rules import LegacyRules, StandardRules
from gaugefold.schemas import MESSAGE_KEY, SENSOR

# Default watermark in the progress table for a job that has never run.
INITIAL_WATERMARK = utc("1901-10-10")

# Delay between a bucket's end and its job run: one minute past the hour, 00:10, and Monday 02:00.
RUN_DELAYS = {
    HOUR: timedelta(minutes=1),
    DAY: timedelta(minutes=10),
    WEEK: timedelta(hours=26),
}

# Maximum delay from sensed time to ingest time for a message to be included in the windowed streams.
ALLOWED_DELAY = timedelta(minutes=10)


def is_on_time(delay: timedelta = ALLOWED_DELAY) -> Column:
    """Check whether a message arrives at or after its sensed time, and within ``delay`` of it."""
    return F.col("ingest_time").between(
        F.col("sensed_time"), shift_timestamp("sensed_time", delay)
    )


def misses_run(grain: Grain) -> Column:
    """Check whether a message arrives at or after the scheduled run for its bucket."""
    return F.col("ingest_time") >= shift_timestamp(
        grain.end("sensed_time"), RUN_DELAYS[grain]
    )


def get_latest_watermarks(progress: DataFrame) -> dict[Grain, datetime]:
    """Return the latest watermark per rollup grain from the progress table, omitting grains without one."""
    agg_exprs = [
        F.unix_micros(F.max(F.when(F.col("grain") == grain.name, F.col("rolled_at"))))
        for grain in ROLLUP_GRAINS
    ]
    watermarks = zip(ROLLUP_GRAINS, progress.agg(*agg_exprs).first())
    return {
        grain: from_micros(micros) for grain, micros in watermarks if micros is not None
    }


def compute_backlog(
    progress: DataFrame, sources: Mapping[Grain, DataFrame], as_of: datetime
) -> DataFrame:
    """Return one row per grain with its watermarks and the backlog that a run at ``as_of`` would process."""
    watermarks = get_latest_watermarks(progress)
    backlog_by_grain = {}
    for grain, source in sources.items():
        rules = StandardRules(grain)
        last_watermark = watermarks.get(grain, INITIAL_WATERMARK)
        next_watermark = rules.next_mark(as_of)
        pending_rows = source.filter(
            between(rules.clock, grain.ceil(last_watermark), next_watermark)
        )
        backlog_by_grain[grain.name] = (
            pending_rows.groupBy(grain.start(rules.clock).alias("bucket"))
            .count()
            .agg(
                instant(last_watermark).alias("last_mark"),
                instant(next_watermark).alias("next_mark"),
                F.zeroifnull(F.sum("count")).alias("pending_rows"),
                F.count("*").alias("pending_buckets"),
                F.min("bucket").alias("oldest_bucket"),
            )
        )
    report = labelled_union("grain", backlog_by_grain)
    report_with_counts = report.join(progress.groupBy("grain").count(), "grain", "left")
    return report_with_counts.select(
        "grain", F.zeroifnull("count").alias("marks"), *report.columns[1:]
    )


def simulate_scheduled_hours(messages: DataFrame) -> DataFrame:
    """Compute the hourly table that the scheduled jobs would produce, in one pass instead of run by run.

    The minute job writes one row per sensed minute and ingest minute. The hourly job reads only
    the rows that arrived before it ran.
    """
    minute_rollups = (
        messages.filter(~misses_run(HOUR))
        .groupBy(
            *SENSOR,
            MINUTE.start("sensed_time").alias("sensed_time"),
            MINUTE.start("ingest_time"),
        )
        .agg(*reading_totals())
        .select(*MESSAGE_KEY, *rollup_values())
    )
    return roll_up_rows(minute_rollups, HOUR.start("sensed_time")).withColumnRenamed(
        "source_rows", "minute_rows"
    )


def build_late_messages_report(messages: DataFrame) -> DataFrame:
    """Report how many messages missed each scheduled job and the maximum delay, per sensor and day."""
    return messages.groupBy(*SENSOR, DAY.date("sensed_time").alias("sensed_date")).agg(
        F.count("*").alias("messages"),
        *(
            F.count_if(misses_run(grain)).alias(f"missed_{grain.name}")
            for grain in RUN_DELAYS
        ),
        F.max(elapsed("sensed_time", "ingest_time", SECOND.length)).alias(
            "max_delay_seconds"
        ),
    )


def legacy_run_time(grain: Grain, written_at: Column, start: datetime) -> Column:
    """Return the time at which the legacy job processes a row available from ``written_at``, or null if it never does.

    Jobs run on schedule from ``start``. Each bucket is processed only once, by the first run at or
    after the bucket's start, so rows written after that run are lost.
    """
    rules = LegacyRules(grain)
    schedule = replace(grain, origin=grain.origin + RUN_DELAYS.get(grain, timedelta()))
    run_time = schedule.next_start(
        F.greatest(rules.alignment.start(rules.clock), instant(start))
    )
    return F.when(written_at <= run_time, run_time)


def simulate_legacy_runs(df: DataFrame, grain: Grain, start: datetime) -> DataFrame:
    """Compute the rows appended by all legacy runs of one grain in a single pass; see `legacy_run_time`.

    ``df`` holds either messages or the finer grain's output, where ``rolled_at`` is each row's write time.
    """
    run_time = legacy_run_time(
        grain, F.col("ingest_time" if grain == MINUTE else "rolled_at"), start
    )
    return LegacyRules(grain).roll_up(df.filter(run_time.isNotNull()), run_time)


def compute_schedule_coverage(messages: DataFrame, legacy_start: datetime) -> DataFrame:
    """Count the messages per day that scheduled jobs include in the rollup tables, under standard and legacy rules.

    Each job reads only what the finer-grained job processed. Under the standard rules, all messages reach
    the minute table, and those that reach the hourly table also reach the daily and weekly tables.
    """
    written_at = F.col("ingest_time")
    count_exprs = [F.count_if(~misses_run(HOUR)).alias("in_hour_day_and_week")]
    for grain in ROLLUP_GRAINS:
        written_at = legacy_run_time(grain, written_at, legacy_start)
        count_exprs.append(F.count(written_at).alias(f"in_legacy_{grain.name}"))
    return messages.groupBy(DAY.date("sensed_time").alias("sensed_date")).agg(
        F.count("*").alias("messages"), *count_exprs
    )
