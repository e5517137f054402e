"""Rollups and chart points from the live message stream, each written once when its window closes.

A window closes when the watermark (the maximum sensed time so far, minus the allowed delay) passes
its end. Late and future-dated messages are routed to a side output for backfill before they can be
dropped by the watermark or advance it prematurely.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gaugefold.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    WEEK,
    from_micros,
    shift_timestamp,
)
from gaugefold.functions.totals import reading_totals, rollup_totals, rollup_values
from gaugefold.operators.downsample import downsample_hours
from gaugefold.operators.points import pack_minute_readings
from gaugefold.operators.rollup import require_aligned
from gaugefold.operators.schedule import ALLOWED_DELAY, is_on_time
from gaugefold.plans.rollups import build_cascade_jobs
from gaugefold.plans.warehouse import (
    HOURLY_CHARTS,
    MINUTE_ROLLUP,
    ROLLUP_CHAIN,
    Warehouse,
)
from gaugefold.schemas import SENSOR
from gaugefold.session import cached
from gaugefold.sources.partitioned import Watermarks
from gaugefold.streaming.sinks import (
    Queries,
    append_closed_windows,
    start_foreach_batch,
)

# Spark's watermark starts at 1970 and would drop older rows, so event times are shifted forward by this
# offset. It is a whole number of weeks to preserve window alignment, and large enough to cover year 1.
_EVENT_TIME_OFFSET = timedelta(weeks=103_000)


def _format_duration(duration: timedelta) -> str:
    return f"{duration // timedelta(seconds=1)} seconds"


def _filter_on_time(messages: DataFrame, delay: timedelta) -> DataFrame:
    shifted_cols = {
        name: shift_timestamp(name, _EVENT_TIME_OFFSET)
        for name in ("sensed_time", "ingest_time")
    }
    return (
        messages.filter(is_on_time(delay))
        .withColumns(shifted_cols)
        .withWatermark("sensed_time", _format_duration(delay))
    )


def _start_side_output(
    warehouse: Warehouse,
    job_name: str,
    messages: DataFrame,
    delay: timedelta,
    every: timedelta | None,
) -> StreamingQuery:
    side_output_df = messages.filter(~is_on_time(delay))
    return start_foreach_batch(
        side_output_df,
        warehouse.checkpoint(f"{job_name}_set_aside"),
        warehouse.set_aside(job_name).append,
        every,
    )


def _aggregate_minute_windows(on_time_df: DataFrame) -> DataFrame:
    windows = on_time_df.groupBy(
        *SENSOR, F.window("sensed_time", _format_duration(MINUTE.length))
    )
    return windows.agg(*reading_totals()).select(*SENSOR, "window", *rollup_values())


def _restore_sensed_time(windows: DataFrame) -> DataFrame:
    return windows.withColumn(
        "sensed_time", shift_timestamp("window.start", -_EVENT_TIME_OFFSET)
    )


def start_minute_rollup(
    warehouse: Warehouse,
    messages: DataFrame,
    every: timedelta | None = None,
    delay: timedelta = ALLOWED_DELAY,
) -> Queries:
    """Append each sensor's closed minute windows to the minute rollup table."""
    job_name = MINUTE_ROLLUP

    def write_batch(batch_df: DataFrame, batch_marker: Watermarks) -> None:
        append_closed_windows(
            warehouse.rollups[MINUTE],
            require_aligned(_restore_sensed_time(batch_df), MINUTE),
            batch_marker,
        )

    return [
        start_foreach_batch(
            _aggregate_minute_windows(_filter_on_time(messages, delay)),
            warehouse.checkpoint(job_name),
            write_batch,
            every,
        ),
        _start_side_output(warehouse, job_name, messages, delay, every),
    ]


def start_rollup_chain(
    warehouse: Warehouse,
    messages: DataFrame,
    every: timedelta | None = None,
    delay: timedelta = ALLOWED_DELAY,
) -> Queries:
    """Keep the hour, day and week rollup tables up to date.

    Minute windows feed hour windows, so the state never holds more than the open hour. Days and
    weeks are computed by the batch rollup jobs, which run whenever the watermark passes midnight.
    A sentinel row with no sensor signals each day boundary, even if no hour window ends there.
    """
    job_name = ROLLUP_CHAIN
    on_time_df = _filter_on_time(messages, delay)
    hourly_df = (
        _aggregate_minute_windows(on_time_df)
        .groupBy(*SENSOR, F.window("window", _format_duration(HOUR.length)))
        .agg(*rollup_totals())
        .select(*SENSOR, "window", *rollup_values())
    )
    sentinel_df = on_time_df.groupBy(
        F.window(
            "sensed_time", _format_duration(WEEK.length), _format_duration(DAY.length)
        )
    ).count()
    downstream_jobs = [
        job for job in build_cascade_jobs(warehouse) if job.rules.grain in (DAY, WEEK)
    ]

    def write_batch(batch_df: DataFrame, batch_marker: Watermarks) -> None:
        is_sentinel = F.col("count").isNotNull()
        with cached(batch_df):
            has_rows, last_midnight = batch_df.agg(
                F.count("*") > 0,
                F.unix_micros(
                    F.max(
                        F.when(
                            is_sentinel,
                            shift_timestamp("window.end", -_EVENT_TIME_OFFSET),
                        )
                    )
                ),
            ).first()
            if has_rows:
                warehouse.rollups[HOUR].append(
                    require_aligned(
                        _restore_sensed_time(batch_df.filter(~is_sentinel)), HOUR
                    ),
                    batch_marker,
                )
        if last_midnight is not None:
            for downstream_job in downstream_jobs:
                downstream_job.run(from_micros(last_midnight))

    return [
        start_foreach_batch(
            hourly_df.unionByName(sentinel_df, allowMissingColumns=True),
            warehouse.checkpoint(job_name),
            write_batch,
            every,
        ),
        _start_side_output(warehouse, job_name, messages, delay, every),
    ]


def start_hourly_charts(
    warehouse: Warehouse,
    messages: DataFrame,
    every: timedelta | None = None,
    delay: timedelta = ALLOWED_DELAY,
    threshold: int = 120,
) -> Queries:
    """Append each sensor's closed hour windows to the chart table, downsampled to ``threshold`` points.

    The state holds a fixed-size row per sensor and minute, not the messages themselves.
    """
    job_name = HOURLY_CHARTS
    packed_df = pack_minute_readings(
        _filter_on_time(messages, delay),
        F.window("sensed_time", _format_duration(HOUR.length)),
    ).drop("window")

    def write_batch(batch_df: DataFrame, batch_marker: Watermarks) -> None:
        first_second = F.col("first_second") - _EVENT_TIME_OFFSET // SECOND.length
        restored_df = batch_df.withColumns(
            {
                "hour_start": shift_timestamp("hour_start", -_EVENT_TIME_OFFSET),
                "first_second": first_second,
            }
        )
        append_closed_windows(
            warehouse.chart_points,
            downsample_hours(restored_df, threshold),
            batch_marker,
        )

    return [
        start_foreach_batch(
            packed_df, warehouse.checkpoint(job_name), write_batch, every
        ),
        _start_side_output(warehouse, job_name, messages, delay, every),
    ]
