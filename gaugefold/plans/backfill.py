"""Backfills for late-arriving data. Each rewrites only the affected days and leaves job watermarks unchanged.

Days whose raw messages have expired cannot be rebuilt and are skipped. Backfills are idempotent and
safe to rerun after an interruption.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugefold.functions.times import (
    DAY,
    MIN_TIMESTAMP,
    HOUR,
    MAX_TIMESTAMP,
    MINUTE,
    Grain,
    between,
    from_micros,
    in_buckets,
)
from gaugefold.operators.combine import join_lookup
from gaugefold.operators.downsample import compute_hourly_chart_points
from gaugefold.operators.points import SENSOR_HOUR
from gaugefold.operators.rollup import minute_rollup
from gaugefold.plans.charts import CHARTED_UNTIL, POINTS_PER_HOUR
from gaugefold.plans.rollups import build_cascade_jobs
from gaugefold.plans.upkeep import expired_until
from gaugefold.plans.warehouse import (
    HOURLY_CHARTS,
    MINUTE_ROLLUP,
    ROLLUP_CHAIN,
    Warehouse,
)
from gaugefold.schemas import SENSOR
from gaugefold.session import run_concurrently
from gaugefold.sources.partitioned import PartitionedTable, Version
from gaugefold.sources.progress import Reach, read_incremental_rows

_REPAIRED = "repaired"


def backfill(warehouse: Warehouse, arrived_since: datetime | None = None) -> list[date]:
    """Backfill the four rollup tables and the chart points written by the batch jobs; return the rebuilt days.

    If ``arrived_since`` is given, process the messages ingested since then. Otherwise, process those
    consumed by the minute job since the last backfill, regardless of their ``ingest_time``.
    """
    minute_job = build_cascade_jobs(warehouse)[0]
    base_version = minute_job.target.version()
    consumed_offset = minute_job.reach(base_version)
    if arrived_since:
        late = warehouse.raw.read_between("ingest_time", arrived_since, MAX_TIMESTAMP)
    else:
        late = read_incremental_rows(
            warehouse.raw,
            "ingest_time",
            Reach.stored_in(base_version, _REPAIRED),
            consumed_offset,
        )
    days = rebuild_days(warehouse, late)
    if warehouse.chart_points.version().time_mark(CHARTED_UNTIL):
        redraw_charts(warehouse, late)
    if not arrived_since and minute_job.mark():
        minute_job.target.commit(base_version, marks=consumed_offset.marks(_REPAIRED))
    return days


def rebuild_days(warehouse: Warehouse, late: DataFrame) -> list[date]:
    """Rebuild the days and weeks affected by ``late`` messages from the raw table, finest grain first.

    Return the affected days. Rows are rebuilt with the standard rules, and uninitialized jobs are skipped.
    """
    days = warehouse.raw.partitions_of(_filter_repairable(warehouse, late))
    for job in build_cascade_jobs(warehouse):
        if job.mark():
            job.rebuild(days)
    return days


def rebuild_hours(
    warehouse: Warehouse, messages: DataFrame, days: Sequence[date]
) -> None:
    """Rebuild the given days of the hourly table directly from ``messages``, reading only those days."""
    minute_df = minute_rollup(messages.filter(in_buckets("sensed_time", DAY, days)))
    replace(build_cascade_jobs(warehouse)[1], source=minute_df).rebuild(days)


def get_sensor_hours(messages: DataFrame) -> DataFrame:
    """Return the distinct sensor-hour keys, which identify the hourly charts for these messages."""
    return messages.select(
        *SENSOR, HOUR.start("sensed_time").alias("hour_start")
    ).distinct()


def redraw_charts(
    warehouse: Warehouse, late: DataFrame, threshold: int = 120
) -> list[date]:
    """Recompute chart points from the raw table for closed sensor-hours with ``late`` messages; return their days.

    The batch job's latest points-per-hour setting is reused. ``threshold`` is the fallback for a table
    written by a stream.
    """
    chart_table = warehouse.chart_points
    base_version = chart_table.version()
    threshold = base_version.marks.get(POINTS_PER_HOUR, threshold)
    late = _filter_repairable(
        warehouse,
        late,
        base_version.time_mark(CHARTED_UNTIL)
        or _get_last_window_end(chart_table, base_version, HOUR),
    )
    if days := _get_stored_days(warehouse, late):
        sensor_hours_df = get_sensor_hours(late)
        messages = warehouse.raw.read(days).withColumn(
            "hour_start", HOUR.start("sensed_time")
        )
        recomputed_df = compute_hourly_chart_points(
            join_lookup(messages, sensor_hours_df, SENSOR_HOUR, "left_semi"), threshold
        )
        unchanged_df = join_lookup(
            chart_table.read(days, base_version),
            sensor_hours_df,
            SENSOR_HOUR,
            "left_anti",
        )
        chart_table.commit(
            base_version,
            chart_table.stage(unchanged_df.unionByName(recomputed_df)),
            drop=days,
        )
    return days


def backfill_streamed(
    warehouse: Warehouse, arrived_since: datetime | None = None, threshold: int = 120
) -> list[date]:
    """Backfill the output tables of the three windowed streams from each stream's late-message table.

    The raw table must contain the same messages. Only closed windows are rebuilt, so the streams
    can keep running. Return the days rebuilt in any table.
    """

    def read_late_messages(stream_name: str) -> DataFrame:
        return warehouse.set_aside(stream_name).read_between(
            "ingest_time", arrived_since or MIN_TIMESTAMP, MAX_TIMESTAMP
        )

    days_per_stream = run_concurrently(
        warehouse.spark,
        partial(
            _rebuild_streamed_minutes, warehouse, read_late_messages(MINUTE_ROLLUP)
        ),
        partial(_rebuild_streamed_chain, warehouse, read_late_messages(ROLLUP_CHAIN)),
        partial(redraw_charts, warehouse, read_late_messages(HOURLY_CHARTS), threshold),
    )
    return sorted(set().union(*days_per_stream))


def _rebuild_streamed_minutes(warehouse: Warehouse, late: DataFrame) -> list[date]:
    minute_table = warehouse.rollups[MINUTE]
    base_version = minute_table.version()
    cutoff = _get_last_window_end(minute_table, base_version, MINUTE)
    if days := _get_stored_days(warehouse, _filter_repairable(warehouse, late, cutoff)):
        closed_df = warehouse.raw.read(days).filter(
            between("sensed_time", None, cutoff)
        )
        minute_table.commit(
            base_version, minute_table.stage(minute_rollup(closed_df)), drop=days
        )
    return days


def _rebuild_streamed_chain(warehouse: Warehouse, late: DataFrame) -> list[date]:
    *_, day_job, week_job = build_cascade_jobs(warehouse)
    if days := _get_stored_days(
        warehouse, _filter_repairable(warehouse, late, day_job.mark() or MIN_TIMESTAMP)
    ):
        rebuild_hours(warehouse, warehouse.raw.read(days), days)
        day_job.rebuild(days)
        week_job.rebuild(days)
    return days


def _filter_repairable(
    warehouse: Warehouse, late: DataFrame, cutoff: datetime | None = None
) -> DataFrame:
    return late.filter(between("sensed_time", expired_until(warehouse.raw), cutoff))


def _get_stored_days(warehouse: Warehouse, messages: DataFrame) -> list[date]:
    return sorted(
        warehouse.raw.version().partitions.keys()
        & warehouse.raw.partitions_of(messages)
    )


def _get_last_window_end(
    table: PartitionedTable, version: Version, grain: Grain
) -> datetime:
    """Return the end of the last window a stream wrote. Windows close in order, so all earlier ones are closed."""
    if not version.partitions:
        return MIN_TIMESTAMP
    latest_micros = (
        table.read([max(version.partitions)], version)
        .agg(F.unix_micros(F.max(table.time_column)))
        .first()[0]
    )
    return grain.floor(from_micros(latest_micros)) + grain.length
