"""Streaming queries. Each replays an input table in arrival order and returns the job's final output."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gaugefold.functions.times import DAY, HOUR, MINUTE, WEEK
from gaugefold.operators.alerts import compute_normal_ranges
from gaugefold.operators.combine import labelled_union
from gaugefold.plans.backfill import backfill_streamed
from gaugefold.plans.ingest import load_messages
from gaugefold.plans.warehouse import Warehouse
from gaugefold.queries.common import FIRST_LOAD, read_stored_messages
from gaugefold.schemas import ROLLUP, SENSOR
from gaugefold.sources.files import materialize
from gaugefold.sources.tables import INPUT_SCHEMAS, read_table, table_path
from gaugefold.streaming import alerts, ingest, windows
from gaugefold.streaming.replay import estimate_batch_count, replay
from gaugefold.streaming.sinks import Queries

_ARRIVAL_COLUMNS = {
    "sensors": "ingest_time",
    "sensor_arrays": "ingest_time",
    "landing_lines": "file_time",
    "change_feed": "written_at",
}
_WINDOWED_JOBS = (
    windows.start_minute_rollup,
    windows.start_rollup_chain,
    windows.start_hourly_charts,
)


def _start_all_windowed(warehouse: Warehouse, messages: DataFrame) -> Queries:
    return [query for start in _WINDOWED_JOBS for query in start(warehouse, messages)]


def _replay_into_warehouse(
    spark: SparkSession,
    data_dir: str,
    name: str,
    start: Callable[[Warehouse, DataFrame], Queries],
    batches: int | None,
) -> Warehouse:
    """Replay a table through a job into a new warehouse. By default, ``batches`` is estimated from the table size."""
    warehouse = Warehouse.fresh(spark)
    path = table_path(data_dir, name)
    arrival_column = _ARRIVAL_COLUMNS[name]
    batches = batches or estimate_batch_count(
        spark, path, windowed=start in (*_WINDOWED_JOBS, _start_all_windowed)
    )
    replay(
        spark,
        path,
        INPUT_SCHEMAS[name],
        arrival_column,
        partial(start, warehouse),
        batches,
    )
    return warehouse


def ingest_files_stream(
    spark: SparkSession, data_dir: str, batches: int | None = None
) -> DataFrame:
    """Ingest CSV lines exactly once as they arrive and return the load statistics for each file."""
    return ingest.read_load_stats(
        _replay_into_warehouse(
            spark, data_dir, "landing_lines", ingest.start_line_loader, batches
        )
    )


def ingest_change_feed_stream(
    spark: SparkSession, data_dir: str, batches: int | None = None
) -> DataFrame:
    """Consume the change feed and keep the latest version of each message."""
    return _replay_into_warehouse(
        spark, data_dir, "change_feed", ingest.start_change_follower, batches
    ).newest_messages.read()


def stream_drop_resends(
    spark: SparkSession, data_dir: str, batches: int | None = None
) -> DataFrame:
    """Deduplicate messages into the raw table, dropping resends but keeping corrections."""
    return read_stored_messages(
        _replay_into_warehouse(
            spark, data_dir, "sensors", ingest.start_resend_filter, batches
        )
    )


def stream_family_load(
    spark: SparkSession, data_dir: str, batches: int | None = None
) -> DataFrame:
    """Compute running totals per sensor family and hour from the array-layout messages."""
    start = partial(
        ingest.start_family_load, master=read_table(spark, data_dir, "sensor_master")
    )
    return _replay_into_warehouse(
        spark, data_dir, "sensor_arrays", start, batches
    ).family_load.read()


def stream_rollup_minute(
    spark: SparkSession, data_dir: str, batches: int | None = None
) -> DataFrame:
    """Aggregate the message stream per sensor and minute, writing each window once when it closes."""
    return (
        _replay_into_warehouse(
            spark, data_dir, "sensors", windows.start_minute_rollup, batches
        )
        .rollups[MINUTE]
        .read()
    )


def stream_rollup_chain(
    spark: SparkSession, data_dir: str, batches: int | None = None
) -> DataFrame:
    """Maintain the hour, day and week rollups from the message stream, each built from the next finer grain."""
    tables = _replay_into_warehouse(
        spark, data_dir, "sensors", windows.start_rollup_chain, batches
    ).rollups
    return labelled_union(
        "grain", {grain.name: tables[grain].read() for grain in (HOUR, DAY, WEEK)}
    )


def stream_lttb_hourly(
    spark: SparkSession, data_dir: str, batches: int | None = None
) -> DataFrame:
    """Store 120 downsampled chart points per sensor as each hourly window closes."""
    return _replay_into_warehouse(
        spark, data_dir, "sensors", windows.start_hourly_charts, batches
    ).chart_points.read()


def stream_backfill(
    spark: SparkSession, data_dir: str, batches: int | None = None
) -> DataFrame:
    """Stream all four grains and the chart points, backfill the messages they skipped, and return their union."""
    warehouse = _replay_into_warehouse(
        spark, data_dir, "sensors", _start_all_windowed, batches
    )
    load_messages(warehouse, read_table(spark, data_dir, "sensors"), FIRST_LOAD)
    backfill_streamed(warehouse)
    points = (
        warehouse.chart_points.read()
        .select(*SENSOR, "reading_time", *["reading"] * 3)
        .toDF(*ROLLUP.names)
    )
    rollups_by_grain = {
        grain.name: table.read() for grain, table in warehouse.rollups.items()
    }
    return labelled_union("grain", rollups_by_grain | {"point": points})


def stream_silence_alerts(
    spark: SparkSession, data_dir: str, batches: int | None = None
) -> DataFrame:
    """Emit an alert when a sensor sends nothing for over ten minutes, and close it when messages resume."""
    return _replay_into_warehouse(
        spark, data_dir, "sensors", alerts.start_silence_watch, batches
    ).silence_alerts.read()


def stream_out_of_range_alerts(
    spark: SparkSession, data_dir: str, batches: int | None = None
) -> DataFrame:
    """Emit an alert for each message with readings outside its sensor's normal range in the hourly history."""
    ranges = materialize(
        compute_normal_ranges(read_table(spark, data_dir, "hour_history")),
        "usual-ranges",
    )
    start = partial(alerts.start_range_watch, ranges=ranges)
    return _replay_into_warehouse(
        spark, data_dir, "sensors", start, batches
    ).range_alerts.read()
