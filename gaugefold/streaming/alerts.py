"""Alerts raised from the live message stream."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugefold.operators.alerts import (
    compute_activity_spans,
    last_heard,
    find_out_of_range_messages,
    detect_outage_changes,
)
from gaugefold.plans.warehouse import Warehouse
from gaugefold.schemas import LAST_SEEN, SENSOR
from gaugefold.session import cached
from gaugefold.sources.merging import merge_into
from gaugefold.sources.partitioned import Watermarks
from gaugefold.streaming.sinks import Queries, start_foreach_batch


def start_range_watch(
    warehouse: Warehouse,
    messages: DataFrame,
    ranges: DataFrame,
    every: timedelta | None = None,
) -> Queries:
    """Append an alert for each out-of-range message. Every batch reads ``ranges`` (see `compute_normal_ranges`)."""

    def write_batch(batch_df: DataFrame, batch_marker: Watermarks) -> None:
        warehouse.range_alerts.append(
            find_out_of_range_messages(batch_df, ranges), batch_marker
        )

    return [
        start_foreach_batch(
            messages, warehouse.checkpoint("range_watch"), write_batch, every
        )
    ]


def _close_alerts(stored: DataFrame, changes: DataFrame) -> DataFrame:
    return (
        stored.unionByName(changes)
        .groupBy(*LAST_SEEN.names)
        .agg(F.max("resumed_at").alias("resumed_at"))
    )


def start_silence_watch(
    warehouse: Warehouse,
    messages: DataFrame,
    every: timedelta | None = None,
    patience: timedelta = timedelta(minutes=10),
) -> Queries:
    """Open an alert when a sensor is inactive for longer than ``patience``, and close it when the sensor resumes.

    Inactivity is measured in ingest time, not wall-clock time. Alerts are committed before the
    last-seen table is updated, so a replayed batch either detects the same outages or is skipped.
    """

    def write_batch(batch_df: DataFrame, batch_marker: Watermarks) -> None:
        last_seen_df = warehouse.last_heard.read()
        with cached(compute_activity_spans(batch_df, patience)) as spans:
            merge_into(
                warehouse.silence_alerts,
                detect_outage_changes(last_seen_df, spans, patience),
                _close_alerts,
                batch_marker,
            )
            warehouse.last_heard.overwrite(last_heard(last_seen_df, spans))
        warehouse.last_heard.purge()

    arrivals = messages.select(*SENSOR, "ingest_time")
    return [
        start_foreach_batch(
            arrivals, warehouse.checkpoint("silence_watch"), write_batch, every
        )
    ]
