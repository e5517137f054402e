"""Streaming ingestion.

Duplicates and corrections can arrive arbitrarily late, so no watermark could bound streaming state.
These jobs are stateless: each batch is compared with the stored rows for the same minutes and names.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugefold.functions.times import MINUTE, SECOND, from_micros
from gaugefold.functions.totals import count_and_sum_columns, list_totals
from gaugefold.operators.messages import deduplicate_messages, newest_changes
from gaugefold.operators.traffic import add_family_load, family_load
from gaugefold.plans.ingest import (
    filter_valid,
    validate_changes,
    validate_lines,
    load_messages,
    exclude_quarantined,
    quarantine_changes,
    store_lines,
    with_lineage_columns,
)
from gaugefold.plans.warehouse import Warehouse
from gaugefold.schemas import LINE_KEY, MESSAGE_KEY, SECOND_COLUMNS
from gaugefold.session import cached, run_concurrently
from gaugefold.sources.csv_lines import read_lines_with_file_metadata, add_line_numbers
from gaugefold.sources.merging import append_missing, merge_into, read_candidate_matches
from gaugefold.sources.partitioned import Watermarks
from gaugefold.sources.synthetic import generate_messages
from gaugefold.streaming.sinks import Queries, start_foreach_batch

_LOAD_METRIC_COLUMNS = (
    "loaded_lines",
    "rejected_lines",
    "reading_count",
    "reading_sum",
)


def _filter_new_lines(warehouse: Warehouse, validated_df: DataFrame) -> DataFrame:
    """Return the validated lines that are not already in the raw table or the quarantine."""
    new_lines = (
        exclude_quarantined(warehouse, validated_df)
        if warehouse.rejected_lines.version().partitions
        else validated_df
    )
    if (base := warehouse.raw.version()).partitions:
        existing_df, _ = read_candidate_matches(
            warehouse.raw, filter_valid(validated_df), base
        )
        new_lines = new_lines.join(
            existing_df.select(*LINE_KEY), list(LINE_KEY), "left_anti"
        )
    return new_lines


def _load_and_record_stats(
    warehouse: Warehouse, lines: DataFrame, batch_marker: Watermarks
) -> None:
    """Record per-file stats, then load the lines. Stats go first because a replay after loading finds no new lines."""
    is_valid = F.col("reason").isNull()
    with cached(validate_lines(lines)) as validated_df:
        file_stats = (
            _filter_new_lines(warehouse, validated_df)
            .withColumn("readings", F.when(is_valid, F.col("readings")))
            .groupBy("file_name", "file_time")
            .agg(
                F.count_if(is_valid).alias("loaded_lines"),
                F.count("reason").alias("rejected_lines"),
                *list_totals(),
            )
        )
        warehouse.file_loads.append(
            file_stats.select("*", *count_and_sum_columns()), batch_marker
        )
        store_lines(warehouse, validated_df)


def start_line_loader(
    warehouse: Warehouse, lines: DataFrame, every: timedelta | None = None
) -> Queries:
    """Load a stream of landed CSV lines exactly once and record per-file load statistics."""

    def write_batch(batch_df: DataFrame, batch_marker: Watermarks) -> None:
        _load_and_record_stats(warehouse, batch_df, batch_marker)

    return [
        start_foreach_batch(
            lines, warehouse.checkpoint("line_loader"), write_batch, every
        )
    ]


def start_file_loader(
    warehouse: Warehouse, folder: str, every: timedelta | None = None
) -> Queries:
    """Like `start_line_loader`, but for CSV files that land in a folder or its subfolders."""

    def write_batch(batch_df: DataFrame, batch_marker: Watermarks) -> None:
        _load_and_record_stats(warehouse, add_line_numbers(batch_df), batch_marker)

    lines = read_lines_with_file_metadata(
        warehouse.spark.readStream.text(folder, recursiveFileLookup=True)
    )
    return [
        start_foreach_batch(
            lines, warehouse.checkpoint("file_loader"), write_batch, every
        )
    ]


def read_load_stats(warehouse: Warehouse) -> DataFrame:
    """Return per-file totals of loaded and rejected lines, and the count and sum of the loaded readings."""
    return (
        warehouse.file_loads.read()
        .groupBy("file_name")
        .agg(*(F.sum(name).alias(name) for name in _LOAD_METRIC_COLUMNS))
    )


def start_change_follower(
    warehouse: Warehouse, changes: DataFrame, every: timedelta | None = None
) -> Queries:
    """Maintain the latest version of each message in the change feed, regardless of arrival order.

    The table is merge-on-read: batches append without reading existing rows, and reads select the latest version.
    """

    def write_batch(batch_df: DataFrame, batch_marker: Watermarks) -> None:
        with cached(validate_changes(batch_df)) as validated_df:
            run_concurrently(
                batch_df.sparkSession,
                lambda: quarantine_changes(warehouse, validated_df),
                lambda: warehouse.newest_messages.append(
                    newest_changes(filter_valid(validated_df)), batch_marker
                ),
            )

    return [
        start_foreach_batch(
            changes, warehouse.checkpoint("change_follower"), write_batch, every
        )
    ]


def start_resend_filter(
    warehouse: Warehouse, messages: DataFrame, every: timedelta | None = None
) -> Queries:
    """Append messages to the raw table, dropping duplicates that differ from an earlier one only in ingest time."""

    def write_batch(batch_df: DataFrame, _: Watermarks) -> None:
        append_missing(
            warehouse.raw,
            with_lineage_columns(deduplicate_messages(batch_df)),
            MESSAGE_KEY,
            also_equal=SECOND_COLUMNS,
        )

    return [
        start_foreach_batch(
            messages, warehouse.checkpoint("resend_filter"), write_batch, every
        )
    ]


def start_family_load(
    warehouse: Warehouse,
    arrays: DataFrame,
    master: DataFrame,
    every: timedelta | None = None,
) -> Queries:
    """Maintain running totals per sensor family and hour from a stream of array-layout messages."""

    def write_batch(batch_df: DataFrame, batch_marker: Watermarks) -> None:
        merge_into(
            warehouse.family_load,
            family_load(batch_df, master),
            add_family_load,
            batch_marker,
        )

    return [
        start_foreach_batch(
            arrays, warehouse.checkpoint("family_load"), write_batch, every
        )
    ]


def start_test_feed(
    warehouse: Warehouse,
    clock: DataFrame,
    master: DataFrame,
    every: timedelta | None = None,
) -> Queries:
    """Load a synthetic message per sensor at the end of each minute, to smoke-test an installation.

    ``clock`` is a stream with a ``timestamp`` for every second, such as Spark's rate source.
    """

    def write_batch(batch_df: DataFrame, batch_marker: Watermarks) -> None:
        min_micros, max_micros = batch_df.agg(
            *(F.unix_micros(agg_fn("timestamp")) for agg_fn in (F.min, F.max))
        ).first()
        if min_micros is None:
            return
        start = MINUTE.floor(from_micros(min_micros) - SECOND.length)
        end = MINUTE.floor(from_micros(max_micros))
        if start < end:
            load_messages(
                warehouse, generate_messages(master, start, end), batch_marker
            )

    return [
        start_foreach_batch(
            clock, warehouse.checkpoint("test_feed"), write_batch, every
        )
    ]
