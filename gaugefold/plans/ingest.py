"""Ingest messages into the raw table from each supported input format.

Invalid records are written to a quarantine table with a rejection reason and never fail a load.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugefold.functions.readings import pack_readings, unpack_readings
from gaugefold.functions.times import HOUR, MINUTE
from gaugefold.operators.combine import isin_pushdown_filter, join_lookup
from gaugefold.operators.master import compute_master_updates
from gaugefold.operators.messages import enrich_and_validate_arrays, newest_changes
from gaugefold.operators.quality import require_keys
from gaugefold.plans.rollups import build_cascade_jobs
from gaugefold.plans.upkeep import expired_until
from gaugefold.plans.warehouse import Warehouse
from gaugefold.schemas import LINE_KEY, MESSAGE_KEY, LINEAGE, SENSOR
from gaugefold.session import cached, run_concurrently
from gaugefold.sources.change_feed import parse_changes
from gaugefold.sources.csv_lines import parse_lines
from gaugefold.sources.files import materialize
from gaugefold.sources.merging import append_missing, merge_into
from gaugefold.sources.partitioned import Watermarks


def filter_valid(validated_df: DataFrame) -> DataFrame:
    """Return the rows that passed validation (``reason`` is null)."""
    return validated_df.filter(F.col("reason").isNull())


def filter_rejected(validated_df: DataFrame) -> DataFrame:
    """Return the rows that failed validation and should be quarantined."""
    return validated_df.filter(F.col("reason").isNotNull())


def _keep_text_if_rejected(validated_df: DataFrame, text_col: str) -> DataFrame:
    """Null out the raw text of valid rows. Only the quarantine needs it, and it would double the cache size."""
    return validated_df.withColumn(
        text_col, F.when(F.col("reason").isNotNull(), F.col(text_col))
    )


def with_lineage_columns(messages: DataFrame) -> DataFrame:
    """Add missing lineage columns as nulls so that wide messages match the raw table schema."""
    missing_fields = [field for field in LINEAGE if field.name not in messages.columns]
    return messages.withColumns(
        {field.name: F.lit(None).cast(field.dataType) for field in missing_fields}
    )


def load_messages(
    warehouse: Warehouse, messages: DataFrame, watermarks: Watermarks
) -> None:
    """Atomically append typed, wide messages to the raw table.

    ``watermarks`` maps the source name to its batch number, e.g. ``{"plant-a": 17}``. Batches that
    are already committed are skipped, so an interrupted load is safe to retry.
    """
    warehouse.raw.append(with_lineage_columns(require_keys(messages)), watermarks)


def load_arrays(
    warehouse: Warehouse,
    arrays_df: DataFrame,
    master: DataFrame,
    watermarks: Watermarks,
) -> None:
    """Append array-layout messages to the raw table with sensor names from ``master``; see `load_messages`."""
    enriched_df = enrich_and_validate_arrays(arrays_df, master)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.rejected_arrays.append(
            filter_rejected(enriched_df), watermarks
        ),
        lambda: load_messages(
            warehouse, unpack_readings(filter_valid(enriched_df)), watermarks
        ),
    )


def validate_lines(lines_df: DataFrame) -> DataFrame:
    """Deduplicate and parse landed lines, returning each with its message or rejection ``reason``."""
    return _keep_text_if_rejected(
        parse_lines(lines_df.dropDuplicates(list(LINE_KEY))), "raw_line"
    )


def exclude_quarantined(warehouse: Warehouse, lines_df: DataFrame) -> DataFrame:
    """Drop lines already in quarantine. Look up by file name, since a redelivered file has a new timestamp."""
    quarantined_df = warehouse.rejected_lines.read().filter(
        isin_pushdown_filter(lines_df, "file_name")
    )
    return lines_df.join(quarantined_df.select(*LINE_KEY), list(LINE_KEY), "left_anti")


def quarantine_lines(warehouse: Warehouse, validated_df: DataFrame) -> None:
    """Quarantine the rows rejected by `validate_lines`, skipping any already quarantined."""
    table = warehouse.rejected_lines
    rejected_df = filter_rejected(validated_df)
    if table.version().partitions:
        rejected_df = exclude_quarantined(warehouse, rejected_df)
    append_missing(table, rejected_df, LINE_KEY)


def validate_and_quarantine_lines(warehouse: Warehouse, lines_df: DataFrame) -> None:
    """Quarantine invalid lines without loading or shuffling the valid ones."""
    quarantine_lines(
        warehouse, filter_rejected(parse_lines(lines_df)).dropDuplicates(list(LINE_KEY))
    )


def store_lines(warehouse: Warehouse, validated_df: DataFrame) -> list[date]:
    """Write new rows from `validate_lines`; return the days of all valid rows, including those already stored."""
    _, days = run_concurrently(
        warehouse.spark,
        lambda: quarantine_lines(warehouse, validated_df),
        lambda: append_missing(
            warehouse.raw,
            with_lineage_columns(unpack_readings(filter_valid(validated_df))),
            LINE_KEY,
        ),
    )
    return days


def load_lines(warehouse: Warehouse, lines_df: DataFrame) -> list[date]:
    """Load landed CSV lines, deduplicating across all loads, and return the days they cover."""
    with cached(validate_lines(lines_df)) as validated_df:
        return store_lines(warehouse, validated_df)


def _refresh_rollups(warehouse: Warehouse, days: Iterable[date]) -> None:
    """Rebuild the minute and hour rollups for the unexpired ``days``, plus any initialized coarser rollups."""
    first_retained_day = expired_until(warehouse.raw).date()
    retained_days = [day for day in days if day >= first_retained_day]
    for job in build_cascade_jobs(warehouse):
        if job.rules.grain in (MINUTE, HOUR) or job.mark():
            job.catch_up()
            job.rebuild(retained_days)


def load_and_roll_up(warehouse: Warehouse, lines_df: DataFrame) -> None:
    """Load landed CSV lines and rebuild the minute and hour rollups for the affected days.

    Day and week rollups are also rebuilt if their jobs are initialized. Expired days are not rebuilt.
    """
    _refresh_rollups(warehouse, load_lines(warehouse, lines_df))


def validate_changes(changes_df: DataFrame) -> DataFrame:
    """Deduplicate and parse change records, returning each with its message or rejection ``reason``."""
    return _keep_text_if_rejected(
        parse_changes(changes_df.dropDuplicates(["change_id"])), "body"
    )


def quarantine_changes(warehouse: Warehouse, validated_df: DataFrame) -> None:
    """Quarantine the rows rejected by `validate_changes`, skipping any already quarantined."""
    append_missing(
        warehouse.rejected_changes, filter_rejected(validated_df), ["change_id"]
    )


def _upsert_messages(stored: DataFrame, changed: DataFrame) -> DataFrame:
    """Upsert by message key, replacing all matching rows unless they come from the same or a later change."""
    rank = F.struct("ingest_time", "change_id")
    applied_changes_df = stored.filter(F.col("change_id").isNotNull()).select(
        *MESSAGE_KEY, rank.alias("stored_rank")
    )
    upserts_df = (
        changed.join(applied_changes_df, list(MESSAGE_KEY), "left")
        .filter(F.col("stored_rank").isNull() | (rank > F.col("stored_rank")))
        .drop("stored_rank")
    )
    return join_lookup(
        stored, upserts_df.select(*MESSAGE_KEY), MESSAGE_KEY, "left_anti"
    ).unionByName(upserts_df)


def merge_changes(warehouse: Warehouse, changes_df: DataFrame) -> list[date]:
    """Upsert the latest valid change for each message into the raw table and return the affected days."""
    with cached(validate_changes(changes_df)) as validated_df:
        latest_df = unpack_readings(
            newest_changes(filter_valid(validated_df)).withColumnRenamed(
                "written_at", "ingest_time"
            )
        )
        _, days = run_concurrently(
            warehouse.spark,
            lambda: quarantine_changes(warehouse, validated_df),
            lambda: merge_into(
                warehouse.raw,
                with_lineage_columns(latest_df.drop("write_region")),
                _upsert_messages,
            ),
        )
    return days


def merge_and_roll_up(warehouse: Warehouse, changes_df: DataFrame) -> None:
    """Merge one change feed batch and refresh the rollups as in `load_and_roll_up`.

    Batches may arrive out of order or more than once.
    """
    _refresh_rollups(warehouse, merge_changes(warehouse, changes_df))


def refresh_master(warehouse: Warehouse, messages: DataFrame) -> DataFrame:
    """Update the master table to one row per id, using the name from its latest message; return the changes."""
    updates_df = materialize(
        compute_master_updates(warehouse.master.read(), messages), "master-changes"
    )
    warehouse.master.replace(updates_df)
    return updates_df


def convert_to_arrays(warehouse: Warehouse, messages: DataFrame) -> None:
    """Overwrite the array table from these wide messages, and add their ids and names to the master table."""
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.arrays.overwrite(pack_readings(messages)),
        lambda: warehouse.master.replace(
            warehouse.master.read().union(messages.select(*SENSOR)).distinct()
        ),
    )
