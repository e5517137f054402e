"""Table maintenance: small-file compaction, compression of old partitions, retention and resharding."""

from dataclasses import replace
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugefold.functions.times import (
    DAY,
    MIN_TIMESTAMP,
    WEEK,
    is_one_of,
    start_of_day,
    to_micros,
)
from gaugefold.plans.warehouse import Warehouse
from gaugefold.sources.files import COMPACT_CODEC, FAST_CODEC
from gaugefold.sources.partitioned import PartitionedTable, Version, partition_name

# Keyed by partition period: the age at which partitions are compressed, and how far ahead
# the partition calendar is planned.
COMPRESS_AFTER = {DAY: timedelta(days=5), WEEK: timedelta(weeks=5)}
PLAN_AHEAD = {DAY: timedelta(days=7), WEEK: timedelta(weeks=2)}

# An open partition is compacted once its number of small writes exceeds this threshold.
MOST_SMALL_WRITES = 16

_EXPIRY_WATERMARK_KEY = "expired_until"
_COMPACTED_SUFFIX = "-merged"


def _get_partitions_ended_by(
    table: PartitionedTable, version: Version, cutoff: datetime
) -> list[date]:
    return sorted(
        day
        for day in version.partitions
        if cutoff - start_of_day(day) >= table.period.length
    )


def compress_old(table: PartitionedTable, as_of: datetime) -> list[date]:
    """Rewrite old partitions into a few sorted, highly compressed files and return the rewritten partitions.

    Compressed partitions are skipped until a late row is appended to them. Readers see the old
    files until the new ones are committed, so an interruption cannot lose or duplicate rows.
    """
    base_version = table.version()
    to_compress = [
        day
        for day in _get_partitions_ended_by(
            table, base_version, as_of - COMPRESS_AFTER[table.period]
        )
        if not base_version.is_compact(day)
    ]
    if to_compress:
        table.commit(
            base_version,
            table.stage(table.read(to_compress, base_version), COMPACT_CODEC),
            drop=to_compress,
        )
        table.purge()
    return to_compress


def compact_small_writes(table: PartitionedTable, as_of: datetime) -> list[date]:
    """Compact closed partitions, and the accumulated small writes of open ones; return the affected partitions.

    When run hourly, this keeps a table written every minute at one folder per closed partition and
    under a hundred in the open one. Partitions that are due for compression are left to `compress_old`.
    """
    version = table.version()
    closed_partitions, old_partitions = (
        _get_partitions_ended_by(table, version, cutoff)
        for cutoff in (as_of, as_of - COMPRESS_AFTER[table.period])
    )
    to_compact = {}
    for day, folders in version.partitions.items():
        candidate_folders = (
            folders
            if day in closed_partitions
            else [folder for folder in folders if _COMPACTED_SUFFIX not in folder]
        )
        if day not in old_partitions and len(candidate_folders) > (
            1 if day in closed_partitions else MOST_SMALL_WRITES
        ):
            to_compact[day] = candidate_folders
    if to_compact:
        base_version = replace(version, partitions=to_compact)
        table.commit(
            base_version,
            table.stage(table.read(to_compact, base_version), label=_COMPACTED_SUFFIX),
            drop=to_compact,
        )
        table.purge()
    return sorted(to_compact)


def distribute(table: PartitionedTable, shards: int) -> None:
    """Reshard a table by sensor id, applying the shard count to existing rows and future writes.

    The rewritten rows and the shard count are committed atomically, so an interruption cannot lose or duplicate rows.
    """
    if shards < 1:
        raise ValueError("a table needs at least one shard")
    base_version = table.version()
    if base_version.shards != shards:
        table.commit(
            base_version,
            table.stage(
                table.read(version=base_version), FAST_CODEC, _COMPACTED_SUFFIX, shards
            ),
            drop=base_version.partitions,
        )
        table.purge()


def expired_until(table: PartitionedTable) -> datetime:
    """Return the expiry watermark. Earlier data is incomplete, even if late rows have since been appended."""
    return table.version().time_mark(_EXPIRY_WATERMARK_KEY) or MIN_TIMESTAMP


def drop_expired(
    table: PartitionedTable, as_of: datetime, retention: timedelta
) -> list[date]:
    """Drop and return the partitions that ended at least ``retention`` before ``as_of``, without reading them.

    Files written by an earlier run remain in storage and are listed in the table's `leftovers`.
    """
    base_version = table.version()
    expired_partitions = _get_partitions_ended_by(
        table, base_version, as_of - retention
    )
    if expired_partitions:
        expiry_watermark = max(
            start_of_day(expired_partitions[-1]) + table.period.length,
            expired_until(table),
        )
        table.commit(
            base_version,
            drop=expired_partitions,
            marks={_EXPIRY_WATERMARK_KEY: to_micros(expiry_watermark)},
        )
        table.purge()
    return expired_partitions


def maintain_table(
    table: PartitionedTable, as_of: datetime, retention: timedelta | None = None
) -> dict[str, list[date]]:
    """Run all maintenance on a table and return the ``dropped``, ``compressed`` and ``merged`` partitions."""
    return {
        "dropped": [] if retention is None else drop_expired(table, as_of, retention),
        "compressed": compress_old(table, as_of),
        "merged": compact_small_writes(table, as_of),
    }


def run_maintenance(
    warehouse: Warehouse, as_of: datetime, raw_retention: timedelta | None = None
) -> None:
    """Run `maintain_table` on every growing table. Intended to run hourly; a no-op when nothing is due."""
    for table in warehouse.growing_tables:
        maintain_table(table, as_of, raw_retention if table is warehouse.raw else None)


def is_compressed(table: PartitionedTable) -> Column:
    """Return a boolean column indicating whether each ``partition_date`` is stored compressed."""
    version = table.version()
    return is_one_of(
        partition_name(F.col("partition_date")),
        filter(version.is_compact, version.partitions),
    )


def count_partition_rows(table: PartitionedTable, *aggregates: Column) -> DataFrame:
    """Compute ``row_count`` and any additional aggregates per ``partition_date``."""
    grouped_by_partition = table.read().groupBy(
        table.period.date(table.time_column).alias("partition_date")
    )
    return grouped_by_partition.agg(F.count("*").alias("row_count"), *aggregates)
