"""Idempotent appends and merges that depend on the existing rows of a partitioned table."""

from collections.abc import Callable, Sequence
from datetime import date, timedelta
from functools import reduce
from itertools import batched, pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugefold.functions.times import MINUTE, time_range_pushdown_filter
from gaugefold.operators.combine import isin_pushdown_filter
from gaugefold.session import cached, run_concurrently
from gaugefold.sources.partitioned import Watermarks, PartitionedTable, Version

# A long-running job purges the partitions it replaced once no reader can still be using them.
_MAX_READ_DURATION = timedelta(hours=1)

# Maximum time ranges in a pushdown filter. Beyond this the filter is less selective, but never drops a matching row.
_MAX_TIME_RANGES = 32


def _build_time_range_filter(column: str, minutes: Sequence[int]) -> Column:
    """Build a filter covering the sorted minutes with a bounded number of ranges, excluding the widest gaps."""
    gaps = sorted(pairwise(minutes), key=lambda gap: gap[0] - gap[1])[
        : _MAX_TIME_RANGES - 1
    ]
    endpoints = sorted(
        [
            *minutes[:1],
            *(minute for gap in gaps if gap[1] - gap[0] > 1 for minute in gap),
            *minutes[-1:],
        ]
    )
    ranges_micros = (
        (first * MINUTE.micros, (last + 1) * MINUTE.micros - 1)
        for first, last in batched(endpoints, 2)
    )
    return reduce(
        or_,
        (time_range_pushdown_filter(column, *bounds) for bounds in ranges_micros),
        F.lit(False),
    )


def read_candidate_matches(
    table: PartitionedTable, df: DataFrame, base_version: Version
) -> tuple[DataFrame, list[date]]:
    """Return the stored rows that may match ``df`` on time and sensor name, and the partitions of ``df``.

    Minute and name filters are pushed down to the scan, so a small batch reads only a few pages of a
    large daily partition. The number of minutes collected to the driver is bounded by the date range.
    """
    minutes_by_partition = df.groupBy(table.partition()).agg(
        F.collect_set(MINUTE.number(table.time_column))
    )
    has_sensor_name = "sensor_name" in table.schema.names
    partition_rows, name_filter = run_concurrently(
        table.spark,
        minutes_by_partition.collect,
        lambda: (
            isin_pushdown_filter(df, "sensor_name") if has_sensor_name else F.lit(True)
        ),
    )
    partitions = sorted(day for day, _ in partition_rows)
    minutes = sorted(
        minute for _, day_minutes in partition_rows for minute in day_minutes
    )
    return (
        table.read(partitions, base_version).filter(
            _build_time_range_filter(table.time_column, minutes) & name_filter
        ),
        partitions,
    )


def append_missing(
    table: PartitionedTable,
    df: DataFrame,
    keys: Sequence[str],
    also_equal: Sequence[str] = (),
) -> list[date]:
    """Append the rows of an already deduplicated ``df`` that the table lacks, and return all partitions of ``df``.

    Two rows match if their non-null ``keys`` are equal and their ``also_equal`` columns are null-safe
    equal. Matching rows must also have the same time and sensor name.
    """
    base_version = table.version()
    if not base_version.partitions:
        staged = table.stage(df)
        table.commit(base_version, staged, relies_on=staged.partitions)
        return list(staged.partitions)
    with cached(df):
        candidates, partitions = read_candidate_matches(table, df, base_version)
        if partitions:
            # Spark broadcasts a small batch's keys, so few of the stored rows need to be shuffled.
            key_matches = candidates.join(df.select(*keys), list(keys), "left_semi")
            join_key = F.struct(*keys, *also_equal).alias("identity")
            new_rows = df.select("*", join_key).join(
                key_matches.select(join_key), "identity", "left_anti"
            )
            table.commit(base_version, table.stage(new_rows), relies_on=partitions)
    return partitions


def merge_into(
    table: PartitionedTable,
    changes: DataFrame,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    watermarks: Watermarks | None = None,
) -> list[date]:
    """Overwrite the partitions affected by ``changes`` with ``merge_fn(existing_rows, changes)``, and return them.

    If the table is empty, ``changes`` are written as is. With ``watermarks``, an already applied merge is skipped.
    """
    base_version = table.version()
    if base_version.has_reached(watermarks):
        return []
    if not base_version.partitions:
        staged = table.stage(changes)
        table.commit(
            base_version, staged, relies_on=staged.partitions, marks=watermarks
        )
        return list(staged.partitions)
    with cached(changes):
        partitions = table.partitions_of(changes)
        staged = (
            table.stage(merge_fn(table.read(partitions, base_version), changes))
            if partitions
            else None
        )
        table.commit(
            base_version,
            staged,
            drop=partitions,
            relies_on=partitions,
            marks=watermarks,
        )
    table.purge(older_than=_MAX_READ_DURATION)
    return partitions
