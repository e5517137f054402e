"""Offset tracking and incremental reads for incremental jobs."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugefold.functions.times import MIN_TIMESTAMP, between, instant, to_micros
from gaugefold.schemas import LOADED_AT_COLUMN
from gaugefold.sources.partitioned import (
    Watermarks,
    PartitionedTable,
    Version,
    filter_time_range,
)


@dataclass(frozen=True)
class Reach:
    """An offset covering rows before ``until``; in a table with load timestamps, only those loaded up to ``loaded``.

    Timestamps inside a file do not indicate when the file lands. Tracking load timestamps as well lets
    a job pick up a message loaded behind its watermark on the next run, and a future-dated message as
    soon as it is loaded.
    """

    until: datetime = MIN_TIMESTAMP
    loaded: datetime | None = None

    @classmethod
    def stored_in(cls, version: Version, name: str) -> "Reach":
        """Return the offset that `marks` recorded under ``name``, or the initial offset if there is none."""
        return cls(
            version.time_mark(f"{name}_until") or MIN_TIMESTAMP,
            version.time_mark(f"{name}_loads"),
        )

    def marks(self, name: str) -> Watermarks:
        times = {f"{name}_until": self.until, f"{name}_loads": self.loaded}
        return {key: to_micros(time) for key, time in times.items() if time}

    def covers(self, time_column: str) -> Column:
        """Return a predicate for rows within this offset. It compares only bare columns to allow predicate pushdown."""
        is_due = between(time_column, None, self.until)
        loaded_at = F.col(LOADED_AT_COLUMN)
        if self.loaded is None:
            return is_due
        is_load_covered = (loaded_at <= instant(self.loaded)) & (
            is_due | between(LOADED_AT_COLUMN, None, self.until)
        )
        return (loaded_at.isNull() & is_due) | (loaded_at.isNotNull() & is_load_covered)


def get_available_offset(
    source: PartitionedTable | DataFrame, until: datetime
) -> Reach:
    """Return the offset currently available in ``source``, up to ``until``."""
    return Reach(
        until,
        (
            source.version().time_mark(LOADED_AT_COLUMN)
            if isinstance(source, PartitionedTable)
            else None
        ),
    )


def read_incremental_rows(
    source: PartitionedTable | DataFrame,
    time_column: str,
    start_offset: Reach,
    end_offset: Reach,
) -> DataFrame:
    """Read rows covered by ``end_offset`` but not ``start_offset``, skipping write folders that cannot contain any."""
    if end_offset.loaded is None:
        return filter_time_range(
            source, time_column, start_offset.until, end_offset.until
        )
    version = source.version()

    def may_have_new_rows(folder: str) -> bool:
        max_ingest_time = version.arrivals[folder]
        max_load_time = version.loads.get(folder, max_ingest_time)
        return max_load_time > to_micros(start_offset.loaded or MIN_TIMESTAMP) or min(
            max_ingest_time, max_load_time
        ) >= to_micros(start_offset.until)

    partition_folders = (
        entry for entry in version.pieces() if may_have_new_rows(entry[0])
    )
    return source.read_pieces(partition_folders).filter(
        end_offset.covers(time_column) & ~start_offset.covers(time_column)
    )
