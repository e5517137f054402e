"""Incremental rollup jobs and the minute-to-week cascade."""

import logging
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame

from gaugefold.functions.times import (
    MIN_TIMESTAMP,
    ROLLUP_GRAINS,
    Grain,
    in_buckets,
    instant,
    start_of_day,
    to_micros,
)
from gaugefold.operators.rollup import add_hour_totals, hour_totals, require_aligned
from gaugefold.operators.rules import StandardRules
from gaugefold.plans.warehouse import Warehouse
from gaugefold.sources.merging import merge_into
from gaugefold.sources.partitioned import PartitionedTable, StagedWrite, Version
from gaugefold.sources.progress import (
    Reach,
    get_available_offset,
    read_incremental_rows,
)

logger = logging.getLogger(__name__)

_WATERMARK_KEY = "rolled_at"
_CONSUMED_KEY = "taken"


class RunBeforeWatermarkError(ValueError):
    """Raised when the requested run time is earlier than the job's watermark."""


@dataclass(frozen=True)
class StagedRun:
    """A run whose output is written to storage but not visible to readers until committed."""

    target: PartitionedTable
    base: Version
    rows: StagedWrite
    mark: datetime
    reach: Reach

    def commit(self) -> None:
        """Atomically publish the staged rows and advance the watermark."""
        self.target.commit(
            self.base,
            self.rows,
            marks={
                _WATERMARK_KEY: to_micros(self.mark),
                **self.reach.marks(_CONSUMED_KEY),
            },
        )
        logger.info("%s: rolled up to %s", self.target.path, self.mark)


@dataclass(frozen=True)
class RollupJob:
    """Aggregates ``source`` rows between the watermark and the run time, and appends the result to ``target``.

    The target stores the consumed source offset alongside the watermark. Each run resumes from that offset,
    which avoids double counting after a rule change and picks up messages loaded behind the watermark.
    The optional target columns ``rolled_at`` and ``source_rows`` record each row's run and input row count.
    """

    rules: StandardRules
    source: PartitionedTable | DataFrame
    target: PartitionedTable

    def mark(self) -> datetime | None:
        """Return the job's watermark, or None if the job is not initialized."""
        return self.target.version().time_mark(_WATERMARK_KEY)

    def reach(self, version: Version | None = None) -> Reach:
        """Return the consumed source offset, deriving it from the rules if the table has only a watermark."""
        version = version or self.target.version()
        offset = Reach.stored_in(version, _CONSUMED_KEY)
        watermark = version.time_mark(_WATERMARK_KEY) or MIN_TIMESTAMP
        return (
            Reach(self.rules.limit(watermark))
            if offset == Reach() and watermark > MIN_TIMESTAMP
            else offset
        )

    def set_up(self, watermark: datetime | None = None) -> None:
        """Initialize the table with a watermark unless it already has one. None means ``MIN_TIMESTAMP``."""
        base_version = self.target.version()
        if base_version.time_mark(_WATERMARK_KEY) is not None:
            return
        if watermark is None and base_version.partitions:
            raise ValueError(
                f"{self.target.path} already holds rows; name the mark that they reach"
            )
        offset = (
            get_available_offset(self.source, self.rules.limit(watermark))
            if watermark
            else Reach()
        )
        self.target.commit(
            base_version,
            marks={
                _WATERMARK_KEY: to_micros(watermark or MIN_TIMESTAMP),
                **offset.marks(_CONSUMED_KEY),
            },
        )

    def is_due(self, as_of: datetime) -> bool:
        return (self.mark() or MIN_TIMESTAMP) < self.rules.next_mark(as_of)

    def write(
        self, as_of: datetime, delay: timedelta = timedelta()
    ) -> StagedRun | None:
        """Stage a `run` without committing it. Return None if no bucket has closed since the last run."""
        self.set_up()
        base_version = self.target.version()
        last_watermark = base_version.time_mark(_WATERMARK_KEY)
        watermark = self.rules.next_mark(as_of - delay)
        if as_of < last_watermark:
            raise RunBeforeWatermarkError(
                f"{self.target.path} stands at {last_watermark}, after the run time {as_of}"
            )
        if watermark <= last_watermark:
            return None
        return self._write(
            base_version,
            watermark,
            get_available_offset(
                self.source,
                max(self.reach(base_version).until, self.rules.limit(watermark)),
            ),
        )

    def run(self, as_of: datetime, delay: timedelta = timedelta()) -> None:
        """Roll up the buckets that closed at least ``delay`` before ``as_of``. Safe to retry after a failure."""
        if staged_run := self.write(as_of, delay):
            staged_run.commit()

    def catch_up(self) -> None:
        """Process rows loaded behind the watermark since the last run, without advancing the watermark."""
        base_version = self.target.version()
        watermark = base_version.time_mark(_WATERMARK_KEY)
        consumed_offset = self.reach(base_version)
        if (
            watermark
            and (
                available_offset := get_available_offset(
                    self.source, consumed_offset.until
                )
            )
            != consumed_offset
        ):
            self._write(base_version, watermark, available_offset).commit()

    def rebuild(self, days: Iterable[date]) -> None:
        """Recompute only the target partitions that contain the given days.

        Input beyond the watermark is left for the next run. Without a watermark, all their input is processed.
        """
        if not self.rules.keeps_dates:
            raise ValueError(
                "rows that are not dated by their input cannot be rebuilt by day"
            )
        period = self.target.period
        base_version = self.target.version()
        partitions = sorted({period.floor(start_of_day(day)).date() for day in days})
        if not partitions:
            return
        if isinstance(self.source, DataFrame):
            source_df = self.source.filter(
                in_buckets("sensed_time", period, partitions)
            )
        else:
            source_partitions = self.source.version().partitions
            source_df = self.source.read(
                day
                for day in source_partitions
                if period.floor(start_of_day(day)).date() in partitions
            )
        watermark = base_version.time_mark(_WATERMARK_KEY)
        if watermark:
            source_df = source_df.filter(
                self.reach(base_version).covers(self.rules.clock)
            )
        self.target.commit(
            base_version, self._stage(source_df, watermark), drop=partitions
        )

    def _write(
        self, base_version: Version, watermark: datetime, end_offset: Reach
    ) -> StagedRun:
        incremental_df = read_incremental_rows(
            self.source, self.rules.clock, self.reach(base_version), end_offset
        )
        return StagedRun(
            self.target,
            base_version,
            self._stage(incremental_df, watermark),
            watermark,
            end_offset,
        )

    def _stage(self, source_df: DataFrame, watermark: datetime | None) -> StagedWrite:
        return self.target.stage(
            require_aligned(
                self.rules.roll_up(source_df, instant(watermark)), self.rules.alignment
            )
        )


def build_cascade_jobs(
    warehouse: Warehouse,
    messages: DataFrame | None = None,
    rules: type[StandardRules] = StandardRules,
) -> list[RollupJob]:
    """Build the four rollup jobs, finest grain first. The minute job reads ``messages``, defaulting to the raw table."""
    targets = [warehouse.rollups[grain] for grain in ROLLUP_GRAINS]
    sources = [warehouse.raw if messages is None else messages, *targets]
    return [
        RollupJob(rules(grain), *tables)
        for grain, *tables in zip(ROLLUP_GRAINS, sources, targets)
    ]


def run_cascade(
    warehouse: Warehouse,
    as_of: datetime,
    messages: DataFrame | None = None,
    rules: type[StandardRules] = StandardRules,
    waits: Mapping[Grain, timedelta] | None = None,
) -> None:
    """Update the minute, hour, day and week tables to ``as_of``, each from the previous grain.

    Missing tables and watermarks are initialized. Grains with nothing due are skipped, so one call per minute
    covers all four, and a retry resumes at the grain that failed. For live data, pass the schedule's
    `RUN_DELAYS` as ``waits``, because an hour's last messages arrive after the hour ends.
    """
    jobs = build_cascade_jobs(warehouse, messages, rules)
    for job in jobs:
        job.set_up()
    for job in jobs:
        job.run(as_of, (waits or {}).get(job.rules.grain, timedelta()))


def merge_hour_totals(warehouse: Warehouse, messages: DataFrame, batch_id: int) -> None:
    """Merge a batch of messages into the reading-weighted hourly table, regardless of lateness.

    Batch ids must increase in the order the batches are applied. Replayed batches are skipped.
    """
    merge_into(
        warehouse.hour_totals,
        hour_totals(messages),
        add_hour_totals,
        {"batch": batch_id},
    )
