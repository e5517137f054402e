"""Table definitions for a gaugefold warehouse."""

from functools import cached_property

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from gaugefold import schemas
from gaugefold.functions.times import DAY, ROLLUP_GRAINS, WEEK, Grain
from gaugefold.operators.messages import newest_changes
from gaugefold.sources.files import Folder, work_folder
from gaugefold.sources.partitioned import SYSTEM_CLOCK, Clock, PartitionedTable
from gaugefold.sources.snapshots import SnapshotTable

# Windowed stream names, used in the paths of their checkpoints and excluded-message tables.
MINUTE_ROLLUP = "minute_rollup"
ROLLUP_CHAIN = "rollup_chain"
HOURLY_CHARTS = "hourly_charts"


class Warehouse:
    """Catalog of the tables under one root directory. Each table is created on its first write.

    ``clock`` supplies the load timestamp for ingested messages.
    """

    def __init__(self, spark: SparkSession, root: str, clock: Clock = SYSTEM_CLOCK):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.clock = clock

    @classmethod
    def fresh(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in a new directory under the session's shared checkpoint directory."""
        return cls(spark, work_folder(spark, "warehouse"))

    def _by_day(
        self, name: str, schema: StructType, time_column: str = "sensed_time", **options
    ) -> PartitionedTable:
        return PartitionedTable(
            self.spark, f"{self.root}/{name}", schema, DAY, time_column, **options
        )

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for a streaming job's offsets and state."""
        return f"{self.root}/checkpoints/{stream_name}"

    @cached_property
    def raw(self) -> PartitionedTable:
        """All messages in the wide layout, with their load timestamps."""
        return self._by_day("raw", schemas.STORED_RAW, clock=self.clock)

    @cached_property
    def rollups(self) -> dict[Grain, PartitionedTable]:
        """The minute, hour, day and week rollup tables, keyed by grain."""
        tables = {
            grain: self._by_day(grain.name, schemas.ROLLUP)
            for grain in ROLLUP_GRAINS
            if grain != WEEK
        }
        return tables | {
            WEEK: PartitionedTable(
                self.spark, f"{self.root}/{WEEK.name}", schemas.ROLLUP, WEEK
            )
        }

    @property
    def core_tables(self) -> dict[str, PartitionedTable]:
        """The raw table and the four rollup tables, keyed by name."""
        return {"raw": self.raw} | {
            grain.name: table for grain, table in self.rollups.items()
        }

    @cached_property
    def master(self) -> SnapshotTable:
        return SnapshotTable(self.spark, f"{self.root}/master", schemas.MASTER)

    @cached_property
    def arrays(self) -> PartitionedTable:
        """Messages in the array layout. Sensor names are stored in the master table."""
        return self._by_day("arrays", schemas.RAW_ARRAYS)

    @cached_property
    def newest_messages(self) -> PartitionedTable:
        """The latest version of each change feed message. Older versions are hidden on read until compaction."""
        return self._by_day(
            "newest_messages", schemas.LATEST_MESSAGES, resolve=newest_changes
        )

    @cached_property
    def rejected_lines(self) -> PartitionedTable:
        return self._by_day("rejected_lines", schemas.REJECTED_LINES, "file_time")

    @cached_property
    def rejected_changes(self) -> PartitionedTable:
        return self._by_day("rejected_changes", schemas.REJECTED_CHANGES, "written_at")

    @cached_property
    def rejected_arrays(self) -> PartitionedTable:
        return self._by_day("rejected_arrays", schemas.REJECTED_ARRAYS)

    @cached_property
    def file_loads(self) -> PartitionedTable:
        """Audit log of what was loaded and rejected per file and micro-batch."""
        return self._by_day("file_loads", schemas.FILE_LOADS, "file_time")

    @cached_property
    def hour_totals(self) -> PartitionedTable:
        """Hourly aggregates per sensor, weighted by reading count."""
        return self._by_day("hour_totals", schemas.HOUR_TOTALS)

    @cached_property
    def family_load(self) -> PartitionedTable:
        return self._by_day("family_load", schemas.FAMILY_LOAD, "hour_start")

    @cached_property
    def chart_points(self) -> PartitionedTable:
        return self._by_day("chart_points", schemas.CHART_POINTS, "reading_time")

    @cached_property
    def refused_series(self) -> SnapshotTable:
        """Series rejected by the most recent downsampling run."""
        return SnapshotTable(
            self.spark, f"{self.root}/refused_series", schemas.REJECTED_SERIES
        )

    @cached_property
    def range_alerts(self) -> PartitionedTable:
        return self._by_day("range_alerts", schemas.RANGE_ALERTS)

    @cached_property
    def silence_alerts(self) -> PartitionedTable:
        return self._by_day("silence_alerts", schemas.SILENCE_ALERTS, "last_heard")

    @cached_property
    def last_heard(self) -> PartitionedTable:
        """Each sensor's latest arrival time, persisted between batches to detect inactivity."""
        return PartitionedTable(
            self.spark, f"{self.root}/last_heard", schemas.LAST_SEEN, WEEK, "last_heard"
        )

    def set_aside(self, stream_name: str) -> PartitionedTable:
        """Return the table of messages that a windowed stream excluded because they were not on time."""
        return self._by_day(f"set_aside/{stream_name}", schemas.RAW)

    @property
    def growing_tables(self) -> list[PartitionedTable]:
        """All tables that accumulate partitions over time and therefore need maintenance."""
        quarantine_tables = [
            self.rejected_lines,
            self.rejected_changes,
            self.rejected_arrays,
        ]
        stream_names = Folder(self.spark, self.root).names("set_aside")
        message_tables = [
            self.arrays,
            self.newest_messages,
            *map(self.set_aside, stream_names),
        ]
        result_tables = [
            self.file_loads,
            self.hour_totals,
            self.family_load,
            self.chart_points,
        ]
        return [
            *self.core_tables.values(),
            *quarantine_tables,
            *message_tables,
            *result_tables,
            self.range_alerts,
            self.silence_alerts,
        ]
