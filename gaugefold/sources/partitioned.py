"""Time-partitioned Parquet tables with atomic commits.

Overwriting Parquet partitions in place loses rows if a job fails midway, and cannot update a
watermark atomically with the data. Each write therefore goes to its own folder::

    <table>/data/<label>-<id>/sensed_date=2024-12-26/[shard=17/]part-*.parquet
    <table>/versions/000000000/007.json

and becomes visible when the next version file references it. That file also stores the watermarks of
the jobs that write to the table, and the shard count if the table is sharded by sensor id.
"""

import json
import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import UTC, date, datetime, timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StructType

from gaugefold.functions.shards import get_shard_id
from gaugefold.functions.times import (
    DAY,
    WEEK,
    Grain,
    between,
    from_micros,
    instant,
    start_of_day,
    to_micros,
)
from gaugefold.schemas import LOADED_AT_COLUMN, make_schema
from gaugefold.session import holding
from gaugefold.sources.files import (
    COMPACT_CODEC,
    FAST_CODEC,
    Folder,
    OwnedFolderRegistry,
    rebalance_by,
    write_parquet,
)

logger = logging.getLogger(__name__)

Watermarks = Mapping[str, int]
Piece = tuple[str, date]
Clock = Callable[[], datetime]

SYSTEM_CLOCK = partial(datetime.now, UTC)

# For up to two months of daily partitions, listing on the driver is faster than a parallel listing job.
_LISTING_SETTINGS = {"spark.sql.sources.parallelPartitionDiscovery.threshold": "64"}
# Marker file created in a write folder when the table first drops one of its partitions.
_RETIRED = "_retired"


class ConcurrentModificationError(RuntimeError):
    """Another job modified data that this job had read. Nothing was committed; retry the job."""


@dataclass(frozen=True)
class Version:
    """Metadata for one version of a table.

    ``partitions`` maps each partition to its write folders. ``arrivals`` and ``loads`` hold each
    folder's maximum ``ingest_time`` and ``loaded_at`` in microseconds, if the table has those columns.
    """

    number: int = 0
    partitions: Mapping[date, Sequence[str]] = field(default_factory=dict)
    arrivals: Mapping[str, int] = field(default_factory=dict)
    marks: Watermarks = field(default_factory=dict)
    loads: Mapping[str, int] = field(default_factory=dict)
    shards: int | None = None

    def to_json(self) -> str:
        partitions = {
            day.isoformat(): folders for day, folders in self.partitions.items()
        }
        return json.dumps(asdict(self) | {"partitions": partitions}, sort_keys=True)

    @classmethod
    def from_json(cls, text: str) -> "Version":
        content = json.loads(text)
        partitions = {
            date.fromisoformat(day): folders
            for day, folders in content["partitions"].items()
        }
        return cls(**content | {"partitions": partitions})

    def pieces(self, days: Iterable[date] | None = None) -> set[Piece]:
        """Return the (write folder, partition) pairs for the given partitions, or for all by default."""
        selected_days = self.partitions if days is None else days
        return {
            (folder, day)
            for day in selected_days
            for folder in self.partitions.get(day, ())
        }

    def is_compact(self, day: date) -> bool:
        """Return whether a partition consists of a single write that used the compact codec."""
        folders = self.partitions[day]
        return len(folders) == 1 and folders[0].startswith(COMPACT_CODEC)

    def time_mark(self, name: str) -> datetime | None:
        """Return the named watermark as a datetime, or None if it is not set."""
        return from_micros(self.marks[name]) if name in self.marks else None

    def has_reached(self, marks: Watermarks | None) -> bool:
        """Return whether this version already includes a write with the watermarks in ``marks``."""
        return bool(marks) and all(
            name in self.marks and self.marks[name] >= value
            for name, value in marks.items()
        )


@dataclass(frozen=True)
class StagedWrite:
    """An uncommitted write, with its maximum timestamps (``latest``) and any assigned load timestamp (``stamp``)."""

    folder: str
    partitions: Sequence[date]
    latest: Mapping[str, int]
    stamp: Watermarks
    shards: int | None


class UnreferencedPath(NamedTuple):
    """A path that a table does not reference. Unless it is ``retired``, it may belong to a write in progress."""

    path: str
    retired: bool
    since: datetime
    size: int


class PartitionedTable:
    """A table with one partition per UTC day or week of ``time_column``.

    If it has a ``loaded_at`` column, nulls are filled from ``clock`` with a timestamp that increases with
    each commit. If it stores multiple versions of a row, ``resolve`` deduplicates them on every read, so
    a rewrite drops the superseded ones. ``own`` tracks the folders written by the current run.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        period: Grain = DAY,
        time_column: str = "sensed_time",
        *,
        clock: Clock = SYSTEM_CLOCK,
        resolve: Callable[[DataFrame], DataFrame] | None = None,
        own: OwnedFolderRegistry | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.period = period
        self.time_column = time_column
        self.partition_column = (
            "week_start"
            if period == WEEK
            else f"{time_column.removesuffix('_time')}_date"
        )
        self._clock = clock
        self._resolve = resolve
        self._own = own or OwnedFolderRegistry()
        self._files = Folder(spark, self.path)

    def version(self) -> Version:
        """Return the current version, or an empty one if nothing has been committed."""
        for version_dir in reversed(self._files.names("versions")):
            if names := self._files.names(f"versions/{version_dir}"):
                return Version.from_json(
                    self._files.read_text(f"versions/{version_dir}/{names[-1]}")
                )
        return Version()

    def partition(self) -> Column:
        """Return an expression for each row's partition value."""
        return partition_name(self.period.date(self.time_column))

    def partitions_of(self, df: DataFrame) -> list[date]:
        """Collect the distinct partitions of ``df``. The result is bounded by the number of calendar dates."""
        return sorted(
            row[0] for row in df.select(self.partition()).distinct().collect()
        )

    def read(
        self, partitions: Iterable[date] | None = None, version: Version | None = None
    ) -> DataFrame:
        """Read the given partitions, or all by default. Files in other partitions are not listed."""
        return self.read_pieces((version or self.version()).pieces(partitions))

    def read_pieces(self, partition_folders: Iterable[Piece]) -> DataFrame:
        """Read the given (write folder, partition) pairs."""
        df = self._scan(partition_folders).drop(self.partition_column, "shard")
        return self._resolve(df).select(df.columns) if self._resolve else df

    def read_located(self) -> DataFrame:
        """Read all stored rows with the partition column and any ``shard`` column, to allow partition pruning."""
        version = self.version()
        df = self._scan(version.pieces())
        return df if version.shards else df.drop("shard")

    def read_sensor(self, sensor_id: int) -> DataFrame:
        """Read the rows for one sensor id, scanning only its shard if the table is sharded."""
        version = self.version()
        target_id = F.lit(sensor_id).cast("long")
        in_shard = (
            F.col("shard") == get_shard_id(version.shards, target_id)
            if version.shards
            else F.lit(True)
        )
        return (
            self._scan(version.pieces())
            .filter(in_shard & (F.col("sensor_id") == target_id))
            .select(*self.schema.names)
        )

    def read_between(self, column: str, start: datetime, end: datetime) -> DataFrame:
        """Read the rows with ``start <= column < end``, skipping folders that cannot contain a match."""
        version = self.version()

        def may_match(folder: str, day: date) -> bool:
            if column == self.time_column:
                return (
                    start - start_of_day(day) < self.period.length
                    and start_of_day(day) < end
                )
            return column != "ingest_time" or version.arrivals[folder] >= to_micros(
                start
            )

        partition_folders = (entry for entry in version.pieces() if may_match(*entry))
        return self.read_pieces(partition_folders).filter(between(column, start, end))

    def stage(
        self,
        df: DataFrame,
        codec: str = FAST_CODEC,
        label: str = "",
        shards: int | None = None,
    ) -> StagedWrite:
        """Write rows to a new folder, which stays invisible to readers until passed to `commit`.

        Sorting clusters rows by sensor, which improves compression and lets a filter on sensor name
        skip most Parquet pages. The table's current shard count is used unless ``shards`` overrides it.
        """
        version = self.version()
        columns = self.schema.names
        load_micros = max(
            to_micros(self._clock()), version.marks.get(LOADED_AT_COLUMN, -(2**63)) + 1
        )
        if LOADED_AT_COLUMN in columns:
            df = df.withColumn(
                LOADED_AT_COLUMN,
                F.coalesce(LOADED_AT_COLUMN, instant(from_micros(load_micros))),
            )
        shards = shards or version.shards
        partition_cols = {self.partition_column: self.partition()} | (
            {"shard": get_shard_id(shards)} if shards else {}
        )
        rebalanced_df = rebalance_by(
            df.selectExpr(*columns).withColumns(partition_cols), *partition_cols
        )
        max_time_exprs = [
            F.max(F.unix_micros(name)).alias(name)
            for name in ("ingest_time", LOADED_AT_COLUMN)
            if name in columns
        ]
        if max_time_exprs:
            rebalanced_df = rebalanced_df.observe(
                observation := Observation(), *max_time_exprs
            )
        sort_cols = [name for name in ("sensor_name", "sensor_id") if name in columns]

        folder = self._own.create(self.spark, f"{self.path}/data", codec + label)
        write_parquet(
            rebalanced_df.sortWithinPartitions(
                *partition_cols, *sort_cols, self.time_column
            ),
            folder.path,
            list(partition_cols),
            codec,
        )
        days = [date.fromisoformat(name.partition("=")[2]) for name in folder.names()]
        max_times = observation.get if max_time_exprs and days else {}
        return StagedWrite(
            folder.name,
            days,
            max_times,
            (
                {LOADED_AT_COLUMN: load_micros}
                if max_times.get(LOADED_AT_COLUMN) == load_micros
                else {}
            ),
            shards,
        )

    def commit(
        self,
        base: Version,
        staged: StagedWrite | None = None,
        *,
        drop: Iterable[date] = (),
        relies_on: Iterable[date] = (),
        marks: Watermarks | None = None,
    ) -> None:
        """Atomically drop partition data as of ``base``, add the staged rows and update watermarks.

        ``base`` is the version the job started from. Concurrently appended rows are preserved, so a
        late message does not invalidate a long rewrite. The commit fails if another job has replaced
        the data being dropped, updated the same watermarks, modified a partition in ``relies_on``,
        committed a later load timestamp, or left rows with a different shard count.
        """
        drop, marks = set(drop), dict(marks or {})
        dropped = base.pieces(drop)
        dependencies = (drop - base.partitions.keys()).union(relies_on)
        for folder in {folder for folder, _ in dropped}:
            self._files.touch(f"data/{folder}/{_RETIRED}")
        published = False
        while not published:
            current = self.version()
            conflicts = {day for _, day in dropped - current.pieces(drop)}
            conflicts |= {
                day
                for day in dependencies
                if current.partitions.get(day) != base.partitions.get(day)
            }
            conflicts |= {
                name
                for name in marks
                if current.marks.get(name) != base.marks.get(name)
            }
            if staged and current.has_reached(staged.stamp):
                conflicts.add(LOADED_AT_COLUMN)
            if staged and staged.shards != current.shards:
                conflicts |= (
                    {"shards"}
                    if current.shards != base.shards or current.pieces() - dropped
                    else set()
                )
            if conflicts:
                raise ConcurrentModificationError(
                    f"{self.path}: {', '.join(sorted(map(str, conflicts)))} changed meanwhile"
                )
            published = self._publish(
                _build_next_version(current, staged, dropped, marks)
            )
        if staged or drop:
            written_count = len(staged.partitions) if staged else 0
            logger.info(
                "%s: wrote to %d partitions, replaced or dropped %d",
                self.path,
                written_count,
                len(drop),
            )
        for folder, day in dropped:
            self._own.retire(folder, f"{self.partition_column}={day}")

    def append(
        self, df: DataFrame, marks: Watermarks | None = None, codec: str = FAST_CODEC
    ) -> bool:
        """Append rows and return whether they were written. Passing ``marks`` makes the append idempotent."""
        base = self.version()
        if base.has_reached(marks):
            return False
        self.commit(base, self.stage(df, codec), marks=marks)
        return True

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``."""
        base = self.version()
        staged = self.stage(df)
        self.commit(base, staged, drop=[*base.partitions, *staged.partitions])

    def purge(self, older_than: timedelta = timedelta()) -> None:
        """Delete partition folders that the current run wrote and then replaced or dropped at least ``older_than`` ago."""
        self._own.remove_retired(older_than)

    def leftovers(self) -> list[UnreferencedPath]:
        """List the paths that the current version does not reference, for the storage owner to clean up.

        A retired path has been permanently removed from the table. It is safe to delete once all reads
        that started before ``since`` have finished. Other paths belong to failed or in-progress writes.
        """
        files, live_paths = self._files, {
            self._location(*entry) for entry in self.version().pieces()
        }

        def describe_path(
            name: str, retired: bool, mtime_path: str
        ) -> UnreferencedPath:
            return UnreferencedPath(
                f"{self.path}/{name}",
                retired,
                files.modified(mtime_path),
                files.size(name),
            )

        unreferenced = [
            describe_path(f"versions/{name}", True, f"versions/{name}")
            for name in files.names("versions")[:-2]
        ]
        for folder in (f"data/{name}" for name in files.names("data")):
            unused = [
                name
                for partition_dir in files.names(folder)
                if (name := f"{folder}/{partition_dir}") not in live_paths
            ]
            if unused and files.has(marker := f"{folder}/{_RETIRED}"):
                # The folder may have been committed after ``live_paths`` was read.
                live_paths = {
                    self._location(*entry) for entry in self.version().pieces()
                }
                unreferenced += [
                    describe_path(name, True, marker)
                    for name in unused
                    if name not in live_paths
                ]
            else:
                unreferenced += [describe_path(name, False, name) for name in unused]
        return unreferenced

    def _location(self, folder: str, day: date) -> str:
        return f"data/{folder}/{self.partition_column}={day}"

    def _scan(self, partition_folders: Iterable[Piece]) -> DataFrame:
        """Scan across write folders, letting Spark derive the partition column and ``shard`` from the paths."""
        paths = sorted(
            f"{self.path}/{self._location(*entry)}" for entry in partition_folders
        )
        reader = self.spark.read.schema(
            make_schema(
                self.schema, **{self.partition_column: DateType()}, shard=IntegerType()
            )
        )
        if paths:
            reader = reader.options(
                basePath=f"{self.path}/data", ignoreInvalidPartitionPaths=True
            )
        with holding(self.spark, _LISTING_SETTINGS):
            return reader.parquet(*paths)

    def _publish(self, version: Version) -> bool:
        """Publish a version file. Files are grouped 1,000 per folder to keep latest-version lookups fast."""
        dir_index, file_index = divmod(version.number, 1000)
        return self._files.publish_text(
            f"versions/{dir_index:09d}/{file_index:03d}.json", version.to_json()
        )


def partition_name(first_day: Column) -> Column:
    """Return the partition value: its first day, clamped to ``date.min`` for a week that starts before year 1."""
    return F.greatest(first_day, F.expr(f"DATE '{date.min}'"))


def filter_time_range(
    source: PartitionedTable | DataFrame, column: str, start: datetime, end: datetime
) -> DataFrame:
    """Return the rows with ``start <= column < end`` from a partitioned table or a DataFrame."""
    if isinstance(source, PartitionedTable):
        return source.read_between(column, start, end)
    return source.filter(between(column, start, end))


def _build_next_version(
    current: Version, staged: StagedWrite | None, dropped: set[Piece], marks: Watermarks
) -> Version:
    remaining = {
        day: [name for name in names if (name, day) not in dropped]
        for day, names in current.partitions.items()
    }
    partitions = {day: folders for day, folders in remaining.items() if folders}
    retained_folders = set().union(*partitions.values())
    staged = staged or StagedWrite("", (), {}, {}, current.shards)
    partitions |= {
        day: [*partitions.get(day, ()), staged.folder] for day in staged.partitions
    }

    def merge_max_times(max_times: Mapping[str, int], column: str) -> dict[str, int]:
        added = (
            {staged.folder: staged.latest[column]} if column in staged.latest else {}
        )
        return {
            folder: time
            for folder, time in max_times.items()
            if folder in retained_folders
        } | added

    max_ingest_times = merge_max_times(current.arrivals, "ingest_time")
    max_load_times = merge_max_times(current.loads, LOADED_AT_COLUMN)
    watermarks = {**current.marks, **marks, **staged.stamp}
    return Version(
        current.number + 1,
        partitions,
        max_ingest_times,
        watermarks,
        max_load_times,
        staged.shards,
    )
