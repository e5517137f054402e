"""File operations missing from the DataFrame API, for any file system Spark supports."""

import tempfile
import uuid
from collections import deque
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from posixpath import dirname
from time import monotonic

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugefold.session import WIDE_ROW_SETTINGS, holding

FAST_CODEC = "snappy"
COMPACT_CODEC = "zstd"

WRITE_SETTINGS = {
    # Predicate pushdown can skip files on int64 timestamps, but not on Spark's default INT96.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Windowed streams disable AQE. Without it, they would write one small file per task and batch.
    "spark.sql.adaptive.enabled": "true",
    # Opening a file has a fixed cost regardless of row count, so spread even small writes over idle cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "8k",
    **WIDE_ROW_SETTINGS,
}

# Readings have high cardinality, so dictionary encoding only slows down writes.
_BASE_PARQUET_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.enable.dictionary#sensor_name": "true",
}
# Delta encoding offsets the fast codec's lower compression ratio. The compact codec does better without it.
# Small batches also look up recent rows, so pages are kept small for effective page skipping.
_FAST_PARQUET_OPTIONS = {
    "parquet.writer.version": "v2",
    "parquet.page.row.count.limit": "1000",
}

_REBALANCE_SLOTS = 512


def _get_java_class(spark: SparkSession, apache_class: str):
    return getattr(spark._jvm, f"org.apache.{apache_class}")


def _hadoop_path(spark: SparkSession, path: str):
    return _get_java_class(spark, "hadoop.fs.Path")(path)


class Folder:
    """A directory on the local file system, HDFS or an object store, depending on its path."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._spark = spark
        self._fs = self._child().getFileSystem(spark._jsc.hadoopConfiguration())

    def _child(self, name: str = ""):
        return _hadoop_path(self._spark, f"{self.path}/{name}")

    def has(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def names(self, subdir: str = "") -> list[str]:
        """Return the sorted non-hidden names in a subdirectory, or an empty list if it does not exist."""
        if not self.has(subdir):
            return []
        # Fetch the listing as one string, "{folder/a,folder/b}", to avoid a JVM call per path.
        qualified_path = self._fs.makeQualified(self._child(subdir))
        paths = _get_java_class(self._spark, "hadoop.fs.FileUtil").stat2Paths(
            self._fs.listStatus(qualified_path)
        )
        listing = _get_java_class(self._spark, "commons.lang3.ArrayUtils").toString(
            paths
        )
        names = f",{listing[1:-1]}".split(f",{qualified_path.toString()}/")[1:]
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self, name: str = "") -> int:
        return self._fs.getContentSummary(self._child(name)).getLength()

    def modified(self, name: str) -> datetime:
        return datetime.fromtimestamp(
            self._fs.getFileStatus(self._child(name)).getModificationTime() / 1000, UTC
        )

    def touch(self, name: str) -> None:
        """Create an empty marker file, or overwrite an existing one to update its modification time."""
        self._fs.create(self._child(name), True).close()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> bool:
        """Write a text file atomically. Return False if it already exists."""
        temp_path = self._child(f"{dirname(name)}/.draft-{uuid.uuid4().hex}")
        target_path = self._child(name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._fs.exists(target_path) and self._fs.rename(temp_path, target_path):
            return True
        self._fs.delete(temp_path, False)
        if not self._fs.exists(target_path):
            raise OSError(f"could not create {name} in {self.path}")
        return False


class OwnedFolder(Folder):
    """A uniquely named directory created by this run. The library only deletes from these directories."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.name = f"{label}-{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent.rstrip('/')}/{self.name}")

    def remove(self, name: str) -> None:
        self._fs.delete(self._child(name), True)

    def date_by_name(self, subdir: str) -> list[str]:
        """Set increasing modification times in file name order, since file streams process the oldest first."""
        names = self.names(subdir)
        for mtime_seconds, name in enumerate(names, 1):
            self._fs.setTimes(self._child(f"{subdir}/{name}"), 1000 * mtime_seconds, -1)
        return names


class OwnedFolderRegistry:
    """Tracks the directories created by a run and their subdirectories marked for deletion."""

    def __init__(self):
        self._folders: dict[str, OwnedFolder] = {}
        self._retired: deque[tuple[float, OwnedFolder, str]] = deque()

    def create(self, spark: SparkSession, parent: str, label: str) -> OwnedFolder:
        folder = OwnedFolder(spark, parent, label)
        self._folders[folder.name] = folder
        return folder

    def retire(self, folder_name: str, subdir: str) -> None:
        """Mark a subdirectory for deletion. Directories that this run did not create are ignored."""
        if folder_name in self._folders:
            self._retired.append((monotonic(), self._folders[folder_name], subdir))

    def remove_retired(self, older_than: timedelta) -> None:
        """Delete subdirectories marked at least ``older_than`` ago, and any directory this leaves empty."""
        while (
            self._retired
            and self._retired[0][0] + older_than.total_seconds() <= monotonic()
        ):
            _, folder, subdir = self._retired.popleft()
            folder.remove(subdir if set(folder.names()) - {subdir} else "")


def get_shared_root(spark: SparkSession) -> str:
    """The folder that all executors share, as the cluster names it in ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="gaugefold-"))
    return sc.getCheckpointDir()


def work_folder(spark: SparkSession, label: str) -> str:
    """Return a unique directory path under the shared root."""
    return OwnedFolder(spark, get_shared_root(spark), label).path


def rebalance_by(df: DataFrame, *columns: str) -> DataFrame:
    """Rebalance ``df`` by ``columns`` for writing, scaling the number of tasks to the data size.

    Adaptive execution coalesces small partitions and splits large ones, so output files are well
    sized even with skewed data. The high initial partition count limits hash collisions between keys.
    """
    with holding(df.sparkSession, WRITE_SETTINGS):
        return df.hint("rebalance", _REBALANCE_SLOTS, *map(F.col, columns))


def parquet_options(codec: str = FAST_CODEC) -> dict[str, str]:
    """Return Parquet writer options tuned for sensor readings and the given codec."""
    return {
        "compression": codec,
        **_BASE_PARQUET_OPTIONS,
        **(_FAST_PARQUET_OPTIONS if codec == FAST_CODEC else {}),
    }


def write_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), codec: str = FAST_CODEC
) -> None:
    """Write ``df`` as Parquet to ``path``, which must not already exist."""
    with holding(df.sparkSession, WRITE_SETTINGS):
        df.write.options(**parquet_options(codec)).parquet(
            path, partitionBy=list(partition_by)
        )


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to shared storage and read it back, to truncate lineage and survive executor loss."""
    path = work_folder(df.sparkSession, label)
    write_parquet(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
