"""Snapshot tables with no time dimension, such as the sensor master, which are fully replaced on each write."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gaugefold.sources.files import Folder, write_parquet

_COMPLETE_MARKER = "_complete"


class SnapshotTable:
    """A table stored as numbered Parquet snapshots, of which the latest complete one is current."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.schema = schema
        self._files = Folder(spark, path)

    def read(self) -> DataFrame:
        """Read the latest complete snapshot, or return an empty DataFrame if there is none."""
        reader = self.spark.read.schema(self.schema)
        for name in reversed(self._files.names()):
            if self._files.has(f"{name}/{_COMPLETE_MARKER}"):
                return reader.parquet(f"{self._files.path}/{name}")
        return reader.parquet()

    def replace(self, df: DataFrame) -> None:
        """Write the next snapshot. ``df`` may be derived from the current one."""
        name = f"{max(map(int, self._files.names()), default=0) + 1:09d}"
        write_parquet(df.select(*self.schema.names), f"{self._files.path}/{name}")
        self._files.publish_text(f"{name}/{_COMPLETE_MARKER}", "")
