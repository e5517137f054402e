"""A copy of the raw table optimized for lookups by sensor name.

Names are hashed into buckets, one partition each, so a lookup scans only its own bucket's files.
Within a file the rows are sorted by name, so Parquet page statistics allow skipping most other rows.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from gaugefold.schemas import RAW, make_schema
from gaugefold.sources.files import Folder, rebalance_by, write_parquet

_BUCKET_COUNT_FILE = "_name_groups"
_TARGET_BUCKET_BYTES = 256 * 1024**2
_FEWEST_GROUPS, _MOST_GROUPS = 16, 4096


def estimate_bucket_count(table_bytes: int) -> int:
    """Estimate the number of hash buckets for a raw table of the given size."""
    return min(max(table_bytes // _TARGET_BUCKET_BYTES, _FEWEST_GROUPS), _MOST_GROUPS)


def _hash_bucket(name: Column, groups: int) -> Column:
    return F.pmod(F.xxhash64(name), groups).cast("int")


class NameOrderedCopy:
    """Reader for a fully written copy of the raw table, bucketed by sensor name."""

    def __init__(self, spark: SparkSession, path: str):
        self._groups = int(Folder(spark, path).read_text(_BUCKET_COUNT_FILE))
        self._rows = spark.read.schema(
            make_schema(RAW, name_group=IntegerType())
        ).parquet(path)

    @classmethod
    def write(cls, messages: DataFrame, path: str, groups: int) -> "NameOrderedCopy":
        """Write ``messages`` to a new directory. Rebalancing splits buckets skewed by a high-volume name."""
        bucketed = rebalance_by(
            messages.withColumn(
                "name_group", _hash_bucket(F.col("sensor_name"), groups)
            ),
            "name_group",
        )
        sorted_messages = bucketed.sortWithinPartitions(
            "name_group", "sensor_name", "sensor_id", "sensed_time"
        )
        write_parquet(sorted_messages, path, ["name_group"])
        Folder(messages.sparkSession, path).publish_text(
            _BUCKET_COUNT_FILE, str(groups)
        )
        return cls(messages.sparkSession, path)

    def read_name(self, name: str) -> DataFrame:
        """Return the messages whose sensor name matches ``name`` exactly."""
        bucket_filter = F.col("name_group") == _hash_bucket(F.lit(name), self._groups)
        return self._rows.filter(bucket_filter & (F.col("sensor_name") == name)).drop(
            "name_group"
        )

    def resolve(self, requests: DataFrame) -> DataFrame:
        """Return the sensor ids for each requested ``sensor_name``, with their message counts and time ranges."""
        names = requests.select("sensor_name").dropna().distinct()
        buckets = [
            row[0]
            for row in names.select(_hash_bucket(F.col("sensor_name"), self._groups))
            .distinct()
            .collect()
        ]
        sensor_stats = (
            self._rows.filter(F.col("name_group").isin(buckets))
            .groupBy("sensor_name", "sensor_id")
            .agg(
                F.count("*").alias("messages"),
                F.min("sensed_time").alias("first_sensed"),
                F.max("sensed_time").alias("last_sensed"),
            )
        )
        return sensor_stats.join(names.hint("rebalance"), "sensor_name", "left_semi")
