"""Write-once table copies, stored as Spark bucketed tables with matching bucketing by sensor id.

Aggregations by ``sensor_id`` and ``spread`` need no shuffle at any scale, because each task reads one
shard. ``spread`` is a salt that distributes the rows of skewed ids across all shards; it is 0 otherwise.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from gaugefold.functions.shards import get_shard_id
from gaugefold.schemas import make_schema
from gaugefold.session import holding
from gaugefold.sources.files import (
    WRITE_SETTINGS,
    Folder,
    rebalance_by,
    parquet_options,
)

SHARD_KEY = ("sensor_id", "spread")
_SHARD_COUNT_FILE = "_shards"


def _generate_temp_name() -> str:
    return f"gaugefold_{uuid.uuid4().hex}"


def _salt_skewed_ids(df: DataFrame, shards: int) -> DataFrame:
    """Salt the ids that have more rows than an average shard. There are always fewer such ids than shards."""
    skewed_ids = (
        df.groupBy("sensor_id").count().filter(F.col("count") * shards > df.count())
    )
    salt = F.pmod(F.xxhash64(*df.columns), F.lit(4 * shards)).cast("int")
    joined_df = df.join(F.broadcast(skewed_ids), "sensor_id", "left")
    return joined_df.select(
        *df.columns, F.when(F.col("count").isNull(), 0).otherwise(salt).alias("spread")
    )


class ShardedTable:
    """A folder of bucketed files, registered in the catalog only while being written or opened."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema

    def write(self, df: DataFrame, shards: int) -> None:
        """Write the new table. The shard count is stored last, so an incomplete table cannot be opened."""
        table_name = _generate_temp_name()
        salted_df = _salt_skewed_ids(df, shards)
        rebalanced_df = rebalance_by(
            salted_df.withColumn("shard", get_shard_id(shards, *SHARD_KEY)), "shard"
        ).drop("shard")
        writer = rebalanced_df.write.bucketBy(shards, *SHARD_KEY).sortBy(
            "sensor_id", "sensed_time"
        )
        with holding(self.spark, WRITE_SETTINGS):
            writer.saveAsTable(
                table_name, format="parquet", path=self.path, **parquet_options()
            )
        self._forget(table_name)
        Folder(self.spark, self.path).publish_text(_SHARD_COUNT_FILE, str(shards))

    def read(self) -> DataFrame:
        """Read the files as a bucketed table, including the ``spread`` salt column."""
        table_name = _generate_temp_name()
        shards = int(Folder(self.spark, self.path).read_text(_SHARD_COUNT_FILE))
        self.spark.sql(
            f"CREATE TABLE {table_name} ({make_schema(self.schema, spread=IntegerType()).toDDL()}) USING parquet "
            f"CLUSTERED BY ({', '.join(SHARD_KEY)}) INTO {shards} BUCKETS LOCATION :path",
            args={"path": self.path},
        )
        try:
            return self.spark.table(table_name)
        finally:
            self._forget(table_name)

    def _forget(self, table_name: str) -> None:
        """Drop the catalog entry. The table is external, so its files are not deleted."""
        self.spark.sql(f"DROP TABLE {table_name}")
