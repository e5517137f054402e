"""Replay an archived table through a streaming job in its original arrival order."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gaugefold.session import WIDE_ROW_SETTINGS, holding
from gaugefold.sources.files import Folder, OwnedFolder, get_shared_root, write_parquet
from gaugefold.streaming.sinks import Queries, await_queries

# Maximum input bytes per core in one micro-batch. A windowed job keeps a batch's windows in state
# until the next batch closes them; other jobs only risk redoing one batch after a failure.
_WINDOWED_BATCH_BYTES = 64 * 1024**2
_PLAIN_BATCH_BYTES = 1024**3


def estimate_batch_count(spark: SparkSession, path: str, windowed: bool) -> int:
    """Estimate the number of micro-batches (at least two) from the archive size and the cluster's parallelism."""
    bytes_per_core = _WINDOWED_BATCH_BYTES if windowed else _PLAIN_BATCH_BYTES
    return 2 + Folder(spark, path).size() // (
        bytes_per_core * spark.sparkContext.defaultParallelism
    )


def replay(
    spark: SparkSession,
    path: str,
    schema: StructType,
    arrival: str,
    start: Callable[[DataFrame], Queries],
    batches: int,
) -> None:
    """Stream the Parquet table at ``path`` through the job launched by ``start`` and wait for it to finish.

    The archive is unordered, so it is first range-partitioned by its ``arrival`` column into one file per
    batch and core. A single stream reads those files in order, and they are deleted once it finishes.
    """
    num_cores = spark.sparkContext.defaultParallelism
    folder = OwnedFolder(spark, get_shared_root(spark), "replay")
    staging_path = f"{folder.path}/inbox"
    write_parquet(
        spark.read.schema(schema)
        .parquet(path)
        .repartitionByRange(batches * num_cores, arrival),
        staging_path,
    )
    files = folder.date_by_name("inbox")
    stream = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", -(-len(files) // batches))
        .parquet(staging_path)
    )
    # A stream keeps the settings it starts with, and each shuffle partition has state to checkpoint.
    with holding(
        spark, {"spark.sql.shuffle.partitions": str(num_cores), **WIDE_ROW_SETTINGS}
    ):
        queries = start(stream)
    await_queries(queries)
    folder.remove("inbox")
