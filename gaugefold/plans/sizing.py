"""Table storage statistics, measured from the data files actually written."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from gaugefold.functions.readings import (
    list_count,
    list_sum,
    pack_readings,
    reading_count,
    reading_sum,
)
from gaugefold.functions.text import size_text
from gaugefold.functions.totals import count_and_sum_columns
from gaugefold.operators.combine import labelled_union, union_all
from gaugefold.plans.ingest import load_messages
from gaugefold.plans.rollups import build_cascade_jobs
from gaugefold.plans.warehouse import Warehouse
from gaugefold.schemas import HEADER, RAW, READING, make_schema
from gaugefold.session import holding, run_concurrently
from gaugefold.sources.files import COMPACT_CODEC, Folder
from gaugefold.sources.partitioned import PartitionedTable

_LAYOUTS = {"wide": RAW, "array": make_schema(HEADER, readings=ArrayType(READING))}
_LISTING_TASKS = 32


def read_with_file_metadata(table: PartitionedTable) -> DataFrame:
    """Read a table with the ``file_path`` and ``file_size`` of each row's data file."""
    return table.read().select("*", "_metadata.file_path", "_metadata.file_size")


def aggregate_storage_stats(
    df: DataFrame, keys: Sequence[str] = (), **metrics: Column
) -> DataFrame:
    """Compute ``row_count``, ``stored_bytes`` and each metric's sum per group of `read_with_file_metadata` rows."""
    metrics = {"row_count": F.lit(1), **metrics}
    grouped_by_file = df.groupBy(
        *keys, "file_path", F.col("file_size").alias("stored_bytes")
    )
    per_file_df = grouped_by_file.agg(
        *(F.sum(metric).alias(name) for name, metric in metrics.items())
    )
    totals_df = per_file_df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in (*metrics, "stored_bytes"))
    )
    return totals_df.fillna(0, ["row_count", "stored_bytes"])


def compute_partition_file_stats(table: PartitionedTable) -> DataFrame:
    """Count the stored data ``files`` and their ``bytes`` per ``partition_date``, including superseded files."""
    spark = table.spark
    folders = Folder(table.spark, table.path).names("data")
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.parquet"
    )
    with holding(
        spark,
        {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
                _LISTING_TASKS
            )
        },
    ):
        files_df = reader.load([f"{table.path}/data/{folder}" for folder in folders])
    partition_date = (
        F.regexp_extract("path", f".*/{table.partition_column}=([^/]+)/", 1)
        .cast("date")
        .alias("partition_date")
    )
    return files_df.groupBy(partition_date).agg(
        F.count("*").alias("files"), F.sum("length").alias("bytes")
    )


def compute_table_sizes(warehouse: Warehouse) -> DataFrame:
    """Return the row count and size in bytes of the raw table and the four rollup tables."""
    sizes = {
        name: aggregate_storage_stats(read_with_file_metadata(table))
        for name, table in warehouse.core_tables.items()
    }
    return labelled_union("table_name", sizes).withColumn(
        "size_text", size_text(F.col("stored_bytes"))
    )


def run_sizing(warehouse: Warehouse, messages: DataFrame) -> DataFrame:
    """Load ``messages`` into an empty warehouse, build all rollups including open buckets, and return table sizes."""
    load_messages(warehouse, messages, {"sizing": 1})
    days = warehouse.raw.version().partitions
    for job in build_cascade_jobs(warehouse):
        job.rebuild(days)
    return compute_table_sizes(warehouse)


def _measure_layout(
    messages: DataFrame, folder: str, layout: str, compressed: bool
) -> DataFrame:
    codec = COMPACT_CODEC if compressed else "uncompressed"
    table = PartitionedTable(
        messages.sparkSession, f"{folder}/{layout}-{codec}", _LAYOUTS[layout]
    )
    table.append(
        messages if layout == "wide" else pack_readings(messages), {"copy": 1}, codec
    )
    count, total = (
        (reading_count(), reading_sum())
        if layout == "wide"
        else (list_count(), list_sum())
    )
    return aggregate_storage_stats(
        read_with_file_metadata(table), value_count=count, value_sum=total
    ).select(
        F.lit(layout).alias("layout"),
        F.lit(compressed).alias("compressed"),
        "row_count",
        *count_and_sum_columns(),
        "stored_bytes",
    )


def compare_layouts(messages: DataFrame, folder: str) -> DataFrame:
    """Write wide messages in both layouts, with and without compression, and return each copy's totals and size."""
    tasks = [
        partial(_measure_layout, messages, folder, layout, compressed)
        for layout in _LAYOUTS
        for compressed in (False, True)
    ]
    return union_all(run_concurrently(messages.sparkSession, *tasks))
