"""Storage queries for partitioning, compression, retention, sizing and sharding."""

from datetime import date, timedelta
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugefold.functions.readings import (
    list_count,
    list_sum,
    reading_count,
    reading_sum,
)
from gaugefold.functions.times import (
    DAY,
    MAX_TIMESTAMP,
    MINUTE,
    WEEK,
    between,
    hour_of_day,
    is_one_of,
    utc,
)
from gaugefold.operators import inventory, rollup, traffic
from gaugefold.operators.combine import labelled_union
from gaugefold.plans import sizing, upkeep
from gaugefold.plans.ingest import load_messages
from gaugefold.plans.rollups import build_cascade_jobs
from gaugefold.plans.warehouse import Warehouse
from gaugefold.queries.common import create_loaded_warehouse
from gaugefold.schemas import RAW, READING_SUM, ROLLUP_VALUES, SENSOR
from gaugefold.session import run_concurrently
from gaugefold.sources.files import OwnedFolderRegistry, materialize, work_folder
from gaugefold.sources.partitioned import PartitionedTable
from gaugefold.sources.sharded import SHARD_KEY, ShardedTable
from gaugefold.sources.tables import INPUT_SCHEMAS, read_table

_DAILY_MAINTENANCE_TIME = utc("2025-01-06")
_WEEKLY_MAINTENANCE_TIME = utc("2024-10-27")
_RAW_RETENTION = timedelta(days=7)
_TABLES = {
    "raw": "sensors",
    "minute": "minute_history",
    "hour": "hour_history",
    "day": "day_history",
}


def partition_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the raw table's day partitions with those expected up to a week ahead, flagging gaps."""
    messages = read_table(spark, data_dir, "sensors")
    return inventory.build_day_calendar(
        messages, date(2024, 12, 26), _DAILY_MAINTENANCE_TIME, upkeep.PLAN_AHEAD[DAY]
    )


def _value_totals(table: PartitionedTable) -> tuple[Column, Column]:
    """Return expressions for the count and sum of the non-null values in a raw or rollup row."""
    values = F.array(*ROLLUP_VALUES)
    return (
        (reading_count(), reading_sum())
        if table.schema == RAW
        else (list_count(values), list_sum(values))
    )


def _min_max_aggregates() -> list[Column]:
    return [
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
    ]


def _store_and_compress(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    table = PartitionedTable(spark, work_folder(spark, name), INPUT_SCHEMAS[name])
    table.overwrite(read_table(spark, data_dir, name))
    upkeep.compress_old(table, _DAILY_MAINTENANCE_TIME)

    df = sizing.read_with_file_metadata(table).withColumn(
        "partition_date", table.partition()
    )
    value_count, value_sum = _value_totals(table)
    partition_stats = sizing.aggregate_storage_stats(
        df, ["partition_date"], value_count=value_count, value_sum=value_sum
    )
    return partition_stats.select(
        "partition_date",
        upkeep.is_compressed(table).alias("compressed"),
        "row_count",
        F.when(F.col("value_count") > 0, F.col("value_sum"))
        .cast(READING_SUM)
        .alias("value_sum"),
        "stored_bytes",
    )


def compress_old_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw and minute tables, compress partitions older than five days, and report daily totals and sizes."""
    table_names = ("sensors", "minute_history")
    reports = run_concurrently(
        spark,
        *(partial(_store_and_compress, spark, data_dir, name) for name in table_names),
    )
    return labelled_union("table_name", dict(zip(table_names, reports)))


def maintain_week_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the week table, compress partitions older than five weeks, and list all partitions up to two weeks ahead."""
    table = Warehouse.fresh(spark).rollups[WEEK]
    table.overwrite(
        rollup.roll_up_to_grain(read_table(spark, data_dir, "day_history"), WEEK)
    )
    upkeep.compress_old(table, _WEEKLY_MAINTENANCE_TIME)

    partition_stats = upkeep.count_partition_rows(table, *_min_max_aggregates())
    calendar = inventory.fill_missing_partitions(
        partition_stats,
        WEEK,
        utc("2023-11-26"),
        _WEEKLY_MAINTENANCE_TIME + upkeep.PLAN_AHEAD[WEEK],
    )
    state = (
        F.when(F.col("row_count") == 0, "empty")
        .when(upkeep.is_compressed(table), "compressed")
        .otherwise("recent")
    )
    week_start = F.col("partition_date").alias("week_start")
    return calendar.select(
        week_start, "row_count", "min_value", "max_value", state.alias("state")
    )


def retention_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw table, drop partitions past the seven-day retention period, and count rows before and after."""
    table = create_loaded_warehouse(spark, data_dir).raw
    counts_before = materialize(
        upkeep.count_partition_rows(table), "counts"
    ).withColumnRenamed("row_count", "rows_before")
    dropped_partitions = upkeep.drop_expired(
        table, utc("2025-01-06 02:00"), _RAW_RETENTION
    )
    return counts_before.join(
        upkeep.count_partition_rows(table), "partition_date", "left"
    ).select(
        "partition_date",
        F.when(is_one_of("partition_date", dropped_partitions), "dropped")
        .otherwise("kept")
        .alias("action"),
        "rows_before",
        F.zeroifnull("row_count").alias("rows_after"),
    )


def sizing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw table and its four rollups, and report the row count and size of each."""
    return sizing.run_sizing(
        Warehouse.fresh(spark), read_table(spark, data_dir, "sensors")
    )


def layout_size_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the storage size of the wide and array layouts, with and without compression, to help choose one."""
    return sizing.compare_layouts(
        read_table(spark, data_dir, "sensors"), work_folder(spark, "layouts")
    )


def shard_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data skew that 64 shards keyed by sensor ID would have, and the hot keys causing it."""
    return traffic.compute_shard_balance(read_table(spark, data_dir, "sensors"))


def _create_sharded_copy(
    spark: SparkSession, data_dir: str, name: str, shards: int
) -> DataFrame:
    table = ShardedTable(spark, work_folder(spark, name), INPUT_SCHEMAS[name])
    table.write(read_table(spark, data_dir, name), shards)
    return table.read()


def colocated_sensor_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw and rollup tables with one shard per core, and count rows per sensor ID at every grain."""
    num_shards = spark.sparkContext.defaultParallelism
    sharded_dfs = run_concurrently(
        spark,
        *(
            partial(_create_sharded_copy, spark, data_dir, name, num_shards)
            for name in _TABLES.values()
        ),
    )
    return inventory.build_sensor_inventory(dict(zip(_TABLES, sharded_dfs)), SHARD_KEY)


def warehouse_scale_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and roll up two batches, resharding from 32 to 64 in between, and report the shard per sensor and day."""
    warehouse = Warehouse.fresh(spark)
    messages = read_table(spark, data_dir, "sensors")
    for num_shards, (start, end) in zip(
        (32, 64), pairwise([None, utc("2025-01-01"), None])
    ):
        tables = warehouse.raw, warehouse.rollups[MINUTE]
        run_concurrently(
            spark, *(partial(upkeep.distribute, table, num_shards) for table in tables)
        )
        load_messages(
            warehouse,
            messages.filter(between("ingest_time", start, end)),
            {"load with shards": num_shards},
        )
        build_cascade_jobs(warehouse)[0].run(end or MAX_TIMESTAMP)

    reopened = Warehouse(spark, warehouse.root)
    group_cols = [*SENSOR, F.col("sensed_date").alias("partition_date"), "shard"]
    raw_groups, minute_groups = (
        table.read_located().groupBy(*group_cols)
        for table in (reopened.raw, reopened.rollups[MINUTE])
    )
    return raw_groups.agg(F.count("*").alias("raw_rows")).join(
        minute_groups.agg(F.count("*").alias("minute_rows"), *_min_max_aggregates()),
        [*SENSOR, "partition_date", "shard"],
        "full",
    )


def _store_and_reclaim(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    open_table = partial(
        PartitionedTable,
        spark,
        work_folder(spark, name),
        INPUT_SCHEMAS[name],
        own=OwnedFolderRegistry(),
    )
    source_df = read_table(spark, data_dir, name)
    for hour in range(0, 24, 6):
        open_table().append(
            source_df.filter(hour_of_day("sensed_time").between(hour, hour + 5)),
            {"first hour": hour},
        )

    def compute_partition_stats(suffix: str, *aggregates: Column) -> DataFrame:
        stats = upkeep.count_partition_rows(open_table(), *aggregates).join(
            sizing.compute_partition_file_stats(open_table()), partition_col, "full"
        )
        column_renames = {
            "row_count": f"rows_{suffix}",
            "files": f"files_{suffix}",
            "bytes": f"bytes_{suffix}",
        }
        return stats.withColumnsRenamed(column_renames)

    partition_col, (value_count, value_sum) = "partition_date", _value_totals(
        open_table()
    )
    stats_before = materialize(compute_partition_stats("before"), "before-upkeep")
    partitions_by_action = upkeep.maintain_table(
        open_table(),
        _DAILY_MAINTENANCE_TIME,
        _RAW_RETENTION if name == "sensors" else None,
    )
    stats_after = compute_partition_stats(
        "after",
        F.when(F.sum(value_count) > 0, F.sum(value_sum))
        .cast(READING_SUM)
        .alias("value_sum"),
    )
    action = (
        F.when(is_one_of(partition_col, partitions_by_action["dropped"]), "dropped")
        .when(
            is_one_of(partition_col, partitions_by_action["compressed"]), "compressed"
        )
        .when(F.col(partition_col) < _DAILY_MAINTENANCE_TIME.date(), "merged")
        .otherwise("untouched")
    )
    size_cols = ("files_before", "files_after", "bytes_before", "bytes_after")
    report = stats_before.join(stats_after, partition_col, "left").fillna(
        0, ["rows_after", "files_after", "bytes_after"]
    )
    return report.select(
        partition_col,
        action.alias("action"),
        "rows_before",
        "rows_after",
        "value_sum",
        *size_cols,
    )


def warehouse_reclaim_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write four tables in small batches, then compact, compress and expire partitions and report space reclaimed per day."""
    reports = run_concurrently(
        spark,
        *(
            partial(_store_and_reclaim, spark, data_dir, name)
            for name in _TABLES.values()
        ),
    )
    return labelled_union("table_name", dict(zip(_TABLES.values(), reports)))
