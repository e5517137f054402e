"""Data quality queries for completeness, consistency and timeliness."""

from pyspark.sql import DataFrame, SparkSession

from gaugefold.functions.times import DAY, HOUR, MINUTE, utc
from gaugefold.operators import master, points, quality, traffic
from gaugefold.operators.combine import labelled_union
from gaugefold.sources.tables import read_table


def raw_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null readings, timestamp anomalies, invalid names and exact duplicate messages per day."""
    return quality.compute_raw_quality_metrics(read_table(spark, data_dir, "sensors"))


def rollup_constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored rollup buckets with unaligned timestamps, duplicate rows or inconsistent aggregates."""
    tables = {
        grain: read_table(spark, data_dir, f"{grain.name}_history")
        for grain in (MINUTE, HOUR, DAY)
    }
    return labelled_union(
        "grain",
        {
            grain.name: quality.find_rollup_violations(tables[grain], grain)
            for grain in tables
        },
    )


def master_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sensor master records that violate the assumed uniqueness of ID and name."""
    return master.find_key_conflicts(read_table(spark, data_dir, "sensor_master"))


def master_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile messages with the sensor master, flagging unknown IDs, name mismatches and inactive sensors."""
    return master.reconcile_with_master(
        read_table(spark, data_dir, "sensor_master"),
        read_table(spark, data_dir, "sensors"),
    )


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals in which a sensor missed its once-a-minute message."""
    return quality.find_reporting_gaps(read_table(spark, data_dir, "sensors"))


def hourly_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the minutes and seconds with data per registered sensor ID and hour, including empty hours."""
    sensor_master, messages = (
        read_table(spark, data_dir, name) for name in ("sensor_master", "sensors")
    )
    return quality.compute_hourly_coverage(
        sensor_master, messages, utc("2024-12-26"), utc("2025-01-06 06:00")
    )


def frozen_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find flatlines, where a sensor reported a constant value for at least two minutes."""
    return points.find_flatlines(read_table(spark, data_dir, "sensors"))


def ingest_load_and_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly ingest volume and latency, for sizing the cluster and the jobs' allowed lateness."""
    return traffic.compute_ingest_metrics(read_table(spark, data_dir, "sensors"))


def approx_heavy_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sensor IDs that send over 2% of a day's messages and would overload their shard."""
    return traffic.find_heavy_hitters(read_table(spark, data_dir, "sensors"))


def approx_active_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct active sensors per hour, day and week."""
    return traffic.active_sensors(read_table(spark, data_dir, "hour_history"))
