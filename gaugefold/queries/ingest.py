"""Queries for message ingestion, export and layout conversion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from gaugefold.functions.readings import pack_readings
from gaugefold.functions.times import HOUR, utc
from gaugefold.operators import inventory, messages, points
from gaugefold.plans import ingest
from gaugefold.plans.rollups import build_cascade_jobs
from gaugefold.plans.warehouse import Warehouse
from gaugefold.queries.common import (
    FIRST_LOAD,
    create_loaded_warehouse,
    read_stored_messages,
)
from gaugefold.schemas import LINE_KEY, MESSAGE_HEADER, RAW, make_schema
from gaugefold.sources import csv_lines, synthetic
from gaugefold.sources.files import work_folder
from gaugefold.sources.partitioned import PartitionedTable
from gaugefold.sources.tables import read_table


def ingest_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landing CSV lines into the raw table and return its rows with their file name and line number."""
    warehouse = Warehouse.fresh(spark)
    ingest.load_lines(warehouse, read_table(spark, data_dir, "landing_lines"))
    return read_stored_messages(warehouse, *LINE_KEY)


def ingest_csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine landing lines that violate the raw schema and return them for repair, with the rejection reason."""
    warehouse = Warehouse.fresh(spark)
    ingest.validate_and_quarantine_lines(
        warehouse, read_table(spark, data_dir, "landing_lines")
    )
    return warehouse.rejected_lines.read().select(*LINE_KEY, "reason", "raw_line")


def ingest_change_feed_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the change feed into a copy of the raw table (last write wins) and return the result."""
    warehouse = create_loaded_warehouse(spark, data_dir)
    ingest.merge_changes(warehouse, read_table(spark, data_dir, "change_feed"))
    warehouse.raw.purge()
    return read_stored_messages(warehouse)


def change_feed_to_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the rollups, then merge and propagate each region's batch of changes, and return the hour table."""
    warehouse = create_loaded_warehouse(spark, data_dir)
    changes = read_table(spark, data_dir, "change_feed")
    for job in build_cascade_jobs(warehouse)[:2]:
        job.rebuild(warehouse.raw.version().partitions)
    for (region,) in sorted(changes.select("write_region").distinct().collect()):
        ingest.merge_and_roll_up(
            warehouse, changes.filter(F.col("write_region") == region)
        )
        warehouse.raw.purge()
    return warehouse.rollups[HOUR].read()


def load_raw_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk-load the messages into the day-partitioned raw table and return daily control totals."""
    return inventory.compute_daily_control_totals(
        create_loaded_warehouse(spark, data_dir).raw.read()
    )


def export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the messages as headerless CSV files, read them back, and return each CSV line with its date."""
    export_dir = work_folder(spark, "export")
    csv_lines.write_export(read_table(spark, data_dir, "sensors"), export_dir)
    return csv_lines.format_csv_lines(csv_lines.read_export(spark, export_dir))


def files_to_hour_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landing CSV lines into the raw table and build the minute and hour rollups in one job."""
    warehouse = Warehouse.fresh(spark)
    ingest.load_and_roll_up(warehouse, read_table(spark, data_dir, "landing_lines"))
    return warehouse.rollups[HOUR].read()


def master_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert sensor names from the messages into a copy of the master table and return the action taken per ID."""
    warehouse = Warehouse.fresh(spark)
    warehouse.master.replace(read_table(spark, data_dir, "sensor_master"))
    return ingest.refresh_master(warehouse, read_table(spark, data_dir, "sensors"))


def wide_to_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the messages in the array layout, normalizing sensor names into the master table."""
    warehouse = Warehouse.fresh(spark)
    ingest.convert_to_arrays(warehouse, read_table(spark, data_dir, "sensors"))
    return warehouse.arrays.read()


def array_to_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the array-layout messages into the wide raw table, looking up sensor names in the master table."""
    warehouse = Warehouse.fresh(spark)
    array_messages, master = (
        read_table(spark, data_dir, name) for name in ("sensor_arrays", "sensor_master")
    )
    ingest.load_arrays(warehouse, array_messages, master, FIRST_LOAD)
    return read_stored_messages(warehouse)


def unpivot_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the messages to long format, with one row per sensor and second."""
    return points.unpivot(read_table(spark, data_dir, "sensors"))


def dedupe_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store only the latest version of each resent or corrected message, so that rollups count it once."""
    deduped_table = PartitionedTable(
        spark, work_folder(spark, "cleaned"), make_schema(RAW, versions=LongType())
    )
    deduped_table.overwrite(
        messages.get_latest_versions(read_table(spark, data_dir, "sensors"))
    )
    return pack_readings(deduped_table.read()).select(
        *MESSAGE_HEADER, "readings", "versions"
    )


def generate_trial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load an hour of synthetic messages for every sensor in the master table, to load-test a deployment."""
    warehouse = Warehouse.fresh(spark)
    start = utc("2024-06-01")
    synthetic_messages = synthetic.generate_messages(
        read_table(spark, data_dir, "sensor_master"), start, start + HOUR.length
    )
    ingest.load_messages(warehouse, synthetic_messages, FIRST_LOAD)
    return read_stored_messages(warehouse)
