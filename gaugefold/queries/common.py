"""Helpers shared by the query modules."""

from pyspark.sql import DataFrame, SparkSession

from gaugefold.functions.readings import pack_readings
from gaugefold.plans.ingest import load_messages
from gaugefold.plans.warehouse import Warehouse
from gaugefold.schemas import MESSAGE_HEADER
from gaugefold.sources.tables import read_table

FIRST_LOAD = {"initial load": 1}


def create_loaded_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a new warehouse and load ``sensors`` into its raw table."""
    warehouse = Warehouse.fresh(spark)
    load_messages(warehouse, read_table(spark, data_dir, "sensors"), FIRST_LOAD)
    return warehouse


def read_stored_messages(warehouse: Warehouse, *leading_columns: str) -> DataFrame:
    """Read the raw table with its readings packed into a single array column."""
    return pack_readings(warehouse.raw.read()).select(
        *leading_columns, *MESSAGE_HEADER, "readings"
    )
