"""The input tables of a data folder, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from gaugefold import schemas

INPUT_SCHEMAS = {
    "sensors": schemas.RAW,
    "sensor_arrays": schemas.RAW_ARRAYS,
    "sensor_master": schemas.MASTER,
    "landing_lines": schemas.LANDED_LINES,
    "change_feed": schemas.CHANGE_FEED,
    "minute_history": schemas.ROLLUP,
    "hour_history": schemas.ROLLUP,
    "day_history": schemas.ROLLUP,
    "rollup_progress": schemas.PROGRESS,
    "chart_series": schemas.CHART_SERIES,
    "dashboard_requests": schemas.DASHBOARD_REQUESTS,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a file or a folder."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(data_dir, name))
