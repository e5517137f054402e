"""Spark SQL views over the warehouse tables."""

from pyspark.sql import functions as F

from gaugefold.functions.times import instant
from gaugefold.operators.point_lists import make_lttb_udf
from gaugefold.plans.rollups import build_cascade_jobs
from gaugefold.plans.warehouse import Warehouse


def create_views(warehouse: Warehouse) -> None:
    """Create temporary views over the current table snapshots and register the ``lttb`` UDF.

    The views are ``sensors``, ``sensors_by_minute``, ``sensors_by_hour``, ``sensors_by_day``,
    ``sensors_by_week``, ``sensor_master``, ``chart_points`` and ``rollup_progress``. Filtering a view on
    ``sensed_date``, ``week_start`` or ``reading_date`` enables partition pruning.
    """
    spark = warehouse.spark
    tables = {"sensors": warehouse.raw, "chart_points": warehouse.chart_points}
    tables |= {
        f"sensors_by_{grain.name}": table for grain, table in warehouse.rollups.items()
    }
    for view_name, table in tables.items():
        table.read_located().createOrReplaceTempView(view_name)
    warehouse.master.read().createOrReplaceTempView("sensor_master")
    watermarks = [
        F.struct(
            F.lit(job.rules.grain.name).alias("grain"),
            instant(job.mark()).alias("rolled_at"),
        )
        for job in build_cascade_jobs(warehouse)
    ]
    spark.tvf.inline(F.array(*watermarks)).dropna().createOrReplaceTempView(
        "rollup_progress"
    )
    spark.udf.register("lttb", make_lttb_udf())
