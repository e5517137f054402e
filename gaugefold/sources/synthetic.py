"""Synthetic sensors and messages for smoke-testing an installation and sizing a cluster.

Values are hashes of the seed and the row key rather than draws from ``rand``, so a retried task
produces the same rows.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugefold.functions.readings import TICKS_PER_UNIT, from_ticks, unpack_readings
from gaugefold.functions.times import MINUTE, shift_timestamp, to_micros
from gaugefold.operators.master import get_master_names
from gaugefold.schemas import READINGS_PER_MESSAGE, SENSOR

# Family prefixes for synthetic names such as SA-1234, and the number of serial numbers per family.
SENSOR_FAMILIES = ("SA", "SB", "SC", "SD", "SE", "RA", "RB", "GF", "GT", "CL")
SERIAL_NUMBER_COUNT = 10_000

_MINUTES_PER_CHUNK = 1440
_ROWS_PER_TASK = 500_000


def generate_sensor_master(
    spark: SparkSession, num_sensors: int, seed: int = 0
) -> DataFrame:
    """Generate ids 1 to ``num_sensors`` with random names. As in a real fleet, some ids share a name."""
    family = F.get(
        F.array(*map(F.lit, SENSOR_FAMILIES)),
        F.pmod(F.hash(F.lit(seed), "id"), len(SENSOR_FAMILIES)),
    )
    serial = F.pmod(F.xxhash64(F.lit(seed), "id"), SERIAL_NUMBER_COUNT)
    name = F.concat_ws("-", family, serial)
    return spark.range(1, num_sensors + 1).select(
        F.col("id").alias("sensor_id"), name.alias("sensor_name")
    )


def generate_messages(
    master: DataFrame, start: datetime, end: datetime, seed: int = 0
) -> DataFrame:
    """Generate one message per named sensor for each minute that starts in ``[start, end)``.

    Each message arrives at the end of its minute, with readings uniformly distributed over [0, 1).
    """
    start_minute, end_minute = (
        to_micros(MINUTE.ceil(timestamp)) // MINUTE.micros for timestamp in (start, end)
    )
    if start_minute >= end_minute:
        raise ValueError("the period must hold the start of a minute")
    sensors = get_master_names(master)
    # The output is far larger than the master, so Spark cannot infer the parallelism from the input size.
    num_rows = sensors.count() * (end_minute - start_minute)
    num_partitions = max(
        master.sparkSession.sparkContext.defaultParallelism, num_rows // _ROWS_PER_TASK
    )
    chunk_starts = F.sequence(
        F.lit(start_minute), F.lit(end_minute - 1), F.lit(_MINUTES_PER_CHUNK)
    )
    minutes = F.sequence(
        "piece", F.least(F.col("piece") + _MINUTES_PER_CHUNK, F.lit(end_minute)) - 1
    )
    seconds = F.sequence(F.lit(0), F.lit(READINGS_PER_MESSAGE - 1))

    def generate_reading(second):
        return from_ticks(
            F.pmod(
                F.xxhash64(F.lit(seed), "sensor_id", "minute", second), TICKS_PER_UNIT
            )
        )

    sensed_time = MINUTE.start_of_number(F.col("minute"))
    return unpack_readings(
        sensors.withColumn("piece", F.explode(chunk_starts))
        .repartition(num_partitions, "sensor_id", "piece")
        .withColumn("minute", F.explode(minutes))
        .select(
            *SENSOR,
            sensed_time.alias("sensed_time"),
            shift_timestamp(sensed_time, MINUTE.length).alias("ingest_time"),
            F.transform(seconds, generate_reading).alias("readings"),
        )
    )
