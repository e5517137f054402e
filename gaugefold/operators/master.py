"""Name lookups, upserts and data quality checks for the sensor master, which has no enforced key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugefold.operators.combine import join_lookup
from gaugefold.schemas import SENSOR


def get_master_names(master: DataFrame) -> DataFrame:
    """Return the minimum non-null name per id, so that joins on the id cannot fan out."""
    return (
        master.dropna(subset=SENSOR)
        .groupBy("sensor_id")
        .agg(F.min("sensor_name").alias("sensor_name"))
    )


def get_master_ids(master: DataFrame) -> DataFrame:
    """Return the distinct non-null ids in the master, including those without a name."""
    return master.select("sensor_id").filter(F.col("sensor_id").isNotNull()).distinct()


def compute_master_updates(master: DataFrame, messages: DataFrame) -> DataFrame:
    """Return one row per id with the name from its latest message, its ``old_name`` and the upsert ``action``."""
    latest_first = F.struct(
        -F.unix_micros("sensed_time"), -F.unix_micros("ingest_time"), "sensor_name"
    )
    incoming = messages.groupBy("sensor_id").agg(
        F.min(latest_first)["sensor_name"].alias("sent_name")
    )
    existing = (
        master.filter(F.col("sensor_id").isNotNull())
        .groupBy("sensor_id")
        .agg(F.min("sensor_name").alias("old_name"), F.lit(True).alias("listed"))
    )
    name = F.coalesce("sent_name", "old_name")
    action = (
        F.when(F.col("listed").isNull(), "inserted")
        .when(name.eqNullSafe(F.col("old_name")), "kept")
        .otherwise("updated")
    )
    joined = existing.join(incoming, "sensor_id", "full")
    return joined.select(
        "sensor_id", name.alias("sensor_name"), "old_name", action.alias("action")
    )


def find_key_conflicts(master: DataFrame) -> DataFrame:
    """Return entries that are incomplete, duplicated, or share their id or name with another entry."""
    entries = master.groupBy(*SENSOR).agg(F.count("*").alias("copies"))
    name_counts = entries.groupBy("sensor_id").agg(
        F.count("sensor_name").alias("names_for_id")
    )
    id_counts = entries.groupBy("sensor_name").agg(
        F.count("sensor_id").alias("ids_for_name")
    )
    count_columns = ["copies", "names_for_id", "ids_for_name"]
    joined = join_lookup(
        join_lookup(entries, name_counts, ["sensor_id"], "left"),
        id_counts,
        ["sensor_name"],
        "left",
    )
    has_null_key = F.col("sensor_id").isNull() | F.col("sensor_name").isNull()
    return (
        joined.fillna(0, count_columns)
        .filter(has_null_key | (F.greatest(*count_columns) > 1))
        .select(*SENSOR, *count_columns)
    )


def reconcile_with_master(master: DataFrame, messages: DataFrame) -> DataFrame:
    """Classify every sensor in either input as ``matched``, ``other_name``, ``unknown_id`` or ``silent``."""
    message_stats = messages.groupBy(*SENSOR).agg(
        F.count("*").alias("messages"), F.max("sensed_time").alias("last_sensed")
    )
    entries = (
        master.select(*SENSOR)
        .dropna()
        .distinct()
        .withColumn("pair_listed", F.lit(True))
    )
    sensors = message_stats.join(entries, list(SENSOR), "full")
    joined = join_lookup(
        sensors,
        get_master_ids(master).withColumn("id_listed", F.lit(True)),
        ["sensor_id"],
        "left",
    )
    status = (
        F.when(F.col("messages").isNull(), "silent")
        .when(F.col("pair_listed"), "matched")
        .when(F.col("id_listed"), "other_name")
        .otherwise("unknown_id")
    )
    return joined.select(
        *SENSOR,
        status.alias("status"),
        F.zeroifnull("messages").alias("messages"),
        "last_sensed"
    )
