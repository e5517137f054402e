"""Message deduplication, version resolution and layout validation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugefold.functions.readings import pack_readings, unpack_readings
from gaugefold.operators.combine import join_lookup
from gaugefold.operators.master import get_master_names
from gaugefold.schemas import MAX_NAME_LENGTH, MESSAGE_KEY, READINGS_PER_MESSAGE


def get_latest_versions(messages: DataFrame) -> DataFrame:
    """Return the latest ingested message for each sensor and time, with its number of ``versions``.

    Ties on ingest time go to the greater readings, compared lexicographically with nulls lowest.
    Using an aggregate rather than a window lets each task combine duplicates before the shuffle.
    """
    latest = F.max(F.struct("ingest_time", "readings")).alias("winner")
    latest_versions = (
        pack_readings(messages)
        .groupBy(*MESSAGE_KEY)
        .agg(latest, F.count("*").alias("versions"))
    )
    return unpack_readings(latest_versions.select(*MESSAGE_KEY, "winner.*", "versions"))


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Keep the earliest ingested copy of each message. A message with corrected readings is not a duplicate."""
    grouped = pack_readings(messages).groupBy(*MESSAGE_KEY, "readings")
    return unpack_readings(grouped.agg(F.min("ingest_time").alias("ingest_time")))


def newest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest parsed change per message by ``written_at``, breaking ties by highest ``change_id``."""
    latest = F.max(
        F.struct("written_at", "change_id", "write_region", "readings")
    ).alias("newest")
    return changes.groupBy(*MESSAGE_KEY).agg(latest).select(*MESSAGE_KEY, "newest.*")


def enrich_and_validate_arrays(
    array_messages: DataFrame, master: DataFrame
) -> DataFrame:
    """Add sensor names to array-layout messages, and a rejection ``reason`` if they cannot become wide rows."""
    reason = (
        F.when(F.col("sensor_name").isNull(), "no_name")
        .when(F.length("sensor_name") > MAX_NAME_LENGTH, "long_name")
        .when(F.size("readings") > READINGS_PER_MESSAGE, "too_many_readings")
    )
    return join_lookup(
        array_messages, get_master_names(master), ["sensor_id"], "left"
    ).withColumn("reason", reason)
