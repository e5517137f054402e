"""Message volume, skew and ingest latency metrics for cluster sizing."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugefold.functions.shards import get_shard_id
from gaugefold.functions.text import sensor_family
from gaugefold.functions.times import DAY, HOUR, MICROSECOND, MINUTE, WEEK, elapsed
from gaugefold.functions.totals import list_totals
from gaugefold.operators.combine import join_lookup
from gaugefold.operators.master import get_master_names
from gaugefold.operators.ranks import exact_quantiles
from gaugefold.schemas import SENSOR

# A sketch keeps the 2 ** 14 smallest hashes: exact up to that cardinality, with a 0.8% standard error above it.
_SKETCH_BITS = 14


def compute_shard_balance(messages: DataFrame, num_shards: int = 64) -> DataFrame:
    """Compute each sensor ID's share of the rows and its shard's relative load, where 1 is an even share."""
    sensor_counts = (
        messages.groupBy("sensor_id")
        .agg(F.count("*").alias("sensor_rows"))
        .withColumn("shard", get_shard_id(num_shards))
    )
    shard_counts = sensor_counts.groupBy("shard").agg(
        F.sum("sensor_rows").alias("shard_rows")
    )
    total_rows = messages.agg(F.count("*")).scalar()
    # One row per shard, so the broadcast size is bounded.
    return sensor_counts.join(F.broadcast(shard_counts), "shard").select(
        "sensor_id",
        "sensor_rows",
        (F.col("sensor_rows") / total_rows).alias("row_share"),
        "shard",
        "shard_rows",
        (F.col("shard_rows") / (total_rows / num_shards)).alias("shard_load"),
    )


def compute_ingest_metrics(messages: DataFrame) -> DataFrame:
    """Compute message and sensor counts, peak messages per minute and exact delay percentiles per ingest hour.

    One pass counts messages by minute and by sensor ID, and another counts them by delay.
    """
    arrivals = messages.withColumns(
        {
            "ingest_hour": HOUR.start("ingest_time"),
            "minute": MINUTE.start("ingest_time"),
        }
    )
    minute_keys = ["ingest_hour", "minute"]
    sensor_keys = ["ingest_hour", "sensor_id"]
    counts = arrivals.groupingSets(
        [minute_keys, sensor_keys], *minute_keys, "sensor_id"
    ).count()
    hourly_load = counts.groupBy("ingest_hour").agg(
        F.count("sensor_id").alias("sensor_ids"),
        F.max(F.when(F.col("minute").isNotNull(), F.col("count"))).alias(
            "peak_minute_messages"
        ),
    )
    delay_ms = elapsed("sensed_time", "ingest_time", 1000 * MICROSECOND)
    quantiles = {
        "delay_p50_ms": Fraction(1, 2),
        "delay_p99_ms": Fraction(99, 100),
        "delay_max_ms": Fraction(1),
    }
    report = hourly_load.join(
        exact_quantiles(arrivals, ["ingest_hour"], delay_ms, quantiles), "ingest_hour"
    )
    return report.selectExpr(
        "ingest_hour",
        "value_count AS messages",
        "sensor_ids",
        "peak_minute_messages",
        *quantiles
    )


def find_heavy_hitters(
    messages: DataFrame, share_threshold: Fraction = Fraction(2, 100)
) -> DataFrame:
    """Find the sensor IDs that sent more than ``share_threshold`` of a day's messages.

    Exact counting shuffles one row per task, ID and day. That is cheap enough not to need a
    sketch, so ``approx_messages`` is exact.
    """
    sensor_counts = messages.groupBy(
        DAY.date("ingest_time").alias("ingest_date"), "sensor_id"
    ).count()
    daily_totals = sensor_counts.groupBy("ingest_date").agg(
        F.sum("count").alias("day_messages")
    )
    return (
        join_lookup(sensor_counts, daily_totals, ["ingest_date"])
        .filter(
            F.col("count") * share_threshold.denominator
            > F.col("day_messages") * share_threshold.numerator
        )
        .select(
            "ingest_date",
            "sensor_id",
            "day_messages",
            F.col("count").alias("approx_messages"),
        )
    )


def active_sensors(hourly_rollups: DataFrame) -> DataFrame:
    """Estimate the number of distinct sensors with a non-null value per hour, day and week.

    The input is scanned once to build hourly theta sketches, which are merged for days and weeks. Unlike with
    Spark's HyperLogLog sketches, the estimate does not depend on row order or partitioning.
    """
    hourly_sketches = (
        hourly_rollups.filter(F.col("avg_value").isNotNull())
        .groupBy(HOUR.start("sensed_time").alias("hour"))
        .agg(
            F.count("*").alias("rows"),
            F.theta_sketch_agg(F.xxhash64(*SENSOR), _SKETCH_BITS).alias("sketch"),
        )
    )
    buckets = [
        F.struct(
            F.lit(grain.name).alias("grain"), grain.start("hour").alias("bucket_start")
        )
        for grain in (HOUR, DAY, WEEK)
    ]
    return (
        hourly_sketches.select(F.inline(F.array(*buckets)), "rows", "sketch")
        .groupBy("grain", "bucket_start")
        .agg(
            F.sum("rows").alias("active_rows"),
            F.theta_sketch_estimate(F.theta_union_agg("sketch", _SKETCH_BITS)).alias(
                "active_sensors"
            ),
        )
    )


def _aggregate_by_family(loads: DataFrame) -> DataFrame:
    agg_funcs = {
        "messages": F.sum,
        "reading_count": F.sum,
        "min_value": F.min,
        "max_value": F.max,
    }
    return loads.groupBy("family", "hour_start").agg(
        *(agg_func(name).alias(name) for name, agg_func in agg_funcs.items())
    )


def family_load(array_messages: DataFrame, master: DataFrame) -> DataFrame:
    """Compute message counts, reading counts and min/max values of array-layout messages per family and hour.

    IDs with no name in the master are assigned to family ``?``. Rows are pre-aggregated by ID before the join.
    """
    sensor_totals = array_messages.groupBy(
        "sensor_id", HOUR.start("sensed_time").alias("hour_start")
    ).agg(*list_totals())
    enriched = join_lookup(
        sensor_totals, get_master_names(master), ["sensor_id"], "left"
    )
    counts = enriched.withColumnsRenamed(
        {"source_rows": "messages", "value_count": "reading_count"}
    )
    return _aggregate_by_family(
        counts.withColumn(
            "family", F.coalesce(sensor_family("sensor_name"), F.lit("?"))
        )
    )


def add_family_load(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge two `family_load` results into one row per family and hour."""
    return _aggregate_by_family(stored.unionByName(batch))
