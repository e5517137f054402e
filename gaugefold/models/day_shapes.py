"""Cluster sensors by the shape of their average daily profile, independent of scale and offset."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugefold.functions.times import hour_of_day
from gaugefold.schemas import SENSOR
from gaugefold.sources.files import materialize

_HOURS_PER_DAY = 24
_PROFILES_PER_TASK = 100_000


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)


def _l2_norm(values: Column) -> Column:
    return F.sqrt(_array_sum(F.transform(values, lambda value: value * value)))


def day_profiles(hourly_readings: DataFrame) -> DataFrame:
    """Return each sensor's 24 hour-of-day means, standardised to mean 0 and standard deviation 1.

    Sensors with a missing hour or a constant profile are excluded. The means stay decimals until their
    minimum is subtracted, so that rounding error cannot introduce variation into a constant profile.
    """
    mean = F.sum("avg_value").cast("decimal(24,4)") / F.count("*")
    means_by_hour = F.sort_array(F.collect_list(F.struct("hour", "mean")))["mean"]
    return (
        hourly_readings.filter(F.col("avg_value").isNotNull())
        .groupBy(*SENSOR, hour_of_day("sensed_time").alias("hour"))
        .agg(mean.alias("mean"))
        .groupBy(*SENSOR)
        .agg(
            means_by_hour.alias("means"),
            F.min("mean").alias("least"),
            F.max("mean").alias("greatest"),
        )
        .filter(
            (F.size("means") == _HOURS_PER_DAY) & (F.col("least") < F.col("greatest"))
        )
        .withColumn(
            "rises",
            F.transform("means", lambda value: (value - F.col("least")).cast("double")),
        )
        .withColumn("middle", _array_sum(F.col("rises")) / _HOURS_PER_DAY)
        .withColumn(
            "centred", F.transform("rises", lambda value: value - F.col("middle"))
        )
        .withColumn("deviation", _l2_norm(F.col("centred")) / _HOURS_PER_DAY**0.5)
        .select(
            *SENSOR,
            F.transform("centred", lambda value: value / F.col("deviation")).alias(
                "profile"
            ),
        )
    )


def _assign_clusters(profiles: DataFrame, num_clusters: int, seed: int) -> DataFrame:
    """Add ``cluster_no``. K-means initialisation samples per partition, so partitioning and row order are made deterministic."""
    num_profiles, num_distinct = profiles.agg(
        F.count("*"), F.count_distinct(F.xxhash64("profile"))
    ).first()
    if min(num_clusters, num_distinct) <= 1:
        return profiles.withColumn("cluster_no", F.lit(0))
    vectors = profiles.withColumn("features", array_to_vector("profile"))
    training_data = vectors.repartition(
        1 + num_profiles // _PROFILES_PER_TASK, *SENSOR
    ).sortWithinPartitions(*SENSOR)
    k_means = KMeans(
        predictionCol="cluster_no",
        k=min(num_clusters, num_distinct),
        seed=seed,
        initSteps=5,
        maxIter=100,
        tol=1e-6,
    )
    return k_means.fit(training_data).transform(vectors)


def cluster_shapes(
    hourly_readings: DataFrame, num_clusters: int = 4, seed: int = 1
) -> DataFrame:
    """Return ``cluster_no`` and the ``distance`` to the cluster centroid for each sensor that has a daily profile."""
    assignments = _assign_clusters(
        materialize(day_profiles(hourly_readings), "day-profiles"), num_clusters, seed
    )
    centroid = F.array(
        *(F.avg(F.get("profile", hour)) for hour in range(_HOURS_PER_DAY))
    )
    centroids = assignments.groupBy("cluster_no").agg(centroid.alias("centre"))
    distance = _l2_norm(
        F.zip_with(
            "profile", "centre", lambda value, centroid_value: value - centroid_value
        )
    )
    # Safe to broadcast: there is only one row per cluster.
    return assignments.join(F.broadcast(centroids), "cluster_no").select(
        *SENSOR, "cluster_no", distance.alias("distance")
    )
