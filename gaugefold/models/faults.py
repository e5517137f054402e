"""Anomaly scores that measure how far each message deviates from its sensor's baseline.

A message is described by five features, one for each kind of fault:

* ``level``: the mean reading, too high or too low;
* ``spike``: the range of the readings (maximum minus minimum);
* ``noise``: the mean absolute difference between consecutive readings;
* ``frozen``: the number of readings equal to the previous one;
* ``dropout``: the number of missing readings.

Each sensor's baseline is the median and spread of these features over its own messages, estimated
from quantiles to be robust to faulty messages. A score is the distance from the median in units of
the spread, similar to a z-score.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugefold.functions.columns import with_columns_evaluated_once
from gaugefold.functions.readings import (
    TICKS_PER_UNIT,
    max_reading,
    min_reading,
    render_per_second_sql,
    reading_count,
    sum_over_seconds,
)
from gaugefold.operators.combine import join_lookup
from gaugefold.schemas import MESSAGE_HEADER, READINGS_PER_MESSAGE, SENSOR
from gaugefold.sources.files import materialize

# Minimum spread per feature, so that a very stable sensor is not flagged for a tiny deviation.
_TICK = 1 / TICKS_PER_UNIT
_MIN_SPREAD = {
    "level": _TICK,
    "spike": _TICK,
    "noise": _TICK,
    "frozen": 3.0,
    "dropout": 1.0,
}
_MIN_RELATIVE_SPREAD = 0.15

# A normal distribution's quartiles lie this many standard deviations from its median.
_QUARTILE_SIGMAS = 0.6745


def message_features(messages: DataFrame) -> DataFrame:
    """Return the header and five features of each message. Features with too few readings are null."""
    stats = with_columns_evaluated_once(
        messages.selectExpr(
            *MESSAGE_HEADER, *render_per_second_sql("double({reading}) AS {reading}")
        ),
        present=reading_count(),
        total=sum_over_seconds("coalesce({reading}, 0D)"),
        steps=sum_over_seconds("coalesce(abs({reading} - {previous}), 0D)", first=1),
        repeats=sum_over_seconds("if({reading} = {previous}, 1D, 0D)", first=1),
        swing=max_reading() - min_reading(),
    )
    non_null_count = F.col("present")
    return stats.select(
        *MESSAGE_HEADER,
        F.try_divide("total", non_null_count).alias("level"),
        F.col("swing").alias("spike"),
        F.when(non_null_count > 1, F.col("steps") / (non_null_count - 1)).alias(
            "noise"
        ),
        F.col("repeats").alias("frozen"),
        (READINGS_PER_MESSAGE - non_null_count).cast("double").alias("dropout"),
    )


def fit_feature_baselines(features: DataFrame) -> DataFrame:
    """Estimate each feature's quartiles per sensor, as ``usual_<feature>``, using mergeable sketches."""
    quartiles = (
        F.percentile_approx(name, [0.25, 0.5, 0.75], 1000).alias(f"usual_{name}")
        for name in _MIN_SPREAD
    )
    return features.groupBy(*SENSOR).agg(*quartiles)


def _score_feature(feature: str) -> Column:
    q1, median, q3 = (F.get(f"usual_{feature}", index) for index in range(3))
    value = F.col(feature)
    min_spread = F.lit(_MIN_SPREAD[feature])
    if feature == "level":
        # Levels drift, so a shift only counts to the extent that it also exceeds the median per-minute range.
        spread = F.greatest(
            (q3 - q1) / 2 / _QUARTILE_SIGMAS, F.get("usual_spike", 1), min_spread
        )
        return F.zeroifnull(F.abs(value - median) / spread)
    if feature == "dropout":
        # Cap the baseline so that an outage spanning a sensor's whole history is still anomalous.
        baseline = F.least(q1, F.lit(READINGS_PER_MESSAGE / 2))
        return F.greatest((value - baseline) / min_spread, F.lit(0.0))
    # Faults only increase the other features, so estimate their spread from the lower half.
    spread = F.greatest(
        (median - q1) / _QUARTILE_SIGMAS, median * _MIN_RELATIVE_SPREAD, min_spread
    )
    return F.greatest((value - median) / spread, F.lit(0.0))


def score_messages(
    features: DataFrame, baselines: DataFrame, threshold: float = 8.0
) -> DataFrame:
    """Score each message for every kind of fault, with the maximum as ``fault_score``.

    ``fault_kind`` is the highest-scoring kind if its score reaches ``threshold``, and null otherwise.
    """
    scores = {name: F.col(f"{name}_score") for name in _MIN_SPREAD}
    max_score = F.col("fault_score")
    kind = F.coalesce(
        *(
            F.when((score == max_score) & (max_score >= threshold), name)
            for name, score in scores.items()
        )
    )
    return (
        join_lookup(features, baselines, SENSOR, "left")
        .select(
            *MESSAGE_HEADER,
            *(_score_feature(name).alias(f"{name}_score") for name in scores),
        )
        .withColumn("fault_score", F.greatest(*scores.values()))
        .withColumn("fault_kind", kind)
    )


def fit_and_score_messages(messages: DataFrame) -> DataFrame:
    """Fit each sensor's baseline on ``messages`` and score those same messages."""
    features = materialize(message_features(messages), "message-features")
    return score_messages(features, fit_feature_baselines(features))
