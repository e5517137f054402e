"""Estimate each sensor's baseline and spread using iterative sigma clipping.

Readings are aggregated once into a histogram per sensor. Each pass needs only the count, sum and sum
of squares of the retained range. All arithmetic uses integer ticks, so a value exactly on the threshold
is always retained. A sensor's resolution usually keeps its histogram small enough to run all passes in
one task. Larger histograms are clipped with one Spark job per pass, which gives the same result.
"""

from functools import partial
from math import isqrt, sqrt
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType

from gaugefold.functions.batches import Batches, map_batches, output
from gaugefold.functions.readings import TICKS_PER_UNIT, pack_readings, to_ticks
from gaugefold.functions.triangles import cast_to_safe_int
from gaugefold.operators.combine import join_lookup, union_all
from gaugefold.schemas import SENSOR
from gaugefold.sources.files import materialize


class Moments(NamedTuple):
    """Count, sum, sum of squares, minimum and maximum of one sensor's retained values."""

    count: int
    total: int
    squares: int
    least: int
    greatest: int


class ClipResult(NamedTuple):
    """Result of one clipping pass: statistics derived from `Moments` and the bounds for the next pass."""

    kept_values: int
    baseline: float
    spread: float
    low: int
    high: int
    drops: bool


_CLIP_RESULT_TYPES = dict(
    zip(
        ClipResult._fields,
        (LongType(), DoubleType(), DoubleType(), LongType(), LongType(), BooleanType()),
    )
)


def compute_clip_result(moments: Moments, sigmas: int) -> ClipResult:
    """Compute one clipping pass using ``|x - mean| <= sigmas * std``, scaled by the count to avoid rounding."""
    scaled_variance = moments.count * moments.squares - moments.total**2
    scaled_threshold = isqrt(sigmas**2 * scaled_variance)
    low = max(moments.least, -((scaled_threshold - moments.total) // moments.count))
    high = min(moments.greatest, (moments.total + scaled_threshold) // moments.count)
    scale = moments.count * TICKS_PER_UNIT
    has_outliers = (low, high) != (moments.least, moments.greatest)
    return ClipResult(
        moments.count,
        moments.total / scale,
        sqrt(scaled_variance) / scale,
        low,
        high,
        has_outliers,
    )


def _results_to_columns(results: list[ClipResult]) -> dict[str, tuple]:
    return dict(zip(ClipResult._fields, zip(*results)))


def _sigma_clip(
    ticks: np.ndarray, counts: np.ndarray, sigmas: int, max_passes: int
) -> tuple[int, ClipResult]:
    passes = 0
    while True:
        min_tick = int(ticks.min())
        max_tick = int(ticks.max())
        values, weights = cast_to_safe_int(
            int(counts.sum()) * max(min_tick**2, max_tick**2), ticks, counts
        )
        power_sums = (int((weights * values**power).sum()) for power in range(3))
        result = compute_clip_result(Moments(*power_sums, min_tick, max_tick), sigmas)
        if not result.drops or passes == max_passes:
            return passes, result
        in_bounds = (ticks >= result.low) & (ticks <= result.high)
        ticks = ticks[in_bounds]
        counts = counts[in_bounds]
        passes = passes + 1


def _clip_batches(batches: Batches, sigmas: int, max_passes: int) -> Batches:
    for batch in batches:
        histograms = zip(batch["ticks"], batch["counts"])
        results = [
            _sigma_clip(t.values.to_numpy(), c.values.to_numpy(), sigmas, max_passes)
            for t, c in histograms
        ]
        passes, clip_results = zip(*results)
        yield output(
            batch,
            [*SENSOR, "all_values"],
            passes=passes,
            **_results_to_columns(clip_results),
        )


def _clip_in_tasks(histogram: DataFrame, sigmas: int, max_passes: int) -> DataFrame:
    bins = F.collect_list(F.struct("ticks", "count"))
    sensors = histogram.groupBy(*SENSOR).agg(
        F.sum("count").alias("all_values"),
        bins["ticks"].alias("ticks"),
        bins["count"].alias("counts"),
    )
    clip = partial(_clip_batches, sigmas=sigmas, max_passes=max_passes)
    return map_batches(
        sensors, clip, [*SENSOR, "all_values"], passes=LongType(), **_CLIP_RESULT_TYPES
    )


def _compute_batch_clip_results(batches: Batches, sigmas: int) -> Batches:
    for batch in batches:
        rows = zip(*(map(int, batch[name].to_pylist()) for name in Moments._fields))
        yield output(
            batch,
            [*SENSOR, "all_values"],
            **_results_to_columns(
                [compute_clip_result(Moments(*row), sigmas) for row in rows]
            ),
        )


def _clip_in_jobs(
    histogram: DataFrame, sensors: DataFrame, sigmas: int, max_passes: int
) -> list[DataFrame]:
    """Return the sensors that finish in each pass. In ``sensors``, ``low`` and ``high`` must span the full value range."""
    ticks = F.col("ticks").cast("decimal(10,0)")
    count = F.col("count")
    moment_exprs = (
        F.sum(count),
        F.sum(count * ticks),
        F.sum(count * (ticks * ticks)),
        F.min(ticks),
        F.max(ticks),
    )
    finished_by_pass = []
    while len(finished_by_pass) <= max_passes and not sensors.isEmpty():
        moments = (
            join_lookup(
                histogram, sensors.select(*SENSOR, "all_values", "low", "high"), SENSOR
            )
            .filter(F.col("ticks").between(F.col("low"), F.col("high")))
            .groupBy(*SENSOR, "all_values")
            .agg(
                *(expr.alias(name) for name, expr in zip(Moments._fields, moment_exprs))
            )
        )
        clip_results = map_batches(
            moments,
            partial(_compute_batch_clip_results, sigmas=sigmas),
            [*SENSOR, "all_values"],
            **_CLIP_RESULT_TYPES,
        )
        pass_results = materialize(clip_results, "clipping").withColumn(
            "passes", F.lit(len(finished_by_pass))
        )
        needs_another_pass = F.col("drops") & (F.col("passes") < max_passes)
        finished_by_pass.append(pass_results.filter(~needs_another_pass))
        sensors = pass_results.filter(needs_another_pass)
    return finished_by_pass


def compute_clipped_baselines(
    messages: DataFrame,
    sigmas: int = 3,
    max_passes: int = 10,
    task_values: int = 500_000,
) -> DataFrame:
    """Return the mean and standard deviation of each sensor's readings after sigma clipping.

    Each pass drops values more than ``sigmas`` standard deviations from the mean of the remaining values.
    A histogram with more than ``task_values`` distinct values is never collected into a single task.
    """
    if sigmas < 1:
        raise ValueError(
            "clipping at less than one standard deviation can drop every value"
        )
    readings = (
        pack_readings(messages)
        .select(*SENSOR, F.explode("readings").alias("reading"))
        .dropna(subset="reading")
    )
    bins = (
        readings.groupBy(*SENSOR, "reading")
        .count()
        .select(*SENSOR, to_ticks("reading").alias("ticks"), "count")
    )
    histogram = materialize(bins, "histogram")
    histogram_stats = histogram.groupBy(*SENSOR).agg(
        F.count("*").alias("bars"),
        F.sum("count").alias("all_values"),
        F.min("ticks").alias("low"),
        F.max("ticks").alias("high"),
    )
    high_cardinality_sensors = histogram_stats.filter(F.col("bars") > task_values)
    job_results = _clip_in_jobs(histogram, high_cardinality_sensors, sigmas, max_passes)
    if job_results:
        histogram = join_lookup(
            histogram, union_all(job_results).select(*SENSOR), SENSOR, "left_anti"
        )
    return union_all(
        [_clip_in_tasks(histogram, sigmas, max_passes), *job_results]
    ).select(
        *SENSOR,
        F.col("passes").cast("int").alias("rounds"),
        "kept_values",
        (F.col("all_values") - F.col("kept_values")).alias("dropped_values"),
        "baseline",
        "spread",
    )
