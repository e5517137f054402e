"""Downsampling of series stored as one array of points per row, each with its own threshold.

No shuffle is needed: each task downsamples the rows it reads. Points stay in array order regardless
of x, and triangle areas are compared in double precision.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType

from gaugefold.functions.batches import (
    Batches,
    flatten_list_column,
    slice_batches,
    integers,
    get_value_lengths,
    map_batches,
    output,
)
from gaugefold.functions.times import floor_div
from gaugefold.functions.triangles import (
    compute_interpolation_errors,
    offsets,
    concat_ranges,
    downsample_floats,
)
from gaugefold.schemas import CHART_SERIES

_KEY = ["series_id"]


def _all_finite() -> Column:
    """Check that no coordinate is NaN or infinite. A null makes the overlap null, so it also fails the check."""
    non_finite = F.array(*(F.lit(float(text)) for text in ("nan", "inf", "-inf")))
    x_invalid, y_invalid = (
        F.arrays_overlap(f"points.{axis}", non_finite) for axis in "xy"
    )
    return (x_invalid | y_invalid).eqNullSafe(False)


def _point_count() -> Column:
    return F.zeroifnull(F.array_size("points"))


def _rejection_reason() -> Column:
    threshold = F.col("threshold")
    return (
        F.when(_point_count() == 0, "no_points")
        .when(threshold.isNull(), "no_threshold")
        .when(threshold <= 2, "threshold_too_small")
        .when(threshold >= _point_count(), "threshold_too_large")
        .when(~_all_finite(), "bad_point")
    )


def _select_coordinates(series: DataFrame) -> DataFrame:
    return series.select(
        *_KEY, "threshold", F.col("points.x").alias("xs"), F.col("points.y").alias("ys")
    )


def _select_valid_series(series: DataFrame) -> DataFrame:
    return _select_coordinates(series.filter(_rejection_reason().isNull()))


def refused_series(series: DataFrame) -> DataFrame:
    """Return the series that cannot be downsampled to their threshold, with the first matching ``reason``."""
    validated = series.select(
        *_KEY,
        _point_count().alias("point_count"),
        "threshold",
        _rejection_reason().alias("reason"),
    )
    return validated.filter(F.col("reason").isNotNull())


def _downsample_batches(batches: Batches, legacy: bool) -> Batches:
    for batch in slice_batches(batches, "xs"):
        x = flatten_list_column(batch, "xs")
        y = flatten_list_column(batch, "ys")
        counts = get_value_lengths(batch, "xs")
        thresholds = integers(batch, "threshold")
        selected_indices = downsample_floats(x, y, counts, thresholds, legacy)
        yield output(
            batch,
            _KEY,
            thresholds,
            point_no=concat_ranges(0, thresholds).astype(np.int32),
            source_index=(selected_indices - offsets(counts).repeat(thresholds)).astype(
                np.int32
            ),
            x=x[selected_indices],
            y=y[selected_indices],
        )


def downsample_point_lists(series: DataFrame, legacy: bool = False) -> DataFrame:
    """Return one row per point selected by Largest-Triangle-Three-Buckets (LTTB), skipping invalid series.

    ``legacy`` reproduces existing charts, whose buckets are shifted one point too far left. They can
    duplicate the first point and never include the second-to-last point.
    """
    columns = {
        "point_no": IntegerType(),
        "source_index": IntegerType(),
        "x": DoubleType(),
        "y": DoubleType(),
    }
    return map_batches(
        _select_valid_series(series),
        partial(_downsample_batches, legacy=legacy),
        _KEY,
        **columns,
    )


def _downsample_arrow_lists(points: pa.Array, threshold: pa.Array) -> pa.Array:
    counts, thresholds = (
        array.fill_null(0).to_numpy().astype(np.int64)
        for array in (points.value_lengths(), threshold)
    )
    x, y = (
        axis.to_numpy(zero_copy_only=False).astype(float)
        for axis in points.flatten().flatten()
    )
    if not (
        np.all((thresholds > 2) & (thresholds < counts)) and np.isfinite([x, y]).all()
    ):
        raise ValueError(
            "lttb needs finite points, and a threshold above 2 and below their number"
        )
    selected_indices = downsample_floats(x, y, counts, thresholds)
    list_offsets = pa.array(np.r_[0, np.cumsum(thresholds)], pa.int32())
    return pa.ListArray.from_arrays(
        list_offsets,
        pa.StructArray.from_arrays(
            [x[selected_indices], y[selected_indices]], ["x", "y"]
        ),
    )


def make_lttb_udf() -> Callable[[Column, Column], Column]:
    """Create an ``lttb(points, threshold)`` UDF that downsamples an array of (x, y) pairs in DataFrames or SQL.

    Unlike `downsample_point_lists`, it fails the query if an array cannot be downsampled.
    """
    return F.arrow_udf(_downsample_arrow_lists, CHART_SERIES["points"].dataType)


def compute_bucket_bands(series: DataFrame) -> DataFrame:
    """Compute the mean point and y range of each bucket, excluding the series' first and last points."""
    size_cols = [
        (F.col("threshold") - 2).alias("buckets"),
        (F.size("points") - 2).alias("inner_points"),
    ]
    valid_series = series.filter(_rejection_reason().isNull()).select(
        *_KEY, *size_cols, "points"
    )
    index = F.col("index")
    inner_points = F.col("inner_points")
    bucket = floor_div(index.cast("long") * F.col("buckets") - 1, inner_points).cast(
        "int"
    )
    return (
        valid_series.select(
            *_KEY,
            "buckets",
            inner_points,
            F.posexplode("points").alias("index", "point"),
        )
        .filter(index.between(1, inner_points))
        .groupBy(*_KEY, bucket.alias("bucket_no"))
        .agg(
            F.min(index).alias("first_index"),
            F.count("*").cast("int").alias("point_count"),
            F.avg("point.x").alias("mean_x"),
            F.avg("point.y").alias("mean_y"),
            F.min("point.y").alias("min_y"),
            F.max("point.y").alias("max_y"),
        )
    )


def _compute_batch_errors(batches: Batches) -> Batches:
    for batch in slice_batches(batches, "xs"):
        x = flatten_list_column(batch, "xs")
        y = flatten_list_column(batch, "ys")
        counts = get_value_lengths(batch, "xs")
        max_error, rms_error = compute_interpolation_errors(
            y, counts, downsample_floats(x, y, counts, integers(batch, "threshold"))
        )
        yield output(
            batch,
            _KEY,
            point_count=counts.astype(np.int32),
            max_error=max_error,
            rms_error=rms_error,
        )


def compute_downsampling_errors(series: DataFrame) -> DataFrame:
    """Compute the maximum and RMS interpolation error of each series when downsampled to its threshold."""
    columns = {
        "point_count": IntegerType(),
        "max_error": DoubleType(),
        "rms_error": DoubleType(),
    }
    return map_batches(
        _select_valid_series(series), _compute_batch_errors, _KEY, **columns
    )


def _fit_batch_thresholds(
    batches: Batches, first_try: int, tolerance: float
) -> Batches:
    for batch in slice_batches(batches, "xs"):
        x = flatten_list_column(batch, "xs")
        y = flatten_list_column(batch, "ys")
        counts = get_value_lengths(batch, "xs")
        starts = offsets(counts)
        allowed_error = tolerance * (
            np.maximum.reduceat(y, starts) - np.minimum.reduceat(y, starts)
        )
        fitted_points = counts.astype(np.int32)
        attempts = np.zeros(len(counts), np.int32)
        threshold = first_try
        while (pending := np.flatnonzero(fitted_points > threshold)).size:
            point_indices = concat_ranges(starts[pending], counts[pending])
            selected_indices = downsample_floats(
                x[point_indices],
                y[point_indices],
                counts[pending],
                np.full(pending.size, threshold),
            )
            _, rms_error = compute_interpolation_errors(
                y[point_indices], counts[pending], selected_indices
            )
            fitted_points[pending[rms_error <= allowed_error[pending]]] = threshold
            attempts[pending] += 1
            threshold *= 2
        yield output(batch, _KEY, fitted_points=fitted_points, tries=attempts)


def fit_thresholds(
    series: DataFrame, first_try: int = 8, tolerance: float = 0.1
) -> DataFrame:
    """Find the number of points each series needs to meet the error tolerance, ignoring its input threshold.

    The threshold doubles from ``first_try`` until the root mean square error is at most
    ``tolerance`` times the range of y. If no attempt succeeds, the series' full point count is returned.
    """
    if first_try < 3:
        raise ValueError("a thinned line has at least three points")
    valid_series = _select_coordinates(
        series.filter((_point_count() > 0) & _all_finite())
    ).drop("threshold")
    fit_batches = partial(
        _fit_batch_thresholds, first_try=first_try, tolerance=tolerance
    )
    return map_batches(
        valid_series,
        fit_batches,
        _KEY,
        fitted_points=IntegerType(),
        tries=IntegerType(),
    )
