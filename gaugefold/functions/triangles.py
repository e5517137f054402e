"""Array helpers for Largest-Triangle-Three-Buckets (LTTB) downsampling (Steinarsson, 2013).

All series in an Arrow batch are concatenated so NumPy can vectorize across them.
"""

from typing import NamedTuple

import numpy as np


class Buckets(NamedTuple):
    """Index ranges of candidate points, each with a target range (``aim_*``) whose mean is the third vertex."""

    start: np.ndarray
    size: np.ndarray
    aim_start: np.ndarray
    aim_size: np.ndarray


def offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous ranges with the given sizes."""
    return np.cumsum(sizes) - sizes


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    return np.arange(sizes.sum()) + np.repeat(starts - offsets(sizes), sizes)


def cast_to_safe_int(bound: int, *arrays: np.ndarray) -> list[np.ndarray]:
    """Cast int64 arrays to arbitrary-precision Python ints if results up to ``bound`` would overflow."""
    return [array if bound < 2**63 else array.astype(object) for array in arrays]


def cross_product(
    a: np.ndarray, b: np.ndarray, c: np.ndarray, d: np.ndarray
) -> np.ndarray:
    """Compute ``a * b - c * d``, exactly and without overflow for integer inputs."""
    if a.dtype.kind == "i":
        max_abs = [int(np.abs(factor).max()) for factor in (a, b, c, d)]
        a, b, c, d = cast_to_safe_int(
            max_abs[0] * max_abs[1] + max_abs[2] * max_abs[3], a, b, c, d
        )
    return a * b - c * d


def shift_to_origin(x: np.ndarray, y: np.ndarray, bucket_size: int) -> list[np.ndarray]:
    """Shift integer points so each axis starts at zero, using a dtype in which bucket sums cannot overflow."""
    x, y = x - x.min(), y - y.min()
    return cast_to_safe_int(bucket_size * int(max(x.max(), y.max())), x, y)


def assign_buckets(
    index: np.ndarray, length: np.ndarray, threshold: np.ndarray
) -> np.ndarray:
    """Return each point's bucket index. The first and last points of a series each get their own bucket."""
    bucket_index = -(-index * (threshold - 2) // np.maximum(length - 2, 1))
    return np.where(length <= threshold, index, bucket_index)


def plan_buckets(
    lengths: np.ndarray, thresholds: np.ndarray, legacy: bool = False
) -> Buckets:
    """Build one bucket per output point. Each series must have ``2 < threshold < length`` or ``threshold == length``.

    ``legacy`` computes boundaries in floating point and shifts the inner buckets one point to the left.
    """
    offset, length, threshold = (
        np.repeat(array, thresholds)
        for array in (offsets(lengths), lengths, thresholds)
    )
    bucket_index = concat_ranges(0, thresholds)
    num_inner_buckets = np.maximum(threshold - 2, 1)

    def get_boundary(index: np.ndarray) -> np.ndarray:
        if legacy:
            return np.minimum(
                np.floor(index * ((length - 2) / num_inner_buckets)).astype(np.int64),
                length - 1,
            )
        return np.minimum(index * (length - 2) // num_inner_buckets + 1, length)

    start = get_boundary(bucket_index - 1)
    stop = get_boundary(bucket_index)
    target_stop = get_boundary(bucket_index + 1)
    is_endpoint = (bucket_index == 0) | (bucket_index == threshold - 1)
    start = np.where(is_endpoint, np.where(bucket_index == 0, 0, length - 1), start)
    size = np.where(is_endpoint, 1, stop - start)
    target_size = np.where(is_endpoint, 0, target_stop - stop)
    return Buckets(offset + start, size, offset + stop, target_size)


def select_largest_triangles(
    x, y, start, size, target_x, target_y, target_weight
) -> np.ndarray:
    """Return, per bucket, the index of the point forming the largest triangle with the previous selection and target.

    The target is ``(target_x, target_y) / target_weight``; passing the weight separately avoids dividing
    integers. Ties go to the earliest point. Single-point buckets are resolved up front and every series starts
    with one, so iteration n can resolve all buckets that are n positions after a single-point bucket.
    """
    bucket_index = np.arange(len(start))
    depth = bucket_index - np.maximum.accumulate(np.where(size == 1, bucket_index, 0))
    selected = start.copy()
    for active_buckets in np.split(
        np.argsort(depth, kind="stable"), np.cumsum(np.bincount(depth))
    )[1:-1]:
        sizes = size[active_buckets]
        anchor = selected[active_buckets - 1]
        points = concat_ranges(start[active_buckets], sizes)
        bucket_offsets = offsets(sizes)
        dx = (
            target_weight[active_buckets] * x[anchor] - target_x[active_buckets]
        ).repeat(sizes)
        dy = (
            target_y[active_buckets] - target_weight[active_buckets] * y[anchor]
        ).repeat(sizes)
        area = abs(
            cross_product(
                dx,
                y[points] - y[anchor].repeat(sizes),
                x[anchor].repeat(sizes) - x[points],
                dy,
            )
        )
        max_indices = np.flatnonzero(
            ~(area < np.maximum.reduceat(area, bucket_offsets).repeat(sizes))
        )
        selected[active_buckets] = points[
            max_indices[max_indices.searchsorted(bucket_offsets)]
        ]
    return selected


def downsample_floats(x, y, lengths, thresholds, legacy: bool = False) -> np.ndarray:
    """Return the indices of the points to keep. Means use ``bincount`` so values are summed in input order."""
    buckets = plan_buckets(lengths, thresholds, legacy)
    num_buckets = len(buckets.start)
    target_indices = concat_ranges(buckets.aim_start, buckets.aim_size)
    bucket_ids = np.arange(num_buckets).repeat(buckets.aim_size)
    means = [
        np.bincount(bucket_ids, axis[target_indices], num_buckets)
        / np.maximum(buckets.aim_size, 1)
        for axis in (x, y)
    ]
    with np.errstate(over="ignore", invalid="ignore"):
        return select_largest_triangles(
            x, y, buckets.start, buckets.size, *means, np.ones(num_buckets)
        )


def downsample_integers(x, y, lengths, thresholds) -> np.ndarray:
    """Return the indices of the points to keep, comparing areas exactly. Each series must have increasing x."""
    buckets = plan_buckets(lengths, thresholds)
    x, y = shift_to_origin(x, y, int(buckets.size.max()))
    totals = (
        np.add.reduceat(x, buckets.start),
        np.add.reduceat(y, buckets.start),
        buckets.size,
    )
    return select_largest_triangles(
        x, y, buckets.start, buckets.size, *(np.roll(total, -1) for total in totals)
    )


def compute_interpolation_errors(y, lengths, selected) -> tuple[np.ndarray, np.ndarray]:
    """Return each series' maximum absolute error and RMSE for linear interpolation between ``selected`` points."""
    error = np.abs(y - np.interp(np.arange(len(y)), selected, y[selected]))
    series_offsets = offsets(lengths)
    return np.maximum.reduceat(error, series_offsets), np.sqrt(
        np.add.reduceat(error * error, series_offsets) / lengths
    )
