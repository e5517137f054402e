"""Exact Largest-Triangle-Three-Buckets (LTTB) downsampling for time series of any length.

A series is split into segments: bounded runs of points, with x as increasing integers and y in
ticks. Series known to fit in a task are shuffled to one task and downsampled there; longer ones are
first reduced map-side. A series with no more points than its threshold keeps them all.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType

from gaugefold.functions.batches import (
    Batches,
    Segments,
    find_group_starts,
    slice_batches,
    integers,
    get_value_lengths,
    map_batches,
    output,
)
from gaugefold.functions.readings import from_ticks
from gaugefold.functions.triangles import (
    assign_buckets,
    cross_product,
    select_largest_triangles,
    offsets,
    concat_ranges,
    shift_to_origin,
    downsample_integers,
)
from gaugefold.operators.combine import drop_null_rows
from gaugefold.operators.points import (
    SENSOR_HOUR,
    histories_fit_in_task,
    hour_segments,
    repartition_and_sort,
    pack_minute_readings,
    count_points_per_hour,
)
from gaugefold.schemas import SENSOR

SegmentReader = Callable[[Batches], Iterator[Segments]]

# A candidate represents `weight` points: itself and the pruned points up to the next candidate.
# `x_rest` and `y_rest` sum their offsets from the candidate, so bucket means remain exact.
_CANDIDATE_DTYPE = np.dtype(
    [(name, "<i8") for name in ("bucket", "x", "y", "weight", "x_rest", "y_rest")]
)

_SELECTED_POINT_TYPES = {"point_no": IntegerType(), "x": LongType(), "y": LongType()}
_POINTS_PER_BATCH = 1_000_000


def _with_threshold(rows: DataFrame, threshold: int) -> DataFrame:
    if threshold < 3:
        raise ValueError("a thinned line has at least three points")
    return rows.withColumn("threshold", F.lit(threshold))


def _concat_segments(chunks: list[Segments], keys: Sequence[str]) -> Segments:
    """Concatenate the consecutive segments of each series."""
    headers, *arrays = zip(*chunks)
    headers, (counts, x, y) = pa.concat_batches(headers), map(np.concatenate, arrays)
    starts = find_group_starts(headers, keys)
    return Segments(headers.take(starts), np.add.reduceat(counts, starts), x, y)


def _downsample_segments(series: Segments, keys: Sequence[str]) -> pa.RecordBatch:
    headers, counts, x, y = series
    sample_sizes = np.minimum(counts, integers(headers, "threshold"))
    selected = downsample_integers(x, y, counts, sample_sizes)
    return output(
        headers,
        keys,
        sample_sizes,
        point_no=concat_ranges(0, sample_sizes).astype(np.int32),
        x=x[selected],
        y=y[selected],
    )


def _downsample_series_batches(
    batches: Batches, read: SegmentReader, keys: Sequence[str]
) -> Batches:
    """Downsample many series at a time, buffering the last one because it may continue in the next batch."""
    buffer, new_points = [], 0
    for segments in read(batches):
        buffer.append(segments)
        new_points += len(segments.x)
        if new_points >= _POINTS_PER_BATCH:
            headers, counts, x, y = _concat_segments(buffer, keys)
            last_start = len(x) - counts[-1]
            if last_start:
                yield _downsample_segments(
                    Segments(headers[:-1], counts[:-1], x[:last_start], y[:last_start]),
                    keys,
                )
            buffer = [
                Segments(headers[-1:], counts[-1:], x[last_start:], y[last_start:])
            ]
            new_points = 0
    if buffer:
        yield _downsample_segments(_concat_segments(buffer, keys), keys)


def thin_short_series(
    rows: DataFrame, read: SegmentReader, keys: Sequence[str]
) -> DataFrame:
    """Downsample series of bounded length, returning the ``keys``, ``point_no``, ``x`` and ``y``.

    Each series' ``rows`` must be sorted within a single partition and include its ``threshold``.
    ``read`` extracts the segments from them.
    """
    return map_batches(
        rows,
        partial(_downsample_series_batches, read=read, keys=keys),
        keys,
        **_SELECTED_POINT_TYPES,
    )


def _is_new_running_max(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that exceed all preceding values."""
    return np.r_[True, values[1:] > np.maximum.accumulate(values)[:-1]]


def _find_hull_candidates(
    x: np.ndarray, y: np.ndarray, group_ids: np.ndarray
) -> np.ndarray:
    """Return point indices that include both endpoints and all convex hull vertices of every group.

    A vertex is higher than all points on at least one side, which eliminates most of a noisy group.
    Each pass then drops the points on or below the line between their neighbours. Pruning stops
    once a pass drops too few, which may keep some interior points but never drops a vertex.
    """
    is_candidate = np.zeros(len(x), bool)
    group_offset = group_ids * (np.ptp(y) + 1)
    for height in (y, -y):
        remaining = np.flatnonzero(
            _is_new_running_max(height + group_offset)
            | _is_new_running_max((height - group_offset)[::-1])[::-1]
        )
        num_dropped = len(remaining)
        while len(remaining) > 2 and 4 * num_dropped > len(remaining):
            dx = np.diff(x[remaining])
            dy = np.diff(height[remaining])
            groups = group_ids[remaining]
            is_interior = (groups[:-2] == groups[2:]) & (
                cross_product(dx[:-1], dy[1:], dy[:-1], dx[1:]) >= 0
            )
            remaining = remaining[np.r_[True, ~is_interior, True]]
            num_dropped = is_interior.sum()
        is_candidate[remaining] = True
    return np.flatnonzero(is_candidate)


def _extract_candidates(
    batches: Batches, read: SegmentReader, keys: Sequence[str]
) -> Batches:
    """Reduce each segment to its candidate points."""
    for headers, counts, x, y in read(batches):
        starts = offsets(counts)
        series_params = (
            integers(headers, name).repeat(counts) for name in ("length", "threshold")
        )
        bucket = assign_buckets(
            concat_ranges(integers(headers, "offset"), counts), *series_params
        )
        is_group_start = np.diff(bucket, prepend=-1) != 0
        is_group_start[starts] = True
        indices = _find_hull_candidates(x, y, np.cumsum(is_group_start))
        weight = np.diff(indices, append=len(x))
        residuals = (
            np.add.reduceat(axis - axis[indices].repeat(weight), indices)
            for axis in (x, y)
        )
        candidates = np.column_stack(
            (bucket[indices], x[indices], y[indices], weight, *residuals)
        ).astype("<i8", copy=False)
        serialized = [
            chunk.tobytes()
            for chunk in np.split(candidates, indices.searchsorted(starts[1:]))
        ]
        yield output(headers, [*keys, "offset"], candidates=serialized)


def _select_bucket_points(candidates: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each bucket's start index and selected index. The first bucket must have exactly one candidate."""
    bucket, x, y, weight, x_residual, y_residual = (
        candidates[name] for name in _CANDIDATE_DTYPE.names
    )
    starts = np.flatnonzero((np.diff(bucket, prepend=-1) != 0) | (bucket == 0))
    counts = np.add.reduceat(weight, starts)
    x, y = shift_to_origin(x, y, int(counts.max()))
    totals = (
        np.add.reduceat(weight * x + x_residual, starts),
        np.add.reduceat(weight * y + y_residual, starts),
        counts,
    )
    sizes = np.diff(starts, append=len(x))
    return starts, select_largest_triangles(
        x, y, starts, sizes, *(np.roll(total, -1) for total in totals)
    )


def _downsample_candidate_batches(batches: Batches, keys: Sequence[str]) -> Batches:
    """Select one point per bucket from candidates that arrive in series order.

    A batch's last bucket may continue in the next batch, and the previous bucket depends on its mean.
    Both are buffered, along with the selected point before them; nothing else stays in memory.
    """
    buffered_headers = []
    buffered = np.empty(0, _CANDIDATE_DTYPE)
    pending_output = []
    for batch in slice_batches(
        batches, "candidates", _CANDIDATE_DTYPE.itemsize * _POINTS_PER_BATCH
    ):
        headers = pa.concat_batches([*buffered_headers, batch.select(list(keys))])
        candidates = np.concatenate(
            [
                buffered,
                np.frombuffer(
                    b"".join(batch["candidates"].to_pylist()), _CANDIDATE_DTYPE
                ),
            ]
        )
        sizes = np.r_[
            np.ones(len(buffered), int),
            get_value_lengths(batch, "candidates") // _CANDIDATE_DTYPE.itemsize,
        ]
        header_indices = np.arange(headers.num_rows).repeat(sizes)

        starts, selected = _select_bucket_points(candidates)
        bucket, x, y = (candidates[name][selected] for name in ("bucket", "x", "y"))
        rows = output(
            headers.take(header_indices[selected]),
            keys,
            point_no=bucket.astype(np.int32),
            x=x,
            y=y,
        )
        yield rows[:-3]
        pending_output = [rows[-3:]]
        carryover = (
            np.r_[selected[-3], starts[-2] : len(candidates)]
            if len(selected) > 2
            else np.arange(len(candidates))
        )
        buffered_headers = [headers.take(header_indices[carryover])]
        buffered = candidates[carryover]
    yield from pending_output


def with_segment_offsets(
    segments: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    """Add each segment's ``offset`` within its series and the series ``length``, based on its point ``count``."""
    window = Window.partitionBy(*keys)
    count = F.col("count")
    columns = {
        "offset": F.sum(count).over(window.orderBy(order_by)) - count,
        "length": F.sum(count).over(window),
    }
    return segments.withColumns(columns)


def thin_long_series(
    rows: DataFrame, read: SegmentReader, keys: Sequence[str]
) -> DataFrame:
    """Downsample series of any length, with the same output as `thin_short_series`.

    Segments may be in any partition, but must have the columns added by `with_segment_offsets`.
    Each selected point depends on the previous one, but the largest triangle always has its apex at
    a vertex of the bucket's convex hull, so no task needs the full series. Segments are reduced to
    those vertices map-side, and only these, a few dozen per bucket, are shuffled for the sequential pass.
    """
    extract = partial(_extract_candidates, read=read, keys=keys)
    candidates = map_batches(rows, extract, [*keys, "offset"], candidates=BinaryType())
    sorted_candidates = candidates.repartition(*keys).sortWithinPartitions(
        *keys, "offset"
    )
    return map_batches(
        sorted_candidates,
        partial(_downsample_candidate_batches, keys=keys),
        keys,
        **_SELECTED_POINT_TYPES,
    )


def _as_readings(points: DataFrame, *columns: str) -> DataFrame:
    reading_columns = [
        F.timestamp_seconds("x").alias("reading_time"),
        from_ticks("y").alias("reading"),
    ]
    return points.select(*SENSOR, *columns, *reading_columns)


def downsample_hours(packed_minutes: DataFrame, threshold: int = 120) -> DataFrame:
    """Downsample each sensor-hour (at most 3,600 points) of `pack_minute_readings` output independently."""
    hours = _with_threshold(
        repartition_and_sort(packed_minutes, SENSOR_HOUR), threshold
    )
    return _as_readings(
        thin_short_series(hours, hour_segments, SENSOR_HOUR), "hour_start"
    )


def compute_hourly_chart_points(messages: DataFrame, threshold: int = 120) -> DataFrame:
    """Downsample each sensor's per-second readings to ``threshold`` points per hour."""
    return downsample_hours(pack_minute_readings(messages), threshold)


def overview_chart_points(
    messages: DataFrame, threshold: int = 1000, task_minutes: int = 50_000
) -> DataFrame:
    """Downsample each sensor's full per-second history to ``threshold`` points.

    Histories are partitioned by sensor only if an initial check shows that none exceeds ``task_minutes``.
    """
    packed_minutes = pack_minute_readings(drop_null_rows(messages, *SENSOR))
    if histories_fit_in_task(messages, task_minutes):
        downsample = thin_short_series
        rows = repartition_and_sort(packed_minutes, SENSOR)
    else:
        segment_offsets = with_segment_offsets(
            count_points_per_hour(packed_minutes), SENSOR, "hour_start"
        )
        downsample = thin_long_series
        rows = repartition_and_sort(packed_minutes, SENSOR_HOUR, segment_offsets)
    return _as_readings(
        downsample(_with_threshold(rows, threshold), hour_segments, SENSOR), "point_no"
    )
