"""Conversion of messages to per-second points.

Reading ``sec_k`` is a point at the message's minute plus k seconds. Readings for the same sensor and
second are deduplicated by latest ingest time, with ties broken by highest value. Nulls are ignored.
"""

from collections.abc import Iterator, Sequence
from datetime import datetime
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from gaugefold.functions.batches import (
    Batches,
    Segments,
    flatten_list_column,
    find_group_starts,
    integers,
    map_batches,
    output,
)
from gaugefold.functions.bits import highest_set_bit
from gaugefold.functions.columns import with_columns_evaluated_once
from gaugefold.functions.readings import (
    from_ticks,
    last_reading,
    pack_readings,
    render_per_second_sql,
    seconds_mask,
    ticks_sql,
)
from gaugefold.functions.times import HOUR, MINUTE, SECOND, between, elapsed, instant
from gaugefold.functions.triangles import offsets, concat_ranges
from gaugefold.schemas import READINGS_PER_MESSAGE, SENSOR

SENSOR_HOUR = (*SENSOR, "hour_start")

_SECONDS_PER_HOUR = HOUR.length // SECOND.length

# A packed reading is a long with the ingest delay in the high bits and the ticks, offset to be positive, in
# the low bits, so max() selects the latest reading. The arrival bits span one 268-second ingest window ("wave").
_ARRIVAL_BITS = 28
_TICK_BITS = 35
_TICK_MASK = (1 << _TICK_BITS) - 1
_TICK_OFFSET = 1 << (_TICK_BITS - 1)


def _first_second() -> Column:
    return F.unix_seconds(MINUTE.start("sensed_time"))


def unpivot(messages: DataFrame) -> DataFrame:
    """Explode each message into 60 rows, one per second, keeping nulls and duplicate readings."""
    header_cols = (*SENSOR, "ingest_time", "first_second")
    arrays = pack_readings(messages).withColumn("first_second", _first_second())
    exploded = arrays.select(
        *header_cols, F.posexplode("readings").alias("second", "reading")
    )
    reading_time = F.timestamp_seconds(F.col("first_second") + F.col("second"))
    return exploded.select(
        *SENSOR, reading_time.alias("reading_time"), "ingest_time", "reading"
    )


def get_latest_readings(messages: DataFrame, as_of: datetime) -> DataFrame:
    """Return each sensor's latest reading and its age, using messages ingested before ``as_of``."""
    point = F.struct(
        F.timestamp_seconds(_first_second() + highest_set_bit(seconds_mask())).alias(
            "reading_time"
        ),
        "ingest_time",
        last_reading().alias("reading"),
    )
    latest_points = (
        with_columns_evaluated_once(
            messages.filter(between("ingest_time", None, as_of)), point=point
        )
        .filter(F.col("point.reading").isNotNull())
        .groupBy(*SENSOR)
        .agg(F.max("point").alias("point"))
    )
    age = elapsed("point.reading_time", instant(as_of), SECOND.length).alias(
        "age_seconds"
    )
    return latest_points.select(*SENSOR, "point.reading_time", "point.reading", age)


def _ingest_delay_micros() -> Column:
    return F.unix_micros("ingest_time") - F.unix_micros(MINUTE.start("sensed_time"))


def pack_minute_readings(messages: DataFrame, *extra_keys: Column) -> DataFrame:
    """Return one wide row per sensor, minute and ingest window, with the latest packed reading for each second.

    Each task emits one row per minute and window regardless of the number of duplicates, and nearly all
    messages arrive in the first window. Unpivoting first would shuffle 60 times as many rows.
    """
    base = (
        F.shiftleft(
            _ingest_delay_micros().bitwiseAND((1 << _ARRIVAL_BITS) - 1), _TICK_BITS
        )
        + _TICK_OFFSET
    )
    agg_exprs = map(
        F.expr,
        render_per_second_sql(f"max(base + {ticks_sql('{reading}')}) AS {{reading}}"),
    )
    ingest_window = F.shiftright(_ingest_delay_micros(), _ARRIVAL_BITS).alias("wave")
    grouped = messages.withColumn("base", base).groupBy(
        *SENSOR, _first_second().alias("first_second"), ingest_window, *extra_keys
    )
    return grouped.agg(*agg_exprs).withColumn(
        "hour_start", HOUR.start(F.timestamp_seconds("first_second"))
    )


def histories_fit_in_task(messages: DataFrame, task_minutes: int) -> bool:
    """Check from timestamps alone that no sensor exceeds ``task_minutes`` minutes or 10 times as many late messages."""
    minute = MINUTE.number("sensed_time")
    ingest_window = F.shiftright(_ingest_delay_micros(), _ARRIVAL_BITS)
    estimated_minutes = F.least(F.count("*"), F.max(minute) - F.min(minute) + 1)
    too_large = (estimated_minutes > task_minutes) | (
        F.count_if(ingest_window != 0) > 10 * task_minutes
    )
    return (
        messages.groupBy(*SENSOR)
        .agg(too_large.alias("too_large"))
        .filter("too_large")
        .isEmpty()
    )


def count_points_per_hour(packed_minutes: DataFrame) -> DataFrame:
    """Return the ``count`` of points per sensor-hour in the output of `pack_minute_readings`."""
    masks = with_columns_evaluated_once(packed_minutes, seconds=seconds_mask())
    minute_masks = masks.groupBy(*SENSOR_HOUR, "first_second").agg(
        F.bit_or("seconds").alias("seconds")
    )
    return minute_masks.groupBy(*SENSOR_HOUR).agg(
        F.sum(F.bit_count("seconds")).alias("count")
    )


def repartition_and_sort(
    packed_minutes: DataFrame,
    partition_cols: Sequence[str],
    lookup: DataFrame | None = None,
) -> DataFrame:
    """Repartition `pack_minute_readings` output by sensor-hour or sensor, and sort it for `hour_segments`.

    The optional ``lookup`` is joined on ``partition_cols``, which preserves the partitioning.
    """
    partitioned = pack_readings(packed_minutes).repartition(*partition_cols)
    if lookup is not None:
        partitioned = partitioned.join(lookup, list(partition_cols), "left")
    return partitioned.sortWithinPartitions(*SENSOR_HOUR, "first_second", "wave")


def _merge_minute_rows(
    headers: pa.RecordBatch, ticks: np.ndarray
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Merge the rows of each sensor-minute into one, keeping the last non-missing reading for each second."""
    starts = find_group_starts(headers, [*SENSOR, "first_second"])
    sizes = np.diff(starts, append=len(ticks))
    merged = ticks[starts]
    if (duplicate_groups := np.flatnonzero(sizes > 1)).size:
        row_indices = concat_ranges(starts[duplicate_groups], sizes[duplicate_groups])
        packed_readings = np.where(
            ticks[row_indices] != 0,
            (row_indices << _TICK_BITS)[:, None] | ticks[row_indices],
            0,
        )
        merged[duplicate_groups] = (
            np.maximum.reduceat(packed_readings, offsets(sizes[duplicate_groups]))
            & _TICK_MASK
        )
    return headers.take(starts), merged


def _as_segments(headers: pa.RecordBatch, ticks: np.ndarray) -> Iterator[Segments]:
    present = ticks != 0
    if present.any():
        starts = find_group_starts(headers, SENSOR_HOUR)
        counts = np.add.reduceat(present.sum(axis=1), starts)
        seconds = integers(headers, "first_second")[:, None] + np.arange(
            READINGS_PER_MESSAGE
        )
        non_empty = counts > 0
        yield Segments(
            headers.take(starts[non_empty]),
            counts[non_empty],
            seconds[present],
            ticks[present] - _TICK_OFFSET,
        )


def hour_segments(batches: Batches) -> Iterator[Segments]:
    """Yield sensor-hour segments from one partition of `repartition_and_sort`, with x in seconds and y in ticks.

    A batch's last hour may continue in the next batch, so its rows (at most 60) are buffered.
    """
    buffered_headers, buffered_ticks = [], []
    for batch in batches:
        packed_readings = flatten_list_column(batch, "readings", missing=0).reshape(
            -1, READINGS_PER_MESSAGE
        )
        headers = pa.concat_batches([*buffered_headers, batch.drop_columns("readings")])
        headers, ticks = _merge_minute_rows(
            headers, np.concatenate([*buffered_ticks, packed_readings & _TICK_MASK])
        )
        last_hour_offset = find_group_starts(headers, SENSOR_HOUR)[-1]
        yield from _as_segments(headers[:last_hour_offset], ticks[:last_hour_offset])
        buffered_headers = [headers[last_hour_offset:]]
        buffered_ticks = [ticks[last_hour_offset:]]
    if buffered_headers:
        yield from _as_segments(*buffered_headers, *buffered_ticks)


def _find_constant_runs(batches: Batches, min_seconds: int) -> Batches:
    """Yield each hour's constant-value runs that last at least ``min_seconds`` or may extend into an adjacent hour."""
    for headers, counts, x, y in hour_segments(batches):
        is_run_start = np.r_[True, (np.diff(x) != 1) | (np.diff(y) != 0)]
        is_run_start[offsets(counts)] = True
        run_offsets = np.flatnonzero(is_run_start)
        start = x[run_offsets]
        length = np.diff(run_offsets, append=len(x))
        second_of_hour = start % _SECONDS_PER_HOUR
        is_candidate = (
            (length >= min_seconds)
            | (second_of_hour == 0)
            | (second_of_hour + length == _SECONDS_PER_HOUR)
        )
        runs_per_hour = np.diff(
            run_offsets[is_candidate].searchsorted(offsets(counts)),
            append=is_candidate.sum(),
        )
        yield output(
            headers,
            SENSOR,
            runs_per_hour,
            start=start[is_candidate],
            end=(start + length)[is_candidate],
            value=y[run_offsets[is_candidate]],
        )


def find_flatlines(messages: DataFrame, min_seconds: int = 120) -> DataFrame:
    """Find runs of at least ``min_seconds`` consecutive seconds in which a sensor's value is constant.

    Runs are detected within each hour, so only a few candidates per hour need to be merged per sensor.
    """
    find_runs = partial(_find_constant_runs, min_seconds=min_seconds)
    columns = dict.fromkeys(("start", "end", "value"), LongType())
    candidate_runs = map_batches(
        repartition_and_sort(pack_minute_readings(messages), SENSOR_HOUR),
        find_runs,
        SENSOR,
        **columns,
    )

    start, end, value = map(F.col, columns)
    sensor_window = Window.partitionBy(*SENSOR).orderBy(start)
    is_continuation = (F.lag(end).over(sensor_window) == start) & (
        F.lag(value).over(sensor_window) == value
    )
    return (
        candidate_runs.withColumn(
            "opens_at", F.when(~is_continuation.eqNullSafe(True), start)
        )
        .withColumn("start", F.max("opens_at").over(sensor_window))
        .groupBy(*SENSOR, "start", "value")
        .agg(F.max(end).alias("end"))
        .filter(end - start >= min_seconds)
        .select(
            *SENSOR,
            F.timestamp_seconds(start).alias("run_start"),
            F.timestamp_seconds(end - 1).alias("run_end"),
            (end - start).alias("run_seconds"),
            from_ticks("value").alias("reading"),
        )
    )
