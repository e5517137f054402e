"""Queries that serve dashboard requests, each of which specifies a sensor name and a time range.

A hot sensor name has many requests and many rows, so joining on the name alone would produce their
cross product. Instead, rows are pre-aggregated into cells of several widths, and each request fetches
the few that cover its range: whole days in the middle, progressively finer cells at the boundaries.
Cells are looked up in pages of bounded size, so a request's cost does not grow with its row count.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugefold.functions.batches import (
    Batches,
    Segments,
    flatten_list_column,
    slice_batches,
    get_value_lengths,
)
from gaugefold.functions.readings import from_ticks, to_ticks
from gaugefold.functions.times import (
    DAY,
    HOUR,
    MICROSECOND,
    MINUTE,
    RANGE_BOUNDS,
    SECOND,
    Grain,
    time_range_pushdown_filter,
    elapsed,
    floor_div,
    to_half_open_range,
)
from gaugefold.functions.totals import (
    merge_totals,
    message_row_totals,
    rollup_row_totals,
    rollup_values,
)
from gaugefold.operators.combine import isin_pushdown_filter, join_lookup
from gaugefold.operators.downsample import (
    with_segment_offsets,
    thin_long_series,
    thin_short_series,
)
from gaugefold.schemas import SENSOR
from gaugefold.session import run_concurrently

# Cell widths in microseconds. Each width uses the next one as its page width.
_CELL_WIDTHS = (
    1,
    1000,
    SECOND.micros,
    MINUTE.micros,
    10 * MINUTE.micros,
    HOUR.micros,
    DAY.micros,
    32 * DAY.micros,
)
_SEGMENT_POINTS = 3600
_OPEN_END = 2**63 - 1


def is_valid_request() -> Column:
    """Check that a request has a sensor name, supported bounds and a range that is not reversed."""
    is_reversed = (F.col("range_start") > F.col("range_end")).eqNullSafe(True)
    has_valid_bounds = F.col("bounds").isin(*RANGE_BOUNDS).eqNullSafe(True)
    return F.col("sensor_name").isNotNull() & has_valid_bounds & ~is_reversed


def _filter_requested_rows(requests: DataFrame, df: DataFrame) -> DataFrame:
    """Keep each requested sensor name's rows between the earliest start and latest end of its valid requests.

    The overall time range is pushed down to the scan, as are the names if there are few enough.
    """
    valid_requests = requests.filter(is_valid_request())
    range_aggs = (
        F.min(F.coalesce(F.unix_micros("range_start"), F.lit(-_OPEN_END))).alias(
            "earliest"
        ),
        F.max(F.coalesce(F.unix_micros("range_end"), F.lit(_OPEN_END))).alias("latest"),
    )
    overall, name_filter = run_concurrently(
        df.sparkSession,
        valid_requests.agg(*range_aggs).first,
        lambda: isin_pushdown_filter(valid_requests, "sensor_name"),
    )
    pruned = df.filter(
        name_filter
        & time_range_pushdown_filter(
            "sensed_time", overall.earliest or 0, overall.latest or 0
        )
    )
    in_range = F.unix_micros("sensed_time").between(F.col("earliest"), F.col("latest"))
    ranges_by_name = valid_requests.groupBy("sensor_name").agg(*range_aggs)
    return (
        join_lookup(pruned, ranges_by_name, ["sensor_name"])
        .filter(in_range)
        .select(df.columns)
    )


def _get_request_spans(requests: DataFrame, df: DataFrame) -> DataFrame:
    """Return valid requests with ``[first, after)`` in microseconds, clipped to the name's data, and its ``days``."""
    micros = F.unix_micros("sensed_time")
    days = F.collect_set(DAY.number("sensed_time")).alias("days")
    extents = df.groupBy("sensor_name").agg(
        F.min(micros).alias("first"), (F.max(micros) + 1).alias("after"), days
    )
    start, end = to_half_open_range(
        F.col("range_start"), F.col("range_end"), F.col("bounds")
    )
    return (
        join_lookup(requests.filter(is_valid_request()), extents, ["sensor_name"])
        .withColumns(
            {"first": F.greatest(start, "first"), "after": F.least(end, "after")}
        )
        .filter(F.col("first") < F.col("after"))
    )


def _in_span(start: Column, width: Column | int) -> Column:
    return (start >= F.col("first")) & (start + width <= F.col("after"))


def _boundary_pages(page_width: Column | int) -> tuple[Column, Column]:
    return floor_div(F.col("first"), page_width), floor_div(
        F.col("after") - 1, page_width
    )


def _pages(page_width: Column | int) -> Column:
    """Return the pages a span overlaps on days with data for its name, so an isolated old row adds only one day."""

    def get_day_pages(day: Column) -> Column:
        first = F.greatest("first", day * DAY.micros)
        last = F.least("after", (day + 1) * DAY.micros) - 1
        return F.sequence(floor_div(first, page_width), floor_div(last, page_width))

    days = F.filter("days", lambda day: day.between(*_boundary_pages(DAY.micros)))
    return F.array_distinct(F.flatten(F.transform(days, get_day_pages)))


def _explode_cell_widths(df: DataFrame) -> DataFrame:
    levels = (
        f"struct({width}L AS width, {page_width}L AS page_width)"
        for width, page_width in pairwise(_CELL_WIDTHS)
    )
    return df.selectExpr("*", f"inline(array({', '.join(levels)}))")


def _aggregate_cells(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate totals into cells that cover ``extent`` microseconds from ``cell_start``.

    Nearly all timestamps are minute-aligned and need no finer cells: they are stored at the minute
    level with an extent of 1. The same applies to second- and millisecond-aligned timestamps.
    """
    micros = F.unix_micros("sensed_time")
    width = F.col("width")
    page_width = F.col("page_width")

    def is_aligned(unit: Column) -> Column:
        return (unit <= MINUTE.micros) & (micros % unit == 0)

    cell_columns = {
        "page": floor_div(micros, page_width),
        "cell_start": micros - F.pmod(micros, width),
        "extent": F.when(is_aligned(width), 1).otherwise(width),
    }
    cell_rows = (
        _explode_cell_widths(totals)
        .filter(~is_aligned(page_width))
        .withColumns(cell_columns)
    )
    return cell_rows.groupBy(*keys, "width", *cell_columns).agg(*merge_totals())


def _join_covering_cells(spans: DataFrame, cells: DataFrame) -> DataFrame:
    """Join each span to the cells, no wider than its ``widest``, that cover it exactly once.

    Fetches all pages at the widest level, and only the partially covered boundary pages at finer levels.
    """
    width = F.col("width")
    page_width = F.col("page_width")
    boundaries = _boundary_pages(page_width)
    partial_pages = F.filter(
        F.array_distinct(F.array(*boundaries)),
        lambda page: ~_in_span(page * page_width, page_width),
    )
    pages = F.when(width == F.col("widest"), _pages(page_width)).when(
        width < F.col("widest"), partial_pages
    )
    request_pages = _explode_cell_widths(spans).withColumn("page", F.explode(pages))
    matches = request_pages.join(cells, ["sensor_name", "width", "page"])
    return matches.filter(_in_span(F.col("cell_start"), F.col("extent")))


def range_summaries(requests: DataFrame, messages: DataFrame) -> DataFrame:
    """Count and roll up the messages matching each request's sensor name and time range."""
    totals = _filter_requested_rows(
        requests, messages.withColumns(message_row_totals())
    )
    spans = _get_request_spans(requests, totals).withColumn("widest", F.lit(DAY.micros))
    cells = _aggregate_cells(totals, ["sensor_name"])
    summaries = (
        _join_covering_cells(spans, cells).groupBy("request_id").agg(*merge_totals())
    )
    return requests.join(summaries, "request_id", "left").select(
        "request_id",
        is_valid_request().alias("is_valid"),
        F.zeroifnull("source_rows").alias("messages"),
        *rollup_values(),
    )


def grain_series(requests: DataFrame, minutes: DataFrame) -> DataFrame:
    """Return the series for each request with a start and end, at the finest grain that fits ``chart_points``."""
    duration = elapsed("range_start", "range_end", MICROSECOND)
    fits = {
        grain: -floor_div(-duration, grain.micros) <= F.col("chart_points")
        for grain in (MINUTE, HOUR)
    }

    def select_by_grain(getter: Callable[[Grain], str | int]) -> Column:
        return (
            F.when(fits[MINUTE], getter(MINUTE))
            .when(fits[HOUR], getter(HOUR))
            .otherwise(getter(DAY))
        )

    chart_requests = requests.filter(
        duration.isNotNull() & (F.col("chart_points") >= 1)
    )
    minutes = _filter_requested_rows(chart_requests, minutes)
    spans = _get_request_spans(chart_requests, minutes).withColumns(
        {
            "grain": select_by_grain(lambda grain: grain.name),
            "widest": select_by_grain(lambda grain: grain.micros),
        }
    )
    bucket_start = F.timestamp_micros(
        F.col("cell_start") - F.pmod("cell_start", "widest")
    ).alias("bucket_start")
    return (
        _join_covering_cells(
            spans, _aggregate_cells(minutes.withColumns(rollup_row_totals()), SENSOR)
        )
        .groupBy("request_id", "sensor_id", bucket_start, "grain")
        .agg(*merge_totals())
        .select("request_id", "sensor_id", "bucket_start", "grain", *rollup_values())
    )


def _line_segments(minutes: DataFrame) -> DataFrame:
    """Collect each sensor's maximum average per timestamp into bounded-size segments, each within one hour.

    An hour with more distinct timestamps than fit in a segment is partitioned by second and sorted in parallel.
    """
    points = (
        minutes.filter(F.col("avg_value").isNotNull())
        .groupBy(*SENSOR, F.unix_micros("sensed_time").alias("x"))
        .agg(F.max(to_ticks("avg_value")).alias("y"))
        .withColumn("hour", floor_div(F.col("x"), HOUR.micros))
    )
    skewed_hours = (
        points.groupBy(*SENSOR, "hour")
        .agg(F.count("y").alias("count"))
        .filter(F.col("count") > _SEGMENT_POINTS)
    )
    partition_keys = [*SENSOR, "hour", "second"]
    row_number = F.row_number().over(Window.partitionBy(*partition_keys).orderBy("x"))
    sorted_points = F.sort_array(F.collect_list(F.struct("x", "y")))
    return (
        join_lookup(points, skewed_hours, [*SENSOR, "hour"], "left")
        .withColumn(
            "second",
            F.when(F.col("count").isNotNull(), floor_div(F.col("x"), SECOND.micros)),
        )
        .withColumn("part", floor_div(row_number - 1, _SEGMENT_POINTS))
        .groupBy(*partition_keys, "part")
        .agg(
            sorted_points["x"].alias("xs"),
            sorted_points["y"].alias("ys"),
            F.min("x").alias("min_x"),
            F.max("x").alias("max_x"),
        )
    )


def _read_requested_segments(batches: Batches) -> Iterator[Segments]:
    for batch in slice_batches(batches, "xs"):
        counts = get_value_lengths(batch, "xs")
        if counts.any():
            headers = batch.drop_columns(["xs", "ys"]).filter(counts > 0)
            yield Segments(
                headers,
                counts[counts > 0],
                flatten_list_column(batch, "xs"),
                flatten_list_column(batch, "ys"),
            )


def _estimate_max_points(minutes: DataFrame) -> int:
    """Return an upper bound on the number of distinct timestamps for any one sensor."""
    minute = MINUTE.number("sensed_time")
    is_unaligned = F.unix_micros("sensed_time") % MINUTE.micros != 0
    upper_bound = F.least(
        F.count("*"), F.max(minute) - F.min(minute) + 1 + F.count_if(is_unaligned)
    )
    return (
        minutes.groupBy(*SENSOR)
        .agg(upper_bound.alias("points"))
        .agg(F.max("points"))
        .first()[0]
        or 0
    )


def thinned_charts(
    requests: DataFrame, minutes: DataFrame, task_points: int = 1_000_000
) -> DataFrame:
    """Downsample the requested range to ``chart_points`` for each request and matching sensor.

    Work is partitioned by request to avoid skew on a hot sensor name. A series is processed in a
    single task only if an initial estimate shows that no series can exceed ``task_points``.
    """
    keys = ["request_id", "sensor_id"]
    chart_requests = requests.filter(F.col("chart_points") >= 3)
    minutes = _filter_requested_rows(chart_requests, minutes)
    request_pages = _get_request_spans(chart_requests, minutes).withColumn(
        "page", F.explode(_pages(DAY.micros))
    )
    segments = _line_segments(minutes).withColumn(
        "page", floor_div(F.col("min_x"), DAY.micros)
    )

    def count_points_before(limit: Column) -> Column:
        count = F.size(F.filter("xs", lambda x: x < limit))
        return (
            F.when(F.col("min_x") >= limit, 0)
            .when(F.col("max_x") < limit, F.size("xs"))
            .otherwise(count)
        )

    clipped = (
        request_pages.join(segments, ["sensor_name", "page"])
        .filter((F.col("max_x") >= F.col("first")) & (F.col("min_x") < F.col("after")))
        .withColumn("skipped", count_points_before(F.col("first")))
        .withColumn("count", count_points_before(F.col("after")) - F.col("skipped"))
        .withColumns(
            {
                axis: F.slice(axis, F.col("skipped") + 1, "count")
                for axis in ("xs", "ys")
            }
        )
        .select(
            *keys,
            "min_x",
            "count",
            F.col("chart_points").alias("threshold"),
            "xs",
            "ys",
        )
    )
    segment_keys = [*keys, "min_x"]
    if _estimate_max_points(minutes) <= task_points:
        sampled = thin_short_series(
            clipped.repartition(*keys).sortWithinPartitions(*segment_keys),
            _read_requested_segments,
            keys,
        )
    else:
        segment_offsets = with_segment_offsets(
            clipped.select(*segment_keys, "count"), keys, "min_x"
        ).drop("count")
        sampled = thin_long_series(
            clipped.repartition(*segment_keys).join(
                segment_offsets, segment_keys, "left"
            ),
            _read_requested_segments,
            keys,
        )
    return sampled.select(
        *keys,
        F.timestamp_micros("x").alias("sensed_time"),
        from_ticks("y").alias("avg_value"),
    )
