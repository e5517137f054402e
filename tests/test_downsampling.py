"""Tests for Largest-Triangle-Three-Buckets (LTTB) downsampling against an exact-arithmetic reference."""

import random
from datetime import timedelta
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from gaugefold.functions.times import to_micros, utc
from gaugefold.functions.triangles import (
    offsets,
    downsample_floats,
    downsample_integers,
)
from gaugefold.operators.dashboard import thinned_charts
from gaugefold.operators.downsample import (
    compute_hourly_chart_points,
    overview_chart_points,
)
from gaugefold.operators.points import find_flatlines
from gaugefold.plans.charts import downsample_or_quarantine
from gaugefold.plans.views import create_views
from gaugefold.queries import charts, charts_sql, quality, quality_sql
from gaugefold.schemas import DASHBOARD_REQUESTS, RAW, ROLLUP
from gaugefold.session import holding
from gaugefold.sources.synthetic import generate_sensor_master, generate_messages
from gaugefold.sources.tables import read_table
from tests.comparing import assert_matches_sql
from tests.rows import create_df, make_message, number, make_rollup_row, collect_sorted

START = utc("2025-01-01")
SMALL_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}


def reference_lttb(points: list[tuple], threshold: int) -> list[int]:
    count = len(points)
    if count <= threshold:
        return list(range(count))
    edges = [i * (count - 2) // (threshold - 2) + 1 for i in range(threshold - 1)] + [
        count
    ]
    indices = [0]
    for start, stop, next_stop in zip(edges, edges[1:], edges[2:]):
        ax, ay = points[indices[-1]]
        mx, my = (
            Fraction(sum(axis), len(axis)) for axis in zip(*points[stop:next_stop])
        )
        areas = [
            abs((ax - mx) * (y - ay) - (ax - x) * (my - ay))
            for x, y in points[start:stop]
        ]
        indices.append(start + areas.index(max(areas)))
    return [*indices, count - 1]


@st.composite
def whole_number_series(draw):
    steps = draw(st.lists(st.sampled_from([1, 1, 7, 10**15]), min_size=1, max_size=40))
    y_values = st.sampled_from([0, 1, 2, 3, 10**10 - 1, 10**10 - 2, 1 - 10**10])
    return [(int(x), draw(y_values)) for x in np.cumsum(steps)], draw(
        st.integers(3, 45)
    )


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(whole_number_series(), min_size=1, max_size=5))
def test_batched_downsampling_matches_per_series_reference(batch):
    x, y = np.array([point for points, _ in batch for point in points]).T
    lengths = np.array([len(points) for points, _ in batch])
    output_lengths = np.minimum(lengths, [threshold for _, threshold in batch])
    expected = [
        offset + index
        for offset, series in zip(offsets(lengths), batch)
        for index in reference_lttb(*series)
    ]
    assert downsample_integers(x, y, lengths, output_lengths).tolist() == expected


def test_legacy_buckets_can_repeat_first_point_and_never_select_penultimate_point():
    x = np.arange(6.0)
    y = np.array([0.0, 1, 0, 1, 99, 0])
    sizes = (np.array([6]), np.array([5]))
    assert downsample_floats(x, y, *sizes).tolist() == [0, 1, 2, 4, 5]
    assert downsample_floats(x, y, *sizes, legacy=True).tolist() == [0, 0, 1, 3, 5]


SERIES_GENERATORS = {
    "noise": lambda second, rng: rng.randrange(-50, 50),
    "few levels": lambda second, rng: rng.randrange(3),
    "flat": lambda second, rng: 4,
    "ramp": lambda second, rng: second,
    "bowl": lambda second, rng: (second - 4000) ** 2,
    "fault codes": lambda second, rng: rng.choice([1, 2, 10**10 - 1, 1 - 10**10]),
}


@pytest.mark.parametrize(
    ("threshold", "task_minutes"), [(3, 0), (7, 0), (500, 0), (9000, 0), (500, 1000)]
)
def test_overview_matches_reference_in_single_task_and_distributed_modes(
    spark, threshold, task_minutes
):
    rng = random.Random(threshold)
    rows = []
    expected = []
    for sensor_id, (name, generator) in enumerate(SERIES_GENERATORS.items()):
        minutes = [*range(30, 160), *sorted(rng.sample(range(200, 10**7), 20))]
        points = [
            (60 * minute + k, generator(n * 60 + k, rng))
            for n, minute in enumerate(minutes)
            for k in range(60)
        ]
        for offset in range(0, len(points), 60):
            readings = [number(y) / 10_000 for _, y in points[offset : offset + 60]]
            rows.append(
                make_message(
                    START + timedelta(seconds=points[offset][0]),
                    readings,
                    sensor=(sensor_id, name),
                )
            )
        numbered_indices = enumerate(reference_lttb(points, threshold))
        expected += [
            (sensor_id, n, START + timedelta(seconds=points[index][0]))
            for n, index in numbered_indices
        ]
    with holding(spark, SMALL_BATCH_SETTINGS):
        downsampled = overview_chart_points(
            create_df(spark, rows, RAW), threshold, task_minutes
        )
        assert (
            collect_sorted(downsampled, "sensor_id", "point_no", "reading_time")
            == expected
        )


def test_single_task_and_distributed_overviews_match_on_millions_of_points(spark):
    messages = generate_messages(
        generate_sensor_master(spark, 3), START, START + timedelta(days=15)
    )
    with holding(spark, {"spark.sql.shuffle.partitions": "1"}):
        single_task, distributed = (
            collect_sorted(overview_chart_points(messages, 100, limit))
            for limit in (50_000, 0)
        )
    assert len(single_task) == 300 and single_task == distributed


@pytest.mark.parametrize("task_points", [0, 10_000])
def test_chart_downsamples_hour_with_many_distinct_timestamps(spark, task_points):
    rng = random.Random(1)
    rows = [
        make_rollup_row(START + timedelta(milliseconds=400 * n), rng.randrange(100))
        for n in range(8000)
    ]
    requests = create_df(
        spark, [(1, "TP-7", rows[10][2], rows[7500][2], "(]", 40)], DASHBOARD_REQUESTS
    )
    in_range = rows[11:7501]
    indices = reference_lttb([(to_micros(row[2]), int(row[3])) for row in in_range], 40)
    downsampled = thinned_charts(requests, create_df(spark, rows, ROLLUP), task_points)
    assert collect_sorted(downsampled, "sensed_time", "avg_value") == [
        in_range[index][2:4] for index in indices
    ]


def test_deduplication_ignores_nulls_and_prefers_latest_ingest_then_highest_reading(
    spark,
):
    conflicting_rows = [
        make_message(START, [9, 9, 9, 9], "2024-12-31"),
        make_message(START, [1, 2, None], "2025-01-01 00:01:00"),
        make_message(START, [3, -1, None], "2025-01-01 00:01:00"),
        make_message(START, [None, None, -5], "2025-01-01 00:01:00.000001"),
        make_message(START, [-999999.9999], "2025-06-01"),
    ]
    points = collect_sorted(
        compute_hourly_chart_points(create_df(spark, conflicting_rows, RAW)),
        "reading_time",
        "reading",
    )
    assert [reading for _, reading in points] == [number(-999999.9999), 2, -5, 9]


def test_flatline_spans_hours_and_ends_at_one_missing_second(spark):
    rows = [
        make_message(START + timedelta(minutes=n), [5] * (59 if n == 100 else 60))
        for n in range(-70, 102)
    ]
    assert collect_sorted(
        find_flatlines(create_df(spark, rows, RAW)), "run_start", "run_seconds"
    ) == [(rows[0][2], 171 * 60 - 1)]


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(charts.lttb_hourly, charts_sql.HOURLY_POINTS, id="hourly"),
        pytest.param(
            charts.lttb_dashboard_charts, charts_sql.REQUESTED_CHARTS, id="requested"
        ),
        pytest.param(quality.frozen_readings, quality_sql.FLATLINES, id="frozen"),
    ],
)
def test_results_are_independent_of_arrow_batch_boundaries(
    spark, awkward_dir, query, statement
):
    with holding(spark, SMALL_BATCH_SETTINGS):
        assert_matches_sql(query(spark, awkward_dir), statement, awkward_dir)


def test_distributed_downsampling_matches_sql_for_edge_case_requests(
    spark, awkward_dir
):
    requests, minutes = (
        read_table(spark, awkward_dir, name)
        for name in ("dashboard_requests", "minute_history")
    )
    with holding(spark, SMALL_BATCH_SETTINGS):
        assert_matches_sql(
            thinned_charts(requests, minutes, task_points=0),
            charts_sql.REQUESTED_CHARTS,
            awkward_dir,
        )


def test_every_series_is_downsampled_or_quarantined(spark, warehouse, awkward_dir):
    series = read_table(spark, awkward_dir, "chart_series")
    downsampled_ids = collect_sorted(
        downsample_or_quarantine(warehouse, series).filter("point_no = 0"), "series_id"
    )
    assert sorted(
        downsampled_ids + collect_sorted(warehouse.refused_series.read(), "series_id")
    ) == collect_sorted(series, "series_id")


def test_lttb_udf_downsamples_array_and_rejects_threshold_equal_to_length(
    spark, warehouse
):
    create_views(warehouse)
    points_sql = "transform(sequence(0, 19), x -> struct(x, x * x % 7))"
    indices = reference_lttb([(x, x * x % 7) for x in range(20)], 5)
    assert spark.sql(f"SELECT lttb({points_sql}, 5).x").first()[0] == indices
    with pytest.raises(PythonException, match="threshold above 2"):
        spark.sql(f"SELECT lttb({points_sql}, 20)").collect()


def test_rejects_threshold_below_three(spark):
    with pytest.raises(ValueError, match="at least three"):
        compute_hourly_chart_points(create_df(spark, [], RAW), threshold=2)
