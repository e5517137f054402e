"""Tests for approximate aggregates and fitted models against exact results and held-out data."""

import math
import random
import statistics
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from gaugefold.functions.times import between, utc
from gaugefold.models import baselines, day_shapes, faults, forecast
from gaugefold.operators import traffic, trends
from gaugefold.queries import (
    dashboards,
    models,
    models_sql,
    quality,
    quality_sql,
    storage,
)
from gaugefold.queries.common_sql import history_sql, explode_readings_sql
from gaugefold.schemas import MESSAGE_KEY, RAW, ROLLUP
from gaugefold.sources.synthetic import generate_sensor_master, generate_messages
from gaugefold.sources.tables import read_table
from tests.comparing import to_arrow, assert_matches_sql, connect_duckdb
from tests.rows import (
    create_df,
    make_message,
    make_rollup_row,
    collect_sorted,
    write_tables,
)

START = utc("2025-01-05")


@pytest.mark.parametrize("task_values", [0, 200])
def test_distributed_sigma_clipping_matches_reference_sql(
    spark, awkward_dir, task_values
):
    clipped = baselines.compute_clipped_baselines(
        read_table(spark, awkward_dir, "sensors"), task_values=task_values
    )
    assert_matches_sql(clipped, models_sql.CLIPPED_BASELINES, awkward_dir)


@pytest.mark.parametrize("task_values", [0, 100])
def test_sigma_clipping_keeps_boundary_value_and_stops_at_max_passes(
    spark, task_values
):
    rows = [
        make_message(START, [0] * 9 + [10], sensor=(1, "on the limit")),
        make_message(START, [0] * 10 + [10], sensor=(2, "beyond")),
        make_message(START, [0] * 50 + [1, 100, 10_000], sensor=(3, "three passes")),
    ]
    clipped = baselines.compute_clipped_baselines(
        create_df(spark, rows, RAW), max_passes=2, task_values=task_values
    )
    assert [row[2:] for row in collect_sorted(clipped)] == [
        (0, 10, 0, 1.0, 3.0),
        (1, 10, 1, 0.0, 0.0),
        (2, 51, 2, pytest.approx(1 / 51), pytest.approx(math.sqrt(50) / 51)),
    ]


def assert_percentiles_within_one_percent(spark, data_dir):
    with connect_duckdb(data_dir) as connection:
        groups = connection.sql(
            f"""SELECT sensor_id, sensor_name, CAST(sensed_time AS DATE), list(reading ORDER BY reading)
            FROM {explode_readings_sql()} WHERE reading IS NOT NULL GROUP BY ALL"""
        ).fetchall()
    estimates = {
        row[:3]: row[3:]
        for row in collect_sorted(dashboards.approx_daily_percentiles(spark, data_dir))
    }
    assert len(estimates) == len(groups)
    for *key, readings in groups:
        count, *percentiles = estimates[tuple(key)]
        assert count == len(readings) and percentiles == sorted(percentiles)
        for quantile, value in zip((0.05, 0.5, 0.95), percentiles):
            min_rank = readings.index(value) + 1
            max_rank = count - readings[::-1].index(value)
            assert (
                min_rank - 0.01 * count - 1
                <= quantile * count
                <= max_rank + 0.01 * count + 1
            )


@pytest.mark.parametrize("tables", ["plant_dir", "awkward_dir", "empty_dir"])
def test_daily_percentiles_are_readings_within_one_percent_rank_error(
    spark, request, tables
):
    assert_percentiles_within_one_percent(spark, request.getfixturevalue(tables))


def test_daily_percentiles_are_accurate_for_high_cardinality_readings(spark, tmp_path):
    rng = random.Random(2)
    rows = [
        make_message(START, [round(n + rng.expovariate(0.02), 4) for _ in range(60)])
        for n in range(1500)
    ]
    assert_percentiles_within_one_percent(
        spark, write_tables(tmp_path, {"sensors": rows})
    )


@pytest.mark.parametrize("tables", ["plant_dir", "awkward_dir", "empty_dir"])
def test_active_sensor_estimate_is_exact_at_low_cardinality(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(
        quality.approx_active_sensors(spark, data_dir),
        quality_sql.EXACT_ACTIVE_SENSORS,
        data_dir,
    )


def test_active_sensor_estimate_is_accurate_at_high_cardinality_and_ignores_duplicates(
    spark,
):
    hours = generate_sensor_master(spark, 60_000).withColumns(
        {"sensed_time": F.lit(START), "avg_value": F.lit(1)}
    )
    estimates = collect_sorted(traffic.active_sensors(hours), "grain", "active_sensors")
    assert [estimate for _, estimate in estimates] == [
        pytest.approx(60_000, rel=0.03)
    ] * 3
    with_duplicates = hours.union(hours.filter("sensor_id % 3 = 0")).repartition(5)
    assert (
        collect_sorted(
            traffic.active_sensors(with_duplicates), "grain", "active_sensors"
        )
        == estimates
    )
    assert (
        collect_sorted(
            traffic.active_sensors(hours.coalesce(1)), "grain", "active_sensors"
        )
        == estimates
    )


def test_clusters_are_compact_consistent_and_deterministic(spark, plant_dir):
    with connect_duckdb(plant_dir) as connection:
        means = connection.sql(
            f"""SELECT sensor_id, sensor_name, list(mean ORDER BY hour) FROM (
                SELECT sensor_id, sensor_name, hour(sensed_time) AS hour, avg(avg_value) AS mean
                FROM {history_sql("hour")} WHERE avg_value IS NOT NULL GROUP BY ALL
            ) GROUP BY ALL HAVING count(*) = 24 AND max(mean) - min(mean) > 1e-9 ORDER BY ALL"""
        ).fetchall()
    assignments = collect_sorted(models.cluster_day_shapes(spark, plant_dir))
    assert [row[:2] for row in assignments] == [row[:2] for row in means]

    profiles = np.array([row[2] for row in means])
    profiles = (profiles - profiles.mean(axis=1, keepdims=True)) / profiles.std(
        axis=1, keepdims=True
    )
    labels = np.array([row[2] for row in assignments])
    distances = np.array([row[3] for row in assignments])
    centroids = np.array([profiles[labels == label].mean(axis=0) for label in range(4)])
    centroid_distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert (centroid_distances.argmin(axis=1) == labels).all()
    assert distances == pytest.approx(centroid_distances.min(axis=1), abs=1e-6)
    assert (distances**2).sum() < 0.3 * ((profiles - profiles.mean(axis=0)) ** 2).sum()

    shuffled = day_shapes.cluster_shapes(
        read_table(spark, plant_dir, "hour_history").repartition(5)
    )
    assert [row[:3] for row in collect_sorted(shuffled)] == [
        row[:3] for row in assignments
    ]


def test_clustering_ignores_scale_and_offset_and_excludes_flat_or_partial_profiles(
    spark,
):
    profiles = {
        "small": range(24),
        "large": range(500, 2900, 100),
        "flat": [0.1] * 24,
        "partial": range(23),
    }
    rows = [
        make_rollup_row(START + timedelta(hours=hour), value, sensor=(1, name))
        for name, values in profiles.items()
        for hour, value in enumerate(values)
        for _ in range(1 + hour % 3)
    ]
    distances = collect_sorted(
        day_shapes.cluster_shapes(create_df(spark, rows, ROLLUP)),
        "sensor_name",
        "distance",
    )
    assert distances == [
        ("large", pytest.approx(0, abs=1e-9)),
        ("small", pytest.approx(0, abs=1e-9)),
    ]


def test_forecast_beats_mean_baseline_on_held_out_week_without_leakage(
    spark, plant_dir
):
    cutoff = utc("2024-12-12")
    hours = read_table(spark, plant_dir, "hour_history")
    training_hours = hours.filter(between("sensed_time", None, cutoff))
    training_values = defaultdict(list)
    for sensor_id, name, _, value in collect_sorted(
        trends.compute_hourly_averages(training_hours)
    ):
        training_values[sensor_id, name].append(float(value))
    predictions = collect_sorted(models.forecast_hourly(spark, plant_dir))
    assert len(predictions) == 168 * sum(
        len(values) >= 168 for values in training_values.values()
    )

    errors = defaultdict(lambda: np.zeros(2))
    for sensor_id, name, _, predicted, actual in predictions:
        assert math.isfinite(predicted)
        if actual is not None:
            errors[sensor_id, name] += np.abs(
                float(actual)
                - np.array([predicted, np.mean(training_values[sensor_id, name])])
            )
    assert (
        statistics.median(
            model_error / baseline_error
            for model_error, baseline_error in errors.values()
            if baseline_error > 0
        )
        < 0.4
    )
    assert [
        row[:4]
        for row in collect_sorted(
            forecast.forecast_with_actuals(training_hours, cutoff)
        )
    ] == [row[:4] for row in predictions]


def test_forecast_covers_unseen_hours_and_day_types(spark):
    tuesday_noons = [
        make_rollup_row(START - timedelta(weeks=week, hours=108), 5)
        for week in range(168)
    ]
    predicted = collect_sorted(
        forecast.forecast_with_actuals(create_df(spark, tuesday_noons, ROLLUP), START),
        "predicted",
    )
    assert predicted == [(5.0,)] * 168
    assert forecast.forecast_with_actuals(
        create_df(spark, tuesday_noons[1:], ROLLUP), START
    ).isEmpty()


FAULT_INJECTORS = {
    "level": lambda readings, rng, scale: [value + 100 * scale for value in readings],
    "spike": lambda readings, rng, scale: [
        *readings[:30],
        readings[30] + 30 * scale,
        *readings[31:],
    ],
    "noise": lambda readings, rng, scale: [
        value + (-1) ** n * 3 * scale for n, value in enumerate(readings)
    ],
    "frozen": lambda readings, rng, scale: readings[:15] + [readings[15]] * 45,
    "dropout": lambda readings, rng, scale: readings[: rng.randrange(30)],
    None: lambda readings, rng, scale: readings,
}


def test_faults_in_held_out_messages_are_detected_and_classified(spark):
    # Synthetic sensors with very different scales, with a fault injected into about 10% of messages.
    rng = random.Random(3)
    rows = []
    injected_kinds = []
    for sensor_id, (level, scale) in enumerate([(0, 0.01), (5000, 20), (-40, 0.5)]):
        for minute in range(600):
            drifting_mean = level + 3 * scale * math.sin(minute / 50)
            kind = rng.choice(list(FAULT_INJECTORS)) if rng.random() < 0.12 else None
            readings = FAULT_INJECTORS[kind](
                [rng.gauss(drifting_mean, scale) for _ in range(60)], rng, scale
            )
            time = START + timedelta(minutes=minute)
            rows.append(
                make_message(
                    time,
                    [round(value, 4) for value in readings],
                    sensor=(sensor_id, "TP"),
                )
            )
            injected_kinds.append(kind)
    train_features, test_features = (
        faults.message_features(create_df(spark, rows[offset::2], RAW))
        for offset in (0, 1)
    )
    scored = collect_sorted(
        faults.score_messages(
            test_features, faults.fit_feature_baselines(train_features)
        ),
        *MESSAGE_KEY,
        "fault_kind",
    )
    outcomes = [
        (kind, row[-1]) for kind, row in zip(injected_kinds[1::2], scored, strict=True)
    ]
    assert (
        statistics.mean(predicted == kind for kind, predicted in outcomes if kind)
        > 0.95
    )
    assert (
        statistics.mean(predicted is None for kind, predicted in outcomes if not kind)
        > 0.995
    )


def test_outage_is_flagged_even_when_it_dominates_history(spark):
    rows = [
        make_message(START + timedelta(minutes=n), range(60) if n < 1 else [])
        for n in range(10)
    ]
    scored = collect_sorted(
        faults.fit_and_score_messages(create_df(spark, rows, RAW)),
        "sensed_time",
        "fault_kind",
    )
    assert [kind for _, kind in scored] == [None] + ["dropout"] * 9


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_every_message_gets_a_finite_score(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    scores = to_arrow(models.fault_scores(spark, data_dir))["fault_score"].to_pylist()
    assert len(scores) == read_table(spark, data_dir, "sensors").count()
    assert all(0 <= score < math.inf for score in scores)


@pytest.mark.parametrize(
    "query", [models.cluster_day_shapes, models.forecast_hourly, storage.shard_balance]
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()


def test_shard_balance_distributes_ids_evenly_and_reports_hot_key(spark):
    messages = generate_messages(
        generate_sensor_master(spark, 2000), START, START + timedelta(minutes=1)
    )
    report = collect_sorted(
        traffic.compute_shard_balance(
            messages.union(create_df(spark, [make_message(START)] * 999, RAW))
        )
    )
    shards = defaultdict(list)
    for _, sensor_rows, share, shard, shard_rows, load in report:
        assert (share, load) == pytest.approx(
            (sensor_rows / 2999, shard_rows * 64 / 2999)
        )
        shards[shard, shard_rows].append(sensor_rows)
    assert sorted(shard for shard, _ in shards) == list(range(64))
    assert all(
        sum(counts) == shard_rows and len(counts) < 2 * 2000 / 64
        for (_, shard_rows), counts in shards.items()
    )
    assert report[6][:2] == (7, 1000)


def test_preview_returns_ten_existing_rows_per_table(spark, awkward_dir):
    preview = collect_sorted(dashboards.preview_tables(spark, awkward_dir))
    for name in ("sensors", "minute_history", "hour_history", "day_history"):
        rows = [row[1:] for row in preview if row[0] == name]
        assert len(rows) == 10 and set(rows) <= set(
            collect_sorted(read_table(spark, awkward_dir, name), *MESSAGE_KEY)
        )
