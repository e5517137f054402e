"""Tests that incremental jobs count each message exactly once despite reruns, failures and late data."""

from datetime import date, timedelta

import pytest

from gaugefold.functions.times import (
    DAY,
    HOUR,
    MICROSECOND,
    MINUTE,
    ROLLUP_GRAINS,
    WEEK,
    between,
    utc,
)
from gaugefold.operators.downsample import compute_hourly_chart_points
from gaugefold.operators.rollup import (
    roll_up_to_grain,
    hour_rollup,
    hour_totals,
    minute_rollup,
    require_aligned,
)
from gaugefold.operators.rules import LegacyRules, StandardRules
from gaugefold.operators.schedule import (
    RUN_DELAYS,
    simulate_legacy_runs,
    compute_schedule_coverage,
    simulate_scheduled_hours,
)
from gaugefold.plans.backfill import backfill
from gaugefold.plans.charts import downsample_closed_hours
from gaugefold.plans.ingest import load_messages
from gaugefold.plans.rollups import (
    RollupJob,
    RunBeforeWatermarkError,
    build_cascade_jobs,
    merge_hour_totals,
    run_cascade,
)
from gaugefold.plans.upkeep import drop_expired
from gaugefold.plans.warehouse import Warehouse
from gaugefold.schemas import MASTER, RAW, ROLLUP
from gaugefold.sources.partitioned import ConcurrentModificationError
from gaugefold.sources.synthetic import generate_messages
from tests.failures import Crash, crash_on_commit
from tests.rows import (
    get_parquet_mtimes,
    create_df,
    make_message,
    make_rollup_row,
    collect_sorted,
)

MESSAGES = [
    make_message("2025-01-03 10:00", [1, 2, None, 6]),
    make_message("2025-01-03 10:01", [10]),
    make_message("2025-01-03 11:00", []),
    make_message("2025-01-04 23:59", [-1]),
    make_message("2025-01-05 00:00", [4]),
]
MONDAY = utc("2025-01-06 02:00")


@pytest.fixture
def messages(spark):
    return create_df(spark, MESSAGES, RAW)


@pytest.fixture
def minute_job(warehouse, messages):
    return build_cascade_jobs(warehouse, messages)[0]


def collect_rollups(warehouse):
    return [collect_sorted(warehouse.rollups[grain].read()) for grain in ROLLUP_GRAINS]


def test_cascade_computes_average_of_averages_and_skips_open_buckets(
    warehouse, messages
):
    run_cascade(warehouse, MONDAY, messages)
    _, hours, days, weeks = collect_rollups(warehouse)
    assert hours[:2] == [
        make_rollup_row("2025-01-03 10:00", 6.5, 1, 10),
        make_rollup_row("2025-01-03 11:00", None),
    ]
    assert days[-1] == make_rollup_row("2025-01-05", 4, 4, 4)
    assert weeks == [make_rollup_row("2024-12-29", 2.75, -1, 10)]
    assert [job.mark() for job in build_cascade_jobs(warehouse)] == [
        MONDAY,
        MONDAY,
        utc("2025-01-06"),
        utc("2025-01-05"),
    ]


@pytest.mark.parametrize("rules", [StandardRules, LegacyRules])
def test_rerun_in_same_bucket_writes_nothing(warehouse, messages, rules):
    run_cascade(warehouse, MONDAY, messages, rules)
    mtimes_before = get_parquet_mtimes(warehouse.root)
    run_cascade(warehouse, MONDAY + timedelta(seconds=59), messages, rules)
    assert get_parquet_mtimes(warehouse.root) == mtimes_before


def test_cascade_resumes_from_failed_grain(warehouse, messages):
    with crash_on_commit("day"), pytest.raises(Crash):
        run_cascade(warehouse, MONDAY, messages)
    assert [len(rows) for rows in collect_rollups(warehouse)] == [5, 4, 0, 0]
    mtimes_before = [
        get_parquet_mtimes(warehouse.rollups[grain].path) for grain in (MINUTE, HOUR)
    ]
    run_cascade(warehouse, MONDAY, messages)
    assert [len(rows) for rows in collect_rollups(warehouse)] == [5, 4, 3, 1]
    assert [
        get_parquet_mtimes(warehouse.rollups[grain].path) for grain in (MINUTE, HOUR)
    ] == mtimes_before


@pytest.mark.parametrize("after_commit", [False, True])
def test_rows_and_watermark_commit_atomically(minute_job, messages, after_commit):
    minute_job.run(utc("2025-01-03 10:02"))
    with crash_on_commit("minute", after_commit), pytest.raises(Crash):
        minute_job.run(utc("2025-01-04"))
    expected = (utc("2025-01-04"), 3) if after_commit else (utc("2025-01-03 10:02"), 1)
    assert (minute_job.mark(), minute_job.target.read().count()) == expected
    minute_job.run(MONDAY)
    assert collect_sorted(minute_job.target.read()) == collect_sorted(
        minute_rollup(messages)
    )


def test_only_one_concurrent_run_commits(minute_job):
    pending_write = minute_job.write(MONDAY)
    minute_job.run(MONDAY)
    with pytest.raises(ConcurrentModificationError):
        pending_write.commit()
    assert minute_job.target.read().count() == len(MESSAGES)


def test_run_before_watermark_is_rejected(minute_job):
    minute_job.set_up(MONDAY)
    with pytest.raises(RunBeforeWatermarkError):
        minute_job.run(MONDAY - timedelta(seconds=1))
    assert minute_job.mark() == MONDAY


def test_initial_run_rejects_non_empty_target(minute_job, messages):
    minute_job.target.append(minute_rollup(messages))
    with pytest.raises(ValueError, match="already holds rows"):
        minute_job.run(MONDAY)


def test_unaligned_timestamp_fails_write(spark, warehouse):
    unaligned_df = create_df(spark, [make_rollup_row("2025-01-03 10:30", 1)], ROLLUP)
    with pytest.raises(Exception, match="not the start of"):
        warehouse.rollups[HOUR].append(require_aligned(unaligned_df, HOUR))
    assert warehouse.rollups[HOUR].read().isEmpty()


def test_scheduled_runs_match_simulated_hourly_rollup(spark, warehouse):
    arrivals = {"10:59:10": [1], "10:59:50": [2, 3], "11:00:59": [9], "11:01:00": [100]}
    messages = create_df(
        spark,
        [
            make_message("2025-01-03 10:58", r, f"2025-01-03 {t}")
            for t, r in arrivals.items()
        ],
        RAW,
    )
    for time in ("11:00", "11:01", "11:02"):
        run_cascade(warehouse, utc(f"2025-01-03 {time}"), messages, waits=RUN_DELAYS)
    expected = [make_rollup_row("2025-01-03 10:00", 5.5, 1, 9)]
    assert (
        collect_sorted(warehouse.rollups[HOUR].read())
        == collect_sorted(simulate_scheduled_hours(messages), *ROLLUP.names)
        == expected
    )


def test_backfill_rebuilds_all_grains_only_for_days_with_late_data(
    spark, warehouse, messages
):
    load_messages(warehouse, messages, {"load": 1})
    run_cascade(warehouse, MONDAY)
    late_rows = [
        make_message("2025-01-03 10:00", [50], "2025-01-06 03:00"),
        make_message("2025-01-06 03:58", [7]),
    ]
    load_messages(warehouse, create_df(spark, late_rows, RAW), {"load": 2})
    run_cascade(warehouse, utc("2025-01-06 03:30"))
    unaffected_files = warehouse.rollups[HOUR].read([date(2025, 1, 4)]).inputFiles()

    assert backfill(warehouse, MONDAY) == [date(2025, 1, 3), date(2025, 1, 6)]
    assert (
        warehouse.rollups[HOUR].read([date(2025, 1, 4)]).inputFiles()
        == unaffected_files
    )
    backfilled_rollups = collect_rollups(warehouse)
    backfill(warehouse, MONDAY)
    assert collect_rollups(warehouse) == backfilled_rollups

    run_cascade(warehouse, utc("2025-02-01"))
    all_messages_df = create_df(spark, MESSAGES + late_rows, RAW)
    daily_df = roll_up_to_grain(hour_rollup(all_messages_df), DAY)
    expected_dfs = (
        minute_rollup(all_messages_df),
        hour_rollup(all_messages_df),
        daily_df,
        roll_up_to_grain(daily_df, WEEK),
    )
    assert collect_rollups(warehouse) == [collect_sorted(df) for df in expected_dfs]


def test_backfill_preserves_rollups_for_expired_raw_partitions(
    spark, warehouse, messages
):
    load_messages(warehouse, messages, {"load": 1})
    run_cascade(warehouse, MONDAY)
    drop_expired(warehouse.raw, MONDAY, timedelta(days=2))
    rollups_before = collect_rollups(warehouse)
    load_messages(
        warehouse,
        create_df(
            spark, [make_message("2025-01-03 10:00", [50], "2025-01-06 01:00")], RAW
        ),
        {"load": 2},
    )
    assert backfill(warehouse, utc("2025-01-06")) == []
    assert collect_rollups(warehouse) == rollups_before


def test_backfill_before_first_run_writes_nothing(warehouse, messages):
    load_messages(warehouse, messages, {"load": 1})
    backfill(warehouse, utc("2025-01-01"))
    assert collect_rollups(warehouse) == [[]] * 4


def test_merge_hour_totals_is_idempotent(spark, warehouse, messages):
    late_df = create_df(spark, [make_message("2025-01-03 10:30", [2, 2, 2])], RAW)
    for batch_id, batch_df in (
        (0, messages),
        (1, late_df),
        (1, late_df),
        (0, messages),
    ):
        merge_hour_totals(warehouse, batch_df, batch_id)
    merged_df = warehouse.hour_totals.read()
    assert collect_sorted(merged_df.drop("batches")) == collect_sorted(
        hour_totals(messages.union(late_df)).drop("batches")
    )
    assert collect_sorted(merged_df, "batches") == [(1,), (1,), (1,), (2,)]


@pytest.mark.parametrize(
    ("rules", "counts"),
    [(StandardRules, [10_080, 168, 7, 2]), (LegacyRules, [10_080, 10_080, 168, 7])],
)
def test_row_counts_per_grain_for_one_sensor_over_one_week(
    spark, warehouse, rules, counts
):
    week_df = generate_messages(
        create_df(spark, [(1, "SA-1")], MASTER), utc("2024-06-01"), utc("2024-06-08")
    )
    run_cascade(warehouse, utc("2024-06-10 02:00"), week_df, rules)
    assert [table.read().count() for table in warehouse.rollups.values()] == counts


def test_legacy_weekly_rows_are_dated_backwards_from_run_date(spark, warehouse):
    daily_df = create_df(
        spark,
        [make_rollup_row(f"2024-06-{day:02d}", day) for day in range(2, 10)],
        ROLLUP,
    )
    job = RollupJob(LegacyRules(WEEK), daily_df, warehouse.rollups[WEEK])
    job.set_up(utc("2024-06-02"))
    job.run(utc("2024-06-10 02:00"))
    labels = {
        int(day): label.day
        for day, label in collect_sorted(job.target.read(), "avg_value", "sensed_time")
    }
    assert labels == {3: 9, 4: 8, 5: 7, 6: 6, 7: 5, 8: 4, 9: 10}
    with pytest.raises(ValueError, match="cannot be rebuilt"):
        job.rebuild([date(2024, 6, 3)])


def test_each_closed_hour_is_downsampled_once(warehouse, messages):
    load_messages(warehouse, messages, {"load": 1})
    counts = []
    for as_of in (
        "2025-01-03 10:59",
        "2025-01-03 11:00",
        "2025-01-03 11:30",
        "2025-01-06",
    ):
        downsample_closed_hours(warehouse, utc(as_of), threshold=3)
        counts.append(warehouse.chart_points.read().count())
    assert counts == [0, 3, 3, 5]


def test_default_backfill_counts_messages_loaded_behind_watermark_once(
    spark, tmp_path, messages
):
    def open_warehouse_at(time):
        return Warehouse(spark, str(tmp_path), clock=lambda: time)

    def run_pipeline(warehouse, df, load_id):
        load_messages(warehouse, df, {"load": load_id})
        run_cascade(warehouse, warehouse.clock() + MINUTE.length)
        downsample_closed_hours(warehouse, warehouse.clock())
        return backfill(warehouse)

    run_pipeline(open_warehouse_at(MONDAY), messages, 1)
    warehouse = open_warehouse_at(MONDAY + HOUR.length)
    unaffected_dfs = [
        table.read([date(2025, 1, 4)])
        for table in (warehouse.rollups[HOUR], warehouse.chart_points)
    ]
    late_df = create_df(
        spark,
        [
            make_message("2025-01-03 10:05", [50]),
            make_message("2025-01-03 10:06", [7], "2031-01-01"),
        ],
        RAW,
    )
    assert run_pipeline(warehouse, late_df, 2) == [date(2025, 1, 3)]
    run_cascade(warehouse, utc("2032-01-01"))
    assert backfill(warehouse) == []

    all_messages_df = messages.union(late_df)
    daily_df = roll_up_to_grain(hour_rollup(all_messages_df), DAY)
    expected_dfs = (
        minute_rollup(all_messages_df),
        hour_rollup(all_messages_df),
        daily_df,
        roll_up_to_grain(daily_df, WEEK),
    )
    assert collect_rollups(warehouse) == [collect_sorted(df) for df in expected_dfs]
    assert collect_sorted(warehouse.chart_points.read()) == collect_sorted(
        compute_hourly_chart_points(all_messages_df)
    )
    for table, before_df in zip(
        (warehouse.rollups[HOUR], warehouse.chart_points), unaffected_dfs
    ):
        assert table.read([date(2025, 1, 4)]).inputFiles() == before_df.inputFiles()


@pytest.mark.parametrize(
    "rule_sets", [(LegacyRules, StandardRules), (StandardRules, LegacyRules)]
)
def test_switching_rules_does_not_duplicate_or_skip_messages(
    spark, warehouse, rule_sets
):
    messages = create_df(
        spark, [make_message("2025-01-03 10:00", [1], "2025-01-03 10:01:05")], RAW
    )
    for rules, as_of in zip(rule_sets, ("2025-01-03 10:01:30", "2025-02-01")):
        run_cascade(warehouse, utc(as_of), messages, rules)
    assert [len(rows) for rows in collect_rollups(warehouse)] == [1, 1, 1, 1]


def test_legacy_schedule_simulation_matches_sequential_runs(spark, warehouse):
    start = utc("2025-01-05 23:59")
    arrivals = [
        ("2025-01-04 10:00", "2025-01-04 10:01:05"),
        ("2025-01-05 23:58", "2025-01-05 23:59:05"),
        ("2025-01-06 00:00:30", "2025-01-06 00:01"),
        ("2025-01-06 00:01", "2025-01-06 00:02"),
        ("2025-01-06 01:00", "2025-01-06 01:01"),
    ]
    messages = create_df(
        spark,
        [
            make_message(sensed, [n], ingested)
            for n, (sensed, ingested) in enumerate(arrivals)
        ],
        RAW,
    )
    # Include only the runs that pick up a row, plus the run before each, which sets its lower bound.
    runs = [
        ("00:00", MINUTE),
        ("00:01", MINUTE),
        ("00:01", HOUR),
        ("00:02", MINUTE),
        ("00:10", DAY),
    ]
    runs += [("01:00", MINUTE), ("01:01", MINUTE), ("01:01", HOUR), ("02:00", WEEK)]
    for time, grain in [
        (start, MINUTE),
        *((utc(f"2025-01-06 {time}"), grain) for time, grain in runs),
    ]:
        ingested_df = messages.filter(between("ingest_time", None, time + MICROSECOND))
        build_cascade_jobs(warehouse, ingested_df, LegacyRules)[
            ROLLUP_GRAINS.index(grain)
        ].run(time)

    simulated_df = messages
    for grain, stored_rows in zip(ROLLUP_GRAINS, rollups := collect_rollups(warehouse)):
        simulated_df = simulate_legacy_runs(simulated_df, grain, start)
        assert collect_sorted(simulated_df, *ROLLUP.names) == stored_rows
    coverage_df = (
        compute_schedule_coverage(messages, start)
        .groupBy()
        .sum(*(f"in_legacy_{grain.name}" for grain in ROLLUP_GRAINS))
    )
    assert (
        list(coverage_df.first())
        == [len(stored_rows) for stored_rows in rollups]
        == [4, 3, 2, 2]
    )
