"""Tests for the physical plan properties that the jobs depend on at scale."""

import re
from datetime import timedelta
from functools import partial
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from gaugefold.functions.times import DAY, utc
from gaugefold.operators import dashboard
from gaugefold.operators.combine import join_lookup
from gaugefold.operators.dashboard import grain_series, range_summaries, thinned_charts
from gaugefold.operators.downsample import overview_chart_points
from gaugefold.operators.master import get_master_names
from gaugefold.operators.rollup import minute_rollup
from gaugefold.operators.trends import daily_percentiles
from gaugefold.plans.backfill import rebuild_hours
from gaugefold.plans.ingest import load_messages
from gaugefold.plans.views import create_views
from gaugefold.queries import charts, dashboards, models, quality, rollups
from gaugefold.schemas import DASHBOARD_REQUESTS, RAW, ROLLUP
from gaugefold.session import holding
from gaugefold.sources.partitioned import PartitionedTable, filter_time_range
from gaugefold.sources.sharded import SHARD_KEY, ShardedTable
from gaugefold.sources.synthetic import generate_sensor_master, generate_messages
from gaugefold.sources.tables import read_table
from tests.rows import (
    get_parquet_mtimes,
    create_df,
    make_message,
    make_rollup_row,
    collect_sorted,
)

START = utc("2025-01-01")
JIT_HUGE_METHOD_LIMIT = 8000

REPORTS = [
    charts.lttb_dashboard_charts,
    charts.lttb_full_history,
    dashboards.dashboard_grain_series,
    dashboards.dashboard_range_summary,
    dashboards.latest_reading,
    models.forecast_hourly,
    quality.approx_heavy_senders,
    quality.frozen_readings,
    quality.hourly_coverage,
    quality.ingest_load_and_delay,
    quality.master_key_conflicts,
    quality.master_reconcile,
    quality.raw_quality_report,
    rollups.rollup_average_drift,
    rollups.rollup_family_day,
    rollups.rollup_hour_scheduled,
]


@pytest.fixture
def plan(capsys):
    def get_plan(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return get_plan


@pytest.mark.parametrize("query", REPORTS, ids=lambda query: query.__name__)
def test_reports_avoid_unscalable_operators_and_stay_under_jit_limit(
    spark, plant_dir, plan, query
):
    with holding(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        df = query(spark, plant_dir)
        assert not re.search(
            "Broadcast|Cartesian|SinglePartition|BatchEvalPython", plan(df)
        )
        method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", plan(df, "codegen"))
    assert max(map(int, method_sizes)) < JIT_HUGE_METHOD_LIMIT


def test_minute_rollup_pushes_down_filters_and_aggregates_before_shuffle(
    spark, plant_dir, plan
):
    batch_df = filter_time_range(
        read_table(spark, plant_dir, "sensors"),
        "ingest_time",
        START,
        START + timedelta(minutes=1),
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(ingest_time.*LessThan\(ingest_time",
        plan(batch_df, "formatted"),
    )
    operators = re.findall(
        r"HashAggregate|SortAggregate|Exchange|Generate", plan(minute_rollup(batch_df))
    )
    assert operators == ["HashAggregate", "Exchange", "HashAggregate"]


@pytest.mark.parametrize(
    "query",
    [quality.reporting_gaps, quality.ingest_load_and_delay, rollups.late_rows_report],
)
def test_timing_reports_prune_reading_columns(spark, plant_dir, plan, query):
    assert "sec_00" not in plan(query(spark, plant_dir), "formatted")


@pytest.mark.parametrize(
    "job", [partial(overview_chart_points, task_minutes=0), daily_percentiles]
)
def test_jobs_with_reused_subplan_scan_messages_once(spark, awkward_dir, plan, job):
    df = job(read_table(spark, awkward_dir, "sensors"))
    df.toArrow()
    final_plan, _, _ = plan(df).partition("== Initial Plan ==")
    assert final_plan.count("FileScan") == 1


def test_top_n_limit_is_applied_before_shuffle(spark, plant_dir, plan):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        plan(dashboards.top_daily_swings(spark, plant_dir)),
    )


SMALL_TASK_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
}


def test_skew_join_is_used_when_lookup_is_too_large_to_broadcast(spark, plan):
    sensor_id = F.when(F.col("id") % 3 > 0, 1).otherwise(F.col("id") % 1000)
    facts_df = spark.range(300_000, numPartitions=8).select(
        sensor_id.alias("sensor_id"), F.xxhash64("id")
    )
    with holding(spark, SMALL_TASK_SETTINGS):
        joined_df = join_lookup(
            facts_df,
            get_master_names(generate_sensor_master(spark, 1000).repartition(2)),
            ["sensor_id"],
            "left",
        )
        assert joined_df.toArrow().num_rows == 300_000
        assert "skew=true" in plan(joined_df)


@pytest.fixture(scope="module")
def two_hours(spark):
    return generate_messages(
        generate_sensor_master(spark, 50), START, START + timedelta(hours=2)
    )


def test_large_date_partition_is_written_by_multiple_tasks(spark, two_hours, tmp_path):
    with holding(spark, SMALL_TASK_SETTINGS):
        PartitionedTable(spark, str(tmp_path), RAW).append(two_hours.repartition(8))
    assert len(get_parquet_mtimes(str(tmp_path))) >= 4


def test_reopened_sharded_tables_keep_all_rows_avoid_shuffle_and_split_hot_key(
    spark, two_hours, tmp_path, plan
):
    skewed_df = two_hours.withColumn("sensor_id", F.greatest("sensor_id", F.lit(25)))
    for name in ("left", "right"):
        ShardedTable(spark, str(tmp_path / name), RAW).write(skewed_df, shards=8)
    left_df, right_df = (
        ShardedTable(spark, str(tmp_path / name), RAW).read()
        for name in ("left", "right")
    )
    joined_df = (
        left_df.groupBy(*SHARD_KEY)
        .count()
        .join(right_df.hint("merge"), list(SHARD_KEY))
    )
    assert "Exchange" not in plan(joined_df)
    shard_counts_df = joined_df.groupBy(F.spark_partition_id()).count()
    assert (
        sum(count for _, count in collect_sorted(shard_counts_df)) == 6000
        and max(count for _, count in collect_sorted(shard_counts_df)) < 1500
    )
    assert [
        table for table in spark.catalog.listTables() if not table.isTemporary
    ] == []


@pytest.mark.parametrize(
    ("answer", "table"),
    [
        (range_summaries, "sensors"),
        (grain_series, "minute_history"),
        (thinned_charts, "minute_history"),
    ],
)
def test_dashboard_pushes_name_and_time_filters_to_every_scan(
    spark, plant_dir, plan, answer, table
):
    requests_df = create_df(
        spark,
        [(1, "TP-0", START, START + timedelta(hours=1), "[)", 10)],
        DASHBOARD_REQUESTS,
    )
    filters = re.findall(
        "PushedFilters: .*",
        plan(answer(requests_df, read_table(spark, plant_dir, table)), "formatted"),
    )
    expected = (
        "EqualTo(sensor_name,TP-0)",
        "GreaterThanOrEqual(sensed_time",
        "LessThanOrEqual(sensed_time",
    )
    assert filters and all(
        predicate in pushed for pushed in filters for predicate in expected
    )


def test_outlier_timestamp_adds_one_page_to_unbounded_request(spark):
    rollup_df = create_df(
        spark,
        [
            make_rollup_row(time, 1)
            for time in ("1970-01-01", "2025-01-01", "2025-01-02")
        ],
        ROLLUP,
    )
    spans_df = dashboard._get_request_spans(
        create_df(spark, [(1, "TP-7", None, None, "[)", 10)], DASHBOARD_REQUESTS),
        rollup_df,
    )
    assert spans_df.select(F.size(dashboard._pages(DAY.micros))).first()[0] == 3


def test_hourly_backfill_scans_only_requested_days(spark, plant_dir, warehouse, plan):
    with patch.object(
        PartitionedTable, "stage", autospec=True, side_effect=PartitionedTable.stage
    ) as stage_spy:
        rebuild_hours(
            warehouse, read_table(spark, plant_dir, "sensors"), [START.date()]
        )
    write_plan = plan(stage_spy.call_args.args[1], "formatted")
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(sensed_time.*LessThanOrEqual\(sensed_time",
        write_plan,
    )


def test_date_filter_on_view_prunes_partitions(spark, warehouse, plan):
    for load_id, day in enumerate(("2025-01-01", "2025-01-02")):
        load_messages(
            warehouse, create_df(spark, [make_message(day)], RAW), {"load": load_id}
        )
    create_views(warehouse)
    day_df = spark.sql("SELECT * FROM sensors WHERE sensed_date = '2025-01-02'")
    assert day_df.count() == 1
    assert re.search(
        r"PartitionFilters: .*sensed_date.* = 2025-01-02", plan(day_df, "formatted")
    )
