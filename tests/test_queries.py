"""Compare each deterministic query with its DuckDB reference SQL on realistic, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from gaugefold.queries import (
    charts,
    charts_sql,
    dashboards,
    dashboards_sql,
    ingest,
    ingest_sql,
    models,
    models_sql,
    quality,
    quality_sql,
    rollups,
    rollups_sql,
    storage,
    storage_sql,
    streams,
    streams_sql,
)
from tests.comparing import assert_matches_sql

REFERENCE_SQL = {
    rollups.rollup_minute: rollups_sql.NEW_MINUTES,
    rollups.rollup_hour: rollups_sql.NEW_HOURS,
    rollups.rollup_day: rollups_sql.NEW_DAYS,
    rollups.rollup_week: rollups_sql.NEW_WEEKS,
    rollups.rollup_cascade: rollups_sql.CASCADE,
    rollups.rollup_minute_literal: rollups_sql.LEGACY_MINUTES,
    rollups.rollup_hour_literal: rollups_sql.LEGACY_HOURS,
    rollups.rollup_day_literal: rollups_sql.LEGACY_DAYS,
    rollups.rollup_week_literal: rollups_sql.LEGACY_WEEKS,
    rollups.rollup_cascade_literal: rollups_sql.LEGACY_CASCADE,
    rollups.rollup_minute_restart: rollups_sql.MINUTES_AFTER_RESTART,
    rollups.rollup_backlog: rollups_sql.BACKLOG,
    rollups.rollup_hour_scheduled: rollups_sql.SCHEDULED_HOURS,
    rollups.late_rows_report: rollups_sql.LATE_MESSAGES,
    rollups.legacy_schedule_loss: rollups_sql.SCHEDULE_COVERAGE,
    rollups.rollup_backfill: rollups_sql.BACKFILLED_HOURS,
    rollups.legacy_timetable_tables: rollups_sql.LEGACY_SCHEDULED_ROLLUPS,
    rollups.rollup_as_files_land: rollups_sql.MINUTES_BY_DELIVERY,
    rollups.rollup_backfill_cascade: rollups_sql.REPAIRED_CASCADE,
    rollups.rollup_hour_upsert: rollups_sql.WEIGHTED_HOURS,
    rollups.rollup_minute_arrays: rollups_sql.ARRAY_MINUTES,
    rollups.rollup_average_drift: rollups_sql.AVERAGE_DRIFT,
    rollups.rollup_local_day: rollups_sql.LOCAL_DAYS,
    rollups.rollup_family_day: rollups_sql.FAMILY_DAYS,
    rollups.rebuild_weeks_from_all_grains: rollups_sql.WEEKS_FROM_ALL_GRAINS,
    ingest.ingest_csv_files: ingest_sql.LOADED_LINES,
    ingest.ingest_csv_quarantine: ingest_sql.QUARANTINED_LINES,
    ingest.ingest_change_feed_merge: ingest_sql.MERGED_MESSAGES,
    ingest.change_feed_to_rollups: ingest_sql.HOURS_AFTER_CHANGES,
    ingest.load_raw_partitioned: ingest_sql.DAILY_CONTROL_TOTALS,
    ingest.export_csv: ingest_sql.EXPORTED_LINES,
    ingest.files_to_hour_rollup: ingest_sql.HOURS_FROM_FILES,
    ingest.master_upsert: ingest_sql.MASTER_CHANGES,
    ingest.wide_to_array: ingest_sql.MESSAGES_AS_ARRAYS,
    ingest.array_to_wide: ingest_sql.ARRAYS_AS_MESSAGES,
    ingest.unpivot_seconds: ingest_sql.SECONDS_AS_ROWS,
    ingest.dedupe_messages: ingest_sql.LATEST_VERSIONS,
    charts.lttb_series: charts_sql.DOWNSAMPLED_SERIES,
    charts.lttb_series_literal: charts_sql.LEGACY_DOWNSAMPLED_SERIES,
    charts.lttb_invalid_series: charts_sql.REJECTED_SERIES,
    charts.lttb_bucket_means: charts_sql.BUCKET_BANDS,
    charts.lttb_shape_error: charts_sql.DOWNSAMPLING_ERRORS,
    charts.lttb_fit_threshold: charts_sql.FITTED_THRESHOLDS,
    charts.lttb_hourly: charts_sql.HOURLY_POINTS,
    charts.lttb_backfill: charts_sql.RECOMPUTED_POINTS,
    charts.lttb_full_history: charts_sql.OVERVIEW_POINTS,
    charts.lttb_dashboard_charts: charts_sql.REQUESTED_CHARTS,
    storage.partition_calendar: storage_sql.DAY_CALENDAR,
    storage.compress_old_partitions: storage_sql.COMPRESSED_CONTENTS,
    storage.maintain_week_partitions: storage_sql.WEEK_CALENDAR,
    storage.retention_drop: storage_sql.RETAINED_DAYS,
    storage.sizing_report: storage_sql.SIZING_CONTENTS,
    storage.layout_size_compare: storage_sql.LAYOUT_CONTENTS,
    storage.warehouse_scale_out: storage_sql.SCALED_OUT_CONTENTS,
    storage.warehouse_reclaim_space: storage_sql.RECLAIMED_CONTENTS,
    storage.colocated_sensor_inventory: storage_sql.SENSOR_INVENTORY,
    quality.raw_quality_report: quality_sql.RAW_QUALITY,
    quality.rollup_constraint_check: quality_sql.ROLLUP_VIOLATIONS,
    quality.master_key_conflicts: quality_sql.KEY_CONFLICTS,
    quality.master_reconcile: quality_sql.RECONCILED_SENSORS,
    quality.reporting_gaps: quality_sql.REPORTING_GAPS,
    quality.hourly_coverage: quality_sql.HOURLY_COVERAGE,
    quality.frozen_readings: quality_sql.FLATLINES,
    quality.ingest_load_and_delay: quality_sql.INGEST_METRICS,
    quality.approx_heavy_senders: quality_sql.HEAVY_HITTERS,
    dashboards.lookup_by_name: dashboards_sql.RESOLVED_NAMES,
    dashboards.dashboard_range_summary: dashboards_sql.RANGE_SUMMARIES,
    dashboards.dashboard_grain_series: dashboards_sql.GRAIN_SERIES,
    dashboards.latest_reading: dashboards_sql.LATEST_READINGS,
    dashboards.top_daily_swings: dashboards_sql.TOP_DAILY_RANGES,
    dashboards.minute_moving_window: dashboards_sql.TRAILING_WINDOWS,
    dashboards.hour_gap_fill: dashboards_sql.INTERPOLATED_HOURS,
    dashboards.weekday_hour_profile: dashboards_sql.WEEKLY_PROFILES,
    dashboards.hourly_outliers: dashboards_sql.OUTLIER_HOURS,
    dashboards.approx_daily_percentiles: dashboards_sql.DAILY_PERCENTILES,
    streams.ingest_files_stream: streams_sql.FILE_LOADS,
    streams.ingest_change_feed_stream: ingest_sql.LATEST_CHANGES,
    streams.stream_drop_resends: streams_sql.DEDUPLICATED_MESSAGES,
    streams.stream_family_load: streams_sql.FAMILY_LOAD,
    streams.stream_rollup_minute: streams_sql.CLOSED_MINUTES,
    streams.stream_rollup_chain: streams_sql.CLOSED_BUCKETS,
    streams.stream_lttb_hourly: streams_sql.CLOSED_HOURLY_POINTS,
    streams.stream_backfill: streams_sql.REPAIRED_STREAMS,
    streams.stream_silence_alerts: streams_sql.SILENCES,
    streams.stream_out_of_range_alerts: streams_sql.RANGE_ALERTS,
    models.baseline_sigma_clipped: models_sql.CLIPPED_BASELINES,
    models.sensor_drift_trend: models_sql.LINEAR_TRENDS,
}
STORAGE_DEPENDENT_COLUMNS = (
    "stored_bytes",
    "size_text",
    "shard",
    "files_before",
    "files_after",
    "bytes_before",
    "bytes_after",
)


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since a single query on small tables uses few cores."""

    def compare(query, data_dir):
        assert_matches_sql(
            query(spark, data_dir).drop(*STORAGE_DEPENDENT_COLUMNS),
            REFERENCE_SQL[query],
            data_dir,
        )

    pool, futures = ThreadPoolExecutor(4), {}
    for item in request.session.items:
        if "comparisons" in item.fixturenames:
            params = item.callspec.params
            futures[item] = pool.submit(
                compare, params["query"], request.getfixturevalue(params["tables"])
            )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["plant_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(request, comparisons, query, tables):
    comparisons[request.node].result()
