"""Tests that streaming results are independent of micro-batch boundaries, failures and restarts."""

import threading
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta
from functools import partial
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import TimestampType

from gaugefold.functions.times import DAY, EPOCH, MINUTE, WEEK, utc
from gaugefold.plans.backfill import backfill_streamed
from gaugefold.plans.ingest import load_messages
from gaugefold.plans.upkeep import compress_old
from gaugefold.queries import ingest_sql, streams, streams_sql
from gaugefold.schemas import CHANGE_FEED, LANDED_LINES, MASTER, RAW, make_schema
from gaugefold.sources.synthetic import generate_messages
from gaugefold.streaming import alerts, ingest, windows
from gaugefold.streaming.sinks import await_queries
from tests.comparing import assert_matches_sql
from tests.failures import crashing_commits
from tests.rows import (
    create_arrow_table,
    get_parquet_mtimes,
    create_df,
    make_message,
    make_rollup_row,
    rows_read,
    collect_sorted,
)
from tests.wire_cases import make_json_body, make_csv_line

# Maps each streaming query to its reference SQL and the table whose commits get injected crashes.
STREAM_CASES = {
    streams.ingest_files_stream: (streams_sql.FILE_LOADS, "raw"),
    streams.ingest_change_feed_stream: (ingest_sql.LATEST_CHANGES, "newest_messages"),
    streams.stream_drop_resends: (streams_sql.DEDUPLICATED_MESSAGES, "raw"),
    streams.stream_family_load: (streams_sql.FAMILY_LOAD, "family_load"),
    streams.stream_rollup_minute: (streams_sql.CLOSED_MINUTES, "minute"),
    streams.stream_rollup_chain: (streams_sql.CLOSED_BUCKETS, "day"),
    streams.stream_lttb_hourly: (streams_sql.CLOSED_HOURLY_POINTS, "chart_points"),
    streams.stream_silence_alerts: (streams_sql.SILENCES, "silence_alerts"),
    streams.stream_out_of_range_alerts: (streams_sql.RANGE_ALERTS, "range_alerts"),
}


@pytest.fixture(scope="module")
def crashed_runs(spark, awkward_dir):
    """Run each stream in three batches, restarting after one crash just before a commit and one just after."""
    crashes_by_path = {}
    crash_target = threading.local()
    original_replay = streams.replay

    def run_with_restarts(start, stream_df):
        while True:
            try:
                await_queries(start(stream_df))
                return []
            except StreamingQueryException as exc:
                assert "Crash" in str(exc)

    def replay_with_crashes(spark, path, schema, arrival, start, batches):
        (warehouse,) = start.args
        pending_crashes = crashes_by_path[f"{warehouse.root}/{crash_target.table}"] = [
            False,
            True,
        ]
        original_replay(
            spark, path, schema, arrival, partial(run_with_restarts, start), batches
        )
        assert not pending_crashes

    def run_query(query):
        crash_target.table = STREAM_CASES[query][1]
        return query(spark, awkward_dir, batches=3)

    with (
        patch.object(streams, "replay", replay_with_crashes),
        crashing_commits(lambda table: crashes_by_path.get(table.path, [])),
        ThreadPoolExecutor(5) as pool,
    ):
        return {query: pool.submit(run_query, query) for query in STREAM_CASES}


@pytest.mark.parametrize("query", STREAM_CASES, ids=lambda query: query.__name__)
def test_results_are_unaffected_by_batching_and_commit_crashes(
    crashed_runs, awkward_dir, query
):
    assert_matches_sql(
        crashed_runs[query].result(), STREAM_CASES[query][0], awkward_dir
    )


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    """Return a function that writes rows to a new source file and runs a streaming job until it catches up."""
    source_dir = tmp_path / "inbox"
    source_dir.mkdir()

    def write_and_process(start, rows, schema=RAW):
        pq.write_table(
            create_arrow_table(rows, schema),
            source_dir / f"{len(list(source_dir.iterdir()))}.parquet",
        )
        await_queries(
            start(warehouse, spark.readStream.schema(schema).parquet(str(source_dir)))
        )

    return write_and_process


def test_minute_rollup_waits_for_watermark_and_quarantines_late_and_future_messages(
    warehouse, deliver
):
    late_row = make_message("2025-01-01 10:00", [99], "2025-01-01 10:10:01")
    quarantined_rows = [
        make_message("1969-12-31", [99], "2025-01-01"),
        late_row,
        make_message("2030-01-01", [99], "2025-01-01"),
    ]
    deliver(
        windows.start_minute_rollup,
        [
            make_message("2025-01-01 10:00", [1]),
            make_message("2025-01-01 10:10:59"),
            *quarantined_rows,
        ],
    )
    assert warehouse.rollups[MINUTE].read().isEmpty()
    boundary_row = make_message("2025-01-01 10:00:59", [3], "2025-01-01 10:10:59")
    deliver(
        windows.start_minute_rollup, [boundary_row, make_message("2025-01-01 10:11")]
    )
    assert collect_sorted(warehouse.rollups[MINUTE].read()) == [
        make_rollup_row("2025-01-01 10:00", 2, 1, 3)
    ]
    assert (
        collect_sorted(warehouse.set_aside(windows.MINUTE_ROLLUP).read())
        == quarantined_rows
    )


def test_small_batch_with_many_sensors_writes_one_file(warehouse, deliver):
    sensor_rows = [
        make_message("2025-01-01 10:00", sensor=(n, "TP")) for n in range(50)
    ]
    deliver(
        windows.start_minute_rollup, [*sensor_rows, make_message("2025-01-01 11:00")]
    )
    assert len(warehouse.rollups[MINUTE].read().inputFiles()) == 1


def test_day_and_week_windows_close_without_data_in_final_hour_and_can_be_backfilled(
    spark, warehouse, deliver
):
    late_rows = [
        make_message("2025-01-02 11:00", [3], "2025-01-03"),
        make_message("2025-01-05 00:00", [3], "2025-01-05 00:10:01"),
    ]
    first_batch = [
        make_message("2025-01-02 10:00", [1]),
        *late_rows,
        make_message("2025-01-05 00:09"),
    ]
    second_batch = [make_message("2025-01-05 00:10")]
    deliver(windows.start_rollup_chain, first_batch)
    assert collect_sorted(warehouse.rollups[DAY].read()) == [
        make_rollup_row("2025-01-02", 1, 1, 1)
    ]
    assert warehouse.rollups[WEEK].read().isEmpty()
    deliver(windows.start_rollup_chain, second_batch)
    assert collect_sorted(warehouse.rollups[WEEK].read()) == [
        make_rollup_row("2024-12-29", 1, 1, 1)
    ]

    load_messages(
        warehouse, create_df(spark, first_batch + second_batch, RAW), {"load": 1}
    )
    assert backfill_streamed(warehouse, EPOCH) == [date(2025, 1, 2)]
    assert collect_sorted(warehouse.rollups[WEEK].read()) == [
        make_rollup_row("2024-12-29", 2, 1, 3)
    ]


def test_backfill_of_streamed_minutes_and_charts_covers_only_closed_windows(
    spark, warehouse, deliver
):
    late_rows = [
        make_message("2025-01-02 10:00", [None, 3], "2025-01-03"),
        make_message("2025-01-02 11:25", [9], "2025-01-03"),
    ]
    rows = [
        make_message("2025-01-02 10:00", [1]),
        *late_rows,
        make_message("2025-01-02 11:30"),
    ]
    jobs = (
        windows.start_minute_rollup,
        windows.start_hourly_charts,
        ingest.start_resend_filter,
    )
    deliver(lambda *args: [query for start in jobs for query in start(*args)], rows)
    assert backfill_streamed(warehouse) == [date(2025, 1, 2)]
    assert collect_sorted(warehouse.rollups[MINUTE].read()) == [
        make_rollup_row("2025-01-02 10:00", 2, 1, 3)
    ]
    assert collect_sorted(warehouse.chart_points.read(), "reading") == [(1,), (3,)]


def test_silence_alert_opens_once_and_closes_when_sensor_resumes(warehouse, deliver):
    def send_and_get_alerts(time, sensor_id):
        deliver(
            alerts.start_silence_watch,
            [make_message("2025-01-01", [], f"2025-01-01 {time}", (sensor_id, "TP"))],
        )
        return collect_sorted(
            warehouse.silence_alerts.read(), "sensor_id", "last_heard", "resumed_at"
        )

    noon = utc("2025-01-01 12:00")
    assert send_and_get_alerts("12:00", 1) == send_and_get_alerts("12:10", 2) == []
    assert (
        send_and_get_alerts("12:10:00.000001", 2)
        == send_and_get_alerts("11:00", 1)
        == [(1, noon, None)]
    )
    assert send_and_get_alerts("12:15", 1) == [(1, noon, noon + timedelta(minutes=15))]


def test_out_of_order_change_does_not_overwrite_newer_record(warehouse, deliver):
    for change_id, day in ((1, 5), (2, 4), (0, 5)):
        change = (
            change_id,
            7,
            "east",
            utc(f"2025-01-0{day}"),
            make_json_body(str(change_id)),
        )
        deliver(ingest.start_change_follower, [change], CHANGE_FEED)
    assert collect_sorted(warehouse.newest_messages.read(), "change_id") == [(1,)]
    compress_old(warehouse.newest_messages, utc("2025-02-01"))
    assert collect_sorted(warehouse.newest_messages.read_located(), "change_id") == [
        (1,)
    ]


def test_upsert_does_not_read_or_rewrite_existing_partition(warehouse, deliver):
    first_batch = [
        (n, n, "east", utc("2025-01-01"), make_json_body("1")) for n in range(50)
    ]
    deliver(ingest.start_change_follower, first_batch, CHANGE_FEED)
    # Corrupt the existing files so that any attempt to read them fails.
    for path in get_parquet_mtimes(warehouse.newest_messages.path):
        Path(path).write_bytes(b"not parquet")
    existing_files = set(warehouse.newest_messages.read().inputFiles())
    deliver(
        ingest.start_change_follower,
        [(99, 7, "east", utc("2025-01-02"), make_json_body("2"))],
        CHANGE_FEED,
    )
    (new_file,) = set(warehouse.newest_messages.read().inputFiles()) ^ existing_files
    assert pq.ParquetFile(new_file).metadata.num_rows == 1


@pytest.mark.parametrize(
    ("start", "row", "schema"),
    [
        (
            ingest.start_resend_filter,
            make_message("2024-12-27 14:53", sensor=(7, "TP-7")),
            RAW,
        ),
        (
            ingest.start_line_loader,
            ("gw/1.csv", 1, utc("2024-12-28"), make_csv_line("1")),
            LANDED_LINES,
        ),
    ],
    ids=["messages", "lines"],
)
def test_ingesting_one_row_scans_only_a_fraction_of_large_partition(
    spark, warehouse, deliver, start, row, schema
):
    master_df = create_df(spark, [(n, f"TP-{n}") for n in range(100)], MASTER)
    load_messages(
        warehouse,
        generate_messages(master_df, utc("2024-12-27 14:00"), utc("2024-12-27 16:00")),
        {"day": 1},
    )
    existing_files = set(warehouse.raw.read().inputFiles())
    with rows_read(spark) as get_rows_read:
        deliver(start, [row], schema)
    assert get_rows_read() < 12_000 / 4
    assert (
        existing_files < set(warehouse.raw.read().inputFiles())
        and warehouse.raw.read().count() == 12_001
    )


def test_deduplication_drops_resend_months_later_but_keeps_correction(
    warehouse, deliver
):
    original = make_message("2025-01-01", [1, None])
    correction = make_message("2025-01-01", [None, 1], "2025-06-01")
    deliver(ingest.start_resend_filter, [original])
    deliver(
        ingest.start_resend_filter,
        [make_message("2025-01-01", [1, None], "2025-06-01"), correction],
    )
    assert collect_sorted(warehouse.raw.read(), *RAW.names) == [original, correction]


def test_csv_files_are_ingested_incrementally(warehouse, tmp_path):
    landing_dir = tmp_path / "landing"
    (landing_dir / "gw1").mkdir(parents=True)
    for name, lines in (
        ("gw1/a.csv", [make_csv_line("1", "2"), "junk", make_csv_line("4")]),
        ("b.csv", [make_csv_line()]),
    ):
        (landing_dir / name).write_text("\n".join(lines))
        await_queries(ingest.start_file_loader(warehouse, str(landing_dir)))
    assert [row[1:] for row in collect_sorted(ingest.read_load_stats(warehouse))] == [
        (1, 0, 0, None),
        (2, 1, 3, 7),
    ]
    assert collect_sorted(warehouse.raw.read(), "line_no") == [(1,), (1,), (3,)]
    assert collect_sorted(warehouse.rejected_lines.read(), "line_no", "reason") == [
        (2, "field_count")
    ]


def test_synthetic_feed_emits_each_minute_after_it_ends(spark, warehouse, deliver):
    master_df = create_df(spark, [(1, "SA-1")], MASTER)
    noon = utc("2025-01-01 12:00:00.25")
    for seconds in (range(30, 60), range(60, 61), range(61, 190)):
        ticks = [(noon + timedelta(seconds=second),) for second in seconds]
        deliver(
            partial(ingest.start_test_feed, master=master_df),
            ticks,
            make_schema(timestamp=TimestampType()),
        )
    assert [
        time.minute for (time,) in collect_sorted(warehouse.raw.read(), "sensed_time")
    ] == [0, 1, 2]
