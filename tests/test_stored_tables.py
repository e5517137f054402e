"""Tests that table writes are atomic and reads scan only the files they need."""

from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gaugefold.functions.shards import get_shard_id
from gaugefold.functions.times import MAX_TIMESTAMP, WEEK, utc
from gaugefold.plans import upkeep
from gaugefold.plans.ingest import with_lineage_columns
from gaugefold.plans.sizing import compare_layouts, run_sizing
from gaugefold.plans.upkeep import (
    compress_old,
    distribute,
    drop_expired,
    compact_small_writes,
    maintain_table,
)
from gaugefold.plans.warehouse import Warehouse
from gaugefold.schemas import MASTER, RAW
from gaugefold.session import WIDE_ROW_SETTINGS
from gaugefold.sources.by_name import NameOrderedCopy
from gaugefold.sources.files import work_folder
from gaugefold.sources.partitioned import (
    ConcurrentModificationError,
    PartitionedTable,
    Version,
)
from gaugefold.sources.snapshots import SnapshotTable
from gaugefold.sources.tables import read_table
from tests.failures import Crash, crash_on_commit
from tests.rows import get_parquet_mtimes, create_df, make_message, collect_sorted

TEN_DAY_MESSAGES = [
    make_message(f"2025-01-{day:02d} 12:00", [day], sensor=(n, f"TP-{n}"))
    for day in range(1, 11)
    for n in (2, 1)
]
AS_OF = utc("2025-01-10")


@pytest.fixture
def table(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path / "table"), RAW)
    table.append(create_df(spark, TEN_DAY_MESSAGES, RAW))
    return table


def reopen_table(table):
    return PartitionedTable(table.spark, table.path, table.schema)


def get_partition_codecs(table, day):
    files = table.read([day]).inputFiles()
    return [
        pq.ParquetFile(path).metadata.row_group(0).column(0).compression
        for path in files
    ]


def test_rows_are_sorted_and_partitioned_by_utc_date(table):
    files = list(get_parquet_mtimes(table.path))
    assert sorted(Path(path).parent.name for path in files) == [
        f"sensed_date=2025-01-{d:02d}" for d in range(1, 11)
    ]
    parquet_file = pq.ParquetFile(files[0])
    assert parquet_file.schema_arrow.names == RAW.names
    assert parquet_file.read()["sensor_name"].to_pylist() == ["TP-1", "TP-2"]
    assert (
        parquet_file.metadata.row_group(0)
        .column(RAW.names.index("ingest_time"))
        .statistics.has_min_max
    )


def test_staged_write_is_invisible_and_listed_as_uncommitted_leftover(spark, table):
    staged = table.stage(create_df(spark, TEN_DAY_MESSAGES[:1], RAW))
    assert collect_sorted(reopen_table(table).read()) == sorted(TEN_DAY_MESSAGES)
    (leftover,) = table.leftovers()
    assert (leftover.path, leftover.retired) == (
        f"{table.path}/data/{staged.folder}/sensed_date=2025-01-01",
        False,
    )


def test_append_at_or_below_watermark_is_skipped(spark, table):
    df = create_df(spark, TEN_DAY_MESSAGES[:1], RAW)
    assert [table.append(df, {"feed": batch_id}) for batch_id in (1, 1, 0, 2)] == [
        True,
        False,
        False,
        True,
    ]
    assert table.read().count() == len(TEN_DAY_MESSAGES) + 2


def test_rewrite_keeps_concurrent_append_or_conflicts_if_it_depends_on_partition(
    spark, table
):
    base_version = table.version()
    days = [date(2025, 1, 2)]
    late_row = make_message("2025-01-02")
    staged_rewrite = table.stage(table.read(days))
    table.append(create_df(spark, [late_row], RAW))
    with pytest.raises(ConcurrentModificationError):
        table.commit(base_version, staged_rewrite, drop=days, relies_on=days)
    table.commit(base_version, staged_rewrite, drop=days)
    assert collect_sorted(table.read()) == sorted([*TEN_DAY_MESSAGES, late_row])


@pytest.mark.parametrize(
    "day", [date(2025, 1, 2), date(2025, 2, 1)], ids=["filled", "empty"]
)
def test_only_one_concurrent_partition_rewrite_commits(spark, table, day):
    base_version = table.version()
    first_write, second_write = (
        table.stage(create_df(spark, [make_message(str(day))], RAW)) for _ in range(2)
    )
    table.commit(base_version, first_write, drop=[day])
    with pytest.raises(ConcurrentModificationError):
        table.commit(base_version, second_write, drop=[day])
    assert table.read([day]).count() == 1


def test_latest_version_is_found_beyond_first_thousand(table):
    Path(table.path, "versions/000000000/999.json").write_text(Version(999).to_json())
    for version_number in (1000, 1001):
        table.commit(table.version(), marks={"job": version_number})
        assert reopen_table(table).version() == Version(
            version_number, marks={"job": version_number}
        )


def test_time_range_reads_skip_non_matching_files(spark, table):
    table.append(
        create_df(spark, [make_message("2025-01-03", ingested="2025-02-01")], RAW)
    )
    sensed_range_df = table.read_between(
        "sensed_time", utc("2025-01-04 13:00"), utc("2025-01-06")
    )
    ingest_range_df = table.read_between(
        "ingest_time", utc("2025-02-01"), MAX_TIMESTAMP
    )
    assert (len(sensed_range_df.inputFiles()), sensed_range_df.count()) == (2, 2)
    assert (len(ingest_range_df.inputFiles()), ingest_range_df.count()) == (1, 1)


def test_compression_rewrites_only_old_partitions_and_is_idempotent(table):
    recent_files = set(
        table.read([date(2025, 1, day) for day in range(5, 11)]).inputFiles()
    )
    assert compress_old(table, AS_OF) == [date(2025, 1, day) for day in range(1, 5)]
    assert collect_sorted(table.read()) == sorted(TEN_DAY_MESSAGES)
    assert (
        get_partition_codecs(table, date(2025, 1, 4)),
        get_partition_codecs(table, date(2025, 1, 5)),
    ) == (["ZSTD"], ["SNAPPY"])
    assert recent_files < set(table.read().inputFiles())
    assert compress_old(table, AS_OF) == []


def test_late_row_triggers_partition_recompression(spark, table):
    compress_old(table, AS_OF)
    table.append(create_df(spark, [make_message("2025-01-02")], RAW))
    assert compress_old(table, AS_OF) == [date(2025, 1, 2)]
    assert get_partition_codecs(table, date(2025, 1, 2)) == ["ZSTD"]


def test_crash_during_compression_does_not_lose_or_duplicate_rows(table):
    with crash_on_commit("table"), pytest.raises(Crash):
        compress_old(table, AS_OF)
    assert collect_sorted(reopen_table(table).read()) == sorted(TEN_DAY_MESSAGES)
    assert len(compress_old(reopen_table(table), AS_OF)) == 4
    assert collect_sorted(reopen_table(table).read()) == sorted(TEN_DAY_MESSAGES)


def test_weekly_partitions_are_compressed_after_five_weeks(spark, tmp_path):
    weekly_table = PartitionedTable(spark, str(tmp_path), RAW, WEEK)
    weekly_table.append(create_df(spark, TEN_DAY_MESSAGES, RAW))
    assert compress_old(weekly_table, utc("2025-02-08 23:59")) == []
    assert compress_old(weekly_table, utc("2025-02-09")) == [date(2024, 12, 29)]


def test_retention_leaves_cutoff_partition_untouched(table):
    mtimes_before = get_parquet_mtimes(table.path)
    assert drop_expired(table, utc("2025-01-10 23:00"), timedelta(days=7)) == [
        date(2025, 1, 1),
        date(2025, 1, 2),
    ]
    assert get_parquet_mtimes(table.path) == {
        path: mtime
        for path, mtime in mtimes_before.items()
        if path.split("=")[1] > "2025-01-03"
    }
    assert drop_expired(table, utc("2025-01-10 23:00"), timedelta(days=7)) == []


def test_files_from_earlier_run_are_listed_but_not_deleted(table):
    mtimes_before = get_parquet_mtimes(table.path)
    reopened_table = reopen_table(table)
    drop_expired(reopened_table, AS_OF, timedelta(days=7))
    assert reopened_table.read().count() == len(TEN_DAY_MESSAGES) - 4
    assert get_parquet_mtimes(table.path) == mtimes_before
    leftovers = reopened_table.leftovers()
    assert [leftover.path.split("=")[1] for leftover in leftovers] == [
        "2025-01-01",
        "2025-01-02",
    ]
    assert all(
        retired and size >= bytes_below(path) > 0
        for path, retired, _, size in leftovers
    )
    assert all(
        timedelta() <= datetime.now(UTC) - leftover.since < timedelta(hours=1)
        for leftover in leftovers
    )


def test_compaction_merges_small_writes_but_defers_open_partition_until_threshold(
    spark, table, monkeypatch
):
    monkeypatch.setattr(upkeep, "MOST_SMALL_WRITES", 2)
    closed_day = date(2025, 1, 9)
    open_day = date(2025, 1, 10)
    appended_rows = []

    def append_compact_and_count_folders(num_writes: int) -> list[int]:
        for _ in range(num_writes):
            appended_rows.extend(
                rows := [
                    make_message(f"{day} 13:00", [len(appended_rows)])
                    for day in (closed_day, open_day)
                ]
            )
            table.append(create_df(spark, rows, RAW))
        compact_small_writes(table, AS_OF + timedelta(hours=14))
        return [len(table.version().partitions[day]) for day in (closed_day, open_day)]

    assert [
        append_compact_and_count_folders(num_writes) for num_writes in (1, 1, 3)
    ] == [[1, 2], [1, 1], [1, 2]]
    assert collect_sorted(table.read()) == sorted(TEN_DAY_MESSAGES + appended_rows)
    assert len(get_parquet_mtimes(table.path)) == len(table.read().inputFiles()) == 11


def test_maintenance_preserves_pending_write_and_is_idempotent(spark, table):
    table.append(create_df(spark, TEN_DAY_MESSAGES, RAW))
    base_version = table.version()
    pending_write = table.stage(create_df(spark, TEN_DAY_MESSAGES[-1:], RAW))
    days_by_action = maintain_table(table, AS_OF, timedelta(days=7))
    assert {action: len(days) for action, days in days_by_action.items()} == {
        "dropped": 2,
        "compressed": 2,
        "merged": 5,
    }
    assert [leftover.retired for leftover in table.leftovers()] == [False]
    table.commit(base_version, pending_write)
    mtimes_before = get_parquet_mtimes(table.path)
    assert (
        not any(maintain_table(reopen_table(table), AS_OF, timedelta(days=7)).values())
        and get_parquet_mtimes(table.path) == mtimes_before
    )
    assert collect_sorted(table.read()) == sorted(
        2 * TEN_DAY_MESSAGES[4:] + TEN_DAY_MESSAGES[-1:]
    )


FLEET_MESSAGES = [
    make_message("2025-01-01", [n], sensor=(n, f"TP-{n}")) for n in range(12)
]


def test_shard_count_persists_across_appends_crashes_and_reopening(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path / "table"), RAW)
    distribute(table, 2)
    reopen_table(table).append(create_df(spark, FLEET_MESSAGES, RAW))
    with crash_on_commit("table"), pytest.raises(Crash):
        distribute(reopen_table(table), 4)
    assert (table.version().shards, collect_sorted(table.read())) == (2, FLEET_MESSAGES)
    distribute(reopen_table(table), 4)
    reopen_table(table).append(create_df(spark, FLEET_MESSAGES, RAW))
    assert collect_sorted(table.read()) == sorted(2 * FLEET_MESSAGES)
    assert table.read_located().filter(
        F.col("shard") == get_shard_id(4)
    ).count() == 2 * len(FLEET_MESSAGES)

    # Corrupt every file that does not contain the sensor ID to verify that the read skips them.
    for path in get_parquet_mtimes(table.path):
        if 5 not in pq.ParquetFile(path).read()["sensor_id"].to_pylist():
            Path(path).write_bytes(b"not parquet")
    assert collect_sorted(reopen_table(table).read_sensor(5)) == 2 * [FLEET_MESSAGES[5]]


def test_commit_with_mismatched_shard_count_is_rejected(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), RAW)
    df = create_df(spark, FLEET_MESSAGES, RAW)
    base_version = table.version()
    unsharded_write = table.stage(df)
    distribute(table, 2)
    with pytest.raises(ConcurrentModificationError, match="shards"):
        table.commit(base_version, unsharded_write)
    base_version = table.version()
    resharded_write = table.stage(table.read(), shards=3)
    table.append(df)
    with pytest.raises(ConcurrentModificationError, match="shards"):
        table.commit(base_version, resharded_write)


def test_load_timestamps_increase_with_frozen_clock_and_stale_load_is_rejected(
    spark, tmp_path
):
    raw_table = Warehouse(spark, str(tmp_path), clock=lambda: AS_OF).raw
    df = with_lineage_columns(create_df(spark, FLEET_MESSAGES[:1], RAW))
    base_version = raw_table.version()
    stale_write = raw_table.stage(df)
    for _ in range(2):
        raw_table.append(df)
    with pytest.raises(ConcurrentModificationError, match="loaded_at"):
        raw_table.commit(base_version, stale_write)
    compress_old(raw_table, AS_OF)
    assert collect_sorted(raw_table.read(), "loaded_at") == [
        (AS_OF,),
        (AS_OF + timedelta(microseconds=1),),
    ]


def test_failed_replace_keeps_previous_snapshot(spark, tmp_path):
    master = SnapshotTable(spark, str(tmp_path), MASTER)
    assert master.read().isEmpty()
    master.replace(create_df(spark, [(1, "a")], MASTER))
    with pytest.raises(Exception, match="disk full"):
        master.replace(
            master.read().withColumn(
                "sensor_name", F.raise_error("disk full").cast("string")
            )
        )
    master.replace(master.read().withColumn("sensor_name", F.upper("sensor_name")))
    assert collect_sorted(master.read()) == [(1, "A")]


def test_name_lookup_skips_files_of_other_groups(spark, tmp_path):
    rows = [make_message("2025-01-01", sensor=(n, f"TP-{n % 40}")) for n in range(80)]
    ordered_copy = NameOrderedCopy.write(
        create_df(spark, rows, RAW), str(tmp_path / "copy"), groups=8
    )
    # Corrupt every file that does not contain the sensor name to verify that the read skips them.
    for path in get_parquet_mtimes(str(tmp_path)):
        if "TP-3" not in pq.ParquetFile(path).read()["sensor_name"].to_pylist():
            Path(path).write_bytes(b"not parquet")
    assert collect_sorted(ordered_copy.read_name("TP-3"), "sensor_id") == [(3,), (43,)]
    assert collect_sorted(
        ordered_copy.resolve(create_df(spark, [(0, "TP-3")], MASTER)),
        "sensor_id",
        "messages",
    ) == [(3, 1), (43, 1)]


def bytes_below(folder) -> int:
    return sum(Path(path).stat().st_size for path in get_parquet_mtimes(str(folder)))


def test_reported_sizes_match_data_file_sizes(spark, warehouse):
    report_df = run_sizing(warehouse, create_df(spark, TEN_DAY_MESSAGES, RAW))
    expected = {
        name: bytes_below(table.path) for name, table in warehouse.core_tables.items()
    }
    assert dict(collect_sorted(report_df, "table_name", "stored_bytes")) == expected


def test_each_layout_is_measured_on_its_own_copy(spark, tmp_path):
    report_df = compare_layouts(create_df(spark, TEN_DAY_MESSAGES, RAW), str(tmp_path))
    assert [size for (size,) in collect_sorted(report_df, "stored_bytes")] == sorted(
        map(bytes_below, tmp_path.iterdir())
    )


def test_work_folders_are_under_shared_checkpoint_dir(spark):
    assert Path(work_folder(spark, "x")).parent == Path(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_read_and_write_leave_session_config_unchanged(spark, awkward_dir, tmp_path):
    session = spark.newSession()
    for setting in WIDE_ROW_SETTINGS:
        session.conf.unset(setting)
    conf_before = session.conf.getAll
    Warehouse(session, str(tmp_path)).raw.append(
        with_lineage_columns(read_table(session, awkward_dir, "sensors").limit(1))
    )
    assert session.conf.getAll == conf_before
