"""Tests for wire format parsing and idempotent loads."""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from gaugefold.functions.times import HOUR, MINUTE, utc
from gaugefold.plans import ingest
from gaugefold.schemas import (
    CHANGE_FEED,
    LANDED_LINES,
    MASTER,
    RAW,
    RAW_ARRAYS,
    SECOND_COLUMNS,
)
from gaugefold.session import holding
from gaugefold.sources import csv_lines
from gaugefold.sources.change_feed import parse_changes
from gaugefold.sources.synthetic import generate_sensor_master, generate_messages
from gaugefold.sources.tables import read_table
from tests.failures import Crash, crash_on_commit
from tests.rows import create_df, make_message, number, collect_sorted
from tests.wire_cases import (
    JSON_BODY_CASES,
    CSV_LINE_CASES,
    make_json_body,
    make_csv_line,
)

LANDED_AT = utc("2024-12-28")
VALID_LINE_COUNT = sum(reason is None for _, reason in CSV_LINE_CASES)


def create_landed_lines_df(spark, raw_lines, file_time=LANDED_AT):
    return create_df(
        spark,
        [("gw/1.csv", n, file_time, text) for n, text in enumerate(raw_lines, 1)],
        LANDED_LINES,
    )


def create_change_feed_df(spark, bodies, written_at=LANDED_AT):
    return create_df(
        spark,
        [(n, 7, "east", written_at, text) for n, text in enumerate(bodies)],
        CHANGE_FEED,
    )


@pytest.fixture
def lines(spark):
    return create_landed_lines_df(spark, [text for text, _ in CSV_LINE_CASES])


def test_invalid_lines_get_first_matching_rejection_reason(lines):
    assert collect_sorted(csv_lines.parse_lines(lines), "line_no", "reason") == [
        (n, r) for n, (_, r) in enumerate(CSV_LINE_CASES, 1)
    ]


def test_valid_lines_are_typed_rounded_and_not_trimmed(lines):
    rows = collect_sorted(
        csv_lines.parse_lines(lines),
        "line_no",
        "sensor_name",
        "sensed_time",
        "ingest_time",
        "readings",
    )
    assert rows[0][2:4] == (utc("2024-12-27 14:53"), utc("2024-12-27 14:54:12.4"))
    assert rows[0][4] == [
        *map(number, (21.5, None, -0.0001, 0, 100, 0.0025, 0.5, 5, 3, 4.25)),
        *[None] * 50,
    ]
    assert [row[1] for row in rows[2:4]] == ['a,"b" ', " 温度-🌡️ "]


def test_extreme_numbers_do_not_hang_or_fail_parsing(spark):
    # Synthetic readings that a decimal library would try to expand to all their digits.
    raw_lines = [
        make_csv_line("1e-999999999"),
        make_csv_line("0e99999999999"),
        make_csv_line("0." + "0" * 5000 + "1"),
        make_csv_line("1e999999999"),
    ]
    parsed = csv_lines.parse_lines(create_landed_lines_df(spark, raw_lines)).selectExpr(
        "line_no", "reason", "readings[0]"
    )
    assert [row[1:] for row in collect_sorted(parsed)] == [
        (None, 0),
        (None, 0),
        (None, 0),
        ("overflow", None),
    ]


def test_invalid_changes_get_expected_rejection_reason(spark):
    parsed = parse_changes(
        create_change_feed_df(spark, [text for text, _ in JSON_BODY_CASES])
    )
    assert collect_sorted(parsed, "change_id", "reason") == [
        (n, reason) for n, (_, reason) in enumerate(JSON_BODY_CASES)
    ]


def test_change_readings_are_rounded_as_decimals_not_doubles(spark):
    parsed = parse_changes(
        create_change_feed_df(
            spark, [make_json_body("1.00005", "1.000049999999999999999", "-100005e-5")]
        )
    )
    ((sensed_time, readings),) = collect_sorted(parsed, "sensed_time", "readings")
    assert (sensed_time, readings[:3]) == (
        utc("2024-12-29 13:32"),
        [Decimal("1.0001"), 1, Decimal("-1.0001")],
    )


def test_change_readings_with_exponents_or_high_precision_are_rounded_exactly(spark):
    bodies = [
        make_json_body("1.000049999999999999999e0", "null", "1e-999999999"),
        make_json_body(f"1.00004{'9' * 50}", "null", "0"),
    ]
    assert [
        row[0][:3]
        for row in collect_sorted(
            parse_changes(create_change_feed_df(spark, bodies)), "readings"
        )
    ] == [[1, None, 0]] * 2


def test_merge_and_roll_up_handles_retries_and_stale_changes_without_rewriting_other_partitions(
    spark, warehouse
):
    ingest.load_and_roll_up(
        warehouse,
        create_landed_lines_df(
            spark,
            [make_csv_line("1"), make_csv_line("2", sensed="2024-12-29 13:32:00+00")],
        ),
    )
    tables = warehouse.raw, warehouse.rollups[MINUTE], warehouse.rollups[HOUR]
    other_day_files = [
        table.read([date(2024, 12, 27)]).inputFiles() for table in tables
    ]
    newer = create_change_feed_df(spark, [make_json_body("9")], utc("2025-01-02"))
    older = create_change_feed_df(
        spark, ["junk", make_json_body("8")], utc("2025-01-01")
    )
    with crash_on_commit("hour"), pytest.raises(Crash):
        ingest.merge_and_roll_up(warehouse, newer)
    for changes in (newer, older):
        ingest.merge_and_roll_up(warehouse, changes)
    assert collect_sorted(warehouse.rollups[HOUR].read(), "avg_value") == [(1,), (9,)]
    assert [
        table.read([date(2024, 12, 27)]).inputFiles() for table in tables
    ] == other_day_files


@pytest.mark.parametrize("failing_table", ["raw", "rejected_lines"])
def test_retrying_failed_load_adds_only_missing_rows(warehouse, lines, failing_table):
    with crash_on_commit(failing_table), pytest.raises(Crash):
        ingest.load_lines(warehouse, lines)
    ingest.load_lines(warehouse, lines.union(lines))
    assert warehouse.raw.read().count() == VALID_LINE_COUNT
    assert (
        warehouse.rejected_lines.read().count()
        == len(CSV_LINE_CASES) - VALID_LINE_COUNT
    )


def test_redelivered_file_adds_no_duplicates(spark, warehouse):
    for file_time in (LANDED_AT, utc("2025-02-01")):
        ingest.load_lines(
            warehouse,
            create_landed_lines_df(spark, [make_csv_line("1"), "junk"], file_time),
        )
    assert (warehouse.raw.read().count(), warehouse.rejected_lines.read().count()) == (
        1,
        1,
    )


def test_load_and_roll_up_is_idempotent_after_failed_commit(spark, warehouse):
    lines = create_landed_lines_df(
        spark,
        [
            make_csv_line("1"),
            make_csv_line("2"),
            make_csv_line("6", sensed="2024-12-27 14:10:00+00"),
        ],
    )
    with crash_on_commit("hour"), pytest.raises(Crash):
        ingest.load_and_roll_up(warehouse, lines)
    for _ in range(2):
        ingest.load_and_roll_up(warehouse, lines)
        assert collect_sorted(warehouse.rollups[HOUR].read(), "avg_value") == [
            (Decimal("3.75"),)
        ]


def test_lines_are_numbered_per_file_across_splits(spark, tmp_path):
    for name in ("a/1.csv", "b/1.csv"):
        (tmp_path / name).parent.mkdir()
        (tmp_path / name).write_text("".join(f"{name} {n}\r\n" for n in range(1, 501)))
    with holding(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        rows = collect_sorted(
            csv_lines.read_landed_files(spark, str(tmp_path)),
            "file_name",
            "line_no",
            "raw_line",
        )
    assert len(rows) == 1000
    assert all(text == f"{path[-7:]} {line_no}" for path, line_no, text in rows)


def test_csv_export_round_trips(spark, awkward_dir, tmp_path):
    messages = read_table(spark, awkward_dir, "sensors")
    export_dir = str(tmp_path / "export")
    csv_lines.write_export(messages, export_dir)
    assert collect_sorted(csv_lines.read_export(spark, export_dir)) == collect_sorted(
        messages
    )


def test_exported_files_are_plain_utf8_without_a_header(spark, tmp_path):
    row = make_message("2025-01-01 00:00:00.5", [-0.5, None, 12], sensor=(7, '温,"x"'))
    csv_lines.write_export(create_df(spark, [row], RAW), str(tmp_path / "export"))
    (path,) = Path(tmp_path, "export", "sensed_date=2025-01-01").glob("part-*")
    expected = '7,"温,""x""",2025-01-01 00:00:00.500000+00,2025-01-01 00:01:05.500000+00,-0.5000,,12.0000'
    assert path.read_bytes() == f"{expected}{',' * 57}\n".encode()


def test_null_message_key_fails_entire_load(spark, warehouse):
    rows = [
        make_message("2025-01-01"),
        make_message("2025-01-01", sensor=(None, "TP-1")),
    ]
    with pytest.raises(Exception, match="sensor_id must not be null"):
        ingest.load_messages(warehouse, create_df(spark, rows, RAW), {"plant": 1})
    assert warehouse.raw.read().isEmpty()


@pytest.mark.parametrize("after_commit", [False, True])
def test_retrying_interrupted_bulk_load_is_idempotent(spark, warehouse, after_commit):
    duplicates = create_df(spark, [make_message("2025-01-01")] * 2, RAW)
    with crash_on_commit("raw", after_commit), pytest.raises(Crash):
        ingest.load_messages(warehouse, duplicates, {"plant": 1})
    ingest.load_messages(warehouse, duplicates, {"plant": 1})
    assert warehouse.raw.read().count() == 2


def test_merge_is_idempotent_and_ignores_stale_changes(spark, warehouse):
    existing_rows = [make_message("2024-12-29 13:32", [1], "2025-03-01")] * 2 + [
        make_message("2024-12-30", [2])
    ] * 2
    ingest.load_messages(warehouse, create_df(spark, existing_rows, RAW), {"plant": 1})
    newer = create_change_feed_df(
        spark, [make_json_body("9"), "junk"], utc("2025-01-02")
    )
    older = create_change_feed_df(spark, [make_json_body("8")], utc("2025-01-01"))
    for changes in (newer, newer, older):
        ingest.merge_changes(warehouse, changes)
        assert collect_sorted(warehouse.raw.read(), "sec_00") == [(2,), (2,), (9,)]
        assert collect_sorted(warehouse.rejected_changes.read(), "body", "reason") == [
            ("junk", "bad_json")
        ]


def test_arrays_not_convertible_to_wide_rows_are_quarantined(spark, warehouse):
    master = create_df(spark, [(1, "TP-1"), (2, "n" * 17)], MASTER)
    rows = [
        (sensor_id, LANDED_AT, LANDED_AT, [Decimal(1)] * size)
        for sensor_id, size in ((1, 60), (1, 61), (2, 1), (3, 1))
    ]
    for _ in range(2):
        ingest.load_arrays(
            warehouse, create_df(spark, rows, RAW_ARRAYS), master, {"arrays": 1}
        )
    assert warehouse.raw.read().count() == 1
    reasons = collect_sorted(warehouse.rejected_arrays.read(), "sensor_id", "reason")
    assert reasons == [(1, "too_many_readings"), (2, "long_name"), (3, "no_name")]


def test_array_conversion_moves_sensor_names_to_master(spark, warehouse):
    rows = [
        make_message("2025-01-01", sensor=sensor)
        for sensor in ((1, "a"), (1, "a"), (1, "A"))
    ]
    ingest.convert_to_arrays(warehouse, create_df(spark, rows, RAW))
    assert collect_sorted(warehouse.master.read()) == [(1, "A"), (1, "a")]


def test_refresh_master_is_idempotent(spark, warehouse, awkward_dir):
    messages = read_table(spark, awkward_dir, "sensors")
    warehouse.master.replace(read_table(spark, awkward_dir, "sensor_master"))
    first_refresh = collect_sorted(
        ingest.refresh_master(warehouse, messages), *MASTER.names
    )
    assert set(
        collect_sorted(ingest.refresh_master(warehouse, messages), "action")
    ) == {("kept",)}
    assert collect_sorted(warehouse.master.read()) == first_refresh


def test_synthetic_sensor_names_have_family_prefixes(spark):
    master = generate_sensor_master(spark, 1024)
    assert [row[0] for row in collect_sorted(master)] == list(range(1, 1025))
    assert master.filter("sensor_name RLIKE '^[A-Z]{2}-[0-9]{1,4}$'").count() == 1024
    assert master.selectExpr("left(sensor_name, 2)").distinct().count() == 10


def test_synthetic_messages_cover_every_minute_and_are_deterministic(spark):
    master = generate_sensor_master(spark, 2)
    start = utc("2024-06-01 00:00:01")
    end = utc("2024-06-02 01:01")
    rows = collect_sorted(generate_messages(master, start, end))
    assert len({row[:3] for row in rows}) == len(rows) == 2 * 1500
    assert rows[0][2:4] == (utc("2024-06-01 00:01"), utc("2024-06-01 00:02"))
    readings = [value for row in rows for value in row[-len(SECOND_COLUMNS) :]]
    assert (
        0 <= min(readings)
        and max(readings) < 1
        and float(sum(readings)) / len(readings) == pytest.approx(0.5, 0.01)
    )
    assert collect_sorted(generate_messages(master.repartition(3), start, end)) == rows
