"""Synthetic input tables that cover the jobs' edge cases and boundary conditions."""

import math
import random
from datetime import timedelta
from decimal import Decimal
from itertools import product

from gaugefold.functions.times import RANGE_BOUNDS, utc
from tests.rows import make_message, number, make_rollup_row
from tests.wire_cases import (
    JSON_BODY_CASES,
    CSV_LINE_CASES,
    make_json_body,
    make_json_injection_bodies,
)

SKEWED_SENSOR = (1, "TP-0")
SENSORS = [
    SKEWED_SENSOR,
    (7, "TP-7"),
    (7, "tp-7 "),
    (8, "TP-7"),
    (-3, "nohyphen"),
    (2**62, 'a,"b"'),
    (9, ""),
    (10, "two\r\nlines\\"),
    (11, "温-😀"),
    (12, "far too long a name-1"),
]
MICROSECOND = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Run times, watermarks and calendar boundaries. Event and ingestion times fall on and around each one.
BOUNDARY_TIMES = [
    utc(text)
    for text in (
        "2024-12-26",
        "2024-12-26 18:00",
        "2024-12-29",
        "2024-12-30",
        "2024-12-30 02:00",
        "2025-01-01",
        "2025-01-03",
        "2025-01-04",
        "2025-01-05",
        "2025-01-06 02:00",
        "2025-01-06 02:01",
        "2025-01-06 06:00",
        "2025-01-07",
    )
]
DELAYS = [
    -HOUR,
    -MICROSECOND,
    timedelta(),
    MINUTE,
    MINUTE,
    5 * MINUTE,
    10 * MINUTE,
    10 * MINUTE + MICROSECOND,
    3 * DAY,
]


def _generate_value(rng: random.Random) -> Decimal | None:
    edge_values = [
        None,
        None,
        Decimal("999999.9999"),
        Decimal("-999999.9999"),
        Decimal(-9999),
        Decimal("0.0001"),
    ]
    return (
        rng.choice(edge_values)
        if rng.random() < 0.06
        else Decimal(round(rng.gauss(0, 40))) / 10_000
    )


def _generate_readings(rng: random.Random, count: int = 60) -> list:
    null_rate = rng.choice([0, 0, 0, 0.5, 1])
    return [
        None if rng.random() < null_rate else _generate_value(rng) for _ in range(count)
    ]


def _generate_messages(rng: random.Random) -> list[tuple]:
    times = [
        (boundary + offset, boundary + offset + rng.choice(DELAYS))
        for boundary in BOUNDARY_TIMES
        for offset in (-MICROSECOND, timedelta())
    ]
    times += [
        (boundary - delay, boundary + offset)
        for boundary, delay, offset in product(
            BOUNDARY_TIMES, (MINUTE, DAY), (-MICROSECOND, timedelta())
        )
    ]
    times += [
        (utc("1969-12-31 23:59:30.5"), BOUNDARY_TIMES[2]),
        (utc("1890-03-01"), BOUNDARY_TIMES[3]),
        (utc("2031-01-01"), BOUNDARY_TIMES[3]),
    ]
    rows = [
        make_message(
            event_time, _generate_readings(rng), ingest_time, rng.choice(SENSORS)
        )
        for event_time, ingest_time in times
    ]

    clock_reset_times = ("1969-12-31 15:00", "0001-01-01")
    rows += [
        make_message(event_time, [1, 2], utc(event_time) + 30 * MICROSECOND, SENSORS[1])
        for event_time in clock_reset_times
    ]

    saturday_night = utc("2024-12-28 23:20")
    for _ in range(400):
        event_time = (
            saturday_night
            + rng.randrange(100) * MINUTE
            + rng.choice([0, 0, 0, 20.5]) * MINUTE / 60
        )
        sensor = SKEWED_SENSOR if rng.random() < 0.5 else rng.choice(SENSORS)
        rows.append(
            make_message(
                event_time,
                _generate_readings(rng),
                event_time + rng.choice(DELAYS),
                sensor,
            )
        )

    stuck_readings = {
        "23:58": [None] + [5] * 59,
        "23:59": [5] * 60,
        "22:10": [6] * 60,
        "22:11": [6] * 59,
        "21:00": [4] * 60,
    }
    rows += [
        make_message(f"2024-12-31 {time}", readings)
        for time, readings in stuck_readings.items()
    ]
    rows += [
        make_message("2025-01-01 00:00", [5, 6], "2025-01-09"),
        make_message("2024-12-31 20:59", [4] * 60),
    ]
    redeliveries = [
        (*row[:3], row[3] + rng.choice(DELAYS[2:]), *row[4:])
        for row in rng.sample(rows, 40)
    ]
    return rows + redeliveries


def _generate_history(
    rng: random.Random, start: str, step: timedelta, count: int
) -> list[tuple]:
    rows = [
        make_rollup_row("1969-12-31", 1, 0, 2),
        make_rollup_row("0001-01-01", 3, 2, 4),
    ]
    for sensor, bucket in product(SENSORS[:5], range(count)):
        for _ in range(
            rng.choice([1, 2, 3] if sensor == SKEWED_SENSOR else [0, 1, 1, 1])
        ):
            if sensor == SKEWED_SENSOR or bucket % 100 > bucket // 100 + 4:
                time = (
                    utc(start)
                    + bucket * step
                    + (step / 3 if rng.random() < 0.05 else timedelta())
                )
                rows.append(
                    make_rollup_row(time, *_generate_readings(rng, 3), sensor=sensor)
                )
    return rows + rows[::50]


def _generate_series(rng: random.Random) -> list[tuple]:
    def generate_points(length: int) -> list[dict]:
        return [
            {"x": 1.7e9 + rng.choice([i, i, i, 0]), "y": float(rng.randrange(5))}
            for i in range(length)
        ]

    series = [
        (threshold, generate_points(40))
        for threshold in (None, -1, 2, 3, 4, 20, 30, 39, 40, 41)
    ]
    series += [
        (3, None),
        (3, []),
        (3, generate_points(1)),
        (3, generate_points(4)),
        (51, generate_points(1000)),
        (5, [{"x": 1.0, "y": 2.0}] * 30),
    ]
    invalid_points = [
        None,
        {"x": None, "y": 1.0},
        {"x": 1.0, "y": math.nan},
        {"x": -math.inf, "y": 1.0},
    ]
    series += [
        (5, [*generate_points(10), point, *generate_points(10)])
        for point in invalid_points
    ]
    series += [(9, [{"x": float(i), "y": math.sin(i / 20)} for i in range(500)])]
    return [
        (series_id, None, threshold, points)
        for series_id, (threshold, points) in enumerate(series)
    ]


def _generate_requests(rng: random.Random) -> list[tuple]:
    base_times = [
        utc(text)
        for text in ("2024-12-25 22:00", "2024-12-26", "2024-12-29", "2024-12-28 23:30")
    ]
    offsets = [
        timedelta(),
        MICROSECOND,
        MINUTE,
        10 * MINUTE,
        47 * MINUTE + MINUTE / 3,
        HOUR,
        5 * HOUR,
        DAY,
        40 * DAY,
    ]
    rows = []
    for request_id in range(300):
        base_time = rng.choice(base_times)
        time_range = [
            None if rng.random() < 0.1 else base_time + sign * rng.choice(offsets)
            for sign in (-1, 1)
        ]
        if rng.random() < 0.05:
            time_range.reverse()
        sensor_name = rng.choice(
            [
                None,
                "unknown",
                "TP-0",
                "TP-0",
                "TP-0",
                *(name for _, name in SENSORS[:6]),
            ]
        )
        bounds = rng.choice([*RANGE_BOUNDS * 4, None, "[["])
        rows.append(
            (
                request_id,
                sensor_name,
                *time_range,
                bounds,
                rng.choice([None, 0, 1, 2, 3, 5, 10, 60, 2**31 - 1]),
            )
        )
    return rows


def _generate_changes(messages: list[tuple]) -> list[tuple]:
    write_time = utc("2025-01-03")
    rows = [
        (change_id, change_id, "east", write_time, body)
        for change_id, (body, _) in enumerate(JSON_BODY_CASES)
    ]
    conflicting_message = next(
        row for row in reversed(messages) if row[:2] == SKEWED_SENSOR
    )
    for change_id, offset in ((100, MICROSECOND), (101, MICROSECOND), (102, -DAY)):
        body = make_json_body(
            str(change_id),
            name='"TP-0"',
            sensed=f'"{conflicting_message[2].isoformat()}"',
        )
        rows.append(
            (
                change_id,
                SKEWED_SENSOR[0],
                ("west", "east")[change_id % 2],
                write_time + offset,
                body,
            )
        )
    injection_bodies = make_json_injection_bodies(
        make_json_body(
            "9", name='"TP-0"', sensed=f'"{conflicting_message[2].isoformat()}"'
        )
    )
    rows += [
        (200 + n, SKEWED_SENSOR[0], "north", write_time + DAY, body)
        for n, body in enumerate(injection_bodies)
    ]
    return rows + rows[::3]


def build_tables() -> dict[str, list[tuple]]:
    rng = random.Random(5)
    messages = _generate_messages(rng)
    lines = [
        (f"gw/{n % 3}.csv", n + 1, BOUNDARY_TIMES[n % 3], text)
        for n, (text, _) in enumerate(CSV_LINE_CASES * 2)
    ]
    reading_arrays = [
        None,
        [],
        [None],
        *(
            [number(v) for v in _generate_readings(rng, n)]
            for n in (1, 59, 60, 60, 60, 61, 3600)
        ),
    ]
    return {
        "sensors": messages,
        "sensor_master": [
            *SENSORS[:4],
            SENSORS[1],
            *SENSORS[5:],
            (None, "TP-7"),
            (-3, None),
            (None, None),
            (99, "X"),
        ],
        "sensor_arrays": [
            (row[0], row[2], row[3], rng.choice(reading_arrays))
            for row in messages[::2]
        ],
        "landing_lines": lines + lines[::4],
        "change_feed": _generate_changes(messages),
        "minute_history": _generate_history(rng, "2024-12-25 20:00", MINUTE, 300),
        "hour_history": [
            *_generate_history(rng, "2024-11-02", HOUR, 700),
            *_generate_history(rng, "2024-12-16 20:00", HOUR, 60),
        ],
        "day_history": _generate_history(rng, "2024-08-20", DAY, 70),
        "rollup_progress": [
            ("minute", utc("2024-12-28 23:50:30")),
            ("hour", utc("2024-12-25 20:30")),
            ("hour", utc("2020-01-01")),
            ("day", utc("2025-01-01")),
            ("Week", utc("2024-10-06")),
        ],
        "chart_series": _generate_series(rng),
        "dashboard_requests": _generate_requests(rng),
    }
