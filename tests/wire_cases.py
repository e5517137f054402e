"""CSV line and JSON body test cases, each paired with its expected rejection reason (None if valid).

All inputs are synthetic, and most are intentionally malformed.
"""

import json


def make_csv_line(
    *readings: str,
    sensor_id="7",
    name="TP-7",
    sensed="2024-12-27 23:53:00+09",
    ingested=None,
) -> str:
    padding = [""] * (60 - len(readings))
    return ",".join(
        [
            sensor_id,
            name,
            sensed,
            ingested or "2024-12-27 14:54:12.4+00",
            *readings,
            *padding,
        ]
    )


CSV_LINE_CASES = [
    (
        make_csv_line(
            "21.5",
            "",
            "-0.00005",
            "0.00004",
            "1e2",
            "2.5E-3",
            ".5",
            "5.",
            "+3",
            '"4.25"',
        ),
        None,
    ),
    (make_csv_line("999999.9999", "-999999.99994", "1e-40"), None),
    (make_csv_line(name='"a,""b"" "'), None),
    (make_csv_line(name=" 温度-🌡️ "), None),
    (make_csv_line(name="😀" * 16), None),
    (make_csv_line(sensor_id="-9223372036854775808"), None),
    (
        make_csv_line(sensor_id='"12"', sensed='"1970-01-01 00:00:00.000001+05:30"'),
        None,
    ),
    (make_csv_line(sensed="2024-02-29 00:00:30.5-08"), None),
    (make_csv_line("1", sensed="0001-01-01 00:00:00+00"), None),
    (make_csv_line("2", sensed="1582-10-10 12:00:00+00"), None),
    (make_csv_line("3", sensed="9999-12-31 23:59:59.999999+00"), None),
    ("", "field_count"),
    (make_csv_line()[:-1], "field_count"),
    (make_csv_line() + ",", "field_count"),
    (make_csv_line(name='"never closed'), "field_count"),
    ("x" * 50_000, "field_count"),
    (make_csv_line(sensor_id=""), "missing_key"),
    (make_csv_line(name='""'), "missing_key"),
    (make_csv_line("ERR", sensor_id="x", sensed=""), "missing_key"),
    (
        make_csv_line(sensor_id="sensor_id", name="sensor_name", sensed="sensed_time"),
        "bad_id",
    ),
    (make_csv_line(sensor_id="9223372036854775808"), "bad_id"),
    (make_csv_line(sensor_id=" 7"), "bad_id"),
    (make_csv_line(sensor_id="7.0"), "bad_id"),
    (make_csv_line(name="n" * 17, sensed="soon"), "long_name"),
    (make_csv_line(sensed="2024-12-27 23:53:00"), "bad_time"),
    (make_csv_line(sensed="2024-12-27T23:53:00+00"), "bad_time"),
    (make_csv_line(sensed="2023-02-29 00:00:00+00"), "bad_time"),
    (make_csv_line(sensed="2024-12-27 24:00:00+00"), "bad_time"),
    (make_csv_line("ERR", ingested="2024-12-27 23:53:00.1234567+00"), "bad_time"),
    (make_csv_line("1000000", "ERR"), "bad_number"),
    (make_csv_line("NaN"), "bad_number"),
    (make_csv_line("Infinity"), "bad_number"),
    (make_csv_line(" 1"), "bad_number"),
    (make_csv_line('"1,000"'), "bad_number"),
    (make_csv_line("1e"), "bad_number"),
    (make_csv_line("."), "bad_number"),
    (make_csv_line("999999.99995"), "overflow"),
    (make_csv_line("-1e6"), "overflow"),
    (make_csv_line("1e400"), "overflow"),
]


def make_json_body(
    *readings: str,
    name='"TP-7"',
    sensed='"2024-12-29T08:32:00-05:00"',
    count=60,
    extra="",
) -> str:
    padded_readings = [*readings, *["null"] * (count - len(readings))]
    return f'{{{extra}"sensor_name":{name},"sensed_time":{sensed},"readings":[{",".join(padded_readings)}]}}'


def make_json_injection_bodies(valid_body: str) -> list[str]:
    """Return malformed bodies that contain a valid body and would parse if interpolated into a larger JSON document."""
    suffixes = (
        ',"x":1',
        ',"whole":true} junk',
        ",true] junk",
        ',{"seal":""}] junk',
        f",{valid_body}",
    )
    return [f'1,"message":{valid_body}', *(valid_body + suffix for suffix in suffixes)]


JSON_BODY_CASES = [
    (make_json_body("12e-1", "null", extra='"a \\"1e5\\\\":["-2", -3e0], '), None),
    (
        make_json_body(
            "21.5", "null", "-0.00005", "1e2", "2.5E-3", "999999.9999", "7", "1e-40"
        ),
        None,
    ),
    (
        make_json_body(
            sensed='"2024-12-29T13:32:00.25Z"', extra='"note":{"readings":[1]}, '
        ),
        None,
    ),
    (
        " "
        + json.dumps(
            json.loads(make_json_body("1", name='"\\u6e29,\\"x\\""')), indent=2
        )
        + "\n",
        None,
    ),
    (None, "bad_json"),
    ("", "bad_json"),
    ("null", "bad_json"),
    (make_json_body()[:-2], "bad_json"),
    (make_json_body() + "}", "bad_json"),
    (make_json_body() + " trailing", "bad_json"),
    (f"[{make_json_body()}]", "bad_json"),
    *((body, "bad_json") for body in make_json_injection_bodies(make_json_body("9"))),
    (make_json_body().replace('"', "'"), "bad_json"),
    (make_json_body(extra='"note":oops,'), "bad_json"),
    (make_json_body(extra='"note":[1,,2],'), "bad_json"),
    (make_json_body()[:-1] + ',"note":{"a":oops}}', "bad_json"),
    (make_json_body(name="12"), "bad_name"),
    (make_json_body(name="null"), "bad_name"),
    (make_json_body(name='""'), "bad_name"),
    (make_json_body(name=json.dumps("n" * 17)), "bad_name"),
    (make_json_body(sensed='"2024-12-29T08:32:00"'), "bad_time"),
    (make_json_body(sensed='"2024-02-30T08:32:00Z"'), "bad_time"),
    (make_json_body(sensed="1735461120"), "bad_time"),
    (make_json_body('"21.5"'), "bad_number"),
    (make_json_body("NaN"), "bad_number"),
    (make_json_body("true"), "bad_number"),
    (make_json_body("[1]"), "bad_number"),
    (make_json_body().replace("readings", "values"), "bad_number"),
    (make_json_body(count=0), "reading_count"),
    (make_json_body(count=59), "reading_count"),
    (make_json_body(count=61), "reading_count"),
    (make_json_body("999999.99995"), "overflow"),
    (make_json_body("-1e6"), "overflow"),
]
