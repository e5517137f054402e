"""Tests for rounding, time buckets, size formatting and session helpers."""

import math
from datetime import date, timedelta
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from gaugefold.functions.readings import from_ticks, to_ticks
from gaugefold.functions.text import size_text
from gaugefold.functions.times import DAY, HOUR, MINUTE, WEEK, day_of_week, instant, utc
from gaugefold.functions.totals import exact_mean
from gaugefold.operators.ranks import exact_quantiles
from gaugefold.session import holding
from tests.rows import collect_sorted


def evaluate(spark, *columns):
    return collect_sorted(
        spark.range(1).select(
            *(column.alias(f"c{n}") for n, column in enumerate(columns))
        )
    )[0]


@pytest.mark.parametrize(
    ("total", "count", "expected"),
    [
        ("0.0001", 2, "0.0001"),
        ("-0.0001", 2, "-0.0001"),
        ("0.9999", 19_999, "0.0000"),
        ("49999999.9999", 10**12, "0.0000"),
        ("999999999900000000", 10**12, "999999.9999"),
    ],
)
def test_mean_is_rounded_once_and_half_away_from_zero(spark, total, count, expected):
    assert evaluate(spark, exact_mean(F.lit(Decimal(total)), F.lit(count))) == (
        Decimal(expected),
    )


def test_mean_is_null_when_count_is_zero(spark):
    assert evaluate(spark, exact_mean(F.lit(Decimal(0)), F.lit(0))) == (None,)


def test_ticks_round_trip_over_full_range(spark):
    ticks = spark.range(-(10**10) + 1, 10**10, 99_991).withColumn(
        "reading", from_ticks("id")
    )
    assert ticks.filter(~to_ticks("reading").eqNullSafe(F.col("id"))).isEmpty()


@pytest.mark.parametrize(
    ("grain", "time", "start"),
    [
        (MINUTE, "1969-12-31 23:59:59.999999", "1969-12-31 23:59"),
        (HOUR, "2024-11-03 04:30", "2024-11-03 04:00"),
        (DAY, "2025-01-01 00:00+09:00", "2024-12-31"),
        (WEEK, "2025-01-04 23:59:59.999999", "2024-12-29"),
        (WEEK, "2025-01-05", "2025-01-05"),
        (WEEK, "1970-01-01", "1969-12-28"),
    ],
)
def test_buckets_are_utc_and_weeks_start_on_sunday(spark, grain, time, start):
    assert grain.floor(utc(time)) == utc(start)
    column = instant(utc(time))
    assert evaluate(spark, grain.start(column), grain.date(column)) == (
        utc(start),
        date.fromisoformat(start[:10]),
    )


def test_day_of_week_starts_at_zero_on_sunday(spark):
    days = (instant(utc("2025-01-05") + timedelta(days=n)) for n in range(7))
    assert evaluate(spark, *map(day_of_week, days)) == tuple(range(7))


def test_format_size_uses_smallest_unit_with_value_below_10240(spark):
    expected = {
        0: "0 bytes",
        10239: "10239 bytes",
        10240: "10 kB",
        10752: "11 kB",
        10485247: "10239 kB",
        10485248: "10 MB",
        2**60: "1048576 TB",
    }
    assert evaluate(
        spark, *(size_text(F.lit(size).cast("long")) for size in expected)
    ) == tuple(expected.values())


@pytest.mark.parametrize("bin_bits", [0, 3, 16])
def test_exact_quantiles_match_sorted_list_reference(spark, bin_bits):
    df = spark.range(1000).select(
        (F.col("id") % 3).alias("key"), (F.hash("id") % 50).cast("long").alias("v")
    )
    quantiles = {"low": Fraction(1, 100), "middle": Fraction(1, 2), "top": Fraction(1)}
    groups = [
        [value for key, value in collect_sorted(df) if key == group_key]
        for group_key in range(3)
    ]
    expected = [
        (
            key,
            len(values),
            *(values[math.ceil(q * len(values)) - 1] for q in quantiles.values()),
        )
        for key, values in enumerate(groups)
    ]
    assert (
        collect_sorted(exact_quantiles(df, ["key"], F.col("v"), quantiles, bin_bits))
        == expected
    )


def test_session_config_is_restored_when_last_context_exits(spark):
    key = "spark.sql.parquet.outputTimestampType"
    with holding(spark, {key: "TIMESTAMP_MICROS"}):
        with holding(spark, {key: "TIMESTAMP_MICROS"}):
            pass
        assert spark.conf.get(key) == "TIMESTAMP_MICROS"
    assert spark.conf.get(key, None) is None
