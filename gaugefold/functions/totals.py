"""Mergeable partial aggregates ("totals") and the exact mean computed from them.

Totals are the columns ``value_sum``, ``value_count``, ``min_value``, ``max_value`` and
``source_rows``; Spark prunes any that a job does not use. All support map-side aggregation, so even
a heavily skewed sensor contributes only one row per task and group to the shuffle.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from gaugefold.functions.readings import (
    max_reading,
    min_reading,
    list_count,
    list_sum,
    reading_count,
    reading_sum,
)
from gaugefold.schemas import READING, READING_SUM, ROLLUP_VALUES

_MERGE_FUNCTIONS = {
    "value_sum": F.sum,
    "value_count": F.sum,
    "min_value": F.min,
    "max_value": F.max,
    "source_rows": F.sum,
}


def exact_mean(total: Column, count: Column) -> Column:
    """Return ``total / count`` rounded half away from zero to a reading's four decimal places.

    Spark's ``avg`` rounds to eight decimal places first, which can cause double-rounding errors in groups of
    10,000 values or more. This quotient keeps 18 decimal places, enough for groups of 10**13 values.
    """
    quotient = F.try_divide(
        total.cast(DecimalType(24, READING.scale)), count.cast("long")
    )
    return F.when(count == 1, total.cast(READING)).otherwise(quotient.cast(READING))


def _build_row_totals(
    total: Column, count: Column, min_value: Column, max_value: Column
) -> dict[str, Column]:
    return dict(zip(_MERGE_FUNCTIONS, (total, count, min_value, max_value, F.lit(1))))


def message_row_totals() -> dict[str, Column]:
    """Return the totals for one wide-format message."""
    return _build_row_totals(
        reading_sum(), reading_count(), min_reading(), max_reading()
    )


def rollup_row_totals() -> dict[str, Column]:
    """Return the totals for one rollup row, counting its average as a single value."""
    avg_value, min_value, max_value = map(F.col, ROLLUP_VALUES)
    return _build_row_totals(
        avg_value, avg_value.isNotNull().cast("int"), min_value, max_value
    )


def _aggregate_totals(row_totals: dict[str, Column]) -> list[Column]:
    return [
        _MERGE_FUNCTIONS[name](value).alias(name) for name, value in row_totals.items()
    ]


def reading_totals() -> list[Column]:
    """Return aggregate expressions over the readings of wide-format messages."""
    return _aggregate_totals(message_row_totals())


def list_totals() -> list[Column]:
    """Return aggregate expressions over array-format messages, whose ``readings`` may have any length or be null."""
    return _aggregate_totals(
        _build_row_totals(
            list_sum(), list_count(), F.array_min("readings"), F.array_max("readings")
        )
    )


def rollup_totals() -> list[Column]:
    """Return aggregate expressions over rollup rows."""
    return _aggregate_totals(rollup_row_totals())


def merge_totals() -> list[Column]:
    """Return aggregate expressions that merge existing totals."""
    return [
        merge_func(name).alias(name) for name, merge_func in _MERGE_FUNCTIONS.items()
    ]


def mean_of_totals() -> Column:
    """Return the exact mean for a row of totals, or null if its value count is zero."""
    return exact_mean(F.col("value_sum"), F.col("value_count"))


def count_and_sum_columns() -> list[Column]:
    """Return ``reading_count`` and ``reading_sum`` for a row of totals. The sum is null if there are no readings."""
    count = F.zeroifnull("value_count")
    return [
        count.alias("reading_count"),
        F.when(count > 0, F.col("value_sum")).cast(READING_SUM).alias("reading_sum"),
    ]


def rollup_values() -> list[Column]:
    """Return ``avg_value``, ``min_value`` and ``max_value`` for a row of totals."""
    return [mean_of_totals().alias("avg_value"), F.col("min_value"), F.col("max_value")]
