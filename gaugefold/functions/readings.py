"""Column expressions over the 60 readings of a message.

The expressions are unrolled column by column, so they compile to straight-line code that runs close to
scan speed. Exploding the readings into rows or reducing an array with ``aggregate`` takes two to three
times as long.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from gaugefold.schemas import READING, READINGS_PER_MESSAGE, SECOND_COLUMNS

# A tick is the smallest increment of a reading. Integer ticks allow exact fixed-point arithmetic.
TICKS_PER_UNIT = 10**READING.scale


def pack_readings(messages_df: DataFrame) -> DataFrame:
    """Replace ``sec_00`` .. ``sec_59`` with one ``readings`` array, preserving null positions."""
    other_columns = [name for name in messages_df.columns if name not in SECOND_COLUMNS]
    return messages_df.selectExpr(
        *other_columns, f"array({', '.join(SECOND_COLUMNS)}) AS readings"
    )


def unpack_readings(messages_df: DataFrame) -> DataFrame:
    """Replace ``readings`` with ``sec_00`` .. ``sec_59``, padding short or null arrays with nulls."""
    other_columns = [name for name in messages_df.columns if name != "readings"]
    reading_exprs = [
        f"get(readings, {second}) AS {name}"
        for second, name in enumerate(SECOND_COLUMNS)
    ]
    return messages_df.selectExpr(*other_columns, *reading_exprs)


def render_per_second_sql(template: str, first: int = 0) -> list[str]:
    """Render a SQL ``template`` for each second, substituting ``{second}``, ``{reading}`` and ``{previous}``."""
    return [
        template.format(
            second=second,
            reading=SECOND_COLUMNS[second],
            previous=SECOND_COLUMNS[second - 1],
        )
        for second in range(first, READINGS_PER_MESSAGE)
    ]


def _combine_balanced(operator: str, terms: list[str]) -> str:
    """Combine terms in a balanced tree. Decimal precision grows one digit per level, so a sum still fits in a long."""
    if len(terms) == 1:
        return terms[0]
    middle = len(terms) // 2
    return f"({_combine_balanced(operator, terms[:middle])} {operator} {_combine_balanced(operator, terms[middle:])})"


def sum_over_seconds(template: str, first: int = 0) -> Column:
    """Sum a `render_per_second_sql` template over the seconds of one message."""
    return F.expr(_combine_balanced("+", render_per_second_sql(template, first)))


def seconds_mask() -> Column:
    """Return a bitmask of the seconds in a message that have a non-null reading."""
    return F.expr(
        _combine_balanced(
            "|",
            render_per_second_sql("if({reading} IS NULL, 0L, shiftleft(1L, {second}))"),
        )
    )


def reading_count() -> Column:
    """Count the non-null readings in a message."""
    return F.bit_count(seconds_mask())


def reading_sum() -> Column:
    """Return the exact sum of a message's readings, or zero if it has none."""
    return sum_over_seconds(
        f"coalesce({{reading}}, cast(0 AS {READING.simpleString()}))"
    )


def min_reading() -> Column:
    """Return a message's minimum reading, or null if it has none."""
    return F.expr(f"least({', '.join(SECOND_COLUMNS)})")


def max_reading() -> Column:
    """Return a message's maximum reading, or null if it has none."""
    return F.expr(f"greatest({', '.join(SECOND_COLUMNS)})")


def last_reading() -> Column:
    """Return a message's latest non-null reading."""
    return F.expr(f"coalesce({', '.join(reversed(SECOND_COLUMNS))})")


def list_count(readings: Column | str = "readings") -> Column:
    """Count the non-null elements in a readings array of any length."""
    return F.zeroifnull(F.array_size(F.array_compact(readings)))


def list_sum(readings: Column | str = "readings") -> Column:
    """Return the exact sum of a readings array of any length, using Spark's widest long-backed decimal type."""
    sum_type = DecimalType(18, READING.scale)
    zero = F.lit(0).cast(sum_type)
    return F.aggregate(
        F.array_compact(readings), zero, lambda acc, x: (acc + x).cast(sum_type)
    )


def ticks_sql(reading: str) -> str:
    """Return SQL that converts a reading to ticks. Casting through double is lossless for ten digits."""
    return f"bigint(rint(double({reading}) * {TICKS_PER_UNIT}))"


def to_ticks(column: str) -> Column:
    """Convert a reading to an integer number of ticks."""
    return F.expr(ticks_sql(column))


def from_ticks(ticks: Column | str) -> Column:
    """Convert an integer number of ticks to a reading."""
    decimal_ticks = (F.col(ticks) if isinstance(ticks, str) else ticks).cast(
        DecimalType(READING.precision, 0)
    )
    return (decimal_ticks * F.lit(Decimal(1) / TICKS_PER_UNIT)).cast(READING)
