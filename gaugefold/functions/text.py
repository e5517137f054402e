"""Column expressions for parsing, validating and formatting names, numbers, timestamps and sizes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gaugefold.functions.times import MIN_TIMESTAMP, MAX_TIMESTAMP, floor_div, instant
from gaugefold.schemas import MAX_NAME_LENGTH, READING

_NUMBER_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"

# Size units in powers of 1024, and the threshold for switching to the next unit.
SIZE_UNITS = ("bytes", "kB", "MB", "GB", "TB")
SIZE_UNIT_LIMIT = 10240


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches a regular expression."""
    return text.rlike(rf"\A(?:{pattern})\z")


def sensor_family(name: Column | str) -> Column:
    """Return the prefix before a name's first hyphen, or the full name if it has none."""
    return F.substring_index(name, "-", 1)


def is_storable_name(name: Column | str) -> Column:
    """Check whether a name is non-empty and within the raw table's length limit."""
    return F.length(name).between(1, MAX_NAME_LENGTH)


def are_numbers(fields: Column, expected_count: int) -> Column:
    """Check whether an array has ``expected_count`` strings, each empty or a finite decimal without whitespace."""
    return is_full_match(
        F.concat(F.array_join(fields, ","), F.lit(",")),
        f"(?:(?:{_NUMBER_PATTERN})?+,){{{expected_count}}}+",
    )


def _parse_plain_decimal(text: Column) -> Column:
    return F.when(text != "", text.try_cast(READING))


def _parse_scientific_decimal(text: Column) -> Column:
    """Vanishing numbers become zero directly: rescaling ``1e-999999999`` would exhaust the memory."""
    is_near_zero = (text != "") & (F.abs(text.try_cast("double")) < 1e-6)
    return F.when(is_near_zero, F.lit(0).cast(READING)).otherwise(
        _parse_plain_decimal(text)
    )


def parse_readings(fields: Column, raw_text: Column) -> Column:
    """Parse ``fields`` split from ``raw_text``, rounding half away from zero; null if empty or out of range."""
    has_exponent = raw_text.rlike(r"[eE](?<=[\d.].)")
    return F.when(
        has_exponent, F.transform(fields, _parse_scientific_decimal)
    ).otherwise(F.transform(fields, _parse_plain_decimal))


def parse_timestamp(text: Column, pattern: str) -> Column:
    """Parse a timestamp, returning null if it does not match the regex ``pattern``, is invalid or is out of range."""
    timestamp = F.when(is_full_match(text, pattern), text.try_cast("timestamp"))
    return F.when(
        timestamp.between(instant(MIN_TIMESTAMP), instant(MAX_TIMESTAMP)), timestamp
    )


def size_text(size_bytes: Column) -> Column:
    """Format a byte count, e.g. ``12 MB``, in the smallest unit that keeps the value below `SIZE_UNIT_LIMIT`."""
    candidates = []
    for power, unit in enumerate(SIZE_UNITS):
        scale = 1024**power
        scaled_size = floor_div(size_bytes + scale // 2, scale)
        fits_unit = (scaled_size < SIZE_UNIT_LIMIT) | F.lit(unit == SIZE_UNITS[-1])
        candidates.append(F.when(fits_unit, F.concat_ws(" ", scaled_size, F.lit(unit))))
    return F.coalesce(*candidates)
