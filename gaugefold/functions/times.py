"""UTC time buckets and time ranges.

All calculations use microseconds since the epoch, so results are independent of the session and
system time zones.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MIN_TIMESTAMP = datetime.min.replace(tzinfo=UTC)
MAX_TIMESTAMP = datetime.max.replace(tzinfo=UTC)
MICROSECOND = timedelta(microseconds=1)

# Range bounds in interval notation: square brackets are inclusive, parentheses are exclusive.
RANGE_BOUNDS = ("[)", "(]", "[]", "()")


def utc(text: str) -> datetime:
    """Parse an ISO 8601 timestamp to a UTC datetime, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed.astimezone(UTC) if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def start_of_day(day: date) -> datetime:
    """Return the start of the given day in UTC."""
    return datetime.combine(day, time(), UTC)


def to_micros(moment: datetime) -> int:
    """Convert a datetime to microseconds since the epoch."""
    return (moment - EPOCH) // MICROSECOND


def from_micros(micros: int) -> datetime:
    """Convert microseconds since the epoch to a UTC datetime."""
    return EPOCH + micros * MICROSECOND


def instant(moment: datetime | None) -> Column:
    """Return a timestamp literal. Comparisons against it are pushed down to the Parquet reader."""
    return F.timestamp_micros(F.lit(to_micros(moment) if moment else None).cast("long"))


def shift_timestamp(times: Column | str, offset: timedelta) -> Column:
    """Shift ``times`` by an exact duration, regardless of daylight saving in the session time zone."""
    return F.timestamp_micros(F.unix_micros(times) + offset // MICROSECOND)


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, rounding toward negative infinity."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def elapsed(start: Column | str, end: Column | str, unit: timedelta) -> Column:
    """Return ``end`` minus ``start`` in the given unit, rounded down."""
    return floor_div(F.unix_micros(end) - F.unix_micros(start), unit // MICROSECOND)


@dataclass(frozen=True)
class Grain:
    """A time granularity: contiguous fixed-length buckets aligned to ``origin``."""

    name: str
    length: timedelta
    origin: datetime = EPOCH

    @property
    def micros(self) -> int:
        return self.length // MICROSECOND

    def start(self, times: Column | str) -> Column:
        """Truncate each timestamp to the start of its bucket."""
        micros = F.unix_micros(times)
        return F.timestamp_micros(
            micros - F.pmod(micros - to_micros(self.origin), self.micros)
        )

    def end(self, times: Column | str) -> Column:
        return shift_timestamp(self.start(times), self.length)

    def next_start(self, times: Column | str) -> Column:
        """Return the first bucket boundary at or after each timestamp."""
        return self.end(shift_timestamp(times, -MICROSECOND))

    def number(self, times: Column | str) -> Column:
        """Return each timestamp's bucket index relative to the origin."""
        return floor_div(F.unix_micros(times) - to_micros(self.origin), self.micros)

    def start_of_number(self, bucket_index: Column) -> Column:
        return F.timestamp_micros(
            bucket_index.cast("long") * self.micros + to_micros(self.origin)
        )

    def date(self, times: Column | str) -> Column:
        """Return the UTC start date of each timestamp's bucket."""
        first_day_timestamp = times if self.length <= DAY.length else self.start(times)
        return F.date_from_unix_date(DAY.number(first_day_timestamp).cast("int"))

    def floor(self, moment: datetime) -> datetime:
        """Truncate a datetime to its bucket start, clamped to `MIN_TIMESTAMP` if the bucket begins earlier."""
        return moment - min(
            (moment - self.origin) % self.length, moment - MIN_TIMESTAMP
        )

    def ceil(self, moment: datetime) -> datetime:
        return self.origin - (self.origin - moment) // self.length * self.length


SECOND = Grain("second", timedelta(seconds=1))
MINUTE = Grain("minute", timedelta(minutes=1))
HOUR = Grain("hour", timedelta(hours=1))
DAY = Grain("day", timedelta(days=1))
# Weeks start on Sunday; 1970-01-04 was a Sunday.
WEEK = Grain("week", timedelta(weeks=1), origin=utc("1970-01-04"))

ROLLUP_GRAINS = (MINUTE, HOUR, DAY, WEEK)


def day_of_week(times: Column | str) -> Column:
    """Return the UTC day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return elapsed(WEEK.start(times), times, DAY.length).cast("int")


def hour_of_day(times: Column | str) -> Column:
    """Return the UTC hour, from 0 to 23."""
    return F.pmod(HOUR.number(times), 24).cast("int")


def between(column: str, start: datetime | None, end: datetime | None) -> Column:
    """Build ``start <= column < end`` directly on the column to allow predicate pushdown. None means unbounded."""
    condition = F.lit(True)
    if start is not None:
        condition &= F.col(column) >= instant(start)
    if end is not None:
        condition &= F.col(column) < instant(end)
    return condition


def time_range_pushdown_filter(column: str, min_micros: int, max_micros: int) -> Column:
    """Build a pushdown filter that covers at least ``min_micros`` to ``max_micros``, inclusive.

    Bounds before 1970 are never emitted. Spark converts bounds through the Julian calendar when pushing them
    to Parquet. Some dates are missing from that calendar, so rows given those dates by a faulty clock would
    be skipped.
    """
    predicates = [
        "true",
        *[f"{column} >= timestamp_micros({min_micros})"] * (min_micros >= 0),
    ]
    predicates += [f"{column} <= timestamp_micros({max(max_micros, 0)})"] * (
        max_micros <= to_micros(MAX_TIMESTAMP)
    )
    return F.expr(" AND ".join(predicates))


def is_one_of(column: Column | str, dates: Iterable[date]) -> Column:
    """Apply ``isin`` to dates of any year, using epoch days to avoid the Julian conversion of date literals."""
    return F.unix_date(column).isin([(day - EPOCH.date()).days for day in dates])


def in_buckets(column: str, grain: Grain, start_dates: Iterable[date]) -> Column:
    """Check whether a timestamp falls in a day or week bucket that begins on one of ``start_dates``."""
    start_dates = sorted(start_dates)
    if not start_dates:
        return F.lit(False)
    min_micros = to_micros(start_of_day(start_dates[0]))
    max_micros = to_micros(start_of_day(start_dates[-1])) + grain.micros - 1
    return time_range_pushdown_filter(column, min_micros, max_micros) & is_one_of(
        grain.date(column), start_dates
    )


def to_half_open_range(
    start: Column, end: Column, bounds: Column
) -> tuple[Column, Column]:
    """Normalize a range with any of the `RANGE_BOUNDS` to ``[start, end)`` in epoch microseconds.

    An unbounded (null) endpoint stays null.
    """
    start_micros = F.unix_micros(start) + bounds.startswith("(").cast("long")
    end_micros = F.unix_micros(end) + bounds.endswith("]").cast("long")
    return start_micros, end_micros
