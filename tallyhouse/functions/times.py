"""Helpers for dates, event timestamps and schedule ticks.

Timestamps are timezone-naive and represent UTC. Only addition and subtraction are used on them,
because ``date_trunc``, ``timestampdiff`` and ``unix_seconds`` depend on the session time zone.
"""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    datediff,
    expr,
    lit,
    month,
    pmod,
    when,
    year,
)

MINUTES_PER_HOUR = 60
MINUTES_PER_DAY = 24 * MINUTES_PER_HOUR

_DATE_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[ T]\d\d:\d\d:[0-5]\d(?:\.\d{1,6})?"
_EPOCH_SQL = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def to_naive_utc(timestamp: datetime) -> datetime:
    """Convert a timezone-aware datetime to naive UTC. Naive values are returned unchanged."""
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return to_naive_utc(datetime.now(UTC))


def utc_today() -> date:
    """Return the current UTC date."""
    return utc_now().date()


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. Plain ``F.lit`` would apply the local time zone."""
    return lit(to_naive_utc(timestamp).isoformat()).cast("timestamp_ntz")


def calendar_day(day: date) -> Column:
    """Build a date literal. ``F.lit`` fails on years before 1000."""
    return expr(f"DATE '{day.isoformat()}'")


def minute_interval(minutes: Column | int) -> Column:
    """Build an interval of the given number of minutes."""
    return expr("INTERVAL 1 MINUTE") * minutes


def read_day(text: Column) -> Column:
    """Parse a strict ``YYYY-MM-DD`` date, returning null if it is invalid.

    A plain cast would also accept ``2024-1`` or surrounding whitespace.
    """
    return when(text.rlike(_DATE_PATTERN + r"\z"), text.try_cast("date"))


def read_time(text: Column) -> Column:
    """Parse a timestamp strictly, returning null if it is invalid.

    Expects ``YYYY-MM-DD``, a space or ``T``, then ``HH:MM:SS`` with up to six fractional digits.
    """
    return when(
        text.rlike(_DATE_PATTERN + _TIME_PATTERN + r"\z"),
        text.try_cast("timestamp_ntz"),
    )


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of days from ``start`` to ``end``; negative if ``end`` is earlier."""
    return datediff(end, start).cast("long")


def days_since_sql(column: str) -> str:
    """Build a SQL expression for the days from a date column to the UTC date at query time."""
    return f"unix_seconds(current_timestamp()) div {MINUTES_PER_DAY * 60} - unix_date({column})"


def month_number(day: Column | str) -> Column:
    """Return a sequential calendar month index for computing month differences."""
    return year(day) * 12 + month(day)


def minute_number(timestamp: Column) -> Column:
    """Return the whole minutes since 0001-01-01, so every midnight is a multiple of 1440."""
    seconds = (timestamp - expr(_EPOCH_SQL)).cast("long")
    return call_function("div", seconds, lit(60))


def minute_number_to_timestamp(minute: Column) -> Column:
    """Convert a :func:`minute_number` to the timestamp at the start of that minute."""
    return expr(_EPOCH_SQL) + minute_interval(minute)


def floor_to_tick_minute(
    minute: Column, period: Column | int, offset: Column | int = 0
) -> Column:
    """Round ``minute`` down to a value that is ``offset`` past a multiple of ``period``."""
    return minute - pmod(minute - offset, lit(period))


def floor_to_tick(timestamp: Column, period: Column | int) -> Column:
    """Round ``timestamp`` down to a tick, with ticks every ``period`` minutes from midnight."""
    return minute_number_to_timestamp(
        floor_to_tick_minute(minute_number(timestamp), period)
    )
