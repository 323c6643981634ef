"""Evaluate fixed-interval cron schedules using minute-number arithmetic.

A *cadence* is a struct describing a schedule whose ticks repeat every ``cycle`` minutes (an hour
or a day). The first tick is ``offset`` minutes into the cycle, and the rest follow every ``step``
minutes.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_extract, sequence, struct, when

from tallyhouse.functions.times import (
    MINUTES_PER_DAY,
    MINUTES_PER_HOUR,
    floor_to_tick_minute,
)


def cadence(cron: Column) -> Column:
    """Parse a cron expression into a cadence struct, or null if it is unsupported.

    Supports ``* * * * *``, ``*/N * * * *``, ``M * * * *`` and ``M H * * *``.
    """

    def extract_int(pattern: str) -> Column:
        return regexp_extract(cron, rf"^{pattern} \* \* \*\z", 1).try_cast("int")

    step = when(cron == "* * * * *", 1).otherwise(extract_int(r"\*/(\d\d?) \*"))
    hourly_minute = extract_int(r"(\d\d?) \*")
    daily_minute = extract_int(r"(\d\d?) \d\d?")
    daily_hour = extract_int(r"\d\d? (\d\d?)")
    minute_of_day = daily_hour * MINUTES_PER_HOUR + daily_minute
    return (
        when(step.between(1, 59), _build_cadence_struct(MINUTES_PER_HOUR, 0, step))
        .when(
            hourly_minute <= 59,
            _build_cadence_struct(MINUTES_PER_HOUR, hourly_minute, MINUTES_PER_HOUR),
        )
        .when(
            (daily_minute <= 59) & (daily_hour <= 23),
            _build_cadence_struct(MINUTES_PER_DAY, minute_of_day, MINUTES_PER_DAY),
        )
    )


def latest_schedule_tick(minute: Column, schedule: Column) -> Column:
    """Return the minute number of the schedule's latest tick at or before ``minute``."""
    cycle_start = floor_to_tick_minute(minute, schedule["cycle"], schedule["offset"])
    return floor_to_tick_minute(minute, schedule["step"], cycle_start)


def schedule_cycle_ticks(cycle_start: Column, schedule: Column) -> Column:
    """Return the minute numbers of all ticks in the cycle whose first tick is ``cycle_start``."""
    return sequence(cycle_start, cycle_start + schedule["cycle"] - 1, schedule["step"])


def _build_cadence_struct(
    cycle: int, offset: Column | int, step: Column | int
) -> Column:
    fields = {"cycle": cycle, "offset": offset, "step": step}
    return struct(
        *(lit(value).cast("long").alias(name) for name, value in fields.items())
    )
