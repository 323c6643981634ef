"""Exact monetary arithmetic. Only averages are converted to floating point.

Tables store amounts as decimals. Large sums use integer cents, which is several times faster and
supports totals of over 90 quadrillion.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, signum, try_divide, when

AMOUNT_TYPE = "decimal(10,2)"
TOTAL_TYPE = "decimal(38,2)"
CENT = Decimal("0.01")

_AMOUNT_OVERFLOW_THRESHOLD = 99_999_999.995


def to_amount(value: Column) -> Column:
    """Cast an integer or decimal to ``AMOUNT_TYPE``; null at a magnitude of 100 million or more."""
    return value.try_cast(AMOUNT_TYPE)


def round_to_amount(number: Column) -> Column:
    """Round a double's decimal representation to cents, half away from zero; null on overflow.

    For example, 1.005 rounds to 1.01 even though its binary value is slightly lower. Comparing
    against the half-cent boundary as a double avoids the per-value string conversion of a cast.
    """
    abs_value = F.abs(number)
    floor_cents = floor(abs_value * 100).cast("double")
    rounded_cents = signum(number) * (
        floor_cents + (abs_value >= (floor_cents + 0.5) / 100).cast("int")
    )
    valid_cents = when(abs_value < _AMOUNT_OVERFLOW_THRESHOLD, rounded_cents).cast(
        "long"
    )
    return (valid_cents * CENT).cast(AMOUNT_TYPE)


def to_cents(amount: Column | str) -> Column:
    """Convert an amount to integer cents."""
    return ((col(amount) if isinstance(amount, str) else amount) * 100).cast("long")


def from_cents(cents: Column, multiplier: Column | int = 1) -> Column:
    """Convert ``cents * multiplier`` to a decimal total. The product may exceed 64 bits."""
    return (cents * CENT * multiplier).cast(TOTAL_TYPE)


def total(amount: Column | str) -> Column:
    """Sum the non-null amounts in a group, returning null if there are none."""
    return from_cents(F.sum(to_cents(amount)))


def total_or_zero(amount: Column) -> Column:
    """Cast an amount to ``TOTAL_TYPE``, treating null as zero spend."""
    return coalesce(amount, lit(0)).cast(TOTAL_TYPE)


def mean(exact_sum: Column, count: Column) -> Column:
    """Divide an exact sum by its count, so the mean does not depend on row order."""
    return try_divide(exact_sum.cast("double"), count)


def two_decimals(number: Column) -> Column:
    """Round a double's binary value to two decimals: 23/40 is just below 0.575 and gives 0.57."""
    return F.round(number * 100) / 100
