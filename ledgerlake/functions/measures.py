"""Shared sums, means and percentages that keep rounding and null handling consistent across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ledgerlake.schema import MONEY_TOTAL

_COUNT_TYPE = DecimalType(20, 0)
_PERCENTAGE_TYPE = DecimalType(5, 2)


def total(amount: Column | str) -> Column:
    """Sum the amounts, returning null if there are no non-null values."""
    return F.sum(amount).cast(MONEY_TOTAL)


def sum_or_zero(amount: Column | str) -> Column:
    """Sum the amounts, returning 0 if there are no non-null values."""
    return zero_if_null(F.sum(amount)).cast(MONEY_TOTAL)


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def count_equal(column: str, value: str) -> Column:
    """Count rows where ``column`` equals ``value``."""
    return F.count_if(F.col(column) == value)


def mean(value: Column | str) -> Column:
    """Compute the mean from an exact decimal sum. ``avg`` would round to the input scale plus four places."""
    return F.try_divide(F.sum(value).cast("double"), F.count(value))


def count_percentage(numerator: Column, denominator: Column) -> Column:
    """Return one count as a percentage of another to two decimal places, or null if ``denominator`` is 0."""
    return percent_of(numerator.cast(_COUNT_TYPE), denominator.cast(_COUNT_TYPE)).cast(
        _PERCENTAGE_TYPE
    )


def percent_change(current: Column, previous: Column) -> Column:
    """Return the percentage change to two decimal places, or null if ``previous`` is zero or null."""
    return percent_of(current - previous, previous).try_cast(MONEY_TOTAL)


def percent_of(numerator: Column, denominator: Column) -> Column:
    """Compute ``100 * numerator / denominator``, rounded once, half away from zero.

    Decimal division rounds its result, so double rounding could turn 0.0049999996 into 0.005 and then 0.01.
    Subtracting the remainder first makes the division exact and truncates to three decimal places instead.
    """
    scaled = numerator * 100_000
    thousandths = F.try_divide(scaled - F.try_mod(scaled, denominator), denominator)
    return F.round(thousandths / 1000, 2)
