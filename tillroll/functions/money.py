"""Exact arithmetic on monetary amounts.

Floating-point sums depend on row order, which would make ties and ranks non-deterministic.
Amounts are therefore summed and compared as decimals, and cast to doubles only in the final
report.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    regexp_replace,
    try_divide,
    try_mod,
    when,
)
from pyspark.sql.types import DecimalType

MONEY = DecimalType(38, 2)


def to_money(amount: Column) -> Column:
    """Cast a double to ``MONEY``, rounding half away from zero. NaN and infinities become null."""
    return when(F.abs(amount) < float("inf"), amount.cast(MONEY))


def sum_or_zero(amount: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when the group has no non-null values."""
    return coalesce(F.sum(amount), lit(0))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded quotient as a double, or null if the denominator is zero."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two amounts or counts, rounding half away from zero to two decimal places.

    Decimal division already rounds to six places, so double rounding would turn 0.0049999 into
    0.01. Subtracting the remainder first truncates the quotient to three places, which rounds to
    the same value as the exact quotient. Returns null if the denominator is zero.
    """
    dividend = 1000 * numerator.cast(MONEY)
    divisor = denominator.cast(MONEY)
    thousandths = try_divide(dividend - try_mod(dividend, divisor), divisor)
    return (thousandths / 1000).cast(MONEY)


def format_percent(part: Column, total: Column) -> Column:
    """Format ``part`` as a percentage of ``total``, e.g. ``100%``, ``12.5%`` or ``-66.67%``."""
    percent_str = rounded_ratio(100 * part, total).cast("string")
    return concat(regexp_replace(percent_str, r"\.00$|0$", ""), lit("%"))


def decimals_as_doubles(df: DataFrame) -> DataFrame:
    """Cast all decimal columns to double for final report output."""
    return df.withColumns(
        {
            field.name: col(field.name).cast("double")
            for field in df.schema
            if isinstance(field.dataType, DecimalType)
        }
    )
