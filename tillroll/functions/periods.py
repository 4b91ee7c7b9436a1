"""Calendar keys and date ranges for local timestamps, independent of the session time zone.

Rows are grouped by an integer month number, which is cheap to compute, shuffle and subtract. The
``yyyy-MM`` label is formatted after aggregation, once per group.
"""

import calendar
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    date_format,
    floor,
    lit,
    to_date,
    unix_date,
)

_EPOCH = date(1970, 1, 1)


def month_number(time_col: Column | str) -> Column:
    """Return the number of calendar months from January 1970 to a date or timestamp."""
    return (F.year(time_col) - _EPOCH.year) * 12 + F.month(time_col) - 1


def month_start(epoch_month: Column | str) -> Column:
    """Convert a month number to the first day of that month."""
    return add_months(lit(_EPOCH), epoch_month)


def format_month(epoch_month: Column | str) -> Column:
    """Format a month number as ``yyyy-MM``."""
    return date_format(month_start(epoch_month), "yyyy-MM")


def week_number(time_col: Column | str) -> Column:
    """Return the number of whole weeks from 1 January 1970 to a date or timestamp."""
    return floor(unix_date(to_date(time_col)) / 7)


def timestamp_ntz_literal(value: date) -> Column:
    """Convert a date or datetime to a ``timestamp_ntz`` literal."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def in_period(column: str, start: date | None, end: date | None) -> Column:
    """Build the predicate ``start <= column < end``; ``None`` leaves that side unbounded.

    The raw column is compared directly to allow predicate pushdown, which comparing formatted
    dates would prevent.
    """
    condition = lit(True)
    if start is not None:
        condition &= col(column) >= timestamp_ntz_literal(start)
    if end is not None:
        condition &= col(column) < timestamp_ntz_literal(end)
    return condition


def shift_months(base_date: date, months: int) -> date:
    """Add calendar months to a date, clamping to the last day of the target month."""
    year, month = divmod(base_date.year * 12 + base_date.month - 1 + months, 12)
    return date(
        year, month + 1, min(base_date.day, calendar.monthrange(year, month + 1)[1])
    )


def trailing_months(last_day: date, months: int) -> tuple[date, date]:
    """Return the half-open range from ``months`` before ``last_day`` to the end of ``last_day``."""
    return shift_months(last_day, -months), last_day + timedelta(days=1)
